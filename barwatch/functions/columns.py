"""Column expressions shared by the operators.

Everything here builds JVM-side Catalyst expressions, so callers stay inside
whole-stage code generation; nothing evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so comparisons with it are never true in Spark."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def flag(predicate: Column) -> Column:
    """A detector flag is never NULL: an unknown comparison counts as false."""
    return F.coalesce(predicate, F.lit(False))


def series_window(keys: list[str], time_col: str) -> WindowSpec:
    """Rows of one series in time order; an empty key list means one series."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return w.orderBy(time_col)


def whole_series(keys: list[str]) -> WindowSpec:
    """The whole series of each key, later rows included."""
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def trailing(fn, col: Column | str, n: int, window: WindowSpec) -> Column:
    """``fn`` over this row and the ``n - 1`` before it.

    The value is NULL unless all ``n`` rows exist and hold non-null inputs,
    matching a rolling mean that needs ``n`` observations; Spark on its own
    would average a partial frame during the warm-up.
    """
    c = F.col(col) if isinstance(col, str) else col
    frame = window.rowsBetween(1 - n, 0)
    return F.when(F.count(c).over(frame) == n, fn(c).over(frame))


# Veltkamp splitting constant 2**27 + 1, used by the exact product below.
_SPLITTER = 134217729.0


def round_half_even_exact(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places from its exact binary value, ties to even.

    ``round``/``bround`` in Spark work on the shortest decimal text of a
    double, so 2.675 (stored as 2.67499999...) would become 2.68. Here the
    scaled product ``x * 10**digits`` is formed together with its exact
    rounding error (Dekker's two-product), and only when the product lands
    exactly on a half does that error decide the direction.
    """
    x = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    x_hi = c - (c - x)
    x_lo = x - x_hi
    # scale has at most 26 significant bits for digits <= 6, so it splits to itself.
    err = (x_hi * F.lit(scale) - p) + x_lo * F.lit(scale)
    lower = F.floor(p).cast("double")
    on_half = p == lower + F.lit(0.5)
    q = (
        F.when(on_half & (err > 0), lower + F.lit(1.0))
        .when(on_half & (err < 0), lower)
        .otherwise(F.rint(p))
    )
    return q / F.lit(scale)


def signed_fixed(col: Column | str, digits: int) -> Column:
    """Text of a number with an explicit sign and ``digits`` decimals ('+9.42').

    Rounds from the exact binary value with ties to even; NULL prints '+nan'.
    """
    x = F.col(col) if isinstance(col, str) else col
    rounded = round_half_even_exact(x, digits)
    return F.when(x.isNull(), F.lit("+nan")).otherwise(
        F.format_string(f"%+.{digits}f", rounded)
    )
