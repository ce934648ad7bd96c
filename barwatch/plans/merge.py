"""Keeping a curated bar table current from batches of delivered lines.

The curated table holds one row per (symbol, source_id, bar_date): the line
of the latest delivery (greatest received_at, ties to the larger
delivery_id). Merging is a max over that order, so it is commutative and
idempotent: batches may arrive in any order, late or twice.

The table only ever grows by appended winners; reading it takes the latest of
each key. A batch therefore costs no more than its own lines, no matter how
much history it restates, and a stop at any point loses nothing: what was
written before stays, and a batch that is merged again changes nothing. The
table is split by symbol; a bucket that has grown to twice its size is
rewritten without its old lines, so a history sent again and again doesn't make
the table grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.operators.deliveries import latest_delivery
from barwatch.plans.storage import TableStore

CURATED_TABLE = "curated_bars"
CURATED_COLUMNS = (
    "symbol",
    "source_id",
    "bar_date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "delivery_id",
    "received_at",
)
_VALUES = ("open", "high", "low", "close", "adj_close", "volume")


def _latest_of(rows: DataFrame) -> DataFrame:
    winner = F.max(F.struct("received_at", "delivery_id", *_VALUES)).alias("w")
    return rows.groupBy("symbol", "source_id", "bar_date").agg(winner).select(
        "symbol",
        "source_id",
        "bar_date",
        *[F.col(f"w.{c}").alias(c) for c in _VALUES],
        F.col("w.delivery_id").alias("delivery_id"),
        F.col("w.received_at").alias("received_at"),
    )


def merge_winners(store: TableStore, winners: DataFrame, table: str = CURATED_TABLE, slack: int = 100_000) -> None:
    """Upsert per-key winning lines into the curated table.

    ``winners`` has the curated columns. They are appended; readers take the
    line of the latest delivery, and keys are never deleted. Buckets with more
    than twice their rows and ``slack`` more are then compacted.
    """
    store.append_split(table, winners.select(*CURATED_COLUMNS), _latest_of, slack, sort_by=("symbol", "bar_date"))


def merge_batch(
    store: TableStore, batch_lines: DataFrame, deliveries: DataFrame, table: str = CURATED_TABLE
) -> None:
    """Merge one landing batch of vendor lines into the curated table."""
    merge_winners(store, latest_delivery(batch_lines, deliveries), table)


def read_curated(store: TableStore, table: str = CURATED_TABLE, symbols: DataFrame | None = None) -> DataFrame:
    """The latest line of every key, or of those of some symbols; only their buckets are read."""
    rows = store.read(table) if symbols is None else store.read_symbols(table, symbols)
    return _latest_of(rows).select(*CURATED_COLUMNS)
