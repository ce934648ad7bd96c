"""Daily-bar CSV files: parsing landed lines into typed bars.

Files land as ``<vendor path>/<SYMBOL>.csv`` with the header
``Date,Open,High,Low,Close,Adj Close,Volume``. Their raw lines are kept one
row per line (``file_name``, ``line_no``, ``line``), which lets Spark parse
every file in parallel with built-in string functions and route each
unreadable line to quarantine with its reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.schema import CSV_BAR_FIELDS, PARSED_BARS

# Tokens a vendor writes for "no value".
NULL_TOKENS = ("null", "NaN", "NA", "N/A", "")

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def symbol_from_file(file_name: Column) -> Column:
    """The file's base name without ``.csv``, case kept."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.csv$", "")


def _token(fields: Column, n: Column, i: int) -> Column:
    raw = F.when(n >= i, F.element_at(fields, i))
    return F.when(raw.isNotNull() & ~raw.isin(*NULL_TOKENS), raw)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed fields and ``reason`` (NULL when readable).

    Expects ``file_name``, ``line_no`` and ``line``. Line 1 (the header) and
    empty lines are skipped.
    """
    text = F.regexp_replace(F.col("line"), _EDGE_BLANKS, "")
    data = lines.withColumn("_text", text).where(
        (F.col("line_no") > 1) & (F.col("_text") != "")
    )
    data = data.withColumn("_fields", F.split(F.col("_text"), ",", -1)).withColumn(
        "_n", F.size("_fields")
    )
    fields, n = F.col("_fields"), F.col("_n")
    tokens = {name: _token(fields, n, i + 1) for i, name in enumerate(CSV_BAR_FIELDS)}
    data = data.withColumns({f"_t_{k}": v for k, v in tokens.items()})

    date_tok = F.col("_t_date")
    parsed_date = F.when(date_tok.rlike(_DATE_TEXT), F.try_to_date(date_tok, "yyyy-MM-dd"))
    price_names = [c for c in CSV_BAR_FIELDS if c not in ("date", "volume")]
    bad_price = F.lit(False)
    for c in price_names:
        tok = F.col(f"_t_{c}")
        bad_price = bad_price | (tok.isNotNull() & ~tok.rlike(_DECIMAL_TEXT))
    vol_tok = F.col("_t_volume")
    parsed_volume = F.when(vol_tok.rlike(_INTEGER_TEXT), vol_tok.try_cast("bigint"))
    bad_volume = vol_tok.isNotNull() & parsed_volume.isNull()

    reason = (
        F.when(n > len(CSV_BAR_FIELDS), F.lit("too_many_fields"))
        .when(parsed_date.isNull(), F.lit("bad_date"))
        .when(bad_price, F.lit("bad_price"))
        .when(bad_volume, F.lit("bad_volume"))
    )
    return data.select(
        "file_name",
        "line_no",
        "line",
        symbol_from_file(F.col("file_name")).alias("symbol"),
        parsed_date.alias("date"),
        *[F.col(f"_t_{c}").try_cast("double").alias(c) for c in price_names],
        parsed_volume.alias("volume"),
        reason.alias("reason"),
    )


def parse_download_lines(download_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed bars, quarantined lines) from raw download lines.

    Rows repeated because a file landed twice (same file_name and line_no)
    count once. Quarantine keeps file_name, line_no, the raw text and reason.
    """
    unique_lines = download_lines.dropDuplicates(["file_name", "line_no"])
    checked = parse_lines(unique_lines)
    parsed = checked.where(F.col("reason").isNull()).select(*PARSED_BARS.names)
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    return parsed, quarantine


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of landed CSV files under ``path`` as (file_name, line_no, line).

    Each file is read whole by one task (``wholetext``) so line numbers are
    exact; daily-bar files are a few thousand lines at most. Feed the result
    to ``parse_download_lines``.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )
    numbered = files.select(
        "file_name", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("_i", "line")
    )
    return numbered.select("file_name", (F.col("_i") + 1).cast("long").alias("line_no"), "line")
