"""Readers for the raw landing tables.

Every table is read with its declared schema, so a column whose type drifts
in a vendor drop fails at the scan. Parquet scans keep predicate pushdown and
column pruning: callers select and filter, and Catalyst pushes both into the
reader.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.schema import RAW_SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's explicit schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class RawTables:
    """The raw inputs of one load, read lazily from one folder."""

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def as_of(self, moment: dt.datetime | str) -> RawTables:
        """The same tables as they were at ``moment``: without later deliveries and their lines."""
        known = self.deliveries.where(F.col("received_at") <= F.lit(str(moment)).cast("timestamp_ntz"))
        lines = self.vendor_bars.join(known.select("delivery_id"), "delivery_id", "left_semi")
        return RawTables(self.spark, self.base_dir, {**self._cache, "deliveries": known, "vendor_bars": lines.select(self.vendor_bars.columns)})

    @property
    def vendor_bars(self) -> DataFrame:
        return self.table("vendor_bars")

    @property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    @property
    def data_sources(self) -> DataFrame:
        return self.table("data_sources")

    @property
    def instruments(self) -> DataFrame:
        return self.table("instruments")

    @property
    def download_lines(self) -> DataFrame:
        return self.table("download_lines")

    @property
    def run_history(self) -> DataFrame:
        return self.table("run_history")
