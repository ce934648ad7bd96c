"""Stored tables of the jobs: replace, append and read back.

Tables are Parquet folders under one output root. A replaced table is
written with Spark's ``overwrite`` mode; when the new content is computed
from the table itself, it is first materialised with a reliable checkpoint
so the overwrite never reads the files it is replacing. The audit table is
only ever appended to.

Tables that change for a few symbols at a time are split into buckets by
symbol. Each bucket has two slots, of which one holds its rows. New rows are
written into the other slot, then one appended file, the switch, makes it the
current one for all rewritten buckets at once. Readers therefore see either all
of an update or nothing of it, a stopped update leaves the table as it was, and
files of other buckets are not touched. One job at a time may write a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwatch.schema import ANOMALIES
from barwatch.session import checkpoint_root, path_exists

BUCKET, SLOT = "_bucket", "_slot"
FILES, SWITCHES = "files", "switches"


@dataclass(frozen=True)
class TableStore:
    """Where one deployment keeps its tables: ``<root>/<name>``.

    ``buckets`` is the number of parts of tables split by symbol: about one for
    every gigabyte of the largest, so that a small change rewrites little. It
    must stay the same as long as the tables live.
    """

    spark: SparkSession
    root: str
    buckets: int = 16

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        if self.exists(f"{name}/{SWITCHES}"):
            return self._read_buckets(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """The stored table, or an empty one with ``schema`` when it was never written."""
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], schema)

    def replace(self, name: str, df: DataFrame, sort_by: tuple[str, ...] = ()) -> DataFrame:
        """Replace the table with ``df`` and return it read back.

        Rows are sorted within each file by ``sort_by`` so Parquet min/max
        statistics let later scans skip row groups for a symbol filter.
        """
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def replace_from_self(self, name: str, df: DataFrame, sort_by: tuple[str, ...] = ()) -> DataFrame:
        """Replace a table with content computed from its own current files."""
        checkpoint_root(self.spark)
        return self.replace(name, df.checkpoint(eager=True), sort_by)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("symbol"), F.lit(self.buckets)).cast("int")

    def buckets_of(self, symbols: DataFrame) -> list[int]:
        """The buckets that hold any of the symbols."""
        return sorted(r[0] for r in symbols.select(self._bucket()).distinct().collect())

    def _switches(self, name: str) -> dict[int, tuple[int, int, int | None]]:
        """For each bucket the number, slot and row count of its last switch."""
        if not self.exists(f"{name}/{SWITCHES}"):
            return {}
        entries = self.spark.read.parquet(self.path(f"{name}/{SWITCHES}")).coalesce(1)
        last = entries.groupBy("bucket").agg(F.max(F.struct("number", "slot", "rows")).alias("last"))
        return {r["bucket"]: tuple(r["last"]) for r in last.collect()}

    def _slots(self, slots: dict[int, int]) -> Column:
        return F.element_at(F.array(*[F.lit(slots.get(b, 0)) for b in range(self.buckets)]), F.col(BUCKET) + 1)

    def _read_buckets(self, name: str, buckets: Iterable[int] | None = None, switches: dict | None = None) -> DataFrame:
        slots = {b: slot for b, (_, slot, _) in (switches or self._switches(name)).items()}
        rows = self.spark.read.parquet(self.path(f"{name}/{FILES}")).where(F.col(SLOT) == self._slots(slots))
        if buckets is not None:
            rows = rows.where(F.col(BUCKET).isin(list(buckets)))
        return rows.where("symbol is not null").drop(SLOT, BUCKET)

    def read_symbols(self, name: str, symbols: DataFrame) -> DataFrame:
        """Rows of some symbols of a split table; only their buckets are read."""
        return self._read_buckets(name, self.buckets_of(symbols)).join(symbols.select("symbol"), "symbol", "left_semi")

    def _switch(self, name: str, before: dict, slots: dict[int, int], rows: dict[int, int]) -> dict[int, tuple[int, int, int | None]]:
        """Make the given slots current; returns the last switch of every bucket."""
        number = max((n for n, _, _ in before.values()), default=0) + 1
        made = {b: (number, slot, rows.get(b)) for b, slot in slots.items()}
        entries = self.spark.createDataFrame([(b, *entry) for b, entry in made.items()], "bucket int, number bigint, slot int, rows bigint")
        entries.coalesce(1).write.mode("append").parquet(self.path(f"{name}/{SWITCHES}"))
        return before | made

    def _place(self, rows: DataFrame, slots: dict[int, int], sort_by: tuple[str, ...], gather: bool) -> DataFrame:
        placed = rows.withColumn(BUCKET, self._bucket())
        # A row without a symbol makes sure that a bucket is written even if nothing is left in it.
        marks = self.spark.createDataFrame([(b,) for b in slots], f"{BUCKET} int")
        placed = placed.unionByName(marks, allowMissingColumns=True).withColumn(SLOT, self._slots(slots))
        # Rebalancing keeps a bucket together unless it is too large for one task.
        return (placed.hint("rebalance", BUCKET) if gather else placed).sortWithinPartitions(SLOT, BUCKET, *sort_by)

    def _write_buckets(
        self, name: str, rows: DataFrame, buckets: Iterable[int], sort_by: tuple[str, ...], count: bool = False, gather: bool = True
    ) -> DataFrame:
        """Write all rows of some buckets into their free slots and make these current; the table read back."""
        before = self._switches(name)
        slots = {b: 1 - before[b][1] if b in before else 0 for b in buckets}
        writer = self._place(rows, slots, sort_by, gather).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(SLOT, BUCKET).parquet(self.path(f"{name}/{FILES}"))
        return self._read_buckets(name, switches=self._switch(name, before, slots, self._stored_rows(name, slots) if count else {}))

    def _stored_rows(self, name: str, slots: dict[int, int]) -> dict[int, int]:
        """Rows of each of the given slots, from the files' footers."""
        files = self.spark.read.parquet(self.path(f"{name}/{FILES}"))
        here = files.where(F.col(BUCKET).isin(list(slots)) & (F.col(SLOT) == self._slots(slots)))
        return {r[BUCKET]: r["count"] for r in here.groupBy(BUCKET).count().collect()}

    def replace_split(self, name: str, df: DataFrame, sort_by: tuple[str, ...] = (), gather: bool = True) -> DataFrame:
        """Replace a table that is split by symbol and return it read back.

        Without ``gather``, rows are written by the tasks that made them, each
        with a file for every bucket. For a large table with many columns more
        files cost less than moving all rows once more.
        """
        return self._write_buckets(name, df, range(self.buckets), sort_by, gather=gather)

    def update_symbols(
        self, name: str, fresh: DataFrame, symbols: DataFrame, sort_by: tuple[str, ...] = (), gather: bool = True
    ) -> DataFrame:
        """Put ``fresh`` in place of all rows of ``symbols`` and return the table read back.

        Only buckets that hold one of these symbols are rewritten. A table
        that doesn't exist yet is made from ``fresh``. ``gather`` is as in
        ``replace_split``.
        """
        if not self.exists(f"{name}/{SWITCHES}"):
            return self.replace_split(name, fresh, sort_by, gather)
        touched = self.buckets_of(symbols)
        if not touched:
            return self.read(name)
        kept = self._read_buckets(name, touched).join(symbols.select("symbol"), "symbol", "left_anti")
        return self._write_buckets(name, kept.unionByName(fresh.select(kept.columns)), touched, sort_by, gather=gather)

    def append_split(
        self, name: str, df: DataFrame, newest: Callable[[DataFrame], DataFrame], slack: int = 100_000, sort_by: tuple[str, ...] = ()
    ) -> list[int]:
        """Add rows to a table that is split by symbol; returns the buckets rewritten.

        A bucket that appended rows have made more than twice as large as when
        it was last rewritten, or first written, and ``slack`` rows more, is
        rewritten with only the rows that ``newest`` picks from it. That work is
        in proportion to what was appended since.
        """
        before = self._switches(name)
        slots = {b: slot for b, (_, slot, _) in before.items()}
        fresh = df.withColumn(BUCKET, self._bucket()).withColumn(SLOT, self._slots(slots))
        fresh.hint("rebalance", BUCKET).write.mode("append").partitionBy(SLOT, BUCKET).parquet(self.path(f"{name}/{FILES}"))
        if not before:
            slots = {b: 0 for b in range(self.buckets)}
            self._switch(name, before, slots, self._stored_rows(name, slots))
            return []
        stored = self._stored_rows(name, {b: slot for b, (_, slot, _) in before.items()})
        crowded = [b for b, n in stored.items() if n > 2 * (before[b][2] or 0) + slack]
        if crowded:
            self._write_buckets(name, newest(self._read_buckets(name, crowded, before)), crowded, sort_by, count=True)
        return crowded

    def append(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("append").parquet(self.path(name))
        return self.read(name)

    def write_json(self, name: str, df: DataFrame) -> None:
        """Replace a folder of JSON documents, one document per line."""
        df.write.mode("overwrite").json(self.path(name))

    def count(self, name: str) -> int:
        return self.read(name).count()


def empty_anomalies(spark: SparkSession) -> DataFrame:
    """An empty anomalies table with its full set of columns."""
    return spark.createDataFrame([], ANOMALIES)
