"""Row numbers within groups of any size, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.session import checkpoint_root


def rank_within(df: DataFrame, key: str, order_by: list[Column | str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 and so on within each value of ``key``, without gaps.

    The rows are stored once. Those of a part of the table are numbered by
    themselves in ``order_by`` order, the parts of a group after each other.
    """
    checkpoint_root(df.sparkSession)
    rows = df.withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = rows.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(key, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, "_part").orderBy(*order_by)
    numbered = rows.withColumn("_within", F.row_number().over(within) - 1).join(before, [key, "_part"])
    return numbered.withColumn(name, F.col("_before") + F.col("_within")).drop("_part", "_within", "_before")
