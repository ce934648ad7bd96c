"""Distributed global row numbers.

``row_number()`` over a window with no partition moves every row into one
task. Here the rows are range-sorted by Spark (a distributed sort), each
sorted partition is numbered locally, and a tiny table of partition sizes
turns local numbers into global ones. The sorted, numbered rows are written
once with a reliable checkpoint, so both passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.session import checkpoint_root


def global_row_number(df: DataFrame, order_by: list[Column | str], name: str, start: int = 1) -> DataFrame:
    """Add ``name``: the row's position in ``order_by`` order, counting from ``start``.

    ``order_by`` must make the order total (end with a unique key) for the
    numbers to be reproducible.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    numbered = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    joined = numbered.join(offsets, "_part", "inner")
    position = F.col("_before") + (F.col("_pos") - F.col("_first")) + F.lit(start)
    return joined.withColumn(name, position).drop("_part", "_pos", "_first", "_before")
