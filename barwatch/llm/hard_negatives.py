"""Hard negatives: rows of another label that score almost as high as an anchor's own.

All rows are stored in the order of a Hilbert curve, so that the rows of one
Parquet row group lie close together. Its column statistics are a zone map: the
smallest and largest value of each dimension. With them, interval arithmetic
bounds the scores that an anchor can have in the group, and only groups that
can change its answer are read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwatch.llm.best import Best
from barwatch.llm.hilbert import curve_places
from barwatch.llm.shared_files import locate
from barwatch.session import work_dir

BLOCK_ROWS = 2048
ANCHORS_AT_ONCE = 256
CURVE_BITS = 4


class Zones(NamedTuple):
    """Row groups with the range of their labels and of each dimension."""

    file: list[str]
    group: list[int]
    first_label: np.ndarray
    last_label: np.ndarray
    low: np.ndarray
    high: np.ndarray


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product of each anchor with any point of each box."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def read_zones(path: str, size: int) -> Iterator[dict]:
    """The zone map of each row group of a file, from the statistics in its footer."""
    system, name = locate(path)
    with system.open_input_file(name) as file:
        footer = pq.ParquetFile(file).metadata
    column = {footer.schema.column(i).path: i for i in range(footer.num_columns)}
    for n in range(footer.num_row_groups):
        ranges = [footer.row_group(n).column(column[c]).statistics for c in ("label", *(f"d{i}" for i in range(size)))]
        low, high = ([getattr(r, side) for r in ranges] for side in ("min", "max"))
        yield {"file": path, "row_group": n, "first_label": low[0], "last_label": high[0], "low": low[1:], "high": high[1:]}


def stored_zones(folder: str) -> Iterator[Zones]:
    """The zone maps of all blocks, a part at a time."""
    system, name = locate(folder)
    for batch in ds.dataset(name, filesystem=system, format="parquet").to_batches(batch_size=4096):
        if batch.num_rows:
            low, high = (batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1).astype(float) for c in ("low", "high"))
            first, last = (batch.column(c).to_numpy() for c in ("first_label", "last_label"))
            yield Zones(batch.column("file").to_pylist(), batch.column("row_group").to_pylist(), first, last, low, high)


class Blocks:
    """Reads row groups; the file that was read last stays open."""

    def __init__(self, size: int):
        self.columns = [f"d{i}" for i in range(size)]
        self.path = self.file = None

    def read(self, path: str, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, labels and points."""
        if path != self.path:
            system, name = locate(path)
            self.path, self.file = path, pq.ParquetFile(system.open_input_file(name))
        rows = self.file.read_row_group(group, columns=["id", "label", *self.columns])
        points = np.column_stack([rows.column(c).to_numpy() for c in self.columns]).astype(float)
        return rows.column("id").to_numpy(), rows.column("label").to_numpy(), points


def find_positives(blocks: Blocks, zones: str, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, most: int) -> Best:
    """The highest scoring other rows of each anchor's label."""
    best = Best(len(ids), most)
    for part in stored_zones(zones):
        _, top = score_bounds(points, part.low, part.high)
        possible = (part.first_label <= labels[:, None]) & (labels[:, None] <= part.last_label)
        top = np.where(possible, top, -np.inf)
        for b in np.argsort(-top.max(axis=0), kind="stable"):
            wanted = np.flatnonzero(possible[:, b] & (top[:, b] >= best.limit))
            if not len(wanted):
                continue
            others, their_labels, vectors = blocks.read(part.file[b], part.group[b])
            scores = points[wanted] @ vectors.T
            fits = (their_labels == labels[wanted, None]) & (others != ids[wanted, None]) & (scores >= best.limit[wanted, None])
            i, j = np.nonzero(fits)
            best.add(wanted[i], scores[i, j].astype(np.int64), others[j])
    return best


def find_negatives(blocks: Blocks, zones: str, labels: np.ndarray, points: np.ndarray, positives: Best, most: int, low: int, high: int) -> Best:
    """For each positive, the highest scoring rows of other labels in its window."""
    anchor = positives.search
    floor, roof = low * positives.score, high * positives.score
    best = Best(len(anchor), most)
    for part in stored_zones(zones):
        bottom, top = score_bounds(points, part.low, part.high)
        other = (part.first_label != labels[:, None]) | (part.last_label != labels[:, None])
        possible = other[anchor] & (100 * top[anchor] >= floor[:, None]) & (100 * bottom[anchor] <= roof[:, None])
        reach = np.where(possible, np.minimum(top[anchor], roof[:, None] / 100), -np.inf)
        for b in np.argsort(-reach.max(axis=0, initial=-np.inf), kind="stable"):
            wanted = np.flatnonzero(possible[:, b] & (top[anchor, b] >= best.limit))
            if not len(wanted):
                continue
            others, their_labels, vectors = blocks.read(part.file[b], part.group[b])
            asked, row = np.unique(anchor[wanted], return_inverse=True)
            # Rows of the anchor's own label compare as false.
            scores = np.where(their_labels != labels[asked, None], points[asked] @ vectors.T, np.nan)[row]
            fits = (100 * scores >= floor[wanted, None]) & (100 * scores <= roof[wanted, None]) & (scores >= best.limit[wanted, None])
            i, j = np.nonzero(fits)
            best.add(wanted[i], scores[i, j].astype(np.int64), others[j])
    return best


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Hard negatives of every row for which ``is_anchor`` holds.

    Components become ``floor(scale * x)`` and a score is the inner product of
    two such vectors. An anchor's positives are its highest scoring other rows
    with the same label. For each, the result has the highest scoring rows of
    other labels whose score is between the two given percentages of the
    positive's. Ties go to smaller ids: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    Ids and labels are whole numbers. Rows without an id, label or vector take
    no part, nor do those with null or non-finite components or with another
    length than most. Repeated rows count one by one, but never as positives
    of their own id. An empty table gives no rows. The result is exact as long
    as a hundred times any score stays below 2**53.
    """
    spark = vectors.sparkSession
    points = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & F.col(vector_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"), points.alias("point"), is_anchor.alias("anchor")
    ).where("id is not null and label is not null and size(point) > 0")
    ranges = rows.groupBy(F.size("point").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.array_min("point")).alias("low"), F.max(F.array_max("point")).alias("high")
    )
    usual = ranges.orderBy(F.desc("n"), "size").first()
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not usual:
        return spark.createDataFrame([], result)
    size, lowest, step = usual["size"], usual["low"], (usual["high"] - usual["low"]) // (1 << CURVE_BITS) + 1

    @F.arrow_udf("binary")
    def place(column: pa.Array) -> pa.Array:
        cells = (column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) - lowest) // step
        return pa.array([key.tobytes() for key in curve_places(cells, CURVE_BITS)], pa.binary())

    dimensions = [F.col("point")[i].alias(f"d{i}") for i in range(size)]
    blocks, zones = work_dir(spark, "vector-blocks"), work_dir(spark, "vector-zones")
    ordered = rows.where(F.size("point") == size).withColumn("curve", place("point")).repartitionByRange("label", "curve", "id")
    ordered.sortWithinPartitions("label", "curve", "id").select("id", "label", "anchor", "curve", *dimensions).write.option(
        "parquet.block.row.count.limit", BLOCK_ROWS
    ).parquet(blocks)

    def map_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                found = read_zones(path, size)
                while some := list(itertools.islice(found, 1000)):
                    yield pa.RecordBatch.from_pylist(some, zone_fields)

    zone_fields = pa.schema(
        [("file", pa.string()), ("row_group", pa.int32()), ("first_label", pa.int64()), ("last_label", pa.int64())]
        + [(side, pa.list_(pa.int64())) for side in ("low", "high")]
    )
    stored = spark.read.parquet(blocks)
    cores = spark.sparkContext.defaultParallelism
    files = stored.select(F.input_file_name().alias("path")).distinct().repartition(cores, "path")
    files.mapInArrow(map_zones, "file string, row_group int, first_label bigint, last_label bigint, low array<bigint>, high array<bigint>").write.parquet(zones)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Blocks(size)
        for whole in batches:
            for start in range(0, whole.num_rows, ANCHORS_AT_ONCE):
                batch = whole.slice(start, ANCHORS_AT_ONCE)
                ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
                own = np.column_stack([batch.column(f"d{i}").to_numpy() for i in range(size)]).astype(float)
                near = find_positives(reader, zones, ids, labels, own, positives)
                hard = find_negatives(reader, zones, labels, own, near, negatives, *window)
                rank = np.arange(len(hard.search)) - np.searchsorted(hard.search, hard.search) + 1
                positive = hard.search
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[near.search[positive]]),
                        pa.array(near.id[positive]),
                        pa.array(rank.astype(np.int32)),
                        pa.array(hard.id),
                        pa.array(near.score[positive]),
                        pa.array(hard.score),
                    ],
                    ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"],
                )

    # Anchors that are close together need the same blocks, so they stay in curve order.
    anchors = stored.where("anchor")
    tasks = max(cores, anchors.count() // ANCHORS_AT_ONCE)
    return anchors.repartitionByRange(tasks, "label", "curve", "id").drop("curve", "anchor").mapInArrow(mine, result)
