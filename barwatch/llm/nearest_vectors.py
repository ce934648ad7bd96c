"""Nearest vectors by inner product.

Vectors are turned at random and stored in lists around centres. A task takes a
group of queries through the lists, those with the nearest centres first. In
each list the distance to a vector is added up over a few columns at a time;
since the columns are random directions, a part of the distance tells, with
known confidence, whether the whole can still be among the best found so far,
and vectors that can't are dropped early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwatch.llm.best import Best
from barwatch.llm.shared_files import locate
from barwatch.session import work_dir

COLUMNS = 16
BLOCK_VECTORS = 2048
QUERIES_AT_ONCE = 256
# Sampled vectors for each centre.
SAMPLE_PER_LIST = 8
# A vector is dropped if its distance would lie above the limit with so many standard errors.
CONFIDENCE = 2.1
# Distances are found in single precision; limits are raised by this share of the largest squared length.
ROUNDING = 1e-5


class Index(NamedTuple):
    """Centres of the lists and the rotation.

    Both are in a space with one more column, in which the nearest vectors are
    those with the largest inner product.
    """

    centres: np.ndarray
    rotation: np.ndarray
    radius: float

    def extend(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.radius**2 - (vectors.astype(float) ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]).astype(np.float32)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two arrays."""
    return np.maximum((left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)[None, :] - 2 * left @ right.T, 0)


def fit_index(sample: np.ndarray, lists: int, radius: float, seed: int = 11) -> Index:
    """Centres by k-means on a sample, and a random rotation."""
    random = np.random.default_rng(seed)
    size = sample.shape[1] + 1
    rotation = np.linalg.qr(random.normal(size=(size, size)))[0].astype(np.float32)
    own = Index(np.zeros((0, size)), rotation, radius)
    points = own.extend(sample)
    centres = points[random.choice(len(points), min(lists, len(points)), replace=False)]
    for _ in range(10):
        nearest = distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        held = np.bincount(nearest, minlength=len(centres))
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return own._replace(centres=centres)


def scan(queries: np.ndarray, limits: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rotated queries and vectors that no test has dropped."""
    size = vectors.shape[1]
    i, j = (a.ravel() for a in np.indices((len(queries), len(vectors))))
    partial = np.zeros(len(i))
    for start in range(0, size, COLUMNS):
        end = min(start + COLUMNS, size)
        if start == 0:
            partial += distances(queries[:, :end], vectors[:, :end]).ravel()
        else:
            partial += ((queries[i, start:end] - vectors[j, start:end]) ** 2).sum(axis=1)
        slack = 1.0001 if end == size else (1 + CONFIDENCE / math.sqrt(end)) ** 2
        kept = partial * (size / end) <= limits[i] * slack
        i, j, partial = i[kept], j[kept], partial[kept]
    return i, j


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """True for vectors with only finite numbers that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def as_lists(values: np.ndarray) -> pa.Array:
    """The rows of an array as a column of lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values, np.float32).ravel()))


def list_ranges(path: str) -> list[dict]:
    """The first and last list of each row group of a file."""
    system, name = locate(path)
    with system.open_input_file(name) as file:
        footer = pq.ParquetFile(file).metadata
    column = footer.schema.names.index("list")
    ranges = [footer.row_group(n).column(column).statistics for n in range(footer.num_row_groups)]
    return [{"file": path, "row_group": n, "first": r.min, "last": r.max} for n, r in enumerate(ranges)]


def search(index: Index, blocks: list[dict], ids: np.ndarray, vectors: np.ndarray, k: int, share: float) -> Best:
    """The best other vectors of each query in its share of the lists."""
    points = np.column_stack([vectors, np.zeros(len(vectors))]).astype(np.float32)
    turned, best = points @ index.rotation, Best(len(ids), k)
    far = distances(points, index.centres)
    last_visit = np.sort(far, axis=1)[:, math.ceil(share * far.shape[1]) - 1]
    # A block can hold the end of one list and the start of the next.
    nearest = np.column_stack([far[:, b["first"] : b["last"] + 1].min(axis=1) for b in blocks])
    lengths = (points.astype(float) ** 2).sum(axis=1) + index.radius**2 * (1 + ROUNDING)
    path = file = None
    for b in np.argsort(nearest.mean(axis=0), kind="stable"):
        visitors = np.flatnonzero(nearest[:, b] <= last_visit)
        if not len(visitors):
            continue
        if blocks[b]["file"] != path:
            path = blocks[b]["file"]
            system, name = locate(path)
            file = pq.ParquetFile(system.open_input_file(name))
        held = file.read_row_group(blocks[b]["row_group"], columns=["id", "vector", "turned"]).combine_chunks().to_batches()[0]
        i, j = scan(turned[visitors], lengths[visitors] - 2 * best.limit[visitors], as_matrix(held.column("turned")))
        i, others = visitors[i], held.column("id").to_numpy()[j]
        scores = np.einsum("ij,ij->i", vectors[i].astype(float), as_matrix(held.column("vector"))[j].astype(float))
        wanted = (scores >= best.limit[i]) & (others != ids[i])
        best.add(i[wanted], scores[wanted], others[wanted])
    return best


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", share: float = 0.75, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``id_column`` and ``score``, the
    inner product in double precision; ties go to the smaller id. Ids are whole
    numbers. Vectors that are null or zero or hold null or non-finite numbers
    take no part, nor do rows without an id and vectors of another length than
    most. An empty table gives no rows.

    Lists are fitted on at most ``sample_rows`` vectors, but hold all; there
    are about as many as the square root of the number of vectors, as far as
    the sample allows. A query visits the given ``share`` of the lists; with 1
    only the early tests can miss a neighbour.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"), is_query.alias("asked")
    ).where(usable(F.col("vector")) & F.col("id").isNotNull())
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(square).alias("square"))
    usual = lengths.orderBy(F.desc("n"), "size").first()
    result = f"query_id bigint, rank int, {id_column} bigint, score double"
    if not usual:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == usual["size"])
    sample = rows.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(sample_rows).toArrow()
    lists = min(math.isqrt(usual["n"]), sample.num_rows // SAMPLE_PER_LIST)
    index = spark.sparkContext.broadcast(
        fit_index(as_matrix(sample.column("vector").combine_chunks()), max(1, lists), math.sqrt(usual["square"]))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for batch in batches:
            if batch.num_rows:
                points = own.extend(as_matrix(batch.column("vector")))
                at = distances(points, own.centres).argmin(axis=1)
                yield batch.append_column("turned", as_lists(points @ own.rotation)).append_column("list", pa.array(at.astype(np.int32)))

    stored, ranges = work_dir(spark, "vector-lists"), work_dir(spark, "list-ranges")
    placed = rows.mapInArrow(place, "id bigint, vector array<float>, asked boolean, turned array<float>, list int")
    placed.repartitionByRange("list", "id").sortWithinPartitions("list", "id").write.option(
        "parquet.block.row.count.limit", BLOCK_VECTORS
    ).parquet(stored)

    def map_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema([("file", pa.string()), ("row_group", pa.int32()), ("first", pa.int32()), ("last", pa.int32())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                yield pa.RecordBatch.from_pylist(list_ranges(path), fields)

    cores = spark.sparkContext.defaultParallelism
    held = spark.read.parquet(stored)
    files = held.select(F.input_file_name().alias("path")).distinct().repartition(cores, "path")
    files.mapInArrow(map_ranges, "file string, row_group int, first int, last int").write.parquet(ranges)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, name = locate(ranges)
        blocks = ds.dataset(name, filesystem=system, format="parquet").to_table().to_pylist()
        for whole in batches:
            for start in range(0, whole.num_rows, QUERIES_AT_ONCE):
                batch = whole.slice(start, QUERIES_AT_ONCE)
                ids = batch.column("id").to_numpy()
                best = search(index.value, blocks, ids, as_matrix(batch.column("vector")), k, share)
                rank = np.arange(len(best.search)) - np.searchsorted(best.search, best.search) + 1
                columns = [ids[best.search], rank.astype(np.int32), best.id, best.score.astype(float)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "rank", id_column, "score"])

    # Queries of one list need the same blocks first, so they stay together.
    queries = held.where("asked").select("list", "id", "vector")
    tasks = max(cores, queries.count() // QUERIES_AT_ONCE)
    return queries.repartitionByRange(tasks, "list", "id").drop("list").mapInArrow(answer, result)
