"""Groups of documents that share most of their word sequences.

The sequences of a text form a set, and two texts are linked if the Jaccard
similarity of their sets reaches a limit. The sequences are hashed into a few
groups; how many of a text's sequences fall into each is a point in space. The
sum of the smaller coordinates of two points is the most that their sets can
have in common, and the same holds for the boxes around leaves full of points,
as in an R-tree. Larger sets are counted in more groups, so that the bound is
as tight for them. Pairs that pass this bound are looked at once more: for
many groups of sequences, one bit tells whether a text has an odd number of
them. Two sets differ in at least as many members as their bits do, which rules
out nearly all pairs that aren't similar. Only the others are compared exactly,
so that few texts are moved.

One tree over all points would put too much into one place. Two linked sets
always share one of their rarest sequences, so there is a small tree for each
set of texts that share one, and the leaves of all trees are spread over the
cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.llm.components import connected_components
from barwatch.llm.shingles import mix, shingles
from barwatch.llm.text_batches import slices, text_column
from barwatch.session import small_batches, work_dir

# Sequences are counted in so many slots to tell rare ones from frequent ones.
SLOT_BITS = 20
BLOCK_SLOTS = 4096
# Points have so many coordinates, doubled until no more than SHARE members fall into one on average.
COORDINATES = 64
SHARE = 8
LEAF_POINTS = 256


def as_blocks(counts: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Numbered blocks of counts, each in the narrowest type that holds them; empty ones are left out."""
    used = [(block, own.astype(np.min_scalar_type(int(own.max()))).tobytes()) for block, own in counts if own.any()]
    return pa.RecordBatch.from_arrays([pa.array([u[0] for u in used], pa.int32()), pa.array([u[1] for u in used], pa.binary())], ["block", "counts"])


def from_block(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, f"u{len(counts) // BLOCK_SLOTS}").astype(np.int64)


def slot_ranks(texts: DataFrame, width: int) -> np.ndarray:
    """The place of each slot when they are ordered by how many sequences of all texts fall into them."""
    slots = 1 << SLOT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.int64)
        for batch in slices(batches, "_text"):
            found = np.concatenate(shingles(text_column(batch, "_text"), width))
            total += np.bincount((found & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
        yield as_blocks(enumerate(total.reshape(-1, BLOCK_SLOTS)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                totals[block] = totals.get(block, 0) + from_block(counts)
        yield as_blocks(totals.items())

    kind = "block int, counts binary"
    counted = texts.select("_text").mapInArrow(count, kind).repartition("block").mapInArrow(add_up, kind).toArrow()
    totals = np.zeros((slots // BLOCK_SLOTS, BLOCK_SLOTS), np.int64)
    for block, counts in zip(counted.column("block").to_pylist(), counted.column("counts").to_pylist()):
        totals[block] = from_block(counts)
    ranks = np.empty(slots, np.uint64)
    ranks[np.argsort(totals.ravel(), kind="stable")] = np.arange(slots, dtype=np.uint64)
    return ranks


def parity(members: np.ndarray) -> bytes:
    """For each of at least twice as many groups as there are members, a bit that is set if their number in it is odd."""
    groups = 64 << max(0, (len(members) - 1) // 32).bit_length()
    odd = np.bincount((members >> np.uint64(24)).astype(np.int64) % groups, minlength=groups) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(one: bytes, two: bytes) -> int:
    """In how many members two sets differ at least, by their parities."""
    width = min(len(one), len(two))
    # Fewer groups are sums of more groups, so their bits add up.
    a, b = (np.bitwise_xor.reduce(np.frombuffer(p, np.uint8).reshape(-1, width), axis=0) for p in (one, two))
    return int(np.bitwise_count(a ^ b).sum())


def describe_sets(texts: DataFrame, width: int, percent: int, kind: str) -> DataFrame:
    """For every text its set's size and digest, its rarest sequences, its point and its parity.

    A set can lose ``100 - percent`` in a hundred of its members and still be
    similar to another, so one more than that of its rarest are enough to meet.
    """
    ranks = texts.sparkSession.sparkContext.broadcast(slot_ranks(texts, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            sizes, digests, keys, points, parities = [], [], [], [], []
            for found in shingles(text_column(batch, "_text"), width):
                own = np.unique(found)
                slot = own & np.uint64((1 << SLOT_BITS) - 1)
                # Slot rank and remaining bits: as unique as the hash itself, the rarest first.
                rare = (ranks.value[slot.astype(np.int64)] << np.uint64(64 - SLOT_BITS)) | (own >> np.uint64(SLOT_BITS))
                kept = len(own) + (-percent * len(own)) // 100 + 1 if len(own) else 0
                sizes.append(len(own))
                digests.append(np.array([own.sum(), mix(own).sum()], np.uint64).tobytes())
                keys.append((np.partition(rare, kept - 1)[:kept] if kept else rare).view(np.int64))
                width_of_point = COORDINATES << max(0, (len(own) - 1) // (COORDINATES * SHARE)).bit_length()
                points.append(np.bincount((own >> np.uint64(40)).astype(np.int64) % width_of_point, minlength=width_of_point).astype(np.uint16).tobytes())
                parities.append(parity(own))
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys))), pa.array(points, pa.binary()), pa.array(parities, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), *columns], ["_id", "n", "digest", "keys", "point", "parity"])

    return texts.mapInArrow(describe, f"_id {kind}, n bigint, digest binary, keys array<bigint>, point binary, parity binary")


def one_by_one(column: pa.Array) -> Iterator[list[dict]]:
    """The leaves of a batch as Python objects, of which only one is held at a time."""
    for leaf in column:
        yield leaf.as_py()


def leaves(members: DataFrame) -> DataFrame:
    """Pack the points of every tree into leaves of neighbours."""
    order = Window.partitionBy("tree").orderBy("n", "point", "_id")
    numbered = members.withColumn("leaf", F.floor((F.row_number().over(order) - 1) / LEAF_POINTS))
    return numbered.groupBy("tree", "leaf").agg(F.collect_list(F.struct("_id", "n", "point", "component", "trees")).alias("points"))


def boxed_leaves(members: DataFrame) -> DataFrame:
    """The leaves of every tree, each with the box around its points."""
    kind = members.schema["_id"].dataType.simpleString()

    def box(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops, least = [], []
            for points in one_by_one(batch.column("points")):
                tops.append(folded([p["point"] for p in points], COORDINATES).max(axis=0).tolist())
                least.append(min(p["n"] for p in points))
            yield batch.append_column("top", pa.array(tops, pa.list_(pa.int32()))).append_column("least", pa.array(least, pa.int64()))

    point = f"struct<_id: {kind}, n: bigint, point: binary, component: {kind}, trees: array<bigint>>"
    return leaves(members).mapInArrow(box, f"tree bigint, leaf bigint, points array<{point}>, top array<int>, least bigint")


def folded(points: list[bytes], width: int) -> np.ndarray:
    """The points with only ``width`` coordinates, as if their sets had been counted in so many groups."""
    return np.stack([np.frombuffer(p, np.uint16).reshape(-1, width).sum(axis=0, dtype=np.int32) for p in points])


def search(left: list[dict], right: list[dict], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of points from two leaves that the bound allows to be similar, and by how much they may be."""
    common = np.zeros((len(left), len(right)), np.int64)
    widths = [np.array([len(p["point"]) // 2 for p in side]) for side in (left, right)]
    for one in np.unique(widths[0]).tolist():
        for two in np.unique(widths[1]).tolist():
            # Sets of a width are more than half as large as the largest of it, so these sizes are too far apart.
            if 200 * min(one, two) < percent * max(one, two):
                continue
            rows, columns = np.flatnonzero(widths[0] == one), np.flatnonzero(widths[1] == two)
            a = folded([left[k]["point"] for k in rows], min(one, two))
            b = folded([right[k]["point"] for k in columns], min(one, two))
            for row, point in zip(rows, a):
                common[row, columns] = np.minimum(point, b).sum(axis=1)
    both = np.array([p["n"] for p in left])[:, None] + np.array([p["n"] for p in right])[None, :]
    i, j = np.nonzero((100 + percent) * common >= percent * both)
    return i, j, common[i, j] / (both[i, j] - common[i, j])


def spanning_pairs(points: list[dict], percent: int) -> tuple[list[tuple[int, int]], bool]:
    """The most promising pairs that together connect all points of a leaf that may be similar, and whether there are others."""
    i, j, may_be = search(points, points, percent)
    closeness = np.full((len(points), len(points)), -1.0)
    closeness[i, j] = may_be
    outside = np.ones(len(points), bool)
    best, partner = np.full(len(points), -1.0), np.zeros(len(points), np.int64)
    pairs = []
    for _ in points:
        nearest = int(np.where(outside, best, -2.0).argmax())
        if best[nearest] >= 0:
            pairs.append((int(partner[nearest]), nearest))
        outside[nearest] = False
        closer = closeness[nearest] > best
        best[closer], partner[closer] = closeness[nearest][closer], nearest
    return pairs, int((i < j).sum()) > len(pairs)


def first_pairs(members: DataFrame, percent: int) -> DataFrame:
    """For every leaf, a few pairs that connect its points if they are as similar as the bound allows.

    Rows hold a pair ``a`` and ``b``, or a ``tree`` in which there are more pairs to look at.
    """
    kind = members.schema["_id"].dataType

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, unfinished = set(), set()
            for tree, leaf, points in zip(batch.column("tree").to_pylist(), batch.column("leaf").to_pylist(), one_by_one(batch.column("points"))):
                found, more = spanning_pairs(points, percent)
                for x, y in found:
                    pairs.add(tuple(sorted((points[x]["_id"], points[y]["_id"]))))
                if more or leaf > 0:
                    unfinished.add(tree)
            yield as_pairs(pairs, unfinished, batch.schema.field("points").type.value_type.field("_id").type)

    return leaves(members).mapInArrow(look, pair_columns(kind.simpleString()))


def look_again(members: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs of points of a tree that may be similar and are not yet in one component.

    Without ``every``, only the most promising one for two components that meet in two leaves.
    Similar texts share many of their sequences and so many trees; a pair is
    looked at only in the first tree that both are in. Rows are as in ``first_pairs``.
    """
    kind = members.schema["_id"].dataType
    left = boxed_leaves(members)
    right = left.select(F.col("tree"), *(F.col(c).alias(f"{c}_b") for c in ("leaf", "points", "top", "least")))
    common = F.aggregate(F.zip_with("top", "top_b", lambda x, y: F.least(x, y)), F.lit(0).cast("bigint"), lambda total, x: total + x)
    near = (F.col("leaf") <= F.col("leaf_b")) & ((100 + percent) * common >= percent * (F.col("least") + F.col("least_b")))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, unfinished = set(), set()
            for tree, one, two in zip(batch.column("tree").to_pylist(), one_by_one(batch.column("points")), one_by_one(batch.column("points_b"))):
                i, j, may_be = search(one, two, percent)
                names, of_point = np.unique([p["component"] for p in one + two], return_inverse=True)
                left_name, right_name = of_point[i], of_point[len(one) + j]
                order = np.lexsort((j, i, -may_be))
                order = order[left_name[order] != right_name[order]]
                left_trees, right_trees = ([{t for t in p["trees"] if t < tree} for p in side] for side in (one, two))
                first = [left_trees[x].isdisjoint(right_trees[y]) for x, y in zip(i[order].tolist(), j[order].tolist())]
                order = order[np.array(first, bool)]
                if not every:
                    both = left_name[order] * len(names) + right_name[order]
                    best = np.unique(both, return_index=True)[1]
                    if len(best) < len(order):
                        unfinished.add(tree)
                    order = order[best]
                for x, y in zip(i[order].tolist(), j[order].tolist()):
                    pairs.add(tuple(sorted((one[x]["_id"], two[y]["_id"]))))
            yield as_pairs(pairs, unfinished, batch.schema.field("points").type.value_type.field("_id").type)

    return left.join(right, "tree").where(near).select("tree", "points", "points_b").mapInArrow(look, pair_columns(kind.simpleString()))


def remaining_pairs(members: DataFrame, percent: int, every: bool) -> DataFrame:
    """The pairs that ``look_again`` finds, without the trees that have more."""
    return look_again(members, percent, every).where("tree is null").select("a", "b")


def pair_columns(kind: str) -> str:
    return f"a {kind}, b {kind}, tree bigint"


def as_pairs(pairs: set[tuple], trees: set[int], kind: pa.DataType) -> pa.RecordBatch:
    ordered, after = sorted(pairs), [None] * len(trees)
    ends = [pa.array([p[k] for p in ordered] + after, kind) for k in (0, 1)]
    return pa.RecordBatch.from_arrays([*ends, pa.array([None] * len(pairs) + sorted(trees), pa.int64())], ["a", "b", "tree"])


def side_by_side(pairs: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Every pair with the columns of both its rows, called ``<column>_a`` and ``<column>_b``."""
    # Few rows are in any pair; only those are moved.
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct(), f"{name}-ids")
    paired = stored(rows.join(wanted, "_id", "left_semi"), name)
    for end in ("a", "b"):
        pairs = pairs.join(paired.select(F.col("_id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in rows.columns if c != "_id")), end)
    return pairs


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets may be similar by their sizes and parities."""
    kind = pairs.schema["a"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.add(*(batch.column(c).to_numpy() for c in ("n_a", "n_b")))
            apart = np.array([least_difference(x, y) for x, y in zip(*(batch.column(c).to_pylist() for c in ("parity_a", "parity_b")))], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * apart <= (100 - percent) * both))

    described = side_by_side(pairs, sets.select("_id", "n", "parity"), "paired-sets")
    return described.select("a", "b", "n_a", "n_b", "parity_a", "parity_b").mapInArrow(compare, f"a {kind}, b {kind}").distinct()


def verified(found: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar, found from the whole texts."""
    kind = found.schema["a"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(iter([whole]), "_text_a"):
                one, two = (shingles(text_column(batch, c), width) for c in ("_text_a", "_text_b"))
                similar = []
                for x, y in zip(one, two):
                    x, y = np.unique(x), np.unique(y)
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    similar.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
                yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    pairs = stored(found.where("a <> b").select("a", "b").distinct(), "pairs")
    likely = stored(plausible(pairs, sets, percent), "likely-pairs")
    with_both = side_by_side(likely, texts, "paired-texts")
    return with_both.select("a", "b", "_text_a", "_text_b").mapInArrow(compare, f"a {kind}, b {kind}").distinct()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it again, so that Spark knows its size."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """``id_column``, ``n_shingles`` and ``component_id`` of every row.

    ``n_shingles`` is the number of different sequences of ``width`` words;
    ``component_id`` is the smallest id that can be reached over texts that
    share at least ``percent`` in a hundred of their common set. A text with
    fewer words is a single sequence; a null text or one without words is
    linked with nothing. Rows with equal ids count as one document. Other
    columns are not looked at.

    No link is left out. Copies are compared once for all. Then the most
    promising pairs are compared, which connects large groups with few pairs,
    and at last all other pairs that still aren't connected. A tree is only
    looked at again if it has such pairs.
    """
    with small_batches(docs.sparkSession):
        texts = docs.select(F.col(id_column).alias("_id"), F.coalesce(text_column_name, F.lit("")).alias("_text"))
        kind = texts.schema["_id"].dataType.simpleString()
        sets = stored(describe_sets(texts, width, percent, kind), "shingle-sets")

        # Copies have the same digest; the smallest id speaks for them.
        filled = sets.where("n > 0")
        first = filled.groupBy("digest").agg(F.min("_id").alias("_first"))
        single = filled.groupBy("digest").agg(F.min("_id").alias("_id"), F.first("keys").alias("keys"))

        # All texts that share a sequence form a tree; the same texts form it only once.
        together = Window.partitionBy("key")
        shared = single.select("_id", F.explode("keys").alias("key")).select(
            "_id", F.count(F.lit(1)).over(together).alias("_n"), F.bit_xor(F.xxhash64("_id")).over(together).alias("tree")
        )
        trees = shared.where("_n > 1").groupBy("_id").agg(F.collect_set("tree").alias("trees"))
        points = filled.select("_id", "n", "point").distinct()
        placed = trees.join(points, "_id").withColumn("tree", F.explode("trees"))
        # Only the trees before its own tell whether a pair has met already.
        members = stored(placed.withColumn("trees", F.filter("trees", lambda t: t < F.col("tree"))), "shingle-trees")

        alone = members.withColumn("component", F.col("_id")).withColumn("trees", F.lit(None).cast("array<bigint>"))
        looked = stored(first_pairs(alone, percent), "first-pairs")
        found = connected_components(verified(looked, filled, texts, width, percent))
        looked = stored(look_again(still_open(members, looked, found), percent, every=False), "more-pairs")
        found = connected_components(as_links(found).union(verified(looked, filled, texts, width, percent)))
        last = stored(remaining_pairs(still_open(members, looked, found), percent, every=True), "last-pairs")
        found = connected_components(as_links(found).union(verified(last, filled, texts, width, percent)))

        named = with_component(first.select("digest", F.col("_first").alias("_id")), found).select("digest", "component")
        return sets.select("_id", "n", "digest").join(named, "digest", "left").select(
            F.col("_id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "_id").alias("component_id")
        )


def as_links(found: DataFrame) -> DataFrame:
    return found.select(F.col("node").alias("a"), F.col("component").alias("b"))


def still_open(members: DataFrame, looked: DataFrame, found: DataFrame) -> DataFrame:
    """Members of the trees that have more pairs to look at and whose texts aren't all connected."""
    unfinished = looked.where("tree is not null").select("tree").distinct()
    labelled = with_component(members.join(unfinished, "tree", "left_semi"), found)
    split = labelled.groupBy("tree").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low <> _high")
    return labelled.join(split.select("tree"), "tree", "left_semi")


def with_component(df: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``component`` by ``_id``: the one found, or the row's own id."""
    own: Column = F.coalesce("component", "_id")
    return df.join(found.withColumnRenamed("node", "_id"), "_id", "left").withColumn("component", own)
