"""Splitting a corpus into shards of equal size without separating equal texts.

All documents with the same text form a group. Groups are placed by best fit,
largest first: each goes into the fullest shard that still has room for it.
Groups of the same size are placed together, so the work depends on the number
of different sizes and not on that of the documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.ranks import rank_within

Placement = tuple[int, int, int]


def best_fit(sizes: dict[int, int], capacity: int) -> list[Placement]:
    """Place ``sizes`` (size: number of groups) into shards of ``capacity``, opening as few as best fit can.

    Returns size, number of groups and shard. The room left in the shards is
    kept in order, so the tightest shard is found by bisection.

    >>> best_fit({6: 1, 5: 1, 4: 2}, 10)
    [(6, 1, 0), (5, 1, 1), (4, 1, 0), (4, 1, 1)]
    """
    rooms: list[tuple[int, int]] = []
    placed = []
    for size in sorted(sizes, reverse=True):
        left = sizes[size]
        while left:
            at = bisect_left(rooms, (size, -1))
            room, shard = rooms.pop(at) if at < len(rooms) else (capacity, len(rooms))
            fits = min(left, room // size)
            if not fits:
                raise ValueError(f"a group of size {size} is larger than a shard of {capacity}")
            insort(rooms, (room - fits * size, shard))
            placed.append((size, fits, shard))
            left -= fits
    return placed


def balance(sizes: dict[int, int], shards: int) -> list[Placement]:
    """Best fit into at most ``shards`` shards of the smallest capacity that is enough.

    A group larger than an equal share gets a shard of its own, and the others
    share the rest.
    """
    rest = {s: n for s, n in sizes.items() if n}
    own: list[Placement] = []
    while rest and len(own) < shards - 1 and max(rest) * (shards - len(own)) > sum(s * n for s, n in rest.items()):
        largest = max(rest)
        own.append((largest, 1, len(own)))
        rest[largest] -= 1
        rest = {s: n for s, n in rest.items() if n}
    if not rest:
        return own
    free, total = shards - len(own), sum(s * n for s, n in rest.items())
    low, high = max(max(rest), -(-total // free)), total
    while low < high:
        middle = (low + high) // 2
        if max(shard for *_, shard in best_fit(rest, middle)) < free:
            high = middle
        else:
            low = middle + 1
    return own + [(size, n, shard + len(own)) for size, n, shard in best_fit(rest, low)]


def shard_documents(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """``id_column``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the UTF-8 length of the text plus one, ``slot`` counts from 0
    within the shard. Shards have nearly equal sums of ``size``, unless a group
    of equal texts alone is larger. Null texts count as empty. Every row gets a
    place, also those with equal ids. Other columns are not looked at; an empty
    table gives no rows.
    """
    text = F.coalesce(F.col(text_column_name), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("_id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("_content"),
    )
    groups = rows.groupBy("_content").agg(F.sum("size").alias("_bytes"))
    ranked = rank_within(groups, "_bytes", ["_content"], "_rank").checkpoint()

    # One row per size; there are at most as many sizes as the root of twice the corpus in bytes.
    sizes = {r["_bytes"]: r["n"] for r in ranked.groupBy("_bytes").agg(F.count(F.lit(1)).alias("n")).collect()}
    taken: dict[int, int] = {}
    places = []
    for size, n, shard in balance(sizes, shards):
        first = taken.get(size, 0)
        places.append((size, first, first + n - 1, shard))
        taken[size] = first + n
    table = docs.sparkSession.createDataFrame(places, "_bytes bigint, _first bigint, _last bigint, shard int")
    of_group = ranked.join(table, "_bytes").where(F.col("_rank").between(F.col("_first"), F.col("_last")))
    placed = rows.join(of_group.select("_content", "shard"), "_content").drop("_content")
    numbered = rank_within(placed, "shard", ["_id", "text_crc32", "size"], "slot")
    return numbered.select(F.col("_id").alias(id_column), "size", "text_crc32", "shard", "slot")
