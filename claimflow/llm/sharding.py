"""Dealing documents to a fixed number of shards of near-equal size, equal texts together.

Groups of equal texts are packed best-fit-decreasing: the largest group first,
each into the fullest shard that still has room.  Groups of one size follow
each other into the same shard until it is full, so they are packed as runs.
The shard capacity is the smallest one found for which the wanted number of
shards is enough.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.ranking import rank_in_groups


class RoomTree:
    """Balanced search tree (a treap) of shards keyed by their remaining room."""

    def __init__(self) -> None:
        self._root: list | None = None
        self._random = random.Random(0)

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """Nodes below ``key``, and the rest; a node is [key, priority, left, right]."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _merge(self, a: list | None, b: list | None) -> list | None:
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b

    def add(self, room: int, shard: int) -> None:
        left, right = self._split(self._root, (room, shard))
        self._root = self._merge(self._merge(left, [(room, shard), self._random.random(), None, None]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, shard) with the least room of at least ``size``."""
        left, right = self._split(self._root, (size, -1))
        node = right
        while node and node[2]:
            node = node[2]
        if node:
            _, right = self._split(right, (node[0][0], node[0][1] + 1))
        self._root = self._merge(left, right)
        return node[0] if node else None


def best_fit(sizes: list[tuple[int, int]], capacity: int, most: int | None = None) -> list[tuple[int, int, int, int]] | None:
    """Shards of groups given as (size, number of groups), in that order.

    Returns runs (size, first, end, shard): the groups of that size from
    number ``first`` up to, but not including, ``end``.  None if ``most``
    shards don't hold them.
    """
    tree, shards, runs = RoomTree(), 0, []
    for size, count in sizes:
        first = 0
        while first < count:
            found = tree.take_tightest(size)
            if found is None:
                if size > capacity or shards == most:
                    return None
                found, shards = (capacity, shards), shards + 1
            room, shard = found
            end = min(count, first + room // size)
            tree.add(room - (end - first) * size, shard)
            runs.append((size, first, end, shard))
            first = end
    return runs


def pack(sizes: dict[int, int], n_shards: int) -> list[tuple[int, int, int, int]]:
    """Runs of :func:`best_fit` for ``{size: number of groups}``, under the smallest capacity found."""
    ordered = sorted(sizes.items(), reverse=True)
    if not ordered:
        return []
    largest = ordered[0][0]
    low = max(largest, -(-sum(size * count for size, count in ordered) // n_shards))
    high = low + largest  # always enough: were every shard fuller than low, they would hold more than all
    found = best_fit(ordered, high, n_shards)
    while low < high:
        middle = (low + high) // 2
        tried = best_fit(ordered, middle, n_shards)
        if tried is None:
            low = middle + 1
        else:
            high, found = middle, tried
    return found


def shard_documents(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """Shard and slot of every document, shards near equal in bytes.

    A document's size is the UTF-8 bytes of its text plus one.  Documents with
    equal texts share a shard.  The packing sees one row per distinct group
    size; as distinct sizes add up to no more than the corpus, these are fewer
    than the root of twice its bytes.  A group larger than a fair share is not
    split: it gets a shard whose size sets the capacity.

    Slots count from 0 within a shard without gaps.  A null text is sized
    like an empty one and has the checksum 0, and both go together.  Repeated
    rows each get their own slot; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    groups = sized.groupBy("text_key").agg(F.sum("size").alias("group_size"))
    counts = {r.group_size: r["count"] for r in groups.groupBy("group_size").count().collect()}
    runs = docs.sparkSession.createDataFrame(pack(counts, n_shards), "run_size long, first long, end long, shard int")
    numbered = rank_in_groups(groups, ["group_size"], F.col("text_key"), "number")
    in_run = (F.col("group_size") == F.col("run_size")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end"))
    placed = (sized.join(numbered.join(runs, in_run).select("text_key", "shard"), "text_key")
              .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard"))
    return (rank_in_groups(placed, ["shard"], F.col("doc_id"), "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
