"""Shared steps of the operators that remove passages occurring elsewhere in the corpus.

Rows that describe a place in a document carry ``id`` and ``place``.  ``id``
is the document's id, and ``place`` packs a short hash of the text with the
position, which tells documents apart whose ids repeat.  ``run`` is the number
of consecutive places already known to repeat, or 0 for one still to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NO_ID = -(1 << 63)
POSITION_BITS = 40
PLACE_TYPES = "key long, id long, place long, run int"
BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and its inverse modulo 2 ** 64, for i below ``n``."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive codes (random-looking 64-bit numbers).

    Differences of one running sum give all windows at once.  Two different
    windows get the same hash with a probability of about 2 ** -64.
    """
    n = len(codes) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers, out=sums[1:])
    hashed = (sums[length:] - sums[:n]) * inverse[:n]
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    return hashed ^ hashed >> np.uint64(32)


def identified(docs: DataFrame) -> DataFrame:
    """``id, text_key, text`` of every document; columns without nulls, so that all joins share one shuffle."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64("text").bitwiseAND(F.lit(0xFFFFF)).alias("text_key"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def pack_places(text_keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return text_keys << POSITION_BITS | positions


def repeats_in_batch(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted ``keys``: whether each is the first of its value, and whether its value repeats."""
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    last = np.ones(len(keys), bool)
    last[:-1] = first[1:]
    return first, ~(first & last)


def place_rows(keys: np.ndarray, ids: np.ndarray, places: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
    """Rows to compare by key; rows already known to repeat get a key of their own, which spreads them."""
    keys = np.where(runs > 0, places * 0x5851F42D4C957F2D + ids, keys.view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids), pa.array(places), pa.array(runs.astype(np.int32))],
                                      names=["key", "id", "place", "run"])


def one_per_key(keys: np.ndarray, ids: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A batch's places, with one row per key that must still be compared with other batches.

    That row stands for all equal keys of the batch, so a passage shared by
    any number of documents makes one row per batch.  Where a key repeats
    within the batch, all its places are known to repeat and say so.
    """
    order = np.argsort(keys, kind="stable")
    first, repeats = repeats_in_batch(keys[order])
    for chosen, run in ((first, 0), (repeats, 1)):
        at = np.sort(order[chosen])  # rows of a document side by side compress to less in the shuffle
        yield place_rows(keys[at], ids[at], places[at], np.full(len(at), run))


def by_document(places: DataFrame, *columns: str) -> DataFrame:
    """Places gathered per document: ``at`` lists (position, columns...), bounded by the document's length."""
    position = F.col("place").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int").alias("position")
    return (places.groupBy("id", F.shiftright("place", POSITION_BITS).alias("text_key"))
            .agg(F.collect_list(F.struct(position, *columns)).alias("at")))


def among_all(value: Column, key: str) -> Column:
    """An aggregate over all rows with the same ``key``."""
    return value.over(Window.partitionBy(key))


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the ranges."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(ends, n), -1)
    return np.cumsum(edges[:-1]) > 0
