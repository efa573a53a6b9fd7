"""Removing every long byte string that occurs more than once, with suffix arrays.

A corpus is too large for one suffix array, so it is cut into shards that
hold all copies of a string together.  Every window of bytes has an anchor,
the smallest hash of the short strings in it, which depends on the window
alone.  Consecutive windows with one anchor make a segment, and the segments
of an anchor go to one shard.  Anchors that occur once need no sorting.  In
each shard the suffix array tells which windows repeat.

A common line is the anchor of as many different segments as texts have it.
The windows of such crowded anchors go by the hash of the whole window
instead, so equal ones still meet while the others spread over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.passages import (NO_ID, PLACE_TYPES, among_all, by_document, covered, identified, one_per_key,
                                    pack_places, window_hashes)
from claimflow.llm.suffix_sort import SuffixSorter

SEPARATOR = b"\xff"  # in no UTF-8 text
ANCHOR_BYTES = 32
SEGMENT_NAMES = ["key", "id", "place", "run", "content"]
SEGMENT_TYPES = "key long, id long, place long, run int, content binary"
NO_ANCHORS = np.zeros(0, np.uint64)
BYTE_CODES = np.random.default_rng(0).integers(1 << 63, size=256, dtype=np.uint64)


def short_hashes(data: bytes, window: int) -> np.ndarray:
    """Hashes of the short strings that are candidates for anchors, by position."""
    return window_hashes(BYTE_CODES[np.frombuffer(data, np.uint8)], min(ANCHOR_BYTES, window))


def segments(data: bytes, window: int, crowded: np.ndarray = NO_ANCHORS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window start and number of windows of every segment of a text.

    Each window of the ``crowded`` anchors, which are sorted, is a segment of
    its own with its own hash as anchor.
    """
    n = len(data) - window + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = short_hashes(data, window)
    width, reach = len(least) - n + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:n], least[width - reach:width - reach + n])
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    runs = np.diff(starts, append=n)
    if len(crowded):
        nearest = np.minimum(np.searchsorted(crowded, least[starts]), len(crowded) - 1)
        alone = np.repeat(crowded[nearest] == least[starts], runs)
        if alone.any():
            whole = window_hashes(BYTE_CODES[np.frombuffer(data, np.uint8)], window)
            starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]) | alone)
            least = np.where(alone, whole, least)
            runs = np.diff(starts, append=n)
    return least[starts], starts, runs


def self_repeats(data: bytes, anchors: np.ndarray, window: int) -> np.ndarray:
    """Whether the text holds an anchor at more than one position."""
    if not len(anchors):
        return np.zeros(0, bool)
    hashed = np.sort(short_hashes(data, window))
    return np.searchsorted(hashed, anchors, "right") - np.searchsorted(hashed, anchors) > 1


def crowded_anchors(texts: DataFrame, window: int, most: int, enough: int = 500) -> np.ndarray:
    """Sorted anchors with more than about ``most`` different segments.

    They only decide where windows are compared, so a sample of the texts will
    do: one that has about ``enough`` segments of an anchor at the limit.
    Texts that could crowd an anchor on their own are all looked at.
    """
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                data = text.encode()
                anchors, starts, runs = segments(data, window)
                found = [data[s:s + r + window - 1] for s, r in zip(starts.tolist(), runs.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(found, pa.binary())],
                                                 names=["key", "content"])

    every = max(most // enough, 1)
    sample = texts.where((F.pmod(F.xxhash64("id", "text_key"), F.lit(every)) == 0)
                         | (F.octet_length("text") > most * window))
    counts = (sample.select("text").mapInArrow(contents, "key long, content binary")
              .select("key", F.xxhash64("content").alias("content")).distinct().groupBy("key").count())
    found = [r.key for r in counts.where(F.col("count") * every > most).select("key").collect()]
    return np.sort(np.array(found, np.int64).view(np.uint64))


def anchor_rows(batches: Iterator[pa.RecordBatch], window: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Places of the segments of a batch of documents, by anchor."""
    for batch in batches:
        keys, ids, places = [], [], []
        for doc_id, text_key, text in zip(*(c.to_pylist() for c in batch.columns)):
            data = text.encode()
            anchors, starts, _ = segments(data, window, crowded)
            # Where a text repeats itself at once, one segment can hold its anchor twice: list it twice.
            again = self_repeats(data, anchors, window)
            anchors, starts = np.append(anchors, anchors[again]), np.append(starts, starts[again])
            keys.append(anchors)
            ids.append(np.full(len(starts), doc_id, np.int64))
            places.append(pack_places(np.int64(text_key), starts))
        if keys:
            yield from one_per_key(*map(np.concatenate, (keys, ids, places)))


def segment_rows(batches: Iterator[pa.RecordBatch], window: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Segments with shared anchors and their bytes.

    Equal segments of a batch repeat as a whole: their places come without
    bytes, and the bytes come once without a place, for others to match.
    """
    for batch in batches:
        seen: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
        for doc_id, text_key, text, at in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
            data = text.encode()
            anchors, starts, runs = segments(data, window, crowded)
            shared = np.isin(starts, at.values.field("position").to_numpy())
            for key, start, run in zip(anchors[shared].view(np.int64).tolist(), starts[shared].tolist(), runs[shared].tolist()):
                place = (doc_id, text_key << 40 | start)
                seen.setdefault((key, data[start:start + run + window - 1]), []).append(place)
        rows = []
        for (key, content), places in seen.items():
            run = len(content) - window + 1
            if len(places) == 1:
                rows.append((key, *places[0], run, content))
            else:
                rows.append((key, None, None, run, content))
                rows += [((place * 0x9E3779B1 + doc_id) % (1 << 62), doc_id, place, run, None) for doc_id, place in places]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5,
                                            (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
            names=SEGMENT_NAMES)


def repeated_ranges(contents: list[bytes], window: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of the distinct contents, start and length of the runs of windows that occur again in any of them."""
    text = np.frombuffer(SEPARATOR.join(contents) + SEPARATOR, np.uint8)
    found = SuffixSorter(text, window).repeated()
    out, at = [], 0
    for content in contents:
        inside = np.concatenate([[0], found[at:at + len(content) - window + 1], [0]]).astype(np.int8)
        change = np.flatnonzero(np.diff(inside))
        out.append((change[::2], change[1::2] - change[::2]))
        at += len(content) + 1
    return out


def shard_rows(batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of the segments of a partition, which come sorted by anchor.

    Anchors are put together into shards of about ``shard_bytes``; one anchor
    is never cut, as crowded ones were spread before.  A segment with an equal copy repeats as
    a whole, so it is sorted only where other segments have its anchor.
    """
    shard: dict[bytes, list[tuple[int, int]]] = {}  # places of the contents to sort
    alike: dict[bytes, list[tuple[int, int]]] = {}  # the same for the anchor being read
    copied: set[bytes] = set()
    whole: list[tuple[int, int, int]] = []
    size, last = 0, None

    def result(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            list(zip(*found)) or [()] * 3, (pa.int64(), pa.int64(), pa.int32()))], names=["id", "place", "run"])

    def close_anchor() -> None:
        """Report the copied segments of an anchor, and put it into the shard if any others are left."""
        nonlocal size
        whole.extend((doc_id, place, len(content) - window + 1) for content in copied for doc_id, place in alike[content])
        if len(alike) > 1 or not copied:
            shard.update((content, [] if content in copied else places) for content, places in alike.items())
            size += sum(map(len, alike))
        alike.clear()
        copied.clear()

    def solve() -> pa.RecordBatch:
        nonlocal size
        found = [(doc_id, place + start, run)
                 for places, ranges in zip(shard.values(), repeated_ranges(list(shard), window) if shard else [])
                 for doc_id, place in places for start, run in zip(*(r.tolist() for r in ranges))]
        shard.clear()
        size = 0
        return result(found)

    for batch in batches:
        known = batch.filter(pa.compute.is_null(batch.column("content")))
        yield known.select(["id", "place", "run"])
        rows = batch.filter(pa.compute.is_valid(batch.column("content")))
        for key, doc_id, place, content in zip(*(rows.column(c).to_pylist() for c in ("key", "id", "place", "content"))):
            if key != last:
                close_anchor()
                if size > shard_bytes:
                    yield solve()
                last = key
            if content in alike or place is None:
                copied.add(content)
            places = alike.setdefault(content, [])
            if place is not None:
                places.append((doc_id, place))
        yield result(whole)
        whole.clear()
    close_anchor()
    yield result(whole)
    yield solve()


def kept_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Sizes and the digest of what stays, given the repeated windows of every document."""
    for batch in batches:
        out = []
        for doc_id, text, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            data, removed, spans = text.encode(), 0, 0
            n = len(data)
            if found.is_valid:
                at, run = (found.values.field(c).to_numpy() for c in ("position", "run"))
                gone = covered(at, at + run - 1 + window, n)
                removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append((None if doc_id == NO_ID else doc_id, n, removed, spans, hashlib.sha256(data).hexdigest(), data))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 6, types)],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_strings(docs: DataFrame, window: int = 200, shard_bytes: int = 4 << 20) -> DataFrame:
    """Every document without the bytes in strings that occur more than once in the corpus.

    A byte goes if it is covered by a string of ``window`` bytes that also
    starts anywhere else, in the same document or another; overlaps count.
    Strings are judged on the input, so all their copies go.  Texts are
    UTF-8, and matches never cross documents.  ``kept`` holds the remaining
    bytes, which may end inside a character, and ``kept_sha256`` their digest.

    Null texts are empty, a null doc_id is kept, repeated rows are copies of
    each other, and other columns are ignored.
    """
    texts = identified(docs)
    crowded = crowded_anchors(texts, window, most=shard_bytes // window)
    anchors = texts.mapInArrow(lambda b: anchor_rows(b, window, crowded), PLACE_TYPES)
    shared = by_document(anchors.withColumn("n", among_all(F.count("*"), "key")).where("run > 0 or n > 1"))
    found = (texts.join(shared, ["id", "text_key"]).select("id", "text_key", "text", "at")
             .mapInArrow(lambda b: segment_rows(b, window, crowded), SEGMENT_TYPES)
             .repartition("key").sortWithinPartitions("key")
             .mapInArrow(lambda b: shard_rows(b, window, shard_bytes), "id long, place long, run int"))
    return (texts.join(by_document(found, "run"), ["id", "text_key"], "left").select("id", "text", "at")
            .mapInArrow(lambda b: kept_rows(b, window), "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                                        "kept_sha256 string, kept binary"))
