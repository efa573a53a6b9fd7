"""Removing word passages that an earlier document already has, by difference-cover anchors.

Short runs of words are hashed only where their position in the document,
modulo a period, lies in a difference cover.  For any two positions some
common shift moves both into the cover, so two documents that share a long
enough passage also share an anchor inside it.  Around shared anchors, and
nowhere else, whole windows are hashed and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.passages import (NO_ID, PLACE_TYPES, among_all, by_document, covered, identified, one_per_key,
                                    pack_places, place_rows, repeats_in_batch, window_hashes)

#: Every number modulo PERIOD is a difference of two of these.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)


def word_codes(text: str) -> np.ndarray:
    """64-bit hash of every word; words are split at ASCII white space."""
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def anchor_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Anchors of a batch of documents: hashes of short word runs at the cover positions."""
    length = window - PERIOD + 1
    in_cover = np.isin(np.arange(PERIOD), COVER)
    for batch in batches:
        keys, ids, places = [], [], []
        for doc_id, text_key, text in zip(*(c.to_pylist() for c in batch.columns)):
            codes = word_codes(text)
            if len(codes) < window or doc_id == NO_ID:
                continue
            hashed = window_hashes(codes, length)
            at = np.flatnonzero(np.resize(in_cover, len(hashed)))
            keys.append(hashed[at])
            ids.append(np.full(len(at), doc_id, np.int64))
            places.append(pack_places(np.int64(text_key), at))
        if keys:
            yield from one_per_key(*map(np.concatenate, (keys, ids, places)))


def window_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Whole windows around shared anchors.

    A window that a smaller document of the same batch has is known to
    repeat; runs of such windows make one row.  Others must be compared.
    """
    reach = PERIOD - 1
    for batch in batches:
        keys, ids, places = [], [], []
        columns = [c.to_pylist() for c in batch.columns[:3]]
        anchors = batch.column(3)
        for doc_id, text_key, text, at in zip(*columns, anchors):
            hashed = window_hashes(word_codes(text), window)
            at = at.values.field("position").to_numpy()
            near = np.flatnonzero(covered(np.maximum(at - reach, 0), at + 1, len(hashed) + reach)[:len(hashed)])
            keys.append(hashed[near])
            ids.append(np.full(len(near), doc_id, np.int64))
            places.append(pack_places(np.int64(text_key), near))
        if not keys:
            continue
        key, doc, place = map(np.concatenate, (keys, ids, places))
        order = np.lexsort((doc, key))
        first, _ = repeats_in_batch(key[order])
        least = np.empty_like(doc)
        least[order] = doc[order][first][np.cumsum(first) - 1]
        known = doc > least
        yield place_rows(key[~known], doc[~known], place[~known], np.zeros((~known).sum()))
        order = np.lexsort((place[known], doc[known]))
        doc, place = doc[known][order], place[known][order]
        start = np.ones(len(doc), bool)
        start[1:] = (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)
        at = np.flatnonzero(start)
        runs = np.diff(np.append(at, len(doc)))
        yield place_rows(np.zeros(len(at), np.uint64), doc[at], place[at], runs)


def kept_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Word counts and the digest of what stays, given the removed windows of every document."""
    for batch in batches:
        out = []
        for doc_id, text, removed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            words = text.encode().split()
            n = len(words)
            if removed.is_valid:
                at, run = (removed.values.field(c).to_numpy() for c in ("position", "run"))
                words = [w for w, gone in zip(words, covered(at, at + run - 1 + window, n)) if not gone]
            kept = b" ".join(words)
            out.append((None if doc_id == NO_ID else doc_id, n, n - len(words), hashlib.sha256(kept).hexdigest(),
                        kept.decode()))
        columns = list(zip(*out)) or [()] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every document without the passages that a document with a smaller doc_id has.

    A word goes if it is covered by ``window`` consecutive words that also
    start in a smaller document.  Windows are judged on the input, so a
    passage stays in its first document.  ``kept_text`` is the rest, joined by
    single blanks, and ``kept_sha256`` its digest.

    Null texts have no words.  Documents with a null doc_id are neither
    before nor after others: they stay whole and remove nothing.  Repeated
    rows with one doc_id don't remove each other.  Other columns are ignored.
    """
    if window <= PERIOD:
        raise ValueError(f"a window must be longer than {PERIOD} words")
    texts = identified(docs)
    anchors = texts.mapInArrow(lambda b: anchor_rows(b, window), PLACE_TYPES)
    shared = by_document(anchors.withColumn("n", among_all(F.count("*"), "key")).where("run > 0 or n > 1"))
    windows = (texts.join(shared, ["id", "text_key"]).select("id", "text_key", "text", "at")
               .mapInArrow(lambda b: window_rows(b, window), PLACE_TYPES))
    repeated = windows.withColumn("least", among_all(F.min("id"), "key")).where("run > 0 or least < id")
    removed = by_document(repeated.withColumn("run", F.greatest("run", F.lit(1))), "run")
    return (texts.join(removed, ["id", "text_key"], "left").select("id", "text", "at")
            .mapInArrow(lambda b: kept_rows(b, window), "doc_id long, n_words long, n_removed long, "
                                                        "kept_sha256 string, kept_text string"))
