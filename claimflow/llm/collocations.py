"""Phrases whose words stand together more often than chance, per language.

Only the longest windows are counted: every word with the words that follow it
in its piece of text, padded where the piece ends.  All shorter phrases are
prefixes of these windows, so their counts are sums over longer ones, which
Spark's ROLLUP gives in one go.

Most long windows occur once.  A window below the wanted count can't be a
phrase, so before the ROLLUP it gives up its last word and adds to the window
that is left; the sums of all prefixes stay the same.  This is decided once per
length, longest first, where all rows of a window have met.  Until then windows
travel in blocks of packed numbers with their own small vocabulary, several
thousand to a row.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.components import write_and_read

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
TO_DOTS = bytes.maketrans(SEPARATORS, b"." * len(SEPARATORS))
BREAK = 0  # the number of a separator, and of a missing word at the end of a window
BLOCKS = pa.schema({"lang": pa.string(), "bucket": pa.int64(), "length": pa.int32(), "done": pa.bool_(),
                    "n": pa.int64(), "word_bytes": pa.int64(), "data": pa.binary()})
BLOCK_TYPES = "lang string, bucket long, length int, done boolean, n long, word_bytes long, data binary"


class Vocabulary(dict):
    """Numbers words in the order in which they are first looked up, after separators (0) and the common words."""

    def __init__(self, common: list[bytes]) -> None:
        super().__init__(zip([b".", *common], range(len(common) + 1)))

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def padded_windows(numbers: np.ndarray, longest: int) -> np.ndarray:
    """One column per word of a text: the word and those after it, up to the next separator."""
    n = len(numbers)
    ahead = np.concatenate([numbers, np.zeros(longest, np.int32)])
    windows = np.stack([ahead[k:k + n] for k in range(longest)])
    for before, row in zip(windows, windows[1:]):
        row[before == BREAK] = BREAK
    return windows[:, windows[0] != BREAK]


def sum_equal(windows: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``windows`` (numbers below ``size``) in order, with the sums of their ``counts``."""
    if not windows.size:  # no words left: everything is one empty window
        return windows[:, :1], counts.sum(axis=1, keepdims=True)
    key = windows[0].astype(np.int64)
    for row in windows[1:]:
        if int(key.max()) >= (1 << 62) // size:
            key = np.unique(key, return_inverse=True)[1]
        key *= size
        key += row
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    del key
    return windows[:, order[first]], np.stack([np.add.reduceat(row[order], first) for row in counts])


def blocks_of(lang: str, windows: np.ndarray, counts: np.ndarray, words: list[bytes], n_common: int, n_buckets: int,
              done: bool = False) -> Iterator[dict]:
    """The windows packed by bucket, equal windows in equal buckets, each with the less common words that it uses."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    mixed = np.zeros(windows.shape[1], np.uint64)
    for row in windows:
        mixed = (mixed ^ hashes[row]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    bucket = (mixed % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(part):
            own = windows[:, part]
            used = np.zeros(len(words), bool)
            used[own.ravel()] = True
            used[:n_common + 1] = True
            renumbered = (np.cumsum(used) - 1)[own].astype(np.int32)
            text = b" ".join([words[i] for i in np.flatnonzero(used)[n_common + 1:]])
            data = text + by_byte(renumbered) + by_byte(counts[:, part])
            yield {"lang": lang, "bucket": int(bucket[part[0]]), "length": len(windows), "done": done, "n": len(part),
                   "word_bytes": len(text), "data": pa.compress(data, "zstd", asbytes=True)}


def by_byte(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which compresses to much less."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(block: dict) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words (without the common ones), windows and counts of a block."""
    length, n, at = block["length"], block["n"], block["word_bytes"]
    middle, end = at + 4 * length * n, at + (4 * length + 16) * n
    data = pa.decompress(block["data"], end, "zstd", asbytes=True)

    def numbers(start: int, stop: int, kind: type) -> np.ndarray:
        planes = np.frombuffer(data, np.uint8, stop - start, start).reshape(np.dtype(kind).itemsize, -1)
        return np.ascontiguousarray(planes.T).view(kind).reshape(-1, n)

    return data[:at].split(), numbers(at, middle, np.int32), numbers(middle, end, np.int64)


def common_words(docs: DataFrame, size: int, most: int = 1 << 16, sample_bytes: int = 1 << 24) -> list[bytes]:
    """Up to ``most`` frequent words of a few texts, most frequent first.

    They only save space in blocks.  Any list gives the same counts, so about
    ``sample_bytes`` of all ``size`` bytes are enough.
    """
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) <= (1 << 20) * sample_bytes // max(size, 1)
    lowered = F.translate(F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    words = docs.where(chosen).select(F.explode(F.split(lowered, r"[.,;:!?\x09-\x0D\x20]+")).alias("word"))
    top = words.where("word <> ''").groupBy("word").count().orderBy(F.col("count").desc(), "word").limit(most)
    return [r.word.encode() for r in top.collect()]


def count_windows(docs: DataFrame, longest: int, common: list[bytes], n_buckets: int, words_at_once: int = 1 << 20) -> DataFrame:
    """Blocks of the longest windows of all texts, equal ones counted per ``words_at_once`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, texts, n = Vocabulary(common), defaultdict(list), 0

        def flush() -> Iterator[pa.RecordBatch]:
            words = list(vocabulary)
            for lang, numbers in texts.items():
                windows = padded_windows(np.concatenate(numbers), longest)
                ones = np.ones((1, windows.shape[1]), np.int64)
                windows, counts = sum_equal(windows, ones, len(words)) if windows.size else (windows, ones)
                del ones
                yield from packed(blocks_of(lang, windows, np.repeat(counts, 2, axis=0), words, len(common), n_buckets))

        for batch in batches:
            for lang, text in zip(*batch.columns):  # one text at a time: a list of them would be a second copy
                lang, text = lang.as_py(), text.as_py()
                found = text.encode().lower().translate(TO_DOTS).replace(b".", b" . ").split()
                texts[lang].append(vocabulary.numbers([*found, b"."]))
                n += len(found)
                if n >= words_at_once:
                    yield from flush()
                    vocabulary, texts, n = Vocabulary(common), defaultdict(list), 0
        yield from flush()

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), text).mapInArrow(run, BLOCK_TYPES)


def packed(blocks: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """The blocks as they are, one row each."""
    for block in blocks:
        yield pa.RecordBatch.from_pylist([block], BLOCKS)


def spelled_out(blocks: Iterator[dict], longest: int, common: list[bytes], most: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """``lang, w1, w2 ..., n`` for every window of the blocks, ``most`` at a time; missing words are ''."""
    names = ["lang", *(f"w{k + 1}" for k in range(longest)), "n"]
    shared = pa.array(["", *(w.decode() for w in common)])
    for block in blocks:
        words, windows, counts = unpack(block)
        spelled = pa.concat_arrays([shared, pa.array([w.decode() for w in words], pa.string())])
        for start in range(0, counts.shape[1], most):
            n = counts[1, start:start + most]
            columns = [spelled.take(pa.array(row[start:start + most])) for row in windows]
            columns += [pa.repeat("", len(n))] * (longest - len(columns))
            yield pa.RecordBatch.from_arrays([pa.repeat(block["lang"], len(n)), *columns, pa.array(n)], names=names)


def shorten_rare(blocks: DataFrame, least: int, common: list[bytes], n_buckets: int,
                 write: Callable[[Iterator[dict]], Iterator[pa.RecordBatch]] = packed, types: str = BLOCK_TYPES) -> DataFrame:
    """Take the last word from every window that occurs less than ``least`` times.

    All blocks of a bucket meet, and so all rows of a window.  A window has two
    counts: how often it occurs, and how many of these occurrences no longer
    window has kept for itself.  Windows that stay are done.

    Blocks are unpacked one by one into arrays made for the whole bucket, as a
    second copy of a bucket would be most of the memory of a task.  ``write``
    makes the rows of the result, of the given ``types``, in the same Python
    process: a further step over the blocks would keep a second one beside it.
    """

    def shortened(rows: list[dict]) -> Iterator[dict]:
        yield from (r for r in rows if r["done"])
        lang, todo = rows[0]["lang"], [r for r in rows if not r["done"]]
        if todo:
            vocabulary, shared = Vocabulary(common), np.arange(len(common) + 1, dtype=np.int32)
            total, at = sum(r["n"] for r in todo), 0
            windows, counts = np.empty((todo[0]["length"], total), np.int32), np.empty((2, total), np.int64)
            for words, own, n in map(unpack, todo):
                end = at + n.shape[1]
                np.take(np.concatenate([shared, vocabulary.numbers(words)]), own, out=windows[:, at:end], mode="clip")
                counts[:, at:end] = n
                at = end
            words = list(vocabulary)
            found, n = sum_equal(windows, counts, len(words))
            del windows, counts, vocabulary
            stays = (n[0] >= least) & (found[-1] != BREAK)
            kept = stays & (n[1] > 0)
            yield from blocks_of(lang, found[:, kept], n[:, kept], words, len(common), n_buckets, done=True)
            n[1, stays] = 0
            found, n = sum_equal(found[:-1], n, len(words))
            yield from blocks_of(lang, found, n, words, len(common), n_buckets, done=not len(found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from write(shortened([row for batch in batches for row in batch.to_pylist()]))

    return blocks.groupBy("lang", "bucket").applyInArrow(run, types)


def phrase_counts(docs: DataFrame, longest: int, least: int, bucket_bytes: int = 16 << 20) -> DataFrame:
    """``lang, words, n`` for every phrase of up to ``longest`` words that occurs ``least`` times or more.

    The empty phrase stands for all words of a language.  The number of
    buckets grows with the texts, so that each holds the windows of about
    ``bucket_bytes`` of them.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    n_buckets = size // bucket_bytes + 1
    common = common_words(docs, size)
    blocks = count_windows(docs, longest, common, n_buckets)
    for _ in range(longest - 1):
        blocks = shorten_rare(blocks, least, common, n_buckets)
    names = [f"w{k + 1}" for k in range(longest)]
    types = ", ".join(["lang string", *(f"{w} string" for w in names), "n long"])
    windows = shorten_rare(blocks, least, common, 1, partial(spelled_out, longest=longest, common=common), types)
    sums = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    words = F.filter(F.array(*names), lambda w: w != "")
    whole = F.size(words) == longest - F.bit_count("summed")
    return (sums.where(F.col("lang").isNotNull() & whole).select("lang", words.alias("words"), "n")
            .where((F.col("n") >= least) | (F.size("words") == 0)))


def weakest_cut(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Candidates with their lowest score over all cuts in two, and the counts ``l`` and ``r`` of both parts."""
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("first"),
                       F.slice("words", F.col("k") + 1, F.size("words")).alias("rest"))
    left = phrases.select("lang", F.col("words").alias("first"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("words").alias("rest"), F.col("n").alias("r"))
    score = F.expr("(1000000BD * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) "
                   "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    return (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
            .groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "words", "a", "cut.l", "cut.r", "cut.score"))


def parts_of_longer(candidates: DataFrame, longest: int) -> DataFrame:
    """``lang, words, longer``: the highest count of a longer candidate around each shorter phrase in it."""
    if longest < 3:
        return candidates.select("lang", "words", F.col("a").alias("longer")).where("false")
    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    parts = F.flatten(F.transform(sizes, lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.slice("words", start, size))))
    longer = candidates.where(F.size("words") > 2)
    return (longer.select("lang", "a", F.explode(parts).alias("words"))
            .groupBy("lang", "words").agg(F.max("a").alias("longer")))


def best_of_each(rows: DataFrame, group: str, order: list, most: int, pieces: int = 64) -> DataFrame:
    """The first ``most`` rows of each group with their ``rank``, found among the first of every piece of it."""
    piece = F.pmod(F.xxhash64("phrase"), F.lit(pieces))
    ahead = F.row_number().over(Window.partitionBy(group, piece).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    some = rows.withColumn("ahead", ahead).where(F.col("ahead") <= most).drop("ahead")
    return some.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)


def find_collocations(docs: DataFrame, longest: int = 3, least: int = 10, part_percent: int = 50,
                      most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of 2 to ``longest`` words per language.

    Texts are cut into pieces at punctuation and line ends, and those into
    words at blanks, with A-Z in lower case.  A phrase occurs ``least`` times
    or more.  Its score compares its count with those of its two parts at the
    weakest cut, times a million.  A phrase goes if a longer one around it has
    at least ``part_percent`` of its count.

    Null texts have no words, documents without a language count as ``und``,
    repeated rows count each time, and other columns are ignored.  Phrases
    with the same score are ranked by count and then by their UTF-8 bytes.
    """
    phrases = write_and_read(phrase_counts(docs, longest, least), "phrases")
    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")
    around = parts_of_longer(candidates, longest)
    alone = (weakest_cut(candidates, phrases).join(around, ["lang", "words"], "left")
             .where(F.coalesce(100 * F.col("longer") < part_percent * F.col("a"), F.lit(True))))
    totals = phrases.where(F.size("words") == 0).select("lang", "n")
    scored = alone.join(totals, "lang").select("lang", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "n", "score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    return best_of_each(scored, "lang", order, most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
