"""Rule-based quality checks: counts per text and divergence from language references.

A text passes when its counts are in bounds and its histograms of character
classes and of common words look like running text of one of the reference
languages.  The references are built from the corpus itself.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.texts import map_texts

CLASS_NAMES = ("lower", "upper", "digit", "punctuation", "symbol", "beyond_ascii")
PUNCTUATION = b".,;:'\"()?!-"
SYMBOLS = b"#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"


def _byte_classes() -> np.ndarray:
    """Matrix that sums counts of UTF-8 bytes to counts of characters per class.

    The first byte of a longer character stands for it; blanks and control
    characters are in no class.
    """
    classes = np.zeros((256, len(CLASS_NAMES)), np.int64)
    for byte in range(0x21, 0x7F):
        char = chr(byte)
        name = ("lower" if char.islower() else "upper" if char.isupper() else "digit" if char.isdigit()
                else "punctuation" if byte in PUNCTUATION else "symbol")
        classes[byte, CLASS_NAMES.index(name)] = 1
    classes[0xC2:0xF5, CLASS_NAMES.index("beyond_ascii")] = 1
    return classes


BYTE_CLASSES = _byte_classes()


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated 3-word windows."""
    data = text.encode()
    words = data.split()
    n = len(words)
    chars = len(text) - sum(text.count(b) for b in BLANKS)
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(windows) < n - 2:
        covered_to = 0
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            if windows[window] > 1:
                repeated += i + 3 - max(covered_to, i)
                covered_to = i + 3
    return n, chars, symbols, len(lines) - len(set(lines)), repeated


def char_histogram(data: bytes) -> list[int]:
    """Characters of a UTF-8 text per class of ``CLASS_NAMES``."""
    return (np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ BYTE_CLASSES).tolist()


def divergence(counts: list[float], reference: list[float]) -> float:
    """Jensen-Shannon distance (0 to 1) of two histograms over the same bins."""
    total, expected = sum(counts), sum(reference)
    if not total or not expected:
        return 1.0
    js = 0.0
    for a, b in zip(counts, reference):
        p, q = a / total, b / expected
        m = (p + q) / 2
        js += (p * math.log2(p / m) if p else 0.0) / 2 + (q * math.log2(q / m) if q else 0.0) / 2
    return math.sqrt(max(js, 0.0))


def language_references(docs: DataFrame, n_common: int = 25) -> dict[str, tuple[list[int], dict[str, int], int]]:
    """Per language: character-class counts, counts of its commonest words, and all words.

    Counted over every document with a language.  Tasks add up their own
    counts first; the result doesn't depend on how documents are dealt to them.
    """
    def partial(batches):
        for rows in batches:
            chars: dict[str, list[int]] = {}
            words: dict[str, Counter] = {}
            for lang, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                data = text.encode()
                seen = char_histogram(data)
                chars[lang] = [a + b for a, b in zip(chars.get(lang, [0] * len(seen)), seen)]
                words.setdefault(lang, Counter()).update(data.split())
            out = [(lang, kind, name, n) for lang, hist in chars.items()
                   for kind, name, n in (("char", c, n) for c, n in zip(CLASS_NAMES, hist))]
            for lang, counted in words.items():
                out.append((lang, "all", "", counted.total()))
                out += [(lang, "word", w.decode(), n) for w, n in counted.items()]
            columns = list(zip(*out)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.string()) for c in columns[:3]), pa.array(columns[3], pa.int64())],
                names=["lang", "kind", "name", "n"])

    counts = (docs.where("lang is not null and text is not null").select(F.col("lang").cast("string"), "text")
              .mapInArrow(partial, "lang string, kind string, name string, n long")
              .groupBy("lang", "kind", "name").agg(F.sum("n").alias("n")))
    # At most n_common words and a few classes per language reach the driver; Spark applies
    # the limit on the rank before the rows of a language meet in one task.
    ranked = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "name")
    top = (counts.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n_common)
           .groupBy("lang", "kind").agg(F.sort_array(F.collect_list(F.struct("rank", "name", "n"))).alias("top")))
    out: dict[str, tuple[list[int], dict[str, int], int]] = {}
    for row in top.orderBy("lang", "kind").collect():
        chars, words, total = out.get(row.lang, ([0] * len(CLASS_NAMES), {}, 0))
        found = {x["name"]: x["n"] for x in row.top}
        if row.kind == "char":
            chars = [found.get(c, 0) for c in CLASS_NAMES]
        elif row.kind == "word":
            words = found
        else:
            total = found[""]
        out[row.lang] = (chars, words, total)
    return out


def lacks_common_words(found: int, expected: float) -> bool:
    """Whether a text has under a quarter of the common words expected, and chance doesn't explain it.

    A text without any of them is nearer to a reference than one that has too
    many, so the distance alone doesn't tell.  Few are no sign where few are
    expected: the gap must be over three standard deviations of the count.
    """
    return found < expected / 4 and expected - found > 3 * math.sqrt(expected)


def histogram_divergence(text: str, references: dict) -> tuple[float, float, bool]:
    """Distances of the text's two histograms from the reference that fits best (1, 1 without any).

    The last value tells whether the text lacks the common words of that reference.
    """
    data = text.encode()
    chars, words = char_histogram(data), Counter(data.split())
    total = words.total()
    best = (1.0, 1.0, False)
    for ref_chars, ref_words, ref_total in references.values():
        own = [words[w.encode()] for w in ref_words]
        found = (divergence(chars, ref_chars),
                 divergence([*own, total - sum(own)], [*ref_words.values(), ref_total - sum(ref_words.values())]),
                 lacks_common_words(sum(own), total * sum(ref_words.values()) / max(ref_total, 1)))
        best = min(best, found, key=lambda f: f[0] + f[1])
    return best


def check_quality(docs: DataFrame, max_char_distance: float = 0.31, max_word_distance: float = 0.42,
                  min_words: int = 50, min_chars: int = 200) -> DataFrame:
    """Counts, histogram distances and the verdict of every document.

    ``base_failed``: fewer than 50 words, or over half of them in 3-word
    windows that the text repeats.  ``kept`` is false for those, and for texts
    whose characters or words diverge from every reference language, or that
    lack the common words of the nearest one.  That is only judged on texts of
    at least ``min_words`` words and ``min_chars`` characters; shorter
    histograms are mostly noise.

    A null text counts as an empty one (not kept), a null ``lang`` adds to no
    reference; without any reference nothing is rejected for divergence.
    Repeated rows each get their row; other columns are ignored.
    """
    references = language_references(docs)

    def measure(text: str) -> tuple:
        counts = n, chars, _, _, repeated = base_counts(text)
        failed = n < 50 or 100 * repeated > 50 * n
        char_js, word_js, lacking = 0.0, 0.0, False
        if references and n >= min_words and chars >= min_chars:
            char_js, word_js, lacking = histogram_divergence(text, references)
        kept = not failed and not lacking and char_js <= max_char_distance and word_js <= max_word_distance
        return *counts, failed, kept, char_js, word_js

    return map_texts(docs, measure, {
        "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
        "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean",
        "char_distance": "double", "word_distance": "double"})
