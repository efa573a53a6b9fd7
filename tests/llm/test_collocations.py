"""Phrase collocations against counting every phrase, on texts made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimflow.llm import collocations
from tests.llm.test_corpus import COLUMNS


def by_hand(rows, longest: int, least: int, most: int) -> dict[tuple, tuple]:
    """(lang, rank) to phrase and counts, from a count of every phrase."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = {}
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            around = [b for q, b in candidates.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if all(100 * b < 50 * a for b in around):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, totals[lang], -score)
    return out


def made_up_rows(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["a", "b", "C", "d'é", "\x1f", "x y", "new", "york", "times", "ŝ", "#"]
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(0, 60)) + ["New York Times"] * rng.randint(0, 3)
        rng.shuffle(words)
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for w in words)
        rows.append((i, text, rng.choice(["en", "en", "fr", None, "und"]), "s", 1))
    return rows + [rows[0], (None, None, "en", None, None), (n, "", "de", None, 0), (n, "!?.", None, None, 0)]


@pytest.mark.parametrize("longest,least,most", [(3, 10, 2000), (2, 3, 7), (4, 5, 50)])
def test_collocations_match_a_count_of_every_phrase(spark, longest, least, most):
    rows = made_up_rows(200, longest)
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3).selectExpr("*", "1 as n", "'w' as words", "2 as rank")
    found = collocations.find_collocations(docs, longest, least, most=most).collect()
    assert {(r.lang, r["rank"]): tuple(r)[2:] for r in found} == by_hand(rows, longest, least, most)
    assert len({(r.lang, r["rank"]) for r in found}) == len(found) > 3


def test_counts_do_not_depend_on_buckets(spark):
    rows = made_up_rows(40, 9)
    docs = spark.createDataFrame(rows, COLUMNS)
    counts = [sorted(map(tuple, collocations.phrase_counts(docs, 3, 4, size).collect())) for size in (100, 1 << 20)]
    assert counts[0] == counts[1] != []


def test_a_task_runs_one_python_function(spark):
    docs = spark.createDataFrame(made_up_rows(40, 9), COLUMNS)
    plan = collocations.phrase_counts(docs, 3, 4)._jdf.queryExecution().executedPlan().toString()
    stages = [stage.count("InArrow") for stage in re.split(r"\bExchange\b", plan)]
    assert sum(stages) > 1 == max(stages)


def test_large_products_stay_exact(spark):
    phrases = spark.createDataFrame([("en", ["a"], 3 * 10**13 + 1), ("en", ["b"], 10**13 + 7), ("en", ["a", "b"], 10**13 + 3)],
                                    "lang string, words array<string>, n long")
    candidates = phrases.where("size(words) = 2").withColumnRenamed("n", "a")
    [row] = collocations.weakest_cut(candidates, phrases).collect()
    assert row.score == 10**6 * (10**13 + 3) ** 2 // ((3 * 10**13 + 1) * (10**13 + 7))


def test_empty_tables_have_no_collocations(spark):
    assert collocations.find_collocations(spark.createDataFrame([], COLUMNS)).collect() == []


def test_windows_of_a_bucket_take_little_memory():
    numbers = np.random.default_rng(3).integers(1, 1000, 200_000).astype(np.int32)
    windows = collocations.padded_windows(numbers, 3)
    assert windows.nbytes == 3 * 4 * len(numbers)
    tracemalloc.start()
    found, counts = collocations.sum_equal(windows, np.ones((2, len(numbers)), np.int64), 1000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.sum(axis=1).tolist() == [len(numbers)] * 2
    assert peak < 80 * len(numbers)
