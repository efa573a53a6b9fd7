"""License notices against comparing every line with every template, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from claimflow.llm import license_scan
from tests.llm.test_corpus import COLUMNS


def words(text: str) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_hand(text: str | None, templates, share: float) -> tuple:
    own = words(text or "")
    starts, labels = [], set()
    for phrase, label in license_scan.PHRASES.items():
        terms = phrase.split()
        found = [i for i in range(len(own)) if own[i:i + len(terms)] == terms]
        starts += found
        labels |= {label} if found else set()
    more, best = set(), 0.0
    for label, template in templates:
        wanted = set(words(template))
        for line in (text or "").split("\n"):
            part = len(wanted & set(words(line))) / len(wanted) if wanted else 0
            if part >= share:
                more.add(label)
                best = max(best, part)
    return (len(own), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
            ",".join(sorted(labels | more)), 1.0 if starts else best)


@pytest.mark.parametrize("share", [0.5, 0.75, 0.9, 1.0])
def test_licenses_match_comparing_all_lines(spark, share):
    rng = random.Random(int(100 * share))
    vocabulary = "the of license public general gnu Version 2 3 0 cc by BY-NC all rights Reserved é mit".split()
    rows = [(i, "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(rng.randint(0, 80))),
             "en", "s", 1) for i in range(150)]
    rows += [rows[0], (None, None, None, None, None), (200, "", "en", None, 0), (201, "cc by cc by\n", "en", None, 0),
             (202, "word " * 50_000 + "All rights\nreserved", "en", None, 0)]
    templates = [("x", " ".join(rng.sample(vocabulary, k=rng.randint(1, 7)))) for _ in range(6)] + list(license_scan.TEMPLATES)
    table = spark.createDataFrame([*templates, ("empty", "!"), (None, "mit")], "label string, text string")
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3).selectExpr("*", "1 as words", "2 as share", "3 as doc")
    found = license_scan.scan_licenses(docs, table, share).collect()
    expected = [(d, *by_hand(t, templates, share)) for d, t, *_ in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_usual_notices_are_named(spark):
    lines = {"Released under the MIT License.": "mit", "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
             "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
             "Licensed under the Apache License, Version 2.0.": "apache-2.0", "All rights reserved.": "reserved",
             "The public may license the general version.": ""}
    docs = spark.createDataFrame(enumerate(lines), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(lines))] == list(lines.values())


def test_empty_tables_have_no_licenses(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], COLUMNS)).collect() == []
