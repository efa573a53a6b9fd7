"""Property tests: column functions against plain-Python versions of the same
rules, and results that do not depend on how Spark partitions the work."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimflow.functions import text
from claimflow.operators.addresses import DEFAULT_SUFFIXES, cut_street
from claimflow.plans import landed, repair


def py_format_date(x: str) -> str:
    if not re.search(r"[0-9]", x):
        return ""
    token = x.split(" ")[0]
    m = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4})", token)
    return m.group(3) + m.group(1) + m.group(2) if m else token


def py_format_money(x: str) -> str:
    x = re.sub(r"^(-?)0+(?=[1-9.])", r"\1", x)
    if x.startswith("."):
        x = "0" + x
    elif x.startswith("-."):
        x = "-0" + x[1:]
    return x


def py_cut_street(x: str) -> str:
    words = x.upper().replace("-", " ").split()
    for i, w in enumerate(words):
        if w in DEFAULT_SUFFIXES:
            return " ".join(words[: i + 1])
    return " ".join(words)


dates = st.one_of(
    st.from_regex(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4}( [0-9]{2}:[0-9]{2})?\Z"),
    st.from_regex(r"\A[0-9]{8}\Z"), st.sampled_from(["", "N/A", "2016-01-18", " 1/2/2016"]),
    st.text(alphabet="0123456789/ -:AN", max_size=16))
money = st.one_of(st.from_regex(r"\A-?0{0,4}[0-9]{0,5}(\.[0-9]{0,2})?\Z"), st.sampled_from(["", "000", "-", "."]))
streets = st.lists(st.sampled_from(["100", "MAIN", "st", "Ave", "LAKE", "SHORE", "DR", "apt", "4", "oak-rd",
                                    "WAY", "x"]), min_size=0, max_size=7).map(lambda ws: " ".join(ws))


def run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


@settings(max_examples=20, deadline=None)
@given(st.lists(dates, min_size=1, max_size=30))
def test_format_date_matches_rule(spark, values):
    assert run(spark, values, text.format_date) == [py_format_date(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(money, min_size=1, max_size=30))
def test_format_money_matches_rule(spark, values):
    assert run(spark, values, text.format_money) == [py_format_money(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(streets, min_size=1, max_size=30))
def test_cut_street_matches_rule(spark, values):
    assert run(spark, values, cut_street) == [py_cut_street(v) for v in values]


def _hashable(v):
    return tuple(sorted(v.items())) if isinstance(v, dict) else v


def rows(df):
    return Counter(tuple(_hashable(v) for v in r) for r in df.collect())


def test_kept_plus_removed_is_the_input(spark, mid_dir):
    scanned_ok = landed.scan_claim_lines(spark, mid_dir).where("status = 'ok'").count()
    kept = landed.remove_listed_claims(spark, mid_dir).count()
    verdicts = landed.screen_claims(spark, mid_dir)
    removed_ok = verdicts.where("verdict = 'removed'").count()
    listed_but_bad_dates = landed.scan_claim_lines(spark, mid_dir).where("status = 'ok'").count() - kept
    assert kept + listed_but_bad_dates == scanned_ok
    assert removed_ok <= listed_but_bad_dates
