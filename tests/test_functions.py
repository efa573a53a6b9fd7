"""Scalar column functions on small hand-made rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow.functions import documents as docs
from claimflow.functions import names, text


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_format_date(spark):
    got = one_col(spark, ["01/18/2016 00:00", "1/8/2016", "13/45/2020", "N/A", "", None, "2016-01-18"],
                  text.format_date)
    assert got == ["20160118", "1/8/2016", "20201345", "", "", None, "2016-01-18"]


def test_format_money(spark):
    got = one_col(spark, ["000123.40", "-000.50", ".5", "000", "", "0", "-.25", "1200"], text.format_money)
    assert got == ["123.40", "-0.50", "0.5", "000", "", "0", "-0.25", "1200"]


def test_hour_minute(spark):
    got = one_col(spark, ["14:30:59", "2016-01-18 14:30:59", "14:30", "9", ""], text.hour_minute)
    assert got == ["1430", "1430", "1430", "9", ""]


def test_strip_punctuation_keeps_ampersand(spark):
    got = one_col(spark, ["A.B,  C & D-E", "  X!!Y  "], text.strip_punctuation)
    assert got == ["A B C & D E", "X Y"]


def test_dedupe_words(spark):
    assert one_col(spark, ["A B A C B", ""], text.dedupe_words) == ["A B C", ""]


def test_round_whole_is_half_away_from_zero(spark):
    got = one_col(spark, [Decimal("2.50"), Decimal("-2.50"), Decimal("2.49"), None], text.round_whole,
                  "decimal(18,2)")
    assert got == [Decimal(3), Decimal(-3), Decimal(2), None]


def test_format_amount(spark):
    got = one_col(spark, [Decimal("1234.50"), Decimal("-5.40"), Decimal("1234567.00")], text.format_amount,
                  "decimal(18,2)")
    assert got == ["   1,235", "      -5", "1,234,567"]


def test_line_charge_sum(spark):
    raw = ['{"LX01_charge": "100.10", "LX02_charge": "50.40", "LX02_non_covered_charge": "9"}',
           '{"total_charges": "5"}',
           '{"LX01_charge": 12.5, "LX02_charge": "n/a"}']
    df = spark.createDataFrame([(r,) for r in raw], "c string")
    got = df.select(docs.line_charge_sum(docs.parse_doc("c")), docs.line_charge_count(docs.parse_doc("c"))).collect()
    assert [tuple(r) for r in got] == [(Decimal("150.50"), 2), (Decimal("0.00"), 0), (Decimal("12.50"), 2)]


def test_parse_doc_types_and_bad_json(spark):
    raw = ['{"a": 484, "b": null, "c": "x"}', '{"a": 1', "[1]", "{'a': 1}"]
    df = spark.createDataFrame([(r,) for r in raw], "c string")
    got = [r[0] for r in df.select(docs.parse_doc("c")).collect()]
    assert got[0] == {"a": "484", "b": None, "c": "x"}
    assert got[1:] == [None, None, None]


def test_merge_doc_patch_wins_and_is_idempotent(spark):
    df = spark.createDataFrame([({"a": "1", "b": "2"}, {"b": "3", "c": None})],
                               "d map<string,string>, p map<string,string>")
    once = df.select(docs.merge_doc("d", "p").alias("m"))
    assert once.first()["m"] == {"a": "1", "b": "3", "c": None}
    twice = once.crossJoin(df.select("p")).select(docs.merge_doc("m", "p").alias("m2"))
    assert twice.first()["m2"] == once.first()["m"]


@pytest.mark.parametrize("name,expected", [
    ("ACME, INC. DBA ROADRUNNER", "ACME, INC. DBA ROADRUNNER"),
    ("ACME SUPPLY COMPANY, INC. DBA ROADRUNNER", "ACME SUPPLY COMPANY"),
    ("FAIRHAVEN REGIONAL MEDICAL CENTER LLC", "FAIRHAVEN REGL MED CTR"),
    ("WILLOW CREEK PEDIATRIC REHABILITATION FOUNDATION", "WILLOW CREEK PED REHAB FNDN"),
    ("NORTHEAST SILVER HOLLOW ORTHOPEDIC ASSOCIATES", "NE SILVER HOLW ORTHO ASSOC"),
    ("LLC " * 9, "LLC"),
    ("X" * 31, "[" + "X" * 31 + "]"),
    ("SHORT NAME LLC", "SHORT NAME LLC"),
    (None, None),
])
def test_abbreviate_name(spark, name, expected):
    assert one_col(spark, [name], names.abbreviate_name) == [expected]


def test_cut_after_word_leftmost_suffix(spark):
    from claimflow.operators.addresses import cut_street
    got = one_col(spark, ["100 MAIN ST APT 4", "100 LAKE SHORE DR", "12 elm-grove  way unit 3", "NOWHERE"],
                  cut_street)
    assert got == ["100 MAIN ST", "100 LAKE SHORE DR", "12 ELM GROVE WAY", "NOWHERE"]


def test_parse_doc_keeps_numbers_and_checks_the_whole_line(spark):
    # Made-up lines, some deliberately corrupted.
    cases = {'{"a": 150.50, "b": 12345678.50, "c": "1.0, 2"}': {"a": "150.50", "b": "12345678.50", "c": "1.0, 2"},
             '{"a": -0.10, "q": "x\\"7"}': {"a": "-0.10", "q": 'x"7'}, '{"a":"b\u2028c"}': {"a": "b\u2028c"}, " {} ": {},
             '{"a":1}{"b":2}': None, '{"a":1}}': None, '{"a":1} junk}': None, '{"a":01}': None, "[]": None, "null": None}
    df = spark.createDataFrame([(r,) for r in cases], "c string")
    assert {r.c: r.d for r in df.select("c", docs.parse_doc("c").alias("d")).collect()} == cases


def test_edit_json_keeps_other_members(spark):
    import json
    text = '{"cust_id": 7, "arr": [1,2], "a": "x, \\"a\\": 1", "n": 1.50, "z": null}'
    df = spark.createDataFrame([(text, {"a": "new", "b": None}), ("{}", {"a": "1"}), ('{"a": 5}', {"a": "1"})],
                               "c string, p map<string,string>")
    got = [r[0] for r in df.select(docs.edit_json("c", "p")).collect()]
    assert json.loads(got[0]) == {"cust_id": 7, "arr": [1, 2], "n": 1.5, "z": None, "a": "new", "b": None}
    assert "1.50" in got[0] and [json.loads(g) for g in got[1:]] == [{"a": "1"}, {"a": "1"}]


def test_nested_values_stay_as_they_are(spark):
    cases = {'{"o":{"a":1,"f":"in, {x"},"f":"x"}': ({"o": '{"a":1,"f":"in, {x"}', "f": "x"}, '{"o": {"a":1,"f":"in, {x"}, "f":"new"}'),
             '{"f":[1,2]}': ({"f": "[1,2]"}, '{"f":"new"}'),
             '{"k":[1.50,{"f":[true,"2"]}]}': ({"k": '[1.50,{"f":[true,"2"]}]'}, '{"k": [1.50,{"f":[true,"2"]}], "f":"new"}')}
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    patch = F.create_map(F.lit("f"), F.lit("new"))
    got = df.select("c", docs.parse_doc("c").alias("d"), docs.edit_json("c", patch).alias("e")).collect()
    assert {r.c: (r.d, r.e) for r in got} == cases


def test_exponents_are_written_out_where_asked(spark):
    df = spark.createDataFrame([('{"a": 1.5E3, "b": -2e-2, "c": "1E3", "d": 10.50, "e": 1e99}',)], "c string")
    got = df.select(docs.parse_doc("c"), docs.parse_doc("c", plain=True)).first()
    assert got[0] == {"a": "1.5E3", "b": "-2e-2", "c": "1E3", "d": "10.50", "e": "1e99"}
    assert got[1] == {"a": "1500", "b": "-0.02", "c": "1E3", "d": "10.50", "e": "1e99"}
