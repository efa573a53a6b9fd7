"""Service lines unnested from claim documents nest back to the same keys."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from claimflow.functions.documents import parse_doc
from claimflow.operators import exports
from claimflow.sources.tables import Tables


def test_round_trip_of_service_line_keys(spark, mid_dir):
    pending = Tables(spark, mid_dir).pending_bills
    lines = exports.explode_service_lines(pending)
    nested = {r["id"]: json.loads(r["lines_json"]) for r in exports.nest_service_lines(lines, width=2).collect()}
    docs = pending.select("id", F.map_filter(parse_doc("content"), lambda k, v: k.rlike(r"^LX\d+_")).alias("lx"))
    original = {r["id"]: r["lx"] for r in docs.collect() if r["lx"]}
    assert nested == original


def test_wider_numbering_and_sorted_keys(spark):
    # made-up service-line rows for the test
    rows = spark.createDataFrame([(1, 2, "charge", "5.00"), (1, 1, "charge", "1.50"), (1, 1, "service_date", "20260101"),
                                  (2, 12, "charge", "9")], "id long, line_no int, field string, value string")
    got = {r["id"]: (r["n_keys"], r["lines_json"]) for r in exports.nest_service_lines(rows).collect()}
    assert got[1] == (3, '{"LX001_charge":"1.50","LX001_service_date":"20260101","LX002_charge":"5.00"}')
    assert got[2] == (1, '{"LX012_charge":"9"}')
