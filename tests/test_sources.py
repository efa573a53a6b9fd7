"""Readers and writers: landed text files, delimited exports, snapshots."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from claimflow.operators import exports
from claimflow.sources.sinks import write_delimited, write_snapshot
from claimflow.sources.text_files import read_landed_text


def test_read_landed_text_numbers_lines_across_splits(spark, scratch):
    lines = [f"row {i} ção" for i in range(1, 1501)] + ["", "  padded  ", "last"]
    with open(os.path.join(scratch, "placement_1.txt"), "w", encoding="latin-1") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(scratch, "claims_1.jsonl"), "w") as fh:
        fh.write("{}\n\n{\"a\": 1}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        latin = read_landed_text(spark, os.path.join(scratch, "placement_1.txt"), encoding="ISO-8859-1")
        utf = read_landed_text(spark, os.path.join(scratch, "claims_1.jsonl"))
        got = sorted((r.line_no, r.line) for r in latin.collect())
        assert got == list(enumerate(lines, start=1))
        assert sorted((r.file_name, r.line_no, r.line) for r in utf.collect()) == [
            ("claims_1.jsonl", 1, "{}"), ("claims_1.jsonl", 2, ""), ("claims_1.jsonl", 3, '{"a": 1}')]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_export_has_header_quotes_and_crlf(spark, scratch):
    rows = [(1, "A,1", "accepted", dt.datetime(2026, 1, 2, 3, 4, 5)), (1, None, "accepted", None),
            (1, 'Q"x', "accepted", dt.datetime(2026, 1, 1))]
    df = spark.createDataFrame(rows, "cust_id long, pat_acct string, settled_as string, settled_at timestamp")
    out = write_delimited(exports.accepted_bills(df, 1), os.path.join(scratch, "export"))
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    data = open(os.path.join(out, parts[0]), "rb").read()
    assert data.count(b"\r\n") == 4 and data.replace(b"\r\n", b"").count(b"\n") == 0
    text = data.decode().split("\r\n")
    assert text[0] == "cust_id,pat_acct,settled_as,settled_at"
    assert text[1] == '1,"A,1",accepted,2026-01-02 03:04:05.000000'
    assert text[2] == '1,"Q""x",accepted,2026-01-01 00:00:00.000000'
    assert text[3] == "1,,accepted,"


def test_snapshot_never_overwrites(spark, scratch):
    df = spark.range(3)
    path = write_snapshot(df, os.path.join(scratch, "snap"))
    with pytest.raises(Exception):
        write_snapshot(df, path)
    with pytest.raises(ValueError):
        write_snapshot(df, os.path.join(scratch, "other"), source_paths=[os.path.join(scratch, "other")])


def test_symmetric_difference_is_symmetric(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x"), ("2", "y")], "k string, v string")
    b = spark.createDataFrame([("2", "y"), ("3", "z")], "k string, v string")
    ab = sorted(tuple(r) for r in exports.symmetric_difference(a, b, "table", "file").collect())
    ba = sorted(tuple(r) for r in exports.symmetric_difference(b, a, "file", "table").collect())
    assert ab == ba == [("file", "3", "z"), ("table", "1", "x")]
