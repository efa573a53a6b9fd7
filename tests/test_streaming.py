"""Streaming jobs restarted between landings equal their batch forms."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimflow.functions.text import utc_date
from claimflow.operators.addresses import release_city_candidates
from claimflow.operators.worklist import stage_worklist
from claimflow.plans import landed
from claimflow.sources.tables import Tables
from claimflow.streaming import jobs
from claimflow.streaming.batches import BatchTable


def land_in_parts(src_dir: str, dst_root: str, name: str, parts: int):
    """Split one table into ``parts`` files; yield after landing each one."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        yield i


def same_rows(a, b) -> bool:
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


@pytest.fixture()
def landing(small_dir, scratch):
    root = os.path.join(scratch, "tables")
    os.makedirs(root)
    for t in ("customers", "billing_records"):
        shutil.copy(os.path.join(small_dir, f"{t}.parquet"), root)
    return root


def test_payments_stream(spark, small_dir, landing, scratch):
    out = os.path.join(scratch, "out")
    for _ in land_in_parts(small_dir, landing, "payments", 3):
        result = jobs.stream_account_payments(spark, landing, out_dir=out)
    p = Tables(spark, small_dir).payments.where(F.col("duplicate_payment") == F.lit(False))
    batch = p.groupBy("cust_id", "pat_acct").agg(
        F.sum("trans_amt").cast("decimal(18,2)").alias("paid"), F.count(F.lit(1)).alias("payments"),
        F.max("trans_date").alias("last_trans"))
    assert same_rows(result, batch)


def test_screen_stream(spark, small_dir, landing, scratch):
    out = os.path.join(scratch, "out")
    for _ in land_in_parts(small_dir, landing, "landed_lines", 3):
        result = jobs.stream_screen_claims(spark, landing, out_dir=out)
    assert same_rows(result, landed.screen_claims(spark, small_dir))
    kept = spark.read.text(os.path.join(out, "kept")).count()
    assert kept == landed.screen_claims(spark, small_dir).where("verdict = 'kept'").count()


def test_city_release_stream_decides_by_day(spark, data_root, scratch):
    """Any split of the claims gives the same result, equal to one batch job per day."""
    tables = os.path.join(data_root, "sf0.01")
    root = os.path.join(scratch, "tables")
    os.makedirs(root)
    for t in ("customers", "settled_bills", "address_directory"):
        shutil.copy(os.path.join(tables, f"{t}.parquet"), root)
    out = os.path.join(scratch, "out")
    for _ in land_in_parts(tables, root, "pending_bills", 3):
        result = jobs.stream_release_city_fixes(spark, root, out_dir=out)
    t = Tables(spark, tables)
    staged = stage_worklist(t.pending_bills, t.settled_bills, t.customers, days=1000)
    matched = {r.id: r for r in release_city_candidates(staged, t.address_directory)
               .select("id", "new_city", "new_state", "updated", F.col("doc.claim_type").alias("form")).collect()}
    day_of = {r.id: r.day for r in t.pending_bills.select("id", utc_date("created_at").alias("day")).collect()}
    held = {day_of[i] for i, r in matched.items() if not r.updated or r.form != "837P"}
    want = {i: (day_of[i], r.new_city, r.new_state, r.updated, day_of[i] not in held) for i, r in matched.items()}
    got = result.collect()
    assert {r.id: tuple(r[1:]) for r in got} == want and len(got) == len(want)
    assert jobs.released_lines(spark, out).count() == sum(v[4] for v in want.values()) > 0
    assert spark.read.parquet(os.path.join(out, "pending")).count() == t.pending_bills.count()


def test_a_late_claim_takes_its_day_back(spark, scratch):
    # Made-up claims: the last one lacks a directory entry and arrives after its day was released.
    root, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    spark.createDataFrame([], "cust_id long, cust_name string").write.parquet(f"{root}/customers.parquet")
    spark.createDataFrame([], "cust_id long, pat_acct string").write.parquet(f"{root}/settled_bills.parquet")
    spark.createDataFrame([("1 OAK ST", "LIMA", "OH", "45801", None)], "street string, city string, state string, "
                          "zip5 string, zip4 string").write.parquet(f"{root}/address_directory.parquet")
    standing = []
    for i, (day, street) in enumerate([("2026-03-01", "1 Oak St"), ("2026-03-02", "1 Oak St"), ("2026-03-01", "2 Elm St")]):
        doc = (f'{{"patient_addr1": "{street}", "patient_city": "X", "patient_state": "OH", "patient_zip": "45801", '
               '"claim_type": "837P", "holding_info": "bad city name: X"}')
        claim = spark.createDataFrame([(i, 1, f"A{i}", doc)], "id long, cust_id long, pat_acct string, content string")
        (claim.selectExpr("*", "false as processed", "'' as notes", "cast(null as decimal(18,2)) as gross_charges",
                          f"timestamp'{day} 08:00:00' as created_at")
         .coalesce(1).write.mode("append").parquet(f"{root}/pending_bills.parquet"))
        result = jobs.stream_release_city_fixes(spark, root, out_dir=out)
        standing.append(sorted(str(r.day) for r in jobs.released_lines(spark, out).collect()))
    assert standing == [["2026-03-01"], ["2026-03-01", "2026-03-02"], ["2026-03-02"]]
    assert {r.id: r.released for r in result.collect()} == {0: False, 1: True, 2: False}
    assert '"patient_city":"LIMA"' in jobs.released_lines(spark, out).first().line


def test_many_batches_are_folded_into_a_base(spark, scratch):
    def summed(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"), F.max("batch").alias("batch"))

    schema = spark.createDataFrame([], "k string, n long").schema
    table = BatchTable(spark, scratch, schema, merge=summed, merge_every=3)
    for i in range(10):
        table.write(spark.createDataFrame([("a", 1), (f"b{i % 2}", i)], "k string, n long"), i)
        if i == 5:  # a merge that was stopped before its marker does not count
            summed(table.read()).limit(1).write.parquet(os.path.join(table.base_path, "upto=5"))
        table.compact()
        assert len(table.parts()[2]) <= 3
        totals = {r.k: r.n for r in summed(table.read()).collect()}
        assert totals["a"] == i + 1 and totals["b0"] == sum(range(0, i + 1, 2))
    assert table.parts()[0] == 7
