"""The batch jobs write their snapshots and reports, and those agree with the lazy queries."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claimflow.plans import analysis, landed, repair


def test_run_repair_pending(spark, small_dir, scratch):
    paths = repair.run_repair_pending(spark, small_dir, os.path.join(scratch, "repair"))
    snap = spark.read.parquet(paths["pending_snapshot"])
    original = spark.read.parquet(os.path.join(small_dir, "pending_bills.parquet"))
    assert snap.count() == original.count()
    assert snap.columns == original.columns
    changed = repair.apply_content_patches(spark, small_dir).where("changed").count()
    differs = snap.join(original.select("id", F.col("content").alias("before")), "id") \
        .where(F.col("content") != F.col("before")).count()
    assert differs == changed
    assert spark.read.parquet(paths["crosswalk"]).count() == repair.facility_worklist(spark, small_dir).count()
    outcomes = {r["repair"] for r in spark.read.parquet(paths["outcomes"]).collect()}
    assert outcomes == {"facility", "city", "charges", "zip"}


def test_run_release_city_fixes(spark, small_dir, scratch):
    out = repair.run_release_city_fixes(spark, small_dir, os.path.join(scratch, "release"))
    cands = spark.read.parquet(out["candidates"])
    assert cands.count() == repair.release_city_fixes(spark, small_dir).count()
    assert ("published" in out) == out["released"]
    snap = spark.read.parquet(out["pending_snapshot"])
    assert snap.count() == spark.read.parquet(os.path.join(small_dir, "pending_bills.parquet")).count()


def test_run_screen_claims(spark, small_dir, scratch):
    paths = landed.run_screen_claims(spark, small_dir, os.path.join(scratch, "screen"))
    verdicts = landed.screen_claims(spark, small_dir)
    assert spark.read.text(paths["kept"]).count() == verdicts.where("verdict = 'kept'").count()
    assert spark.read.text(paths["violations"]).count() == verdicts.where("verdict = 'violation'").count()
    assert spark.read.parquet(paths["quarantine"]).count() == verdicts.where("verdict = 'quarantined'").count()
    assert spark.read.parquet(paths["removal_counts"]).count() == landed.removal_counts(spark, small_dir).count()


def test_run_scan_and_ingest(spark, small_dir, scratch):
    paths = landed.run_scan_claim_lines(spark, small_dir, os.path.join(scratch, "scan"))
    bad = landed.scan_claim_lines(spark, small_dir).where("status = 'bad_json'").count()
    assert spark.read.parquet(paths["quarantine"]).count() == bad
    ing = landed.run_ingest_placements(spark, small_dir, os.path.join(scratch, "ingest"))
    assert spark.read.text(ing["claims"]).count() == landed.ingest_placements(spark, small_dir).count()


def test_run_clean_work_log(spark, small_dir, scratch):
    out = landed.run_clean_work_log(spark, small_dir, os.path.join(scratch, "log"))
    counts = {r["job"]: r for r in spark.read.parquet(out["counts"]).collect()}
    assert set(counts) == {"names", "zips"}
    lines = spark.read.text(out["log"]).count()
    assert lines == spark.read.parquet(os.path.join(small_dir, "landed_lines.parquet")) \
        .where(F.col("file_name").startswith("worklog_")).count()


def test_run_forms_counties_export(spark, small_dir, scratch):
    forms = analysis.run_verify_forms(spark, small_dir, os.path.join(scratch, "forms"))
    routed = analysis.verify_forms(spark, small_dir).where(F.col("route").isNotNull())
    assert sum(forms["counts"].values()) == routed.count()
    cty = analysis.run_county_analysis(spark, small_dir, os.path.join(scratch, "county"))
    assert spark.read.parquet(cty["scatter"]).count() == analysis.county_scatter(spark, small_dir).count()
    exp = analysis.run_export_customer_claims(spark, small_dir, os.path.join(scratch, "export"))
    assert spark.read.option("header", True).csv(exp).count() == \
        analysis.export_customer_claims(spark, small_dir).count()
