"""Landed claim JSON lines: scan, digest, removal and screening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import field, field_or_empty, has_key, line_charge_sum, parse_doc
from claimflow.sources.landed import claim_lines

REQUIRED_KEYS = ("billing_provider_taxid", "cust_id", "pat_acct", "claim_type", "patient_city",
                 "total_charges")


def scan_claim_lines(landed: DataFrame) -> DataFrame:
    """One row per claim line: ``file_name, line_no, status, n_keys, vx_pm_sk``
    plus the raw ``line`` and parsed ``doc`` for later steps.

    ``status`` is ``ok`` when the whole line is one JSON object, else ``bad_json``.
    """
    lines = claim_lines(landed)
    doc = parse_doc("line", plain=True)
    parsed = lines.select("file_name", "line_no", "line",
                          doc.alias("doc"))
    ok = F.col("doc").isNotNull()
    return parsed.select(
        "file_name", "line_no",
        F.when(ok, "ok").otherwise("bad_json").alias("status"),
        F.when(ok, F.size(F.json_object_keys("line"))).alias("n_keys"),
        field("doc", "vx_pm_sk").alias("vx_pm_sk"),
        "line", "doc")


def quarantined_lines(scanned: DataFrame) -> DataFrame:
    """Bad lines with file, line and reason, for the quarantine folder."""
    return scanned.where(F.col("status") != "ok").select(
        "file_name", "line_no", F.col("status").alias("reason"), "line")


def missing_required_key(doc: Column) -> Column:
    """Name of the first required key the document lacks, NULL if none."""
    out = F.lit(None).cast("string")
    for key in reversed(REQUIRED_KEYS):
        out = F.when(~has_key(doc, key), F.lit(key)).otherwise(out)
    return out


def claim_digest_rows(scanned: DataFrame) -> DataFrame:
    ok = scanned.where(F.col("status") == "ok")
    return ok.withColumn("missing_key", missing_required_key(F.col("doc")))


def claim_digest(scanned: DataFrame) -> DataFrame:
    """Fixed 15-field view of each complete claim."""
    rows = claim_digest_rows(scanned).where(F.col("missing_key").isNull())
    holding = field_or_empty("doc", "holding_info")
    reason = F.when(holding != "", holding).otherwise(field_or_empty("doc", "reject_info"))
    return rows.select(
        "file_name", "line_no",
        field("doc", "billing_provider_taxid").alias("taxid"),
        field("doc", "cust_id").alias("cust_id"),
        field("doc", "pat_acct").alias("pat_acct"),
        field("doc", "claim_type").alias("claim_type"),
        field("doc", "patient_city").alias("city"),
        field("doc", "total_charges").alias("total_charges"),
        field_or_empty("doc", "vx_carrier_claim_number").alias("carrier_claim_number"),
        field_or_empty("doc", "vx_carrier_name").alias("carrier_name"),
        field_or_empty("doc", "vx_carrier_lob").alias("carrier_lob"),
        field_or_empty("doc", "vx_date_of_loss").alias("date_of_loss"),
        field_or_empty("doc", "vx_pm_sk").alias("pm_sk"),
        reason.alias("hold_reason"),
        line_charge_sum("doc").alias("line_sum"))


def digest_quarantine(scanned: DataFrame) -> DataFrame:
    """Claims set aside for a missing required key, naming the key."""
    rows = claim_digest_rows(scanned).where(F.col("missing_key").isNotNull())
    return rows.select("file_name", "line_no",
                       F.concat(F.lit("missing key: "), F.col("missing_key")).alias("reason"), "line")


def remove_listed_claims(scanned: DataFrame, removal_ids: DataFrame) -> DataFrame:
    """Claim lines whose ``vx_pm_sk`` is NULL or not a removal id, unchanged."""
    ok = scanned.where(F.col("status") == "ok")
    ids = removal_ids.select(F.col("log_id").alias("vx_pm_sk")).distinct()
    return ok.join(ids, "vx_pm_sk", "left_anti").select("file_name", "line_no", "line")


def screen_verdicts(scanned: DataFrame, removal_ids: DataFrame) -> DataFrame:
    """``quarantined``, ``removed``, ``violation`` or ``kept`` for every claim line."""
    ids = removal_ids.select(F.col("log_id").alias("r_id")).distinct().withColumn("listed", F.lit(True))
    j = scanned.join(ids, scanned["vx_pm_sk"] == ids["r_id"], "left")
    dol = field("doc", "vx_date_of_loss")
    dos = field("doc", "LX01_service_date")
    verdict = (F.when((F.col("status") != "ok") | dol.isNull() | dos.isNull(), "quarantined")
               .when(F.col("listed"), "removed")
               .when(dol > dos, "violation")
               .otherwise("kept"))
    return j.select("file_name", "line_no", verdict.alias("verdict"), "line", "doc")


def violation_lines(verdicts: DataFrame) -> DataFrame:
    """Report lines ``cust_id|pat_acct|vx dol A -> B LX01 dos|cust dos S``."""
    v = verdicts.where(F.col("verdict") == "violation")
    text = F.format_string("%s|%s|vx dol %s -> %s LX01 dos|cust dos %s",
                           field_or_empty("doc", "cust_id"), field_or_empty("doc", "pat_acct"),
                           field_or_empty("doc", "vx_date_of_loss"),
                           field_or_empty("doc", "LX01_service_date"),
                           field_or_empty("doc", "service_date"))
    return v.select("file_name", "line_no", text.alias("report"))
