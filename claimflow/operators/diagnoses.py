"""Diagnosis-description backfill for billing records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import field, has_key, parse_doc


def claims_missing_description(records: DataFrame, floor: int | None = None,
                               excluded: Sequence[int] = ()) -> DataFrame:
    """Billable professional claims whose document lacks ``dx_code_desc``."""
    doc = parse_doc("content")
    cond = (F.col("status").isin("PB", "W") & (F.col("claim_type") == "837P")
            & ~has_key(doc, "dx_code_desc"))
    if floor is not None:
        cond = cond & (F.col("pm_sk") > F.lit(floor))
    if excluded:
        cond = cond & ~F.col("cust_id").isin(list(excluded))
    return records.where(cond).select("pm_sk", "cust_id", field(doc, "diagnoses").alias("diagnoses"))


def diagnosis_codes(diagnoses: Column) -> Column:
    """Distinct codes: dots and blanks removed, split on commas, empties dropped."""
    cleaned = F.regexp_replace(diagnoses, r"[.\s]", "")
    return F.array_distinct(F.filter(F.split(cleaned, ","), lambda x: x != ""))


def describe_codes(selected: DataFrame, icd_codes: DataFrame) -> DataFrame:
    """``pm_sk, dx_code_desc, matched`` for every selected record.

    Codes are exploded and joined to the lookup (a fixed table Spark
    broadcasts); entries are re-assembled per record in (code, info) order.
    """
    codes = selected.select("pm_sk", F.explode(diagnosis_codes(F.col("diagnoses"))).alias("code"))
    hits = codes.join(icd_codes.select("code", "info"), "code", "inner")
    entries = hits.groupBy("pm_sk").agg(F.array_sort(F.collect_list(
        F.struct("code", F.coalesce("info", F.lit("")).alias("info")))).alias("e"))
    text = F.upper(F.regexp_replace(
        F.array_join(F.transform("e", lambda x: F.concat(x["code"], F.lit("|"), x["info"])), "@"),
        "'", ""))
    described = entries.select("pm_sk", text.alias("dx_code_desc"))
    out = selected.select("pm_sk").join(described, "pm_sk", "left")
    return out.select("pm_sk", "dx_code_desc", F.col("dx_code_desc").isNotNull().alias("matched"))


def unmatched_diagnoses(selected: DataFrame, described: DataFrame) -> DataFrame:
    """Selected records none of whose codes is known, as ``pm_sk: diagnoses`` lines."""
    miss = described.where(~F.col("matched")).select("pm_sk")
    rows = selected.join(miss, "pm_sk", "left_semi")
    codes = F.array_join(F.array_sort(F.coalesce(diagnosis_codes(F.col("diagnoses")),
                                                 F.array().cast("array<string>"))), ",")
    line = F.concat(F.col("pm_sk").cast("string"), F.lit(": "), F.coalesce("diagnoses", F.lit("")))
    return rows.select("pm_sk", codes.alias("codes"), line.alias("line"))


def backfilled_records(records: DataFrame, described: DataFrame) -> DataFrame:
    """Billing records with ``dx_code_desc`` added to matched documents only.

    The key is appended to the stored JSON text, so every other key and value
    of the document stays byte for byte as it was.
    """
    m = described.where("matched").select("pm_sk", "dx_code_desc")
    j = records.join(m, "pm_sk", "left")
    member = F.regexp_replace(F.to_json(F.struct("dx_code_desc")), r"^\{|\}$", "")
    body = F.regexp_replace(F.col("content"), r"\}\s*$", "")
    empty = F.col("content").rlike(r"^\s*\{\s*\}\s*$")
    added = F.when(empty, F.concat(F.lit("{"), member, F.lit("}"))) \
        .otherwise(F.concat(body, F.lit(", "), member, F.lit("}")))
    content = F.when(F.col("dx_code_desc").isNotNull(), added).otherwise(F.col("content"))
    return j.select(*[content.alias("content") if c == "content" else F.col(c) for c in records.columns])
