"""Service-line charge totals and the charge reconciliation repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import field, field_or_empty, line_charge_count, line_charge_sum
from claimflow.operators.worklist import with_doc, with_issue_flags


def claim_line_totals(claims: DataFrame) -> DataFrame:
    """Per claim: number of line-charge keys and their exact decimal sum."""
    docs = with_doc(claims)
    return docs.select("id", line_charge_count("doc").alias("n_lines"),
                       line_charge_sum("doc").alias("line_sum"))


CHARGE_REPAIR = ("total", "line_sum", "outcome", "new_total", "reject_flag", "reject_info")


def with_charge_repair(bills: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Bills (with ``doc``) and the columns of :func:`reconcile_charges`."""
    total = F.trim(field("doc", "total_charges")).try_cast("decimal(18,2)")
    line_sum = line_charge_sum("doc")
    t = F.lit(tolerance).cast("decimal(18,6)")
    scored = bills.withColumns({"total": total, "line_sum": line_sum})
    outcome = (F.when(F.col("line_sum") == 0, "no_lines")
               .when(F.col("total").isNull(), "no_total")
               .when(F.abs(F.col("total") - F.col("line_sum")) <= t * F.col("line_sum"), "repaired")
               .otherwise("rejected"))
    holding = field_or_empty("doc", "holding_info")
    return scored.withColumn("outcome", outcome).select(
        "*",
        F.when(F.col("outcome") == "repaired", F.col("line_sum")).alias("new_total"),
        F.when(F.col("outcome") == "repaired", "N").when(F.col("outcome") == "rejected", "Y")
        .alias("reject_flag"),
        F.when((F.col("outcome") == "rejected") & (holding != ""), holding).alias("reject_info"))


def reconcile_charges(worklist: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Repair totals close to the line sum, reject those far off.

    The test ``|total - line_sum| <= t * line_sum`` avoids a division, so a
    zero line sum is its own outcome (``no_lines``) rather than an error.
    """
    bills = with_issue_flags(worklist).where("charges_issue")
    return with_charge_repair(bills, tolerance).select("id", *CHARGE_REPAIR)


def charge_entries(charge: Column) -> Column:
    """What a charge repair (a struct of its columns) sets in the claim; NULL if nothing.

    Money is written as text with two decimals.
    """
    money = charge["new_total"].cast("decimal(18,2)").cast("string")
    repaired = F.array(
        F.struct(F.lit("total_charges").alias("key"), money.alias("value")),
        F.struct(F.lit("balance").alias("key"), money.alias("value")),
        F.struct(F.lit("reject_flag").alias("key"), F.lit("N").alias("value")))
    rejected = F.array(
        F.struct(F.lit("reject_flag").alias("key"), F.lit("Y").alias("value")),
        F.struct(F.lit("reject_info").alias("key"), charge["reject_info"].alias("value")),
        F.struct(F.lit("holding_info").alias("key"), F.lit("").alias("value")),
        F.struct(F.lit("holding_flag").alias("key"), F.lit("N").alias("value")))
    # a rejected claim without a reason keeps its reject_info key as it is
    rejected = F.filter(rejected, lambda e: ~((e["key"] == "reject_info") & e["value"].isNull()))
    return F.when(charge["outcome"] == "repaired", repaired).when(charge["outcome"] == "rejected", rejected)
