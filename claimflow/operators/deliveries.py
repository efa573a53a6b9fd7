"""Placement claims over all deliveries: the current version of each, and those due for return.

Customers send a claim again when something about it changed.  The version
in the latest file counts, by the date and then the number in the file's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import format_date, format_money, trim_space
from claimflow.operators.placement import first_rows, fv

FILE_NAME = r"^placement_(\d+)_(\d{8})_(\d+)\.txt$"
CLAIM = ["cust_id", "account", "statement_from", "statement_through"]
PAYERS = [f"PAYOR_NAME_{n}" for n in range(1, 6)]


def delivered_claims(records: DataFrame) -> DataFrame:
    """The complete claims of every delivered file, one row per file and claim.

    Only the few fields that later steps need leave the parsed line.
    """
    total = format_money(fv("TOTAL_CLAIM_CHARGE_AMT"))
    admitted = F.concat(format_date(fv("ADMISSION_DATE")), fv("ADMISSION_HOUR"), F.lit("00"))
    rows = first_rows(records.where(F.col("file_name").rlike(FILE_NAME)), total.alias("total_charges"),
                      admitted.alias("admission_date_time"), fv("PATIENT_STATE").alias("patient_state"),
                      F.array(*map(fv, PAYERS)).alias("payers"))

    def of_name(part: int) -> Column:
        return F.regexp_extract("file_name", FILE_NAME, part)

    return rows.where("complete").select(
        of_name(1).cast("bigint").alias("cust_id"), F.col("acct").alias("account"),
        F.col("k_from").alias("statement_from"), F.col("k_through").alias("statement_through"),
        of_name(2).alias("delivered"), of_name(3).cast("decimal(38,0)").alias("number"),
        "file_name", "line_no", "total_charges", "admission_date_time", "patient_state", "payers")


def current_claims(delivered: DataFrame) -> DataFrame:
    """One row per claim: how often it came, when first, and its latest version.

    Claims without an account number can't be told apart and are left out.
    """
    version = F.struct("file_name", "line_no", "total_charges", "admission_date_time", "patient_state", "payers")
    return (delivered.where("account <> ''").groupBy(*CLAIM)
            .agg(F.count_distinct("file_name").alias("deliveries"), valid_date(F.min("delivered")).alias("placed"),
                 F.max_by(version, F.struct("delivered", "number", "file_name")).alias("latest"))
            .select(*CLAIM, "deliveries", "placed", "latest.*"))


def unnamed_claims(delivered: DataFrame) -> DataFrame:
    """Rows set aside because they lack an account number."""
    return delivered.where("account = ''").select("file_name", "line_no", F.lit("no account number").alias("reason"))


def valid_date(text: Column) -> Column:
    """A date written ``yyyyMMdd`` or ``yyyy-MM-dd``; NULL for anything else."""
    plain = F.when(text.rlike(r"^\d{8}$|^\d{4}-\d{2}-\d{2}$"), F.replace(text, F.lit("-"), F.lit("")))
    return F.try_to_timestamp(plain, F.lit("yyyyMMdd")).cast("date")


def claims_to_return(current: DataFrame, rules: DataFrame, as_of: Column) -> DataFrame:
    """Claims whose time with the agency is over on ``as_of`` under their customer's rules.

    A customer has a handful of rules.  The fitting one of the lowest
    priority_order decides, the earliest due date on ties.
    """
    def plain(value: Column | str) -> Column:
        return F.upper(trim_space(value))

    r = rules.select(F.col("cust_id").alias("r_cust"), "priority_order", "return_days_edos", "return_days_placement",
                     (F.col("return_all_accounts_ind") == "Y").alias("fits_all"),
                     plain("state").alias("r_state"), plain("cust_payer_name").alias("r_payer"))
    named = ((F.col("r_state") != "") & (F.col("r_payer") != "") & (plain(F.col("patient_state")) == F.col("r_state"))
             & F.array_contains(F.transform("payers", plain), F.col("r_payer")))
    fits = (F.col("cust_id") == F.col("r_cust")) & (F.coalesce("fits_all", F.lit(False)) | F.coalesce(named, F.lit(False)))
    end = valid_date(F.when(F.col("statement_through") == "", F.col("statement_from")).otherwise(F.col("statement_through")))
    due = F.least(F.date_add("placed", F.col("return_days_placement")), F.date_add(end, F.col("return_days_edos")))
    return (current.join(r, fits).groupBy(*CLAIM, "placed")
            .agg(F.min(F.struct("priority_order", due.alias("due"))).alias("rule"))
            .select(*CLAIM, "placed", "rule.priority_order", "rule.due").where(F.col("due") <= as_of))
