"""Accounts across all tables: where each stands, and how payers keep their word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.documents import field, parse_doc
from claimflow.functions.text import collapse_blanks, utc_date
from claimflow.operators.responses import actionable_responses, non_duplicate_payments, remittance_parts

ACCOUNT = ["cust_id", "pat_acct"]


def account_status(pending: DataFrame, settled: DataFrame, billing: DataFrame, responses: DataFrame,
                   payments: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per account found in any of the five tables.

    Every table gives rows of the same columns, set only where the table has
    something to say.  Their union is aggregated once by account, with partial
    sums before that one shuffle, instead of five outer joins.  Responses are
    first reduced to the latest time per account and code, so that an account
    with any number of them brings only as many rows as there are codes.
    """
    not_duplicate = F.col("duplicate_payment") == F.lit(False)
    latest = responses.groupBy(*ACCOUNT, "code").agg(F.max("created_at").alias("at"))
    parts = [
        pending.select(*ACCOUNT, (F.col("processed") == F.lit(False)).cast("int").alias("held")),
        settled.select(*ACCOUNT, (F.col("settled_as") == "accepted").alias("accepted"),
                       (F.col("settled_as") == "rejected").alias("rejected")),
        billing.select("cust_id", field(parse_doc("content"), "pat_acct").alias("pat_acct"), F.lit(1).alias("billed")),
        latest.select(*ACCOUNT, F.struct("at", "code").alias("response")),
        payments.select(*ACCOUNT, F.when(not_duplicate, F.col("trans_amt")).alias("paid"),
                        F.when(not_duplicate, F.col("trans_date")).alias("last_trans")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    last = F.col("last_response")
    codes = F.transform(F.filter("responses", lambda r: r["at"] == last), lambda r: r["code"])
    return (rows.where("cust_id IS NOT NULL AND pat_acct IS NOT NULL").groupBy(*ACCOUNT)
            .agg(F.coalesce(F.sum("held"), F.lit(0)).alias("held"),
                 F.coalesce(F.max("accepted"), F.lit(False)).alias("accepted"),
                 F.coalesce(F.max("rejected"), F.lit(False)).alias("rejected"),
                 F.coalesce(F.sum("billed"), F.lit(0)).alias("billed"),
                 F.max("response.at").alias("last_response"), F.collect_list("response").alias("responses"),
                 F.sum("paid").cast("decimal(18,2)").alias("paid"), F.max("last_trans").alias("last_trans"))
            .join(customers.select("cust_id", "cust_name"), "cust_id", "left")
            .select(*ACCOUNT, "cust_name", "held", "accepted", "rejected", "billed", "last_response",
                    F.when(last.isNotNull(), F.array_join(F.array_sort(codes), "; ")).alias("last_codes"),
                    "paid", "last_trans"))


def payer_name(name: Column) -> Column:
    """A payer in upper case, trimmed and with blanks collapsed."""
    return collapse_blanks(F.upper(name))


def next_after(rows: DataFrame, keys: list[str], day: str, wanted: str, name: str) -> DataFrame:
    """``rows`` with the earliest ``wanted`` date later than ``day`` among the rows of the same keys.

    Rows are taken from the latest day back, so the minimum grows with each
    row and no row is compared with all others.
    """
    days = F.datediff(F.col(day), F.lit("1970-01-01"))
    later = Window.partitionBy(*keys).orderBy(days.desc()).rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn(name, F.min(wanted).over(later))


def payer_turnaround(responses: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payer: payment notices, those followed by money, the median wait and the money still awaited.

    Notices are counted per account, day and payer before they meet the days
    on which money came, so an account brings at most a few rows per day,
    however many notices and payments it has.
    """
    notices = (actionable_responses(responses).where(F.col("code") == "835-B13")
               .withColumn("insurance_name", payer_name(F.col("insurance_name"))).distinct())
    payment = remittance_parts(F.col("note"))[2]
    announced = (notices.select(*ACCOUNT, F.col("insurance_name").alias("payer"), utc_date("created_at").alias("day"), payment)
                 .groupBy(*ACCOUNT, "payer", "day").agg(F.count("*").alias("n"), F.sum("payment").alias("amount")))
    money = (non_duplicate_payments(payments).where("trans_amt > 0 AND cust_id IS NOT NULL AND pat_acct IS NOT NULL")
             .select(*ACCOUNT, F.col("trans_date").alias("day"), F.col("trans_date").alias("paid_on")).distinct())
    matched = next_after(announced.unionByName(money, allowMissingColumns=True), ACCOUNT, "day", "paid_on", "followed_on")
    followed = F.col("followed_on").isNotNull()
    wait = F.datediff("followed_on", "day")
    awaited = F.sum(F.when(~followed, F.col("amount")))
    return (matched.where("n IS NOT NULL").groupBy("payer")
            .agg(F.sum("n").alias("notices"), F.coalesce(F.sum(F.when(followed, F.col("n"))), F.lit(0)).alias("followed"),
                 F.percentile(wait, F.lit(0.5), F.when(followed, F.col("n")).otherwise(F.lit(0))).alias("median_days"),
                 F.coalesce(awaited.cast("decimal(28,0)"), F.lit(0).cast("decimal(28,0)")).alias("awaited")))
