"""Staging of held claims and the views people work from.

The worklist is the set of recent, unprocessed held claims that are not yet
settled downstream and have a domestic patient address.  Every repair job
starts from it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import field, field_or_empty, parse_doc
from claimflow.functions.text import digits_only, round_whole, utc_date

WORKLIST_COLUMNS = ["id", "cust_id", "cust_name", "pat_acct", "created_at", "notes", "content"]


def with_doc(df: DataFrame) -> DataFrame:
    """Add the parsed ``doc`` map of ``content`` unless it is already there."""
    return df if "doc" in df.columns else df.withColumn("doc", parse_doc("content"))


def as_of_column(as_of, pending: DataFrame) -> Column:
    """``as_of`` as a timestamp column; by default the newest ``created_at``.

    The default is a scalar subquery, so it stays lazy and is computed once.
    """
    if as_of is None:
        return pending.select(F.max("created_at")).scalar()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (_dt.datetime, _dt.date)):
        return F.lit(as_of).cast("timestamp")
    return F.lit(str(as_of)).cast("timestamp")


def stage_worklist(pending: DataFrame, settled: DataFrame, customers: DataFrame,
                   as_of=None, marker: str = "BOTNOTE", street_deny: str | None = None,
                   city_deny: Sequence[str] = (), days: int = 30) -> DataFrame:
    """Open held claims with the customer name, masked notes and ``doc``.

    Settled accounts are removed with an anti join (a NULL key never matches,
    so such a claim stays); the customer lookup is a left join that Spark
    broadcasts when the lookup is small.
    """
    as_of_c = as_of_column(as_of, pending)
    doc = parse_doc("content")
    recent = F.datediff(utc_date(as_of_c), utc_date("created_at")) < days
    base = (pending
            .where((F.col("processed") == F.lit(False)) & recent)
            .withColumn("doc", doc))
    zip_ = field("doc", "patient_zip")
    state = field("doc", "patient_state")
    street = field("doc", "patient_addr1")
    city = field("doc", "patient_city")
    domestic = (F.length(digits_only(zip_)).isin(5, 9) & (state != "PR")
                & street.isNotNull() & city.isNotNull())
    if street_deny:
        domestic = domestic & ~street.rlike("(?i)" + street_deny)
    if city_deny:
        domestic = domestic & ~city.isin(list(city_deny))
    base = base.where(domestic)
    settled_keys = settled.select("cust_id", "pat_acct")
    open_ = base.join(settled_keys, on=["cust_id", "pat_acct"], how="left_anti")
    named = open_.join(customers.select("cust_id", "cust_name"), on="cust_id", how="left")
    masked = F.when(F.col("notes").rlike("(?i)" + _quote(marker)), F.lit(None)).otherwise(F.col("notes"))
    return named.select("id", "cust_id", "cust_name", "pat_acct", "created_at",
                        masked.alias("notes"), "content", "gross_charges", "doc")


def open_pending_worklist(pending: DataFrame, settled: DataFrame, customers: DataFrame,
                          **params) -> DataFrame:
    """The staged worklist rows (see :func:`stage_worklist`)."""
    return stage_worklist(pending, settled, customers, **params).select(*WORKLIST_COLUMNS)


def _quote(text: str) -> str:
    return "\\Q" + text + "\\E"


def reason_sql(df: DataFrame) -> Column:
    """First of non-empty notes, non-empty holding_info, reject_info, hodling_info."""
    notes = F.col("notes")
    holding = field("doc", "holding_info")
    return F.coalesce(F.nullif(notes, F.lit("")), F.nullif(holding, F.lit("")),
                      field("doc", "reject_info"), field("doc", "hodling_info"))


def reason_display() -> Column:
    """holding_info when non-empty, else reject_info, NULL becoming ''."""
    holding = field("doc", "holding_info")
    return F.when(holding.isNotNull() & (holding != ""), holding) \
        .otherwise(field_or_empty("doc", "reject_info"))


def hold_reason(worklist: DataFrame) -> DataFrame:
    wl = with_doc(worklist)
    return wl.select("id", reason_sql(wl).alias("reason_sql"), reason_display().alias("reason_display"))


def issue_flag_columns() -> list[Column]:
    info = field_or_empty("doc", "holding_info")
    parts = F.filter(F.split(info, ";"), lambda p: F.trim(p) != "")
    return [
        info.contains("facility name").alias("facility_issue"),
        (info.contains("city name") | info.contains("state")).alias("city_issue"),
        (info.contains("<>") & info.contains("sum of charges")).alias("charges_issue"),
        (F.size(parts) == 1).alias("sole_issue"),
    ]


def with_issue_flags(worklist: DataFrame) -> DataFrame:
    wl = with_doc(worklist)
    return wl.select("*", *issue_flag_columns())


def hold_issue_flags(worklist: DataFrame) -> DataFrame:
    return with_issue_flags(worklist).select(
        "id", "facility_issue", "city_issue", "charges_issue", "sole_issue")


def _address(doc: str, prefix: str) -> Column:
    def part(k: str) -> Column:
        return field_or_empty(doc, f"{prefix}_{k}")
    return F.concat(part("addr1"), F.lit(", "), part("addr2"), F.lit(", "), part("city"),
                    F.lit(", "), part("state"), F.lit(" "), part("zip"))


def worklist_view(worklist: DataFrame, as_of_c: Column, assignee: str = "") -> DataFrame:
    """Rows for people to work, newest first."""
    wl = with_doc(worklist)
    created_date = utc_date("created_at")
    doc_total = round_whole(F.trim(field("doc", "total_charges")).try_cast("decimal(38,6)"))
    total = F.coalesce(F.col("gross_charges").cast("decimal(18,2)"), doc_total.cast("decimal(18,2)"))
    view = wl.select(
        "id",
        created_date.alias("created_date"),
        field("doc", "claim_type").alias("inst_prof"),
        "cust_id", "pat_acct",
        total.alias("total_charges"),
        reason_sql(wl).alias("reason"),
        _address("doc", "patient").alias("patient_addr"),
        field("doc", "facility").alias("facility"),
        field("doc", "facility_npi").alias("facility_npi"),
        _address("doc", "facility").alias("facility_addr"),
        field("doc", "holding_flag").alias("holding_flag"),
        field("doc", "reject_flag").alias("reject_flag"),
        F.lit(assignee).alias("assigned"),
        F.datediff(utc_date(as_of_c), created_date).alias("aging"),
    )
    return view.orderBy(F.col("created_date").desc_nulls_first(),
                        F.col("cust_id").asc_nulls_last(), F.col("pat_acct").asc_nulls_last())


def customer_hold_report(worklist: DataFrame) -> DataFrame:
    """Per customer: bills, accounts, issue counts and the oldest claim."""
    flagged = with_issue_flags(worklist)
    return flagged.groupBy("cust_id").agg(
        F.any_value("cust_name").alias("cust_name"),
        F.count(F.lit(1)).alias("bills"),
        F.count_distinct("pat_acct").alias("accounts"),
        F.count_if("facility_issue").alias("facility"),
        F.count_if("city_issue").alias("city"),
        F.count_if("charges_issue").alias("charges"),
        F.count_if("sole_issue").alias("sole"),
        F.min("created_at").alias("oldest"),
    )


def _unprocessed_by_flag(pending: DataFrame) -> DataFrame:
    return (pending.where(F.col("processed") == F.lit(False))
            .select(field(parse_doc("content"), "holding_flag").alias("holding_flag"),
                    "cust_id", "pat_acct"))


def hold_summary(pending: DataFrame) -> DataFrame:
    """Unprocessed claims and distinct accounts per holding flag, exactly."""
    return _unprocessed_by_flag(pending).groupBy("holding_flag").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("cust_id", "pat_acct").alias("accounts"))


def approx_hold_summary(pending: DataFrame, lg_k: int = 14) -> DataFrame:
    """As :func:`hold_summary` with the account count from an HLL sketch.

    The sketch is mergeable and fixed in size, so no distinct values are
    shuffled; small counts are kept exactly by the sketch's coupon list.
    """
    acct = F.when(F.col("cust_id").isNotNull() & F.col("pat_acct").isNotNull(),
                  F.concat_ws("\u0001", F.col("cust_id").cast("string"), "pat_acct"))
    return _unprocessed_by_flag(pending).groupBy("holding_flag").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg(acct, lg_k)).alias("accounts"))


def trim_patient_zip(worklist: DataFrame) -> DataFrame:
    """First five characters of every staged claim's patient ZIP."""
    wl = with_doc(worklist)
    z = field("doc", "patient_zip")
    zip5 = F.substring(z, 1, 5)
    return wl.select("id", zip5.alias("zip5"), (zip5 != z).alias("changed"))
