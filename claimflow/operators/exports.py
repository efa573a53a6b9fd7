"""Table and file reconciliation, delimited exports and service-line documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import parse_doc
from claimflow.sources.landed import named_file

RETURN_CONFIG_COLUMNS = ("cust_id", "state", "cust_payer_id", "cust_payer_name", "cust_financial_class",
                         "return_days_edos", "return_days_placement", "priority_order",
                         "return_all_accounts_ind")


def as_text_columns(df: DataFrame, cols=RETURN_CONFIG_COLUMNS) -> DataFrame:
    """All columns as text, integers in plain digits and NULL as ''."""
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in cols])


def delimited_file_rows(landed: DataFrame, name: str, cols=RETURN_CONFIG_COLUMNS, sep: str = "|") -> DataFrame:
    """Data lines of a landed delimited file split into ``cols`` by header name.

    Values are taken exactly as written; a missing field is ''.
    """
    lines = named_file(landed, name)
    pattern = "\\" + sep
    header = lines.where(F.col("line_no") == 1).select(
        "file_name", F.split(F.col("line"), pattern).alias("hdr"))
    data = lines.where(F.col("line_no") > 1).select("file_name", F.split(F.col("line"), pattern, -1).alias("v"))
    j = data.join(header, "file_name")

    def value(c: str) -> Column:
        pos = F.array_position(F.col("hdr"), F.lit(c)).cast("int")
        return F.coalesce(F.when(pos > 0, F.try_element_at(F.col("v"), pos)), F.lit(""))
    return j.select(*[value(c).alias(c) for c in cols])


def symmetric_difference(left: DataFrame, right: DataFrame, left_name: str = "table",
                         right_name: str = "file") -> DataFrame:
    """Distinct rows present on exactly one side, tagged with that side."""
    only_left = left.subtract(right).select(F.lit(left_name).alias("side"), "*")
    only_right = right.subtract(left).select(F.lit(right_name).alias("side"), "*")
    return only_left.unionByName(only_right)


def accepted_bills(settled: DataFrame, cust) -> DataFrame:
    """A customer's accepted bills in export order (repeats kept)."""
    c = cust if isinstance(cust, Column) else F.lit(cust).cast("bigint")
    rows = settled.where((F.col("cust_id") == c) & (F.col("settled_as") == "accepted"))
    return rows.select("cust_id", "pat_acct", "settled_as", "settled_at").orderBy(
        F.col("pat_acct").asc_nulls_last(), F.col("settled_at").asc_nulls_last(),
        F.col("settled_as").asc_nulls_last())


SERVICE_LINE_KEY = r"^LX(\d+)_(.+)$"


def explode_service_lines(claims: DataFrame) -> DataFrame:
    """Long-form service lines ``id, line_no, field, value`` from ``LXnn_field`` keys."""
    docs = claims.select("id", F.explode(parse_doc("content")).alias("key", "value"))
    lines = docs.where(F.col("key").rlike(SERVICE_LINE_KEY))
    return lines.select("id", F.regexp_extract("key", SERVICE_LINE_KEY, 1).cast("int").alias("line_no"),
                        F.regexp_extract("key", SERVICE_LINE_KEY, 2).alias("field"), "value")


def nest_service_lines(lines: DataFrame, width: int = 3) -> DataFrame:
    """Service-line rows back into per-claim ``LX{nnn}_{field}`` document keys.

    Lines are numbered by ``line_no``; ``width`` sets the zero padding.  The
    per-claim map holds only that claim's own line fields, with keys sorted so
    the JSON text is the same however the rows were shuffled.
    """
    key = F.concat(F.lit("LX"), F.format_string(f"%0{width}d", F.col("line_no")), F.lit("_"), F.col("field"))
    # Differently padded keys can name one field twice (LX1_charge, LX01_charge): the greater value stays.
    single = lines.groupBy("id", key.alias("k")).agg(F.max("value").alias("value"))
    entries = F.array_sort(F.collect_list(F.struct("k", "value")))
    g = single.groupBy("id").agg(F.map_from_entries(entries).alias("lines"))
    return g.select("id", F.size("lines").alias("n_keys"), F.to_json("lines").alias("lines_json"))
