"""Daily work logs: parsing, name shortening, ZIP fill and removal lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.names import abbreviate_name
from claimflow.functions.text import cut_after_word, normalize_address_text, trim_space
from claimflow.operators.addresses import DEFAULT_SUFFIXES, normalized_directory, unique_by_key
from claimflow.sources.landed import worklog_lines

ANNOTATION = r"^(.*)[ \t]+\(([^()]*)\)$"
NAME_LINE = r"^(\d{7})[ \t]*\|(.*)$"
ADDRESS_LINE = r"^I(\d{7})\|(.*)$"


def parse_work_log(landed: DataFrame) -> DataFrame:
    """Name and address lines with claim id, fields and trailing annotation."""
    lines = worklog_lines(landed)
    line = F.col("line")
    annotated = line.rlike(ANNOTATION)
    body = F.when(annotated, F.regexp_extract(line, ANNOTATION, 1)).otherwise(line)
    note = F.when(annotated, F.regexp_extract(line, ANNOTATION, 2))
    b = lines.select("file_name", "line_no", "line", body.alias("body"), note.alias("annotation"))
    is_name = F.col("body").rlike(NAME_LINE)
    is_addr = F.col("body").rlike(ADDRESS_LINE)
    parts = F.split(F.regexp_extract("body", ADDRESS_LINE, 2), ",", 3)
    return b.where(is_name | is_addr).select(
        "file_name", "line_no",
        F.when(is_name, "name").otherwise("address").alias("kind"),
        F.when(is_name, F.regexp_extract("body", NAME_LINE, 1))
        .otherwise(F.regexp_extract("body", ADDRESS_LINE, 1)).alias("log_id"),
        F.when(is_name, trim_space(F.regexp_extract("body", NAME_LINE, 2))).alias("name"),
        F.when(~is_name, trim_space(F.try_element_at(parts, F.lit(1)))).alias("street"),
        F.when(~is_name, trim_space(F.try_element_at(parts, F.lit(2)))).alias("city"),
        F.when(~is_name, trim_space(F.try_element_at(parts, F.lit(3)))).alias("state"),
        "annotation", "line")


def unhandled_log_lines(parsed: DataFrame, min_name_chars: int = 39) -> DataFrame:
    """Lines still needing a change: not yet annotated, and long enough for names."""
    line = F.col("line")
    open_ = ~line.contains("changed to") & ~line.contains("to add zip")
    long_enough = (F.col("kind") == "address") | (F.length(line) >= min_name_chars)
    return parsed.where(open_ & long_enough)


def latest_log_line_per_id(parsed: DataFrame) -> DataFrame:
    """Last line per (file, kind, claim id), by a partial max-by aggregate."""
    g = parsed.groupBy("file_name", "kind", "log_id").agg(
        F.max_by(F.struct("line_no", "line"), "line_no").alias("last"))
    return g.select("file_name", "kind", "log_id", "last.line_no", "last.line")


def abbreviate_names(unhandled: DataFrame, limit: int = 30) -> DataFrame:
    """Shortened names of unhandled name lines, with the annotated line.

    Rules run once per distinct name and are joined back, since work logs
    repeat the same company names many times.
    """
    names = unhandled.where(F.col("kind") == "name")
    distinct_names = names.select("name").distinct().select(
        "name", abbreviate_name(F.col("name"), limit).alias("short_name"))
    j = names.join(distinct_names, names["name"].eqNullSafe(distinct_names["name"]), "left") \
        .drop(distinct_names["name"])
    changed = F.col("short_name").isNotNull() & (F.col("short_name") != F.col("name"))
    out_line = F.when(changed, F.concat(F.col("line"), F.lit(" (changed to "), F.col("short_name"),
                                        F.lit(")"))).otherwise(F.col("line"))
    return j.select("file_name", "line_no", "log_id", "name", "short_name",
                    changed.alias("changed"), out_line.alias("out_line"))


def address_lines(unhandled: DataFrame) -> DataFrame:
    """Unhandled address lines with their normalized place (``k_street, k_city, k_state``)."""
    return unhandled.where(F.col("kind") == "address").select(
        "file_name", "line_no", "log_id", "line",
        normalize_address_text("street").alias("k_street"),
        normalize_address_text("city").alias("k_city"),
        normalize_address_text("state").alias("k_state"))


def zip_by_place(directory: DataFrame) -> DataFrame:
    """The ZIP of every place (as in :func:`address_lines`) whose directory rows agree on it, as ``m.zip5``."""
    d = normalized_directory(directory).select(
        F.col("street").alias("k_street"), F.col("city").alias("k_city"),
        F.col("state").alias("k_state"), "zip5")
    return unique_by_key(d.distinct(), ["k_street", "k_city", "k_state"], ["zip5"])


def with_zip_note(zip5: Column) -> Column:
    """The raw line, followed by the ZIP to add where one was found."""
    note = F.concat(F.col("line"), F.lit(" (to add zip "), zip5, F.lit(")"))
    return F.when(zip5.isNotNull(), note).otherwise(F.col("line"))


def fill_missing_zip(unhandled: DataFrame, directory: DataFrame) -> DataFrame:
    """Directory ZIP for unhandled address lines; ambiguous keys get none."""
    j = address_lines(unhandled).join(zip_by_place(directory), ["k_street", "k_city", "k_state"], "left")
    zip5 = F.col("m.zip5")
    return j.select("file_name", "line_no", "log_id", zip5.alias("zip5"), with_zip_note(zip5).alias("out_line"))


def retry_missing_zip(unhandled: DataFrame, directory: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """A second try for the lines that :func:`fill_missing_zip` leaves open.

    The street is cut after its first suffix word, which drops units and
    stray text; directory streets are taken whole.
    """
    place = ["k_street", "k_city", "k_state"]
    known = zip_by_place(directory)
    open_lines = address_lines(unhandled).join(known, place, "left_anti")
    cut = open_lines.withColumn("k_street", cut_after_word("k_street", suffixes))
    zip5 = F.col("m.zip5")
    return cut.join(known, place, "left").select(
        "file_name", "line_no", "log_id", F.col("k_street").alias("cut_street"), zip5.alias("zip5"),
        with_zip_note(zip5).alias("out_line"))


def classify_log_removals(landed: DataFrame) -> DataFrame:
    """Work-log lines that mark a claim for removal, with class and claim id."""
    line = F.col("line")
    no_zip = line.rlike(r"^I\d{7}\|") & ~line.contains("to change") & ~line.contains("to add")
    no_dx = line.rlike(r"^\d{7}\s:\sno\sdx_code_desc")
    other = line.rlike(r"^\d{7}:\s[\p{L}\p{N}_]")
    reason = F.when(no_zip, "no_zip").when(no_dx, "no_dx_desc").when(other, "other")
    rows = worklog_lines(landed).select("file_name", "line_no", reason.alias("reason"),
                                        F.regexp_extract(line, r"(\d{7})", 1).alias("log_id"))
    return rows.where(F.col("reason").isNotNull())


def removal_ids(removals: DataFrame) -> DataFrame:
    return removals.select("log_id").distinct()


def removal_counts(removals: DataFrame) -> DataFrame:
    return removals.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"),
                                          F.count_distinct("log_id").alias("ids"))


def annotated_log(landed: DataFrame, names: DataFrame, zips: DataFrame) -> DataFrame:
    """Every work-log line, with changed name lines and filled ZIP lines annotated."""
    changes = (names.where("changed").select("file_name", "line_no", "out_line")
               .unionByName(zips.where(F.col("zip5").isNotNull()).select("file_name", "line_no", "out_line")))
    lines = worklog_lines(landed).select("file_name", "line_no", "line")
    j = lines.join(changes, ["file_name", "line_no"], "left")
    return j.select("file_name", "line_no", F.coalesce("out_line", "line").alias("line"),
                    F.col("out_line").isNotNull().alias("changed"))
