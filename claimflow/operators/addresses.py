"""Address standardization against a postal directory table.

The directory stands in for a postal web service.  Each match tier is an
equi-join on normalized text; within a tier the directory is first reduced
to one row per key (keys whose rows disagree become misses), so a join can
never multiply claims.  The directory is never forced into a broadcast: a
real one is large, and Spark picks the strategy from its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import field
from claimflow.functions.text import cut_after_word, digits_only, normalize_address_text
from claimflow.operators.worklist import reason_sql, with_doc, with_issue_flags

# Street-suffix words that end the street part of an address line.
DEFAULT_SUFFIXES = ("ST", "AVE", "RD", "DR", "BLVD", "LN", "CT", "WAY", "PL", "TER", "PKWY",
                    "HWY", "CIR", "STREET", "AVENUE", "ROAD", "DRIVE")


def cut_street(street: Column, suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> Column:
    """Normalized street cut after its leftmost suffix word."""
    return cut_after_word(normalize_address_text(street), list(suffixes))


def cut_streets(pending: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    docs = with_doc(pending)
    street = field("doc", "patient_addr1")
    return docs.where(street.isNotNull()).select("id", cut_street(street, suffixes).alias("cut_street"))


def normalized_directory(directory: DataFrame) -> DataFrame:
    """Directory rows with normalized text, exact repeats removed."""
    return directory.select(
        normalize_address_text("street").alias("street"),
        normalize_address_text("city").alias("city"),
        normalize_address_text("state").alias("state"),
        F.col("zip5"), F.col("zip4")).distinct()


def unique_by_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key whose rows agree on ``values``, the values as struct ``m``.

    Keys whose rows disagree drop out.  The group is reduced by aggregation
    (min and max of a struct), never collected, so a hot key costs no more
    than any other.
    """
    v = F.struct(*values)
    agg = rows.groupBy(*keys).agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    return agg.where(F.col("lo") == F.col("hi")).select(*keys, F.col("lo").alias("m"))


def with_directory_match(bills: DataFrame, directory: DataFrame,
                         suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """Bills (with ``doc``), the tier that matched their patient address, and the directory row ``match``."""
    b = bills.select(
        "*",
        normalize_address_text(field("doc", "patient_addr1")).alias("b_street"),
        normalize_address_text(field("doc", "patient_city")).alias("b_city"),
        normalize_address_text(field("doc", "patient_state")).alias("b_state"),
        F.substring(digits_only(field("doc", "patient_zip")), 1, 5).alias("b_zip5"),
        cut_street(field("doc", "patient_addr1"), suffixes).alias("b_cut"))
    d = normalized_directory(directory)
    values = ["street", "city", "state", "zip5", "zip4"]
    keyed = d.select(F.col("street").alias("k_street"), F.col("city").alias("k_city"),
                     F.col("state").alias("k_state"), F.col("zip5").alias("k_zip"), *values)
    by_place = unique_by_key(keyed, ["k_street", "k_city", "k_state"], values)
    by_zip = unique_by_key(keyed, ["k_street", "k_zip"], values)
    t1 = by_place.select(F.col("k_street").alias("b_street"), F.col("k_city").alias("b_city"),
                         F.col("k_state").alias("b_state"), F.col("m").alias("m1"))
    t2 = by_zip.select(F.col("k_street").alias("b_street"), F.col("k_zip").alias("b_zip5"),
                       F.col("m").alias("m2"))
    t3 = by_place.select(F.col("k_street").alias("b_cut"), F.col("k_city").alias("b_city"),
                         F.col("k_state").alias("b_state"), F.col("m").alias("m3"))
    joined = (b.join(t1, ["b_street", "b_city", "b_state"], "left")
              .join(t2, ["b_street", "b_zip5"], "left")
              .join(t3, ["b_cut", "b_city", "b_state"], "left"))
    tier = (F.when(F.col("m1").isNotNull(), 1).when(F.col("m2").isNotNull(), 2)
            .when(F.col("m3").isNotNull(), 3))
    m = F.coalesce("m1", "m2", "m3")
    return joined.select(*bills.columns, tier.cast("int").alias("match_tier"), m.alias("match"))


def standardize_address(bills: DataFrame, directory: DataFrame,
                        suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """Three-tier match of each bill's patient address.

    Tier 1 matches street, city and state; tier 2 street and ZIP (this is what
    corrects a wrong city); tier 3 the cut street with city and state.
    Returns ``id, match_tier, std_address, city, state``.
    """
    matched = with_directory_match(with_doc(bills).select("id", "doc"), directory, suffixes)
    m = F.col("match")
    std = F.concat(m["street"], F.lit(","), m["city"], F.lit(","), m["state"], F.lit(" "),
                   m["zip5"], F.coalesce(m["zip4"], F.lit("")))
    return matched.select("id", "match_tier", F.coalesce(std, F.lit("")).alias("std_address"),
                          m["city"].alias("city"), m["state"].alias("state"))


CITY_REPAIR = ("outcome", "new_city", "new_state", "reject_flag", "release")


def with_city_repair(bills: DataFrame, directory: DataFrame, bypass: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Bills (with ``doc`` and issue flags) and the columns of :func:`repair_city_state`."""
    city, state = field("doc", "patient_city"), field("doc", "patient_state")
    bypassed = F.lit(False)
    for c, s in bypass:
        bypassed = bypassed | ((city == F.lit(c)) & (state == F.lit(s)))
    outcome = (F.when(bypassed, "bypassed")
               .when(F.col("match_tier").isNotNull(), "repaired").otherwise("missed"))
    repaired = F.col("outcome") == "repaired"
    return with_directory_match(bills, directory).withColumn("outcome", outcome).select(
        *bills.columns, "outcome",
        F.when(repaired, F.col("match.city")).alias("new_city"),
        F.when(repaired, F.col("match.state")).alias("new_state"),
        F.when(repaired, F.lit("N")).alias("reject_flag"),
        (repaired & F.col("sole_issue")).alias("release"))


def repair_city_state(worklist: DataFrame, directory: DataFrame,
                      bypass: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """City and state repair for claims held for a city or state issue."""
    flagged = with_issue_flags(worklist).where("city_issue").select("id", "doc", "sole_issue")
    return with_city_repair(flagged, directory, bypass).select("id", *CITY_REPAIR)


def release_entries() -> list[Column]:
    return [F.struct(F.lit("holding_flag").alias("key"), F.lit("N").alias("value")),
            F.struct(F.lit("holding_info").alias("key"), F.lit("").alias("value"))]


def city_entries(city: Column) -> Column:
    """What a city repair (a struct of its columns) sets in the claim; a released claim loses its hold."""
    base = F.array(
        F.struct(F.lit("patient_city").alias("key"), city["new_city"].alias("value")),
        F.struct(F.lit("patient_state").alias("key"), city["new_state"].alias("value")),
        F.struct(F.lit("reject_flag").alias("key"), F.lit("N").alias("value")))
    entries = F.when(city["release"], F.concat(base, F.array(*release_entries()))).otherwise(base)
    return F.when(city["outcome"] == "repaired", entries)


def city_by_street_and_zip(directory: DataFrame) -> DataFrame:
    """City and state (``m``) of every directory street and ZIP whose rows agree on them."""
    d = normalized_directory(directory).select(
        F.col("street").alias("k_street"), F.col("zip5").alias("k_zip"), "city", "state")
    return unique_by_key(d, ["k_street", "k_zip"], ["city", "state"])


def bad_city_matches(worklist: DataFrame, places: DataFrame) -> DataFrame:
    """Claims held for a bad city name, with the city and state of their street and ZIP."""
    wl = with_doc(worklist)
    cands = wl.where(reason_sql(wl).contains("bad city name:")).select(
        "id", "doc",
        normalize_address_text(field("doc", "patient_addr1")).alias("k_street"),
        F.substring(digits_only(field("doc", "patient_zip")), 1, 5).alias("k_zip"))
    return cands.join(places, ["k_street", "k_zip"], "left").select(
        "id", "doc", F.col("m.city").alias("new_city"), F.col("m.state").alias("new_state"),
        F.col("m").isNotNull().alias("updated"))


def release_city_candidates(worklist: DataFrame, directory: DataFrame) -> DataFrame:
    """Bad-city claims matched on street and ZIP, with the batch release gate.

    ``released`` is one scalar for the whole batch: every candidate updated,
    all of them professional (``837P``) claims, and at least one.
    """
    matched = bad_city_matches(worklist, city_by_street_and_zip(directory))
    gate = matched.agg(
        ((F.count_if("updated") == F.count(F.lit(1)))
         & (F.count(F.lit(1)) == F.count_if(field("doc", "claim_type") == "837P"))
         & (F.count(F.lit(1)) > 0)).alias("released"))
    return matched.select("id", "new_city", "new_state", "updated", gate.scalar().alias("released"), "doc")


def release_city_patches(candidates: DataFrame, step: int = 1) -> DataFrame:
    entries = F.array(
        F.struct(F.lit("patient_city").alias("key"), F.col("new_city").alias("value")),
        F.struct(F.lit("patient_state").alias("key"), F.col("new_state").alias("value")),
        F.struct(F.lit("reject_flag").alias("key"), F.lit("N").alias("value")),
        *release_entries())
    return (candidates.where("updated")
            .select("id", F.lit(step).alias("step"), F.explode(entries).alias("e"))
            .select("id", "step", "e.key", "e.value"))
