"""The four repairs of held claims in one pass over the worklist.

Every claim carries its repairs as columns, so the worklist is staged once
and joined once with the provider registry and the postal directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import field, merge_doc
from claimflow.operators.addresses import CITY_REPAIR, city_entries, with_city_repair
from claimflow.operators.charges import CHARGE_REPAIR, charge_entries, with_charge_repair
from claimflow.operators.facility import facility_entries, with_facility, with_resolved_name
from claimflow.operators.worklist import with_issue_flags


def packed(rows: DataFrame, name: str, columns: tuple[str, ...], applies: str) -> DataFrame:
    """``rows`` with some columns as one struct, which is NULL where ``applies`` is not true."""
    return rows.withColumn(name, F.when(F.col(applies), F.struct(*columns))).drop(*columns)


def repair_claims(worklist: DataFrame, directory: DataFrame, registry: DataFrame, overrides: DataFrame | None = None,
                  bypass=(), tolerance: float = 1.0) -> DataFrame:
    """Every staged claim with its repairs.

    ``resolved_name`` is the facility name, ``city`` and ``charge`` are
    structs, and ``zip5`` is the ZIP cut to five characters.  Each is NULL for
    a claim that is not held for that issue.
    """
    claims = with_facility(with_issue_flags(worklist)).select(
        "id", "doc", "facility", "facility_npi", "facility_issue", "city_issue", "charges_issue", "sole_issue")
    rows = with_resolved_name(claims, registry, overrides)
    rows = rows.withColumn("resolved_name", F.when(F.col("facility_issue"), F.col("resolved_name")))
    rows = packed(with_city_repair(rows, directory, bypass), "city", CITY_REPAIR, "city_issue")
    rows = packed(with_charge_repair(rows, tolerance), "charge", CHARGE_REPAIR, "charges_issue")
    return rows.withColumn("zip5", F.substring(field("doc", "patient_zip"), 1, 5))


def zip_changed() -> Column:
    return F.coalesce(F.col("zip5") != field("doc", "patient_zip"), F.lit(False))


def patch_steps() -> list[Column]:
    """What each repair sets in a claim, in the order they apply; NULL for nothing."""
    trimmed = F.array(F.struct(F.lit("patient_zip").alias("key"), F.col("zip5").alias("value")))
    return [facility_entries(), city_entries(F.col("city")), charge_entries(F.col("charge")),
            F.when(zip_changed(), trimmed)]


def repair_patches(repairs: DataFrame) -> DataFrame:
    """The patches of all repairs as rows ``id, step, key, value``."""
    def numbered(entries: Column, step: int) -> Column:
        return F.transform(F.coalesce(entries, F.array()), lambda e: F.struct(F.lit(step).alias("step"), e["key"], e["value"]))

    steps = [numbered(entries, step) for step, entries in enumerate(patch_steps(), start=1)]
    return repairs.select("id", F.explode(F.concat(*steps)).alias("e")).select(
        "id", "e.step", F.col("e.key").alias("key"), F.col("e.value").alias("value"))


def with_patch(repairs: DataFrame) -> DataFrame:
    """``id, doc, patch``: the repairs of each claim as one map, later repairs winning."""
    empty = F.create_map().cast("map<string,string>")
    maps = [F.coalesce(F.map_from_entries(entries), empty) for entries in patch_steps()]
    return repairs.select("id", "doc", reduce(merge_doc, maps).alias("patch"))


def outcome_counts(repairs: DataFrame) -> DataFrame:
    """Candidates, changed and remaining claims per repair kind, in one aggregation."""
    renamed = F.col("resolved_name").isNotNull() & ~F.col("resolved_name").eqNullSafe(F.col("facility"))
    kinds = {"facility": (F.col("facility_issue"), renamed),
             "city": (F.col("city_issue"), F.col("city.outcome") == "repaired"),
             "charges": (F.col("charges_issue"), F.col("charge.outcome").isin("repaired", "rejected")),
             "zip": (F.lit(True), zip_changed())}
    counts = repairs.agg(*[F.struct(F.lit(kind).alias("repair"), F.count_if(applies).alias("candidates"),
                                    F.count_if(applies & changed).alias("changed")).alias(kind)
                           for kind, (applies, changed) in kinds.items()])
    return counts.select(F.explode(F.array(*kinds)).alias("c")).select(
        "c.repair", "c.candidates", "c.changed", (F.col("c.candidates") - F.col("c.changed")).alias("remaining"))
