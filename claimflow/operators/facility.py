"""Facility-name repair: registry lookup, name choice and the crosswalk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import field
from claimflow.functions.text import collapse_blanks, cut_before_word, strip_punctuation, words
from claimflow.operators.addresses import release_entries
from claimflow.operators.worklist import reason_sql, with_doc, with_issue_flags

# Generic facility phrases, most specific first; removed from names before
# scoring and re-appended from the incoming text afterwards.
GENERIC_PHRASES = ("REGIONAL MEDICAL CENTER", "MEDICAL CENTER", "HEALTH SYSTEM", "HOSPITAL",
                   "CENTER", "CLINIC", "MEDICAL", "COMMUNITY", "HEALTH")
# Legal-form words; a name is cut from the first of them to its end.
LEGAL_FORMS = ("INC", "LLC", "LLP", "CORP", "CO", "PC", "DBA")

OVERRIDE_SCHEMA = "rule_order int, needle string, name string, npi string"


PROVIDER_NAMES = ("npi_used", "legal_name", "other_name", "overridden")


def with_provider_names(bills: DataFrame, registry: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Bills (with ``id, facility, facility_npi``) and the columns of :func:`provider_names`.

    Override rules are a short list supplied by the caller; of those whose
    text a facility contains, the one with the highest rule_order wins.
    """
    reg = registry.select(F.col("npi").alias("reg_npi"),
                          F.col("organization_name").alias("reg_legal"),
                          F.try_element_at("other_names", F.lit(1)).alias("reg_other"))
    looked_up = bills.join(reg, F.col("facility_npi") == F.col("reg_npi"), "left")
    if overrides is None:
        return looked_up.select(*bills.columns, F.col("facility_npi").alias("npi_used"),
                                F.col("reg_legal").alias("legal_name"),
                                F.col("reg_other").alias("other_name"),
                                F.lit(False).alias("overridden"))
    rules = overrides.select("rule_order", "needle", F.col("name").alias("o_name"), F.col("npi").alias("o_npi"))
    hits = (bills.select("id", "facility")
            .join(rules, F.col("facility").contains(F.col("needle")), "inner")
            .groupBy("id").agg(F.max_by(F.struct("o_name", "o_npi"), "rule_order").alias("o")))
    out = looked_up.join(hits, "id", "left")
    hit = F.col("o").isNotNull()
    return out.select(
        *bills.columns,
        F.when(hit, F.col("o.o_npi")).otherwise(F.col("facility_npi")).alias("npi_used"),
        F.when(hit, F.col("o.o_name")).otherwise(F.col("reg_legal")).alias("legal_name"),
        F.when(hit, F.lit(None)).otherwise(F.col("reg_other")).alias("other_name"),
        hit.alias("overridden"))


def with_facility(worklist: DataFrame) -> DataFrame:
    """Claims with their incoming facility name and provider id."""
    return worklist.withColumns({"facility": field("doc", "facility"), "facility_npi": field("doc", "facility_npi")})


def facility_bills(worklist: DataFrame) -> DataFrame:
    """``id, facility, facility_npi`` of claims held for a facility-name issue."""
    return with_facility(with_issue_flags(worklist).where("facility_issue")).select("id", "facility", "facility_npi")


def provider_names(worklist: DataFrame, registry: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Registry names for facility-issue bills, override rules winning."""
    return with_provider_names(facility_bills(worklist), registry, overrides).select("id", *PROVIDER_NAMES)


def clean_registry_name(c: Column) -> Column:
    """Punctuation to blanks, then cut at the first legal-form word."""
    return cut_before_word(strip_punctuation(c), LEGAL_FORMS)


def incoming_text(facility: Column) -> Column:
    """Parts of the incoming name longer than three characters, upper-cased."""
    parts = F.filter(F.split(facility, "_"), lambda p: F.length(p) > 3)
    return F.upper(F.array_join(parts, " "))


def name_base(c: Column) -> Column:
    """Name with the generic phrases (plural first) removed, blanks collapsed."""
    for phrase in GENERIC_PHRASES:
        c = F.replace(F.replace(c, F.lit(phrase + "S"), F.lit("")), F.lit(phrase), F.lit(""))
    return collapse_blanks(c)


def overlap_score(base: Column, incoming: Column) -> Column:
    """Words of ``base`` found as substrings of ``incoming``; an empty base scores 1."""
    ws = words(base)
    hits = F.size(F.filter(ws, lambda w: F.instr(incoming, w) > 0))
    return F.when(F.size(ws) == 0, F.lit(1)).otherwise(hits)


def longest_phrase(incoming: Column) -> Column:
    """Longest generic phrase contained in ``incoming``, earliest on ties; '' if none."""
    best = F.lit("")
    for phrase in GENERIC_PHRASES:
        found = F.instr(incoming, F.lit(phrase)) > 0
        best = F.when(found & (F.length(F.lit(phrase)) > F.length(best)), F.lit(phrase)).otherwise(best)
    return best


def with_resolved_name(bills: DataFrame, registry: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Bills (with ``id, facility, facility_npi``) and the registry name that best fits the incoming text."""
    n = with_provider_names(bills, registry, overrides)
    incoming = incoming_text(F.col("facility"))
    legal = name_base(clean_registry_name(F.col("legal_name")))
    other = name_base(clean_registry_name(F.col("other_name")))
    scored = n.select(*bills.columns, "legal_name", incoming.alias("incoming"),
                      legal.alias("legal_base"), other.alias("other_base"))
    use_other = (F.col("other_base").isNotNull() & (F.col("other_base") != "")
                 & (overlap_score(F.col("other_base"), F.col("incoming"))
                    > overlap_score(F.col("legal_base"), F.col("incoming"))))
    chosen = F.when(use_other, F.col("other_base")).otherwise(F.col("legal_base"))
    resolved = F.trim(F.concat(chosen, F.lit(" "), longest_phrase(F.col("incoming"))))
    return scored.select(*bills.columns, F.when(F.col("legal_name").isNotNull(), resolved).alias("resolved_name"))


def resolve_facility_name(worklist: DataFrame, registry: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """The legal or other registry name that best fits the incoming text of each facility-issue bill."""
    return with_resolved_name(facility_bills(worklist), registry, overrides).select("id", "resolved_name")


def facility_entries() -> Column:
    """Set ``facility`` to the resolved name; a sole issue releases the hold.  NULL without a name."""
    base = F.array(F.struct(F.lit("facility").alias("key"), F.col("resolved_name").alias("value")),
                   F.struct(F.lit("reject_flag").alias("key"), F.lit("N").alias("value")))
    entries = F.when(F.col("sole_issue"), F.concat(base, F.array(*release_entries()))).otherwise(base)
    return F.when(F.col("resolved_name").isNotNull(), entries)


def facility_worklist(worklist: DataFrame) -> DataFrame:
    """Distinct (customer, incoming name, NPI) rows to resolve, with name counts.

    ``n`` counts held rows per incoming name over all customers.  It is an
    aggregate joined back to the already distinct rows, so a blank or very
    common name is pre-aggregated rather than gathered into one window task.
    """
    wl = with_doc(worklist)
    rows = wl.where(F.lower(reason_sql(wl)).contains("facility name")).select(
        "cust_id", field("doc", "facility").alias("incoming_name"),
        field("doc", "facility_npi").alias("facility_npi"))
    counts = rows.groupBy(F.col("incoming_name").alias("c_name")).agg(F.count(F.lit(1)).alias("n"))
    distinct_rows = rows.distinct()
    joined = distinct_rows.join(counts, distinct_rows["incoming_name"].eqNullSafe(counts["c_name"]), "inner")
    return joined.select("cust_id", "incoming_name", F.lit("").alias("resolved_name"),
                         "facility_npi", "n")


def fill_facility_crosswalk(crosswalk: DataFrame, resolved: DataFrame) -> DataFrame:
    """Fill blank resolved names from the bill of :func:`with_resolved_name` with the smallest id."""
    picks = (resolved.where(F.col("resolved_name").isNotNull())
             .groupBy(F.col("facility").alias("b_name"), F.col("facility_npi").alias("b_npi"))
             .agg(F.min_by("resolved_name", "id").alias("fill")))
    cw = crosswalk.join(picks, (crosswalk["incoming_name"] == picks["b_name"])
                        & (crosswalk["facility_npi"] == picks["b_npi"]), "left")
    name = F.when(F.col("resolved_name") == "", F.coalesce(F.col("fill"), F.lit(""))) \
        .otherwise(F.col("resolved_name"))
    return cw.select("cust_id", "incoming_name", "facility_npi", "n", name.alias("resolved_name"))
