"""Finding the provider a facility name means, among all names of a registry.

Names are compared as sets of words: the share of common words among all words
of both (Jaccard similarity).  Two sets that reach the wanted similarity must
share one of their rarest words, so only those are indexed and joined.  Common
words such as HOSPITAL are seldom among them, and no pair of all names with all
facilities is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import field
from claimflow.functions.text import trim_space
from claimflow.operators.worklist import with_doc


def name_key(name: Column) -> Column:
    """The distinct words of a name, upper-cased, sorted and joined by blanks; '' without words."""
    words = F.split(F.upper(name), r"[^\p{L}\p{Nd}&]+")
    return F.array_join(F.array_sort(F.array_distinct(F.array_remove(words, ""))), " ")


def without_source_prefix(facility: Column) -> Column:
    """The incoming name without a sender's code of up to three characters and its underscore."""
    return F.regexp_replace(facility, r"^[^_]{0,3}_", "")


def unidentified_facilities(pending: DataFrame) -> DataFrame:
    """``id, name`` (a word key) of held claims that name a facility but no provider id."""
    docs = with_doc(pending)
    facility, npi = field("doc", "facility"), field("doc", "facility_npi")
    blank = trim_space(F.coalesce(npi, F.lit(""))) == ""
    return docs.where((trim_space(facility) != "") & blank).select(
        "id", name_key(without_source_prefix(facility)).alias("name"))


def registry_names(registry: DataFrame) -> DataFrame:
    """``npi, name`` for every distinct word key among a provider's legal and other names."""
    every = F.concat(F.array("organization_name"), F.coalesce("other_names", F.array().cast("array<string>")))
    return (registry.select("npi", F.explode(every).alias("full_name"))
            .select("npi", name_key(F.col("full_name")).alias("name")).where("name <> ''").distinct())


def rarest_words(names: DataFrame, counts: DataFrame, least: float) -> DataFrame:
    """``name, size, word`` for the words of which two names of similarity ``least`` share one.

    Of n words, ``least * n`` must be common, so one of the n - ceil(least * n) + 1
    rarest is.  Words that ``counts`` lacks are the rarest of all.
    """
    words = names.select("name", F.explode(F.split("name", " ")).alias("word"))
    ranked = (words.join(counts, "word", "left").groupBy("name")
              .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("ranked")))
    size = F.size("ranked")
    prefix = (size - F.ceil(size * F.lit(least) - F.lit(1e-9)) + 1).cast("int")
    return (ranked.select("name", size.alias("size"), F.explode(F.slice("ranked", F.lit(1), prefix)).alias("r"))
            .select("name", "size", "r.word"))


def similar_names(wanted: DataFrame, known: DataFrame, least: float = 0.75) -> DataFrame:
    """``name, other, score`` for every pair of a wanted and a known name that reaches ``least``.

    Both sides hold distinct word keys in a column ``name``.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    counts = known.select(F.explode(F.split("name", " ")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    left = rarest_words(wanted, counts, least)
    right = rarest_words(known, counts, least).select("word", F.col("name").alias("other"), F.col("size").alias("other_size"))
    near = (F.least("size", "other_size") >= F.greatest("size", "other_size") * F.lit(least) - F.lit(1e-9))
    pairs = left.join(right, "word").where(near).select("name", "other", "size", "other_size").distinct()
    shared = F.size(F.array_intersect(F.split("name", " "), F.split("other", " ")))
    score = shared / (F.col("size") + F.col("other_size") - shared)
    return pairs.select("name", "other", score.alias("score")).where(F.col("score") >= F.lit(least))


def find_facility_npi(pending: DataFrame, registry: DataFrame, least: float = 0.75) -> DataFrame:
    """Per held claim without a provider id: the providers whose name fits its facility best.

    Equal names are searched once.  ``npi`` is set when exactly one provider
    has the highest score; without a provider of score ``least`` the list is empty.
    """
    bills = unidentified_facilities(pending)
    names = registry_names(registry)
    pairs = similar_names(bills.select("name").where("name <> ''").distinct(), names.select("name").distinct(), least)
    best = pairs.groupBy("name").agg(F.max("score").alias("score"))
    winners = pairs.join(best, ["name", "score"]).select(F.col("name").alias("wanted"), "score", F.col("other").alias("name"))
    found = (winners.join(names, "name").groupBy("wanted", "score")
             .agg(F.array_sort(F.collect_set("npi")).alias("npis")).withColumnRenamed("wanted", "name"))
    npis = F.coalesce("npis", F.array().cast("array<string>"))
    return bills.join(found, "name", "left").select(
        "id", F.when(F.size(npis) == 1, F.get(npis, F.lit(0))).alias("npi"), npis.alias("npis"), "score")
