"""Finding the directory street that a misspelt street means.

House numbers are never corrected, so only street names are compared: each
name is listed under itself and with one character left out, and names one
letter apart meet in that list.  Streets are looked up in their own city or
ZIP, and no street is compared with all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import field
from claimflow.functions.text import digits_only, normalize_address_text
from claimflow.operators.addresses import DEFAULT_SUFFIXES, cut_street, normalized_directory
from claimflow.operators.worklist import with_doc


def places(city: Column | str, state: Column | str, zip5: Column | str) -> Column:
    """The city and the ZIP an address lies in, as texts that never equal each other."""
    return F.filter(F.array(F.concat_ws("|", F.lit("city"), F.nullif(F.concat(city, F.lit("|"), state), F.lit("|"))),
                            F.concat(F.lit("zip|"), zip5)), lambda p: p.isNotNull() & (p != "city"))


def number_and_name(street: Column | str) -> tuple[Column, Column]:
    """First word of a street, and the rest with the blank before it."""
    first = F.substring_index(street, " ", 1)
    return first, F.substring(street, F.length(first) + 1, F.length(street))


def spellings(name: Column) -> Column:
    """Hashes of a name and of the name without each one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)),
                          lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), shorter))


def similar_names(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Asked rows with each ``other`` name known in their ``place`` that is one letter (not a digit) away from ``name``.

    ``known`` has distinct rows ``place, name``.  Its list of spellings is many
    times larger than the table it comes from, so it is never broadcast.
    """
    def spelled(rows: DataFrame) -> DataFrame:
        return (rows.where("name <> ''").withColumn("digits", digits_only("name"))
                .select("*", F.explode(spellings(F.col("name"))).alias("spelling")))

    others = spelled(known.select("place", "name")).withColumnRenamed("name", "other")
    return (spelled(asked).join(others.hint("merge"), ["place", "digits", "spelling"])
            .where(F.levenshtein("name", "other", 1) == 1).select(*asked.columns, "other").distinct())


def patient_addresses(bills: DataFrame) -> DataFrame:
    """``id, street, city, state, zip`` of every bill with a patient street.

    The fields come out of a generator, which later filters don't pass: each
    document is parsed once and not again for every condition on a field.
    """
    fields = {"street": "patient_addr1", "city": "patient_city", "state": "patient_state", "zip": "patient_zip"}
    address = F.struct(*(field("doc", key).alias(name) for name, key in fields.items()))
    return with_doc(bills).select("id", F.inline(F.array(address))).where(F.col("street").rlike(r"\S"))


def correct_street_spelling(bills: DataFrame, directory: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """The directory street meant by every bill's patient street: ``id, new_street, letters_off``.

    The street is tried whole, then cut after its suffix word, among the
    streets of its city or ZIP.  Failing that, the only street one letter away
    is taken; with none or several, both columns are NULL.
    """
    asked = patient_addresses(bills)
    zip5 = F.substring(digits_only("zip"), 1, 5)
    tries = (asked.select("id", "street", F.explode(places(normalize_address_text("city"), normalize_address_text("state"), zip5)).alias("place"))
             .select("id", "place", F.posexplode(F.array(normalize_address_text("street"), cut_street("street", suffixes))).alias("turn", "street")))
    known = normalized_directory(directory).select("street", F.explode(places("city", "state", "zip5")).alias("place")).distinct()

    listed = known.select("place", "street", F.lit(True).alias("listed")).hint("merge")
    looked_up = (tries.join(listed, ["place", "street"], "left")
                 .groupBy("id").agg(F.min_by("street", F.when(F.col("listed"), F.col("turn"))).alias("exact"),
                                    F.collect_set(F.struct("place", "street")).alias("tries")))
    number, name = number_and_name("street")
    open_tries = (looked_up.where("exact IS NULL").select("id", F.inline("tries"))
                  .select("id", "place", number.alias("number"), name.alias("name")))
    found = (similar_names(open_tries, known.select("place", name.alias("name")).distinct())
             .select("id", "place", F.concat("number", "other").alias("street"))
             .join(known.hint("merge"), ["place", "street"], "left_semi")
             .groupBy("id").agg(F.min("street").alias("close"), F.max("street").alias("last")))
    near = F.when(F.col("close") == F.col("last"), F.col("close"))
    return asked.select("id").join(looked_up.select("id", "exact"), "id", "left").join(found, "id", "left").select(
        "id", F.coalesce("exact", near).alias("new_street"),
        F.when(F.col("exact").isNotNull(), 0).when(near.isNotNull(), 1).alias("letters_off"))
