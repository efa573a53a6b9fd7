"""Finding license notices in documents: exact phrases, and lines that contain a known notice.

A line contains a template when it has nearly all of the template's distinct
words, in any order and among others.  The words of all templates are ordered
by how often the corpus has them, rarest first.  A line that holds enough of a
template must have one of its rarest words, so only those are joined.  The
numbers of words on both sides, and their places in the common order, rule out
most of the remaining pairs before the words themselves are compared.  Only
Spark's own functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.components import write_and_read
from claimflow.llm.decontamination import words_of

# Word sequences that show a license or a claim of rights wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Telling sentences of common licenses and notices, with their labels.
TEMPLATES = (
    ("apache-2.0", "Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by", "Creative Commons Attribution License"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mpl-2.0", "Mozilla Public License, Version 2.0"),
    ("no-warranty", "provided as is, without warranty of any kind"),
)


def known_templates(spark: SparkSession) -> DataFrame:
    """The templates above as ``label, text`` rows."""
    rows = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in TEMPLATES))
    return spark.range(1).select(F.inline(rows))


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc, words`` for every line of every text with its distinct words."""
    return (docs.select("doc", F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line"))
            .select("doc", F.array_distinct(words_of(F.col("line"))).alias("words")))


def template_index(lines: DataFrame, templates: DataFrame, share: float) -> DataFrame:
    """``label, words, needed`` of every template, its words by their number of lines in the corpus, rarest first.

    ``order`` holds the words of all templates in the same order.
    """
    known = (templates.select("label", F.array_distinct(words_of(F.col("text"))).alias("words"))
             .where("label IS NOT NULL AND size(words) > 0").distinct())
    vocabulary = known.agg(F.array_distinct(F.flatten(F.collect_list("words")))).scalar()
    counts = lines.select(F.explode(F.array_intersect(vocabulary, "words")).alias("word")).groupBy("word").count()
    ranked = (known.select(F.explode("words").alias("word")).distinct().join(counts, "word", "left")
              .select("word", F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word").alias("rank")))
    order = ranked.agg(F.transform(F.array_sort(F.collect_list("rank")), lambda r: r["word"]).alias("order"))
    return (known.withColumn("order", order.scalar())
            .select("label", F.array_intersect("order", "words").alias("words"), "order")
            .withColumn("needed", F.ceil(F.size("words") * F.lit(share) - F.lit(1e-9)).cast("int")))


def containing_lines(lines: DataFrame, index: DataFrame) -> DataFrame:
    """``doc, label, share`` for every line that has the needed words of a template."""
    order = index.select("order").limit(1).scalar()
    fewest = index.agg(F.min("needed")).scalar()
    ordered = (lines.select("doc", F.array_intersect(order, "words").alias("found"))
               .where(F.size("found") >= fewest))
    rarest = F.slice("words", F.lit(1), F.size("words") - F.col("needed") + 1)
    prefixes = index.select("label", "words", "needed", F.posexplode(rarest).alias("i", "word"))
    words = ordered.select("doc", "found", F.posexplode("found").alias("j", "word"))
    # Common words before this one and after it, at most.
    at_most = F.least("i", "j") + F.least(F.size("words") - F.col("i"), F.size("found") - F.col("j"))
    shared = F.size(F.array_intersect("words", "found"))
    return (words.join(prefixes, "word").where((F.size("found") >= F.col("needed")) & (at_most >= F.col("needed")))
            .where(shared >= F.col("needed")).select("doc", "label", (shared / F.size("words")).alias("share")))


def phrase_starts(words: Column, spaced: Column, phrase: str) -> Column:
    """Places (from 0) at which the words of ``phrase`` stand one after the other.

    ``spaced`` is the text of the words with blanks around each, which tells quickly if there are any.
    """
    terms = phrase.split()

    def here(at: Column) -> Column:
        met = F.lit(True)
        for k, term in enumerate(terms):
            met &= F.get(words, at + k) == F.lit(term)
        return met

    starts = F.filter(F.sequence(F.lit(0), F.size(words) - len(terms)), here)
    return F.when(spaced.contains(f" {phrase} "), starts).otherwise(F.array().cast("array<int>"))


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None, share: float = 0.9) -> DataFrame:
    """Licenses named in every whole text.

    ``n_base`` counts the places of the phrases in ``PHRASES``, from
    ``first_word`` to ``last_word`` (numbers of words, from 0), and
    ``base_labels`` names them.  ``labels`` adds the label of every template
    (``label, text``) of which some line has at least ``share`` of the distinct
    words.  ``score`` is the largest such share, 1 with a phrase, else 0.

    Null texts have no words, repeated rows each get their row, and other
    columns are ignored, as are templates without words or label.
    """
    templates = known_templates(docs.sparkSession) if templates is None else templates
    # A document is known by a hash of its id and text, as ids may be null or repeat.
    known = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("doc_id", "text").alias("doc"))
    lines = lines_of(known)
    index = write_and_read(template_index(lines, templates, share), "license-templates")
    found = containing_lines(lines, index).groupBy("doc").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))

    words = known.select("doc_id", "doc", words_of(F.col("text")).alias("words"))
    spaced = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    starts = [phrase_starts(F.col("words"), F.col("spaced"), p) for p in PHRASES]
    placed = (words.withColumn("spaced", spaced)
              .select("doc_id", "doc", F.size("words").cast("long").alias("n_words"), F.array(*starts).alias("starts")))
    every = F.flatten("starts")
    base = F.array_compact(F.array(*(F.when(F.size(F.col("starts")[i]) > 0, F.lit(label))
                                     for i, label in enumerate(PHRASES.values()))))
    more = F.coalesce("more", F.array().cast("array<string>"))
    return (placed.select("doc_id", "doc", "n_words", F.size(every).cast("long").alias("n_base"),
                          F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"),
                          base.alias("base"))
            .join(found, "doc", "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word",
                    F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("base", more)), ",").alias("labels"),
                    F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))
