"""Preparing the training corpus: from raw documents to evenly sized shards.

Each stage is a function of (spark, docs, tables folder) that takes what the
stage before it kept.  All but the last return documents with their columns.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm import decontamination, mixing, quality_model, sharding, simhash
from claimflow.llm.components import write_and_read
from claimflow.llm.texts import read_corpus


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality network scores at 0.3 or more."""
    network = quality_model.fit_quality(docs, read_corpus(spark, tables_dir, "labels"))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: network.score(t or "")).astype(float)

    return docs.where(score(F.col("text")) >= 0.3)


def keyed_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """``key, row``: a hash of some columns, and the whole document as a struct, so that no column names clash."""
    return docs.select(F.xxhash64(*columns).alias("key"), F.struct("*").alias("row"))


def first_per_key(rows: DataFrame) -> DataFrame:
    """One row of every ``key``."""
    order = Window.partitionBy("key").orderBy(F.xxhash64("row"))
    return rows.withColumn("copy", F.row_number().over(order)).where("copy = 1").drop("copy")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    Documents are told apart by id and text together, as ids may be null or
    repeat.  One without an id stays only where no other of its group has one.
    Only documents that may go, or that repeat, are moved.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    groups = simhash.group_near_duplicates(texts, shingle=3, max_bits=2).groupBy(F.col("doc_id").alias("key"), "component_id")
    groups = write_and_read(groups.agg(F.count("*").alias("copies")), "near-duplicate-groups")
    ids = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    first = F.min(F.struct("unnamed", "doc_id", "key"))["key"]
    kept = groups.join(ids, "key").groupBy("component_id").agg(first.alias("first"))
    marked = groups.join(kept, "component_id").select(F.col("key").alias("doc"), (F.col("key") != F.col("first")).alias("goes"), "copies")
    marked = write_and_read(marked.where("goes OR copies > 1"), "near-duplicates")
    rows = decontamination.flag_marked(keyed_rows(docs, "doc_id", "text").withColumnRenamed("key", "doc"), marked)
    stays = rows.where("maybe").join(marked.where("goes"), "doc", "left_anti").select(F.col("doc").alias("key"), "row")
    return rows.where("NOT maybe").select("row").union(first_per_key(stays).select("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark passage.

    Only those that may have one are moved to be compared with the findings.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    found = decontamination.find_contamination(texts, read_corpus(spark, tables_dir, "benchmark"))
    hit = write_and_read(found.where("contaminated").select(F.col("doc_id").alias("doc")).distinct(), "contaminated")
    rows = decontamination.flag_marked(keyed_rows(docs, "doc_id", "text").withColumnRenamed("key", "doc"), hit)
    clean = rows.where("NOT maybe").union(rows.where("maybe").join(hit, "doc", "left_anti").select(*rows.columns))
    return clean.select("row.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weighted mix takes them: not at all, once or twice.

    Rows that are equal in every column share a key, and come as often as all of them are taken.
    """
    texts = docs.select(F.xxhash64(*docs.columns).alias("doc_id"), "text", "source")
    mix = mixing.mix_sources(texts, weights=(3, 1, 2), share=1.5).where("taken > 0")
    times = mix.groupBy(F.col("doc_id").alias("key")).agg(F.sum(F.col("taken") / F.col("size")).cast("int").alias("times"))
    taken = first_per_key(keyed_rows(docs, *docs.columns).join(times, "key"))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shard and slot of every document of the mix."""
    return sharding.shard_documents(docs, n_shards=8)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_by_weight),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table; each result is written and read again by the next stage."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
