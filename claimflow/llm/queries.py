"""The corpus jobs over a tables folder, with their production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.llm import (collocations, decontamination, language_id, license_scan, mixing, passage_dedup,
                           quality_model, quality_rules, secret_scan, sharding, simhash, suffix_dedup)
from claimflow.llm.texts import read_corpus


def check_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, histogram distances and keep verdict of every document."""
    return quality_rules.check_quality(read_corpus(spark, tables_dir))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.scan_secrets(read_corpus(spark, tables_dir))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, equal texts together."""
    return sharding.shard_documents(read_corpus(spark, tables_dir), n_shards=8)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of 1.5 times the corpus takes of every document."""
    return mixing.mix_sources(read_corpus(spark, tables_dir), weights=(3, 1, 2), share=1.5)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a network trained on the labelled ones."""
    return quality_model.score_quality(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.identify_languages(read_corpus(spark, tables_dir))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    return decontamination.find_contamination(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.group_near_duplicates(read_corpus(spark, tables_dir), shingle=3, max_bits=2)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's digest without passages of 50 words that a smaller document has."""
    return passage_dedup.remove_repeated_passages(read_corpus(spark, tables_dir), window=50).drop("kept_text")


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's digest without strings of 200 bytes that occur more than once."""
    return suffix_dedup.remove_repeated_strings(read_corpus(spark, tables_dir), window=200).drop("kept")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses and claims of rights named in every document."""
    return license_scan.scan_licenses(read_corpus(spark, tables_dir))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words per language."""
    return collocations.find_collocations(read_corpus(spark, tables_dir), longest=3, least=10, most=2000)
