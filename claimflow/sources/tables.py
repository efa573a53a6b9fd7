"""Readers for the Parquet tables the jobs consume."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in folder ``root`` (``name.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).pending_bills``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def schema_of(self, name: str):
        return read_table(self.spark, self.root, name).schema


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   header: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """Header CSV or other delimited text with an explicit schema (no inference).

    Empty fields stay '' rather than NULL, as the claim jobs expect.
    """
    return (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("encoding", encoding).option("quote", '"').option("escape", '"')
            .option("nullValue", None).option("emptyValue", "").csv(path))


def read_database_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                        partition_column: str | None = None, lower_bound: int | None = None,
                        upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A database table or query over JDBC, read in parallel ranges of
    ``partition_column`` when given (``table`` may be ``(SELECT ...) t``)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()
