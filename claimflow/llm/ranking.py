"""Exact ranks of rows within groups of any size, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_in_groups(rows: DataFrame, groups: list[str], order: Column, rank: str, pieces: int = 1024) -> DataFrame:
    """``rows`` with ``rank``, 0, 1, 2 ... within each group, ordered by a hash of ``order``.

    Every group is cut into up to ``pieces`` ranges of the hash.  Rows are
    numbered inside a range, and each range starts after the rows of the
    ranges before it, which are counted by an aggregation.  Null group values
    form a group of their own.  Rows that agree in ``order`` share a range.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(order)).withColumn(
        "_piece", F.shiftrightunsigned("_hash", 40) % pieces)
    keys = [F.col(g) for g in groups]
    counts = hashed.groupBy(*keys, "_piece").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*(F.col(g).alias(f"_{g}") for g in groups), F.col("_piece").alias("_at"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_piece").orderBy("_hash", order)
    same = F.col("_piece") == F.col("_at")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    return (hashed.withColumn("_within", F.row_number().over(within) - 1).join(starts, same)
            .withColumn(rank, (F.col("_start") + F.col("_within")).cast("long"))
            .drop("_hash", "_piece", "_within", "_at", "_start", *(f"_{g}" for g in groups)))
