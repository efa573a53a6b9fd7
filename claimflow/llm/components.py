"""Connected components of a graph of any size, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.session import fresh_dir


def write_and_read(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a table in the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (u, v); the component is its smallest node.

    Alternating star contraction: every node's larger neighbours, then its
    smaller ones, are linked to its smallest neighbour, until all nodes of a
    component hang on the smallest.  The number of rounds grows with the
    logarithm of the component size; neighbours are never collected.
    """
    edges = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = write_and_read(edges, "links")
    mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    while mark[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, F.col("u") == F.col("w")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), "m")
        smaller = (larger.join(least, F.col("u") == F.col("w"))
                   .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                             F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                   .select("e.u", "e.v").where("u <> v").distinct())
        edges = write_and_read(smaller, "links")
        before, mark = mark, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
