"""Raw landed text files read as ``file_name, line_no, line`` rows.

Line numbers are exact and computed without gathering a file into one task:
each split's rows are numbered inside the split, and per-file offsets come
from a small table of row counts per (file, split).  The file scan is
deterministic, so both uses of it see the same splits and row positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

def read_landed_text(spark: SparkSession, paths: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Lines of text files with their base file name and 1-based line number.

    Every line is kept, empty ones included.  The text reader hands over each
    line's bytes unchanged, so a file in another encoding (such as
    ``ISO-8859-1``) is decoded from those bytes.
    """
    raw = spark.read.text(paths)
    line = F.col("value") if encoding.upper() in ("UTF-8", "UTF8") else \
        F.decode(F.col("value").cast("binary"), encoding)
    raw = raw.select(line.alias("line"), "_metadata")
    rows = raw.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
        F.spark_partition_id().alias("split"),
        F.monotonically_increasing_id().alias("pos"),
        "line")
    counts = rows.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", "split", "first",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    j = rows.join(offsets, ["file_name", "split"])
    return j.select("file_name", (F.col("offset") + F.col("pos") - F.col("first") + 1).alias("line_no"), "line")
