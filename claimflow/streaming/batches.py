"""Tables that streams write one micro-batch at a time.

Every batch has its own folder, and a batch replayed after a failure writes
that folder anew.  Reading a table whose batches have to be merged would cost
more with every batch, so they are folded into a base table from time to time.
The base is named for the last batch in it and counts only once its marker is
written.  A stop during the merge leaves the old base and all batches in use.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

MARKER = "_merged"


def numbered_folders(spark: SparkSession, path: str, prefix: str, marker: str | None = None) -> dict[int, str]:
    """Folders ``<prefix>=<number>`` under ``path`` by number, on any file system Spark can reach.

    With ``marker``, only folders that hold a file of that name.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return {}
    found = {}
    for status in files.listStatus(root):
        number = re.fullmatch(rf"{prefix}=(\d+)", status.getPath().getName())
        if number and (marker is None or files.exists(hadoop.Path(status.getPath(), marker))):
            found[int(number[1])] = os.path.join(path, number[0])
    return found


def write_marker(spark: SparkSession, folder: str, marker: str = MARKER) -> None:
    """An empty file that says a folder is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, marker))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True).close()


class BatchTable:
    """One table of a stream: ``data/batch=N`` folders and, if batches are merged, a base.

    ``merge`` reduces rows of several batches to what later reads need.  It has
    to give the same result whether rows were merged before or not.  Without
    it, batches are only appended.
    """

    def __init__(self, spark: SparkSession, out_dir: str, schema: StructType, name: str = "data",
                 merge: Callable[[DataFrame], DataFrame] | None = None, merge_every: int = 20):
        self.spark, self.merge, self.merge_every = spark, merge, merge_every
        self.path, self.base_path = os.path.join(out_dir, name), os.path.join(out_dir, f"{name}_base")
        self.schema = StructType([f for f in schema.fields if f.name != "batch"] + [StructField("batch", LongType())])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.drop("batch").write.mode("overwrite").parquet(os.path.join(self.path, f"batch={batch_id}"))

    def parts(self) -> tuple[int, str | None, dict[int, str]]:
        """Last merged batch (-1 without one), the base's folder, and the folders of later batches."""
        bases = numbered_folders(self.spark, self.base_path, "upto", MARKER)
        last = max(bases, default=-1)
        batches = numbered_folders(self.spark, self.path, "batch")
        return last, bases.get(last), {n: p for n, p in batches.items() if n > last}

    def read(self) -> DataFrame:
        """All rows with the number of their ``batch``: the base and the batches after it."""
        _, base, batches = self.parts()
        reader = self.spark.read.schema(self.schema)
        rows = (reader.option("basePath", self.path).parquet(*batches.values()) if batches
                else self.spark.createDataFrame([], self.schema))
        return rows.unionByName(self.spark.read.schema(self.schema).parquet(base)) if base else rows

    def compact(self) -> None:
        """Fold the batches into a new base once there are more than ``merge_every``."""
        _, _, batches = self.parts()
        if self.merge and len(batches) > self.merge_every:
            folder = os.path.join(self.base_path, f"upto={max(batches)}")
            self.merge(self.read()).select(*self.schema.names).write.mode("overwrite").parquet(folder)
            write_marker(self.spark, folder)
