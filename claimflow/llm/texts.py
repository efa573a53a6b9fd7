"""Reading the corpus tables and mapping Python functions over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
               "array<long>": pa.list_(pa.int64())}


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One corpus table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def map_texts(docs: DataFrame, measure: Callable[[str], tuple], columns: dict[str, str],
              keep: tuple[str, ...] = ("doc_id",), batch: Callable | None = None) -> DataFrame:
    """One output row per document: the kept columns and what ``measure`` returns of its text.

    A null text is measured as the empty one.  ``columns`` maps each output
    column to its Spark type, in the order of the returned tuple.  Texts go
    to Python in Arrow batches; other columns of ``docs`` are not read.  With
    ``batch``, that function gets the texts of a batch and returns all tuples.
    """
    fields = [docs.schema[c] for c in keep]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
                       + [f"`{n}` {t}" for n, t in columns.items()])
    types = [ARROW_TYPES[t] for t in columns.values()]
    names = [*keep, *columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [t or "" for t in rows.column(len(keep)).to_pylist()]
            found = batch(texts) if batch else [measure(t) for t in texts]
            values = list(zip(*found)) if found else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:len(keep)], *(pa.array(v, t) for v, t in zip(values, types))], names=names)

    return docs.select(*keep, F.col("text").cast("string")).mapInArrow(run, schema)
