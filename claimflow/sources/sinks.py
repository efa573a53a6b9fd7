"""Writers for snapshots, JSON lines, delimited exports and quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ensure_new(path: str, source_paths: list[str] | None = None) -> None:
    for src in source_paths or []:
        if os.path.abspath(src).rstrip("/") == os.path.abspath(path).rstrip("/"):
            raise ValueError(f"refusing to overwrite the table being read: {path}")


def write_snapshot(df: DataFrame, path: str, source_paths: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet snapshot at ``path``.

    The write fails if ``path`` exists, so a snapshot is never written over
    the table it was computed from.
    """
    _ensure_new(path, source_paths)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_text_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one text line per row from a string column."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_jsonl(df: DataFrame, path: str, raw_column: str | None = None) -> str:
    """JSON lines: the untouched input line when ``raw_column`` is given,
    otherwise each row serialized as an object."""
    if raw_column:
        return write_text_lines(df, raw_column, path)
    df.write.mode("errorifexists").json(path)
    return path


def write_quarantine(df: DataFrame, path: str) -> str:
    """Rows set aside with their ``file_name``, ``line_no`` and ``reason``."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_delimited(df: DataFrame, path: str, sep: str = ",", crlf: bool = True,
                    single_file: bool = True) -> str:
    """Header plus delimited rows, standard double-quote quoting, NULL as empty.

    With ``crlf`` every line ends in one CR LF.  ``single_file`` keeps the
    row order of ``df`` in one part file, for exports handed to other systems.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists")
     .option("header", True).option("sep", sep)
     .option("lineSep", "\r\n" if crlf else "\n")
     .option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(path))
    return path


def write_routed(df: DataFrame, path: str, route_column: str = "route") -> str:
    """One folder per route value (``route=verified/`` ...); unrouted rows are left out."""
    df.where(F.col(route_column).isNotNull()).write.mode("errorifexists") \
        .partitionBy(route_column).parquet(path)
    return path
