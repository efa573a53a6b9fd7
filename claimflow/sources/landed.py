"""Files landed as text, stored one row per line (``file_name, line_no, line``).

Keeping landed files as rows lets Spark split any file across tasks; the
kind of a file is decided by its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# File kinds by name: (prefix, suffix).
PLACEMENT_FILES = ("placement_", ".txt")
CLAIM_FILES = ("claims_", ".jsonl")
WORKLOG_FILES = ("worklog_", "")
# Up to six blanks or tabs, then the opening brace of a JSON object.
CLAIM_LINE = r"^[ \t]{0,6}\{"


def files_matching(landed: DataFrame, kind: tuple[str, str]) -> DataFrame:
    """Lines of the files whose name has the kind's prefix and suffix.

    Prefix and suffix tests are pushed into the Parquet scan, so row groups
    of other files are skipped.
    """
    prefix, suffix = kind
    cond = F.col("file_name").startswith(prefix)
    if suffix:
        cond = cond & F.col("file_name").endswith(suffix)
    return landed.where(cond)


def named_file(landed: DataFrame, name: str) -> DataFrame:
    return landed.where(F.col("file_name") == F.lit(name))


def claim_lines(landed: DataFrame) -> DataFrame:
    """Lines of claim JSON-lines files that open a JSON object."""
    return files_matching(landed, CLAIM_FILES).where(F.col("line").rlike(CLAIM_LINE))


def worklog_lines(landed: DataFrame) -> DataFrame:
    return files_matching(landed, WORKLOG_FILES)


def csv_data_lines(landed: DataFrame, name: str, ddl: str) -> DataFrame:
    """Data lines (after the header) of one landed comma-separated file,
    parsed with standard double-quote rules into the columns of ``ddl``."""
    lines = named_file(landed, name).where(F.col("line_no") > 1)
    opts = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    return lines.select("file_name", "line_no", F.from_csv("line", ddl, opts).alias("r")) \
        .select("file_name", "line_no", "r.*")
