"""Bounded samples of labelled documents for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_held_out(folds: int = 5):
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def sample_per_label(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, chosen by a hash of doc_id, so that reruns agree.

    Rarer labels are kept whole.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    hashed = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    keep = F.lit(False)
    for value, n in counts.items():
        keep |= (F.col(label) == F.lit(value)) & (hashed < per_label / n)
    return rows.where(keep)
