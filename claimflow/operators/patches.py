"""Merging ordered key/value patches into claim documents.

Claim tables are Parquet snapshots, which have no in-place update; a
repair therefore produces patches, and the merge writes a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import edit_json, merge_doc, parse_doc

PATCH_SCHEMA = "id long, step int, key string, value string"


def fold_patches(patches: DataFrame) -> DataFrame:
    """One patch map per id: for a repeated key the highest step wins.

    The per-id map holds at most one entry per patched key, so the collect
    is bounded by the number of keys a repair touches, not by the data.  Keys
    are sorted, so merged documents serialize the same on every run.
    """
    latest = patches.groupBy("id", "key").agg(
        F.max_by(F.struct("value"), "step")["value"].alias("value"))
    return latest.groupBy("id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("patch"))


def apply_content_patches(claims: DataFrame, patches: DataFrame) -> DataFrame:
    """``id, content (map), changed`` for every claim; patches for unknown ids are ignored."""
    folded = fold_patches(patches)
    docs = claims.select("id", parse_doc("content").alias("doc"))
    return merge_patches(docs.join(folded, "id", "left"))


def merge_patches(claims: DataFrame) -> DataFrame:
    """``id, content, changed, patch`` of claims with their parsed ``doc`` and a ``patch`` map (or NULL)."""
    patch = F.coalesce(F.col("patch"), F.create_map().cast("map<string,string>"))
    changed = F.exists(
        F.map_entries(patch),
        lambda e: ~F.map_contains_key(F.col("doc"), e["key"])
        | ~F.try_element_at(F.col("doc"), e["key"]).eqNullSafe(e["value"]))
    return claims.select("id", F.when(F.col("doc").isNull(), F.lit(None))
                         .otherwise(merge_doc("doc", patch)).alias("content"),
                         F.coalesce(changed, F.lit(False)).alias("changed"), patch.alias("patch"))


def patched_snapshot(claims: DataFrame, merged: DataFrame) -> DataFrame:
    """The claim table with the patches of changed documents set in their JSON text.

    Unchanged claims, and members without a patch, keep their stored text.
    """
    m = merged.where("changed").select("id", "patch")
    out = claims.join(m, "id", "left")
    text = F.when(F.col("patch").isNotNull(), edit_json("content", "patch")).otherwise(F.col("content"))
    cols = [text.alias("content") if c == "content" else F.col(c) for c in claims.columns]
    return out.select(*cols)
