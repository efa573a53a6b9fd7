"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "claimflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the settings the operators expect.

    The operators compute calendar days in UTC explicitly, but pinning the
    session zone keeps displayed timestamps and CSV output in UTC too.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and written tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or the
    one set on the context), or else the warehouse folder, which every
    executor has to reach as well.
    """
    return (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir"))


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, one per run."""
    return os.path.join(shared_dir(spark).rstrip("/"), f"{name}-{uuid.uuid4().hex}")
