"""Incremental (Structured Streaming) forms of the response, payment and claim jobs.

Every job reads its table as a file stream, keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` into one folder per
micro-batch id, overwriting that folder on a retry.  A batch replayed after
a failure therefore rewrites exactly the same output, so a stop and restart
neither loses nor repeats rows.  The payments job keeps its running totals
in Spark's state store inside the checkpoint; the others keep compact
per-batch results and merge them when the table is read.  After many batches
they are folded into a base table (see ``claimflow.streaming.batches``).

Each ``stream_*`` function runs the stream until the data available now is
consumed (``trigger(availableNow=True)``) and returns the resulting table.
Passing the same ``out_dir`` again resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.functions.documents import field
from claimflow.functions.text import utc_date
from claimflow.operators import addresses as addr_ops
from claimflow.operators import claims as claim_ops
from claimflow.operators import patches as patch_ops
from claimflow.operators import responses as resp_ops
from claimflow.operators import worklist as wl_ops
from claimflow.operators import worklog as log_ops
from claimflow.session import fresh_dir
from claimflow.sources.tables import Tables, table_path
from claimflow.streaming.batches import BatchTable, numbered_folders, write_marker

# Marks a folder of release decisions as complete.
DECIDED = "_decided"


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of folder ``root`` as a file stream (schema from the table)."""
    schema = Tables(spark, root).schema_of(name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(path))
    if not single_file:
        return reader.parquet(path)
    # a table stored as one file: stream its folder, filtered to that file
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)


def _run(stream: DataFrame, out_dir: str, writer, output_mode: str = "append") -> None:
    q = (stream.writeStream.outputMode(output_mode)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
         .foreachBatch(writer).trigger(availableNow=True).start())
    q.awaitTermination()


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or fresh_dir(spark, name)


def stream_actionable_responses(spark: SparkSession, root: str, out_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Append newly arriving actionable responses to a follow-up table."""
    out_dir = _out(spark, out_dir, "actionable")
    src = stream_table(spark, root, "claim_responses", max_files)
    act = src.where(resp_ops.actionable_condition()).select(*resp_ops.RESPONSE_COLUMNS)
    table = BatchTable(spark, out_dir, act.schema)
    _run(act, out_dir, table.write)
    return table.read().select(*resp_ops.RESPONSE_COLUMNS)


def stream_account_payments(spark: SparkSession, root: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Running non-duplicate payment totals per account.

    The running aggregate lives in the state store; each micro-batch writes
    the accounts it changed, and the current table takes every account's row
    from its latest batch.
    """
    out_dir = _out(spark, out_dir, "payments")
    src = stream_table(spark, root, "payments", max_files)
    totals = (src.where(F.col("duplicate_payment") == F.lit(False))
              .groupBy("cust_id", "pat_acct")
              .agg(F.sum("trans_amt").cast("decimal(18,2)").alias("paid"),
                   F.count(F.lit(1)).alias("payments"), F.max("trans_date").alias("last_trans")))

    def newest(rows: DataFrame) -> DataFrame:
        latest = rows.groupBy("cust_id", "pat_acct").agg(
            F.max_by(F.struct("paid", "payments", "last_trans", "batch"), "batch").alias("r"))
        return latest.select("cust_id", "pat_acct", "r.*")

    table = BatchTable(spark, out_dir, totals.schema, merge=newest)
    _run(totals, out_dir, table.write, "update")
    table.compact()
    return newest(table.read()).drop("batch")


def stream_daily_response_counts(spark: SparkSession, root: str, out_dir: str | None = None,
                                 max_files: int | None = None, lateness_days: int = 30) -> DataFrame:
    """Responses and distinct accounts per customer, UTC day and code.

    Each micro-batch is pre-aggregated to one row per (customer, day, code,
    account) and written under its batch id; the current table merges those
    partials.  No row is ever dropped for being late, since exact repeats of
    old rows can arrive long after their day.  A day counts as finished once
    the newest response seen is more than ``lateness_days`` past it; rows
    arriving after that still count on their own day.
    """
    out_dir = _out(spark, out_dir, "daily")
    src = stream_table(spark, root, "claim_responses", max_files)

    def per_account(batch: DataFrame) -> DataFrame:
        return (batch.select("cust_id", utc_date("created_at").alias("day"), "code", "pat_acct", "created_at")
                .groupBy("cust_id", "day", "code", "pat_acct")
                .agg(F.count(F.lit(1)).alias("n"), F.max("created_at").alias("newest")))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("cust_id", "day", "code", "pat_acct").agg(
            F.sum("n").alias("n"), F.max("newest").alias("newest"), F.max("batch").alias("batch"))

    table = BatchTable(spark, out_dir, per_account(src).schema, merge=summed)
    _run(src, out_dir, lambda batch, batch_id: table.write(per_account(batch), batch_id))
    table.compact()
    rows = table.read()
    newest = rows.select(F.max("newest")).scalar()
    counts = rows.groupBy("cust_id", "day", "code").agg(
        F.sum("n").alias("responses"), F.count_distinct("pat_acct").alias("accounts"))
    finished = counts.where(F.date_add("day", lateness_days) < utc_date(newest))
    finished.write.mode("overwrite").parquet(os.path.join(out_dir, "finished_days"))
    return counts


def stream_latest_responses(spark: SparkSession, root: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Per account and payer, the actionable responses at the latest instant.

    Each micro-batch keeps only its own latest rows per group (a group
    maximum joined back with a semi join) and writes them under its batch id.
    A group's latest rows overall are the kept rows at the greatest of those
    per-batch instants, so a late row replaces nothing unless its time is at
    least the group's latest, and ties and exact repeats stay.  The current
    table is rewritten after every run from the kept rows, never from itself.
    """
    out_dir = _out(spark, out_dir, "latest")
    src = stream_table(spark, root, "claim_responses", max_files)
    act = src.where(resp_ops.actionable_condition()).select(*resp_ops.RESPONSE_COLUMNS)
    table = BatchTable(spark, out_dir, act.schema, merge=resp_ops.latest_responses)
    _run(act, out_dir, lambda batch, batch_id: table.write(resp_ops.latest_responses(batch), batch_id))
    table.compact()
    current = resp_ops.latest_responses(table.read().drop("batch"))
    path = os.path.join(out_dir, "current")
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_screen_claims(spark: SparkSession, root: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Screening verdicts of claim lines as files land; kept lines are appended
    to their own folder.  Removal ids come from the work logs present at start."""
    out_dir = _out(spark, out_dir, "screen")
    landed = Tables(spark, root).landed_lines
    ids = log_ops.removal_ids(log_ops.classify_log_removals(landed))
    src = stream_table(spark, root, "landed_lines", max_files)
    verdicts = claim_ops.screen_verdicts(claim_ops.scan_claim_lines(src), ids).drop("doc")

    table = BatchTable(spark, out_dir, verdicts.select("file_name", "line_no", "verdict").schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        table.write(batch.select("file_name", "line_no", "verdict"), batch_id)
        batch.where(F.col("verdict") == "kept").select(F.col("line").alias("value")).write \
            .mode("overwrite").text(os.path.join(out_dir, "kept", f"batch={batch_id}"))
        batch.unpersist()

    _run(verdicts, out_dir, write)
    return table.read().drop("batch")


def stream_release_city_fixes(spark: SparkSession, root: str, out_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Repair bad patient cities as claims land, and release each day's claims together.

    A day is the UTC date of ``created_at``.  It is released when every
    candidate of that day found its city and is a professional claim, so a
    late claim can still take the release back.  Under ``out_dir``:

    - ``pending``: all landed claims, those with a new city patched;
    - ``data``: the candidates with their repaired documents;
    - ``released/upto=N/day=D``: repaired claims as JSON lines.  The days that
      got candidates since the last run are decided anew and written again, if
      released; ``decisions/upto=N`` holds these verdicts.  A day's latest
      verdict says whether and where its lines stand (see :func:`released_lines`).
    """
    out_dir = _out(spark, out_dir, "city-fixes")
    t = Tables(spark, root)
    places = addr_ops.city_by_street_and_zip(t.address_directory).persist()
    settled = t.settled_bills.select("cust_id", "pat_acct").distinct().persist()
    src = stream_table(spark, root, "pending_bills", max_files)
    schema = "id long, day date, new_city string, new_state string, updated boolean, professional boolean, line string"
    candidates = BatchTable(spark, out_dir, StructType.fromDDL(schema))
    pending = BatchTable(spark, out_dir, src.schema, name="pending")

    def write(batch: DataFrame, batch_id: int) -> None:
        claims = batch.persist()
        staged = wl_ops.stage_worklist(claims, settled, t.customers, as_of=F.col("created_at"))
        found = addr_ops.bad_city_matches(staged, places).persist()
        merged = patch_ops.apply_content_patches(claims, addr_ops.release_city_patches(found))
        pending.write(patch_ops.patched_snapshot(claims, merged), batch_id)
        patched = (spark.read.schema(src.schema).parquet(os.path.join(pending.path, f"batch={batch_id}"))
                   .select("id", utc_date("created_at").alias("day"), F.regexp_replace("content", r"[\r\n]+", " ").alias("line")))
        professional = F.coalesce(field("doc", "claim_type") == "837P", F.lit(False)).alias("professional")
        candidates.write(found.select("id", "new_city", "new_state", "updated", professional).join(patched, "id"), batch_id)
        found.unpersist()
        claims.unpersist()

    _run(src, out_dir, write)
    places.unpersist()
    settled.unpersist()
    rows = candidates.read()
    days = rows.groupBy("day").agg(F.every(F.col("updated") & F.col("professional")).alias("released"),
                                   F.max("batch").alias("newest"))
    _publish_days(spark, out_dir, rows, days)
    return rows.join(days, "day").select("id", F.col("day").alias("batch"), "new_city", "new_state", "updated", "released")


def _publish_days(spark: SparkSession, out_dir: str, rows: DataFrame, days: DataFrame) -> None:
    """Decide the days with candidates newer than the last decisions, and write the released ones."""
    decisions, released = os.path.join(out_dir, "decisions"), os.path.join(out_dir, "released")
    done = max(numbered_folders(spark, decisions, "upto", DECIDED), default=-1)
    last = rows.agg(F.max("batch")).first()[0]
    if last is None or last <= done:
        return
    changed = days.where(F.col("newest") > done).select("day", "released")
    folder = os.path.join(decisions, f"upto={last}")
    changed.write.mode("overwrite").parquet(folder)
    ready = spark.read.schema(changed.schema).parquet(folder).where("released")
    (rows.join(ready, "day", "left_semi").select("day", F.col("line").alias("value"))
     .write.mode("overwrite").partitionBy("day").text(os.path.join(released, f"upto={last}")))
    write_marker(spark, folder, DECIDED)


def released_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, line`` of the repaired claims that stand released under ``out_dir`` now."""
    schema = StructType.fromDDL("upto long, day date, value string")
    decisions, released = os.path.join(out_dir, "decisions"), os.path.join(out_dir, "released")
    decided = numbered_folders(spark, decisions, "upto", DECIDED)
    if not decided:
        return spark.createDataFrame([], "day date, line string")
    verdicts = (spark.read.schema("upto long, day date, released boolean").option("basePath", decisions)
                .parquet(*decided.values()))
    standing = (verdicts.groupBy("day").agg(F.max_by(F.struct("upto", "released"), "upto").alias("v"))
                .where("v.released").select("day", "v.upto"))
    written = numbered_folders(spark, released, "upto")
    lines = (spark.read.schema(schema).option("basePath", released).format("text")
             .load([written[n] for n in decided if n in written]))
    return lines.join(standing, ["day", "upto"], "left_semi").select("day", F.col("value").alias("line"))
