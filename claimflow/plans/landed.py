"""Jobs over landed text files: claim JSON lines, work logs and placement extracts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import claims as claim_ops
from claimflow.operators import deliveries as delivery_ops
from claimflow.operators import placement as pl_ops
from claimflow.operators import worklog as log_ops
from claimflow.sources.sinks import write_jsonl, write_quarantine, write_snapshot, write_text_lines
from claimflow.sources.tables import Tables


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).landed_lines


def scan_claim_lines(spark: SparkSession, root: str) -> DataFrame:
    """Claim lines that open a JSON object, with parse status and claim id."""
    return claim_ops.scan_claim_lines(_landed(spark, root)).drop("line", "doc")


def claim_digest(spark: SparkSession, root: str) -> DataFrame:
    """Fixed 15-field view of every complete landed claim."""
    return claim_ops.claim_digest(claim_ops.scan_claim_lines(_landed(spark, root)))


def classify_log_removals(spark: SparkSession, root: str) -> DataFrame:
    """Work-log lines marking claims for removal, by class."""
    return log_ops.classify_log_removals(_landed(spark, root))


def removal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Removal lines and distinct claim ids per removal class."""
    return log_ops.removal_counts(log_ops.classify_log_removals(_landed(spark, root)))


def remove_listed_claims(spark: SparkSession, root: str) -> DataFrame:
    """Landed claim lines not marked for removal, unchanged."""
    landed = _landed(spark, root)
    ids = log_ops.removal_ids(log_ops.classify_log_removals(landed))
    return claim_ops.remove_listed_claims(claim_ops.scan_claim_lines(landed), ids)


def screen_claims(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every landed claim line: quarantined, removed, violation or kept."""
    landed = _landed(spark, root)
    ids = log_ops.removal_ids(log_ops.classify_log_removals(landed))
    return claim_ops.screen_verdicts(claim_ops.scan_claim_lines(landed), ids) \
        .select("file_name", "line_no", "verdict")


def run_screen_claims(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write kept lines, quarantined lines, the violation report and removal counts."""
    landed = _landed(spark, root)
    removals = log_ops.classify_log_removals(landed)
    scanned = claim_ops.scan_claim_lines(landed)
    verdicts_path = os.path.join(out_dir, "verdicts")
    write_snapshot(claim_ops.screen_verdicts(scanned, log_ops.removal_ids(removals)).drop("doc"),
                   verdicts_path)
    v = spark.read.parquet(verdicts_path)
    v = v.withColumn("doc", claim_ops.parse_doc("line", plain=True))
    paths = {
        "verdicts": verdicts_path,
        "kept": write_jsonl(v.where(F.col("verdict") == "kept"), os.path.join(out_dir, "kept"), "line"),
        "quarantine": write_quarantine(
            v.where(F.col("verdict") == "quarantined").select(
                "file_name", "line_no", F.lit("bad json or missing dates").alias("reason"), "line"),
            os.path.join(out_dir, "quarantine")),
        "violations": write_text_lines(claim_ops.violation_lines(v), "report", os.path.join(out_dir, "violations")),
        "removal_counts": write_snapshot(log_ops.removal_counts(removals), os.path.join(out_dir, "removal_counts")),
    }
    return paths


def run_scan_claim_lines(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write parsed claim lines (raw text kept) and quarantine malformed ones."""
    scanned = claim_ops.scan_claim_lines(_landed(spark, root))
    return {
        "claims": write_snapshot(scanned.where(F.col("status") == "ok").drop("doc"), os.path.join(out_dir, "claims")),
        "quarantine": write_quarantine(claim_ops.quarantined_lines(scanned), os.path.join(out_dir, "quarantine")),
        "digest_quarantine": write_quarantine(claim_ops.digest_quarantine(scanned),
                                              os.path.join(out_dir, "digest_quarantine")),
    }


def parse_work_log(spark: SparkSession, root: str) -> DataFrame:
    """Name and address lines of the daily work logs."""
    return log_ops.parse_work_log(_landed(spark, root)).drop("line")


def unhandled_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Work-log lines that still need a name or ZIP change."""
    parsed = log_ops.parse_work_log(_landed(spark, root))
    return log_ops.unhandled_log_lines(parsed).select("file_name", "line_no", "kind", "log_id")


def latest_log_line_per_id(spark: SparkSession, root: str) -> DataFrame:
    """Last work-log line per file, kind and claim id."""
    return log_ops.latest_log_line_per_id(log_ops.parse_work_log(_landed(spark, root)))


def abbreviate_names(spark: SparkSession, root: str, limit: int = 30) -> DataFrame:
    """Shortened names for unhandled work-log name lines."""
    parsed = log_ops.parse_work_log(_landed(spark, root))
    return log_ops.abbreviate_names(log_ops.unhandled_log_lines(parsed), limit)


def fill_missing_zip(spark: SparkSession, root: str) -> DataFrame:
    """Directory ZIP codes for unhandled work-log address lines."""
    t = Tables(spark, root)
    parsed = log_ops.parse_work_log(t.landed_lines)
    return log_ops.fill_missing_zip(log_ops.unhandled_log_lines(parsed), t.address_directory)


def retry_missing_zip(spark: SparkSession, root: str) -> DataFrame:
    """A second ZIP search, with the street cut after its suffix word, for lines that found none."""
    t = Tables(spark, root)
    parsed = log_ops.parse_work_log(t.landed_lines)
    return log_ops.retry_missing_zip(log_ops.unhandled_log_lines(parsed), t.address_directory)


def _delivered(spark: SparkSession, root: str) -> DataFrame:
    return delivery_ops.delivered_claims(pl_ops.placement_records(_landed(spark, root)))


MERGED_COLUMNS = [*delivery_ops.CLAIM, "deliveries", "file_name", "line_no", "total_charges", "admission_date_time"]


def merge_placements(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every placed claim over all deliveries."""
    return delivery_ops.current_claims(_delivered(spark, root)).select(*MERGED_COLUMNS)


def run_merge_placements(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the merged claims, and set aside the rows without an account number."""
    delivered = spark.read.parquet(write_snapshot(_delivered(spark, root), os.path.join(out_dir, "delivered")))
    return {"delivered": os.path.join(out_dir, "delivered"),
            "claims": write_snapshot(delivery_ops.current_claims(delivered).select(*MERGED_COLUMNS),
                                     os.path.join(out_dir, "claims")),
            "quarantine": write_quarantine(delivery_ops.unnamed_claims(delivered), os.path.join(out_dir, "quarantine"))}


def accounts_to_return(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Placed claims that go back to their customer on ``as_of``, by default the day of the latest delivery."""
    t = Tables(spark, root)
    if as_of is None:
        files = pl_ops.placement_headers(t.landed_lines)
        newest = files.select(F.max(F.regexp_extract("file_name", delivery_ops.FILE_NAME, 2))).scalar()
        day = delivery_ops.valid_date(newest)
    else:
        day = F.lit(as_of).cast("date")
    return delivery_ops.claims_to_return(delivery_ops.current_claims(_delivered(spark, root)), t.return_config, day)


def _work_log_changes(spark: SparkSession, root: str, limit: int = 30):
    t = Tables(spark, root)
    parsed = log_ops.parse_work_log(t.landed_lines)
    unhandled = log_ops.unhandled_log_lines(parsed)
    names = log_ops.abbreviate_names(unhandled, limit)
    zips = log_ops.fill_missing_zip(unhandled, t.address_directory)
    return t, names, zips


def work_log_counts(names: DataFrame, zips: DataFrame) -> DataFrame:
    """Changed and remaining lines per job (names, ZIPs)."""
    n = names.agg(F.count_if("changed").alias("changed"), F.count_if(~F.col("changed")).alias("remaining")) \
        .select(F.lit("names").alias("job"), "changed", "remaining")
    z = zips.agg(F.count_if(F.col("zip5").isNotNull()).alias("changed"),
                 F.count_if(F.col("zip5").isNull()).alias("remaining")) \
        .select(F.lit("zips").alias("job"), "changed", "remaining")
    out = n.unionByName(z)
    return out.select("job", "changed", "remaining", (F.col("changed") + F.col("remaining")).alias("total"))


def clean_work_log(spark: SparkSession, root: str, limit: int = 30) -> DataFrame:
    """Every work-log line, with shortened names and filled ZIPs annotated."""
    t, names, zips = _work_log_changes(spark, root, limit)
    return log_ops.annotated_log(t.landed_lines, names, zips)


def run_clean_work_log(spark: SparkSession, root: str, out_dir: str, limit: int = 30) -> dict:
    """Write the annotated log and the counts; the log is published only when
    some line changed or remains."""
    t, names, zips = _work_log_changes(spark, root, limit)
    counts_path = write_snapshot(work_log_counts(names, zips), os.path.join(out_dir, "counts"))
    counts = spark.read.parquet(counts_path)
    total = counts.agg(F.sum(F.col("changed") + F.col("remaining"))).first()[0] or 0
    out = {"counts": counts_path}
    if total > 0:
        out["log"] = write_text_lines(log_ops.annotated_log(t.landed_lines, names, zips)
                                      .orderBy("file_name", "line_no"), "line", os.path.join(out_dir, "log"))
    return out


def audit_placement_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header fingerprint of every placement extract."""
    return pl_ops.audit_placement_headers(_landed(spark, root))


def detect_placement_delimiter(spark: SparkSession, root: str) -> DataFrame:
    """Field delimiter of every placement extract."""
    return pl_ops.detect_placement_delimiter(_landed(spark, root))


def parse_placement_fields(spark: SparkSession, root: str) -> DataFrame:
    """Placement data lines split into named non-empty fields (long form)."""
    return pl_ops.parse_placement_fields(pl_ops.placement_records(_landed(spark, root)))


def dedupe_placement_claims(spark: SparkSession, root: str) -> DataFrame:
    """First row per placement claim key, and whether it is complete."""
    return pl_ops.dedupe_placement_claims(pl_ops.placement_records(_landed(spark, root)))


def _complete(spark: SparkSession, root: str) -> DataFrame:
    return pl_ops.complete_claims(pl_ops.placement_records(_landed(spark, root)))


def placement_claim_fields(spark: SparkSession, root: str) -> DataFrame:
    """Formatted dates, money, hours and codes of complete placement claims."""
    return pl_ops.placement_claim_fields(_complete(spark, root))


def placement_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """Comma-joined repeating code columns of complete placement claims."""
    return pl_ops.placement_code_lists(_complete(spark, root))


def placement_code_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Code-and-date and code-and-amount pair lists of complete placement claims."""
    return pl_ops.placement_code_pairs(_complete(spark, root))


def placement_payers(spark: SparkSession, root: str) -> DataFrame:
    """Compacted payer slots and total paid of complete placement claims."""
    return pl_ops.placement_payers(_complete(spark, root))


def ingest_placements(spark: SparkSession, root: str, expected_sha256: str | list[str] | None = None) -> DataFrame:
    """Flat claim JSON per distinct complete claim of files whose header passes the audit."""
    landed = _landed(spark, root)
    verdicts = pl_ops.header_verdicts(pl_ops.audit_placement_headers(landed), expected_sha256)
    passed = verdicts.where("passed").select("file_name")
    layout = pl_ops.header_layout(landed).join(passed, "file_name", "left_semi")
    claims = pl_ops.complete_claims(pl_ops.placement_records(landed, layout))
    return pl_ops.claim_document(claims)


def run_ingest_placements(spark: SparkSession, root: str, out_dir: str,
                          expected_sha256: str | list[str] | None = None) -> dict[str, str]:
    """Write the claim JSON lines and quarantine files whose header drifted."""
    landed = _landed(spark, root)
    verdicts = pl_ops.header_verdicts(pl_ops.audit_placement_headers(landed), expected_sha256)
    audit_path = write_snapshot(verdicts, os.path.join(out_dir, "header_audit"))
    verdicts = spark.read.parquet(audit_path)
    drifted = verdicts.where(~F.col("passed")).select(
        "file_name", F.lit(0).cast("bigint").alias("line_no"),
        "reason", F.lit(None).cast("string").alias("line"))
    q = write_quarantine(drifted, os.path.join(out_dir, "quarantine"))
    layout = pl_ops.header_layout(landed).join(verdicts.where("passed").select("file_name"), "file_name",
                                               "left_semi")
    claims = pl_ops.complete_claims(pl_ops.placement_records(landed, layout))
    out = write_jsonl(pl_ops.claim_document(claims), os.path.join(out_dir, "claims"), "claim_json")
    return {"header_audit": audit_path, "quarantine": q, "claims": out}


# DuckDB SQL stating what the jobs above return (tables as views under their names); the tests compare each job with it.

CLASSIFY_LOG_REMOVALS_SQL = """
WITH c AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_matches(line, '^I\\d{7}\\|') AND NOT contains(line, 'to change')
                   AND NOT contains(line, 'to add') THEN 'no_zip'
              WHEN regexp_matches(line, '^\\d{7}\\s:\\sno\\sdx_code_desc') THEN 'no_dx_desc'
              WHEN regexp_matches(line, '^\\d{7}:\\s[\\p{L}\\p{N}_]') THEN 'other' END AS reason,
         regexp_extract(line, '(\\d{7})', 1) AS log_id
  FROM landed_lines
  WHERE starts_with(file_name, 'worklog_'))
SELECT * FROM c WHERE reason IS NOT NULL
"""

REMOVAL_COUNTS_SQL = f"""
SELECT reason, count(*) AS lines, count(DISTINCT log_id) AS ids
FROM ({CLASSIFY_LOG_REMOVALS_SQL}) r
GROUP BY reason
"""

LATEST_LOG_LINE_PER_ID_SQL = """
WITH l AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_matches(line, '^(.*)[ \\t]+\\(([^()]*)\\)$')
              THEN regexp_extract(line, '^(.*)[ \\t]+\\(([^()]*)\\)$', 1) ELSE line END AS body
  FROM landed_lines
  WHERE starts_with(file_name, 'worklog_')),
p AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_matches(body, '^\\d{7}[ \\t]*\\|') THEN 'name'
              WHEN regexp_matches(body, '^I\\d{7}\\|') THEN 'address' END AS kind,
         CASE WHEN regexp_matches(body, '^\\d{7}[ \\t]*\\|') THEN regexp_extract(body, '^(\\d{7})', 1)
              ELSE regexp_extract(body, '^I(\\d{7})', 1) END AS log_id
  FROM l)
SELECT file_name, kind, log_id, max(line_no) AS line_no, arg_max(line, line_no) AS line
FROM p WHERE kind IS NOT NULL
GROUP BY file_name, kind, log_id
"""

AUDIT_PLACEMENT_HEADERS_SQL = """
WITH h AS (
  SELECT file_name,
         upper(regexp_replace(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '[ "]', '', 'g')) AS header
  FROM landed_lines
  WHERE regexp_matches(file_name, '^placement_.*\\.txt$') AND line_no = 1)
SELECT file_name, CAST(length(header) AS INTEGER) AS header_chars, sha256(header) AS header_sha256,
       contains(header, 'PATIENT_ACCOUNT_NUMBER') AS has_account
FROM h
"""

SCAN_CLAIM_LINES_SQL = """
WITH c AS (
  SELECT file_name, line_no, line,
         coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS ok
  FROM landed_lines
  WHERE starts_with(file_name, 'claims_') AND ends_with(file_name, '.jsonl')
    AND regexp_matches(line, '^[ \\t]{0,6}\\{'))
SELECT file_name, line_no, CASE WHEN ok THEN 'ok' ELSE 'bad_json' END AS status,
       CAST(len(json_keys(CASE WHEN ok THEN line END)) AS INTEGER) AS n_keys,
       json_extract_string(CASE WHEN ok THEN line END, '$.vx_pm_sk') AS vx_pm_sk
FROM c
"""

_PARSED_LOG = """
l AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_matches(line, '^(.*)[ \\t]+\\(([^()]*)\\)$')
              THEN regexp_extract(line, '^(.*)[ \\t]+\\(([^()]*)\\)$', 1) ELSE line END AS body,
         CASE WHEN regexp_matches(line, '^(.*)[ \\t]+\\(([^()]*)\\)$')
              THEN regexp_extract(line, '^(.*)[ \\t]+\\(([^()]*)\\)$', 2) END AS annotation
  FROM landed_lines WHERE starts_with(file_name, 'worklog_')),
k AS (
  SELECT *, CASE WHEN regexp_matches(body, '^\\d{7}[ \\t]*\\|') THEN 'name'
                 WHEN regexp_matches(body, '^I\\d{7}\\|') THEN 'address' END AS kind,
            regexp_extract(body, '^I\\d{7}\\|(.*)$', 1) AS rest
  FROM l),
p AS (
  SELECT file_name, line_no, kind,
         CASE WHEN kind = 'name' THEN regexp_extract(body, '^(\\d{7})', 1)
              ELSE regexp_extract(body, '^I(\\d{7})', 1) END AS log_id,
         CASE WHEN kind = 'name' THEN trim(regexp_extract(body, '^\\d{7}[ \\t]*\\|(.*)$', 1)) END AS name,
         CASE WHEN kind = 'address' THEN trim(regexp_extract(rest, '^([^,]*)', 1)) END AS street,
         CASE WHEN kind = 'address' AND contains(rest, ',') THEN trim(regexp_extract(rest, '^[^,]*,([^,]*)', 1)) END
           AS city,
         CASE WHEN kind = 'address' AND regexp_matches(rest, '^[^,]*,[^,]*,')
              THEN trim(regexp_extract(rest, '^[^,]*,[^,]*,(.*)$', 1)) END AS state,
         annotation, line
  FROM k WHERE kind IS NOT NULL)
"""

PARSE_WORK_LOG_SQL = f"""
WITH {_PARSED_LOG}
SELECT file_name, line_no, kind, log_id, name, street, city, state, annotation FROM p
"""

UNHANDLED_LOG_LINES_SQL = f"""
WITH {_PARSED_LOG}
SELECT file_name, line_no, kind, log_id FROM p
WHERE NOT contains(line, 'changed to') AND NOT contains(line, 'to add zip')
  AND (kind = 'address' OR length(line) >= 39)
"""

_CLAIM_LINES = f"""
s AS ({SCAN_CLAIM_LINES_SQL}),
ids AS (SELECT DISTINCT log_id FROM ({CLASSIFY_LOG_REMOVALS_SQL}) r),
c AS (SELECT s.*, ll.line, ids.log_id IS NOT NULL AS listed
      FROM s JOIN landed_lines ll ON ll.file_name = s.file_name AND ll.line_no = s.line_no
      LEFT JOIN ids ON ids.log_id = s.vx_pm_sk)
"""

REMOVE_LISTED_CLAIMS_SQL = f"""
WITH {_CLAIM_LINES}
SELECT file_name, line_no, line FROM c WHERE status = 'ok' AND NOT listed
"""

SCREEN_CLAIMS_SQL = f"""
WITH {_CLAIM_LINES},
v AS (SELECT *, CASE WHEN status = 'ok' THEN json_extract_string(line, '$.vx_date_of_loss') END AS dol,
             CASE WHEN status = 'ok' THEN json_extract_string(line, '$.LX01_service_date') END AS dos FROM c)
SELECT file_name, line_no,
       CASE WHEN status <> 'ok' OR dol IS NULL OR dos IS NULL THEN 'quarantined'
            WHEN listed THEN 'removed' WHEN dol > dos THEN 'violation' ELSE 'kept' END AS verdict
FROM v
"""

_ZIP_TABLES = f"""{_PARSED_LOG},
u AS (SELECT * FROM p WHERE kind = 'address' AND NOT contains(line, 'changed to') AND NOT contains(line, 'to add zip')),
d AS (SELECT DISTINCT trim(regexp_replace(regexp_replace(upper(street), '-', ' ', 'g'), '\\s+', ' ', 'g')) AS s,
             trim(regexp_replace(regexp_replace(upper(city), '-', ' ', 'g'), '\\s+', ' ', 'g')) AS c,
             trim(regexp_replace(regexp_replace(upper(state), '-', ' ', 'g'), '\\s+', ' ', 'g')) AS st, zip5
      FROM address_directory),
zk AS (SELECT s, c, st, any_value(zip5) AS zip5 FROM d GROUP BY s, c, st HAVING count(*) = 1)
"""

FILL_MISSING_ZIP_SQL = f"""
WITH {_ZIP_TABLES}
SELECT u.file_name, u.line_no, u.log_id, zk.zip5,
       CASE WHEN zk.zip5 IS NOT NULL THEN u.line || ' (to add zip ' || zk.zip5 || ')' ELSE u.line END AS out_line
FROM u LEFT JOIN zk
  ON zk.s = trim(regexp_replace(regexp_replace(upper(u.street), '-', ' ', 'g'), '\\s+', ' ', 'g'))
 AND zk.c = trim(regexp_replace(regexp_replace(upper(u.city), '-', ' ', 'g'), '\\s+', ' ', 'g'))
 AND zk.st = trim(regexp_replace(regexp_replace(upper(u.state), '-', ' ', 'g'), '\\s+', ' ', 'g'))
"""


_LOG_PLACE = """trim(regexp_replace(regexp_replace(upper(u.{0}), '-', ' ', 'g'), '\\s+', ' ', 'g'))"""

RETRY_MISSING_ZIP_SQL = f"""
WITH {_ZIP_TABLES},
o AS (SELECT u.*, {_LOG_PLACE.format('street')} AS s, {_LOG_PLACE.format('city')} AS c, {_LOG_PLACE.format('state')} AS st
      FROM u),
x AS (SELECT o.file_name, o.line_no, o.log_id, o.line, o.c, o.st, CASE WHEN regexp_matches(o.s,
               '(^| )(ST|AVE|RD|DR|BLVD|LN|CT|WAY|PL|TER|PKWY|HWY|CIR|STREET|AVENUE|ROAD|DRIVE)( |$)')
             THEN regexp_extract(o.s,
               '^((.*? )??(ST|AVE|RD|DR|BLVD|LN|CT|WAY|PL|TER|PKWY|HWY|CIR|STREET|AVENUE|ROAD|DRIVE))( |$)', 1)
             ELSE o.s END AS cut_street
      FROM o LEFT JOIN zk ON zk.s = o.s AND zk.c = o.c AND zk.st = o.st WHERE zk.zip5 IS NULL)
SELECT x.file_name, x.line_no, x.log_id, x.cut_street, zk.zip5,
       CASE WHEN zk.zip5 IS NOT NULL THEN x.line || ' (to add zip ' || zk.zip5 || ')' ELSE x.line END AS out_line
FROM x LEFT JOIN zk ON zk.s = x.cut_street AND zk.c = x.c AND zk.st = x.st
"""


def _claim_digest_sql() -> str:
    from claimflow.plans.repair import _LINE_SUM

    def s(k: str) -> str:
        return f"json_extract_string(line, '$.{k}')"
    required = " AND ".join(f"list_contains(ks, '{k}')" for k in claim_ops.REQUIRED_KEYS)
    return f"""
WITH s AS ({SCAN_CLAIM_LINES_SQL}),
v AS (SELECT s.file_name, s.line_no, CASE WHEN json_valid(ll.line) THEN ll.line END AS line
      FROM s JOIN landed_lines ll ON ll.file_name = s.file_name AND ll.line_no = s.line_no
      WHERE s.status = 'ok'),
c AS (SELECT *, json_keys(line) AS ks FROM v)
SELECT file_name, line_no, {s('billing_provider_taxid')} AS taxid, {s('cust_id')} AS cust_id,
       {s('pat_acct')} AS pat_acct, {s('claim_type')} AS claim_type, {s('patient_city')} AS city,
       {s('total_charges')} AS total_charges,
       coalesce({s('vx_carrier_claim_number')}, '') AS carrier_claim_number,
       coalesce({s('vx_carrier_name')}, '') AS carrier_name, coalesce({s('vx_carrier_lob')}, '') AS carrier_lob,
       coalesce({s('vx_date_of_loss')}, '') AS date_of_loss, coalesce({s('vx_pm_sk')}, '') AS pm_sk,
       CASE WHEN coalesce({s('holding_info')}, '') <> '' THEN {s('holding_info')}
            ELSE coalesce({s('reject_info')}, '') END AS hold_reason,
       {_LINE_SUM.replace('content', 'line')} AS line_sum
FROM c WHERE {required}
"""


CLAIM_DIGEST_SQL = _claim_digest_sql()
