"""Jobs over held claims: staging, repairs, patches and summaries.

Each ``name(spark, root, ...)`` function reads the tables in folder ``root``
and returns the result as a lazy DataFrame.  ``run_repair_pending`` and
``run_release_city_fixes`` are the batch jobs that also write their
snapshots, patches and reports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import addresses as addr_ops
from claimflow.operators import charges as charge_ops
from claimflow.operators import facility as fac_ops
from claimflow.operators import patches as patch_ops
from claimflow.operators import repairs as repair_ops
from claimflow.operators import street_spelling as spelling_ops
from claimflow.operators import worklist as wl_ops
from claimflow.sources.sinks import write_jsonl, write_snapshot
from claimflow.sources.tables import Tables, table_path


def staged_worklist(spark: SparkSession, root: str, **params) -> DataFrame:
    """The staged worklist (with parsed ``doc``) over the tables of ``root``."""
    t = Tables(spark, root)
    return wl_ops.stage_worklist(t.pending_bills, t.settled_bills, t.customers, **params)


def open_pending_worklist(spark: SparkSession, root: str, **params) -> DataFrame:
    """Recent unprocessed held claims, not settled, with a domestic address."""
    return staged_worklist(spark, root, **params).select(*wl_ops.WORKLIST_COLUMNS)


def hold_reason(spark: SparkSession, root: str, **params) -> DataFrame:
    """Why each staged claim is held, in worklist and display form."""
    return wl_ops.hold_reason(staged_worklist(spark, root, **params))


def hold_issue_flags(spark: SparkSession, root: str, **params) -> DataFrame:
    """Which repairable issues each staged claim's hold text names."""
    return wl_ops.hold_issue_flags(staged_worklist(spark, root, **params))


def worklist_view(spark: SparkSession, root: str, as_of=None, assignee: str = "", **params) -> DataFrame:
    """The worklist as people work it, newest first."""
    t = Tables(spark, root)
    as_of_c = wl_ops.as_of_column(as_of, t.pending_bills)
    wl = staged_worklist(spark, root, as_of=as_of_c, **params)
    return wl_ops.worklist_view(wl, as_of_c, assignee)


def customer_hold_report(spark: SparkSession, root: str, **params) -> DataFrame:
    """Held claims per customer by issue kind, with the oldest claim."""
    return wl_ops.customer_hold_report(staged_worklist(spark, root, **params))


def hold_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unprocessed claims and distinct accounts per holding flag."""
    return wl_ops.hold_summary(Tables(spark, root).pending_bills)


def approx_hold_summary(spark: SparkSession, root: str) -> DataFrame:
    """:func:`hold_summary` with sketch-estimated account counts."""
    return wl_ops.approx_hold_summary(Tables(spark, root).pending_bills)


def trim_patient_zip(spark: SparkSession, root: str, **params) -> DataFrame:
    """Every staged claim's patient ZIP cut to five characters."""
    return wl_ops.trim_patient_zip(staged_worklist(spark, root, **params))


def claim_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Service-line charge count and sum of every pending claim."""
    return charge_ops.claim_line_totals(Tables(spark, root).pending_bills)


def reconcile_charges(spark: SparkSession, root: str, tolerance: float = 1.0, **params) -> DataFrame:
    """Charge repair outcome of staged claims held for a charges issue."""
    return charge_ops.reconcile_charges(staged_worklist(spark, root, **params), tolerance)


def cut_streets(spark: SparkSession, root: str) -> DataFrame:
    """Patient streets cut after their first suffix word."""
    return addr_ops.cut_streets(Tables(spark, root).pending_bills)


def correct_street_spelling(spark: SparkSession, root: str) -> DataFrame:
    """The directory street that each held claim's patient street means, one letter off at most."""
    t = Tables(spark, root)
    return spelling_ops.correct_street_spelling(t.pending_bills, t.address_directory)


def standardize_patient_address(spark: SparkSession, root: str, **params) -> DataFrame:
    """Three-tier postal-directory match of every staged patient address."""
    wl = staged_worklist(spark, root, **params)
    return addr_ops.standardize_address(wl, Tables(spark, root).address_directory)


def repair_city_state(spark: SparkSession, root: str, bypass=(), **params) -> DataFrame:
    """City and state repair of claims held for a city or state issue."""
    wl = staged_worklist(spark, root, **params)
    return addr_ops.repair_city_state(wl, Tables(spark, root).address_directory, bypass)


def release_city_fixes(spark: SparkSession, root: str, **params) -> DataFrame:
    """Bad-city candidates, their directory city and state, and the batch gate."""
    wl = staged_worklist(spark, root, **params)
    return addr_ops.release_city_candidates(wl, Tables(spark, root).address_directory).drop("doc")


def provider_names(spark: SparkSession, root: str, overrides: DataFrame | None = None,
                   **params) -> DataFrame:
    """Registry names for claims held for a facility-name issue."""
    wl = staged_worklist(spark, root, **params)
    return fac_ops.provider_names(wl, Tables(spark, root).provider_registry, overrides)


def resolve_facility_name(spark: SparkSession, root: str, overrides: DataFrame | None = None,
                          **params) -> DataFrame:
    """Best-fitting registry name per facility-issue claim."""
    wl = staged_worklist(spark, root, **params)
    return fac_ops.resolve_facility_name(wl, Tables(spark, root).provider_registry, overrides)


def facility_worklist(spark: SparkSession, root: str, **params) -> DataFrame:
    """Crosswalk rows of incoming facility names to resolve."""
    return fac_ops.facility_worklist(staged_worklist(spark, root, **params))


def fill_facility_crosswalk(spark: SparkSession, root: str, overrides: DataFrame | None = None,
                            **params) -> DataFrame:
    """The crosswalk with blank names filled from resolved claims."""
    wl = staged_worklist(spark, root, **params)
    resolved = fac_ops.with_resolved_name(fac_ops.facility_bills(wl), Tables(spark, root).provider_registry, overrides)
    return fac_ops.fill_facility_crosswalk(fac_ops.facility_worklist(wl), resolved)


def repaired_claims(spark: SparkSession, root: str, overrides: DataFrame | None = None, bypass=(),
                    tolerance: float = 1.0, **params) -> DataFrame:
    """Every staged claim with its four repairs as columns."""
    t = Tables(spark, root)
    return repair_ops.repair_claims(staged_worklist(spark, root, **params), t.address_directory, t.provider_registry,
                                    overrides, bypass, tolerance)


def repair_outcome_counts(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per repair kind: claims it applied to, changed and left unchanged."""
    return repair_ops.outcome_counts(repaired_claims(spark, root, **params))


def apply_content_patches(spark: SparkSession, root: str, patches: DataFrame | None = None,
                          **params) -> DataFrame:
    """Merge patches into pending claim documents; by default the repair patches."""
    if patches is None:
        patches = repair_ops.repair_patches(repaired_claims(spark, root, **params))
    return patch_ops.apply_content_patches(Tables(spark, root).pending_bills, patches).drop("patch")


def repair_pending(spark: SparkSession, root: str, **params) -> DataFrame:
    """Repaired documents of the staged claims: ``id, content, changed``."""
    return patch_ops.merge_patches(repair_ops.with_patch(repaired_claims(spark, root, **params))).drop("patch")


def run_repair_pending(spark: SparkSession, root: str, out_dir: str, overrides=None, bypass=(),
                       tolerance: float = 1.0, **params) -> dict[str, str]:
    """The whole repair job, writing every artifact under ``out_dir``.

    The worklist and the repaired claims are written and read back, so every
    output is made from one durable table.
    """
    t = Tables(spark, root)
    paths = {name: os.path.join(out_dir, name) for name in
             ("worklist", "repairs", "crosswalk", "patches", "pending_snapshot", "hold_summary", "outcomes")}
    staged = staged_worklist(spark, root, **params)
    write_snapshot(staged.drop("doc"), paths["worklist"], [table_path(root, "pending_bills")])
    wl = wl_ops.with_doc(spark.read.parquet(paths["worklist"]))
    repairs = repair_ops.repair_claims(wl, t.address_directory, t.provider_registry, overrides, bypass, tolerance)
    repairs = spark.read.parquet(write_snapshot(repairs, paths["repairs"]))
    write_snapshot(fac_ops.fill_facility_crosswalk(fac_ops.facility_worklist(wl), repairs), paths["crosswalk"])
    write_snapshot(repair_ops.repair_patches(repairs), paths["patches"])
    patches = spark.read.parquet(paths["patches"])
    merged = patch_ops.apply_content_patches(t.pending_bills, patches)
    write_snapshot(patch_ops.patched_snapshot(t.pending_bills, merged), paths["pending_snapshot"],
                   [table_path(root, "pending_bills")])
    write_snapshot(wl_ops.hold_summary(t.pending_bills), paths["hold_summary"])
    write_snapshot(repair_ops.outcome_counts(repairs), paths["outcomes"])
    return paths


def run_release_city_fixes(spark: SparkSession, root: str, out_dir: str, **params) -> dict:
    """Repair bad-city claims; publish them as JSON lines only if the batch is released."""
    t = Tables(spark, root)
    wl = staged_worklist(spark, root, **params)
    cands = addr_ops.release_city_candidates(wl, t.address_directory)
    snap_path = os.path.join(out_dir, "cands")
    write_snapshot(cands.drop("doc"), snap_path)
    cands = spark.read.parquet(snap_path)
    patches = addr_ops.release_city_patches(cands)
    merged = patch_ops.apply_content_patches(t.pending_bills, patches)
    pending_path = os.path.join(out_dir, "pending_snapshot")
    write_snapshot(patch_ops.patched_snapshot(t.pending_bills, merged), pending_path,
                   [table_path(root, "pending_bills")])
    released = cands.agg(F.coalesce(F.max(F.col("released").cast("int")), F.lit(0))).first()[0] == 1
    result = {"candidates": snap_path, "pending_snapshot": pending_path, "released": released}
    if released:
        fixed = (spark.read.parquet(pending_path).join(cands.where("updated").select("id"), "id", "left_semi")
                 .select(F.regexp_replace("content", r"[\r\n]+", " ").alias("line")))
        result["published"] = write_jsonl(fixed, os.path.join(out_dir, "released"), raw_column="line")
    return result


# DuckDB SQL stating what the jobs above return (tables as views under their names); the tests compare each job with it.

HOLD_SUMMARY_SQL = """
SELECT json_extract_string(content, '$.holding_flag') AS holding_flag,
       count(*) AS records,
       count(DISTINCT CAST(cust_id AS VARCHAR) || chr(1) || pat_acct) AS accounts
FROM pending_bills
WHERE processed = false
GROUP BY 1
"""

CLAIM_LINE_TOTALS_SQL = """
WITH k AS (
  SELECT id, content,
         list_distinct(list_filter(json_keys(content),
           lambda x: contains(x, 'LX') AND contains(x, 'charge') AND NOT contains(x, 'non_covered'))) AS ks
  FROM pending_bills)
SELECT id, CAST(len(ks) AS INTEGER) AS n_lines,
       CAST(coalesce(list_sum(list_transform(ks, lambda x: coalesce(
         TRY_CAST(trim(json_extract_string(content, '$."' || x || '"')) AS DECIMAL(38,6)),
         CAST(0 AS DECIMAL(38,6))))), 0) AS DECIMAL(18,2)) AS line_sum
FROM k
"""

CUT_STREETS_SQL = """
WITH s AS (
  SELECT id, trim(regexp_replace(regexp_replace(upper(json_extract_string(content, '$.patient_addr1')),
                                                '-', ' ', 'g'), '\\s+', ' ', 'g')) AS street
  FROM pending_bills
  WHERE json_extract_string(content, '$.patient_addr1') IS NOT NULL),
w AS (
  SELECT id, street, string_split(street, ' ') AS ws,
         list_position(list_transform(string_split(street, ' '), lambda x: list_contains(
           ['ST', 'AVE', 'RD', 'DR', 'BLVD', 'LN', 'CT', 'WAY', 'PL', 'TER', 'PKWY', 'HWY', 'CIR',
            'STREET', 'AVENUE', 'ROAD', 'DRIVE'], x)), true) AS pos
  FROM s)
SELECT id, CASE WHEN pos > 0 THEN array_to_string(ws[1:pos], ' ') ELSE street END AS cut_street
FROM w
"""

# The staged worklist (newest created_at as as_of), as a CTE for the queries below.
_WORKLIST_CTE = """
as_of_t AS (SELECT max(created_at) AS t FROM pending_bills),
w AS (
  SELECT pb.id, pb.cust_id, c.cust_name, pb.pat_acct, pb.created_at,
         CASE WHEN regexp_matches(pb.notes, '(?i)BOTNOTE') THEN NULL ELSE pb.notes END AS notes,
         pb.content, pb.gross_charges
  FROM pending_bills pb CROSS JOIN as_of_t LEFT JOIN customers c ON c.cust_id = pb.cust_id
  WHERE pb.processed = false
    AND date_diff('day', CAST(timezone('UTC', pb.created_at) AS DATE), CAST(timezone('UTC', as_of_t.t) AS DATE)) < 30
    AND length(regexp_replace(json_extract_string(pb.content, '$.patient_zip'), '[^0-9]', '', 'g')) IN (5, 9)
    AND json_extract_string(pb.content, '$.patient_state') <> 'PR'
    AND json_extract_string(pb.content, '$.patient_addr1') IS NOT NULL
    AND json_extract_string(pb.content, '$.patient_city') IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM settled_bills s WHERE s.cust_id = pb.cust_id AND s.pat_acct = pb.pat_acct))
"""

# Compares every street with all directory streets of its city or ZIP.
CORRECT_STREET_SPELLING_SQL = r"""
WITH bills AS (
  SELECT id, json_extract_string(content, '$.patient_addr1') AS addr,
         json_extract_string(content, '$.patient_city') AS city, json_extract_string(content, '$.patient_state') AS state,
         left(regexp_replace(json_extract_string(content, '$.patient_zip'), '[^0-9]', '', 'g'), 5) AS zip5
  FROM pending_bills),
tidy AS (
  SELECT id, zip5, trim(regexp_replace(replace(upper(addr), '-', ' '), '\s+', ' ', 'g')) AS street,
         trim(regexp_replace(replace(upper(city), '-', ' '), '\s+', ' ', 'g')) AS city,
         trim(regexp_replace(replace(upper(state), '-', ' '), '\s+', ' ', 'g')) AS state
  FROM bills WHERE regexp_matches(addr, '\S')),
forms AS (
  SELECT *, street AS form, 1 AS turn FROM tidy
  UNION ALL
  SELECT *, trim(regexp_extract(street,
    '^(.*? )??(ST|AVE|RD|DR|BLVD|LN|CT|WAY|PL|TER|PKWY|HWY|CIR|STREET|AVENUE|ROAD|DRIVE)( |$)')), 2 FROM tidy),
known AS (
  SELECT DISTINCT trim(regexp_replace(replace(upper(street), '-', ' '), '\s+', ' ', 'g')) AS known,
         trim(regexp_replace(replace(upper(city), '-', ' '), '\s+', ' ', 'g')) AS city,
         trim(regexp_replace(replace(upper(state), '-', ' '), '\s+', ' ', 'g')) AS state, zip5
  FROM address_directory),
near AS (
  SELECT id, form, turn, known FROM forms JOIN known USING (city, state)
  UNION
  SELECT id, form, turn, known FROM forms JOIN known USING (zip5)),
exact AS (SELECT id, arg_min(known, turn) AS street FROM near WHERE form = known GROUP BY id),
close AS (
  SELECT id, min(known) AS street FROM near
  WHERE levenshtein(form, known) = 1 AND split_part(form, ' ', 1) = split_part(known, ' ', 1)
    AND regexp_replace(form, '[^0-9]', '', 'g') = regexp_replace(known, '[^0-9]', '', 'g')
  GROUP BY id HAVING count(DISTINCT known) = 1)
SELECT tidy.id, coalesce(exact.street, close.street) AS new_street,
       CAST(CASE WHEN exact.street IS NOT NULL THEN 0 WHEN close.street IS NOT NULL THEN 1 END AS INTEGER) AS letters_off
FROM tidy LEFT JOIN exact USING (id) LEFT JOIN close USING (id)
"""

OPEN_PENDING_WORKLIST_SQL = f"""
WITH {_WORKLIST_CTE}
SELECT id, cust_id, cust_name, pat_acct, created_at, notes, content FROM w
"""

HOLD_REASON_SQL = f"""
WITH {_WORKLIST_CTE}
SELECT id,
       coalesce(nullif(notes, ''), nullif(json_extract_string(content, '$.holding_info'), ''),
                json_extract_string(content, '$.reject_info'), json_extract_string(content, '$.hodling_info'))
         AS reason_sql,
       CASE WHEN coalesce(json_extract_string(content, '$.holding_info'), '') <> ''
            THEN json_extract_string(content, '$.holding_info')
            ELSE coalesce(json_extract_string(content, '$.reject_info'), '') END AS reason_display
FROM w
"""

_FLAGS_CTE = f"""{_WORKLIST_CTE},
f AS (
  SELECT w.*, contains(info, 'facility name') AS facility_issue,
         contains(info, 'city name') OR contains(info, 'state') AS city_issue,
         contains(info, '<>') AND contains(info, 'sum of charges') AS charges_issue,
         len(list_filter(string_split(info, ';'), lambda x: trim(x) <> '')) = 1 AS sole_issue
  FROM (SELECT *, coalesce(json_extract_string(content, '$.holding_info'), '') AS info FROM w) w)
"""

HOLD_ISSUE_FLAGS_SQL = f"""
WITH {_FLAGS_CTE}
SELECT id, facility_issue, city_issue, charges_issue, sole_issue FROM f
"""

CUSTOMER_HOLD_REPORT_SQL = f"""
WITH {_FLAGS_CTE}
SELECT cust_id, any_value(cust_name) AS cust_name, count(*) AS bills, count(DISTINCT pat_acct) AS accounts,
       count(*) FILTER (WHERE facility_issue) AS facility, count(*) FILTER (WHERE city_issue) AS city,
       count(*) FILTER (WHERE charges_issue) AS charges, count(*) FILTER (WHERE sole_issue) AS sole,
       min(created_at) AS oldest
FROM f GROUP BY cust_id
"""

TRIM_PATIENT_ZIP_SQL = f"""
WITH {_WORKLIST_CTE}
SELECT id, substring(z, 1, 5) AS zip5, substring(z, 1, 5) <> z AS changed
FROM (SELECT id, json_extract_string(content, '$.patient_zip') AS z FROM w)
"""

_LINE_SUM = """CAST(coalesce(list_sum(list_transform(list_distinct(list_filter(json_keys(content),
    lambda x: contains(x, 'LX') AND contains(x, 'charge') AND NOT contains(x, 'non_covered'))),
    lambda x: coalesce(TRY_CAST(trim(json_extract_string(content, '$."' || x || '"')) AS DECIMAL(38,6)),
                       CAST(0 AS DECIMAL(38,6))))), 0) AS DECIMAL(18,2))"""

RECONCILE_CHARGES_SQL = f"""
WITH {_FLAGS_CTE},
c AS (SELECT id, info, TRY_CAST(trim(json_extract_string(content, '$.total_charges')) AS DECIMAL(18,2)) AS total,
             {_LINE_SUM} AS line_sum
      FROM f WHERE charges_issue),
o AS (SELECT *, CASE WHEN line_sum = 0 THEN 'no_lines' WHEN total IS NULL THEN 'no_total'
                     WHEN abs(total - line_sum) <= line_sum THEN 'repaired' ELSE 'rejected' END AS outcome FROM c)
SELECT id, total, line_sum, outcome,
       CASE WHEN outcome = 'repaired' THEN line_sum END AS new_total,
       CASE outcome WHEN 'repaired' THEN 'N' WHEN 'rejected' THEN 'Y' END AS reject_flag,
       CASE WHEN outcome = 'rejected' AND info <> '' THEN info END AS reject_info
FROM o
"""

WORKLIST_VIEW_SQL = f"""
WITH {_WORKLIST_CTE}
SELECT id, CAST(timezone('UTC', created_at) AS DATE) AS created_date,
       json_extract_string(content, '$.claim_type') AS inst_prof, cust_id, pat_acct,
       coalesce(gross_charges, CAST(round(TRY_CAST(trim(json_extract_string(content, '$.total_charges'))
                AS DECIMAL(38,6)), 0) AS DECIMAL(18,2))) AS total_charges,
       coalesce(nullif(notes, ''), nullif(json_extract_string(content, '$.holding_info'), ''),
                json_extract_string(content, '$.reject_info'), json_extract_string(content, '$.hodling_info')) AS reason,
       coalesce(json_extract_string(content, '$.patient_addr1'), '') || ', ' ||
       coalesce(json_extract_string(content, '$.patient_addr2'), '') || ', ' ||
       coalesce(json_extract_string(content, '$.patient_city'), '') || ', ' ||
       coalesce(json_extract_string(content, '$.patient_state'), '') || ' ' ||
       coalesce(json_extract_string(content, '$.patient_zip'), '') AS patient_addr,
       json_extract_string(content, '$.facility') AS facility,
       json_extract_string(content, '$.facility_npi') AS facility_npi,
       coalesce(json_extract_string(content, '$.facility_addr1'), '') || ', ' ||
       coalesce(json_extract_string(content, '$.facility_addr2'), '') || ', ' ||
       coalesce(json_extract_string(content, '$.facility_city'), '') || ', ' ||
       coalesce(json_extract_string(content, '$.facility_state'), '') || ' ' ||
       coalesce(json_extract_string(content, '$.facility_zip'), '') AS facility_addr,
       json_extract_string(content, '$.holding_flag') AS holding_flag,
       json_extract_string(content, '$.reject_flag') AS reject_flag,
       '' AS assigned,
       CAST(date_diff('day', CAST(timezone('UTC', created_at) AS DATE),
                      (SELECT CAST(timezone('UTC', t) AS DATE) FROM as_of_t)) AS INTEGER) AS aging
FROM w
"""


def _norm_sql(x: str) -> str:
    return f"trim(regexp_replace(regexp_replace(upper({x}), '-', ' ', 'g'), '\\s+', ' ', 'g'))"


_SUFFIX_LIST = ("['ST', 'AVE', 'RD', 'DR', 'BLVD', 'LN', 'CT', 'WAY', 'PL', 'TER', 'PKWY', 'HWY', 'CIR', "
                "'STREET', 'AVENUE', 'ROAD', 'DRIVE']")


def _cut_sql(s: str) -> str:
    pos = f"list_position(list_transform(string_split({s}, ' '), lambda x: list_contains({_SUFFIX_LIST}, x)), true)"
    return f"CASE WHEN {pos} > 0 THEN array_to_string(string_split({s}, ' ')[1:{pos}], ' ') ELSE {s} END"


_DIRECTORY_CTE = f"""
d AS (SELECT DISTINCT {_norm_sql('street')} AS street, {_norm_sql('city')} AS city, {_norm_sql('state')} AS state,
             zip5, zip4 FROM address_directory),
by_place AS (SELECT street, city, state, any_value(zip5) AS zip5, any_value(zip4) AS zip4
             FROM d GROUP BY street, city, state HAVING count(*) = 1),
by_zip AS (SELECT street, zip5, any_value(city) AS city, any_value(state) AS state, any_value(zip4) AS zip4
           FROM d GROUP BY street, zip5 HAVING count(*) = 1)
"""

STANDARDIZE_PATIENT_ADDRESS_SQL = f"""
WITH {_WORKLIST_CTE},
b AS (SELECT id, {_norm_sql("json_extract_string(content, '$.patient_addr1')")} AS bs,
             {_norm_sql("json_extract_string(content, '$.patient_city')")} AS bc,
             {_norm_sql("json_extract_string(content, '$.patient_state')")} AS bst,
             substring(regexp_replace(json_extract_string(content, '$.patient_zip'), '[^0-9]', '', 'g'), 1, 5) AS bz
      FROM w),
bc AS (SELECT *, {_cut_sql('bs')} AS bcut FROM b),
{_DIRECTORY_CTE},
m AS (SELECT bc.id,
             CASE WHEN t1.street IS NOT NULL THEN 1 WHEN t2.street IS NOT NULL THEN 2
                  WHEN t3.street IS NOT NULL THEN 3 END AS match_tier,
             coalesce(t1.street, t2.street, t3.street) AS street, coalesce(t1.city, t2.city, t3.city) AS city,
             coalesce(t1.state, t2.state, t3.state) AS state,
             CASE WHEN t1.street IS NOT NULL THEN t1.zip5 WHEN t2.street IS NOT NULL THEN t2.zip5 ELSE t3.zip5 END AS zip5,
             CASE WHEN t1.street IS NOT NULL THEN t1.zip4 WHEN t2.street IS NOT NULL THEN t2.zip4 ELSE t3.zip4 END AS zip4
      FROM bc
      LEFT JOIN by_place t1 ON t1.street = bc.bs AND t1.city = bc.bc AND t1.state = bc.bst
      LEFT JOIN by_zip t2 ON t2.street = bc.bs AND t2.zip5 = bc.bz
      LEFT JOIN by_place t3 ON t3.street = bc.bcut AND t3.city = bc.bc AND t3.state = bc.bst)
SELECT id, match_tier,
       coalesce(street || ',' || city || ',' || state || ' ' || zip5 || coalesce(zip4, ''), '') AS std_address,
       city, state
FROM m
"""

RELEASE_CITY_FIXES_SQL = f"""
WITH {_WORKLIST_CTE},
c AS (SELECT id, json_extract_string(content, '$.claim_type') AS claim_type,
             {_norm_sql("json_extract_string(content, '$.patient_addr1')")} AS ks,
             substring(regexp_replace(json_extract_string(content, '$.patient_zip'), '[^0-9]', '', 'g'), 1, 5) AS kz
      FROM w
      WHERE contains(coalesce(nullif(notes, ''), nullif(json_extract_string(content, '$.holding_info'), ''),
                              json_extract_string(content, '$.reject_info'),
                              json_extract_string(content, '$.hodling_info')), 'bad city name:')),
d AS (SELECT DISTINCT {_norm_sql('street')} AS street, zip5, {_norm_sql('city')} AS city,
             {_norm_sql('state')} AS state FROM address_directory),
k AS (SELECT street, zip5, any_value(city) AS city, any_value(state) AS state FROM d
      GROUP BY street, zip5 HAVING count(*) = 1),
m AS (SELECT c.id, c.claim_type, k.city AS new_city, k.state AS new_state, k.street IS NOT NULL AS updated
      FROM c LEFT JOIN k ON k.street = c.ks AND k.zip5 = c.kz),
g AS (SELECT count(*) FILTER (WHERE updated) = count(*) AND count(*) = count(*) FILTER (WHERE claim_type = '837P')
             AND count(*) > 0 AS released FROM m)
SELECT id, new_city, new_state, updated, (SELECT released FROM g) AS released FROM m
"""

FACILITY_WORKLIST_SQL = f"""
WITH {_WORKLIST_CTE},
r AS (SELECT cust_id, json_extract_string(content, '$.facility') AS incoming_name,
             json_extract_string(content, '$.facility_npi') AS facility_npi
      FROM w
      WHERE contains(lower(coalesce(nullif(notes, ''), nullif(json_extract_string(content, '$.holding_info'), ''),
                                    json_extract_string(content, '$.reject_info'),
                                    json_extract_string(content, '$.hodling_info'))), 'facility name')),
n AS (SELECT incoming_name, count(*) AS n FROM r GROUP BY incoming_name)
SELECT DISTINCT r.cust_id, r.incoming_name, '' AS resolved_name, r.facility_npi, n.n
FROM r JOIN n ON r.incoming_name IS NOT DISTINCT FROM n.incoming_name
"""

PROVIDER_NAMES_SQL = f"""
WITH {_FLAGS_CTE}
SELECT f.id, json_extract_string(f.content, '$.facility_npi') AS npi_used, r.organization_name AS legal_name,
       r.other_names[1] AS other_name, false AS overridden
FROM f LEFT JOIN provider_registry r ON r.npi = json_extract_string(f.content, '$.facility_npi')
WHERE f.facility_issue
"""
