"""Jobs that look at accounts across the tables: status, payers and missing provider ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import accounts as acct_ops
from claimflow.operators import provider_search
from claimflow.plans.responses import ACTIONABLE_RESPONSES_SQL
from claimflow.sources.tables import Tables


def account_status(spark: SparkSession, root: str) -> DataFrame:
    """Where every account stands: held, settled, billed, answered and paid."""
    t = Tables(spark, root)
    return acct_ops.account_status(t.pending_bills, t.settled_bills, t.billing_records, t.claim_responses, t.payments,
                                   t.customers)


def payer_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """How many announced payments each payer followed with money, how fast, and what is awaited."""
    t = Tables(spark, root)
    return acct_ops.payer_turnaround(t.claim_responses, t.payments)


def find_facility_npi(spark: SparkSession, root: str, least: float = 0.75) -> DataFrame:
    """Providers whose registered name fits the facility of held claims without a provider id."""
    t = Tables(spark, root)
    return provider_search.find_facility_npi(t.pending_bills, t.provider_registry, least)


# DuckDB SQL stating what the jobs above return (tables as views under their names); the tests compare each job with it.

ACCOUNT_STATUS_SQL = """
WITH b AS (SELECT cust_id, json_extract_string(content, '$.pat_acct') AS pat_acct FROM billing_records),
k AS (SELECT cust_id, pat_acct FROM pending_bills UNION SELECT cust_id, pat_acct FROM settled_bills
      UNION SELECT cust_id, pat_acct FROM b UNION SELECT cust_id, pat_acct FROM claim_responses
      UNION SELECT cust_id, pat_acct FROM payments),
h AS (SELECT cust_id, pat_acct, count(*) FILTER (WHERE processed = false) AS held FROM pending_bills GROUP BY ALL),
s AS (SELECT cust_id, pat_acct, bool_or(settled_as = 'accepted') AS accepted, bool_or(settled_as = 'rejected') AS rejected
      FROM settled_bills GROUP BY ALL),
n AS (SELECT cust_id, pat_acct, count(*) AS billed FROM b GROUP BY ALL),
t AS (SELECT cust_id, pat_acct, max(created_at) AS last_response FROM claim_responses GROUP BY ALL),
c AS (SELECT r.cust_id, r.pat_acct, string_agg(DISTINCT r.code, '; ' ORDER BY r.code) AS last_codes
      FROM claim_responses r JOIN t ON t.cust_id = r.cust_id AND t.pat_acct = r.pat_acct AND t.last_response = r.created_at
      GROUP BY ALL),
p AS (SELECT cust_id, pat_acct, CAST(sum(trans_amt) AS DECIMAL(18,2)) AS paid, max(trans_date) AS last_trans
      FROM payments WHERE duplicate_payment = false GROUP BY ALL)
SELECT k.cust_id, k.pat_acct, cu.cust_name, coalesce(h.held, 0) AS held, coalesce(s.accepted, false) AS accepted,
       coalesce(s.rejected, false) AS rejected, coalesce(n.billed, 0) AS billed, t.last_response, c.last_codes, p.paid,
       p.last_trans
FROM k LEFT JOIN h USING (cust_id, pat_acct) LEFT JOIN s USING (cust_id, pat_acct) LEFT JOIN n USING (cust_id, pat_acct)
LEFT JOIN t USING (cust_id, pat_acct) LEFT JOIN c USING (cust_id, pat_acct) LEFT JOIN p USING (cust_id, pat_acct)
LEFT JOIN customers cu ON cu.cust_id = k.cust_id
WHERE k.cust_id IS NOT NULL AND k.pat_acct IS NOT NULL
"""

PAYER_TURNAROUND_SQL = f"""
WITH a AS (SELECT DISTINCT * REPLACE (trim(regexp_replace(upper(insurance_name), '\\s+', ' ', 'g')) AS insurance_name)
           FROM ({ACTIONABLE_RESPONSES_SQL}) WHERE code = '835-B13'),
n AS (SELECT a.insurance_name AS payer, CAST(timezone('UTC', created_at) AS DATE) AS day,
             TRY_CAST(nullif(regexp_replace(replace(regexp_extract(note, '(?s)^[^$]*\\$([0-9,.]*)', 1), ',', ''),
                                            '\\.$', ''), '') AS DECIMAL(38,6)) AS amount,
             (SELECT min(trans_date) FROM payments p
              WHERE p.cust_id = a.cust_id AND p.pat_acct = a.pat_acct AND p.duplicate_payment = false
                AND p.trans_amt > 0 AND p.trans_date > CAST(timezone('UTC', a.created_at) AS DATE)) AS paid_on
      FROM a)
SELECT payer, count(*) AS notices, count(paid_on) AS followed,
       CAST(median(date_diff('day', day, paid_on)) AS DOUBLE) AS median_days,
       CAST(coalesce(sum(round(amount, 0)) FILTER (WHERE paid_on IS NULL), 0) AS DECIMAL(28,0)) AS awaited
FROM n GROUP BY payer
"""

FIND_FACILITY_NPI_SQL = """
WITH b AS (SELECT id, regexp_replace(json_extract_string(content, '$.facility'), '^[^_]{0,3}_', '') AS name
           FROM pending_bills
           WHERE trim(json_extract_string(content, '$.facility')) <> ''
             AND trim(coalesce(json_extract_string(content, '$.facility_npi'), '')) = ''),
f AS (SELECT id, list_filter(list_distinct(regexp_split_to_array(upper(name), '[^\\p{L}\\p{Nd}&]+')), lambda w: w <> '') AS w
      FROM b),
r AS (SELECT npi, unnest(list_concat([organization_name], coalesce(other_names, []))) AS name FROM provider_registry),
g AS (SELECT DISTINCT npi, list_sort(list_filter(list_distinct(
        regexp_split_to_array(upper(name), '[^\\p{L}\\p{Nd}&]+')), lambda w: w <> '')) AS w FROM r WHERE name IS NOT NULL),
s AS (SELECT f.id, g.npi, max(len(list_intersect(f.w, g.w)) / len(list_distinct(list_concat(f.w, g.w)))) AS score
      FROM f, g WHERE len(f.w) > 0 AND len(g.w) > 0 GROUP BY ALL),
m AS (SELECT id, max(score) AS score FROM s GROUP BY id HAVING max(score) >= 0.75),
o AS (SELECT s.id, s.score, list_sort(list(s.npi)) AS npis FROM s JOIN m ON m.id = s.id AND m.score = s.score GROUP BY ALL)
SELECT b.id, CASE WHEN len(o.npis) = 1 THEN o.npis[1] END AS npi, coalesce(o.npis, []) AS npis, o.score
FROM b LEFT JOIN o ON o.id = b.id
"""
