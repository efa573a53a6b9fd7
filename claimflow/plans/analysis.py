"""Jobs for county analysis, W-9 form checks, reconciliation and exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import counties as cty_ops
from claimflow.operators import exports as exp_ops
from claimflow.operators import forms as form_ops
from claimflow.operators.responses import busiest_customer
from claimflow.sources.sinks import write_delimited, write_routed, write_snapshot
from claimflow.sources.tables import Tables


def _county_inputs(spark: SparkSession, root: str):
    landed = Tables(spark, root).landed_lines
    return cty_ops.county_votes(landed), cty_ops.county_mandates(landed), cty_ops.gazetteer(landed)


def geocode_counties(spark: SparkSession, root: str) -> DataFrame:
    """Mandate counties with the coordinates of their best gazetteer hit."""
    _, mandates, places = _county_inputs(spark, root)
    return cty_ops.geocode_counties(mandates, places)


def county_margins(spark: SparkSession, root: str) -> DataFrame:
    """Two-party vote margins joined to county mask coverage, elections after 2015."""
    votes, mandates, _ = _county_inputs(spark, root)
    return cty_ops.county_margins(votes, mandates)


def county_margin_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of coverage on margin, pooled and per election."""
    return cty_ops.county_margin_fit(county_margins(spark, root))


def county_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Scatter series of margin against coverage with the fitted value."""
    margins = county_margins(spark, root)
    return cty_ops.county_scatter(margins, cty_ops.county_margin_fit(margins))


def county_heat_grid(spark: SparkSession, root: str, year: int = 2020, cell: float = 1.0) -> DataFrame:
    """Heat-map cells for the mask-days and party-margin layers."""
    votes, mandates, places = _county_inputs(spark, root)
    margins = cty_ops.county_margins(votes, mandates)
    return cty_ops.county_heat_grid(margins, cty_ops.geocode_counties(mandates, places), year, cell)


def county_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Each county point with coordinates, side and fitted coverage."""
    votes, mandates, places = _county_inputs(spark, root)
    margins = cty_ops.county_margins(votes, mandates)
    scatter = cty_ops.county_scatter(margins, cty_ops.county_margin_fit(margins))
    geo = cty_ops.geocode_counties(mandates, places).select(
        F.col("state").alias("g_state"), cty_ops.mandate_fips(F.col("statefips"), F.col("countyfips")).alias("g_fips"),
        "lat", "lon")
    j = scatter.join(geo, (scatter["state"] == geo["g_state"]) & (scatter["fips"] == geo["g_fips"]), "left")
    return j.select("year", "state", "fips", "margin_pct", "coverage_pct", "side", "fitted", "lat", "lon")


def run_county_analysis(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Store the geocoded table once, then write margins, fits, scatter and heat layers from it."""
    votes, mandates, places = _county_inputs(spark, root)
    geo_path = write_snapshot(cty_ops.geocode_counties(mandates, places), os.path.join(out_dir, "geocoded"))
    geo = spark.read.parquet(geo_path)
    margins_path = write_snapshot(cty_ops.county_margins(votes, mandates), os.path.join(out_dir, "margins"))
    margins = spark.read.parquet(margins_path)
    fits = cty_ops.county_margin_fit(margins)
    return {
        "geocoded": geo_path, "margins": margins_path,
        "fits": write_snapshot(fits, os.path.join(out_dir, "fits")),
        "scatter": write_snapshot(cty_ops.county_scatter(margins, fits), os.path.join(out_dir, "scatter")),
        "heat": write_snapshot(cty_ops.county_heat_grid(margins, geo), os.path.join(out_dir, "heat")),
    }


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return form_ops.first_pages(Tables(spark, root).form_text)


def form_address_check(spark: SparkSession, root: str, box: str = form_ops.AGENCY_BOX,
                       city_line: str = form_ops.AGENCY_CITY_LINE) -> DataFrame:
    """Page-1 PO box and city line of each W-9 against the agency's own."""
    return form_ops.address_check(_pages(spark, root), box, city_line)


def form_tax_id_check(spark: SparkSession, root: str, zip9: str = form_ops.AGENCY_ZIP9) -> DataFrame:
    """Page-1 nine-digit tax id of each W-9 that also appears in its file name."""
    return form_ops.tax_id_check(_pages(spark, root), zip9)


def verify_forms(spark: SparkSession, root: str) -> DataFrame:
    """Address and tax-id checks and the route of each W-9."""
    return form_ops.verify_forms(_pages(spark, root))


def run_verify_forms(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Write routed forms into one folder per route and count verified forms."""
    t = Tables(spark, root)
    verdicts = form_ops.verify_forms(form_ops.first_pages(t.form_text))
    routed = t.form_text.join(verdicts.select("file_name", "route"), "file_name")
    path = write_routed(routed, os.path.join(out_dir, "routed"))
    counts = spark.read.parquet(path).groupBy("route").agg(F.count_distinct("file_name").alias("forms"))
    return {"routed": path, "counts": {r["route"]: r["forms"] for r in counts.collect()}}


def sync_return_config(spark: SparkSession, root: str,
                       export_name: str = "return_config_export.txt") -> DataFrame:
    """Distinct return-config rows found only in the table or only in the landed export."""
    t = Tables(spark, root)
    left = exp_ops.as_text_columns(t.return_config)
    right = exp_ops.delimited_file_rows(t.landed_lines, export_name)
    return exp_ops.symmetric_difference(left, right)


def export_customer_claims(spark: SparkSession, root: str, cust=None, n: int | None = None) -> DataFrame:
    """A customer's accepted bills in export order (default: the busiest customer)."""
    t = Tables(spark, root)
    c = busiest_customer(t.claim_responses) if cust is None else cust
    rows = exp_ops.accepted_bills(t.settled_bills, c)
    return rows.limit(n) if n is not None else rows


def run_export_customer_claims(spark: SparkSession, root: str, out_dir: str, cust=None,
                               n: int | None = None) -> str:
    """Write the export as one comma-separated file with a header and CR LF endings."""
    return write_delimited(export_customer_claims(spark, root, cust, n), os.path.join(out_dir, "export"),
                           sep=",", crlf=True, single_file=True)


def nest_service_lines(spark: SparkSession, root: str, width: int = 3) -> DataFrame:
    """Service lines of pending claims re-keyed as ``LX{nnn}_field`` documents."""
    lines = exp_ops.explode_service_lines(Tables(spark, root).pending_bills)
    return exp_ops.nest_service_lines(lines, width)


# DuckDB SQL stating what the jobs above return (tables as views under their names); the tests compare each job with it.

_RETURN_CONFIG_TEXT = ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), '') AS {c}" for c in exp_ops.RETURN_CONFIG_COLUMNS)
_RETURN_CONFIG_FILE = ", ".join(
    f"coalesce(v[list_position(hdr, '{c}')], '') AS {c}" for c in exp_ops.RETURN_CONFIG_COLUMNS)

SYNC_RETURN_CONFIG_SQL = f"""
WITH l AS (SELECT {_RETURN_CONFIG_TEXT} FROM return_config),
h AS (SELECT string_split(line, '|') AS hdr FROM landed_lines
      WHERE file_name = 'return_config_export.txt' AND line_no = 1),
f AS (SELECT string_split(line, '|') AS v FROM landed_lines
      WHERE file_name = 'return_config_export.txt' AND line_no > 1),
r AS (SELECT {_RETURN_CONFIG_FILE} FROM f, h)
SELECT 'table' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT 'file' AS side, * FROM (SELECT * FROM r EXCEPT SELECT * FROM l)
"""

FORM_TAX_ID_CHECK_SQL = """
WITH f AS (SELECT DISTINCT file_name FROM form_text),
p AS (SELECT file_name, min(text) AS text FROM form_text WHERE page = 1 GROUP BY file_name),
j AS (SELECT f.file_name, p.text, regexp_replace(f.file_name, '[^0-9]', '', 'g') AS name_digits
      FROM f LEFT JOIN p ON f.file_name = p.file_name),
t AS (SELECT file_name,
             CASE WHEN text IS NOT NULL THEN list_filter(
               list_transform(string_split(text, chr(10)), lambda x: regexp_replace(x, '[^0-9]', '', 'g')),
               lambda d: length(d) = 9 AND d <> '430174471' AND contains(name_digits, d))[1] END AS tax_id
      FROM j)
SELECT file_name, tax_id, tax_id IS NOT NULL AS id_ok FROM t
"""

EXPORT_CUSTOMER_CLAIMS_SQL = """
SELECT cust_id, pat_acct, settled_as, settled_at
FROM settled_bills
WHERE cust_id = (SELECT cust_id FROM claim_responses GROUP BY cust_id ORDER BY count(*) DESC, cust_id LIMIT 1)
  AND settled_as = 'accepted'
ORDER BY pat_acct NULLS LAST, settled_at NULLS LAST, settled_as NULLS LAST
"""

_FIRST_PAGES = """
f AS (SELECT DISTINCT file_name FROM form_text),
p AS (SELECT file_name, min(text) AS text FROM form_text WHERE page = 1 GROUP BY file_name),
j AS (SELECT f.file_name, p.text FROM f LEFT JOIN p ON f.file_name = p.file_name)
"""

FORM_ADDRESS_CHECK_SQL = f"""
WITH {_FIRST_PAGES},
a AS (SELECT file_name, nullif(regexp_extract(text, 'PO BOX[ \\t]+\\d+', 0), '') AS box_found,
             nullif(regexp_extract(text, '[A-Z ]+, [A-Z]{{2}} \\d{{5}}-\\d{{4}}', 0), '') AS city_found
      FROM j)
SELECT file_name, box_found, city_found,
       coalesce(box_found = 'PO BOX 4471' AND city_found = 'EASTON HILLS, OH 43017-4471', false) AS addr_ok
FROM a
"""

VERIFY_FORMS_SQL = f"""
WITH a AS ({FORM_ADDRESS_CHECK_SQL}), t AS ({FORM_TAX_ID_CHECK_SQL})
SELECT a.file_name, a.addr_ok, t.id_ok,
       CASE WHEN a.addr_ok AND t.id_ok THEN 'verified' WHEN a.addr_ok THEN 'verified_addr' END AS route
FROM a JOIN t ON a.file_name = t.file_name
"""


def _csv_fields_sql(name: str) -> str:
    """Fields of the data lines of one landed comma-separated file."""
    return (f"""SELECT line_no, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f
               FROM landed_lines WHERE file_name = '{name}' AND line_no > 1""")


def _field_sql(i: int) -> str:
    f = f"f[{i}]"
    return (f"CASE WHEN {f} = '' THEN NULL WHEN starts_with({f}, '\"') AND ends_with({f}, '\"') "
            f"AND length({f}) >= 2 THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END")


_MANDATES_CTE = f"""
mand AS (SELECT {_field_sql(1)} AS state, {_field_sql(2)} AS county,
                TRY_CAST({_field_sql(3)} AS INTEGER) AS statefips, TRY_CAST({_field_sql(4)} AS INTEGER) AS countyfips,
                TRY_CAST({_field_sql(5)} AS INTEGER) AS maskdays, TRY_CAST({_field_sql(7)} AS DOUBLE) AS cov
         FROM ({_csv_fields_sql('county_mandates.csv')}))
"""

GEOCODE_COUNTIES_SQL = f"""
WITH {_MANDATES_CTE},
p AS (SELECT {_field_sql(1)} AS state, upper(trim({_field_sql(2)})) AS k, TRY_CAST({_field_sql(3)} AS INTEGER) AS rank,
             TRY_CAST({_field_sql(4)} AS DOUBLE) AS lat, TRY_CAST({_field_sql(5)} AS DOUBLE) AS lon
      FROM ({_csv_fields_sql('places.csv')})),
best AS (SELECT state, k, arg_min(lat, rank) AS lat, arg_min(lon, rank) AS lon FROM p GROUP BY state, k)
SELECT mand.state, mand.county, mand.statefips, mand.countyfips, best.lat, best.lon
FROM mand LEFT JOIN best ON best.state = mand.state AND best.k = upper(trim(mand.county))
"""

COUNTY_MARGINS_SQL = f"""
WITH {_MANDATES_CTE},
v AS (SELECT TRY_CAST({_field_sql(1)} AS INTEGER) AS year, {_field_sql(3)} AS state_po,
             TRY_CAST({_field_sql(5)} AS DOUBLE) AS fips_d, {_field_sql(8)} AS party,
             TRY_CAST({_field_sql(9)} AS BIGINT) AS cv, TRY_CAST({_field_sql(10)} AS BIGINT) AS tv
      FROM ({_csv_fields_sql('county_votes.csv')})),
pv AS (SELECT year, state_po, printf('%05d', CAST(floor(fips_d) AS BIGINT)) AS fips,
              CAST(sum(cv) FILTER (WHERE party = 'DEMOCRAT') AS BIGINT) AS dem,
              CAST(sum(cv) FILTER (WHERE party = 'REPUBLICAN') AS BIGINT) AS rep,
              count(*) FILTER (WHERE party = 'DEMOCRAT') AS nd, count(*) FILTER (WHERE party = 'REPUBLICAN') AS nr,
              max(tv) AS total
       FROM v WHERE year > 2015 AND party IN ('DEMOCRAT', 'REPUBLICAN') AND fips_d IS NOT NULL
       GROUP BY year, state_po, printf('%05d', CAST(floor(fips_d) AS BIGINT))),
m2 AS (SELECT state, county, printf('%02d%03d', statefips, countyfips) AS fips, maskdays, cov FROM mand
       WHERE cov IS NOT NULL)
SELECT pv.year, pv.state_po AS state, pv.fips, m2.county, pv.dem, pv.rep, pv.total,
       CAST(100.0 AS DOUBLE) * (pv.dem - pv.rep) / pv.total AS margin_pct,
       CAST(100.0 AS DOUBLE) * m2.cov AS coverage_pct, m2.maskdays
FROM pv JOIN m2 ON m2.state = pv.state_po AND m2.fips = pv.fips
WHERE pv.nd > 0 AND pv.nr > 0
"""

COUNTY_MARGIN_FIT_SQL = f"""
WITH cm AS ({COUNTY_MARGINS_SQL}),
s AS (SELECT 'all' AS scope, margin_pct, coverage_pct FROM cm
      UNION ALL
      SELECT CAST(year AS VARCHAR) AS scope, margin_pct, coverage_pct FROM cm WHERE year IN (2016, 2020))
SELECT scope, count(*) AS n, regr_slope(coverage_pct, margin_pct) AS slope,
       regr_intercept(coverage_pct, margin_pct) AS intercept
FROM s GROUP BY scope HAVING min(margin_pct) < max(margin_pct)
"""

COUNTY_SCATTER_SQL = f"""
WITH cm AS ({COUNTY_MARGINS_SQL}), fit AS ({COUNTY_MARGIN_FIT_SQL})
SELECT cm.year, cm.state, cm.fips, cm.margin_pct, cm.coverage_pct,
       CASE WHEN cm.margin_pct >= 0 THEN 'dem' ELSE 'rep' END AS side,
       fit.intercept + fit.slope * cm.margin_pct AS fitted
FROM cm LEFT JOIN fit ON fit.scope = CAST(cm.year AS VARCHAR)
"""
