"""County mask-mandate coverage against presidential vote margins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.sources.landed import csv_data_lines

VOTES_DDL = ("year string, state string, state_po string, county_name string, county_fips string, "
             "office string, candidate string, party string, candidatevotes string, totalvotes string")
MANDATES_DDL = ("state string, county string, statefips string, countyfips string, maskdays string, "
                "days string, maskcoverage string")
PLACES_DDL = "state string, county string, rank string, lat string, lon string"


def county_mandates(landed: DataFrame, name: str = "county_mandates.csv") -> DataFrame:
    m = csv_data_lines(landed, name, MANDATES_DDL)
    return m.select("state", "county",
                    F.col("statefips").try_cast("int").alias("statefips"),
                    F.col("countyfips").try_cast("int").alias("countyfips"),
                    F.col("maskdays").try_cast("int").alias("maskdays"),
                    F.col("days").try_cast("int").alias("days"),
                    F.col("maskcoverage").try_cast("double").alias("maskcoverage"))


def county_votes(landed: DataFrame, name: str = "county_votes.csv") -> DataFrame:
    v = csv_data_lines(landed, name, VOTES_DDL)
    return v.select(F.col("year").try_cast("int").alias("year"), "state_po", "county_name",
                    F.col("county_fips").try_cast("double").alias("county_fips"), "party",
                    F.col("candidatevotes").try_cast("bigint").alias("candidatevotes"),
                    F.col("totalvotes").try_cast("bigint").alias("totalvotes"))


def gazetteer(landed: DataFrame, name: str = "places.csv") -> DataFrame:
    p = csv_data_lines(landed, name, PLACES_DDL)
    return p.select("state", "county", F.col("rank").try_cast("int").alias("rank"),
                    F.col("lat").try_cast("double").alias("lat"),
                    F.col("lon").try_cast("double").alias("lon"))


def mandate_fips(statefips, countyfips):
    return F.format_string("%02d%03d", statefips, countyfips)


def geocode_counties(mandates: DataFrame, places: DataFrame) -> DataFrame:
    """Coordinates of the best-ranked gazetteer hit for each mandate county."""
    best = (places.select(F.col("state").alias("g_state"),
                          F.upper(F.trim("county")).alias("g_county"), "rank", "lat", "lon")
            .groupBy("g_state", "g_county")
            .agg(F.min_by(F.struct("lat", "lon"), "rank").alias("hit")))
    m = mandates.select("state", "county", "statefips", "countyfips",
                        F.upper(F.trim("county")).alias("k_county"))
    j = m.join(best, (m["state"] == best["g_state"]) & (m["k_county"] == best["g_county"]), "left")
    return j.select("state", "county", "statefips", "countyfips",
                    F.col("hit.lat").alias("lat"), F.col("hit.lon").alias("lon"))


def county_margins(votes: DataFrame, mandates: DataFrame, after_year: int = 2015) -> DataFrame:
    """Two-party margins per county and election joined to mask coverage."""
    v = votes.where((F.col("year") > after_year) & F.col("party").isin("DEMOCRAT", "REPUBLICAN")
                    & F.col("county_fips").isNotNull())
    v = v.select("year", "state_po", F.format_string("%05d", F.floor("county_fips").cast("bigint")).alias("fips"),
                 "party", "candidatevotes", "totalvotes")
    pairs = v.groupBy("year", "state_po", "fips").agg(
        F.sum(F.when(F.col("party") == "DEMOCRAT", F.col("candidatevotes"))).alias("dem"),
        F.sum(F.when(F.col("party") == "REPUBLICAN", F.col("candidatevotes"))).alias("rep"),
        F.count_if(F.col("party") == "DEMOCRAT").alias("n_dem"),
        F.count_if(F.col("party") == "REPUBLICAN").alias("n_rep"),
        F.max("totalvotes").alias("total"))
    pairs = pairs.where((F.col("n_dem") > 0) & (F.col("n_rep") > 0))
    m = mandates.where(F.col("maskcoverage").isNotNull()).select(
        F.col("state").alias("m_state"), mandate_fips(F.col("statefips"), F.col("countyfips")).alias("m_fips"),
        "county", "maskcoverage", "maskdays")
    j = pairs.join(m, (pairs["state_po"] == m["m_state"]) & (pairs["fips"] == m["m_fips"]), "inner")
    return j.select(
        "year", F.col("state_po").alias("state"), "fips", "county",
        F.col("dem").cast("bigint").alias("dem"), F.col("rep").cast("bigint").alias("rep"),
        F.col("total").cast("bigint").alias("total"),
        F.try_divide(F.lit(100.0) * (F.col("dem") - F.col("rep")), F.col("total")).alias("margin_pct"),
        (F.lit(100.0) * F.col("maskcoverage")).alias("coverage_pct"),
        "maskdays")


def county_margin_fit(margins: DataFrame, years: Sequence[int] = (2016, 2020)) -> DataFrame:
    """Least-squares fit of coverage on margin: pooled and per listed year.

    Each row is tagged with its scopes (``all`` and, for a listed year, that
    year) and one aggregation computes every fit, so the margins are read
    once and the regression sums are combined across tasks.
    """
    year_scope = F.when(F.col("year").isin(list(years)), F.col("year").cast("string"))
    scoped = margins.select(F.explode(F.array(F.lit("all"), year_scope)).alias("scope"),
                            "margin_pct", "coverage_pct").where(F.col("scope").isNotNull())
    fits = scoped.groupBy("scope").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("coverage_pct", "margin_pct").alias("slope"),
        F.regr_intercept("coverage_pct", "margin_pct").alias("intercept"),
        F.min("margin_pct").alias("lo"), F.max("margin_pct").alias("hi"))
    return fits.where(F.col("lo") < F.col("hi")).select("scope", "n", "slope", "intercept")


def county_scatter(margins: DataFrame, fits: DataFrame) -> DataFrame:
    """Every margin point with its side and the fitted coverage for its year."""
    f = fits.select(F.col("scope"), "slope", "intercept")
    j = margins.join(f, margins["year"].cast("string") == f["scope"], "left")
    return j.select("year", "state", "fips", "margin_pct", "coverage_pct",
                    F.when(F.col("margin_pct") >= 0, "dem").otherwise("rep").alias("side"),
                    (F.col("intercept") + F.col("slope") * F.col("margin_pct")).alias("fitted"))


def county_heat_grid(margins: DataFrame, geocoded: DataFrame, year: int = 2020,
                     cell: float = 1.0) -> DataFrame:
    """Weighted points per grid cell for the mask-days and party-margin layers."""
    g = geocoded.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("state").alias("g_state"), mandate_fips(F.col("statefips"), F.col("countyfips")).alias("g_fips"),
        "lat", "lon")
    pts = margins.where(F.col("year") == year).join(
        g, (margins["state"] == g["g_state"]) & (margins["fips"] == g["g_fips"]), "inner")
    layers = pts.select("lat", "lon", F.explode(F.array(
        F.struct(F.lit("mask_days").alias("layer"), F.col("maskdays").cast("double").alias("w")),
        F.struct(F.lit("dem").alias("layer"), F.when(F.col("margin_pct") > 0, F.col("margin_pct")).alias("w")),
        F.struct(F.lit("rep").alias("layer"), F.when(F.col("margin_pct") < 0, -F.col("margin_pct")).alias("w")),
    )).alias("p")).select("lat", "lon", "p.layer", "p.w").where(F.col("w").isNotNull())
    cells = layers.groupBy("layer", F.floor(F.col("lat") / cell).cast("int").alias("cell_lat"),
                           F.floor(F.col("lon") / cell).cast("int").alias("cell_lon")).agg(
        F.sum("w").alias("weight"), F.count(F.lit(1)).alias("points"), F.max("w").alias("cell_max"))
    caps = cells.groupBy(F.col("layer").alias("c_layer")).agg(F.max("cell_max").alias("layer_max"))
    j = cells.join(caps, cells["layer"] == caps["c_layer"], "inner")
    cap = F.when(F.col("layer") == "rep", F.col("layer_max") * 4).otherwise(F.col("layer_max"))
    return j.select("layer", "cell_lat", "cell_lon", "weight", "points", cap.alias("cap"))
