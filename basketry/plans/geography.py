"""Cities and continents: record-pair joins, flat joins, placeholders and counts.

``continents`` is a small dimension (one row per country), so the joins
broadcast it after checking its size and stream ``cities`` without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import joins
from basketry.operators.users import user_amounts
from basketry.plans.store import DISTINCT_USER_TOTALS_SQL
from basketry.schemas import UNKNOWN_CONTINENT
from basketry.session import write_reports
from basketry.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "cities"), read_table(spark, tables_dir, "continents")


def join_inner_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join: the key and both whole records."""
    return joins.record_pairs(*_tables(spark, tables_dir), how="inner")


JOIN_INNER_PAIRS_SQL = """
SELECT c.country, {'city': c.city, 'country': c.country} AS city,
       {'country': k.country, 'continent': k.continent, 'region': k.region} AS continent
FROM cities c JOIN continents k ON c.country = k.country
"""


def join_left_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left outer join: the continent record is NULL for unmatched cities."""
    return joins.record_pairs(*_tables(spark, tables_dir), how="left")


JOIN_LEFT_PAIRS_SQL = """
SELECT c.country, {'city': c.city, 'country': c.country} AS city,
       CASE WHEN k.country IS NULL THEN NULL
            ELSE {'country': k.country, 'continent': k.continent, 'region': k.region} END AS continent
FROM cities c LEFT JOIN continents k ON c.country = k.country
"""


def join_inner_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, Country, Continent, Region; the cities side's country is dropped."""
    return joins.flat_inner_join(*_tables(spark, tables_dir))


JOIN_INNER_FLAT_SQL = """
SELECT c.city AS "City", k.country AS "Country", k.continent AS "Continent", k.region AS "Region"
FROM cities c JOIN continents k ON c.country = k.country
"""


def join_right_defaults(spark: SparkSession, tables_dir: str, join_type: str = "right") -> DataFrame:
    """City, Continent, Region with placeholders for a missing side only."""
    return joins.city_continent(*_tables(spark, tables_dir), how=join_type)


def _defaults_sql(how: str) -> str:
    return f"""
SELECT CASE WHEN c.country IS NULL THEN 'Unknown City' ELSE c.city END AS "City",
       CASE WHEN k.country IS NULL THEN 'Unknown Continent' ELSE k.continent END AS "Continent",
       CASE WHEN k.country IS NULL THEN 'Unknown Region' ELSE k.region END AS "Region"
FROM cities c {how} JOIN continents k ON c.country = k.country
"""


JOIN_RIGHT_DEFAULTS_SQL = _defaults_sql("RIGHT")


def join_inner_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join mapped to City, Continent, Region (no placeholder can appear)."""
    return joins.city_continent(*_tables(spark, tables_dir), how="inner")


JOIN_INNER_PROJECT_SQL = """
SELECT c.city AS "City", k.continent AS "Continent", k.region AS "Region"
FROM cities c JOIN continents k ON c.country = k.country
"""


@dataclass
class CityContinentReport:
    """The report and the joins it is shown with."""

    inner_pairs: DataFrame
    left_pairs: DataFrame
    flat: DataFrame
    projected: DataFrame
    report: DataFrame


def build_city_continent_report(cities: DataFrame, continents: DataFrame) -> CityContinentReport:
    return CityContinentReport(
        inner_pairs=joins.record_pairs(cities, continents, "inner"),
        left_pairs=joins.record_pairs(cities, continents, "left"),
        flat=joins.flat_inner_join(cities, continents),
        projected=joins.city_continent(cities, continents, "inner"),
        report=joins.city_continent(cities, continents, "right"),
    )


def city_continent_report(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Every city with its continent and region (right outer join, 'Unknown City' for continents without cities).

    The inner record pairs, the left join with missing right records, the flat join
    and the projected join are written in full to ``report_dir`` (a fresh folder
    under the shared work root by default).
    """
    out = build_city_continent_report(*_tables(spark, tables_dir))
    reports = {"inner_pairs": out.inner_pairs, "left_pairs": out.left_pairs, "flat": out.flat, "projected": out.projected}
    write_reports(spark, reports, report_dir, "city-reports")
    return out.report


CITY_CONTINENT_REPORT_SQL = JOIN_RIGHT_DEFAULTS_SQL


def continent_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City rows and distinct city names per (continent, region), full outer with placeholders."""
    return joins.city_counts_by_continent(*_tables(spark, tables_dir))


CONTINENT_CITY_COUNTS_SQL = """
SELECT CASE WHEN k.country IS NULL THEN 'Unknown Continent' ELSE k.continent END AS continent,
       CASE WHEN k.country IS NULL THEN 'Unknown Region' ELSE k.region END AS region,
       count(c.country) AS cities, count(DISTINCT c.city) AS distinct_cities
FROM cities c FULL JOIN continents k ON c.country = k.country
GROUP BY 1, 2
"""


def continent_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and total spend per (continent, region); countries without a continent get placeholders."""
    amounts = user_amounts(read_table(spark, tables_dir, "purchaselog"))
    return joins.spend_by_continent(amounts, read_table(spark, tables_dir, "continents"))


CONTINENT_SPEND_SQL = f"""
SELECT CASE WHEN k.country IS NULL THEN 'Unknown Continent' ELSE k.continent END AS continent,
       CASE WHEN k.country IS NULL THEN 'Unknown Region' ELSE k.region END AS region,
       count(*) AS users, CAST(sum(total_amount) AS BIGINT) AS total_spend
FROM ({DISTINCT_USER_TOTALS_SQL}) u LEFT JOIN continents k ON u.country = k.country
GROUP BY 1, 2
"""


def segment_continent_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, buyers and spend per (continent, customer segment) of looked-up users.

    Users match ``customerlog`` on exact (country, id); their country is then
    looked up in ``continents`` ('Unknown Continent' when absent).  Totals are
    pre-aggregated per (country, segment) before the continent join, so the
    join sees one row per pair instead of one per user.
    """
    amounts = user_amounts(read_table(spark, tables_dir, "purchaselog"))
    lookup_table = read_table(spark, tables_dir, "customerlog").select("country", "id", "segment")
    per_pair = (
        amounts.join(lookup_table, ["country", "id"], "inner")
        .groupBy("country", "segment")
        .agg(
            F.count(F.lit(1)).alias("_users"),
            F.count(F.when(F.col("total_amount") > 0, 1)).alias("_buyers"),
            F.sum("total_amount").alias("_spend"),
        )
    )
    right = read_table(spark, tables_dir, "continents").select(F.col("country").alias("_cont_key"), "continent")
    joined = joins.outer_join_dimension(per_pair, right, "country", "_cont_key", "left")
    continent = F.when(F.col("_has_dim").isNull(), F.lit(UNKNOWN_CONTINENT)).otherwise(F.col("continent"))
    return (
        joined.select(continent.alias("continent"), "segment", "_users", "_buyers", "_spend")
        .groupBy("continent", "segment")
        .agg(
            F.sum("_users").cast("long").alias("users"),
            F.sum("_buyers").cast("long").alias("buyers"),
            F.sum("_spend").cast("long").alias("total_spend"),
        )
    )


SEGMENT_CONTINENT_SPEND_SQL = f"""
SELECT CASE WHEN k.country IS NULL THEN 'Unknown Continent' ELSE k.continent END AS continent, c.segment,
       count(*) AS users, count(*) FILTER (WHERE u.total_amount > 0) AS buyers,
       CAST(sum(u.total_amount) AS BIGINT) AS total_spend
FROM ({DISTINCT_USER_TOTALS_SQL}) u
JOIN customerlog c ON u.country = c.country AND u.id = c.id
LEFT JOIN continents k ON u.country = k.country
GROUP BY 1, 2
"""


def spend_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend by continent, country and customer segment with a subtotal at every level.

    ``level`` names what a row totals: ``segment`` (one segment of a country), ``country``, ``continent`` or
    ``all``; columns below that level are NULL.  Users without a customer row have segment ``none``, those
    without a known segment ``unknown``.  Users are summed per country and segment first, so the subtotals
    are made from a small table.
    """
    amounts = user_amounts(read_table(spark, tables_dir, "purchaselog"))
    segment = F.coalesce("segment", F.lit("unknown")).alias("segment")
    customers = read_table(spark, tables_dir, "customerlog").select("country", "id", segment)
    pairs = amounts.join(customers, ["country", "id"], "left").groupBy("country", F.coalesce("segment", F.lit("none")).alias("segment")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("total_amount").alias("total_spend")
    )
    places = read_table(spark, tables_dir, "continents").select(F.col("country").alias("_cont_key"), "continent")
    joined = joins.outer_join_dimension(pairs, places, "country", "_cont_key", "left")
    continent = F.when(F.col("_has_dim").isNull(), F.lit(UNKNOWN_CONTINENT)).otherwise(F.col("continent"))
    rolled = joined.select(continent.alias("continent"), "country", "segment", "users", "total_spend").rollup("continent", "country", "segment").agg(
        F.grouping_id().alias("folded"), F.sum("users").alias("users"), F.sum("total_spend").alias("total_spend")
    )
    level = F.when(F.col("folded") == 0, "segment").when(F.col("folded") == 1, "country").when(F.col("folded") == 3, "continent").otherwise("all")
    return rolled.select(level.alias("level"), "continent", "country", "segment", "users", "total_spend")


SPEND_SUBTOTALS_SQL = f"""
WITH s AS (
  SELECT CASE WHEN k.country IS NULL THEN 'Unknown Continent' ELSE k.continent END AS continent, u.country,
         CASE WHEN c.id IS NULL THEN 'none' ELSE coalesce(c.segment, 'unknown') END AS segment, u.total_amount AS t
  FROM ({DISTINCT_USER_TOTALS_SQL}) u LEFT JOIN customerlog c ON u.country = c.country AND u.id = c.id
  LEFT JOIN continents k ON u.country = k.country)
SELECT 'segment', continent, country, segment, count(*), CAST(sum(t) AS BIGINT) FROM s GROUP BY ALL
UNION ALL SELECT 'country', continent, country, NULL, count(*), CAST(sum(t) AS BIGINT) FROM s GROUP BY ALL
UNION ALL SELECT 'continent', continent, NULL, NULL, count(*), CAST(sum(t) AS BIGINT) FROM s GROUP BY ALL
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*), CAST(sum(t) AS BIGINT) FROM s HAVING count(*) > 0
"""

# Jobs of this module that run from a tables folder alone.
JOBS = [
    "spend_subtotals",
    "join_inner_pairs",
    "join_left_pairs",
    "join_inner_flat",
    "join_right_defaults",
    "join_inner_project",
    "city_continent_report",
    "continent_city_counts",
    "continent_spend",
    "segment_continent_spend",
]
