"""Jobs that put tables into the session's catalog: copies in another format, and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import joins, ranking
from basketry.operators.filters import keep_in, parse_ids
from basketry.operators.users import with_totals
from basketry.plans.geography import JOIN_INNER_PAIRS_SQL, JOIN_LEFT_PAIRS_SQL
from basketry.plans.spending import REPORT_EXTREMES_SQL, REPORT_TOTALS_SQL, SPENDER_REPORT_SQL
from basketry.schemas import REPORT_COUNTRIES
from basketry.session import fresh_dir
from basketry.sources.catalog import copy_tables, publish
from basketry.sources.tables import read_table

TABLES = [
    "purchaselog", "purchase_updates", "user_removals", "customerlog", "camp_log", "robots", "cities",
    "continents", "search_pairs", "digit_inputs",
]


def migrate_tables(
    spark: SparkSession, tables_dir: str, source: str = "orc", options: dict[str, str] | None = None, folder: str | None = None
) -> DataFrame:
    """Copy all tables to the catalog in another storage format; rows, NULLs and distinct values per column of the copies.

    The copies lie in ``folder`` (a fresh one under the shared work root by default).
    Running the job again replaces them.
    """
    tables = {name: read_table(spark, tables_dir, name) for name in TABLES}
    return copy_tables(spark, tables, folder or fresh_dir(spark, "tables"), source, options)


def reports(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Every report by name, in full."""
    users, camp, robots, cities, continents = (
        read_table(spark, tables_dir, t) for t in ("purchaselog", "camp_log", "robots", "cities", "continents")
    )
    totals = with_totals(keep_in(users, "country", REPORT_COUNTRIES))
    records = parse_ids(camp).accepted
    pairs = joins.record_pairs(cities, continents, "inner")
    lonely = continents.join(cities.select("country"), "country", "left_anti").select(
        "country", F.lit(None).cast(pairs.schema["city"].dataType).alias("city"), F.struct("country", "continent", "region").alias("continent")
    )
    return {
        "user_totals": totals.distinct(),
        "country_maxima": ranking.max_spend(totals),
        "country_minima": ranking.min_positive_spend(totals),
        "top_spenders": ranking.top_purchasers(totals),
        "bottom_spenders": ranking.bottom_purchasers(totals),
        "camp_records": records,
        "camp_above_100": records.where("cut_off > 100"),
        "camp_maxima": records.groupBy("camp_id").agg(F.max("individual_id").alias("max_individual_id")),
        "city_pairs": pairs,
        "city_left_pairs": joins.record_pairs(cities, continents, "left"),
        "city_right_pairs": pairs.unionByName(lonely),
        "robot_records": robots,
    }


def publish_reports(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish every report as a catalog table of its name, replacing earlier ones, and list their row counts."""
    target = folder or fresh_dir(spark, "reports")
    result = None
    for name, report in reports(spark, tables_dir).items():
        count = publish(report, name, f"{target}/{name}").agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"))
        result = count if result is None else result.unionAll(count)
    return result


_CAMP_RECORDS = "FROM camp_log WHERE regexp_full_match(individual_id, '[0-9]{1,18}')"
PUBLISH_REPORTS_SQL = f"""
SELECT 'user_totals', count(*) FROM ({REPORT_TOTALS_SQL})
UNION ALL SELECT CASE kind WHEN 'max' THEN 'country_maxima' ELSE 'country_minima' END, count(*) FROM ({REPORT_EXTREMES_SQL}) GROUP BY kind
UNION ALL SELECT CASE kind WHEN 'max' THEN 'top_spenders' ELSE 'bottom_spenders' END, count(*) FROM ({SPENDER_REPORT_SQL}) GROUP BY kind
UNION ALL SELECT 'camp_records', count(*) {_CAMP_RECORDS}
UNION ALL SELECT 'camp_above_100', count(*) {_CAMP_RECORDS} AND cut_off > 100
UNION ALL SELECT 'camp_maxima', count(DISTINCT camp_id) {_CAMP_RECORDS}
UNION ALL SELECT 'city_pairs', count(*) FROM ({JOIN_INNER_PAIRS_SQL})
UNION ALL SELECT 'city_left_pairs', count(*) FROM ({JOIN_LEFT_PAIRS_SQL})
UNION ALL SELECT 'city_right_pairs', count(*) FROM cities c RIGHT JOIN continents k ON c.country = k.country
UNION ALL SELECT 'robot_records', count(*) FROM robots
"""

# Jobs of this module that run from a tables folder alone.
JOBS = ["migrate_tables", "publish_reports"]
