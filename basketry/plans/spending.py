"""Spender reports over the user store: totals, extremes, top and bottom purchasers.

Every job reads ``purchaselog`` from a folder of tables.  A user's total is the
sum of ``item_price`` over the purchase list (NULL list, empty list and NULL
price add 0).  Each distinct country text is its own country.  Repeated users
count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import aggregates, joins, ranking
from basketry.operators.filters import keep_in
from basketry.operators.users import purchase_costs, user_amounts, with_totals
from basketry.functions.spend import purchase_total
from basketry.schemas import REPORT_COUNTRIES
from basketry.session import fresh_dir, stored, write_reports
from basketry.sources.tables import bind_record, read_table

# DuckDB: one row per distinct user with its purchase total.
USER_TOTALS_SQL = """
SELECT country, id, username, age, phonenumber,
       CAST(COALESCE(list_sum(list_transform(purchases, lambda x: COALESCE(x.item_price, 0))), 0) AS BIGINT)
         AS total_amount
FROM (SELECT DISTINCT * FROM purchaselog)
"""


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchaselog")


def purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored user with the purchase list replaced by its total (64-bit)."""
    return purchase_costs(users(spark, tables_dir))


PURCHASE_TOTALS_SQL = USER_TOTALS_SQL


def agg_max_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest user total per country (zero totals count)."""
    return ranking.max_spend(with_totals(users(spark, tables_dir)))


MAX_SPEND_SQL = f"SELECT country, max(total_amount) AS max_amount FROM ({USER_TOTALS_SQL}) GROUP BY country"


def agg_min_positive_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest user total above zero per country; countries without one are absent."""
    return ranking.min_positive_spend(with_totals(users(spark, tables_dir)))


MIN_POSITIVE_SPEND_SQL = f"""
SELECT country, min(total_amount) AS min_amount FROM ({USER_TOTALS_SQL})
WHERE total_amount > 0 GROUP BY country
"""


def top_purchasers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user tied for the highest total in their country, zeros included."""
    return ranking.top_purchasers(with_totals(users(spark, tables_dir)))


TOP_PURCHASERS_SQL = f"""
WITH t AS ({USER_TOTALS_SQL})
SELECT t.* FROM t JOIN (SELECT country, max(total_amount) m FROM t GROUP BY country) x
  ON t.country = x.country AND t.total_amount = x.m
"""


def bottom_purchasers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user tied for the lowest total above zero in their country."""
    return ranking.bottom_purchasers(with_totals(users(spark, tables_dir)))


BOTTOM_PURCHASERS_SQL = f"""
WITH t AS ({USER_TOTALS_SQL})
SELECT t.* FROM t JOIN (SELECT country, min(total_amount) m FROM t WHERE total_amount > 0 GROUP BY country) x
  ON t.country = x.country AND t.total_amount = x.m
"""


def top_k_spenders(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k highest-spending users per country with their rank; ties at the cut are kept."""
    costs = users(spark, tables_dir).select("country", "id", purchase_total("purchases").alias("total_amount"))
    return ranking.top_k(costs, k).select(
        "country", "id", "total_amount", "rank"
    )


TOP_K_SPENDERS_SQL = f"""
SELECT country, id, total_amount, CAST(rank AS INTEGER) AS rank FROM (
  SELECT country, id, total_amount,
         rank() OVER (PARTITION BY country ORDER BY total_amount DESC) AS rank
  FROM (SELECT DISTINCT country, id, total_amount FROM ({USER_TOTALS_SQL})))
WHERE rank <= 3
"""


def country_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: users, buyers, total spend, max, min positive and mean total."""
    return aggregates.spend_summary(user_amounts(users(spark, tables_dir)), ["country"])


COUNTRY_SPEND_SUMMARY_SQL = f"""
SELECT country, count(*) AS users, count(*) FILTER (WHERE total_amount > 0) AS buyers,
       CAST(sum(total_amount) AS BIGINT) AS total_spend, max(total_amount) AS max_amount,
       min(total_amount) FILTER (WHERE total_amount > 0) AS min_positive_amount,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS mean_amount
FROM ({USER_TOTALS_SQL}) GROUP BY country
"""


def approx_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of user totals per country."""
    return aggregates.approx_spend_quantiles(user_amounts(users(spark, tables_dir)))


def join_back_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users behind each country's max and min positive total, matched on country and amount."""
    costs = with_totals(users(spark, tables_dir))
    return joins.join_back_composite(costs, ranking.country_extremes(costs))


EXTREMES_SQL = f"""
SELECT country, 'max' AS kind, max(total_amount) AS amount FROM ({USER_TOTALS_SQL}) GROUP BY country
UNION ALL
SELECT country, 'min', min(total_amount) FROM ({USER_TOTALS_SQL}) WHERE total_amount > 0 GROUP BY country
"""

JOIN_BACK_COMPOSITE_SQL = f"""
SELECT e.kind, t.country, t.id, t.username, t.age, t.phonenumber, t.total_amount
FROM ({USER_TOTALS_SQL}) t JOIN ({EXTREMES_SQL}) e ON t.country = e.country AND t.total_amount = e.amount
"""


def join_back_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users matched to each country's extreme totals on amount alone, under the aggregate's country."""
    costs = with_totals(users(spark, tables_dir))
    return joins.join_back_amount(costs, ranking.country_extremes(costs))


JOIN_BACK_AMOUNT_SQL = f"""
SELECT e.kind, e.country, t.id, t.username, t.age, t.phonenumber, t.total_amount
FROM ({USER_TOTALS_SQL}) t JOIN ({EXTREMES_SQL}) e ON t.total_amount = e.amount
"""


@dataclass
class SpenderReport:
    """The report and the intermediate tables it is built from."""

    totals: DataFrame
    extremes: DataFrame
    report: DataFrame


def build_spender_report(users_df: DataFrame, countries: list[str] = REPORT_COUNTRIES) -> SpenderReport:
    """Top ('max') and bottom ('min') purchasers of the report countries, all ties."""
    chosen = keep_in(bind_record(users_df), "country", countries)
    totals = with_totals(chosen)
    extremes = ranking.country_extremes(totals)
    report = joins.join_back_composite(totals, extremes)
    return SpenderReport(totals, extremes, report)


def spender_report(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """For France, China, Italy, Thailand and Macao: every user tied for the max and the min positive total.

    The store is read with the declared record schema and filtered on country
    in the scan.  The per-user totals and the per-country maximum and minimum
    amounts are written in full to ``report_dir`` (a fresh folder under the shared
    work root by default).
    """
    out = build_spender_report(users(spark, tables_dir))
    write_reports(spark, {"totals": out.totals.distinct(), "extremes": out.extremes}, report_dir, "spender-reports")
    return out.report


_REPORT_IN = ", ".join(f"'{c}'" for c in REPORT_COUNTRIES)
REPORT_TOTALS_SQL = f"SELECT * FROM ({USER_TOTALS_SQL}) WHERE country IN ({_REPORT_IN})"
REPORT_EXTREMES_SQL = f"""
SELECT country, 'max' AS kind, max(total_amount) AS amount FROM ({REPORT_TOTALS_SQL}) GROUP BY country
UNION ALL
SELECT country, 'min', min(total_amount) FROM ({REPORT_TOTALS_SQL}) WHERE total_amount > 0 GROUP BY country
"""

SPENDER_REPORT_SQL = f"""
SELECT e.kind, t.country, t.id, t.username, t.age, t.phonenumber, t.total_amount
FROM ({REPORT_TOTALS_SQL}) t JOIN ({REPORT_EXTREMES_SQL}) e
  ON t.country = e.country AND t.total_amount = e.amount
"""


def spender_report_by_amount(
    spark: SparkSession,
    tables_dir: str,
    side_output_dir: str | None = None,
    write_listings: bool = True,
) -> DataFrame:
    """The amount-only variant of the spender report, labelled with the aggregate's country.

    The job also writes the listings the report is read with: every stored user
    as a text line, users joined to ``customerlog`` on (country, id), username
    and purchases of Greece's users, and username and purchases of all users
    (into ``side_output_dir``, a fresh folder under the shared work root by default).
    """
    users_df = users(spark, tables_dir)
    if write_listings:
        out_dir = side_output_dir or fresh_dir(spark, "store-listings")
        write_store_listings(spark, tables_dir, users_df, out_dir)
    totals = with_totals(keep_in(users_df, "country", REPORT_COUNTRIES))
    return joins.join_back_amount(totals, ranking.country_extremes(totals))


def write_store_listings(spark: SparkSession, tables_dir: str, users_df: DataFrame, out_dir: str) -> None:
    """Write the store listings: text lines, lookup join, one country's lists, all lists; repeated users once."""
    lookup_table = read_table(spark, tables_dir, "customerlog").withColumn("found", F.lit(True))
    # One pass finds every user's lookup row and drops repeated users; all listings are written from its result.
    users_df = stored(spark, joins.lookup(users_df, lookup_table, ["segment", "found"], keep_all=True), "listed-users")
    purchases_text = F.to_json("purchases")
    line = F.concat_ws(
        " , ",
        *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in ["country", "id", "username", "age", "phonenumber"]],
        F.coalesce(purchases_text, F.lit("null")),
    )
    users_df.select(line.alias("value")).write.text(f"{out_dir}/users_text")
    users_df.where("found").drop("found").write.parquet(f"{out_dir}/users_with_customerlog")
    users_df.where(F.col("country") == "Greece").select("username", "purchases").write.parquet(
        f"{out_dir}/greece_purchases"
    )
    users_df.select("username", "purchases").write.parquet(f"{out_dir}/all_purchases")


SPENDER_REPORT_BY_AMOUNT_SQL = f"""
SELECT e.kind, e.country, t.id, t.username, t.age, t.phonenumber, t.total_amount
FROM ({REPORT_TOTALS_SQL}) t JOIN ({REPORT_EXTREMES_SQL}) e ON t.total_amount = e.amount
"""


def spender_report_discrepancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the amount-only report gives that the country-and-amount report does not."""
    totals = with_totals(keep_in(users(spark, tables_dir), "country", REPORT_COUNTRIES))
    both = joins.join_back_amount(totals, ranking.country_extremes(totals), keep_user_country=True)
    return both.where(F.col("country") != F.col("user_country")).select(
        "kind", "country", "id", "user_country", "total_amount"
    )


SPENDER_REPORT_DISCREPANCY_SQL = f"""
SELECT e.kind, e.country, t.id, t.country AS user_country, t.total_amount
FROM ({REPORT_TOTALS_SQL}) t JOIN ({REPORT_EXTREMES_SQL}) e
  ON t.total_amount = e.amount AND t.country <> e.country
"""

# Jobs of this module that run from a tables folder alone.
JOBS = [
    "purchase_totals",
    "agg_max_spend",
    "agg_min_positive_spend",
    "top_purchasers",
    "bottom_purchasers",
    "top_k_spenders",
    "country_spend_summary",
    "approx_spend_quantiles",
    "join_back_composite",
    "join_back_amount",
    "spender_report",
    "spender_report_by_amount",
    "spender_report_discrepancy",
]
