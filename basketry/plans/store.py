"""Reads and reports over the user store (``purchaselog``).

Scans, typed binding, narrow scans, filters, lookups against ``customerlog``,
data-quality profiles and item statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.patterns import NAME_FORMAT, PHONE_FORMAT
from basketry.functions.spend import purchase_total
from basketry.operators import aggregates, joins
from basketry.operators.filters import keep_equal, keep_in
from basketry.operators.layout import write_by_two_columns
from basketry.operators.users import distinct_users, user_amounts
from basketry.plans.sampling import load_store, open_store
from basketry.schemas import COUNTRIES, REPORT_COUNTRIES, USER_RECORD
from basketry.session import fresh_dir
from basketry.sources.records import roundtrip
from basketry.sources.tables import bind_record, read_source, read_table, scan_narrow as narrow, table_path

NARROW_RECORD = T.StructType([USER_RECORD["username"], USER_RECORD["purchases"]])


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchaselog")


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the stored user table, in its own column order."""
    return users(spark, tables_dir)


SCAN_TABLE_SQL = "SELECT * FROM purchaselog"


def scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table bound by name to the declared record; fails on missing fields or narrowing."""
    return bind_record(spark.read.parquet(table_path(tables_dir, "purchaselog")), USER_RECORD)


SCAN_TYPED_SQL = "SELECT country, id, username, age, phonenumber, purchases FROM purchaselog"


def scan_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only username and purchases of every stored row (no filter)."""
    return narrow(users(spark, tables_dir), NARROW_RECORD)


SCAN_NARROW_SQL = "SELECT username, purchases FROM purchaselog"


def convert_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table converted to distributed records and back, values and types unchanged."""
    return roundtrip(bind_record(users(spark, tables_dir), USER_RECORD), USER_RECORD)


CONVERT_ROUNDTRIP_SQL = SCAN_TYPED_SQL


def filter_eq_select(spark: SparkSession, tables_dir: str, country: str = "France") -> DataFrame:
    """username and purchases of the distinct stored users of one country (exact text)."""
    chosen = keep_equal(users(spark, tables_dir), "country", country)
    return distinct_users(chosen).select("username", "purchases")


FILTER_EQ_SELECT_SQL = "SELECT username, purchases FROM (SELECT DISTINCT * FROM purchaselog) WHERE country = 'France'"


def filter_in(spark: SparkSession, tables_dir: str, countries: list[str] = REPORT_COUNTRIES) -> DataFrame:
    """Distinct stored users of the listed countries (exact text), all columns."""
    return distinct_users(keep_in(users(spark, tables_dir), "country", countries))


_IN = ", ".join(f"'{c}'" for c in REPORT_COUNTRIES)
FILTER_IN_SQL = f"SELECT DISTINCT * FROM purchaselog WHERE country IN ({_IN})"


def join_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct user with the customerlog segment of the same (country, id); unmatched users drop out."""
    return joins.lookup(users(spark, tables_dir), read_table(spark, tables_dir, "customerlog"), ["segment"])


JOIN_LOOKUP_SQL = """
SELECT u.*, c.segment FROM (SELECT DISTINCT * FROM purchaselog) u
JOIN customerlog c ON u.country = c.country AND u.id = c.id
"""


def lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users without a customerlog row under the same (country, id), with their id's rows elsewhere."""
    return joins.lookup_misses(users(spark, tables_dir), read_table(spark, tables_dir, "customerlog"))


LOOKUP_MISSES_SQL = """
SELECT u.country, u.id, (SELECT count(*) FROM customerlog c WHERE c.id = u.id AND c.country <> u.country)
  AS other_country_rows
FROM (SELECT DISTINCT country, id FROM purchaselog) u
WHERE NOT EXISTS (SELECT 1 FROM customerlog c WHERE c.country = u.country AND c.id = u.id)
"""


def segment_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, buyers and spend of looked-up users per (country, segment)."""
    amounts = user_amounts(users(spark, tables_dir))
    lookup_table = read_table(spark, tables_dir, "customerlog").select("country", "id", "segment")
    matched = amounts.join(lookup_table, ["country", "id"], "inner")
    return matched.groupBy("country", "segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("total_amount") > 0, 1)).alias("buyers"),
        F.sum("total_amount").cast("long").alias("total_spend"),
    )


DISTINCT_USER_TOTALS_SQL = """
SELECT DISTINCT country, id,
       CAST(COALESCE(list_sum(list_transform(purchases, lambda x: COALESCE(x.item_price, 0))), 0) AS BIGINT)
         AS total_amount
FROM purchaselog
"""

SEGMENT_SPEND_SUMMARY_SQL = f"""
SELECT u.country, c.segment, count(*) AS users, count(*) FILTER (WHERE total_amount > 0) AS buyers,
       CAST(sum(total_amount) AS BIGINT) AS total_spend
FROM ({DISTINCT_USER_TOTALS_SQL}) u JOIN customerlog c ON u.country = c.country AND u.id = c.id
GROUP BY u.country, c.segment
"""

def purchase_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: users and counts of NULL fields, empty and NULL lists, items and NULL prices."""
    return aggregates.store_profile(users(spark, tables_dir))


PURCHASE_LOG_PROFILE_SQL = """
SELECT country, count(*) AS users,
       count(*) FILTER (WHERE username IS NULL) AS null_username,
       count(*) FILTER (WHERE age IS NULL) AS null_age,
       count(*) FILTER (WHERE phonenumber IS NULL) AS null_phonenumber,
       count(*) FILTER (WHERE len(purchases) = 0) AS empty_purchases,
       count(*) FILTER (WHERE purchases IS NULL) AS null_purchases,
       CAST(COALESCE(sum(len(purchases)), 0) AS BIGINT) AS items,
       CAST(COALESCE(sum(len(list_filter(purchases, lambda x: x.item_price IS NULL))), 0) AS BIGINT) AS null_prices
FROM (SELECT DISTINCT * FROM purchaselog) GROUP BY country
"""


def item_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item name: items bought, distinct buyers and revenue."""
    return aggregates.item_name_counts(users(spark, tables_dir))


ITEM_NAME_COUNTS_SQL = """
SELECT item.item_name AS item_name, count(*) AS purchases, count(DISTINCT (country, id)) AS buyers,
       CAST(COALESCE(sum(item.item_price), 0) AS BIGINT) AS revenue
FROM (SELECT country, id, unnest(purchases) AS item FROM (SELECT DISTINCT * FROM purchaselog))
GROUP BY item.item_name
"""


def approx_distinct_item_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct item names bought per country (within 5%)."""
    return aggregates.approx_distinct_item_names(users(spark, tables_dir))


def approx_top_item_names(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most bought item names with their purchase counts."""
    return aggregates.top_item_names(users(spark, tables_dir), k)


def user_problems(df: DataFrame) -> Column:
    """Array of the problem names a user row has (empty when none)."""
    name_ok = F.col("username").rlike(NAME_FORMAT)
    phone_ok = F.col("phonenumber").rlike(PHONE_FORMAT)
    age = F.col("age")

    def bad_item(item: Column, pos: Column) -> Column:
        price = item.getField("item_price")
        ok = (
            item.isNotNull()
            & item.getField("item_name").isNotNull()
            & price.between(10, 1999)
            & (item.getField("item_id") == pos + 1)
        )
        return ~F.coalesce(ok, F.lit(False))

    any_bad_item = F.exists(F.transform("purchases", bad_item), lambda b: b)
    checks = [
        ("bad_country", ~F.coalesce(F.col("country").isin(COUNTRIES), F.lit(False))),
        ("bad_username", F.col("username").isNotNull() & ~name_ok),
        ("bad_age", age.isNotNull() & ~age.between(26, 59)),
        ("bad_phone", F.col("phonenumber").isNotNull() & ~phone_ok),
        ("bad_item", F.coalesce(any_bad_item, F.lit(False))),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda p: p.isNotNull())


def validate_user_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (user, problem) for values that break the record's formats and ranges.

    Problems are found row by row in the scan; only flagged rows are
    deduplicated, so clean data never reaches a shuffle.
    """
    df = users(spark, tables_dir)
    return (
        df.select("country", "id", F.explode(user_problems(df)).alias("problem"))
        .distinct()
    )


_COUNTRY_LIST = ", ".join("'" + c.replace("'", "''") + "'" for c in COUNTRIES)
VALIDATE_USER_STORE_SQL = rf"""
SELECT DISTINCT country, id, problem FROM (
  SELECT country, id, 'bad_country' AS problem FROM purchaselog WHERE country NOT IN ({_COUNTRY_LIST})
  UNION ALL
  SELECT country, id, 'bad_username' FROM purchaselog
   WHERE username IS NOT NULL AND NOT regexp_full_match(username, '[A-Z][a-z]{{4,13}}')
  UNION ALL
  SELECT country, id, 'bad_age' FROM purchaselog WHERE age IS NOT NULL AND (age < 26 OR age > 59)
  UNION ALL
  SELECT country, id, 'bad_phone' FROM purchaselog
   WHERE phonenumber IS NOT NULL AND NOT regexp_full_match(phonenumber, '[0-8]{{3}}-[0-8]{{3}}-[0-8]{{4}}')
  UNION ALL
  SELECT country, id, 'bad_item' FROM purchaselog
   WHERE len(list_filter(list_zip(purchases, range(1, len(purchases) + 1)),
                         lambda z: z[1] IS NULL OR z[1].item_name IS NULL OR z[1].item_price IS NULL
                                   OR z[1].item_price < 10 OR z[1].item_price > 1999
                                   OR z[1].item_id IS NULL OR z[1].item_id <> z[2])) > 0)
"""


def purchase_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per purchased item of each distinct user, for tools that cannot read nested lists.

    ``item_pos`` is the 1-based position in the list.  A user with an empty or
    NULL list keeps one row with NULL item fields, so every user appears.
    """
    return aggregates.flatten_purchases(users(spark, tables_dir))


PURCHASE_ITEMS_SQL = """
WITH u AS (SELECT DISTINCT * FROM purchaselog)
SELECT u.country, u.id, CAST(i.pos AS INTEGER) AS item_pos, i.item.item_id AS item_id,
       i.item.item_name AS item_name, i.item.item_price AS item_price
FROM u LEFT JOIN LATERAL (
  SELECT unnest(generate_series(1, len(u.purchases))) AS pos, unnest(u.purchases) AS item) i ON true
"""


def items_bought_together(spark: SparkSession, tables_dir: str, min_percent: float = 1) -> DataFrame:
    """Pairs of items that at least ``min_percent`` percent of buyers buy both of, with confidence and lift."""
    return aggregates.items_bought_together(read_table(spark, tables_dir, "purchaselog"), min_percent)


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT country, id, item.item_name AS name
                FROM (SELECT country, id, unnest(purchases) AS item FROM (SELECT DISTINCT * FROM purchaselog))
                WHERE item.item_name IS NOT NULL),
buyers AS (SELECT count(DISTINCT (country, id)) AS n FROM bought),
sizes AS (SELECT name, count(*) AS n FROM bought GROUP BY name),
pairs AS (SELECT a.name AS a, b.name AS b, count(*) AS n FROM bought a JOIN bought b
            ON a.country = b.country AND a.id = b.id AND a.name <> b.name GROUP BY ALL)
SELECT a, b, p.n, x.n, y.n, p.n / x.n, CAST(p.n AS DOUBLE) * t.n / (CAST(x.n AS DOUBLE) * y.n)
FROM pairs p JOIN sizes x ON x.name = a JOIN sizes y ON y.name = b, buyers t WHERE 100 * p.n >= t.n
"""


def store_by_two_columns(spark: SparkSession, tables_dir: str, files: int | None = None, path: str | None = None) -> DataFrame:
    """The user store in an order in which filters on id and on total spend both read few files; lists the files.

    There is a file for every million users, and 64 at least.
    """
    stored_users = distinct_users(users(spark, tables_dir)).withColumn("total_spend", purchase_total("purchases"))
    files = files or max(64, users(spark, tables_dir).count() // 1_000_000)
    return write_by_two_columns(spark, stored_users, "id", "total_spend", path or fresh_dir(spark, "store-by-two-columns"), files)


def import_user_store(
    spark: SparkSession, fmt: str, name: str, options: dict[str, str] | None = None, store_root: str | None = None
) -> DataFrame:
    """Load the user store from a source in any storage format; exact repeated rows are stored once.

    Loading the same source into the same store again writes an equal version.
    """
    store = open_store(spark, store_root)
    load_store(store, read_source(spark, fmt, name, options), f"import from {fmt}")
    return store.read()

# Jobs of this module that run from a tables folder alone.
JOBS = [
    "store_by_two_columns",
    "items_bought_together",
    "scan_table",
    "scan_typed",
    "scan_narrow",
    "convert_roundtrip",
    "filter_eq_select",
    "filter_in",
    "join_lookup",
    "lookup_misses",
    "segment_spend_summary",
    "purchase_log_profile",
    "item_name_counts",
    "approx_distinct_item_names",
    "approx_top_item_names",
    "validate_user_store",
    "purchase_items",
]
