"""Reproducible samples of the user store and blanking of fields on samples.

Samples are picked by the seeded hash h(seed:tag:id) (see
``operators.sampling``), so they are exact in size and identical at any
partitioning or cluster size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import sampling
from basketry.operators.changes import check_bulk_keys, rows_not_stored
from basketry.schemas import USER_COLUMNS
from basketry.session import fresh_dir
from basketry.sources.store import UserStore
from basketry.sources.tables import read_table

SEED = sampling.DEFAULT_SEED


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchaselog")


def sample_exact(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = SEED) -> DataFrame:
    """Exactly min(n, users) distinct users with the smallest h(seed:sample:id)."""
    return sampling.sample_exact(users(spark, tables_dir), n, seed)


def _h(text_sql: str) -> str:
    return f"CAST(('0x' || substr(md5({text_sql}), 1, 15)) AS BIGINT)"


SAMPLE_EXACT_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM purchaselog)
QUALIFY dense_rank() OVER (ORDER BY {_h("'42:sample:' || id")}, id) <= 100
"""


def nullify_phone(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = SEED) -> DataFrame:
    """Every distinct user; phonenumber is NULL on the n users picked by h(seed:phonenumber:id)."""
    return sampling.blank_on_sample(users(spark, tables_dir), "phonenumber", n, seed)


def nullify_age(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = SEED) -> DataFrame:
    """Every distinct user; age is NULL on the n users picked by h(seed:age:id)."""
    return sampling.blank_on_sample(users(spark, tables_dir), "age", n, seed)


def nullify_username(spark: SparkSession, tables_dir: str, n: int = 500, seed: int = SEED) -> DataFrame:
    """Every distinct user; username is NULL on the n users picked by h(seed:username:id)."""
    return sampling.blank_on_sample(users(spark, tables_dir), "username", n, seed)


def empty_purchases(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = SEED) -> DataFrame:
    """Every distinct user; purchases is an empty list on the n users picked by h(seed:purchases:id)."""
    return sampling.blank_on_sample(users(spark, tables_dir), "purchases", n, seed)


def _picked_sql(tag: str, n: int) -> str:
    return (
        f"(SELECT id FROM (SELECT DISTINCT id FROM purchaselog) "
        f"ORDER BY {_h(f"'42:{tag}:' || id")}, id LIMIT {n})"
    )


def _blank_sql(field: str, n: int) -> str:
    blank = "[]" if field == "purchases" else "NULL"
    cols = []
    for c in ["country", "id", "username", "age", "phonenumber", "purchases"]:
        cols.append(f"CASE WHEN id IN {_picked_sql(field, n)} THEN {blank} ELSE {c} END AS {c}" if c == field else c)
    return f"SELECT {', '.join(cols)} FROM (SELECT DISTINCT * FROM purchaselog)"


NULLIFY_PHONE_SQL = _blank_sql("phonenumber", 100)
NULLIFY_AGE_SQL = _blank_sql("age", 100)
NULLIFY_USERNAME_SQL = _blank_sql("username", 500)
EMPTY_PURCHASES_SQL = _blank_sql("purchases", 100)


def sample_per_country(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = SEED) -> DataFrame:
    """Per country, the n distinct users with the smallest h(seed:country:id), with their rank."""
    return sampling.sample_per_group(users(spark, tables_dir), "country", n, seed)


SAMPLE_PER_COUNTRY_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY {_h("'42:' || country || ':' || id")}, id)
              AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM purchaselog)
QUALIFY rank <= 100
"""


def load_store(store: UserStore, users_df: DataFrame, note: str = "bulk load") -> DataFrame:
    """First load of a store: one row per key.

    Rows whose key is NULL or appears with differing rows are not stored; they
    are written to the store's quarantine folder and returned.
    """
    store.commit(
        check_bulk_keys(users_df).table, note,
        set_aside=lambda stored: store.quarantine(rows_not_stored(users_df, stored), "bulk-load"), placed=True,
    )
    return store.spark.read.schema(users_df.select(*USER_COLUMNS).schema).parquet(f"{store.root}/_quarantine/bulk-load")


def open_store(spark: SparkSession, store_root: str | None, label: str = "user-store") -> UserStore:
    """The store at ``store_root``, or a new one in a fresh folder under the shared work root."""
    if store_root:
        return UserStore(spark, store_root)
    return UserStore(spark, fresh_dir(spark, label), fresh=True)


def inject_missing_values(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, seed: int = SEED
) -> DataFrame:
    """Blank phone, age, username and purchases on four hash samples of a stored snapshot.

    The user table is loaded into a store and read once as the snapshot; the
    four passes pick their users on it (a row picked by several passes keeps
    only the last pass's edit), and only the edited whole rows are written back
    as an upsert into the store's change log, NULLs overwriting stored values.
    """
    store = open_store(spark, store_root)
    if store.current_version() is None:
        load_store(store, users(spark, tables_dir))
    snapshot = store.read()
    edits = sampling.last_pass_edits(snapshot, seed=seed)
    rejected = store.upsert_rows(edits, "missing values")
    store.quarantine(rejected, "missing-values")
    return store.read()


def _inject_sql() -> str:
    passes = sampling.MISSING_VALUE_PASSES
    last = "CASE " + " ".join(
        f"WHEN id IN {_picked_sql(field, n)} THEN {i}" for i, (field, n) in reversed(list(enumerate(passes)))
    ) + " END"
    cols = ["country", "id"]
    for c in ["username", "age", "phonenumber", "purchases"]:
        i = [f for f, _ in passes].index(c)
        blank = "[]" if c == "purchases" else "NULL"
        cols.append(f"CASE WHEN p = {i} THEN {blank} ELSE {c} END AS {c}")
    return f"SELECT {', '.join(cols)} FROM (SELECT *, {last} AS p FROM (SELECT DISTINCT * FROM purchaselog))"


INJECT_MISSING_VALUES_SQL = _inject_sql()

# Jobs of this module that run from a tables folder alone.
JOBS = [
    "sample_exact",
    "nullify_phone",
    "nullify_age",
    "nullify_username",
    "empty_purchases",
    "sample_per_country",
    "inject_missing_values",
]
