"""Jobs on users over time: the user feed and removal requests read together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import timeline
from basketry.operators.changes import META, merge_changes, placed_by_key, without_removed
from basketry.plans.sampling import load_store, open_store
from basketry.schemas import USER_KEY, USER_VALUES
from basketry.session import fresh_dir, stored
from basketry.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, tables_dir, name) for name in ("purchaselog", "purchase_updates", "user_removals"))


# What all statements below start from.
_EVENTS = """
base AS (SELECT DISTINCT * FROM purchaselog), ch AS (SELECT DISTINCT * FROM purchase_updates), rm AS (SELECT DISTINCT * FROM user_removals),
ev AS (SELECT country, id, changed_at AS ts, 0 AS removal, change_id AS number, username, age, phonenumber, purchases FROM ch
       UNION ALL SELECT country, id, removed_at, 1, removal_id, NULL, NULL, NULL, NULL FROM rm)"""
_SPEND = "CAST(COALESCE(list_sum(list_transform({}, lambda x: COALESCE(x.item_price, 0))), 0) AS BIGINT)"


def user_at_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each removal request with the user's row as it stood when the removal took effect."""
    return timeline.users_at_removal(*_tables(spark, tables_dir))


USER_AT_REMOVAL_SQL = f"""
WITH {_EVENTS},
seen AS (SELECT *, lag(removal) OVER w AS was, lag({{'ts': ts, 'u': username, 'a': age, 'p': phonenumber, 'l': purchases}}) OVER w AS v
         FROM ev WINDOW w AS (PARTITION BY country, id ORDER BY ts, removal, number))
SELECT s.number, s.ts, s.country, s.id, CASE WHEN was IS NULL THEN b.id IS NOT NULL ELSE was = 0 END,
       CASE WHEN was = 0 THEN v.ts END,
       CASE WHEN was IS NULL THEN b.username WHEN was = 0 THEN v.u END, CASE WHEN was IS NULL THEN b.age WHEN was = 0 THEN v.a END,
       CASE WHEN was IS NULL THEN b.phonenumber WHEN was = 0 THEN v.p END, CASE WHEN was IS NULL THEN b.purchases WHEN was = 0 THEN v.l END
FROM seen s LEFT JOIN base b ON b.country = s.country AND b.id = s.id WHERE s.removal = 1
"""


def valid_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users in the store and their total spend at the end of each day, per country."""
    return timeline.users_per_day(*_tables(spark, tables_dir))


VALID_USERS_PER_DAY_SQL = f"""
WITH {_EVENTS},
days AS (SELECT unnest(range(min(ts)::TIMESTAMP::DATE::TIMESTAMP, max(ts)::TIMESTAMP::DATE::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM ev),
spans AS (
  SELECT country, id, ts::TIMESTAMP::DATE AS begins, removal, {_SPEND.format('purchases')} AS spend,
         lead(ts::TIMESTAMP::DATE) OVER (PARTITION BY country, id ORDER BY ts, removal, number) AS ends FROM ev
  UNION ALL
  SELECT country, id, DATE '1900-01-01', 0, {_SPEND.format('purchases')},
         (SELECT min(ts)::TIMESTAMP::DATE FROM ev e WHERE e.country = b.country AND e.id = b.id) FROM base b)
SELECT day, country, count(*), CAST(sum(spend) AS BIGINT)
FROM days JOIN spans ON begins <= day AND (ends IS NULL OR ends > day) WHERE removal = 0 GROUP BY ALL
"""


def update_sessions(spark: SparkSession, tables_dir: str, gap_hours: int = 24) -> DataFrame:
    """Sessions of each user's changes, split where more than ``gap_hours`` hours pass."""
    return timeline.change_sessions(read_table(spark, tables_dir, "purchase_updates"), gap_hours)


UPDATE_SESSIONS_SQL = """
WITH ch AS (SELECT DISTINCT country, id, change_id, changed_at FROM purchase_updates),
cut AS (SELECT *, coalesce(changed_at - lag(changed_at) OVER w > INTERVAL 24 HOUR, true)::INT AS fresh
        FROM ch WINDOW w AS (PARTITION BY country, id ORDER BY changed_at, change_id)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY country, id ORDER BY changed_at, change_id) AS session FROM cut)
SELECT country, id, min(changed_at), max(changed_at), count(*) FROM numbered GROUP BY country, id, session
"""


def store_differences(spark: SparkSession, tables_dir: str, old: DataFrame | None = None, new: DataFrame | None = None) -> DataFrame:
    """Every user and field that differs between two versions of the user store.

    By default the stored users are compared with the same store after all changes and removals.
    """
    users, changes, removals = _tables(spark, tables_dir)
    if new is None:
        new = without_removed(merge_changes(users, changes).table, removals)
    return timeline.store_differences(users if old is None else old, new)


_CURRENT = """
latest AS (SELECT country, id, arg_max({'r': removal, 'u': username, 'a': age, 'p': phonenumber, 'l': purchases}, (ts, removal, number)) AS v FROM ev GROUP BY ALL),
now AS (SELECT country, id, v.u AS username, v.a AS age, v.p AS phonenumber, v.l AS purchases FROM latest WHERE v.r = 0
        UNION ALL SELECT * FROM base WHERE (country, id) NOT IN (SELECT (country, id) FROM latest))"""
STORE_DIFFERENCES_SQL = f"""
WITH {_EVENTS}, {_CURRENT},
both_ AS (SELECT coalesce(b.country, n.country) AS c, coalesce(b.id, n.id) AS i, b, n FROM base b FULL JOIN now n ON b.country = n.country AND b.id = n.id)
SELECT c, i, 'added', NULL, NULL FROM both_ WHERE b.id IS NULL
UNION ALL SELECT c, i, 'removed', NULL, NULL FROM both_ WHERE n.id IS NULL
UNION ALL SELECT c, i, 'username', b.username, n.username FROM both_ WHERE b.id = n.id AND b.username IS DISTINCT FROM n.username
UNION ALL SELECT c, i, 'age', b.age::VARCHAR, n.age::VARCHAR FROM both_ WHERE b.id = n.id AND b.age IS DISTINCT FROM n.age
UNION ALL SELECT c, i, 'phonenumber', b.phonenumber, n.phonenumber FROM both_ WHERE b.id = n.id AND b.phonenumber IS DISTINCT FROM n.phonenumber
UNION ALL SELECT c, i, 'purchases', NULL, NULL FROM both_ WHERE b.id = n.id AND b.purchases IS DISTINCT FROM n.purchases
"""


def restore_missing_values(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Current users with blanked fields refilled from their own history, written as a new store version."""
    users, changes, removals = _tables(spark, tables_dir)
    store = open_store(spark, store_root)
    if store.current_version() is None:
        load_store(store, users)
    restored = stored(spark, timeline.restored_users(users, changes, removals), "restored-users")
    # Each user keeps the order fields of the last row, which are found without its values.
    changed = changes.select(*USER_KEY, F.col("changed_at").alias("_changed_at"), F.col("change_id").alias("_change_id"), F.lit(None).cast("int").alias("_edit"))
    order = store.read(with_meta=True).select(*USER_KEY, *META).unionByName(changed).select(*USER_KEY, F.struct(*META).alias("order"))
    rows = restored.select(*USER_KEY, F.struct(*USER_VALUES).alias("row")).unionByName(order, allowMissingColumns=True)
    placed = placed_by_key(rows, F.max("row").alias("row"), F.max("order").alias("order")).where("row is not null")
    store.commit(placed.select(*USER_KEY, "row.*", "order.*"), "missing values restored", placed=True)
    store.record_removals(removals)
    return restored


RESTORE_MISSING_VALUES_SQL = f"""
WITH {_EVENTS},
gone AS (SELECT country, id, max(removed_at) AS gone_at FROM rm GROUP BY ALL),
rows_ AS (
  SELECT v.* FROM (SELECT country, id, ts, number, username, age, phonenumber, purchases FROM ev WHERE removal = 0
                   UNION ALL SELECT country, id, TIMESTAMPTZ '1900-01-01 00:00:00+00', 0, username, age, phonenumber, purchases FROM base) v
  LEFT JOIN gone g ON g.country = v.country AND g.id = v.id WHERE g.gone_at IS NULL OR v.ts > g.gone_at),
kept AS (
  SELECT country, id, arg_max(username, (ts, number)) AS u, arg_max(age, (ts, number)) AS a, arg_max(phonenumber, (ts, number)) AS p,
         coalesce(arg_max(purchases, (ts, number)) FILTER (len(purchases) > 0), arg_max({{'l': purchases}}, (ts, number)).l) AS l,
         arg_max({{'u': username, 'a': age, 'p': phonenumber, 'l': purchases}}, (ts, number)) AS last
  FROM rows_ GROUP BY ALL)
SELECT country, id, u, a, p, l, (u IS DISTINCT FROM last.u)::INT + (a IS DISTINCT FROM last.a)::INT
       + (p IS DISTINCT FROM last.p)::INT + (l IS DISTINCT FROM last.l)::INT FROM kept
"""


def erase_removed_users(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write each table with user data without the removed users' rows, and list per user what was erased.

    The tables go to ``target``, by default a fresh folder; the given ones stay as they are.
    """
    target = target or fresh_dir(spark, "without-removed-users")
    tables = {name: read_table(spark, tables_dir, name) for name in ("purchaselog", "purchase_updates", "customerlog")}
    listed = None
    for name, (kept, erased) in timeline.erased_rows(tables, read_table(spark, tables_dir, "user_removals")).items():
        kept.write.parquet(f"{target}/{name}.parquet")
        counted = erased.groupBy(*USER_KEY).agg(F.count(F.lit(1)).alias("rows_erased")).select(F.lit(name).alias("table_name"), *USER_KEY, "rows_erased")
        listed = counted if listed is None else listed.unionByName(counted)
    return listed


ERASE_REMOVED_USERS_SQL = """
WITH gone AS (SELECT country, id, max(removed_at) AS gone_at FROM user_removals GROUP BY ALL)
SELECT 'purchaselog', country, id, count(*) FROM purchaselog JOIN gone USING (country, id) GROUP BY ALL
UNION ALL SELECT 'purchase_updates', country, id, count(*) FROM purchase_updates JOIN gone USING (country, id) WHERE changed_at <= gone_at GROUP BY ALL
UNION ALL SELECT 'customerlog', country, id, count(*) FROM customerlog c JOIN gone USING (country, id)
WHERE NOT EXISTS (SELECT 1 FROM purchase_updates u WHERE u.country = c.country AND u.id = c.id AND u.changed_at > gone_at) GROUP BY ALL
"""

# Jobs of this module that run from a tables folder alone.
JOBS = [
    "user_at_removal",
    "valid_users_per_day",
    "update_sessions",
    "store_differences",
    "restore_missing_values",
    "erase_removed_users",
]
