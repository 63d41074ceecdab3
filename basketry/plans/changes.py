"""Change-feed jobs: bulk loads, upserts, last-writer-wins merges and version history.

``purchase_updates`` holds whole-row replacements of users in delivery batches.
Copies of a change share its ``change_id``.  Writes go to a :class:`UserStore`
under the session's shared checkpoint folder: each job writes a new version
and commits it only after the data is safely written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import repairs
from basketry.functions.spend import purchase_total
from basketry.operators.changes import batch_rows, change_history, change_rows, latest_changes, merge_changes, split_null_keys
from basketry.operators.joins import small_side
from basketry.operators.users import user_amounts
from basketry.plans.sampling import load_store, open_store
from basketry.schemas import COUNTRIES, USER_COLUMNS, USER_KEY, USER_RECORD
from basketry.session import stored
from basketry.sources.store import UserStore
from basketry.sources.tables import bind_record, read_table


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchaselog")


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchase_updates")


def latest_user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: the winning change, how many distinct changes it had, and whether the winner came late."""
    return latest_changes(_updates(spark, tables_dir))


LATEST_USER_CHANGES_SQL = """
SELECT country, id, arg_max(change_id, (changed_at, change_id)) AS change_id,
       arg_max(batch_id, (changed_at, change_id)) AS batch_id, max(changed_at) AS changed_at,
       count(*) AS changes, arg_max(batch_id, (changed_at, change_id)) < max(batch_id) AS late
FROM (SELECT DISTINCT * FROM purchase_updates) GROUP BY country, id
"""


def sink_bulk_write(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the user table into a country-partitioned store keyed by (country, id) and read it back.

    The input is validated against the declared record; keys that are NULL or
    appear with differing rows are set aside (their rows are not stored).
    """
    store = open_store(spark, store_root)
    load_store(store, bind_record(_users(spark, tables_dir), USER_RECORD))
    return store.read()


SINK_BULK_WRITE_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM purchaselog)
WHERE (country, id) IN (SELECT (country, id) FROM (SELECT DISTINCT * FROM purchaselog)
                        GROUP BY country, id HAVING count(*) = 1)
"""


def sink_upsert(
    spark: SparkSession, tables_dir: str, batch: int = 1, store_root: str | None = None
) -> DataFrame:
    """Upsert one delivery batch into the store: replace rows by key, insert new keys, NULLs overwrite.

    A key the batch gives differing rows is set aside and keeps its stored row.
    """
    store = open_store(spark, store_root)
    if store.current_version() is None:
        load_store(store, _users(spark, tables_dir))
    delta = _updates(spark, tables_dir).where(F.col("batch_id") == batch)
    fresh = batch_rows(delta)
    store.quarantine(fresh.rejected, f"upsert-batch-{batch}")
    store.merge(fresh.table.withColumn("_first", F.lit(1)), f"upsert batch {batch}")
    return store.read()


SINK_UPSERT_SQL = """
WITH base AS (SELECT DISTINCT * FROM purchaselog),
delta AS (SELECT DISTINCT country, id, username, age, phonenumber, purchases FROM purchase_updates WHERE batch_id = 1),
good AS (SELECT * FROM delta WHERE (country, id) IN
           (SELECT (country, id) FROM delta GROUP BY country, id HAVING count(*) = 1))
SELECT * FROM base WHERE (country, id) NOT IN (SELECT (country, id) FROM good)
UNION ALL SELECT * FROM good
"""


def apply_updates(store: UserStore, updates: DataFrame, into: str = "version") -> DataFrame:
    """Merge every batch of ``updates`` that is new or has changed since it was merged into ``store``.

    ``into="version"`` writes the merged table as one new version (the previous
    version stays readable until the write succeeds).  ``into="log"`` appends
    the pending batches to the store's change log instead, a write of the
    batches' own size that readers merge last-writer-wins and
    ``UserStore.compact`` folds in later.  A batch is skipped only if exactly its
    changes were merged before; rows that arrive later under a known batch id
    are merged, together with the batch's other rows, which changes nothing for
    those.  Change rows with a NULL key are quarantined and returned.
    """
    if into not in ("version", "log"):
        raise ValueError("into must be 'version' or 'log'")
    batches = updates.select("batch_id", "change_id").distinct().groupBy("batch_id").agg(
        F.count("*").alias("changes"), F.bit_xor(F.xxhash64("change_id")).alias("mark")
    )
    applied = store.applied_batches()
    done = batches.join(applied, ["batch_id", "changes", "mark"], "left_semi")
    pending = updates.join(done, "batch_id", "left_anti")
    if not pending.take(1):
        return pending
    rejected = split_null_keys(pending)[1]
    store.quarantine(rejected, "apply-updates")
    if into == "log":
        store.append_changes(pending, note="apply updates")
    else:
        store.merge(change_rows(pending).table, "apply updates")
    store.record_batches(batches.join(applied, ["batch_id", "changes", "mark"], "left_anti"))
    return rejected


def apply_purchase_updates(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The user store after every batch of whole-row changes is merged (latest change wins)."""
    store = open_store(spark, store_root)
    if store.current_version() is None:
        load_store(store, _users(spark, tables_dir))
    apply_updates(store, _updates(spark, tables_dir))
    return store.read()


APPLY_PURCHASE_UPDATES_SQL = """
WITH base AS (SELECT DISTINCT * FROM purchaselog),
win AS (SELECT country, id, arg_max({'username': username, 'age': age, 'phonenumber': phonenumber,
                                     'purchases': purchases}, (changed_at, change_id)) AS w
        FROM (SELECT DISTINCT * FROM purchase_updates) GROUP BY country, id)
SELECT * FROM base WHERE (country, id) NOT IN (SELECT (country, id) FROM win)
UNION ALL
SELECT country, id, w.username, w.age, w.phonenumber, w.purchases FROM win
"""


def apply_user_removals(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The user store after all changes and removal requests; each user's latest event decides.

    A removal beats a change of the same second.  Removals are applied to the merged rows,
    whose change times say whether a user came back since, so neither the order of arrival
    nor repeated delivery matters.  The result is written as a new store version, and the store
    remembers the removals, so that no later job brings those users back with older changes.
    """
    store = open_store(spark, store_root)
    if store.current_version() is None:
        load_store(store, _users(spark, tables_dir))
    fresh = change_rows(_updates(spark, tables_dir))
    store.quarantine(fresh.rejected, "apply-removals")
    store.record_removals(read_table(spark, tables_dir, "user_removals"))
    store.merge(fresh.table, "changes and removals")
    return store.read()


APPLY_USER_REMOVALS_SQL = f"""
SELECT * FROM ({APPLY_PURCHASE_UPDATES_SQL}) u WHERE NOT EXISTS (
  SELECT 1 FROM user_removals r WHERE r.country = u.country AND r.id = u.id AND r.removed_at >= ALL (
    SELECT changed_at FROM purchase_updates c WHERE c.country = r.country AND c.id = r.id))
"""


def batch_outcomes(store: UserStore) -> DataFrame:
    """Per delivery batch in the change log: its changes, and how many of them replace, insert or are superseded."""
    order = F.struct("changed_at", "change_id")
    once = store.pending_changes().select(*USER_KEY, "batch_id", "changed_at", "change_id").distinct()
    winners = once.groupBy(*USER_KEY).agg(F.max(order).alias("last"))
    known = store.read(store.current_version()).select(*USER_KEY, F.lit(True).alias("known"))
    judged = once.join(winners.join(known, USER_KEY, "left"), USER_KEY).withColumn("wins", order == F.col("last"))
    count = lambda condition: F.count_if(condition)
    return judged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("changes"), count(F.col("wins") & F.col("known").isNotNull()).alias("replaced"),
        count(F.col("wins") & F.col("known").isNull()).alias("inserted"), count(~F.col("wins")).alias("superseded"),
    )


def store_compaction(spark: SparkSession, tables_dir: str, keep: int = 1, store_root: str | None = None) -> DataFrame:
    """Fold the change log into a new store version and drop versions past retention; reports what each batch came to.

    ``keep`` earlier versions stay readable.  Nothing is dropped before the new version is complete, and only what
    this run wrote itself; other folders past retention are listed in the store's quarantine as ``past-retention``.
    """
    store = open_store(spark, store_root)
    if store.current_version() is None:
        load_store(store, _users(spark, tables_dir))
    apply_updates(store, _updates(spark, tables_dir), into="log")
    report = stored(spark, batch_outcomes(store), "compaction-report")
    store.compact()
    left = store.retire(keep).where("not dropped")
    if left.take(1):
        store.quarantine(left, "past-retention")
    return report


STORE_COMPACTION_SQL = """
WITH ch AS (SELECT DISTINCT country, id, batch_id, change_id, changed_at FROM purchase_updates),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country, id ORDER BY changed_at DESC, change_id DESC) = 1 AS wins,
                  (country, id) IN (SELECT (country, id) FROM purchaselog) AS known FROM ch)
SELECT batch_id, count(*), count(*) FILTER (wins AND known), count(*) FILTER (wins AND NOT known), count(*) FILTER (NOT wins)
FROM ranked GROUP BY batch_id
"""


def repair_user_store(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Every user with country, username and phone number repaired, and whether anything changed.

    The repaired users replace the old ones in a new store version, under their new keys.
    Should two users end up with one key, both are set aside in the store's quarantine.
    """
    store = open_store(spark, store_root)
    if store.current_version() is None:
        load_store(store, _users(spark, tables_dir))
    fixes = {name: getattr(repairs, name)(F.col(name)) for name in ("country", "username", "phonenumber")}
    changed = [~F.col(name).eqNullSafe(fixed) for name, fixed in fixes.items()]
    repaired = store.read(with_meta=True).withColumns({**fixes, "repaired": changed[0] | changed[1] | changed[2]})
    shared = small_side(repaired.groupBy(*USER_KEY).count().where("count > 1").select(*USER_KEY))
    store.quarantine(repaired.join(shared, USER_KEY, "left_semi").select(*USER_COLUMNS), "repairs")
    store.replace(repaired.join(shared, USER_KEY, "left_anti"), "repairs")
    return repaired.select(*USER_COLUMNS, "repaired")


_TRIMMED = "regexp_replace({}, '^[\\x09-\\x0D ]+|[\\x09-\\x0D ]+$', '', 'g')"
_COUNTRY_LIST = ", ".join(f"'{name}'" for name in COUNTRIES)
REPAIR_USER_STORE_SQL = f"""
WITH fixed AS (
  SELECT *, coalesce((SELECT max(n) FROM (SELECT unnest([{_COUNTRY_LIST}]) AS n) WHERE lower(n) = lower({_TRIMMED.format('country')})), country) AS c,
         CASE WHEN regexp_full_match({_TRIMMED.format('username')}, '[A-Za-z]{{5,14}}')
              THEN upper({_TRIMMED.format('username')}[1]) || lower({_TRIMMED.format('username')}[2:]) ELSE username END AS u,
         CASE WHEN regexp_full_match(translate(phonenumber, ' ()-', ''), '[0-8]{{10}}')
              THEN regexp_replace(translate(phonenumber, ' ()-', ''), '(...)(...)(....)', '\\1-\\2-\\3') ELSE phonenumber END AS p
  FROM (SELECT DISTINCT * FROM purchaselog))
SELECT c, id, u, age, p, purchases,
       c IS DISTINCT FROM country OR u IS DISTINCT FROM username OR p IS DISTINCT FROM phonenumber FROM fixed
"""


def user_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every effective version of every user key with its validity interval."""
    return change_history(_users(spark, tables_dir), _updates(spark, tables_dir))


USER_CHANGE_HISTORY_SQL = """
WITH v AS (
  SELECT country, id, username, age, phonenumber, purchases, NULL::BIGINT AS change_id,
         NULL::TIMESTAMPTZ AS valid_from, 0 AS src FROM (SELECT DISTINCT * FROM purchaselog)
  UNION ALL
  SELECT country, id, username, age, phonenumber, purchases, change_id, changed_at, 1
  FROM (SELECT DISTINCT * FROM purchase_updates))
SELECT country, id, username, age, phonenumber, purchases,
       CAST(row_number() OVER w AS INTEGER) AS version, change_id, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(src) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY country, id ORDER BY src, valid_from, change_id)
"""


def user_spend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user key with changes: purchase total before the feed, after its winning change, and the difference.

    ``old_total`` is NULL for a key the feed inserts.  The winners are found
    among the changes alone (one aggregation by key), then joined to the
    stored users' totals, so the store itself is only scanned for totals.
    """
    winners = merge_changes(_users(spark, tables_dir).limit(0), _updates(spark, tables_dir)).table
    new = winners.select("country", "id", purchase_total("purchases").alias("new_total"))
    old = user_amounts(_users(spark, tables_dir)).withColumnRenamed("total_amount", "old_total")
    joined = new.join(old, ["country", "id"], "left")
    return joined.select(
        "country",
        "id",
        "old_total",
        "new_total",
        (F.col("new_total") - F.coalesce(F.col("old_total"), F.lit(0))).alias("delta"),
    )


USER_SPEND_CHANGES_SQL = """
WITH tot AS (
  SELECT DISTINCT country, id,
         CAST(COALESCE(list_sum(list_transform(purchases, lambda x: COALESCE(x.item_price, 0))), 0) AS BIGINT) AS t
  FROM purchaselog),
win AS (
  SELECT country, id, arg_max({'p': purchases}, (changed_at, change_id)).p AS p
  FROM (SELECT DISTINCT * FROM purchase_updates) GROUP BY country, id)
SELECT w.country, w.id, o.t AS old_total,
       CAST(COALESCE(list_sum(list_transform(w.p, lambda x: COALESCE(x.item_price, 0))), 0) AS BIGINT) AS new_total,
       CAST(COALESCE(list_sum(list_transform(w.p, lambda x: COALESCE(x.item_price, 0))), 0) AS BIGINT)
         - COALESCE(o.t, 0) AS delta
FROM win w LEFT JOIN tot o ON w.country = o.country AND w.id = o.id
"""

# Jobs of this module that run from a tables folder alone.
JOBS = [
    "apply_user_removals",
    "store_compaction",
    "repair_user_store",
    "latest_user_changes",
    "sink_bulk_write",
    "sink_upsert",
    "apply_purchase_updates",
    "user_change_history",
    "user_spend_changes",
]
