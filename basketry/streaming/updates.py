"""Structured Streaming over the change feed (``purchase_updates`` read as a stream).

Progress lives in the streaming checkpoint folder, and every output is written
so that replaying a micro-batch is harmless:

* Each micro-batch appends its changes to the store's change log as one entry
  tagged with its epoch (a write of the batch's size; the store is never
  rewritten per batch).
  Reading the store merges the logged epochs last-writer-wins
  (``operators.changes``), so a change applied twice, or an older change
  arriving late, never replaces a newer row; an epoch already in the commit
  log is skipped on replay, and ``UserStore.compact`` folds the log into a new
  version when convenient.
* Derived tables (per-country spend, the spender report) are written per epoch
  and built on the previous epoch's table, so a crash between writing them and
  logging the epoch simply redoes both.
* The hourly change counts are a stateful streaming aggregation: copies of a
  change are removed by ``dropDuplicates("change_id")`` across micro-batches and
  no watermark is set, so a change counts in its own hour however late it comes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.spend import purchase_total
from basketry.operators.changes import merge_changes
from basketry.operators.ranking import top_purchasers
from basketry.plans.sampling import load_store, open_store
from basketry.schemas import USER_CHANGE, USER_COLUMNS, USER_KEY, USER_REMOVAL
from basketry.session import fresh_dir, stored
from basketry.sources.store import UserStore
from basketry.sources.tables import read_table, table_path

EpochHook = Callable[[DataFrame, int, UserStore], None]

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start_with_disk_state(spark: SparkSession, writer):
    """Start a stateful query with the RocksDB state store unless the session chose one.

    Deduplication state grows with every distinct change id; RocksDB keeps it on
    local disk (snapshotted to the checkpoint) instead of executor heap.  The
    provider is recorded in the checkpoint at the first start, so it is only
    set for the call to ``start`` and the session setting is restored after.
    """
    chosen = spark.conf.get(STATE_STORE_CONF, None)
    default = chosen is None or chosen.endswith("HDFSBackedStateStoreProvider")
    if default:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    try:
        return writer.start()
    finally:
        if default:
            if chosen is None:
                spark.conf.unset(STATE_STORE_CONF)
            else:
                spark.conf.set(STATE_STORE_CONF, chosen)


def change_stream(
    spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet change files arriving in ``folder`` (those matching ``file_glob``), read as a stream.

    The declared schema is applied, so new files never change the stream's shape.
    """
    reader = spark.readStream.schema(USER_CHANGE).format("parquet").option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, record: T.StructType = USER_CHANGE) -> DataFrame:
    """A stored table of a tables folder (``<name>.parquet``, one file or a folder of them) read as a stream of ``record``.

    The path is written as a pattern: a stream can start from a single file only that way.
    """
    return spark.readStream.schema(record).format("parquet").load(table_path(tables_dir, name)[:-1] + "[t]")


def epoch_results(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete epoch result (older than ``before``, if given), or None when there is none.

    ``root`` is a folder written by :func:`write_epoch`; results are small (one
    row per country or per hour and country), so reading the epoch list is cheap.
    """
    try:
        df = spark.read.parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    epochs = df.select("epoch") if before is None else df.where(F.col("epoch") < before).select("epoch")
    last = epochs.agg(F.max("epoch").alias("e")).first()["e"]
    if last is None:
        return None
    return df.where(F.col("epoch") == last).drop("epoch")


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    """Write one epoch's complete result; a replayed epoch overwrites its own folder only."""
    df.write.mode("overwrite").parquet(f"{root}/epoch={epoch}")


def apply_change_stream(
    spark: SparkSession,
    source: DataFrame,
    store: UserStore,
    checkpoint: str,
    before_commit: EpochHook | None = None,
    after_commit: EpochHook | None = None,
    compact_every: int | None = None,
) -> None:
    """Log every micro-batch of the change stream into ``store`` until the source is drained.

    ``before_commit(batch, epoch, store)`` runs before the epoch is logged,
    while ``store`` still reads the state before it.  ``after_commit`` runs once
    the epoch is readable, also when a replayed epoch was already logged, so it
    must be idempotent.  With ``compact_every`` the change log is folded into a
    new store version whenever that many entries are pending, which bounds the
    merge work of every read.
    """
    committed = store.committed_epochs()

    def handle(batch: DataFrame, epoch: int) -> None:
        # Copies of a change inside one micro-batch collapse here; copies that
        # arrive in a later micro-batch lose to the stored change metadata.
        received, batch = batch, batch.dropDuplicates(["change_id"])
        if epoch not in committed:
            if before_commit is not None:
                before_commit(batch, epoch, store)
            null_keys = received.where(F.col("country").isNull() | F.col("id").isNull())
            store.quarantine(null_keys.dropDuplicates(["change_id"]), f"stream-epoch-{epoch}", mode="overwrite")
            store.append_changes(batch, epoch)
            committed.add(epoch)
            if compact_every and store.pending_entries() >= compact_every:
                store.compact(f"compaction after epoch {epoch}")
        if after_commit is not None:
            after_commit(batch, epoch, store)

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _prepare_store(spark: SparkSession, tables_dir: str, root: str) -> UserStore:
    store = open_store(spark, root)
    if store.current_version() is None:
        load_store(store, read_table(spark, tables_dir, "purchaselog"))
    return store


def stream_purchase_updates(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """The user store after the whole change feed has streamed in (latest change per key wins).

    Re-running with the same ``work_dir`` resumes from the checkpoint without
    losing or re-applying changes.
    """
    work = work_dir or fresh_dir(spark, "stream-updates")
    store = _prepare_store(spark, tables_dir, f"{work}/store")
    apply_change_stream(
        spark, table_stream(spark, tables_dir, "purchase_updates"), store, f"{work}/checkpoint"
    )
    return store.read()


def stream_changes_per_window(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Distinct changes per UTC hour of change time and country, from the change stream."""
    work = work_dir or fresh_dir(spark, "stream-windows")
    changes = table_stream(spark, tables_dir, "purchase_updates")
    counts = (
        changes.dropDuplicates(["change_id"])
        .groupBy(F.window("changed_at", "1 hour").start.alias("window_start"), "country")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, epoch: write_epoch(df, f"{work}/result", epoch))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
    )
    query = _start_with_disk_state(spark, writer)
    query.awaitTermination()
    result = epoch_results(spark, f"{work}/result")
    if result is None:
        raise RuntimeError("the change stream produced no micro-batch")
    return result


def _spend_delta(batch: DataFrame, store: UserStore) -> DataFrame:
    """Per country: users added and spend change caused by the changes that win over the store.

    Only the store rows with a key in the batch are read (a broadcast semi join
    on the batch's keys before the merge), so the cost follows the batch.
    """
    winners = merge_changes(batch.limit(0).select(*USER_COLUMNS), batch).table
    current = store.read(with_meta=True, keys=winners.select("country", "id"))
    old = current.select(
        "country", "id", "_changed_at", "_change_id", purchase_total("purchases").alias("_old_total")
    )
    w, o = winners.alias("w"), old.alias("o")
    joined = w.join(o, ["country", "id"], "left")
    beats = F.col("o._changed_at").isNull() & F.col("o._change_id").isNull() | (
        F.struct(F.col("w._changed_at"), F.col("w._change_id"))
        > F.struct(F.col("o._changed_at"), F.col("o._change_id"))
    )
    existed = F.col("o.id").isNotNull()
    applied = joined.where(~existed | beats)
    return applied.groupBy("country").agg(
        F.count(F.when(~existed, 1)).alias("d_users"),
        F.sum(purchase_total(F.col("w.purchases")) - F.coalesce(F.col("_old_total"), F.lit(0))).alias("d_spend"),
    )


def country_spend(users: DataFrame) -> DataFrame:
    """users and total_spend per country of a store version."""
    return users.groupBy("country").agg(
        F.count(F.lit(1)).alias("users"), F.sum(purchase_total("purchases")).cast("long").alias("total_spend")
    )


def maintain_country_spend(
    spark: SparkSession, source: DataFrame, store: UserStore, spend_root: str, checkpoint: str
) -> DataFrame:
    """Merge the change stream into ``store`` and keep per-country users and spend current.

    Each micro-batch adds, per country, the spend difference of the rows it
    replaces or inserts to the previous epoch's table, so the aggregate is never
    recomputed from the whole store.
    """

    def before_commit(batch: DataFrame, epoch: int, s: UserStore) -> None:
        # Build on the newest epoch strictly before this one: a replayed epoch
        # must not add its own delta twice.
        previous = epoch_results(spark, spend_root, before=epoch)
        if previous is None:
            previous = country_spend(s.read())
        delta = _spend_delta(batch, s)
        updated = previous.join(delta, "country", "full").select(
            "country",
            (F.coalesce("users", F.lit(0)) + F.coalesce("d_users", F.lit(0))).cast("long").alias("users"),
            (F.coalesce("total_spend", F.lit(0)) + F.coalesce("d_spend", F.lit(0))).cast("long").alias(
                "total_spend"
            ),
        )
        write_epoch(updated, spend_root, epoch)

    apply_change_stream(spark, source, store, checkpoint, before_commit)
    result = epoch_results(spark, spend_root)
    return country_spend(store.read()) if result is None else result


def stream_country_spend(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-country users and total spend of the store, kept current as changes stream in."""
    work = work_dir or fresh_dir(spark, "stream-spend")
    store = _prepare_store(spark, tables_dir, f"{work}/store")
    return maintain_country_spend(
        spark,
        table_stream(spark, tables_dir, "purchase_updates"),
        store,
        f"{work}/country_spend",
        f"{work}/checkpoint",
    )


def maintain_spender_report(
    spark: SparkSession, source: DataFrame, store: UserStore, report_root: str, checkpoint: str
) -> DataFrame:
    """Merge the change stream into ``store`` and keep each country's top purchasers current.

    A micro-batch's users are compared with the top purchasers reported so far: nobody else can
    have risen.  Only where all top purchasers of a country fell are all its users ranked again;
    the store is partitioned by country, so their rows are found through the partition column.
    The reports build on each other, so start a new ``report_root`` after other jobs changed the store.
    """

    def costs_of(users: DataFrame) -> DataFrame:
        return users.select("country", "id", "username", purchase_total("purchases").alias("total_amount"))

    def after_commit(batch: DataFrame, epoch: int, s: UserStore) -> None:
        previous = epoch_results(spark, report_root, before=epoch)
        if previous is None:
            # No earlier report: rank the whole current store once.
            write_epoch(top_purchasers(stored(spark, costs_of(s.read()), "user-totals")), report_root, epoch)
            return
        changed = stored(spark, batch.select(*USER_KEY).dropna().distinct(), "changed-users")
        known = previous.join(changed, USER_KEY, "left_anti").unionByName(costs_of(s.read(keys=changed)))
        best = stored(spark, top_purchasers(stored(spark, known, "known-users")), "best-known-users")
        before, now = (t.groupBy("country").agg(F.max("total_amount").alias(name)) for t, name in ((previous, "was"), (best, "now")))
        fallen = stored(spark, before.join(now, "country", "left").where("now is null or now < was").select("country"), "fallen-countries")
        if fallen.take(1):
            again = top_purchasers(stored(spark, costs_of(s.read(keys=fallen)), "user-totals"))
            best = best.join(fallen, "country", "left_anti").unionByName(again)
        write_epoch(best, report_root, epoch)

    apply_change_stream(spark, source, store, checkpoint, after_commit=after_commit)
    result = epoch_results(spark, report_root)
    return top_purchasers(costs_of(store.read())) if result is None else result


def stream_spender_report(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each country's top purchasers of the current store, kept current as changes stream in."""
    work = work_dir or fresh_dir(spark, "stream-report")
    store = _prepare_store(spark, tables_dir, f"{work}/store")
    return maintain_spender_report(
        spark,
        table_stream(spark, tables_dir, "purchase_updates"),
        store,
        f"{work}/report",
        f"{work}/checkpoint",
    )


# DuckDB reference results, stated over the whole change table at once.
_MERGED_STORE_SQL = """
WITH base AS (SELECT DISTINCT * FROM purchaselog),
win AS (SELECT country, id, arg_max({'username': username, 'age': age, 'phonenumber': phonenumber,
                                     'purchases': purchases}, (changed_at, change_id)) AS w
        FROM (SELECT DISTINCT * FROM purchase_updates) GROUP BY country, id)
SELECT * FROM base WHERE (country, id) NOT IN (SELECT (country, id) FROM win)
UNION ALL
SELECT country, id, w.username, w.age, w.phonenumber, w.purchases FROM win
"""

_MERGED_TOTALS_SQL = f"""
SELECT country, id, username,
       CAST(COALESCE(list_sum(list_transform(purchases, lambda x: COALESCE(x.item_price, 0))), 0) AS BIGINT)
         AS total_amount
FROM ({_MERGED_STORE_SQL})
"""

STREAM_PURCHASE_UPDATES_SQL = _MERGED_STORE_SQL

STREAM_CHANGES_PER_WINDOW_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, country, count(DISTINCT change_id) AS changes
FROM purchase_updates GROUP BY ALL
"""

STREAM_COUNTRY_SPEND_SQL = f"""
SELECT country, count(*) AS users, CAST(sum(total_amount) AS BIGINT) AS total_spend
FROM ({_MERGED_TOTALS_SQL}) GROUP BY country
"""

STREAM_SPENDER_REPORT_SQL = f"""
SELECT * FROM ({_MERGED_TOTALS_SQL})
QUALIFY total_amount = max(total_amount) OVER (PARTITION BY country)
"""


def removals_without_return(removals: DataFrame, changes: DataFrame, days: int = 7) -> DataFrame:
    """Removals after which the user does not change again within ``days`` days of 24 hours.

    Time is cut into stretches of that length.  A user is back in time if the last change in the removal's own
    stretch is later than the removal, or the first one in the next stretch comes early enough; so a busy key
    costs one row per stretch, however many changes it has.
    """
    span = days * 86_400_000_000
    stretch = lambda at: F.floor(F.unix_micros(at) / span)
    seen = changes.groupBy(*USER_KEY, stretch(F.col("changed_at")).alias("stretch")).agg(
        F.min("changed_at").alias("first_change"), F.max("changed_at").alias("last_change")
    )
    own = seen.select(*USER_KEY, "stretch", "last_change")
    following = seen.select(*USER_KEY, (F.col("stretch") - 1).alias("stretch"), "first_change")
    asked = removals.distinct().withColumn("stretch", stretch(F.col("removed_at")))
    near = asked.join(own, [*USER_KEY, "stretch"], "left").join(following, [*USER_KEY, "stretch"], "left")
    back = (F.col("last_change") > F.col("removed_at")) | (F.unix_micros("first_change") - F.unix_micros("removed_at") <= span)
    return near.where(~F.coalesce(back, F.lit(False))).select(*removals.columns)


def stream_removals_without_return(spark: SparkSession, tables_dir: str, days: int = 7, work_dir: str | None = None) -> DataFrame:
    """Removed users who do not come back within ``days`` days, after removals and changes have streamed in.

    Every micro-batch leaves the times of its removals and changes in a folder of its own, which a replay writes
    again, so a restart with the same ``work_dir`` neither loses nor repeats any.  Nothing is dropped as late.
    """
    work = work_dir or fresh_dir(spark, "stream-removals")
    none = lambda name, kind: F.lit(None).cast(kind).alias(name)
    removed = table_stream(spark, tables_dir, "user_removals", USER_REMOVAL).select("removal_id", "removed_at", *USER_KEY, none("changed_at", "timestamp"))
    changed = table_stream(spark, tables_dir, "purchase_updates").select(
        none("removal_id", "long"), none("removed_at", "timestamp"), *USER_KEY, "changed_at"
    )
    query = (
        removed.union(changed).writeStream.foreachBatch(lambda batch, epoch: write_epoch(batch.distinct(), f"{work}/events", epoch))
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    events = spark.read.schema(removed.schema).parquet(f"{work}/events")
    removals = events.where("removal_id is not null").select(*USER_REMOVAL.fieldNames())
    return removals_without_return(removals, events.where("removal_id is null"), days)


STREAM_REMOVALS_WITHOUT_RETURN_SQL = """
SELECT DISTINCT removal_id, removed_at, country, id FROM user_removals r WHERE NOT EXISTS (
  SELECT 1 FROM purchase_updates c WHERE c.country = r.country AND c.id = r.id
  AND c.changed_at > r.removed_at AND c.changed_at <= r.removed_at + INTERVAL 168 HOUR)
"""

# Jobs of this module that run from a tables folder alone.
JOBS = [
    "stream_removals_without_return",
    "stream_purchase_updates",
    "stream_changes_per_window",
    "stream_country_spend",
    "stream_spender_report",
]
