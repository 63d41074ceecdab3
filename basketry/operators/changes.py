"""Whole-row user changes: deduplication, last-writer-wins merges, upserts and history.

A change replaces a user's whole row.  Copies of a change (same ``change_id``)
count once.  For each key the change with the latest ``changed_at`` wins, ties
broken by the larger ``change_id``, whatever batch it arrived in.

A merge finds the winners among the changes alone and joins them to the stored
rows, so a small change set is broadcast and the store is neither shuffled nor
sorted.  Stored rows keep the order fields of what produced them
(``_changed_at``, ``_change_id``, and ``_edit`` for edits made to the row since), so
applying a change again, or an older change later, never replaces a newer row:
merges are idempotent and order-independent.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.joins import small_side
from basketry.schemas import USER_COLUMNS, USER_KEY, USER_VALUES

META = ["_changed_at", "_change_id", "_edit"]


class Merge(NamedTuple):
    """Result of a merge: the new rows and the input rows that were set aside."""

    table: DataFrame
    rejected: DataFrame


def split_null_keys(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a complete key, and rows whose country or id is NULL."""
    ok = F.col("country").isNotNull() & F.col("id").isNotNull()
    return df.where(ok), df.where(~ok)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per key: the winning change's id, batch and time, the number of changes, and lateness.

    ``late`` is true when the winner arrived in an earlier batch than the key's
    last batch (a later batch carried an older change).
    """
    # Only the order fields are needed: deduplicating them, not whole rows with
    # purchase lists, keeps the shuffle narrow (copies share every field).
    d = changes.select(*USER_KEY, "change_id", "batch_id", "changed_at").distinct()
    agg = d.groupBy(*USER_KEY).agg(
        F.max(F.struct("changed_at", "change_id", "batch_id")).alias("w"),
        F.count(F.lit(1)).alias("changes"),
        F.max("batch_id").alias("_max_batch"),
    )
    return agg.select(
        *USER_KEY,
        F.col("w.change_id").alias("change_id"),
        F.col("w.batch_id").alias("batch_id"),
        F.col("w.changed_at").alias("changed_at"),
        "changes",
        (F.col("w.batch_id") < F.col("_max_batch")).alias("late"),
    )


def as_store_rows(users: DataFrame) -> DataFrame:
    """User rows with empty change metadata, ready to be stored."""
    return users.select(
        *USER_COLUMNS,
        F.lit(None).cast("timestamp").alias("_changed_at"),
        F.lit(None).cast("long").alias("_change_id"),
        F.lit(None).cast("int").alias("_edit"),
    )


def _one_per_key(rows: DataFrame) -> DataFrame:
    """The last row of each key by its order fields."""
    last = rows.groupBy(*USER_KEY).agg(F.max(F.struct(*META, *USER_VALUES)).alias("w"))
    return last.select(*USER_KEY, *[F.col(f"w.{c}").alias(c) for c in USER_VALUES + META])


def placed_by_key(rows: DataFrame, *aggregates) -> DataFrame:
    """``rows`` grouped by user key after they moved, whole, to ranges of the key.

    The groups come out in key order, so a write by country needs neither a shuffle nor a sort of its own.
    """
    return rows.repartitionByRange(*USER_KEY).groupBy(*USER_KEY).agg(*aggregates)


def rows_to_store(rows: DataFrame, removals: DataFrame | None = None) -> DataFrame:
    """Of each key the last row by its order fields, unless the user was removed since; placed for the write.

    Rows with the higher ``_first``, if there is such a column, come before all others of their key.
    """
    order = [c for c in ("_first",) if c in rows.columns]
    events = rows.select(*USER_KEY, F.struct(*order, *META, *USER_VALUES).alias("w"))
    last = [F.max("w").alias("w")]
    if removals is not None:
        events = events.unionByName(removals.select(*USER_KEY, "removed_at"), allowMissingColumns=True)
        last.append(F.max("removed_at").alias("removed_at"))
    found = placed_by_key(events, *last).where("w is not null")
    if removals is not None:
        found = found.where("removed_at is null or removed_at < w._changed_at")
    return found.select(*USER_KEY, *[F.col(f"w.{c}").alias(c) for c in USER_VALUES + META])


def _replace(store: DataFrame, fresh: DataFrame, pick) -> DataFrame:
    """``store`` with ``pick(stored, fresh)`` for keys in both, and the keys only in ``fresh``; one row per key on either side."""
    whole = F.struct(*META, *USER_VALUES)
    new = fresh.select(*USER_KEY, whole.alias("_new"))
    joined = store.select(*USER_KEY, whole.alias("_old")).join(new, USER_KEY, "left")
    kept = joined.select(*USER_KEY, pick(F.col("_old"), F.col("_new")).alias("w"))
    known = store.select(*USER_KEY).join(fresh.select(*USER_KEY), USER_KEY, "left_semi")
    added = new.join(known, USER_KEY, "left_anti").toDF(*USER_KEY, "w")
    return kept.unionByName(added).select(*USER_KEY, *[F.col(f"w.{c}").alias(c) for c in USER_VALUES + META])


def change_rows(changes: DataFrame) -> Merge:
    """The winning change of each key as a row to store; changes with a NULL key are rejected."""
    good, rejected = split_null_keys(changes)
    edit = F.col("edit") if "edit" in changes.columns else F.lit(None).cast("int")
    incoming = good.select(
        *USER_COLUMNS, F.col("changed_at").alias("_changed_at"), F.col("change_id").alias("_change_id"), edit.alias("_edit")
    )
    return Merge(_one_per_key(incoming), rejected)


def merge_changes(store: DataFrame, changes: DataFrame, keyed: bool = False) -> Merge:
    """Last-writer-wins merge of whole-row ``changes`` into ``store``.

    ``store`` holds user rows, optionally with the order fields of earlier
    merges (missing means an original row, which every change beats).
    ``keyed`` says that it has one row per key; otherwise repeated keys are
    reduced first.  Keys only in ``changes`` are inserted; NULL values
    overwrite.  Change rows with a NULL key are returned as rejected.
    """
    if "_changed_at" not in store.columns:
        store = as_store_rows(store)
    if not keyed:
        store = _one_per_key(store)
    fresh = change_rows(changes)
    return Merge(_replace(store, fresh.table, F.greatest), fresh.rejected)


def without_removed(rows: DataFrame, removals: DataFrame) -> DataFrame:
    """Stored rows, with their order fields, that no removal made at or after their last change applies to."""
    last = removals.groupBy(*USER_KEY).agg(F.max("removed_at").alias("removed_at")).alias("r")
    same = [F.col(f"s.{c}") == F.col(f"r.{c}") for c in USER_KEY]
    final = F.col("s._changed_at").isNull() | (F.col("r.removed_at") >= F.col("s._changed_at"))
    return rows.alias("s").join(last, [*same, final], "left_anti")


def batch_rows(delta: DataFrame) -> Merge:
    """The rows that one batch gives to store; keys with conflicting rows and NULL keys are rejected."""
    good, null_keys = split_null_keys(delta)
    if "changed_at" in delta.columns:
        order = F.struct(F.col("changed_at").alias("_changed_at"), F.col("change_id").alias("_change_id"))
    else:
        order = F.struct(F.lit(None).cast("timestamp").alias("_changed_at"), F.lit(None).cast("long").alias("_change_id"))
    values = F.struct(*USER_VALUES)
    per_key = good.groupBy(*USER_KEY).agg(F.min(values).alias("_lo"), F.max(values).alias("_hi"), F.max(order).alias("_at"))
    accepted = per_key.where(F.col("_lo") == F.col("_hi")).select(
        *USER_KEY, *[F.col(f"_lo.{c}").alias(c) for c in USER_VALUES], "_at.*", F.lit(None).cast("int").alias("_edit")
    )
    conflicts = per_key.where(F.col("_lo") != F.col("_hi")).select(*USER_KEY)
    return Merge(accepted, good.join(conflicts, USER_KEY, "left_semi").unionByName(null_keys).select(*USER_COLUMNS))


def upsert_batch(store: DataFrame, delta: DataFrame, keyed: bool = False) -> Merge:
    """Replace or insert whole rows from one batch; keys the batch gives conflicting rows are rejected.

    Identical delta rows count once.  A rejected key leaves the stored row as it
    was.  An accepted row replaces the stored one whatever its time, and keeps
    its own change's time and id where ``delta`` has them, so later merges
    order it rightly.  ``keyed`` says that ``store`` has one row per key.
    """
    if "_changed_at" not in store.columns:
        store = as_store_rows(store)
    if not keyed:
        store = _one_per_key(store)
    fresh = batch_rows(delta)
    return Merge(_replace(store, fresh.table, lambda old, new: F.coalesce(new, old)), fresh.rejected)


# Width of the time buckets that split one key's history across tasks (one hour).
HISTORY_BUCKET_MICROS = 3_600_000_000
_BEFORE_ALL_BUCKETS = -(1 << 62)


def change_history(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Every effective version of every key with its validity interval.

    Version 1 is the stored row when there is one (no change id, open start);
    then the key's distinct changes follow in (changed_at, change_id) order.
    ``valid_to`` is the next version's ``changed_at``.  Rows without a country or id
    belong to no user and are left out.

    Versions are numbered by key, time and change id alone; their values, with the
    purchase lists, are attached afterwards.  A key's versions are numbered within
    hourly buckets of ``changed_at`` (the stored row sits in a bucket before all
    others), so even a key holding a third of all changes is spread over one task
    per hour.  A per-(key, hour) summary, one row per hour a key changed, gives each
    bucket its offset (the versions in earlier buckets) and the first change time of
    the next bucket, which closes the bucket's last version.
    """
    bucket = F.coalesce(
        F.floor(F.unix_micros("valid_from") / F.lit(HISTORY_BUCKET_MICROS)).cast("long"),
        F.lit(_BEFORE_ALL_BUCKETS),
    )
    stored = store.select(*USER_KEY, F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("timestamp").alias("valid_from"))
    changed = changes.select(*USER_KEY, "change_id", F.col("changed_at").alias("valid_from"))
    versions = stored.unionByName(changed).distinct().withColumn("_b", bucket)
    in_bucket = Window.partitionBy(*USER_KEY, "_b").orderBy("valid_from", "change_id")
    local = versions.select(
        "*",
        F.row_number().over(in_bucket).alias("_lrn"),
        F.lead("valid_from").over(in_bucket).alias("_lnext"),
    )
    # The summary groups the same deduplicated rows by the window's own
    # partitioning, so it reuses the window's shuffle instead of adding one.
    per_bucket = versions.groupBy(*USER_KEY, "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min("valid_from").alias("_first")
    )
    by_bucket = Window.partitionBy(*USER_KEY).orderBy("_b")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *USER_KEY,
        "_b",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
        F.lead("_first").over(by_bucket).alias("_next_first"),
    )
    numbered = local.join(offsets, [*USER_KEY, "_b"], "inner").select(
        *USER_KEY,
        (F.col("_lrn") + F.col("_off")).cast("int").alias("version"),
        "change_id",
        "valid_from",
        F.coalesce("_lnext", "_next_first").alias("valid_to"),
        (F.col("_lnext").isNull() & F.col("_next_first").isNull()).alias("is_current"),
    )
    # Copies of a row are equal, so any of them gives the values.
    first = numbered.where("change_id is null").join(store.select(*USER_COLUMNS).dropDuplicates(USER_KEY), USER_KEY)
    later = numbered.where("change_id is not null").join(
        changes.select("change_id", *USER_VALUES).dropDuplicates(["change_id"]), "change_id"
    )
    columns = [*USER_COLUMNS, "version", "change_id", "valid_from", "valid_to", "is_current"]
    return first.select(*columns).unionByName(later.select(*columns))


def check_bulk_keys(users: DataFrame) -> Merge:
    """Rows ready for a first load: one per key; NULL or conflicting keys are set aside.

    Exact repeated rows collapse; the rows are placed for the write.  A key that appears with differing rows is
    rejected as a whole: none of its rows is stored.  The returned ``rejected``
    re-runs the key check; after the table is written, :func:`rows_not_stored`
    finds the same rows from the written keys more cheaply.
    """
    good, null_keys = split_null_keys(users.select(*USER_COLUMNS))
    values = F.struct(*USER_VALUES)
    per_key = placed_by_key(good.select(*USER_KEY, values.alias("_row")), F.min("_row").alias("_lo"), F.max("_row").alias("_hi"))
    ok = F.col("_lo") == F.col("_hi")
    table = per_key.where(ok).select(*USER_KEY, *[F.col(f"_lo.{c}").alias(c) for c in USER_VALUES])
    conflicting = per_key.where(~ok).select(*USER_KEY)
    rejected = good.join(conflicting, USER_KEY, "left_semi").unionByName(null_keys)
    return Merge(table, rejected)


def rows_not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Input rows whose key did not make it into ``stored`` (NULL keys included).

    Only the two key columns of both sides are shuffled to find the missing
    keys; those are normally few and sent to the input rows, which stay where they are.
    """
    good, null_keys = split_null_keys(rows.select(*USER_COLUMNS))
    missing = small_side(good.select(*USER_KEY).distinct().join(stored.select(*USER_KEY), USER_KEY, "left_anti"))
    return good.join(missing, USER_KEY, "left_semi").unionByName(null_keys)
