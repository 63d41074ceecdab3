"""The keyed user store: immutable table versions plus a change log, partitioned by country.

Parquet files cannot be updated in place, and overwriting a folder that is also
being read destroys it.  The store therefore keeps

* **versions**: complete tables in ``v000001/``, ``v000002/`` ... written by
  batch jobs (bulk loads, upserts, merges, compactions), each partitioned by
  ``country`` so predicates on country become partition filters;
* **a change log**: whole-row changes appended by streaming micro-batches or
  by small upserts, one folder per entry under ``_changes/seq=<n>/``, so such a
  write costs its own size, never a rewrite of the store;
* **a commit log** (``_log/``): one row per committed version or change-log
  entry (with the streaming epoch that produced it, if any).  Data is written
  first and logged after, so an interrupted write is never seen and is simply
  retried; a retried entry overwrites only its own unlogged folder.  Rows set
  aside are written before the log entry, so a stop in between loses none.

Reading the store returns the newest version merged, last writer wins, with
the change-log entries logged after it (merge on read).  ``compact`` folds
those entries into a new version.  Stored rows carry the time and id of the
change that produced them and count later edits, so merges are idempotent and
order-independent (see ``operators.changes``).

Removed users stay removed: the store remembers removals with their times
(``_removals/``) and applies them to every version it writes and every merge it
reads, so only a change made after the removal brings a user back.

Folders are only ever added, except that :meth:`UserStore.retire` deletes old
ones that the same object wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.changes import META, as_store_rows, change_rows, merge_changes, rows_to_store, split_null_keys, without_removed
from basketry.schemas import USER_CHANGE, USER_COLUMNS, USER_KEY, USER_RECORD

STORED = T.StructType(
    list(USER_RECORD.fields)
    + [
        T.StructField("_changed_at", T.TimestampType()),
        T.StructField("_change_id", T.LongType()),
        T.StructField("_edit", T.IntegerType()),
    ]
)

CHANGE_LOG = T.StructType(
    list(USER_CHANGE.fields) + [T.StructField("edit", T.IntegerType()), T.StructField("seq", T.LongType())]
)

# Delivery batches already merged: their number of distinct changes and a checksum of the change ids.
BATCHES = T.StructType(
    [T.StructField("batch_id", T.IntegerType()), T.StructField("changes", T.LongType()), T.StructField("mark", T.LongType())]
)

LOG = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("through_seq", T.LongType()),
    ]
)

# Removals applied so far: the time of the latest one of each key and run.
REMOVED = T.StructType(USER_RECORD.fields[:2] + [T.StructField("removed_at", T.TimestampType())])

NO_SEQ = -1


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "does not exist" in text


class UserStore:
    """A versioned, country-partitioned user table with a change log, rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """Open the store at ``root``; ``fresh=True`` declares it a new, empty folder.

        The commit log is read once and then tracked through this object's own
        commits (one writer per store object).  A concurrent writer cannot be
        overwritten: version folders are written with ``errorifexists``, so the
        slower of two writers fails instead.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self._known = fresh
        self._version: int | None = None
        self._through = NO_SEQ
        self._last_seq = NO_SEQ
        self._made: dict[str, int] = {}  # change-log entries and versions written by this object, by number

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/_changes"

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def log(self) -> DataFrame:
        """The commit log: one row per committed version or change-log entry."""
        try:
            return self.spark.read.schema(LOG).parquet(self.log_path)
        except Exception as exc:
            if _missing(exc):
                return self.spark.createDataFrame([], LOG)
            raise

    def _load(self) -> None:
        if self._known:
            return
        log = self.log()
        row = log.agg(
            F.max("version").alias("v"),
            F.max(F.when(F.col("kind") == "changes", F.col("seq"))).alias("s"),
        ).first()
        self._version = None if row["v"] is None else int(row["v"])
        self._last_seq = NO_SEQ if row["s"] is None else int(row["s"])
        if self._version is not None:
            through = (
                log.where((F.col("version") == self._version) & (F.col("kind") == "version"))
                .agg(F.max("through_seq").alias("t"))
                .first()["t"]
            )
            self._through = NO_SEQ if through is None else int(through)
        self._known = True

    def current_version(self) -> int | None:
        """Newest committed version number, or None for an empty store."""
        self._load()
        return self._version

    def applied_batches(self) -> DataFrame:
        """Batches merged so far, as ``batch_id, changes, mark``; a batch that grew has several rows."""
        try:
            return self.spark.read.schema(BATCHES).parquet(f"{self.root}/_batches")
        except Exception as exc:
            if _missing(exc):
                return self.spark.createDataFrame([], BATCHES)
            raise

    def record_batches(self, batches: DataFrame) -> None:
        """Remember merged batches; after a stop before this, they are merged again, which changes nothing."""
        batches.select(*BATCHES.fieldNames()).write.mode("append").parquet(f"{self.root}/_batches")

    def removals(self) -> DataFrame | None:
        """Removals applied to the store so far, or None."""
        try:
            return self.spark.read.schema(REMOVED).parquet(f"{self.root}/_removals")
        except Exception as exc:
            if _missing(exc):
                return None
            raise

    def record_removals(self, removals: DataFrame) -> None:
        """Remember removal requests; every later version and merge leaves those users out unless they changed since."""
        latest = removals.groupBy(*USER_KEY).agg(F.max("removed_at").alias("removed_at"))
        latest.write.mode("append").parquet(f"{self.root}/_removals")

    def _without_removed(self, rows: DataFrame) -> DataFrame:
        removals = self.removals()
        return rows if removals is None else without_removed(rows, removals)

    def committed_epochs(self) -> set[int]:
        """Streaming epochs whose changes are committed (one per micro-batch)."""
        rows = (
            self.log().where((F.col("kind") == "changes") & F.col("epoch").isNotNull()).select("epoch").collect()
        )
        return {int(r["epoch"]) for r in rows}

    def _has_pending(self) -> bool:
        return self.pending_entries() > 0

    def pending_entries(self) -> int:
        """Number of change-log entries not yet folded into the newest version."""
        self._load()
        return max(0, self._last_seq - self._through)

    def pending_changes(self) -> DataFrame:
        """Logged change rows not yet folded into the newest version."""
        if not self._has_pending():
            return self.spark.createDataFrame([], CHANGE_LOG)
        changes = self.spark.read.schema(CHANGE_LOG).parquet(self.changes_path)
        return changes.where((F.col("seq") > self._through) & (F.col("seq") <= self._last_seq))

    def read(
        self,
        version: int | None = None,
        with_meta: bool = False,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """The store in the declared column order.

        Without ``version`` this is the current state: the newest version merged
        with the pending change-log entries.  ``keys`` (any of the key columns, e.g.
        just ``country``) restricts both sides before the merge with a semi
        join, so a partial read merges
        only the rows it needs.
        """
        current = version is None
        if current:
            version = self.current_version()
        if version is None:
            base = self.spark.createDataFrame([], STORED)
        else:
            base = self._stored(self.version_path(version))
        merge = current and self._has_pending()
        pending = self.pending_changes() if merge else None
        if keys is not None:
            on = [c for c in keys.columns if c in ("country", "id")]
            small = keys.select(*on).distinct()  # Spark broadcasts it where its size allows
            base = base.join(small, on, "left_semi")
            if pending is not None:
                pending = pending.join(small, on, "left_semi")
        rows = self._without_removed(merge_changes(base, pending, keyed=True).table) if merge else base
        return rows.select(*(USER_COLUMNS + (META if with_meta else [])))

    def _stored(self, path: str) -> DataFrame:
        """A version's rows; a folder name cannot hold an empty country, which reads back as NULL."""
        rows = self.spark.read.schema(STORED).parquet(path)
        return rows.withColumn("country", F.when(F.col("country").isNull(), F.lit("")).otherwise(F.col("country")))

    def quarantine(self, rows: DataFrame, label: str, mode: str = "append") -> str:
        """Write rows a job set aside (NULL or conflicting keys) under ``_quarantine/<label>``."""
        path = f"{self.root}/_quarantine/{label}"
        rows.write.mode(mode).parquet(path)
        return path

    def _log_entry(self, **fields) -> None:
        entry = {
            "version": None, "path": None, "note": None, "epoch": None,
            "committed_at": dt.datetime.now(dt.timezone.utc), "kind": None, "seq": None, "through_seq": None,
        }
        entry.update(fields)
        row = [tuple(entry[f.name] for f in LOG.fields)]
        self.spark.createDataFrame(row, LOG).coalesce(1).write.mode("append").parquet(self.log_path)

    def commit(
        self,
        rows: DataFrame,
        note: str,
        epoch: int | None = None,
        set_aside: Callable[[DataFrame], None] | None = None,
        placed: bool = False,
    ) -> int:
        """Write ``rows`` as the next version, then record it in the commit log.

        ``rows`` is the complete new state (normally derived from :meth:`read`,
        which already includes every logged change), so the new version
        is recorded as containing all change-log entries logged so far.
        ``set_aside`` gets the written rows before they are recorded, to keep
        what was not stored.  ``placed`` says that ``rows`` already lie in ranges
        of the key (``operators.changes.placed_by_key``) and need not move again.
        """
        if "_changed_at" not in rows.columns:
            rows = as_store_rows(rows)
        return self._write(self._without_removed(rows), note, epoch, set_aside, placed)

    def replace(self, rows: DataFrame, note: str) -> int:
        """Write the last of each key's ``rows`` as the next version, removed users left out; every row moves once."""
        return self._write(rows_to_store(rows, self.removals()), note, placed=True)

    def merge(self, fresh: DataFrame, note: str) -> int:
        """Write the current state with ``fresh`` rows merged in as the next version, like :meth:`replace`."""
        return self.replace(self._current_rows().unionByName(fresh, allowMissingColumns=True), note)

    def _current_rows(self) -> DataFrame:
        """The newest version's rows and those of the pending changes, of which each key's last is the current one."""
        version = self.current_version()
        rows = self.spark.createDataFrame([], STORED) if version is None else self._stored(self.version_path(version))
        return rows.unionByName(change_rows(self.pending_changes()).table) if self._has_pending() else rows

    def _write(
        self, rows: DataFrame, note: str, epoch: int | None = None,
        set_aside: Callable[[DataFrame], None] | None = None, placed: bool = False,
    ) -> int:
        current = self.current_version()
        version = 1 if current is None else current + 1
        path = self.version_path(version)
        # Rebalancing by country keeps the number of files at about one per country
        # however many tasks there are; Spark splits a large country.
        # Sorting by (country, id) inside each task replaces the sort by country a
        # partitioned write needs anyway, and gives every Parquet row group a
        # narrow id range, so keyed reads skip row groups by their statistics.
        # Rows placed in ranges of the key have as few files.
        rows = rows.select(*USER_COLUMNS, *META)
        (
            (rows if placed else rows.hint("rebalance", "country"))
            .sortWithinPartitions("country", "id")
            .write.mode("errorifexists")
            .partitionBy("country")
            .parquet(path)
        )
        if set_aside is not None:
            set_aside(self._stored(path))
        self._log_entry(
            version=version, path=path, note=note, epoch=epoch,
            kind="version", through_seq=self._last_seq,
        )
        self._version, self._through = version, self._last_seq
        self._made[path] = version
        return version

    def append_changes(
        self,
        changes: DataFrame,
        epoch: int | None = None,
        note: str | None = None,
    ) -> DataFrame:
        """Log whole-row changes as the next change-log entry; returns rows set aside for a NULL key.

        ``epoch`` is the streaming epoch that produced the changes (recorded so a
        replayed epoch can be skipped).  Copies of a change collapse; an entry
        whose write was interrupted before it was logged is overwritten by the
        retry, so it is stored once.  Fails if another writer has logged the entry
        meanwhile: reopen the store and append again.
        """
        self._load()
        seq = self._last_seq + 1
        if self.log().where((F.col("kind") == "changes") & (F.col("seq") >= seq)).take(1):
            raise RuntimeError(f"another writer has logged change-log entry {seq} of {self.root}; reopen the store")
        path = f"{self.changes_path}/seq={seq}"
        good, rejected = split_null_keys(changes)
        edit = F.col("edit") if "edit" in changes.columns else F.lit(None).cast("int").alias("edit")
        rows = good.select(*[f.name for f in USER_CHANGE.fields], edit).distinct()
        rows.write.mode("overwrite").parquet(path)
        self._log_entry(
            version=self._version, path=path, note=note or f"changes epoch {epoch}", epoch=epoch,
            kind="changes", seq=seq,
        )
        self._last_seq = seq
        self._made[path] = seq
        return rejected

    def upsert_rows(self, rows: DataFrame, note: str) -> DataFrame:
        """Write a few whole user rows back as an upsert: NULLs overwrite, new keys are inserted.

        Each row enters the change log with the time and change id of the row it
        edits and the next edit number, so it replaces that row but not a change
        made since.  The cost is the size of ``rows``, not of the store.  Returns
        the rows set aside for a NULL key.
        """
        edited = self.read(with_meta=True, keys=rows.select(*USER_KEY)).select(*USER_KEY, *META)
        stamped = rows.join(edited, USER_KEY, "left").select(
            F.col("_change_id").alias("change_id"),
            F.lit(None).cast("int").alias("batch_id"),
            F.col("_changed_at").alias("changed_at"),
            *USER_COLUMNS,
            (F.coalesce("_edit", F.lit(0)) + 1).cast("int").alias("edit"),
        )
        return self.append_changes(stamped, note=note)

    def compact(self, note: str = "compaction") -> int:
        """Fold the pending change-log entries into a new version."""
        return self.replace(self._current_rows(), note)

    def retire(self, keep: int = 1) -> DataFrame:
        """Drop the versions before the newest one, ``keep`` of them aside, and the change-log entries already folded in.

        Only folders that this object wrote are deleted.  Returns ``path, dropped`` of all that are past
        retention, so the others can be removed by whoever looks after them.
        """
        self._load()
        log = self.log().where(F.col("path").isNotNull()).select("path", "kind", "version", "seq").distinct()
        old = log.where(
            ((F.col("kind") == "version") & (F.col("version") < (self._version or 0) - keep))
            | ((F.col("kind") == "changes") & (F.col("seq") <= self._through))
        )
        past = [r["path"] for r in old.select("path").collect()]
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        rows = []
        for path in past:
            own = self._made.pop(path, None) is not None
            if own:
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(conf).delete(folder, True)
            rows.append((path, own))
        return self.spark.createDataFrame(rows, "path string, dropped boolean")
