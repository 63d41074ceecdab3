"""The change feed applied as a stream survives a stop and restart, and redeliveries."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pytest
import pyarrow.parquet as pq

from basketry.operators.changes import merge_changes
from basketry.plans.sampling import load_store
from basketry.sources.store import UserStore
from basketry.sources.tables import read_table, table_path
from basketry.streaming.updates import apply_change_stream, change_stream


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write_batches(source: str, folder: str, batches: list[int], tag: str) -> None:
    table = pq.read_table(source)
    for b in batches:
        part = table.filter(pc.equal(table["batch_id"], b))
        pq.write_table(part, os.path.join(folder, f"{tag}-batch{b:02d}.parquet"))


def test_restart_resumes_without_loss_or_double_apply(spark, tables, scratch):
    tables_dir = tables["sf0.01"]
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    source = table_path(tables_dir, "purchase_updates")
    store = UserStore(spark, os.path.join(scratch, "store"))
    load_store(store, read_table(spark, tables_dir, "purchaselog"))
    checkpoint = os.path.join(scratch, "checkpoint")

    _write_batches(source, feed, list(range(1, 7)), "first")
    apply_change_stream(spark, change_stream(spark, feed, "*.parquet", max_files_per_trigger=2), store, checkpoint)
    epochs_after_first = store.committed_epochs()
    assert len(epochs_after_first) == 3

    # Later batches, plus a redelivered copy of batch 3 in a new file.
    _write_batches(source, feed, list(range(7, 13)) + [3], "second")
    resumed = UserStore(spark, store.root)
    apply_change_stream(
        spark, change_stream(spark, feed, "*.parquet", max_files_per_trigger=3), resumed, checkpoint, compact_every=2
    )
    assert len(resumed.committed_epochs()) == 3 + 3
    assert resumed.pending_entries() < 2

    expected = merge_changes(read_table(spark, tables_dir, "purchaselog"), read_table(spark, tables_dir, "purchase_updates"))
    cols = ["country", "id", "username", "age", "phonenumber", "purchases"]
    assert rows(resumed.read().select(*cols)) == rows(expected.table.select(*cols))
    # Folding the change log into a version keeps the same state.
    resumed.compact()
    assert rows(UserStore(spark, store.root).read().select(*cols)) == rows(expected.table.select(*cols))
    assert not UserStore(spark, store.root).pending_changes().count()


def test_spend_survives_a_crash_between_epoch_output_and_store_commit(spark, tables, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from basketry.streaming.updates import country_spend, maintain_country_spend

    tables_dir = tables["sf0.01"]
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    _write_batches(table_path(tables_dir, "purchase_updates"), feed, list(range(1, 13)), "all")
    store = UserStore(spark, os.path.join(scratch, "store"))
    load_store(store, read_table(spark, tables_dir, "purchaselog"))
    args = (os.path.join(scratch, "spend"), os.path.join(scratch, "checkpoint"))

    original = UserStore.append_changes
    calls = {"n": 0}

    def failing_append(self, changes, epoch):
        if epoch == 1 and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("simulated loss of the driver after the epoch's spend was written")
        return original(self, changes, epoch)

    monkeypatch.setattr(UserStore, "append_changes", failing_append)
    with pytest.raises(Exception):
        maintain_country_spend(spark, change_stream(spark, feed, "*.parquet", max_files_per_trigger=4), store, *args)
    assert calls["n"] == 1
    monkeypatch.setattr(UserStore, "append_changes", original)
    restarted = UserStore(spark, store.root)
    got = maintain_country_spend(
        spark, change_stream(spark, feed, "*.parquet", max_files_per_trigger=4), restarted, *args
    )
    expected = country_spend(
        merge_changes(read_table(spark, tables_dir, "purchaselog"), read_table(spark, tables_dir, "purchase_updates")).table
    )
    assert rows(got.select("country", "users", "total_spend")) == rows(
        expected.select("country", F.col("users").cast("long"), "total_spend")
    )


def test_spender_report_stream_resumes_and_matches_the_batch_report(spark, tables, scratch):
    from pyspark.sql import functions as F

    from basketry.functions.spend import purchase_total
    from basketry.operators.ranking import top_purchasers
    from basketry.streaming.updates import maintain_spender_report

    tables_dir = tables["sf0.01"]
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    source = table_path(tables_dir, "purchase_updates")
    store = UserStore(spark, os.path.join(scratch, "store"))
    load_store(store, read_table(spark, tables_dir, "purchaselog"))
    args = (os.path.join(scratch, "report"), os.path.join(scratch, "checkpoint"))

    _write_batches(source, feed, [1, 2, 3, 4], "first")
    maintain_spender_report(spark, change_stream(spark, feed, "*.parquet", max_files_per_trigger=2), store, *args)
    _write_batches(source, feed, list(range(5, 13)), "second")
    got = maintain_spender_report(
        spark, change_stream(spark, feed, "*.parquet", max_files_per_trigger=3), UserStore(spark, store.root), *args
    )
    merged = merge_changes(read_table(spark, tables_dir, "purchaselog"), read_table(spark, tables_dir, "purchase_updates"))
    expected = top_purchasers(
        merged.table.select("country", "id", "username", purchase_total(F.col("purchases")).alias("total_amount"))
    )
    assert rows(got) == rows(expected)


def test_report_follows_top_purchasers_that_fall_rise_and_tie(spark, scratch):
    import datetime as dt

    from basketry.schemas import USER_CHANGE, USER_RECORD
    from basketry.streaming.updates import maintain_spender_report

    def user(country, number, spend):
        return (country, number, f"user{number}", 30, None, [(1, "lamp", spend)])

    # Made up for the test: (minute of the change, country, id, new total), one batch per list.
    batches = [
        [(1, "Chad", 1, 40)],  # the first report
        [(2, "Chad", 2, 90), (2, "Peru", 5, 70)],  # a new leader, and a tie with the leader
        [(3, "Chad", 2, 10), (3, "Peru", 5, 60)],  # the only leader falls below users not in the batch; one of two falls
        [(4, "Fiji", 8, 0), (1, "Peru", 4, 500)],  # a new country, and a change older than the next one of its user
        [(5, "Peru", 4, 20)],  # the last leader falls
    ]
    spends = {("Chad", 1): 50, ("Chad", 2): 30, ("Chad", 3): 35, ("Peru", 4): 70, ("Peru", 5): 5, ("Peru", 6): 60}
    store = UserStore(spark, os.path.join(scratch, "store"))
    load_store(store, spark.createDataFrame([user(*key, spend) for key, spend in spends.items()], USER_RECORD))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    for n, batch in enumerate(batches):
        changes = [(10 * n + i, n, dt.datetime(2024, 1, 1, 0, at), *user(c, k, spend)) for i, (at, c, k, spend) in enumerate(batch)]
        pq.write_table(spark.createDataFrame(changes, USER_CHANGE).toArrow(), os.path.join(feed, f"{n}.parquet"))
        report = maintain_spender_report(
            spark, change_stream(spark, feed, "*.parquet", max_files_per_trigger=1), store, f"{scratch}/report", f"{scratch}/checkpoint"
        )
        spends |= {(c, k): spend for _, c, k, spend in batch}
        best = {c: max(s for (other, _), s in spends.items() if other == c) for c, _ in spends}
        expected = {(c, k, s) for (c, k), s in spends.items() if s == best[c]}
        assert sorted((r.country, r.id, r.total_amount) for r in report.collect()) == sorted(expected)
