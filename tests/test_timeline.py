"""Removals that last, sessions, retention, imports and file layout on small or given tables."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators import timeline
from basketry.plans import changes, spending, store as store_jobs
from basketry.plans.sampling import load_store
from basketry.schemas import USER_CHANGE, USER_RECORD, USER_REMOVAL
from basketry.sources.store import UserStore
from basketry.sources.tables import FORMAT_SETTING
from basketry.streaming.updates import removals_without_return

from helpers import rows_key


def _at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def _change(number, at, user, name="N"):
    return (number, 1, at, "Peru", user, name, 1, "1", [])


def test_removed_users_stay_removed_in_every_later_job(spark, scratch):
    # made-up users: 1 is removed for good, 2 changes afterwards, 3 is never removed
    store = UserStore(spark, f"{scratch}/store", fresh=True)
    load_store(store, spark.createDataFrame([("Peru", i, "Old", 1, "1", []) for i in (1, 2, 3)], USER_RECORD))
    removals = spark.createDataFrame([(1, _at(5), "Peru", 1), (2, _at(5), "Peru", 2)], USER_REMOVAL)
    feed = spark.createDataFrame([_change(1, _at(4), 1), _change(2, _at(6), 2, "Back"), _change(3, _at(4), 3)], USER_CHANGE)
    store.record_removals(removals)
    store.commit(store.read(with_meta=True), "removals")
    names = lambda s: {r["id"]: r["username"] for r in s.read().collect()}
    assert names(store) == {3: "Old"}
    changes.apply_updates(store, feed, into="log")
    assert names(store) == {2: "Back", 3: "N"}
    store.compact()
    again = UserStore(spark, store.root)
    changes.apply_updates(again, spark.createDataFrame([_change(9, _at(3), 1, "Late")], USER_CHANGE))
    assert names(again) == {2: "Back", 3: "N"}


def test_older_changes_do_not_bring_removed_users_back(spark, tables, scratch):
    path, root = tables["sf0.001"], f"{scratch}/store"
    removed = rows_key(changes.apply_user_removals(spark, path, store_root=root).collect())
    assert rows_key(changes.apply_purchase_updates(spark, path, store_root=root).collect()) == removed


def test_retention_drops_only_what_the_same_run_wrote(spark, scratch):
    users = spark.createDataFrame([("Peru", 1, "A", 1, "1", [])], USER_RECORD)
    first = UserStore(spark, f"{scratch}/store", fresh=True)
    load_store(first, users)
    later = UserStore(spark, first.root)
    later.append_changes(spark.createDataFrame([_change(1, _at(1), 1)], USER_CHANGE), epoch=0)
    for _ in range(3):
        later.compact()
    past = {r["path"].rsplit("/", 1)[1]: r["dropped"] for r in later.retire(keep=1).collect()}
    assert past == {"v000001": False, "v000002": True, "seq=0": True}
    assert [r["username"] for r in UserStore(spark, first.root).read().collect()] == ["N"]
    assert later.read(version=3).count() == 1 and later.read(version=1).count() == 1


def test_changes_exactly_a_gap_apart_are_one_session(spark):
    feed = [_change(1, _at(1), 1), _change(2, _at(2), 1), _change(3, _at(3) + dt.timedelta(seconds=1), 1), _change(3, _at(3) + dt.timedelta(seconds=1), 1)]
    got = timeline.change_sessions(spark.createDataFrame(feed, USER_CHANGE), 24).collect()
    assert sorted(r["changes"] for r in got) == [1, 2]


@pytest.mark.parametrize("seconds,returned", [(0, False), (1, True), (2 * 86_400, True), (2 * 86_400 + 1, False), (-5, False)])
def test_a_return_counts_up_to_the_last_second(spark, seconds, returned):
    for hour in (0, 7, 23):
        removal = spark.createDataFrame([(1, _at(10, hour), "Peru", 1)] * 2, USER_REMOVAL)
        feed = spark.createDataFrame([_change(1, _at(10, hour) + dt.timedelta(seconds=seconds), 1)], USER_CHANGE)
        assert removals_without_return(removal, feed, days=2).count() == (not returned)


@pytest.mark.parametrize("fmt", ["json", "orc", "parquet"])
def test_users_come_through_any_format_unchanged(spark, scratch, fmt):
    # made-up values that text formats tend to lose
    rows = [
        ("Peru", 1, " a\tb\nc ", None, "", [(1, "É ", 5), None, (None, None, None)]), ("Peru", 1, " a\tb\nc ", None, "", [(1, "É ", 5), None, (None, None, None)]),
        (" peru", 2, None, 3, None, []), ("Chad", 3, "", 0, "\\\"", None),
    ]
    df = spark.createDataFrame(rows, USER_RECORD)
    df.select("id", "purchases", "country", "phonenumber", "username", "age", df["id"].alias("more")).write.format(fmt).save(f"{scratch}/source")
    got = store_jobs.import_user_store(spark, fmt, f"{scratch}/source", store_root=f"{scratch}/store")
    assert rows_key(got.collect()) == rows_key(df.distinct().collect())


def test_jobs_read_tables_of_another_format(spark, tables, scratch):
    expected = rows_key(spending.top_purchasers(spark, tables["sf0.001"]).collect())
    spark.read.parquet(f"{tables['sf0.001']}/purchaselog.parquet").write.orc(f"{scratch}/purchaselog.orc")
    spark.conf.set(FORMAT_SETTING, "orc")
    try:
        assert rows_key(spending.top_purchasers(spark, scratch).collect()) == expected
    finally:
        spark.conf.unset(FORMAT_SETTING)


def test_filters_on_either_column_skip_most_files(spark, tables, scratch):
    files = store_jobs.store_by_two_columns(spark, tables["sf0.01"], path=f"{scratch}/laid-out").collect()
    users = spark.read.parquet(f"{scratch}/laid-out")
    assert sum(f["rows"] for f in files) == users.count() == store_jobs.users(spark, tables["sf0.01"]).distinct().count()
    for column in ("id", "total_spend"):
        picked = [r[0] for r in users.select(column).orderBy("username", "id").limit(50).collect()]
        read = [sum(f[f"min_{column}"] <= value <= f[f"max_{column}"] for f in files) for value in picked]
        assert sum(read) / len(read) < len(files) / 3
