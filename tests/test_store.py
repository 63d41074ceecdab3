"""The user store under shared use: late rows, edits, several writers, odd countries, interrupted loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.plans.changes import apply_updates
from basketry.plans.sampling import load_store
from basketry.schemas import USER_CHANGE, USER_RECORD
from basketry.sources.store import UserStore
from basketry.streaming.updates import apply_change_stream, table_stream


def user(country, id_, name):
    return (country, id_, name, 30, "111-222-3333", [(1, "Lamp", 10)])


def change(change_id, batch, day, country, id_, name):
    return (change_id, batch, dt.datetime(2026, 3, day), *user(country, id_, name))


def names(df):
    return {(r.country, r.id): r.username for r in df.select("country", "id", "username").collect()}


@pytest.fixture()
def store(spark, scratch):
    store = UserStore(spark, f"{scratch}/store")
    load_store(store, spark.createDataFrame([user("France", 1, "Ana"), user("France", 2, "Bo"), user("", 3, "Cy")], USER_RECORD))
    return store


def test_an_empty_country_is_stored_as_given(spark, store, scratch):
    assert names(store.read())["", 3] == "Cy"
    assert spark.read.schema(USER_RECORD).parquet(f"{scratch}/store/_quarantine/bulk-load").count() == 0


def test_rows_that_arrive_later_under_a_known_batch_are_merged(spark, store):
    first = [change(1, 5, 2, "France", 1, "Ann")]
    late = [change(2, 5, 3, "France", 2, "Bob"), change(3, 5, 1, "France", 1, "Old")]
    for rows in (first, late, late, first + late):
        apply_updates(store, spark.createDataFrame(rows, USER_CHANGE))
    assert names(store.read()) == {("France", 1): "Ann", ("France", 2): "Bob", ("", 3): "Cy"}


def test_an_edit_replaces_its_row_but_not_changes_delivered_later(spark, store):
    apply_updates(store, spark.createDataFrame([change(1, 1, 2, "France", 1, "Ann")], USER_CHANGE), into="log")
    for _ in range(2):
        store.upsert_rows(store.read().where("id in (1, 2)").withColumn("username", F.concat("username", F.lit("!"))), "edit")
    assert names(store.read()) == {("France", 1): "Ann!!", ("France", 2): "Bo!!", ("", 3): "Cy"}
    apply_updates(store, spark.createDataFrame([change(2, 2, 3, "France", 1, "Anne")], USER_CHANGE))
    assert names(store.read()) == {("France", 1): "Anne", ("France", 2): "Bo!!", ("", 3): "Cy"}


def test_a_second_writer_cannot_overwrite_a_logged_entry(spark, store):
    other = UserStore(spark, store.root)
    other.read()
    store.append_changes(spark.createDataFrame([change(1, 1, 2, "France", 1, "Ann")], USER_CHANGE))
    with pytest.raises(RuntimeError, match="another writer"):
        other.append_changes(spark.createDataFrame([change(2, 1, 2, "France", 1, "Zoe")], USER_CHANGE))
    assert names(UserStore(spark, store.root).read())["France", 1] == "Ann"


def test_a_feed_stored_as_a_folder_is_streamed_whole(spark, store, scratch):
    rows = [change(i, 1, 2, "Italy", i, f"User{i}") for i in range(1, 9)]
    spark.createDataFrame(rows, USER_CHANGE).repartition(4).write.parquet(f"{scratch}/tables/purchase_updates.parquet")
    apply_change_stream(spark, table_stream(spark, f"{scratch}/tables", "purchase_updates"), store, f"{scratch}/checkpoint")
    assert store.read().where("country = 'Italy'").count() == 8


def test_a_small_change_set_leaves_the_store_unshuffled(spark, store):
    from basketry.operators.changes import merge_changes

    changes = spark.createDataFrame([change(1, 1, 2, "France", 1, "Ann")], USER_CHANGE)
    stored = store.read(with_meta=True)
    plan = merge_changes(stored, F.broadcast(changes), keyed=True).table._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "Join LeftOuter" in plan
    aggregated = [line for line in plan.splitlines() if "Aggregate" in line]
    assert len(aggregated) == 3  # the winners among the changes, once for each use, never the store
