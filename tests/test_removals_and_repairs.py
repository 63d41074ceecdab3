"""Worked examples of user removals, value repairs and item pairs, with rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from basketry.plans.changes import apply_user_removals, repair_user_store
from basketry.schemas import USER_CHANGE, USER_RECORD
from basketry.sources.store import UserStore

REMOVAL = "removal_id long, removed_at timestamp, country string, id long"


def user(country, id_, name="Ana", phone="111-222-3333", items=("Lamp",)):
    return (country, id_, name, 30, phone, [(i, item, 10) for i, item in enumerate(items, 1)])


def test_the_latest_event_decides_and_a_removal_wins_ties(spark, scratch):
    day = lambda n: dt.datetime(2026, 3, n)
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    write([user("Italy", i) for i in (1, 2, 3, 4)], USER_RECORD, "purchaselog")
    write([(c, 1, day(d), *user("Italy", i, "New")) for c, d, i in [(1, 5, 1), (2, 5, 2), (3, 5, 3), (4, 5, 5)]], USER_CHANGE, "purchase_updates")
    write([(1, day(4), "Italy", 1), (2, day(5), "Italy", 2), (3, day(6), "Italy", 3), (3, day(6), "Italy", 3), (4, day(1), "Italy", 4), (5, day(9), "Peru", 5)], REMOVAL, "user_removals")
    for _ in range(2):  # delivered again, nothing changes
        left = apply_user_removals(spark, scratch, f"{scratch}/store")
        assert {r.id: r.username for r in left.collect()} == {1: "New", 5: "New"}


def test_only_miswritten_values_are_repaired(spark, scratch):
    rows = [
        user(" france\t", 1, " aNNA b", "(111) 222-3333"), user("Francia", 2, "mARIA\n", "111-222-3339"),
        user("ITALY", 3, "Zoé", None), user("Italy", 4, None, "1112223333"), user("spain", 5), user("Spain", 5, "Other"),
    ]
    spark.createDataFrame(rows, USER_RECORD).write.parquet(f"{scratch}/purchaselog.parquet")
    found = {(r.country, r.id, r.username, r.phonenumber, r.repaired) for r in repair_user_store(spark, scratch, f"{scratch}/store").collect()}
    assert found == {
        ("France", 1, " aNNA b", "111-222-3333", True), ("Francia", 2, "Maria", "111-222-3339", True), ("Italy", 3, "Zoé", None, True),
        ("Italy", 4, None, "111-222-3333", True), ("Spain", 5, "Ana", "111-222-3333", True), ("Spain", 5, "Other", "111-222-3333", False),
    }
    stored = UserStore(spark, f"{scratch}/store").read()
    assert sorted((r.country, r.id) for r in stored.collect()) == [("France", 1), ("Francia", 2), ("Italy", 3), ("Italy", 4)]
    assert spark.read.parquet(f"{scratch}/store/_quarantine/repairs").count() == 2  # two users claim one key
