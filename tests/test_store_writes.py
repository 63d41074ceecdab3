"""New store versions are written with every user moved once, however many changes or removals there are."""

from __future__ import annotations

import pytest

from basketry.plans import changes, store, timeline
from basketry.sources.store import UserStore
from basketry.streaming import updates


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they run on tables that are too large to be sent to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _moves(df) -> list[str]:
    """The shuffles that place whole rows for the write, one line each."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange " in line and "ENSURE_REQUIREMENTS" not in line]


def _written(monkeypatch, job, spark, folder) -> list:
    """The tables that a job writes as store versions."""
    tables, write = [], UserStore._write

    def keep(self, rows, *args, **kwargs):
        tables.append(rows)
        return write(self, rows, *args, **kwargs)

    monkeypatch.setattr(UserStore, "_write", keep)
    job(spark, folder)
    return tables


def _import(spark, folder):
    return store.import_user_store(spark, "parquet", f"{folder}/purchaselog.parquet")


JOBS = [
    (changes.apply_purchase_updates, 2),
    (changes.apply_user_removals, 2),
    (changes.sink_upsert, 2),
    (changes.repair_user_store, 2),
    (changes.store_compaction, 2),
    (timeline.restore_missing_values, 2),
    (updates.stream_spender_report, 1),
    (updates.stream_purchase_updates, 1),
    (_import, 1),
    (updates.stream_country_spend, 1),
]


@pytest.mark.parametrize("job,versions", JOBS)
def test_stored_users_move_once_for_a_version(spark, tables, no_broadcast, monkeypatch, job, versions):
    written = _written(monkeypatch, job, spark, tables["sf0.001"])
    assert len(written) == versions
    for rows in written:
        assert len(_moves(rows)) == 1
        assert "SortMergeJoin [country" not in rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [updates.stream_purchase_updates, updates.stream_country_spend])
def test_streamed_changes_without_a_key_are_set_aside_before_changes_move(spark, tables, monkeypatch, job):
    plans, quarantine = [], UserStore.quarantine

    def keep(self, rows, label, *args, **kwargs):
        if label.startswith("stream-epoch"):
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return quarantine(self, rows, label, *args, **kwargs)

    monkeypatch.setattr(UserStore, "quarantine", keep)
    job(spark, tables["sf0.001"])
    assert plans and all(plan.index("Aggregate") < plan.index("isnull(country") for plan in plans)
