"""Plan checks: filters reach the scan, nested columns are pruned, no Python in the hot path."""

from __future__ import annotations

from basketry.operators.ranking import largest_totals
from basketry.plans import camp, spending, store, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_is_pushed_into_the_scan(spark, tables):
    p = plan(store.filter_in(spark, tables["sf0.01"]))
    assert "PushedFilters: [In(country" in p


def test_totals_read_only_the_price_field(spark, tables):
    p = plan(spending.agg_max_spend(spark, tables["sf0.01"]))
    assert "ReadSchema: struct<country:string,purchases:array<struct<item_price:int>>>" in p


def test_top_k_limits_rows_before_the_shuffle(spark, tables):
    p = plan(largest_totals(spending.purchase_totals(spark, tables["sf0.01"]), 3))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_top_purchasers_broadcast_the_country_maxima(spark, tables):
    p = plan(spending.top_purchasers(spark, tables["sf0.01"]))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p


def test_no_python_evaluation_in_batch_queries(spark, tables):
    for job in [spending.top_purchasers, store.validate_user_store, text.digit_root_checksum, camp.camp_log_job]:
        p = plan(job(spark, tables["sf0.01"]))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_threshold_filter_is_pushed_down(spark, tables):
    p = plan(camp.filter_compare(spark, tables["sf0.01"]))
    assert "GreaterThan(cut_off,100)" in p


def test_country_predicate_prunes_store_partitions(spark, tables, scratch):
    from pyspark.sql import functions as F

    from basketry.plans.sampling import load_store
    from basketry.sources.store import UserStore
    from basketry.sources.tables import read_table

    store = UserStore(spark, f"{scratch}/store")
    load_store(store, read_table(spark, tables["sf0.001"], "purchaselog"))
    import re

    p = plan(store.read().where(F.col("country") == "France"))
    filters = re.findall(r"PartitionFilters: \[[^\]]*\]", p)
    assert filters and "= France)" in filters[0]


def test_no_job_plans_a_cross_join_or_python_evaluation(spark, tables):
    from test_oracles import CASES

    round_trips = {"convert_roundtrip", "robot_record_conversions"}
    for job, _ in CASES:
        p = plan(job(spark, tables["sf0.001"]))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, job.__name__
        if job.__name__ not in round_trips:
            assert "EvalPython" not in p and "ExistingRDD" not in p, job.__name__


def test_keyed_store_reads_push_the_id_filter(spark, tables, scratch):
    from pyspark.sql import functions as F

    from basketry.plans.sampling import load_store
    from basketry.sources.store import UserStore
    from basketry.sources.tables import read_table

    store = UserStore(spark, f"{scratch}/store")
    load_store(store, read_table(spark, tables["sf0.001"], "purchaselog"))
    p = plan(store.read().where((F.col("country") == "France") & (F.col("id") == 7)))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,7)]" in p
