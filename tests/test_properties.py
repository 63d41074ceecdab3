"""Properties: partition independence, exact sizes, generator ranges, idempotent writes, bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.functions.patterns import NAME_FORMAT, PHONE_FORMAT
from basketry.operators import sampling
from basketry.plans import changes, generated, spending
from basketry.schemas import COUNTRIES, ROBOT_TYPES
from basketry.sources import generators
from basketry.sources.store import UserStore
from basketry.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sample_does_not_depend_on_partitioning(spark, tables):
    users = read_table(spark, tables["sf0.01"], "purchaselog")
    a = sampling.sample_exact(users.repartition(3), 137)
    b = sampling.sample_exact(users.repartition(17), 137)
    assert a.count() == 137
    assert rows(a.select("id")) == rows(b.select("id"))


def test_large_sample_uses_histogram_search_and_stays_exact(spark, tables, monkeypatch):
    monkeypatch.setattr(sampling, "LOCAL_LIMIT", 500)
    users = read_table(spark, tables["sf0.01"], "purchaselog")
    ids = users.select("id").distinct()
    got = sampling.sample_exact(users, 3000).select("id")
    h = sampling.keyed_hash(42, "sample", "id")
    brute = ids.orderBy(h, "id").limit(3000)
    assert rows(got) == rows(brute)


def test_generators_are_deterministic_and_in_range(spark):
    a = generators.purchase_log(spark.newSession(), 500, seed=7)
    b = generators.purchase_log(spark, 500, seed=7).repartition(5)
    assert rows(a) == rows(b)
    assert rows(a) != rows(generators.purchase_log(spark, 500, seed=8))
    assert sorted(r["id"] for r in a.select("id").collect()) == list(range(1, 501))
    bad = a.where(
        ~F.col("country").isin(COUNTRIES)
        | ~F.col("username").rlike(NAME_FORMAT)
        | ~F.col("age").between(26, 59)
        | ~F.col("phonenumber").rlike(PHONE_FORMAT)
        | ~F.size("purchases").between(2, 14)
        | F.exists("purchases", lambda x: ~x.item_price.between(10, 1999) | ~x.item_name.rlike(NAME_FORMAT))
        | ~F.forall(F.transform("purchases", lambda x, i: x.item_id == i + 1), lambda b: b)
    )
    assert bad.count() == 0


def test_camp_and_robot_generators_follow_their_formats(spark, tables):
    camp = generated.gen_camp_log(spark, tables["sf0.001"], batches=7, size=30, seed=3)
    assert camp.count() == 210
    per_batch = camp.groupBy(F.floor(F.col("row") / 30)).agg(F.countDistinct("camp_id").alias("c"))
    assert per_batch.where("c <> 1").count() == 0
    bad = camp.where(
        ~F.col("individual_id").rlike(r"\A[1-9]{12}\z")
        | ~F.col("pass_code").rlike(r"\A[A-Z][0-9]{4}\z")
        | ~F.col("date_of_birth").between("2001-01-01", "2005-12-30")
        | ~F.col("cut_off").between(75, 149)
    )
    assert bad.count() == 0
    robots = generated.gen_robots(spark, tables["sf0.001"], n=300, prefix="CRC-", seed=3)
    bad = robots.where(
        ~F.col("robot_id").rlike(r"\ACRC-[0-9]{2}\z")
        | ~F.col("robot_type").isin(ROBOT_TYPES)
        | ~F.col("universal_id").rlike(r"\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z")
    )
    assert bad.count() == 0


def test_generated_store_reads_back_with_the_record_schema(spark, tables, scratch):
    out = generated.generate_user_histories(spark, tables["sf0.001"], n=300, store_root=f"{scratch}/store")
    assert out.count() == 300
    assert out.schema == read_table(spark, tables["sf0.001"], "purchaselog").schema


def test_applying_updates_twice_changes_nothing(spark, tables, scratch):
    root = f"{scratch}/store"
    first = changes.apply_purchase_updates(spark, tables["sf0.001"], store_root=root)
    before = rows(first)
    store = UserStore(spark, root)
    version = store.current_version()
    again = changes.apply_purchase_updates(spark, tables["sf0.001"], store_root=root)
    assert store.current_version() == version
    assert rows(again) == before


def test_store_keeps_odd_country_text(spark, scratch):
    df = spark.createDataFrame(
        [(c, i, None, None, None, None) for i, c in enumerate(["Macao ", " France", "Thailand\t", "ITALY"])],
        "country string, id bigint, username string, age int, phonenumber string, "
        "purchases array<struct<item_id:int,item_name:string,item_price:int>>",
    )
    store = UserStore(spark, f"{scratch}/store")
    store.commit(df, "odd countries")
    assert sorted(r["country"] for r in store.read().collect()) == sorted(["Macao ", " France", "Thailand\t", "ITALY"])


@pytest.mark.parametrize("k", [1, 3, 10])
def test_top_k_rank_is_one_plus_strictly_larger(spark, tables, k):
    out = spending.top_k_spenders(spark, tables["sf0.01"], k)
    assert out.where(F.col("rank") > k).count() == 0
    assert out.where(F.col("rank") == 1).count() >= out.select("country").distinct().count()


def test_bulk_load_quarantines_exactly_the_conflicting_rows(spark, tables, scratch):
    import duckdb

    from basketry.plans.sampling import load_store

    path = tables["odd"]
    store = UserStore(spark, f"{scratch}/store")
    rejected = load_store(store, read_table(spark, path, "purchaselog"))
    con = duckdb.connect()
    expected = con.sql(
        f"""
        WITH d AS (SELECT DISTINCT * FROM '{path}/purchaselog.parquet')
        SELECT count(*) FROM '{path}/purchaselog.parquet'
        WHERE country IS NULL OR id IS NULL
           OR (country, id) IN (SELECT (country, id) FROM d GROUP BY country, id HAVING count(*) > 1)
        """
    ).fetchall()[0][0]
    assert rejected.count() == expected
    assert spark.read.parquet(f"{store.root}/_quarantine/bulk-load").count() == expected
    stored = store.read()
    assert stored.count() == stored.select("country", "id").distinct().count()


def test_bulk_load_quarantine_with_conflicts_and_null_keys(spark, scratch):
    from basketry.plans.sampling import load_store
    from basketry.schemas import USER_RECORD

    rows = [
        ("France", 1, "A", 1, "1", []),
        ("France", 1, "A", 1, "1", []),  # an exact copy: stored once
        ("France", 2, "A", 1, "1", []),
        ("France", 2, "B", 1, "1", None),  # differs from the row above: key 2 is rejected
        ("france", 2, "C", 1, "1", []),  # another country text: its own key
        (None, 3, "D", 1, "1", []),
        ("Italy", None, "E", 1, "1", []),
    ]
    store = UserStore(spark, f"{scratch}/store")
    rejected = load_store(store, spark.createDataFrame(rows, USER_RECORD))
    assert sorted((r["country"], r["id"]) for r in store.read().collect()) == [("France", 1), ("france", 2)]
    got = sorted((r["country"] or "", r["id"] or 0, r["username"]) for r in rejected.collect())
    assert got == [("", 3, "D"), ("France", 2, "A"), ("France", 2, "B"), ("Italy", 0, "E")]


def test_store_change_log_upserts_partial_reads_and_compaction(spark, scratch):
    from pyspark.sql import functions as F

    from basketry.schemas import USER_RECORD

    store = UserStore(spark, f"{scratch}/store")
    base = [("France", 1, "A", 30, "1", [(1, "X", 10)]), ("Italy", 2, "B", 40, "2", [])]
    store.commit(spark.createDataFrame(base, USER_RECORD), "load")
    edits = spark.createDataFrame(
        [("France", 1, None, None, "1", []), ("Spain", 3, "C", 50, "3", None)], USER_RECORD
    )
    store.upsert_rows(edits, "edits")
    assert store.pending_entries() == 1
    current = {(r["country"], r["id"]): r for r in store.read().collect()}
    assert current[("France", 1)]["username"] is None and current[("France", 1)]["purchases"] == []
    assert current[("Spain", 3)]["username"] == "C" and current[("Italy", 2)]["username"] == "B"
    only_france = store.read(keys=spark.createDataFrame([("France",)], "country string"))
    assert [r["id"] for r in only_france.collect()] == [1]
    before = sorted(map(tuple, store.read().collect()))
    store.compact()
    reopened = UserStore(spark, store.root)
    assert reopened.pending_entries() == 0
    assert sorted(map(tuple, reopened.read().collect())) == before
    assert reopened.read().where(F.col("country") == "Spain").count() == 1


def test_sizing_scales_partitions_with_input(spark):
    from basketry.session import TARGET_PARTITION_BYTES, apply_sizing, sizing_for

    assert sizing_for(100 * 1024**4)["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // TARGET_PARTITION_BYTES)
    assert sizing_for(1)["spark.sql.shuffle.partitions"] == "1"
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    applied = apply_sizing(session, 10 * 1024**3)
    assert "spark.sql.shuffle.partitions" not in applied
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    apply_sizing(session, 10 * 1024**3, override=True)
    assert session.conf.get("spark.sql.shuffle.partitions") == "40"


def test_applying_updates_through_the_change_log_equals_a_new_version(spark, tables, scratch):
    from basketry.plans.changes import apply_updates
    from basketry.plans.sampling import load_store

    path = tables["sf0.001"]
    users, updates = read_table(spark, path, "purchaselog"), read_table(spark, path, "purchase_updates")
    by_version, by_log = UserStore(spark, f"{scratch}/a"), UserStore(spark, f"{scratch}/b")
    load_store(by_version, users)
    load_store(by_log, users)
    apply_updates(by_version, updates.where("batch_id <= 6"), into="version")
    apply_updates(by_log, updates.where("batch_id <= 6"), into="log")
    apply_updates(by_log, updates, into="log")  # only batches 7-12 are still pending
    apply_updates(by_version, updates, into="version")
    assert by_log.pending_entries() == 2
    assert rows(by_log.read()) == rows(by_version.read())
    again = UserStore(spark, by_log.root)
    apply_updates(again, updates, into="log")  # nothing left to apply
    assert again.pending_entries() == 2 and rows(again.read()) == rows(by_version.read())


def test_command_line_runs_a_job_into_a_new_folder(spark, tables, scratch, capsys):
    from basketry.cli import jobs, main

    assert main(["--list"]) == 0
    listed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(jobs()) and "top_purchasers" in listed
    out = f"{scratch}/top"
    assert main(["top_purchasers", tables["sf0.001"], out]) == 0
    from basketry.plans.spending import top_purchasers

    assert rows(spark.read.parquet(out)) == rows(top_purchasers(spark, tables["sf0.001"]))
