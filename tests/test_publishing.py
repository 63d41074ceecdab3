"""Tables and reports in the catalog: complete copies, replaced by a new run, and never at a managed table's cost."""

from __future__ import annotations

import pytest

from basketry.plans.publishing import TABLES, migrate_tables, publish_reports
from basketry.sources.catalog import fingerprint, publish
from helpers import duck, rows_key


def expected_counts(path: str) -> list[tuple]:
    con = duck(path)
    rows = []
    for table in TABLES:
        for column, *_ in con.sql(f"DESCRIBE {table}").fetchall():
            one = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
            rows.append((table, column, *con.sql(one).fetchall()[0]))
    return rows


@pytest.mark.parametrize("scale, source", [("sf0.001", "orc"), ("odd", "orc"), ("odd", "json")])
def test_every_column_is_counted_on_the_copies(spark, tables, scale, source):
    found = migrate_tables(spark, tables[scale], source)
    assert rows_key(found.collect()) == rows_key(expected_counts(tables[scale]))
    assert spark.table("robots").count() == spark.read.parquet(f"{tables[scale]}/robots.parquet").count()


def test_reports_are_tables_and_a_new_run_replaces_them(spark, tables):
    for scale in ("sf0.001", "odd"):
        listed = {r.report: r.rows for r in publish_reports(spark, tables[scale]).collect()}
        assert len(listed) == 12
        assert {name: spark.table(name).count() for name in listed} == listed


def test_a_managed_table_is_not_replaced(spark, scratch, monkeypatch):
    managed = type("Table", (), {"tableType": "MANAGED"})()
    monkeypatch.setattr(type(spark.catalog), "tableExists", lambda self, name: True)
    monkeypatch.setattr(type(spark.catalog), "getTable", lambda self, name: managed)
    with pytest.raises(ValueError, match="managed"):
        publish(spark.range(3), "numbers", f"{scratch}/numbers")


def test_a_view_of_the_same_name_is_left_alone(spark, scratch):
    spark.range(5).createOrReplaceTempView("numbers")
    for n in (3, 4):
        assert publish(spark.range(n), "numbers", f"{scratch}/numbers{n}").count() == n
    assert spark.table("numbers").count() == 5
    spark.catalog.dropTempView("numbers")
    assert spark.table("numbers").count() == 4


def test_a_fingerprint_tells_nulls_and_microseconds_apart(spark):
    make = lambda row: fingerprint(spark.sql(f"SELECT {row}"))
    assert make("null a, 'x' b") != make("'x' a, null b")
    assert make("array(1, null) a") != make("array(null, 1) a")
    assert make("timestamp'2026-01-01 00:00:00.000001' a") != make("timestamp'2026-01-01 00:00:00.000002' a")
