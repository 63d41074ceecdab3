"""Hand-worked cases on small tables built in the tests, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.functions.checksums import checksum_status, digit_root_checksum
from basketry.functions.dates import major_minor
from basketry.functions.robots import mobility
from basketry.functions.text import found, search_status
from basketry.operators import joins, ranking, sampling
from basketry.operators.changes import check_bulk_keys, merge_changes, upsert_batch
from basketry.operators.filters import parse_ids
from basketry.operators.users import user_amounts, with_totals
from basketry.schemas import CITY, CONTINENT, USER_CHANGE, USER_RECORD
from basketry.sources.tables import SchemaMismatch, bind_record


def _items(*prices):
    return [(i + 1, f"Item{i}", p) for i, p in enumerate(prices)]


@pytest.fixture()
def spenders(spark):
    rows = [
        ("France", 1, "A", 30, "1", _items(100, 200)),
        ("France", 2, "B", 30, "2", _items(300)),
        ("France", 3, "C", 30, "3", _items(50)),
        ("France", 4, "D", 30, "4", []),
        ("China", 5, "E", 30, "5", _items(300)),
        ("China", 6, "F", 30, "6", _items(900)),
        ("China", 7, "G", 30, "7", _items(100, 200)),
        ("Italy", 8, "H", 30, "8", []),
        ("Italy", 9, "I", 30, "9", None),
        ("Italy", 9, "I", 30, "9", None),  # an exact repeated row
        ("Greece", 10, "J", 30, "10", _items(1999)),
        ("Greece", 11, "K", 30, "11", [(1, "Odd", None), None]),  # NULL price and NULL item
    ]
    return spark.createDataFrame(rows, USER_RECORD)


def ids(df, *extra):
    return sorted(tuple(r) for r in df.select(*extra, "id").collect())


def test_totals_count_null_lists_and_prices_as_zero(spenders):
    totals = {r["id"]: r["total_amount"] for r in with_totals(spenders).collect()}
    assert totals[4] == 0 and totals[9] == 0 and totals[11] == 0 and totals[1] == 300


def test_top_and_bottom_purchasers_keep_ties_and_zeros(spenders):
    five = spenders.where(F.col("country").isin("France", "China", "Italy"))
    costs = with_totals(five)
    assert ids(ranking.top_purchasers(costs)) == [(1,), (2,), (6,), (8,), (9,)]
    assert ids(ranking.bottom_purchasers(costs)) == [(3,), (5,), (7,)]


def test_join_back_amount_labels_with_the_aggregate_country(spenders):
    costs = with_totals(spenders.where(F.col("country").isin("France", "China", "Italy")))
    out = joins.join_back_amount(costs, ranking.country_extremes(costs))
    got = sorted((r["kind"], r["country"], r["id"]) for r in out.collect())
    assert [x for x in got if x[0] == "max" and x[1] == "France"] == [
        ("max", "France", 1), ("max", "France", 2), ("max", "France", 5), ("max", "France", 7)
    ]
    assert [x[2] for x in got if x[0] == "max" and x[1] == "Italy"] == [4, 8, 9]
    assert [x[2] for x in got if x[0] == "min" and x[1] == "China"] == [1, 2, 5, 7]


def test_top_k_counts_repeated_users_once(spenders):
    out = ranking.top_k(user_amounts(spenders), 2)
    italy = sorted((r["id"], r["rank"]) for r in out.where("country = 'Italy'").collect())
    assert italy == [(8, 1), (9, 1)]


def test_age_class_counts_whole_birthdays(spark):
    df = spark.createDataFrame(
        [(dt.date(2004, 2, 28),), (dt.date(2004, 2, 29),), (None,)], "dob date"
    )
    on = lambda d: [r[0] for r in df.select(major_minor(F.col("dob"), d)).collect()]
    assert on(dt.date(2022, 2, 28)) == ["Major", "Minor", None]
    assert on(dt.date(2022, 3, 1)) == ["Major", "Major", None]


def test_unknown_robot_type_fails_or_gives_null(spark):
    # made-up robot rows for the test
    df = spark.createDataFrame([("CR-01", "AMR"), ("CR-02", "Drone"), ("CR-03", None)], "id string, t string")
    assert [r[0] for r in df.select(mobility(F.col("t"), "null")).collect()] == ["Mobile", None, None]
    with pytest.raises(Exception, match="unknown robot type"):
        df.select(mobility(F.col("t"), "fail")).collect()


def test_placeholders_replace_a_missing_side_not_a_null_field(spark):
    # made-up rows: one match, one match with NULL fields on both sides, one row missing on either side
    cities = spark.createDataFrame([("Lind", "Norway"), (None, "Laos"), ("Sava", "norway")], CITY)
    continents = spark.createDataFrame([("Norway", "Europe", "Polar"), ("Laos", "Asia", None), ("Fiji", "Oceania", "Non-Polar")], CONTINENT)
    full = [tuple(r) for r in joins.city_continent(cities, continents, "full").collect()]
    assert sorted(full, key=repr) == sorted(
        [
            ("Lind", "Europe", "Polar"),
            (None, "Asia", None),
            ("Sava", "Unknown Continent", "Unknown Region"),
            ("Unknown City", "Oceania", "Non-Polar"),
        ],
        key=repr,
    )
    pairs = joins.record_pairs(cities, continents, "left").collect()
    assert [r["continent"] for r in pairs if r["country"] == "norway"] == [None]


def test_upsert_null_overwrites_and_conflicting_keys_are_rejected(spark, spenders):
    delta = spark.createDataFrame(
        [
            ("France", 1, "A", None, "1", _items(1)),  # NULL age must overwrite
            ("Spain", 99, "New", 40, "99", []),  # inserted key
            ("China", 5, "X", 1, "5", []),  # conflicting pair for one key
            ("China", 5, "Y", 2, "5", []),
        ],
        USER_RECORD,
    )
    merged = upsert_batch(spenders.distinct(), delta)
    rows = {(r["country"], r["id"]): r for r in merged.table.collect()}
    assert rows[("France", 1)]["age"] is None
    assert rows[("Spain", 99)]["username"] == "New"
    assert rows[("China", 5)]["username"] == "E"
    assert merged.rejected.count() == 2


def test_merge_is_last_writer_wins_and_idempotent(spark, spenders):
    t1, t2 = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 11)
    changes = spark.createDataFrame(
        [
            (1, 1, t2, "France", 1, "Late", 1, "x", []),
            (2, 2, t1, "France", 1, "Early", 2, "y", []),  # older change in a later batch
            (3, 2, t1, "France", 2, "Tie", 3, "z", []),
            (4, 2, t1, "France", 2, "TieWins", 4, "z", []),  # equal time: larger change id wins
            (4, 2, t1, "France", 2, "TieWins", 4, "z", []),  # a redelivered copy
        ],
        USER_CHANGE,
    )
    once = merge_changes(spenders, changes).table
    twice = merge_changes(once, changes).table
    got = {r["id"]: r["username"] for r in once.collect()}
    assert got[1] == "Late" and got[2] == "TieWins"
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_bulk_load_rejects_conflicting_and_null_keys(spark):
    rows = [
        ("France", 1, "A", 1, "1", []),
        ("France", 1, "A", 1, "1", []),
        ("France", 2, "A", 1, "1", []),
        ("France", 2, "B", 1, "1", []),
        (None, 3, "C", 1, "1", []),
    ]
    checked = check_bulk_keys(spark.createDataFrame(rows, USER_RECORD))
    assert [r["id"] for r in checked.table.collect()] == [1]
    assert checked.rejected.count() == 3


def test_sample_larger_than_table_returns_every_user_once(spenders):
    out = sampling.sample_exact(spenders, 1000)
    assert out.count() == 11


def test_missing_value_passes_on_a_small_table_leave_only_the_last_edit(spenders):
    edits = sampling.last_pass_edits(spenders)
    rows = edits.collect()
    assert len(rows) == 11
    assert all(r["purchases"] == [] for r in rows)
    original = {r["id"]: r for r in spenders.collect()}
    assert all(r["username"] == original[r["id"]]["username"] for r in rows)
    assert all(r["phonenumber"] == original[r["id"]]["phonenumber"] for r in rows)


@pytest.mark.parametrize(
    "text,pattern,status",
    [
        ("abababc", "ababc", "YES"),
        ("abc", "abd", "NO"),
        ("éèa", "è", "YES"),
        ("A", "abc", "invalid_input"),
        ("a b", "a", "invalid_format"),
        ("abc", "", "invalid_format"),
        ("abc\n", "a", "invalid_format"),
        (None, "a", "invalid_format"),
    ],
)
def test_validated_search_statuses(spark, text, pattern, status):
    df = spark.createDataFrame([(text, pattern)], "t string, p string")
    assert df.select(search_status(F.col("t"), F.col("p"))).first()[0] == status


def test_plain_search_finds_empty_pattern_and_keeps_null(spark):
    df = spark.createDataFrame([("abc",), (None,)], "t string")
    assert [r[0] for r in df.select(found(F.col("t"), F.lit(""))).collect()] == ["YES", None]


@pytest.mark.parametrize(
    "n,k,checksum,status",
    [
        ("148", 3, 3, "ok"),
        ("9875", 4, 8, "ok"),
        ("9", 1, 9, "ok"),
        ("0", 5, 0, "ok"),
        ("123", 0, 0, "ok"),
        ("9", 2147483647, 9, "ok"),
        ("0009" + "9" * 3000, 7, 9, "ok"),
        ("-5", 1, None, "negative_input"),
        ("5", -1, None, "negative_input"),
        ("+5", 1, None, "invalid_format"),
        (" 7", 1, None, "invalid_format"),
        ("", 1, None, "invalid_format"),
        ("1.5", 1, None, "invalid_format"),
        ("١٢", 1, None, "invalid_format"),
        (None, 1, None, "invalid_format"),
        ("5", None, None, "invalid_format"),
    ],
)
def test_digit_root_checksum(spark, n, k, checksum, status):
    df = spark.createDataFrame([(n, k)], "n string, k int")
    row = df.select(digit_root_checksum(F.col("n"), F.col("k")), checksum_status(F.col("n"), F.col("k"))).first()
    assert (row[0], row[1]) == (checksum, status)


def test_ids_that_are_not_plain_digits_are_set_aside(spark):
    df = spark.createDataFrame(
        [("000123",), ("12a",), (" 12",), ("",), (None,), ("１２",), ("1234567890123456789",)], "individual_id string"
    )
    split = parse_ids(df)
    assert [r[0] for r in split.accepted.collect()] == [123]
    assert split.rejected.count() == 6


def test_binding_refuses_missing_fields_and_narrowing(spark):
    wide = spark.createDataFrame([(1, 2)], "id bigint, age bigint")
    with pytest.raises(SchemaMismatch):
        bind_record(wide, USER_RECORD)
    ok = spark.createDataFrame([("x", 1, None, 3, None, None)], "country string, id int, username string, age int, phonenumber string, purchases array<struct<item_id:int,item_name:string,item_price:int>>")
    assert bind_record(ok, USER_RECORD).schema == USER_RECORD


def test_city_joins_on_local_records_with_repeated_cities_null_fields_and_other_spellings(spark):
    from basketry.sources.records import from_rows

    # made-up rows: a repeated city, a country spelled in another case, a NULL region
    cities = from_rows(
        spark, [("Ostra", "Peru"), ("Ostra", "Peru"), ("Melk", "peru"), (None, "Chad"), ("Ilmen", "Chad")], CITY
    )
    continents = from_rows(
        spark, [("Peru", "South America", "Non-Polar"), ("Chad", "Africa", None), ("Svalbard", "Arctic", "Polar")], CONTINENT
    )
    pairs = [(r["country"], r["city"]["city"], r["continent"]["region"]) for r in joins.record_pairs(cities, continents).collect()]
    assert sorted(pairs, key=repr) == sorted(
        [("Peru", "Ostra", "Non-Polar"), ("Peru", "Ostra", "Non-Polar"), ("Chad", None, None), ("Chad", "Ilmen", None)], key=repr
    )
    assert joins.flat_inner_join(cities, continents).count() == 4
    left = joins.record_pairs(cities, continents, "left").collect()
    assert [r["city"]["city"] for r in left if r["continent"] is None] == ["Melk"]
    right = [tuple(r) for r in joins.city_continent(cities, continents, "right").collect()]
    assert len(right) == 5 and ("Unknown City", "Arctic", "Polar") in right and (None, "Africa", None) in right


def test_filter_by_sql_text_equals_column_predicate(spenders):
    from basketry.operators.filters import keep_above, keep_where

    costs = with_totals(spenders)
    by_text = sorted(r["id"] for r in keep_where(costs, "total_amount > 100").collect())
    by_column = sorted(r["id"] for r in keep_above(costs, "total_amount", 100).collect())
    assert by_text == by_column == [1, 2, 5, 6, 7, 10]


def test_mobility_job_gives_null_or_fails_on_unknown_types_for_any_action(spark, tables):
    from basketry.plans.robots import classify_mobility

    with pytest.raises(Exception, match="unknown robot type"):
        classify_mobility(spark, tables["sf0.001"], on_unknown="fail").count()
    assert classify_mobility(spark, tables["sf0.001"]).where("mobility IS NULL").count() > 0


@pytest.mark.parametrize("via", ["batches", "rows"])
def test_record_round_trip_keeps_values_and_types(spark, via):
    from basketry.sources.records import roundtrip

    rows = [
        ("France", 1, "A", 30, "1", [(1, "X", 10), None, (3, None, None)]),
        ("France", 1, "A", 30, "1", [(1, "X", 10), None, (3, None, None)]),  # an exact repeated row
        (" france", 2, None, None, None, []),
        ("Italy", 3, "", 0, "", None),
    ]
    df = spark.createDataFrame(rows, USER_RECORD)
    back = roundtrip(df, USER_RECORD, via=via)
    assert back.schema == USER_RECORD
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
