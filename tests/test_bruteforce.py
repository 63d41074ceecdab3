"""Random small tables checked against plain-Python brute-force answers."""

from __future__ import annotations

import datetime as dt
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.functions.checksums import checksum_status, digit_root_checksum
from basketry.functions.text import search_status
from basketry.operators import ranking, sampling
from basketry.operators.changes import merge_changes
from basketry.operators.users import with_totals
from basketry.schemas import USER_CHANGE, USER_RECORD

SETTINGS = settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

countries = st.sampled_from(["France", "france", "Italy", " Italy"])
prices = st.lists(st.one_of(st.none(), st.integers(0, 50)), max_size=3)
users = st.lists(
    st.tuples(countries, st.integers(1, 40), prices, st.integers(1, 3)), min_size=1, max_size=25
)


def _user_rows(spec):
    rows, seen = [], set()
    for country, uid, plist, copies in spec:
        if uid in seen:  # one row (and its copies) per id, as in the store
            continue
        seen.add(uid)
        items = None if plist == [] and uid % 2 else [(i + 1, "x", p) for i, p in enumerate(plist)]
        rows.extend([(country, uid, "u", 30, "p", items)] * copies)
    return rows


def _total(items):
    return sum(p or 0 for _, _, p in items) if items else 0


@SETTINGS
@given(spec=users, k=st.integers(1, 4))
def test_top_k_matches_brute_force(spark, spec, k):
    rows = _user_rows(spec)
    df = spark.createDataFrame(rows, USER_RECORD)
    costs = with_totals(df).select("country", "id", "total_amount")
    got = sorted((r["country"], r["id"], r["rank"]) for r in ranking.top_k(costs, k).collect())
    distinct = {(c, i): _total(items) for c, i, _, _, _, items in rows}
    expected = []
    for (c, i), t in distinct.items():
        rank = 1 + sum(1 for (c2, _), t2 in distinct.items() if c2 == c and t2 > t)
        if rank <= k:
            expected.append((c, i, rank))
    assert got == sorted(expected)


@SETTINGS
@given(spec=users)
def test_top_and_bottom_purchasers_match_brute_force(spark, spec):
    rows = _user_rows(spec)
    costs = with_totals(spark.createDataFrame(rows, USER_RECORD))
    distinct = {(c, i): _total(items) for c, i, _, _, _, items in rows}
    top = sorted((r["country"], r["id"]) for r in ranking.top_purchasers(costs).collect())
    bottom = sorted((r["country"], r["id"]) for r in ranking.bottom_purchasers(costs).collect())
    by_country: dict = {}
    for (c, i), t in distinct.items():
        by_country.setdefault(c, []).append((i, t))
    exp_top, exp_bottom = [], []
    for c, members in by_country.items():
        best = max(t for _, t in members)
        exp_top += [(c, i) for i, t in members if t == best]
        positive = [t for _, t in members if t > 0]
        if positive:
            exp_bottom += [(c, i) for i, t in members if t == min(positive)]
    assert top == sorted(exp_top) and bottom == sorted(exp_bottom)


changes = st.lists(
    st.tuples(
        st.integers(1, 30),  # change id
        st.integers(0, 3),  # hour
        st.sampled_from(["France", "Italy"]),
        st.integers(1, 6),  # user id
        st.one_of(st.none(), st.text("ab", max_size=2)),
    ),
    max_size=20,
)


@SETTINGS
@given(spec=changes)
def test_merge_matches_last_writer_wins(spark, spec):
    base = [("France", i, f"b{i}", 30, None, []) for i in range(1, 4)]
    by_id = {}
    for cid, hour, country, uid, name in spec:
        by_id.setdefault(cid, (cid, 1, dt.datetime(2026, 3, 1, hour), country, uid, name, None, None, None))
    change_rows = list(by_id.values())
    rows = change_rows + change_rows[:3]  # redelivered copies
    merged = merge_changes(
        spark.createDataFrame(base, USER_RECORD), spark.createDataFrame(rows, USER_CHANGE)
    ).table
    got = sorted((r["country"], r["id"], r["username"]) for r in merged.collect())
    expected = {(c, i): n for c, i, n, _, _, _ in base}
    best: dict = {}
    for cid, _, at, country, uid, name, *_ in change_rows:
        key = (country, uid)
        if key not in best or (at, cid) > best[key][0]:
            best[key] = ((at, cid), name)
    for key, (_, name) in best.items():
        expected[key] = name
    assert got == sorted((c, i, n) for (c, i), n in expected.items())


def _h(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16)


@SETTINGS
@given(ids=st.lists(st.integers(0, 500), min_size=1, max_size=60), n=st.integers(0, 70), seed=st.integers(0, 99))
def test_hash_sample_matches_sorting_everything(spark, ids, n, seed):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    cutoff = sampling.hash_cutoff(df, n, seed, "sample")
    got = sorted(r["id"] for r in df.where(sampling.is_picked(seed, "sample", cutoff)).distinct().collect())
    expected = sorted(sorted(set(ids), key=lambda i: (_h(f"{seed}:sample:{i}"), i))[:n])
    assert got == expected


@SETTINGS
@given(n=st.text("0123456789", min_size=1, max_size=12), k=st.integers(0, 60))
def test_checksum_matches_repeated_number(spark, n, k):
    df = spark.createDataFrame([(n, k)], "n string, k int")
    got = df.select(digit_root_checksum(F.col("n"), F.col("k"))).first()[0]
    value = int(n * k) if k else 0
    expected = 0 if value == 0 else 1 + (value - 1) % 9
    assert got == expected


@SETTINGS
@given(text=st.one_of(st.none(), st.text("abé A\n", max_size=6)), pattern=st.one_of(st.none(), st.text("abé A", max_size=3)))
def test_search_status_matches_python(spark, text, pattern):
    df = spark.createDataFrame([(text, pattern)], "t string, p string")
    got = df.select(search_status(F.col("t"), F.col("p"))).first()[0]

    def bad(s):
        return s == "" or not all(ch.isalpha() and ch.islower() for ch in s)

    if text is None or pattern is None:
        expected = "invalid_format"
    elif len(pattern) > len(text):
        expected = "invalid_input"
    elif bad(text) or bad(pattern):
        expected = "invalid_format"
    else:
        expected = "YES" if pattern in text else "NO"
    assert got == expected


def test_checksum_status_strings(spark):
    df = spark.createDataFrame([("-0", 1), ("--1", 1), ("-", 1)], "n string, k int")
    assert [r[0] for r in df.select(checksum_status(F.col("n"), F.col("k"))).collect()] == [
        "negative_input", "invalid_format", "invalid_format"
    ]


@SETTINGS
@given(
    spec=st.lists(
        st.tuples(st.integers(1, 40), st.integers(0, 5), st.integers(0, 3), st.sampled_from([1, 2])),
        max_size=30,
    ),
    with_base=st.booleans(),
)
def test_history_matches_a_per_key_sort(spark, spec, with_base):
    from basketry.operators.changes import change_history

    # One hot key (id 1) gets most changes, spread over a few hours with equal times.
    base = [("France", 1, "b", 30, None, [])] if with_base else []
    by_id = {}
    for cid, hour, minute, uid in spec:
        at = dt.datetime(2026, 3, 1, hour, minute)
        by_id.setdefault(cid, (cid, 1, at, "France", uid, f"c{cid}", None, None, None))
    change_rows = list(by_id.values())
    rows = change_rows + change_rows[:2]
    out = change_history(
        spark.createDataFrame(base, USER_RECORD), spark.createDataFrame(rows, USER_CHANGE)
    ).collect()
    got = sorted((r["id"], r["version"], r["change_id"], r["valid_from"], r["valid_to"], r["is_current"]) for r in out)
    expected = []
    for uid in sorted({r[4] for r in change_rows} | ({1} if with_base else set())):
        seq = [(None, None)] if (with_base and uid == 1) else []
        seq += sorted((r[2], r[0]) for r in change_rows if r[4] == uid)
        for i, (at, cid) in enumerate(seq):
            nxt = seq[i + 1][0] if i + 1 < len(seq) else None
            expected.append((uid, i + 1, cid, at, nxt, i + 1 == len(seq)))
    assert got == sorted(expected, key=lambda x: (x[0], x[1]))


country_texts = st.sampled_from(["France", "Japan", "japan", "Chile", None])


@SETTINGS
@given(
    cities=st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["Paris", "Tokyo", "Lima"])), country_texts), max_size=8),
    continents=st.lists(
        st.tuples(st.sampled_from(["France", "Japan", "Peru", "Chile"]), st.sampled_from(["Europe", "Asia"]),
                  st.one_of(st.none(), st.just("Non-Polar"))),
        max_size=4, unique_by=lambda t: t[0],
    ),
    how=st.sampled_from(["inner", "left", "right", "full"]),
)
def test_placeholder_joins_match_brute_force(spark, cities, continents, how):
    from basketry.operators.joins import city_continent
    from basketry.schemas import CITY, CONTINENT

    got = city_continent(spark.createDataFrame(cities, CITY), spark.createDataFrame(continents, CONTINENT), how)
    expected = []
    for city, country in cities:
        matches = [k for k in continents if country is not None and k[0] == country]
        expected += [(city, k[1], k[2]) for k in matches]
        if not matches and how in ("left", "full"):
            expected.append((city, "Unknown Continent", "Unknown Region"))
    if how in ("right", "full"):
        for k in continents:
            if not any(c == k[0] for _, c in cities):
                expected.append(("Unknown City", k[1], k[2]))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


@SETTINGS
@given(
    base_ids=st.sets(st.integers(1, 8), max_size=6),
    delta=st.lists(st.tuples(st.integers(1, 10), st.sampled_from(["x", "y", None])), max_size=10),
)
def test_one_batch_upsert_matches_brute_force(spark, base_ids, delta):
    from basketry.operators.changes import upsert_batch

    base = [("France", i, f"b{i}", 30, None, []) for i in sorted(base_ids)]
    rows = [("France", i, name, 30, None, []) for i, name in delta]
    merged = upsert_batch(spark.createDataFrame(base, USER_RECORD), spark.createDataFrame(rows, USER_RECORD))
    got = sorted((r["id"], r["username"]) for r in merged.table.collect())
    names: dict = {}
    for i, name in delta:
        names.setdefault(i, set()).add(name)
    expected = {i: f"b{i}" for i in base_ids}
    for i, values in names.items():
        if len(values) == 1:
            expected[i] = next(iter(values))
    assert got == sorted(expected.items(), key=lambda x: x[0])
    conflicted = sorted(i for i, values in names.items() if len(values) > 1)
    assert sorted({r["id"] for r in merged.rejected.collect()}) == conflicted


def test_small_join_sides_leave_nothing_cached(spark, tables):
    from basketry.plans.spending import top_k_spenders

    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = cached()
    assert top_k_spenders(spark, tables["sf0.001"]).count() > 0
    assert cached() == before
