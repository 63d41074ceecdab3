"""Connected components against a plain walk through the graph, with and without nodes that count as frequent."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketry.llm import components


def roots(pairs):
    """The smallest node that each node reaches."""
    near = {}
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


@pytest.mark.parametrize("frequent", [0.5, 12, 10_000])
def test_components_of_hubs_chains_and_odd_links(spark, monkeypatch, frequent):
    monkeypatch.setattr(components, "FREQUENT", frequent)
    pick = random.Random(5)
    hub = [(500, 500 + i) for i in range(1, 200)] + [(i, 500) for i in range(480, 490)]
    chain = [(i, i + 1) for i in range(1000, 1060)]
    loose = [(pick.randrange(2000, 2300), pick.randrange(2000, 2300)) for _ in range(130)]
    pairs = [*hub, *chain, *loose, *hub[:20], (7, 7), (None, 3), (4, None), (-9, -8)]
    found = components.connected_components(spark, spark.createDataFrame(pairs, "x long, y long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == roots(pairs)


def test_no_links_give_no_components(spark):
    assert components.connected_components(spark, spark.createDataFrame([], "x long, y long")).count() == 0


def test_facts_of_frequent_and_rare_keys_reach_all_their_rows(spark, monkeypatch):
    monkeypatch.setattr(components, "FREQUENT", 4)
    rows = spark.createDataFrame([(1, i) for i in range(90)] + [(k, 0) for k in range(2, 12)], "k long, v long")
    facts = rows.groupBy("k").agg(F.sum("v").alias("s"), F.count("*").alias("n"))
    got = components.join_facts(rows, facts, "k", 100).collect()
    assert sorted((r.k, r.v, r.s) for r in got) == sorted([(1, i, 4005) for i in range(90)] + [(k, 0, 0) for k in range(2, 12)])
