"""Ranked search, approximate neighbours and the conversation trie against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from basketry.llm import conversation_trie, one_bit_codes, ranked_search
from pyspark.sql import functions as F

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranking(docs, items, k):
    terms = [(i, Counter(_TERM.findall((t or "").translate(_LOWER)))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    df = Counter(w for _, c in terms for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in terms:
            if not c:
                continue
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
                for w in set(_TERM.findall((text or "").translate(_LOWER))) if w in c
            )
            scores.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k]) if score < 0]
    return sorted(out, key=repr)


def test_ranked_search_matches_scoring_every_document(spark):
    draw = np.random.default_rng(4)
    words = np.array([f"W{i}É" if i % 9 == 0 else f"w{i}" for i in range(120)])
    often = 1 / np.arange(1, 121) / sum(1 / np.arange(1, 121))
    # made-up texts; some equal, so that scores tie
    docs = [(i, " ".join(draw.choice(words, int(draw.integers(0, 60)), p=often))) for i in range(900)]
    docs += [(2000 + i, docs[i][1]) for i in range(0, 200, 3)] + [(3000, None), (3001, "..."), (3002, "w5 " * 30_000), (None, "w1 w2"), (7, docs[7][1])]
    items = [(i, " ".join(draw.choice(words, 12))) for i in range(12)] + [(50, None), (51, "unknown"), (52, "w0-W0é"), (1, "w3 w110")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash"))
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(0))
    for partitions, size in ((1, 1 << 20), (7, 200)):
        got = ranked_search.ranked_search(spark, table.repartition(partitions), asked, k=10, query_bytes=size)
        assert sorted(map(tuple, got.collect()), key=repr) == plain_ranking(docs, items, 10)
    assert ranked_search.ranked_search(spark, table.limit(0), asked).count() == 0
    assert ranked_search.ranked_search(spark, table, asked.limit(0)).count() == 0


def test_search_rejects_most_documents_unseen():
    draw = np.random.default_rng(1)
    texts = [b"common " * int(draw.integers(1, 4)) + (b"rare " if i % 500 == 0 else b"") + b"x " * 20 for i in range(5000)]
    row = ranked_search.shard_of(np.arange(5000), texts, {b"common": 0, b"rare": 1})
    row |= {name: row[name].astype(kind).tobytes() for name, kind in ranked_search._TYPES.items()}
    shard = ranked_search.Shard(row, row["n_docs"], row["n_terms"])
    terms, weights = np.array([0, 1]), np.array([10, 5000])
    docs, scores = shard.search(terms, weights, 1, 5)
    unpacked = []
    add = shard.add
    shard.add = lambda score, blocks, weight: (unpacked.append(len(blocks)), add(score, blocks, weight))
    again, same = shard.search(terms, weights, int(scores.min()), 5)
    assert set(again) <= set(docs) and max(same) == max(scores)
    assert sum(unpacked) < 2 * len(set(docs // ranked_search.BLOCK_DOCUMENTS) | set(range(0, 5000, 500))) + 2


def test_nearest_vectors_are_found_with_exact_scores(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(draw.normal(size=(3000, 32)).astype(np.float32))]
    rows += [(5000 + i, rows[40][1]) for i in range(300)]  # many copies: ties go to the smaller id
    odd = [(9000, None), (9001, [None] * 32), (9002, [math.nan] * 32), (9003, [0.0] * 32), (9004, []), (9005, [1.0, 2.0]), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("query", F.lit("clash"))
    queries = table.where("vec_id % 20 = 0 or vec_id > 8999")
    matrix, ids = np.array([v for _, v in rows]), np.array([i for i, _ in rows])
    found, hits, wanted = defaultdict(list), 0, 0
    for r in one_bit_codes.nearest(spark, table, queries, shard_vectors=700, block_queries=60).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert set(found) == {i for i in ids if i % 20 == 0}
    for i, got in found.items():
        own = np.flatnonzero(ids == i)[0]
        scores = matrix @ matrix[own]
        scores[own] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:20]]
        assert [r for r, _, _ in got] == list(range(1, 21))
        assert np.allclose([s for _, _, s in got], [matrix[np.flatnonzero(ids == j)[0]] @ matrix[own] for _, j, _ in got], rtol=1e-12)
        assert [(-s, j) for _, j, s in got] == sorted((-s, j) for _, j, s in got)
        hits += len(set(best) & {j for _, j, _ in got})
        wanted += 20
    assert hits / wanted > 0.95
    assert one_bit_codes.nearest(spark, table.limit(0), queries.limit(0)).count() == 0


def test_of_repeated_vectors_each_takes_a_rank_and_repeated_queries_are_answered_in_full(spark):
    table = spark.createDataFrame([(1, [1.0, 1.0])] * 3 + [(2, [2.0, 1.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<float>")
    query = table.where("vec_id = 3")
    got = one_bit_codes.nearest(spark, table, query.union(query), k=3).collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == [(1, 2), (1, 2), (2, 1), (2, 1), (3, 1), (3, 1)]
    own = one_bit_codes.nearest(spark, table, table.where("vec_id = 1").limit(1), k=3).collect()
    assert sorted((r["rank"], r.vec_id) for r in own) == [(1, 2), (2, 3)]


def plain_nodes(rows):
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(turns)] for c, turns in said.items()}
    members = defaultdict(list)
    for c in sorted(said):
        h = zlib.crc32(str(c).encode()) % 9
        turns = said.get(c - c % 5, [])[:h] + said[c][h:]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, d == len(turns)))
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = hashlib.sha256(",".join(str(c) for c, last in convs if last).encode()).hexdigest()
        out.append((convs[0][0], len(path), members[path[:-1]][0][0] if path else None, len(convs), len(children), len(leaves), saved, ends))
    return sorted(out, key=repr)


def test_trie_nodes_match_comparing_all_prefixes(spark):
    draw = np.random.default_rng(8)
    # made-up turns; few different ones, so that beginnings are shared
    rows = [(int(c), int(t), "user", f"é{draw.integers(0, 2 if t < 6 else 5)}") for c in range(160) for t in range(draw.integers(1, 13))]
    rows += [(c, t, "user", f"same {t}") for c in range(200, 260) for t in range(10)]
    rows += [(300, None, None, None), (300, 1, "user", "a"), (300, 1, "user", "a"), (301, 0, "user", "only"), (None, 0, "user", "x"), (310, 0, "u", "long " * 50_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("key", F.lit("clash"))
    expected = plain_nodes(rows)
    for size in (50_000, 40, 3):
        got = conversation_trie.prefix_nodes(spark, table.repartition(5), shard_paths=size)
        assert sorted(map(tuple, got.collect()), key=repr) == expected
    assert conversation_trie.prefix_nodes(spark, table.limit(0)).count() == 0


def test_double_array_finds_exactly_the_children_it_was_given():
    trie = conversation_trie.DoubleArray()
    trie.add(0, np.array([2, 3, 900]))
    nodes = trie.step(np.zeros(4, np.int64), np.array([2, 3, 900, 4]))
    assert (nodes[:3] > 0).all() and nodes[3] == -1
    trie.add(int(nodes[1]), np.array([1, 2]))
    below = trie.step(np.array([nodes[1], nodes[1], nodes[0], nodes[1]]), np.array([1, 2, 2, 900]))
    assert (below[:2] > 0).all() and (below[2:] == -1).all()
    assert len({*nodes[:3].tolist(), *below[:2].tolist()}) == 5
