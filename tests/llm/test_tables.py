"""Vector search, URL verdicts, preference examples and the whole pipeline."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from basketry.llm import neighbors, preferences, url_trust


def test_top_k_matches_all_inner_products(spark):
    draw = np.random.default_rng(2)
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(draw.normal(size=(300, 6)).round(1))]
    rows += [(300 + i, rows[7][1]) for i in range(40)]  # equal vectors: ties go to the smaller id
    odd = [(900, None), (901, [None] * 6), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, [1.0, 2.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("shard", F.lit("x"))
    queries = table.where("vec_id % 20 = 0 or vec_id > 900")
    got: dict[int, list] = {}
    for r in neighbors.top_k(spark, table, queries, k=5, shard_vectors=90, block_queries=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 64) for i, v in rows}
    assert set(got) == {i for i in whole if i % 20 == 0}
    for i, found in got.items():
        scores = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)
        assert found == [(j, -s) for s, j in scores[:5]]
    assert neighbors.top_k(spark, table.limit(0), queries.limit(0)).count() == 0


def test_repeated_queries_are_each_answered_in_full(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(60)], "vec_id long, embedding array<float>")
    query = table.where("vec_id = 20")
    for shard in (8192, 20):
        got = neighbors.top_k(spark, table, query.union(query), k=5, shard_vectors=shard).collect()
        assert sorted((r.rank, r.vec_id) for r in got) == sorted([(k + 1, 59 - k) for k in range(5)] * 2)


def test_urls_follow_the_longest_rule_and_else_the_trust_of_their_host(spark):
    bad = '<a href="http://spam.net/x">1</a>'
    pages = [
        (1, "https://A.Example.NET/en/1?q#f", ""), (2, "http://example.net/de/1", ""), (3, "http://example.com/de/", None),
        (4, "http://www.shop.com/a", bad), (5, "http://fine.com", '<a href="http://news.org/">1</a>'), (6, "http://news.org/fr/", '<a href="//x">1</a>'),
        (7, None, "x"), (8, "no-scheme/net/", "x"), (9, "http://spam.net/x", ""), (9, "http://spam.net/x", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.url_verdicts(spark, table).collect()}
    assert got == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("example.net", "/de/1", "net/", "block"),
        3: ("example.com", "/de/", "example.com/de/", "block"), 4: ("www.shop.com", "/a", None, "block"),
        5: ("fine.com", "", None, "allow"), 6: ("news.org", "/fr/", "org/fr/", "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("spam.net", "/x", "net/", "block"),
    }
    assert url_trust.url_verdicts(spark, table.limit(0)).count() == 0


def test_links_to_blocked_hosts_count_however_popular_or_uncrawled_those_are(spark):
    link = '<a href="http://{}/x">1</a>'.format
    pages = [(i, f"http://fan{i}.com/", link("spam.net")) for i in range(20)] + [(20, "http://spam.net/", "")]
    pages += [(21, "http://lone.com/", link("unseen.net")), (22, "http://reader.com/", link("example.net"))]
    for rows in (pages, pages[:20] + pages[21:]):
        table = spark.createDataFrame(rows, "page_id long, url string, html string")
        got = {r.page_id: r.verdict for r in url_trust.url_verdicts(spark, table).collect()}
        assert {i for i, verdict in got.items() if verdict == "allow"} == {22}


def test_preference_pairs_share_their_longest_common_prefix(spark):
    # Made-up conversations.
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Bye"), (2, 0, "user", "Same"), (3, 0, "user", None), (3, None, None, "late")]
    rejected = [(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, 1, "assistant", "What?"), (2, 0, "user", "Same")]
    got = {r.conv_id: r for r in preferences.preference_examples(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    turn = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert got[1].prompt == turn("user", "Hi") and got[1].prompt_turns == 1
    assert got[1].chosen_text == turn("assistant", "Hello") + turn("user", "Bye") and got[1].rejected_text == turn("assistant", "What?")
    assert [(s.text, s.learned) for s in got[1].chosen_segments] == [
        ("<|im_start|>assistant\n", False), ("Hello<|im_end|>\n", True), ("<|im_start|>user\n", False), ("Bye<|im_end|>\n", False)
    ]
    assert (got[2].prompt, got[2].chosen_text, got[2].rejected_text) == (turn("user", "Same"), "", "")
    assert got[3].prompt == "" and got[3].chosen_text == turn("user", "") + turn("", "late") and got[3].rejected_text == ""


def test_pipeline_stages_judge_rows_without_or_with_shared_ids_by_themselves(spark, tables):
    import corpus_pipeline

    item = next(r.text for r in corpus_pipeline.read_table(spark, tables["sf0.001"], "benchmark").collect() if len((r.text or "").split()) >= 13)
    clean, other = " ".join(f"plain{i} words" for i in range(40)), " ".join(f"quite{i} different" for i in range(40))
    table = lambda rows: spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    texts = lambda stage, rows: sorted(r.text for r in stage(spark, table(rows), tables["sf0.001"]).collect())
    assert texts(corpus_pipeline.known_language, [(None, "123"), (None, clean), (1, "456"), (1, other)]) == [clean, other]
    assert texts(corpus_pipeline.one_of_each, [(None, clean), (None, clean), (1, clean), (1, other)]) == [clean, other]
    assert texts(corpus_pipeline.without_benchmarks, [(None, item), (1, item), (1, clean)]) == [clean]


def test_every_pipeline_stage_handles_odd_and_empty_tables(spark, tables):
    import corpus_pipeline

    docs = corpus_pipeline.documents(spark, tables["odd"])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), tables["odd"]).count() == 0
        kept = corpus_pipeline.written(spark, stage(spark, docs, tables["odd"]), "stage")
        assert kept.columns == columns and 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, tables["odd"])
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
