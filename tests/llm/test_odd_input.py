"""Inputs that once stopped a job or broke a rule, and operators against plain versions of their methods."""

from __future__ import annotations

import re

import numpy as np

from basketry.llm import language, neighbors, personal_data, preferences, quality, url_trust


def test_numbers_of_thousands_of_digits_and_long_words_before_identifiers(spark):
    # made-up texts
    word = "x" * 200
    texts = [(1, "0" * 5000 + ".1.1.1"), (2, None), (3, f"a {word} 1.2.3.4"), (4, "9" * 5000 + ".1.1.1")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in personal_data.personal_data(spark, spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: [("ip", 0, 5006)], 2: [], 3: [("ip", 203, 210)], 4: []}
    assert personal_data.patterns_before(f"a {word} 1.2.3.4", 203) == [word, f"a {word}"]


def test_fixed_formats_match_their_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
    digits = lambda m: sum(c.isdigit() for c in m[0])
    draw = np.random.default_rng(2)
    for _ in range(3000):
        text = "".join(draw.choice(list("a1.2@-+ 5(é"), int(draw.integers(0, 40))))
        expected = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        expected += [(m.start(), 1, m.end()) for m in address.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        expected += [(m.start(), 3, m.end()) for m in phone.finditer(text) if 10 <= digits(m) <= 15]
        assert [s for s in personal_data.fixed_formats(text) if s[1] != 2] == sorted(expected), text


def test_texts_without_letters_have_no_language_and_row_order_does_not_matter(spark):
    # made-up words of two invented languages
    rows = [(i, "the other thing was here " * 4 if i % 2 else "das andere ding war hier " * 4, "en" if i % 2 else "de") for i in range(60)]
    rows += [(100, "½ ² 123", "en"), (101, "", None), (102, None, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    told = lambda df: {r.doc_id: (r.lang_pred, r.score) for r in language.identify(spark, df).collect()}
    first = told(docs.repartition(2))
    assert [first[i] for i in (100, 101, 102)] == [("und", 0.0)] * 3 and first[1][0] == "en" and first[2][0] == "de"
    assert told(docs.repartition(7)) == first


def test_weights_match_plain_gradient_steps_on_pairs():
    draw = np.random.default_rng(0)
    good = draw.random(200) < 0.5
    values = draw.normal(size=(200, 3)) + good[:, None] * np.array([1.0, 0.3, 0.0])
    fitted = quality.fit(values, good, pairs=5000, penalty=0.05)
    scaled = np.clip((values - fitted.mean) / fitted.spread, -8, 8)
    again = np.random.default_rng(0)
    won, lost = (again.choice(np.flatnonzero(side), 5000) for side in (good, ~good))
    difference, weights = scaled[won] - scaled[lost], np.zeros(3)
    for _ in range(3000):
        weights += 0.5 * (difference.T @ (1 / (1 + np.exp(difference @ weights))) / 5000 - 0.05 * weights)
    assert np.allclose(weights, fitted.weights, atol=1e-4)


def test_trust_settles_where_the_matrix_equation_does(spark):
    draw = np.random.default_rng(3)
    share = (draw.random((12, 12)) < 0.25) * (1 - np.eye(12))
    share = share / np.maximum(1, share.sum(axis=1, keepdims=True))
    links = spark.createDataFrame([(f"h{i}", f"h{j}", float(share[i, j])) for i, j in zip(*np.nonzero(share))], "a string, b string, share double")
    scores = {r.host: r.score for r in url_trust.spread(spark, links, spark.createDataFrame([("h0",), ("h5",)], "host string")).collect()}
    start = 0.15 * np.isin(np.arange(12), [0, 5])
    exact = np.linalg.solve(np.eye(12) - 0.85 * share.T, start)
    assert np.allclose([scores.get(f"h{i}", 0.0) for i in range(12)], exact, atol=1e-6)


def test_huge_components_are_scored_exactly_or_at_the_limit(spark):
    table = spark.createDataFrame([(1, [1e30, 1.0]), (2, [2.0, 1.0]), (3, [-1e30, 0.0]), (20, [1.0, 0.0])], "vec_id long, embedding array<double>")
    got = neighbors.top_k(spark, table, table.where("vec_id = 20"), k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 2**63 - 1), (2, 8192), (3, -(2**63) + 1)]


def test_rejected_answers_share_the_prompt_of_the_standing_ones(spark, scratch):
    # made-up messages: two rejected versions, one equal to the standing answer, one without any standing answer
    said = [
        (1, 1, 0, "user", "hi", None), (2, 1, 1, "assistant", "bad", "rejected"), (3, 1, 1, "assistant", "good", "accepted"), (3, 1, 1, "assistant", "good", "accepted"),
        (4, 1, 1, "assistant", "good", "rejected"), (5, 1, 2, "user", "more", None), (6, 1, 3, "assistant", "lost", "rejected"), (7, 1, 1, "assistant", None, "accepted"),
    ]
    spark.createDataFrame(said, "message_id long, conv_id long, turn int, role string, text string, verdict string").write.parquet(f"{scratch}/rated_conversations.parquet")
    pair, = preferences.rejected_answers(spark, scratch).collect()
    assert (pair.message_id, pair.chosen, pair.rejected, [tuple(t) for t in pair.prompt]) == (2, "good", "bad", [("user", "hi")])
    row, = preferences.rated_preferences(spark, scratch).collect()
    assert row.prompt == "<|im_start|>user\nhi<|im_end|>\n" and row.prompt_turns == 1
    for side, text in (("chosen", "good"), ("rejected", "bad")):
        assert row[f"{side}_text"] == f"<|im_start|>assistant\n{text}<|im_end|>\n" == "".join(s.text for s in row[f"{side}_segments"])
        assert [s.learned for s in row[f"{side}_segments"]] == [False, True]
