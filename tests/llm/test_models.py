"""Fitted operators: held-out accuracy, and agreement with slow, plain versions."""

from __future__ import annotations

import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import compression, language, quality
from basketry.llm.common import fold_of
from basketry.sources.tables import read_table

# Made up for the tests: null, blank and very short texts beside ordinary ones, a repeated row and a null id.
ODD = [(1, None), (2, ""), (3, "   "), (4, "A"), (5, "the cat sat on the mat, the cat sat"), (5, "the cat sat on the mat, the cat sat"), (None, "the dog")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "en" if t and t.strip() else None) for i, t in ODD], "doc_id long, text string, lang string")


def test_language_is_right_for_held_out_documents(spark, tables):
    docs = read_table(spark, tables["sf0.01"], "documents")
    found = {r.doc_id: r for r in language.identified_documents(spark, tables["sf0.01"]).collect()}
    held = [(r.lang, found[r.doc_id].lang_pred) for r in docs.select("doc_id", "lang").where("lang is not null").collect() if found[r.doc_id].held_out]
    assert len(held) > 200 and np.mean([a == b for a, b in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_are_learned_from_long_documents_alone(spark):
    # Made-up texts, all longer than what is learned of one document.
    english, german = "the house and the garden are old ", "das haus und der garten sind sehr alt "
    rows = [(i, (german if i % 2 else english) * 900, "de" if i % 2 else "en") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language.training_sample(docs).collect()
    assert sample and all(0 < len(r.text.encode()) <= language.SAMPLE_BYTES for r in sample)
    assert {r.doc_id: r.lang_pred for r in language.identify(spark, docs).collect()} == {i: lang for i, _, lang in rows}


def test_forward_backward_matches_all_label_paths():
    draw = np.random.default_rng(3)
    sizes = np.array([3, 1, 4])
    evidence, moves = draw.normal(size=(8, 2)).astype(np.float32), draw.normal(size=(2, 2)).astype(np.float32)
    got, _ = language.chances(evidence, sizes, moves)
    for begin, n in zip((0, 3, 4), sizes):
        total = np.zeros((n, 2))
        for path in np.ndindex(*[2] * n):
            weight = math.exp(sum(evidence[begin + t, s] for t, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for t, s in enumerate(path):
                total[t, s] += weight
        np.testing.assert_allclose(got[begin : begin + n], total / total.sum(axis=1, keepdims=True), rtol=1e-4)


def test_texts_without_letters_have_no_language(spark, odd):
    learned_from = next(i for i in range(9) if fold_of(i, language.FOLDS) != language.HELD_OUT)
    found = {r.doc_id: r for r in language.identify(spark, odd, odd.withColumn("doc_id", F.lit(learned_from).cast("long"))).collect()}
    assert {found[i].lang_pred for i in (1, 2, 3)} == {"und"} and found[5].lang_pred == "en"
    assert {r.lang_pred for r in language.identify(spark, odd, odd.limit(0)).collect()} == {"und"}


def test_quality_ranks_held_out_documents(spark, tables):
    labels = {r.doc_id: r.quality for r in read_table(spark, tables["sf0.01"], "labels").where("quality is not null").collect()}
    held = [r for r in quality.ranked_documents(spark, tables["sf0.01"]).collect() if r.held_out and r.doc_id in labels]
    good, bad = ([r.score for r in held if labels[r.doc_id] == q] for q in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.97
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.95


def test_the_cut_covers_all_labelled_documents(spark, tables):
    docs = read_table(spark, tables["sf0.01"], "documents")
    # Made-up labels that the texts do not explain, so good and bad documents overlap around the cut.
    labels = docs.select("doc_id", (F.pmod(F.xxhash64("doc_id", F.lit("label")), F.lit(10)) < 3).cast("int").alias("quality")).distinct()
    known = {r.doc_id: r.quality for r in labels.collect() if fold_of(r.doc_id, quality.FOLDS) != quality.HELD_OUT}
    rows = [r for r in quality.quality_scores(spark, docs, labels, sample=40).collect() if r.doc_id in known]
    assert np.mean([r.predicted for r in rows]) == pytest.approx(np.mean([known[r.doc_id] for r in rows]), abs=0.005)


def test_quality_of_odd_texts_and_without_labels(spark, odd):
    labels = spark.createDataFrame([(5, 1), (4, None)], "doc_id long, quality int")
    assert {round(r.score, 9) for r in quality.quality_scores(spark, odd, labels).collect()} == {0.3}


def slow_score(texts: list[bytes], text: bytes, order: int) -> float:
    """Prediction by partial matching, escape by escape."""
    counts: dict[bytes, Counter] = defaultdict(Counter)
    for t in texts:
        line = b"\xff" + t + b"\xff"
        for at in range(1, len(line)):
            for k in range(min(order, at) + 1):
                counts[line[at - k : at]][line[at]] += 1
    known = {c: n for c, n in counts.items() if not c or sum(n.values()) >= 2}
    line, total = b"\xff" + text + b"\xff", 0.0
    for at in range(1, len(line)):
        ruled_out: set[int] = set()
        k = next(k for k in range(min(order, at), -1, -1) if line[at - k : at] in known or not k)
        while True:
            if k < 0:
                total -= math.log10(max(1, 256 - len(ruled_out)))
                break
            left = {s: n for s, n in known.get(line[at - k : at], {}).items() if s not in ruled_out}
            size = sum(left.values()) + len(left)
            if line[at] in left:
                total += math.log10(left[line[at]] / size)
                break
            total += math.log10(len(left) / size) if left else 0
            ruled_out |= set(left)
            k -= 1
    return total


def test_model_and_word_scores_match_slow_versions(spark, odd):
    got = compression.text_scores(spark, odd, order=3).collect()
    assert len(got) == len(ODD)
    training = [(t or "").encode() for i, t in ODD if fold_of(i, 5) != 1]
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [""]
    counts = Counter(w for i, t in ODD if fold_of(i, 5) != 1 for w in tokens(t))
    size = sum(counts.values())
    texts = dict(ODD)
    for r in got:
        words = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), size)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (size + 0.5 * (len(counts) + 1))) for w in words))
        assert r.score == pytest.approx(slow_score(training, (texts[r.doc_id] or "").encode(), 3), rel=1e-4)


def test_rare_contexts_count_in_a_large_corpus(spark):
    rare = "zyx quv wob"
    draw = np.random.default_rng(3)
    filler = ["".join(map(str, draw.integers(0, 10, 50_000))) for _ in range(12)]  # made up to outnumber the rare text
    rows = [*enumerate([rare] * 6 + filler)]
    training = [t.encode() for i, t in rows if fold_of(i, 5) != 1]
    assert 2 <= training.count(rare.encode()) < 1e-5 * sum(map(len, training))
    got = compression.text_scores(spark, spark.createDataFrame(rows, "doc_id long, text string"), order=4).where("doc_id < 6").collect()
    assert [r.score for r in got] == pytest.approx([slow_score(training, rare.encode(), 4)] * 6, rel=1e-4)


def test_scores_of_no_documents(spark, odd):
    assert compression.text_scores(spark, odd.limit(0)).count() == 0


def test_contexts_counted_in_pieces_add_up_to_those_of_the_whole():
    stream = compression.joined([b"banana bandana", b"", b"ban", b"an" * 40])
    codes, counts = compression.grams(stream)
    pieces = [compression.grams(stream[max(0, at - 6) : at + 7], skip=min(6, at)) for at in range(0, len(stream), 7)]
    added, sums = compression.added_up(pieces)
    assert added.tolist() == codes.tolist() and sums.tolist() == counts.tolist()


def test_counts_are_added_up_in_less_memory_than_they_take():
    rng = np.random.default_rng(3)
    parts = [(np.unique(rng.integers(0, 300_000, 200_000)), None) for _ in range(9)]
    parts = [(codes, rng.integers(1, 9, len(codes))) for codes, _ in parts]
    tracemalloc.start()
    codes, counts = compression.added_up(parts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < sum(codes.nbytes + counts.nbytes for codes, counts in parts)
    plain = np.bincount(np.concatenate([c for c, _ in parts]), np.concatenate([n for _, n in parts]))
    assert codes.tolist() == np.flatnonzero(plain).tolist() and counts.tolist() == plain[codes].tolist()
