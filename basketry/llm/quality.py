"""Document quality by Bradley-Terry ranking of labelled documents.

A document's strength is a weighted sum of simple text statistics.  The weights make
a good document beat a bad one with logistic probability in the difference of their
strengths, and are fitted to pairs of one good and one bad labelled document.  The
cut between accepted and rejected is a quantile of the strengths of all labelled
documents: the share of bad ones among them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import documents, fold, id_and_text, slices, utf8_texts, written
from basketry.sources.tables import read_table

FOLDS, HELD_OUT = 5, 0
# Labelled documents the weights are fitted on (the first by hash of their id), and pairs drawn from them.
SAMPLE_DOCUMENTS = 20_000
PAIRS = 200_000
THRESHOLD = 0.3  # the score of a document at the cut
CUT_ACCURACY = 1_000_000  # the cut is off by one in so many labelled documents at most


def statistics(text: bytes) -> list[float]:
    """Shares and ratios that tell prose from shouting, tables, symbol noise and repetition."""
    size = max(1, len(text))
    byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / size
    words = text.split()
    lines = text.split(b"\n")
    n = max(1, len(words))
    counts = Counter(words)
    upper, lower = byte[65:91].sum(), byte[97:123].sum() + byte[128:].sum() / 2
    sentence_marks = byte[44] + byte[46]
    other_marks = byte[33:48].sum() + byte[58:65].sum() + byte[91:97].sum() + byte[123:127].sum() - sentence_marks
    capitals = upper / max(1e-9, upper + lower)
    return [
        capitals,
        min(capitals, 0.1),
        math.sqrt(other_marks),
        min(other_marks, 0.02),
        byte[48:58].sum(),
        sentence_marks,
        min(1.0, len(counts) / n * math.log(n + 1) / 4),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        1 - len(set(lines)) / len(lines),
        math.log(n),
        math.log(1 + sum(map(len, words)) / n),
        byte[10],
    ]


@dataclass
class Ranking:
    """Fitted weights over standardised statistics."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def strength(self, statistics_: np.ndarray) -> np.ndarray:
        return (np.clip((statistics_ - self.mean) / self.spread, -8, 8) * self.weights).sum(axis=-1)


def fit(values: np.ndarray, good: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3) -> Ranking:
    """Fit weights by Newton steps on the logistic loss of pairwise differences; without both labels all documents tie."""
    width = values.shape[1] if values.ndim == 2 else 0
    if not good.any() or good.all():
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width))
    mean, spread = values.mean(axis=0), np.maximum(values.std(axis=0), 1e-6)
    scaled = np.clip((values - mean) / spread, -8, 8)
    draw = np.random.default_rng(0)
    won, lost = (draw.choice(np.flatnonzero(side), pairs) for side in (good, ~good))
    difference = scaled[won] - scaled[lost]
    weights = np.zeros(width)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -500, 500)))
        slope = difference.T @ (1 - chance) / pairs - penalty * weights
        curve = (difference * (chance * (1 - chance))[:, None]).T @ difference / pairs + penalty * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return Ranking(mean, spread, weights)


def _measured(rows: DataFrame, keep: str, kind: str, ranking=None) -> DataFrame:
    """Statistics of each row, or its strength where a ranking is given, beside one column kept as it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([statistics(t) for t in utf8_texts(batch)])
            out = pa.array(list(values)) if ranking is None else pa.array(Ranking(*ranking.value).strength(values))
            yield pa.RecordBatch.from_arrays([batch.column(keep), out], [keep, "measured"])

    return rows.select(keep, "text").mapInArrow(run, f"{keep} {kind}, measured {'array<double>' if ranking is None else 'double'}")


def _usable(labels: DataFrame) -> DataFrame:
    """Labels of documents outside the held-out fold."""
    return labels.where("quality is not null and doc_id is not null").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT).select("doc_id", "quality")


def cut_between(strengths: DataFrame, labels: DataFrame) -> float:
    """The strength that as large a share of all labelled documents stays below as is bad."""
    known = strengths.join(_usable(labels), "doc_id")
    bad = known.agg(F.avg((F.col("quality") != 1).cast("double"))).first()[0]
    return 0.0 if bad is None else known.agg(F.percentile_approx("measured", bad, CUT_ACCURACY)).first()[0]


def learn_ranking(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Ranking:
    """Fit the ranking on at most ``sample`` labelled documents outside the held-out fold."""
    chosen = _usable(labels).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    rows = id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("quality", "text")
    known = _measured(rows, "quality", chosen.schema["quality"].dataType.simpleString()).toArrow()
    # In an order of their own, so that the fit does not depend on how the rows were spread.
    ranked = sorted(zip(known.column("measured").to_pylist(), known.column("quality").to_pylist()))
    return fit(np.array([m for m, _ in ranked]), np.array([q == 1 for _, q in ranked], bool))


def quality_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document row; learns from ``labels.quality`` (1 good, 0 bad).

    Null and empty texts are scored by the statistics of a text without words.  Repeated rows are each
    returned.  Without labels of both kinds every document scores ``THRESHOLD``.
    """
    fitted = learn_ranking(docs, labels, sample)
    ranking = spark.sparkContext.broadcast((fitted.mean, fitted.spread, fitted.weights))  # plain arrays: workers may lack the class
    rows = id_and_text(docs)
    strengths = written(spark, _measured(rows, "doc_id", rows.schema["doc_id"].dataType.simpleString(), ranking), "strengths")
    cut = cut_between(strengths, labels)
    above = F.greatest(F.lit(-500.0), F.least(F.lit(500.0), F.col("measured") - cut + math.log(THRESHOLD / (1 - THRESHOLD))))
    score = F.round(1 / (1 + F.exp(-above)), 12)  # exactly the threshold at the cut
    return strengths.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), score.alias("score"),
        (score >= THRESHOLD).cast("int").alias("predicted"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    return quality_scores(spark, documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
