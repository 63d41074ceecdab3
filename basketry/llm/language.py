"""Languages of words and documents by a linear-chain conditional random field.

Every word gets a label.  What speaks for a label are the word's byte trigrams, its
first and last letters, and the word itself where it is common enough to be in the
lexicon; learned transitions say how rarely the language changes from one word to
the next.  Forward-backward passes give each word's chance of each language, so text
that switches languages is told apart word by word.  A document's language is the one
with the largest share of its words.

Training text is labelled per document.  Runs of words from documents in different
languages are spliced together, which is what teaches the transitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import documents, fold, id_and_text, slices

FOLDS, HELD_OUT = 3, 1
UNKNOWN = "und"
# Training sample: the first documents by hash of their id, in equal parts per language, and as much of a long one.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 2000, 20_000
LEXICON_WORDS = 20_000
TABLE_BITS = 16
SLICE_BYTES, PIECE_BYTES = 4 << 20, 1 << 19  # text labelled at once, and text whose features are held at once

_MIX = np.random.default_rng(7).integers(1, 1 << 62, (16, 256)).astype(np.uint64)  # hash of a byte at a place in its word
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_IS_LETTER = np.array([97 <= b < 123 or b >= 128 for b in range(256)])


@dataclass
class Words:
    """Words of a byte stream and their features as table rows."""

    starts: np.ndarray  # first byte of each word in the stream
    firsts: np.ndarray  # where each word's trigrams begin
    trigrams: np.ndarray
    affixes: np.ndarray  # one row for the first four bytes, one for the last four
    hashes: np.ndarray


def find_words(stream: np.ndarray) -> Words:
    """Runs of letters in lower-case UTF-8 text; everything else separates words."""
    letter = np.concatenate([[False], _IS_LETTER[stream], [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = edges[::2], edges[1::2]
    sizes = ends - starts
    clean = np.where(letter[1:-1], stream, 0).astype(np.uint64)
    padded = np.concatenate([np.zeros(4, np.uint64), clean, np.zeros(4, np.uint64)])
    at = np.flatnonzero(letter[1:-1])
    fold_ = lambda code: (code * _SPREAD) >> np.uint64(64 - TABLE_BITS)
    trigrams = fold_((padded[at + 3] << np.uint64(16)) | (padded[at + 4] << np.uint64(8)) | padded[at + 5])
    firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64) if len(sizes) else np.zeros(0, np.int64)

    def four(first: np.ndarray, mark: int) -> np.ndarray:
        """Up to four bytes of a word from ``first``; zeros beyond its ends."""
        code = np.full(len(starts), mark, np.uint64)
        for i in range(4):
            place = first + i
            inside = (place >= starts) & (place < ends)
            code = (code << np.uint64(8)) | np.where(inside, padded[place + 4], 0).astype(np.uint64)
        return fold_(code)

    in_word = np.arange(len(at)) - np.repeat(firsts, sizes)
    mixed = _MIX[in_word & 15, stream[at]]
    hashes = np.add.reduceat(mixed, firsts) if len(firsts) else np.zeros(0, np.uint64)
    return Words(starts, firsts, trigrams.astype(np.int64), np.stack([four(starts, 1), four(ends - 4, 2)]).astype(np.int64), hashes)


@dataclass
class Field:
    """Weights of the conditional random field, one column per language."""

    languages: list[str]
    trigrams: np.ndarray
    affixes: np.ndarray
    lexicon: np.ndarray  # sorted word hashes; row 0 of ``common`` is for words not in it
    common: np.ndarray
    moves: np.ndarray

    def known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.lexicon):
            return np.zeros(len(hashes), np.int64)
        place = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[place] == hashes, place + 1, 0)

    def evidence(self, words: Words) -> np.ndarray:
        """Summed weights of each word's features."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        total = np.add.reduceat(self.trigrams[words.trigrams], words.firsts, axis=0)
        return total + self.affixes[words.affixes[0]] + self.affixes[words.affixes[1]] + self.common[self.known(words.hashes)]


def chances(evidence: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance of each label, and the summed chances of each label change.

    ``sizes`` are the lengths of the sequences that ``evidence`` lists one after the other.  All
    sequences advance together, longest first, so the finished ones drop off the end.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    running = np.searchsorted(-sizes[order], -np.arange(1, int(sizes.max(initial=0)) + 1), side="right")
    local = np.exp(evidence - evidence.max(axis=1, keepdims=True)) + 1e-12
    step = np.exp(moves)
    forward = np.empty_like(local)
    for t, n in enumerate(running):
        at = starts[:n] + t
        now = local[at] if not t else (before[:n] @ step) * local[at]
        forward[at] = before = now / now.sum(axis=1, keepdims=True)
    backward = np.ones((len(sizes), local.shape[1]), local.dtype)
    changes = np.zeros_like(step)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        here = backward[:n]
        ahead = here * local[at]
        both = forward[at] * here
        if t:
            back = ahead @ step.T
            past = forward[at - 1]
            changes += (past / (past * back).sum(axis=1, keepdims=True)).T @ ahead * step
            backward[:n] = back / back.sum(axis=1, keepdims=True)
        forward[at] = both / both.sum(axis=1, keepdims=True)
    return forward, changes


def learn(texts: list[str], labels: list[str], rounds: int = 4, run: int = 32, seed: int = 1) -> Field:
    """Fit the field by stochastic gradient steps on spliced sequences of ``run`` words."""
    languages = sorted(set(labels))
    draw = np.random.default_rng(seed)
    k = len(languages)
    words = find_words(np.frombuffer(" ".join(texts).lower().encode(), np.uint8)) if texts else find_words(np.zeros(0, np.uint8))
    lengths = np.cumsum([len(t.lower().encode()) + 1 for t in texts])
    truth = np.array([languages.index(x) for x in labels], np.int64)[np.searchsorted(lengths, words.starts, side="right")] if texts else []
    seen, times = np.unique(words.hashes, return_counts=True)
    common = np.sort(seen[np.argsort(-times, kind="stable")[:LEXICON_WORDS]][np.sort(-times)[:LEXICON_WORDS] <= -5])
    field = Field(
        languages, np.zeros((1 << TABLE_BITS, k), np.float32), np.zeros((1 << TABLE_BITS, k), np.float32),
        common, np.zeros((len(common) + 1, k), np.float32), np.zeros((k, k), np.float32),
    )
    if k < 2:
        return field
    known = field.known(words.hashes)
    trigram_counts = np.diff(np.append(words.firsts, len(words.trigrams)))
    tables = [field.trigrams, field.affixes, field.common, field.moves]
    sums = [np.full_like(t, 1e-3) for t in tables]
    # Runs of 4 to 16 words, shuffled: neighbours in a sequence come from different documents.
    cuts = np.cumsum(draw.integers(4, 17, len(words.starts) // 4 + 1))
    pieces = np.split(np.arange(len(words.starts)), cuts[cuts < len(words.starts)])
    for _ in range(rounds):
        draw.shuffle(pieces)
        line = np.concatenate(pieces)
        for begin in range(0, len(line), 256 * run):
            at = line[begin : begin + 256 * run]
            sizes = np.full(-(-len(at) // run), run)
            sizes[-1] = len(at) - run * (len(sizes) - 1)
            own = trigram_counts[at]
            firsts = np.cumsum(own) - own
            trigram = words.trigrams[np.repeat(words.firsts[at] - firsts, own) + np.arange(own.sum())]
            evidence = np.add.reduceat(field.trigrams[trigram], firsts, axis=0)
            evidence += field.affixes[words.affixes[0][at]] + field.affixes[words.affixes[1][at]] + field.common[known[at]]
            chance, changes = chances(evidence, sizes, field.moves)
            error = -chance
            error[np.arange(len(at)), truth[at]] += 1
            inner = np.arange(1, len(at)) % run != 0
            np.add.at(changes := -changes, (truth[at][:-1][inner], truth[at][1:][inner]), 1)

            def summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
                return np.stack([np.bincount(rows, values[:, c], size) for c in range(k)], axis=1)

            slopes = [
                summed(trigram, np.repeat(error, own, axis=0), 1 << TABLE_BITS),
                summed(words.affixes[0][at], error, 1 << TABLE_BITS) + summed(words.affixes[1][at], error, 1 << TABLE_BITS),
                summed(known[at], error, len(common) + 1),
                changes,
            ]
            slopes[2][0] = 0
            for table, total, slope in zip(tables, sums, slopes):
                slope = slope / len(sizes)
                total += slope**2
                table += (0.2 * slope / np.sqrt(total)).astype(np.float32)
    return field


def _excerpt(doc_id: Column, text: Column) -> Column:
    """The text, or a run of whole words from a random place in it where it is longer than ``SAMPLE_BYTES``."""
    size = SAMPLE_BYTES // 4  # characters have up to four bytes
    start = F.pmod(F.xxhash64(doc_id, F.lit("place")), F.greatest(F.lit(1), F.char_length(text) - size + 1)) + 1
    run = F.regexp_replace(F.substring(text, start.cast("int"), F.lit(size)), r"\A\S{0,50}\s|\s\S{0,50}\z", "")
    return F.when(F.octet_length(text) <= SAMPLE_BYTES, text).otherwise(run)


def training_sample(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``text, lang`` of at most ``sample`` labelled documents outside the held-out fold, alike many per language; excerpts of long ones."""
    rows = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    rows = rows.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    counts = rows.groupBy("lang").count().collect()  # one row per language, as in the model
    wanted = max(1, sample // max(1, len(counts)))
    # The first hashes by rank lie far below these limits, so only about twice the sample is ranked.
    limits = [(r["lang"], int(min(1.0, (2 * wanted + 100) / r["count"]) * (2**63 - 2**10))) for r in counts]
    place = F.xxhash64("doc_id").bitwiseAND(F.lit(2**63 - 1))
    near = rows.join(F.broadcast(rows.sparkSession.createDataFrame(limits, "lang string, near long")), "lang").where(place <= F.col("near"))
    order = Window.partitionBy("lang").orderBy(place, "doc_id")
    ranked = near.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
    chosen = ranked.where(F.col("place") <= wanted).select("doc_id", "lang").distinct()
    return rows.join(F.broadcast(chosen), ["doc_id", "lang"]).select(_excerpt(F.col("doc_id"), F.col("text")).alias("text"), "lang")


def document_shares(field: Field, texts: list[str]) -> np.ndarray:
    """Share of each language among each text's words, by summed chances; rows of zeros for texts without words."""
    evidence, sizes = [], np.zeros(len(texts), np.int64)
    begin, lowered = 0, [t.lower().encode() for t in texts]
    while begin < len(texts):  # features take many times the room of the text, so they are made piece by piece
        end, room = begin + 1, PIECE_BYTES - len(lowered[begin])
        while end < len(texts) and room >= len(lowered[end]):
            room -= len(lowered[end])
            end += 1
        words = find_words(np.frombuffer(b" ".join(lowered[begin:end]), np.uint8))
        ends = np.cumsum([len(t) + 1 for t in lowered[begin:end]])
        sizes[begin:end] = np.diff(np.searchsorted(words.starts, ends), prepend=0)
        evidence.append(field.evidence(words))
        begin = end
    shares = np.zeros((len(texts), len(field.languages)))
    filled = np.flatnonzero(sizes)
    if len(filled):
        chance, _ = chances(np.concatenate(evidence), sizes[filled], field.moves)
        shares[filled] = np.add.reduceat(chance, np.cumsum(sizes[filled]) - sizes[filled], axis=0) / sizes[filled][:, None]
    return shares


def languages_of(spark: SparkSession, docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id, lang_pred, score, shares`` of every row: the main language, its share, and each language's share.

    Texts that are null or have no letters are ``und`` with score 0.  Repeated rows are each returned.
    """
    model = spark.sparkContext.broadcast([getattr(field, f.name) for f in fields(field)])  # plain arrays: workers may lack the class
    rows = id_and_text(docs)
    names = field.languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = Field(*model.value)
        for batch in slices(batches, size=SLICE_BYTES):
            texts = pc.fill_null(batch.column("text"), "").to_pylist()
            shares = document_shares(field, texts) if names else np.zeros((len(texts), 1))
            best = shares.argmax(axis=1)
            fine = [bool(names) and s > 0 and any(map(str.isalpha, t)) for t, s in zip(texts, shares.max(axis=1))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array([names[b] if f else UNKNOWN for b, f in zip(best, fine)]),
                    pa.array([min(1.0, round(float(s[b]), 6)) if f else 0.0 for s, b, f in zip(shares, best, fine)]),
                    pa.array([list(zip(names, map(float, s))) if f else [] for s, f in zip(shares, fine)], pa.map_(pa.string(), pa.float64())),
                ],
                ["doc_id", "lang_pred", "score", "shares"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double, shares map<string,double>")


def identify(spark: SparkSession, docs: DataFrame, labelled: DataFrame | None = None, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Train on ``labelled`` (``docs`` by default; needs ``lang``) and label every row of ``docs``."""
    known = training_sample(docs if labelled is None else labelled, sample).toArrow()
    texts, languages = zip(*sorted(zip(*(known.column(c).to_pylist() for c in ("text", "lang"))))) if known.num_rows else ((), ())
    return languages_of(spark, docs, learn(list(texts), list(languages)))


def identified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    found = identify(spark, documents(spark, tables_dir))
    return found.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score", "shares")
