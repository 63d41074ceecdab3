"""Ranked lexical search: the best documents for every item of a query table, by Block-Max MaxScore.

Documents are indexed in shards.  A shard lists, for every term that some query asks for,
the documents holding it and how often, in blocks of neighbouring documents.  With each
block goes what bounds a score in it: its highest term count and its shortest document.

A search takes the terms of a query in order of the most they can add.  The terms at the
low end that cannot lift a document into the results even together are non-essential: only
documents from the other lists are candidates.  What a candidate could still gain from the
non-essential terms is bounded by their blocks, so most candidates are rejected before those
blocks are unpacked.  Each task keeps a query's best documents over all its shards, and the
tasks' lists are merged at the end.

Query text is handled in blocks of bounded size, which is what a task holds of it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import documents, slices, utf8_texts, written
from basketry.llm.contamination import words_of
from basketry.sources.tables import read_table

K = 10
BLOCK_DOCUMENTS = 256  # so that a document's place in its block is one byte
QUERY_BYTES = 4 << 20
_SHARD = (
    "ids binary, lengths binary, terms binary, blocks binary, starts binary, most binary, shortest binary, places binary, counts binary, "
    "n_docs long, n_terms long, holding array<struct<term:int,df:long>>"
)


def shard_of(ids: np.ndarray, texts: list[bytes], wanted: dict[bytes, int]) -> dict:
    """Posting lists of the wanted terms over one shard's documents, in blocks, as :data:`_SHARD` columns."""
    lengths = np.zeros(len(texts), np.int64)
    found: list[tuple[int, int, int]] = []
    for place, text in enumerate(texts):
        words = words_of(text)
        lengths[place] = len(words)
        held = Counter(map(wanted.get, words))
        held.pop(None, None)
        found += [(term, place, n) for term, n in held.items()]
    term, place, count = np.array(found, np.int64).reshape(-1, 3).T
    order = np.lexsort((place, term))
    term, place, count = term[order], place[order], count[order]
    block = term * (len(texts) // BLOCK_DOCUMENTS + 1) + place // BLOCK_DOCUMENTS
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    of_block = lambda take, values: take.reduceat(values, starts) if len(starts) else values
    names, df = np.unique(term, return_counts=True)
    return {
        "ids": ids, "lengths": lengths, "terms": term[starts].astype(np.int32), "blocks": (place[starts] // BLOCK_DOCUMENTS).astype(np.int32),
        "starts": np.append(starts, len(term)).astype(np.int64), "most": of_block(np.maximum, count), "shortest": of_block(np.minimum, lengths[place]),
        "places": (place % BLOCK_DOCUMENTS).astype(np.uint8), "counts": count.astype(np.uint32),
        "n_docs": int((lengths > 0).sum()), "n_terms": int(lengths.sum()), "holding": [{"term": int(t), "df": int(n)} for t, n in zip(names, df)],
    }


_TYPES = {"ids": np.int64, "lengths": np.int64, "terms": np.int32, "blocks": np.int32, "starts": np.int64, "most": np.int64,
          "shortest": np.int64, "places": np.uint8, "counts": np.uint32}


def gain(count: np.ndarray, dampers: np.ndarray) -> np.ndarray:
    """What a term adds per unit of its weight: more for more occurrences, less in longer documents."""
    return (1_000_000_000 * count.astype(np.int64)) // (1000 * count.astype(np.int64) + 8 * dampers)


class Shard:
    """An unpacked row of the index, ready to be searched."""

    def __init__(self, row: dict, n_docs: int, n_terms: int):
        for name, kind in _TYPES.items():
            setattr(self, name, np.frombuffer(row[name], kind))
        damp = lambda lengths: np.array([10 + 90 * int(n) * n_docs // n_terms for n in lengths], np.int64)  # may pass 64 bits on the way
        self.dampers = damp(self.lengths)
        self.bounds = gain(self.most, damp(self.shortest))  # per block and unit of weight

    def add(self, score: np.ndarray, blocks: np.ndarray, weight: int) -> None:
        """Unpack some blocks of a term and add what it gives to their documents."""
        sizes = self.starts[blocks + 1] - self.starts[blocks]
        at = np.repeat(self.starts[blocks] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        docs = np.repeat(self.blocks[blocks].astype(np.int64) * BLOCK_DOCUMENTS, sizes) + self.places[at]
        score[docs] += weight * gain(self.counts[at], self.dampers[docs])

    def search(self, terms: np.ndarray, weights: np.ndarray, floor: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that may be among a query's best ``k`` with at least ``floor``."""
        first, last = np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, side="right")
        lists = [(int(w) * int(self.bounds[a:b].max()), int(w), a, b) for a, b, w in zip(first, last, weights) if a < b and w > 0]
        lists.sort()
        n_blocks = len(self.ids) // BLOCK_DOCUMENTS + 1
        # What the terms up to each place in the order can add, within each block of documents.
        reach = np.zeros((len(lists) + 1, n_blocks), np.int64)
        for i, (_, weight, a, b) in enumerate(lists):
            reach[i + 1] = reach[i]
            reach[i + 1, self.blocks[a:b]] += weight * self.bounds[a:b]
        whole = np.cumsum([0, *(most for most, *_ in lists)])
        split = max(0, int(np.searchsorted(whole, max(1, floor))) - 1)  # terms before it are non-essential
        score = np.zeros(len(self.ids), np.int64)
        hopeful = reach[-1] >= max(1, floor)
        for _, weight, a, b in lists[split:]:
            blocks = np.arange(a, b)
            self.add(score, blocks[hopeful[self.blocks[a:b]]], weight)
        docs = np.flatnonzero(score)
        for i in range(split - 1, -1, -1):
            docs = docs[score[docs] + reach[i + 1, docs // BLOCK_DOCUMENTS] >= floor]
            if not len(docs):
                break
            _, weight, a, b = lists[i]
            blocks = np.arange(a, b)
            needed = np.zeros(n_blocks, bool)
            needed[docs // BLOCK_DOCUMENTS] = True
            self.add(score, blocks[needed[self.blocks[a:b]]], weight)
        docs = docs[score[docs] >= max(1, floor)]
        if len(docs) > k:
            docs = docs[score[docs] >= np.partition(score[docs], -k)[-k]]
        return docs, score[docs]


def _indexed(docs: DataFrame, wanted) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row = shard_of(batch.column("doc_id").to_numpy(), utf8_texts(batch), wanted.value)
            row |= {name: row[name].astype(kind).tobytes() for name, kind in _TYPES.items()}
            kind = pa.list_(pa.struct([("term", pa.int32()), ("df", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array([v], kind if n == "holding" else None) for n, v in row.items()], list(row))

    return docs.mapInArrow(run, _SHARD)


def _best(shards: DataFrame, n_docs: int, n_terms: int, asked, k: int) -> DataFrame:
    """Each task's best ``k`` documents of every query; ``asked`` holds the queries' terms and weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: (np.zeros(0, np.int64),) * 2 for query in asked.value}
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row, n_docs, max(1, n_terms))
                for query, (terms, weights) in asked.value.items():
                    ids, scores = best[query]
                    docs, found = shard.search(terms, weights, int(scores[-1]) if len(ids) == k else 1, k)
                    if len(docs):
                        ids, scores = np.append(ids, shard.ids[docs]), np.append(scores, found)
                        order = np.lexsort((ids, -scores))[:k]
                        best[query] = ids[order], scores[order]
        sizes = [len(ids) for ids, _ in best.values()]
        joined = lambda i: np.concatenate([b[i] for b in best.values()]) if best else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(list(best), np.int64), sizes)), pa.array(joined(0)), pa.array(joined(1))], ["query", "doc_id", "score"]
        )

    return shards.drop("n_docs", "n_terms", "holding").mapInArrow(run, "query long, doc_id long, score long")


def ranked_search(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = K, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id, rank, doc_id, score``; equal scores go to the smaller id.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Terms are runs of letters, digits and
    characters beyond ASCII, lower-cased in A-Z.  Null and empty texts have no terms: such documents are never found
    and such items find nothing.  Documents without an id are left out; of repeated rows each takes a rank, and
    repeated items are each answered.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    asked = written(spark, items.select("item_id", "text").where("text is not null").withColumn("query", F.monotonically_increasing_id()), "query-items")
    blocks = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes))
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").collect()
        texts = {r["query"]: set(words_of(r["text"].encode())) for r in part}
        wanted = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
        shards = written(spark, _indexed(rows, spark.sparkContext.broadcast(wanted)), "posting-lists")
        n_docs, n_terms = (x or 0 for x in shards.agg(F.sum("n_docs"), F.sum("n_terms")).first())
        df = dict(shards.select(F.explode("holding").alias("h")).groupBy("h.term").agg(F.sum("h.df")).collect())  # at most one row per wanted term
        weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for term, n in df.items()}
        of_query = {}
        for query, words in texts.items():
            terms = sorted(wanted[w] for w in words if wanted[w] in weight)
            of_query[query] = np.array(terms, np.int64), np.array([weight[t] for t in terms], np.int64)
        found.append(_best(shards, n_docs, n_terms, spark.sparkContext.broadcast(of_query), k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(spark, documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
