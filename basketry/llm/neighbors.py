"""Exact top-k inner-product search with a ball tree in every shard.

Vectors are dealt into shards of bounded size and queries into blocks.  For each
pair of shard and block, a task builds a ball tree over the shard and takes its
nodes in order of their upper bound on the inner product, leaving out a query as
soon as a node's bound cannot reach that query's k-th best score so far.  Each query
first searches one shard; its k-th score there travels with it to all the other
shards, which then start with a bound instead of from nothing.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import written
from basketry.sources.tables import read_table

K = 20
SCALE = 64
QUERY_EVERY = 20
SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
LEAF_VECTORS = 256
PLAIN = 2.0**17  # components below this have exact scores in floating point, with room for 2^13 ranks and 2^12 dimensions
_NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """A ball around some of a shard's vectors; leaves hold their positions."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: tuple = ()


def ball_tree(vectors: np.ndarray, members: np.ndarray, leaf: int = LEAF_VECTORS) -> Node:
    """Split at the median of the widest component until a node has at most ``leaf`` vectors."""
    own = vectors[members]
    centre = own.mean(axis=0)
    node = Node(centre, float(np.sqrt(((own - centre) ** 2).sum(axis=1).max())), members)
    if len(members) > leaf and node.radius > 0:
        order = np.argsort(own[:, int(np.argmax(np.ptp(own, axis=0)))], kind="stable")
        half = len(order) // 2
        node.children = (ball_tree(vectors, members[order[:half]], leaf), ball_tree(vectors, members[order[half:]], leaf))
    return node


def best_in_shard(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best ``k`` vectors of a shard with at least its floor's score: query positions, ids, scores.

    Vectors hold whole numbers; ties go to the smaller id and a query's own id is left out.
    """
    limit = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(1, vectors.shape[1])
    slots = 1 << max(1, len(ids)).bit_length()
    if limit * slots * 2 >= 2**62 or limit >= 2**53:
        raise OverflowError("vector components are too large for exact 64-bit scores")
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    place = slots - 1 - np.arange(len(ids))  # a larger key is a higher score, then a smaller id
    best = np.full((len(queries), k), _NONE)
    least = np.where(floors == _NONE, _NONE, floors * slots)
    norms = np.sqrt((queries**2).sum(axis=1))

    def bound(node: Node, active: np.ndarray) -> np.ndarray:
        return queries[active] @ node.centre + norms[active] * node.radius + 0.5  # scores are whole: rounding is covered

    def reached(bounds: np.ndarray, active: np.ndarray) -> np.ndarray:
        return (least[active] == _NONE) | ((np.floor(bounds).astype(np.int64) + 1) * slots > least[active])

    count = 0
    queue = [(0.0, count, ball_tree(vectors, np.arange(len(ids))), np.arange(len(queries)), np.full(len(queries), float(limit)))]
    while queue:
        _, _, node, active, bounds = heapq.heappop(queue)
        active = active[reached(bounds, active)]
        if not len(active):
            continue
        if node.children:
            for child in node.children:
                bounds = bound(child, active)
                near = reached(bounds, active)
                if near.any():
                    count += 1
                    heapq.heappush(queue, (-float(bounds[near].max()), count, child, active[near], bounds[near]))
            continue
        for start in range(0, len(node.members), 4 * LEAF_VECTORS):  # equal vectors may share one large leaf
            part = node.members[start : start + 4 * LEAF_VECTORS]
            keys = np.rint(queries[active] @ vectors[part].T).astype(np.int64) * slots + place[part]
            keys[query_ids[active][:, None] == ids[part][None, :]] = _NONE
            better = (keys >= np.maximum(least[active], best[active].min(axis=1))[:, None]) & (keys != _NONE)
            rows = np.flatnonzero(better.any(axis=1))
            if len(rows):
                merged = np.concatenate([best[active[rows]], np.where(better[rows], keys[rows], _NONE)], axis=1)
                top = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
                best[active[rows]] = top
                least[active[rows]] = np.maximum(least[active[rows]], top.min(axis=1))
    query, slot = np.nonzero(best != _NONE)
    found = best[query, slot]
    return query, ids[slots - 1 - found % slots], found // slots


def best_by_exact_scores(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`best_in_shard` for components of any size, pair by pair; scores beyond 64 bits count as the largest or smallest."""
    found = []
    whole = [[int(x) for x in v] for v in vectors]
    for place, (own, query) in enumerate(zip(query_ids, queries)):
        query = [int(x) for x in query]
        scores = ((-max(_NONE + 1, min(2**63 - 1, sum(map(int.__mul__, query, v)))), int(i)) for i, v in zip(ids, whole) if i != own)
        found += [(place, i, -score) for score, i in heapq.nsmallest(k, scores)]
    return tuple(np.array(column, np.int64) for column in (zip(*found) if found else ([], [], [])))


_HITS = "query long, query_id long, vec_id long, score long"


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search every query in the shard it is sent to; both sides carry ``dims``, ``shard`` and ``block``."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query", "query_id", "vec_id", "score")})

        def matrix(table: pa.Table) -> np.ndarray:
            flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return np.floor(flat.astype(np.float64) * SCALE).reshape(table.num_rows, -1)

        query_ids = right.column("vec_id").to_numpy()
        floors = right.column("floor").fill_null(_NONE).to_numpy()
        ids, vectors, asked = left.column("vec_id").to_numpy(), matrix(left), matrix(right)
        plain, usual = (np.abs(x).max(axis=1, initial=0) < PLAIN for x in (vectors, asked))
        parts = [(np.flatnonzero(usual), *best_in_shard(ids[plain], vectors[plain], query_ids[usual], asked[usual], floors[usual], k))] if plain.any() else []
        for some, others in ((usual, ~plain), (~usual, plain | ~plain)):  # the few vectors with huge components
            if some.any() and others.any():
                parts.append((np.flatnonzero(some), *best_by_exact_scores(ids[others], vectors[others], query_ids[some], asked[some], k)))
        query = np.concatenate([rows[at] for rows, at, _, _ in parts])
        return pa.table({
            "query": right.column("query").to_numpy()[query], "query_id": query_ids[query],
            "vec_id": np.concatenate([found for _, _, found, _ in parts]), "score": np.concatenate([scores for *_, scores in parts]),
        })

    keys = ["dims", "shard", "block"]
    vectors, queries = vectors.toDF(*vectors.columns), queries.toDF(*queries.columns)  # both may come from one table
    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(run, _HITS)


def top_k(
    spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = K,
    shard_vectors: int = SHARD_VECTORS, block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``.  Components count as ``floor(64 * x)``; ties go to the
    smaller id.  Vectors that are null or hold null or non-finite components, and rows without an id, take
    no part; a query is compared with vectors of its own length, and never with rows of its own id.  Repeated
    query rows are each answered in full.  Scores that 64 bits cannot hold count as the largest or smallest number.
    """

    def usable(rows: DataFrame) -> DataFrame:
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.col("vec_id").isNotNull() & fine).withColumn(
            "dims", F.size("embedding")
        )

    vectors = usable(vectors)
    queries = written(spark, usable(queries).withColumn("query", F.monotonically_increasing_id()), "queries")
    shards = max(1, -(-vectors.count() // shard_vectors))
    blocks = max(1, -(-queries.count() // block_queries))
    deal = lambda n, seed, key="vec_id": F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(n)).cast("int")
    grid = vectors.withColumn("shard", deal(shards, 1)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", deal(blocks, 2, "query")).withColumn("home", F.col("block") % shards)
    home = grid.where(F.col("shard") == F.col("block") % shards)
    first = _search(home, asked.select("*", F.col("home").alias("shard"), F.lit(None).cast("long").alias("floor")), k)
    if shards > 1:
        first = written(spark, first, "home-hits")
        floors = first.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        others = asked.join(floors, "query", "left").withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
        ).where("shard <> home")
        first = first.union(_search(grid.where(F.col("shard") != F.col("block") % shards), others, k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches, among all embeddings, of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k(spark, vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
