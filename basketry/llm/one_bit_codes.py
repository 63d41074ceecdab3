"""Approximate nearest neighbours by inner product, from one-bit codes of randomly rotated vectors.

A vector is turned by a random rotation and only the signs of its components are kept, one
bit each.  With two numbers beside them, its length and how well the signs match its
direction, the bits give an estimate of its inner product with any query and a bound on the
estimate's error that rarely fails.  The best by estimate are compared exactly, and after
them only vectors whose upper bound reaches the k-th best score found.

Every vector is indexed.  Equal vectors are compared once: of a group of equals only those
with the smallest ids can be among the nearest.  Vectors are dealt into shards and queries
into blocks of bounded size, and each pair of the two is one group of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import written
from basketry.sources.tables import read_table

K = 20
QUERY_EVERY = 20
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 1024
TILE_VECTORS = 4096
CERTAINTY = 2.0  # standard deviations that the error bound covers
PAIRS = 1 << 18  # exact comparisons made at once


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same for all vectors of one length."""
    turned, upper = np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))
    return turned * np.sign(np.diag(upper))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and what turns them into estimates and error bounds.

    For a query ``q`` with the rotated form ``r``: ``q @ v`` is about ``scale * (signs @ r)``, and off by
    more than ``spread * |q|`` only in rare cases.
    """
    dims = vectors.shape[1]
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    lengths = np.sqrt(((vectors / largest) ** 2).sum(axis=1)) * largest[:, 0]
    rotated = (vectors / lengths[:, None]) @ rotation(dims)
    match = np.abs(rotated).sum(axis=1) / np.sqrt(dims)  # inner product of a direction and its signs
    spread = np.sqrt(np.maximum(0, 1 - match**2)) / match / np.sqrt(max(1, dims - 1))
    return np.packbits(rotated > 0, axis=1), lengths / match / np.sqrt(dims), CERTAINTY * spread * lengths


def nearest_in_shard(
    vectors: np.ndarray, codes: np.ndarray, scale: np.ndarray, spread: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every vector of a shard that may be among a query's best ``k`` of it: query and vector positions, exact scores."""
    dims = queries.shape[1]
    turned = (queries @ rotation(dims)).astype(np.float32)
    lengths = np.sqrt((queries**2).sum(axis=1))
    floors = np.full(len(queries), -np.inf)
    kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(vectors), TILE_VECTORS):
        tile = slice(start, start + TILE_VECTORS)
        signs = np.unpackbits(codes[tile], axis=1, count=dims).astype(np.float32) * 2 - 1
        about = (turned @ signs.T) * scale[tile].astype(np.float32)
        error = lengths[:, None].astype(np.float32) * spread[tile].astype(np.float32)
        if about.shape[1] > k:
            # The best by estimate, compared exactly: the k-th of them is a bound for all others.
            some = min(about.shape[1], 4 * k)
            for begin in range(0, len(queries), max(1, PAIRS // some)):
                part = slice(begin, begin + max(1, PAIRS // some))
                best = np.argpartition(about[part], -some, axis=1)[:, -some:] + start
                exact = np.einsum("ij,ikj->ik", queries[part], vectors[best])
                # A hair lower, as sums in another order may round differently.
                floor = np.partition(exact, -k, axis=1)[:, -k]
                floors[part] = np.fmax(floors[part], floor - 1e-9 * np.abs(floor))
        query, vector = np.nonzero(~(about + error < floors[:, None]))  # what cannot be told is compared
        for begin in range(0, len(query), PAIRS):
            q, v = query[begin : begin + PAIRS], vector[begin : begin + PAIRS] + start
            score = np.einsum("ij,ij->i", queries[q], vectors[v])
            fine = score >= floors[q]
            kept.append((q[fine], v[fine], score[fine]))
        query, vector, score = (np.concatenate(x) for x in zip(*kept)) if kept else (np.zeros(0, int),) * 3
        # The k best so far, and all that tie with the last of them.
        order = np.lexsort((-score, query))
        firsts = np.searchsorted(query[order], np.arange(len(queries)))
        last = firsts + k - 1
        full = np.flatnonzero((last < len(order)) & (np.searchsorted(query[order], np.arange(len(queries)), side="right") > last))
        floors[full] = np.fmax(floors[full], score[order][last[full]])
        fine = score >= floors[query]
        kept = [(query[fine], vector[fine], score[fine])]
    return kept[0] if kept else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def indexed(vectors: DataFrame) -> DataFrame:
    """The rows with the code of their embedding."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in np.unique(batch.column("dims").to_numpy()):
                part = batch.filter(pa.array(batch.column("dims").to_numpy() == dims))
                codes, scale, spread = encode(matrix(part))
                columns = [*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale), pa.array(spread)]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "code", "scale", "spread"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{kinds}, code binary, scale double, spread double")


def matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table.column("embedding")
    column = column.combine_chunks() if isinstance(table, pa.Table) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(table.num_rows, -1)


def nearest(
    spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = K,
    shard_vectors: int = SHARD_VECTORS, block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id, rank, vec_id, score``, the exact inner product.

    Both inputs have ``vec_id`` and ``embedding``.  Ties go to the smaller id.  Vectors that are null, empty,
    zero or hold null or non-finite components, and rows without an id, take no part; a query is compared
    with vectors of its own length, and never with rows of its own id.  Repeated query rows are each answered
    in full; of repeated vectors each takes a rank.
    """

    def usable(rows: DataFrame) -> DataFrame:
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
            F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0)
        ).withColumn("dims", F.size("embedding"))

    # Of equal vectors the k smallest ids, and one more as a query leaves out its own, each as often as it can be among k.
    equal = Window.partitionBy("dims", "embedding").orderBy("vec_id")
    ids = usable(vectors).groupBy("dims", "embedding", "vec_id").agg(F.least(F.count("*"), F.lit(k)).cast("int").alias("times"))
    ids = ids.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1)
    groups = ids.groupBy("dims", "embedding").agg(F.flatten(F.collect_list(F.array_repeat("vec_id", F.col("times")))).alias("ids")).withColumn("member", F.monotonically_increasing_id())
    index = written(spark, indexed(groups), "vector-codes")
    asked = written(spark, usable(queries).withColumn("query", F.monotonically_increasing_id()), "queries")
    shards = max(1, -(-index.count() // shard_vectors))
    blocks = max(1, -(-asked.count() // block_queries))
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.withColumn("shard", deal("member", shards)).withColumn("block", every(blocks)).drop("ids")
    right = asked.withColumn("block", deal("query", blocks)).withColumn("shard", every(shards))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "query_id": pa.array([], pa.int64()), "member": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        codes = np.frombuffer(b"".join(left.column("code").to_pylist()), np.uint8).reshape(left.num_rows, -1)
        scale, spread = (left.column(c).to_numpy() for c in ("scale", "spread"))
        # One more than asked for, as the query itself may be among them.
        query, vector, score = nearest_in_shard(matrix(left), codes, scale, spread, matrix(right), k + 1)
        return pa.table({
            "query": right.column("query").to_numpy()[query], "query_id": right.column("vec_id").to_numpy()[query],
            "member": left.column("member").to_numpy()[vector], "score": score,
        })

    keys = ["dims", "shard", "block"]
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, "query long, query_id long, member long, score double")
    named = hits.join(index.select("member", "ids"), "member").select("query", "query_id", F.explode("ids").alias("vec_id"), "score")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return named.where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings found, among all, for every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(spark, vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
