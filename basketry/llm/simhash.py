"""Near-duplicate documents by SimHash, with meet-in-the-middle ball hashing.

A document's fingerprint has a bit set where most of its word shingles' hashes
have it set.  Two fingerprints within ``max_distance`` differing bits always
have a variant in common: one reaches it by flipping half of the differing bits,
rounded down, the other by flipping the rest.  Meeting on variants therefore
finds every link without comparing pairs:

* fingerprints are made distinct first, so copies never multiply work;
* each fingerprint is sent to the regions (values of some of its bits) that its
  variants can fall in, and the variants themselves are made inside the region's
  task – the shuffle carries a few dozen numbers per fingerprint, not thousands;
* within a region, all fingerprints that meet at a variant are chained to one of
  them, so a dense family gives a few links per member instead of all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import documents, id_and_text, slices, utf8_texts, written
from basketry.llm.components import connected_components, join_facts

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Fingerprints per region on average, and variants held in memory at once.
REGION_FINGERPRINTS = 8192
VARIANTS_AT_ONCE = 1 << 22


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over lower-cased word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in utf8_texts(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    rows = id_and_text(docs)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def _flips(free: list[int], count: int) -> np.ndarray:
    """Every number with exactly ``count`` of the ``free`` bits set."""
    return np.array([sum(1 << b for b in chosen) for chosen in combinations(free, count)], np.uint64)


def _unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members the same label, the smallest in reach, in place."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(shorter := labels[labels], labels):
            labels[:] = shorter


def _meet(at: np.ndarray, used: np.ndarray, member: np.ndarray, free: list[int], distance: int, labels: np.ndarray) -> None:
    """Unite members whose balls share a variant in one region.

    ``at`` is a member's fingerprint moved into the region, ``used`` the flips that took.
    """
    near, far = distance // 2, distance - distance // 2
    load = sum(int((used == u).sum()) * math.comb(len(free), near - u) for u in range(near + 1))
    if load > VARIANTS_AT_ONCE and free:  # halve the region at its most balanced bit
        ones = [abs(float(((at >> np.uint64(b)) & np.uint64(1)).mean()) - 0.5) for b in free]
        bit = free[int(np.argmin(ones))]
        rest = [b for b in free if b != bit]
        value = ((at >> np.uint64(bit)) & np.uint64(1)).astype(bool)
        for side in (False, True):
            moved = (value != side) & (used < far)
            keep = (value == side) | moved
            flipped = np.where(moved, at ^ np.uint64(1 << bit), at)
            _meet(flipped[keep], (used + moved)[keep], member[keep], rest, distance, labels)
        return

    variants, owners = [], []
    for u in range(near + 1):
        mine = used == u
        for extra in range(near - u + 1):
            flips = _flips(free, extra)
            variants.append((at[mine][:, None] ^ flips).ravel())
            owners.append(np.repeat(member[mine], len(flips)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    if not len(variant):
        return
    order = np.argsort(variant, kind="stable")
    variant, owner = variant[order], owner[order]
    first = np.concatenate([[True], variant[1:] != variant[:-1]])
    meeting, leader = variant[first], owner[first]
    _unite(labels, owner, leader[np.cumsum(first) - 1])
    if far == near:
        return

    # Odd distances: one side flips one bit more.  A table of hashed variants skips nearly all of these.
    size = max(16, min(26, int(len(meeting)).bit_length() + 4))
    shift, odd = np.uint64(64 - size), np.uint64(0x9E3779B97F4A7C15)
    table = np.zeros(1 << size, bool)
    table[(meeting * odd) >> shift] = True
    for u in range(far + 1):
        mine = np.flatnonzero(used == u)
        flips = _flips(free, far - u)
        step = max(1, VARIANTS_AT_ONCE // max(1, len(flips)))
        for start in range(0, len(mine) if len(flips) else 0, step):
            part = mine[start : start + step]
            reach = (at[part][:, None] ^ flips).ravel()
            maybe = np.flatnonzero(table[(reach * odd) >> shift])
            place = np.minimum(np.searchsorted(meeting, reach[maybe]), len(meeting) - 1)
            met = meeting[place] == reach[maybe]
            _unite(labels, member[part][maybe[met] // len(flips)], leader[place[met]])


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` has one column ``bits`` of distinct fingerprints.  The links join exactly the
    fingerprints that chains of close pairs join; a family of close fingerprints gets one link per
    member and region rather than one per pair.
    """
    reach = max_distance - max_distance // 2
    # Enough regions that one holds a bounded share of the fingerprints; counting reads one column.
    region_bits = min(40, max(0, math.ceil(math.log2(max(1, distinct.count()) / REGION_FINGERPRINTS))))
    mask = (1 << region_bits) - 1
    moves = [int(m) for k in range(min(reach, region_bits) + 1) for m in _flips(list(range(region_bits)), k)]
    sent = distinct.select(
        "bits", F.explode(F.array(*[F.col("bits").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(m).cast("long")) for m in moves])).alias("region")
    )

    def run(key: tuple, group: pa.Table) -> pa.Table:
        bits = np.unique(group.column("bits").to_numpy()).view(np.uint64)
        moved = (bits & np.uint64(mask)) ^ np.uint64(key[0].as_py())
        labels = np.arange(len(bits))
        used = np.bitwise_count(moved).astype(np.int64)
        _meet(bits ^ moved, used, labels.copy(), list(range(region_bits, 64)), max_distance, labels)
        linked = np.flatnonzero(labels != np.arange(len(bits)))
        return pa.table({"a": bits[linked].view(np.int64), "b": bits[labels[linked]].view(np.int64)})

    return sent.groupBy("region").applyInArrow(run, "a long, b long")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at most ``max_distance``
    bits apart, the row's own included.  Null and empty texts have fingerprint zero and link like any
    other; repeated rows are kept; a null id is never a component's id unless no other exists.
    """
    hashed = written(spark, fingerprints(docs, shingle_words), "fingerprints")
    firsts = written(spark, hashed.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "firsts")
    roots = connected_components(spark, links(firsts.select("bits"), max_distance))
    member = written(spark, roots.join(firsts, F.col("node") == F.col("bits")).select("bits", "root", "first_id"), "members")
    least = member.groupBy("root").agg(F.min("first_id").alias("least_id"), F.count("*").alias("n"))
    linked = join_facts(member, least, "root", member.count()).select("bits", "least_id")
    components = written(
        spark, firsts.join(linked, "bits", "left").select("bits", F.coalesce("least_id", "first_id").alias("component_id")), "components"
    )
    return hashed.join(components, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(spark, documents(spark, tables_dir))
