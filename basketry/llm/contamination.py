"""Benchmark passages inside documents, found by Wu-Manber search over words.

Every run of ``WINDOW`` consecutive words of a benchmark item is a search string.
The search looks at the last two words of each possible position: a shift table
says how many positions that pair rules out (most pairs rule out all but one), and
only a pair that ends some search string leads to its bucket of strings, where a
direct comparison confirms the match.

Search tables hold a bounded amount of benchmark text.  A larger benchmark is cut
into blocks, each searched in all documents, and the findings are merged per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import documents, id_and_text, slices, utf8_texts
from basketry.sources.tables import read_table

WINDOW = 13
# Benchmark text per search table, which every task holds in memory.
BLOCK_BYTES = 2 << 20

_WORD_BYTES = set(range(0x30, 0x3A)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
_LOWER = bytes(range(256)).lower()
_CLEAN = bytes(b if b in _WORD_BYTES else 0x20 for b in _LOWER)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of digits, ASCII letters and all characters beyond ASCII."""
    return text.translate(_CLEAN).split()


def search_tables(items: Iterable[tuple[str, bytes]], window: int = WINDOW) -> dict[int, tuple[dict, dict]]:
    """Shift table and buckets for each search-string length; items shorter than ``window`` are one string."""
    strings: dict[int, dict[tuple, set]] = {}
    for name, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            strings.setdefault(size, {}).setdefault(tuple(words[i : i + size]), set()).add(name)
    tables = {}
    for size, found in strings.items():
        shifts: dict[tuple, int] = {}
        buckets: dict[tuple, dict] = {}
        block = min(2, size)
        for string, names in found.items():
            for end in range(block, size + 1):
                pair = string[end - block : end]
                shifts[pair] = min(shifts.get(pair, size), size - end)
            buckets.setdefault(string[size - block :], {})[string] = sorted(names)
        tables[size] = (shifts, buckets)
    return tables


def search(words: list[bytes], tables: dict[int, tuple[dict, dict]]) -> tuple[list[list[int]], set[str]]:
    """Word ranges ``[start, end)`` covered by search strings, and the items those belong to."""
    hits: list[list[int]] = []
    names: set[str] = set()
    for size, (shifts, buckets) in tables.items():
        block = min(2, size)
        skip = size - block + 1
        end, last = size, len(words)
        while end <= last:
            pair = tuple(words[end - block : end])
            shift = shifts.get(pair, skip)
            if shift:
                end += shift
                continue
            found = buckets[pair].get(tuple(words[end - size : end]))
            if found:
                names.update(found)
                if hits and hits[-1][1] >= end - size >= hits[-1][0]:
                    hits[-1][1] = max(hits[-1][1], end)
                else:
                    hits.append([end - size, end])
            end += 1
    return hits, names


_FOUND = "n_words long, hits array<struct<start:long,end:long>>, items array<string>"


def _scanner(tables) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    hit_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, counts, hits, items = [], [], [], []
            for text in utf8_texts(batch):
                words = words_of(text)
                ranges, names = search(words, tables.value)
                keys.append(xxhash.xxh3_128_digest(text))
                counts.append(len(words))
                hits.append([{"start": a, "end": b} for a, b in ranges])
                items.append(sorted(names))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(counts, pa.int64()), pa.array(hits, hit_type), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "text_key", "n_words", "hits", "items"],
            )

    return run


def contamination(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``doc_id``, ``n_words``, ``hits`` (word ranges) and ``items`` (benchmark item ids as text) of every document row.

    Null and empty texts have no words; a benchmark item without words is never found, one without an
    id is listed as ``''``.  Repeated document rows are each returned.
    """
    rows = id_and_text(docs)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_key binary, {_FOUND}"
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    scans = []
    for k in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        tables = spark.sparkContext.broadcast(search_tables(((r[0], r[1].encode()) for r in part), window))
        scans.append(rows.mapInArrow(_scanner(tables), schema))
    if blocks == 1:
        return scans[0].drop("text_key")
    # Equal rows have equal findings, so each distinct row is merged once and given back as often as it came.
    merged = reduce(DataFrame.unionAll, scans).groupBy("doc_id", "text_key").agg(
        F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), F.count("*").alias("times"),
    )
    copies = F.explode(F.sequence(F.lit(1), (F.col("times") / blocks).cast("int")))
    return merged.select("doc_id", "n_words", "hits", "items", copies.alias("copy")).drop("copy")


def _covered(hits):
    """Number of words in a union of ranges."""
    start = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("n"))

    def add(seen, hit):
        fresh = F.greatest(F.lit(0).cast("long"), hit["end"] - F.greatest(hit["start"], seen["until"]))
        return F.struct(F.greatest(seen["until"], hit["end"]).alias("until"), (seen["n"] + fresh).alias("n"))

    return F.aggregate(F.array_sort(hits), start, add, lambda seen: seen["n"])


def with_verdict(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: at least one word in twenty lies in a benchmark passage."""
    return found.withColumn("n_hit", _covered(F.col("hits"))).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, from which items, and whether that contaminates it."""
    found = with_verdict(contamination(spark, documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
