"""Helpers shared by the corpus operators: written intermediates and Arrow batches."""

from __future__ import annotations

import sys
import types
import zlib
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import fresh_dir
from basketry.sources.tables import read_table

# Text handled at once inside a task; larger Arrow batches are cut into slices of about this size.
SLICE_BYTES = 8 << 20


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The result has no lineage: losing an executor costs a re-read, not a recomputation.
    """
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns the text operators read, under fixed names; extra columns never clash."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``size`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()  # the worker waits for its next task, and others need the room


def utf8_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes, null as empty."""
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id written as text, modulo the number of folds (null id: fold 0)."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0)).cast("int")


def fold_of(doc_id: Any, folds: int) -> int:
    """:func:`fold` for one value inside a task."""
    return 0 if doc_id is None else zlib.crc32(str(doc_id).encode()) % folds


def worker_cache(name: str, make: Callable[[], Any]) -> Any:
    """An object made once per Python worker process and kept between its tasks."""
    holder = sys.modules.setdefault("basketry_worker_cache", types.ModuleType("basketry_worker_cache"))
    if not hasattr(holder, name):
        setattr(holder, name, make())
    return getattr(holder, name)
