"""Laying out a table so that filters on either of two columns skip most of its files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS = 6  # each column is told apart in 2^BITS ranges
ACCURACY = 10_000


def interleaved(a: Column, b: Column, bits: int = BITS) -> Column:
    """One number from two: the bits of both by turns, so that rows near in it are near in both."""
    bit = lambda value, i, to: F.shiftleft(F.shiftright(value, i).bitwiseAND(F.lit(1)), to)
    parts = [bit(value, i, 2 * i + place) for i in range(bits) for place, value in enumerate((a, b))]
    return reduce(Column.bitwiseOR, parts)


def write_by_two_columns(spark: SparkSession, df: DataFrame, first: str, second: str, path: str, files: int, bits: int = BITS) -> DataFrame:
    """Write ``df`` to ``path`` in about ``files`` files, each a narrow range of both columns; returns what each file holds.

    Both columns are cut into ranges with about as many rows each, so uneven values fill the files evenly.  Rows
    with NULL in a column go to its first range.  Returns ``file, rows`` and the smallest and largest value of
    each column, which is what readers skip files by.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    edges = df.agg(*(F.percentile_approx(c, shares, ACCURACY) for c in (first, second))).first()

    def place(column: str, bounds: list | None) -> Column:
        passed = F.filter(F.array(*map(F.lit, bounds)), lambda edge: edge <= F.col(column)) if bounds else F.array()
        return F.coalesce(F.size(passed), F.lit(0))

    key = interleaved(place(first, edges[0]), place(second, edges[1]), bits)
    kept = df.columns
    df.withColumn("_key", key).repartitionByRange(files, "_key", first, second).sortWithinPartitions("_key", first).select(*kept).write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    ends = [f(c).alias(f"{name}_{c}") for c in (first, second) for name, f in (("min", F.min), ("max", F.max))]
    return written.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *ends)
