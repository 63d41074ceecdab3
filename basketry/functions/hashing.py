"""Seeded, partition-independent pseudo-random numbers.

``h(x)`` is the first 15 hex digits of the MD5 of the UTF-8 text ``x`` read as an
integer (a value in ``[0, 2**60)``).  It depends only on the text, so a sample or a
generated value is the same at any partition count and on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_RANGE = 1 << HASH_BITS


def hash_text(text: Column) -> Column:
    """h(text): first 15 hex digits of md5(text) as a bigint."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def keyed_hash(seed: int | Column, tag: str | Column, *parts: Column | str) -> Column:
    """h("seed:tag:part1:part2...") with every part written in decimal/text form."""
    pieces = [
        seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed)),
        tag.cast("string") if isinstance(tag, Column) else F.lit(tag),
    ]
    for part in parts:
        pieces.append((F.col(part) if isinstance(part, str) else part).cast("string"))
    return hash_text(F.concat_ws(":", *pieces))


def uniform_int(h: Column, low: int, high: int) -> Column:
    """Map a hash to an int uniformly in ``[low, high]`` (inclusive)."""
    return (F.lit(low) + F.pmod(h, F.lit(high - low + 1))).cast("int")
