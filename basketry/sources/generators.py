"""Synthetic tables generated on the executors from ``spark.range``.

Every value is drawn from the seeded hash of its row key (see
``functions.hashing``), so the same parameters give the same rows at any
partition count and on any cluster size, and any number of rows can be
generated without touching the driver.  One MD5 digest supplies all letters of
a name (a hex pair per letter) or all digits of a number (a hex digit each).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.hashing import keyed_hash, uniform_int
from basketry.schemas import CAMP_RAW, COUNTRIES, ROBOT, ROBOT_TYPES, USER_RECORD


def _digest(seed: int, tag: str, *parts) -> Column:
    pieces = [F.lit(str(seed)), F.lit(tag)] + [
        (F.col(p) if isinstance(p, str) else p).cast("string") for p in parts
    ]
    return F.md5(F.concat_ws(":", *pieces))


def _hex_at(digest: Column, pos: Column | int, width: int) -> Column:
    start = pos if isinstance(pos, Column) else F.lit(pos)
    return F.conv(F.substring(digest, start, F.lit(width)), 16, 10).cast("int")


def _name(seed: int, tag: str, *parts) -> Column:
    """A capital letter followed by 4 to 13 lower-case letters, all from one digest."""
    d = _digest(seed, tag, *parts)
    length = F.lit(5) + F.pmod(_hex_at(d, 1, 2), F.lit(10))
    letters = F.transform(
        F.sequence(F.lit(0), length - 1),
        lambda i: F.when(i == 0, F.chr(F.lit(65) + F.pmod(_hex_at(d, 3 + i * 2, 2), F.lit(26)))).otherwise(
            F.chr(F.lit(97) + F.pmod(_hex_at(d, 3 + i * 2, 2), F.lit(26)))
        ),
    )
    return F.array_join(letters, "")


def _digits(seed: int, tag: str, count: int, modulus: int, offset: int, *parts) -> list[Column]:
    d = _digest(seed, tag, *parts)
    return [
        (F.lit(offset) + F.pmod(_hex_at(d, i + 1, 1), F.lit(modulus))).cast("string")
        for i in range(count)
    ]


def purchase_log(spark: SparkSession, n: int = 20000, seed: int = 42) -> DataFrame:
    """Users with ids 1..n: country, name, age, phone and 2-14 purchased items each."""
    if n < 0:
        raise ValueError("n must not be negative")
    ids = spark.range(1, n + 1).select(F.col("id"))
    countries = F.array(*[F.lit(c) for c in COUNTRIES])
    phone = _digits(seed, "phonenumber", 10, 9, 0, "id")
    n_items = uniform_int(keyed_hash(seed, "items", "id"), 2, 14)
    items = F.transform(
        F.sequence(F.lit(1), n_items),
        lambda i: F.struct(
            i.cast("int").alias("item_id"),
            _name(seed, "item_name", F.col("id"), i).alias("item_name"),
            uniform_int(keyed_hash(seed, "item_price", F.col("id"), i), 10, 1999).alias("item_price"),
        ),
    )
    df = ids.select(
        F.element_at(countries, uniform_int(keyed_hash(seed, "country", "id"), 1, len(COUNTRIES))).alias("country"),
        F.col("id"),
        _name(seed, "username", "id").alias("username"),
        uniform_int(keyed_hash(seed, "age", "id"), 26, 59).alias("age"),
        F.concat(
            F.concat(*phone[:3]), F.lit("-"), F.concat(*phone[3:6]), F.lit("-"), F.concat(*phone[6:])
        ).alias("phonenumber"),
        items.alias("purchases"),
    )
    return df.to(USER_RECORD)


BIRTH_START = dt.date(2001, 1, 1)
BIRTH_END = dt.date(2005, 12, 31)  # excluded


def camp_log(spark: SparkSession, batches: int = 10, size: int = 100, seed: int = 42) -> DataFrame:
    """``batches * size`` registrations; all rows of a batch share one camp drawn from 0-119."""
    rows = spark.range(batches * size).select(F.col("id").alias("row"))
    batch = F.floor(F.col("row") / F.lit(size)).cast("long")
    days = (BIRTH_END - BIRTH_START).days
    individual = _digits(seed, "individual_id", 12, 9, 1, "row")
    df = rows.select(
        "row",
        uniform_int(keyed_hash(seed, "camp_id", batch), 0, 119).alias("camp_id"),
        F.concat(*individual).alias("individual_id"),
        F.concat(
            F.chr(F.lit(65) + uniform_int(keyed_hash(seed, "pass_letter", "row"), 0, 25)),
            F.format_string("%04d", uniform_int(keyed_hash(seed, "pass_number", "row"), 0, 9999)),
        ).alias("pass_code"),
        F.date_add(F.lit(BIRTH_START), uniform_int(keyed_hash(seed, "date_of_birth", "row"), 0, days - 1)).alias(
            "date_of_birth"
        ),
        uniform_int(keyed_hash(seed, "cut_off", "row"), 75, 149).alias("cut_off"),
    )
    return df.select("row", *[F.col(f.name).cast(f.dataType) for f in CAMP_RAW.fields])


def robots(spark: SparkSession, n: int = 10, prefix: str = "CR-", seed: int = 42) -> DataFrame:
    """n robots: prefixed two-digit id (may repeat), one of six types and a version-4 UUID."""
    rows = spark.range(n).select(F.col("id").alias("row"))
    types = F.array(*[F.lit(t) for t in ROBOT_TYPES])
    d = _digest(seed, "universal_id", "row")
    variant = F.substring(F.lit("89ab"), F.lit(1) + F.pmod(_hex_at(d, 17, 1), F.lit(4)), F.lit(1))
    uuid = F.concat_ws(
        "-",
        F.substring(d, 1, 8),
        F.substring(d, 9, 4),
        F.concat(F.lit("4"), F.substring(d, 14, 3)),
        F.concat(variant, F.substring(d, 18, 3)),
        F.substring(d, 21, 12),
    )
    df = rows.select(
        "row",
        F.concat(F.lit(prefix), F.format_string("%02d", uniform_int(keyed_hash(seed, "robot_id", "row"), 0, 99))).alias(
            "robot_id"
        ),
        F.element_at(types, uniform_int(keyed_hash(seed, "robot_type", "row"), 1, len(ROBOT_TYPES))).alias(
            "robot_type"
        ),
        uuid.alias("universal_id"),
    )
    return df.select("row", *[F.col(f.name).cast(f.dataType) for f in ROBOT.fields])
