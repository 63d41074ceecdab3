"""The user store as the jobs see it: one row per stored user, with purchase totals.

The store may hold exact repeated rows (a user written twice).  Jobs that count
users remove them; jobs whose result cannot change under repetition (maxima,
minima, distinct counts) skip that shuffle entirely.

Deduplication is done on the narrowest projection a job needs, always including
the key, so the shuffle carries a few small columns instead of whole purchase
lists.  Because every copy of a user is identical, deduplicating the projection
gives the same rows as projecting the deduplicated store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.spend import purchase_total
from basketry.schemas import USER_COLUMNS


def distinct_users(users: DataFrame) -> DataFrame:
    """Each stored user once, all record columns (exact repeated rows collapse).

    A hash aggregate over all columns: copies collapse map-side before the
    shuffle, so a user copied many times never lands whole in one task.
    """
    return users.select(*USER_COLUMNS).distinct()


def with_totals(users: DataFrame) -> DataFrame:
    """Replace the purchase list by its total: the PurchaseCost shape, not deduplicated."""
    return users.select(
        "country", "id", "username", "age", "phonenumber",
        purchase_total("purchases").alias("total_amount"),
    )


def purchase_costs(users: DataFrame) -> DataFrame:
    """One row per stored user with ``total_amount`` instead of the purchase list."""
    return with_totals(users).distinct()


def user_amounts(users: DataFrame) -> DataFrame:
    """``(country, id, total_amount)`` once per user.

    Grouping by the key (a fixed-width maximum, so a hash aggregate) leaves the
    result hash-partitioned by ``(country, id)``; a following join on the key
    reuses that partitioning.
    """
    return (
        users.select("country", "id", purchase_total("purchases").alias("total_amount"))
        .groupBy("country", "id")
        .agg(F.max("total_amount").alias("total_amount"))
    )
