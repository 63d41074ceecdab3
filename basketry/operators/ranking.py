"""Highest and lowest spenders per country.

The top and bottom purchasers are found the way the reports define them: a
per-country maximum (or minimum above zero) and a join back on country and
amount.  The aggregate is partial and tiny (one row per country), and it is
broadcast once its size is proven, so users are never shuffled by country and
even a country where a third of all users tie is spread over all tasks.

Ranking to depth k works the same way on totals: the k largest distinct
totals per country are ranked on a small table of (country, total) counts and
joined back, so no window ever spans a country's users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.joins import small_side


def country_extremes(costs: DataFrame) -> DataFrame:
    """Per country: ``max_amount`` (zeros count) and ``min_amount`` (smallest above zero).

    Maximum and minimum ignore repeated rows, so no deduplication is needed and
    the whole job is one partial aggregation with a tiny shuffle.
    """
    return costs.groupBy("country").agg(
        F.max("total_amount").alias("max_amount"),
        F.min(F.when(F.col("total_amount") > 0, F.col("total_amount"))).alias("min_amount"),
    )


def max_spend(costs: DataFrame) -> DataFrame:
    """Largest total per country; a country where nobody bought has 0."""
    return costs.groupBy("country").agg(F.max("total_amount").alias("max_amount"))


def min_positive_spend(costs: DataFrame) -> DataFrame:
    """Smallest total above zero per country; countries without one are absent."""
    return (
        costs.where(F.col("total_amount") > 0)
        .groupBy("country")
        .agg(F.min("total_amount").alias("min_amount"))
    )


def _matching(costs: DataFrame, amounts: DataFrame, amount: str) -> DataFrame:
    """Users whose (country, total) equals a row of ``amounts``; repeated users once."""
    ext = small_side(amounts.select(F.col("country").alias("_c"), F.col(amount).alias("_a")))
    cond = (costs["country"] == ext["_c"]) & (costs["total_amount"] == ext["_a"])
    return costs.join(ext, cond, "left_semi").distinct()


def top_purchasers(costs: DataFrame) -> DataFrame:
    """Every user tied for the highest total in their country (zeros count).

    Repeated rows tie with themselves, so they are removed from the result
    rather than from the whole input.
    """
    return _matching(costs, max_spend(costs), "max_amount")


def bottom_purchasers(costs: DataFrame) -> DataFrame:
    """Every user tied for the lowest total above zero in their country."""
    return _matching(costs, min_positive_spend(costs), "min_amount")


def largest_totals(costs: DataFrame, k: int) -> DataFrame:
    """The k largest different totals of each country."""
    by_total = Window.partitionBy("country").orderBy(F.desc("total_amount"))
    pairs = costs.select("country", "total_amount").distinct()
    return pairs.withColumn("_d", F.dense_rank().over(by_total)).where(F.col("_d") <= k).drop("_d")


def top_k(costs: DataFrame, k: int) -> DataFrame:
    """Users whose rank (1 + users of the country with a strictly larger total) is <= k.

    ``costs`` (country, id, total_amount) may hold repeated users.  Ranks are
    computed on totals, not on users:

    1. the k largest distinct totals of each country are found among the
       distinct (country, total) pairs (a partial ``WindowGroupLimit`` keeps k
       per task and country);
    2. the users holding one of those totals (a broadcast semi join) are
       deduplicated and counted per (country, total);
    3. each candidate total's rank is 1 plus the users above it, a running sum
       over at most k rows per country;
    4. the ranks are broadcast back onto the candidate users.

    No window ever spans a country's users, so a country holding a third of all
    users, or a huge tie at the top, is spread over all tasks.  Ties at the cut
    are all kept.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates = costs.join(small_side(largest_totals(costs, k)), ["country", "total_amount"], "left_semi").distinct()
    counts = candidates.groupBy("country", "total_amount").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy("country").orderBy(F.desc("total_amount")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        "country",
        "total_amount",
        (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int").alias("rank"),
    ).where(F.col("rank") <= k)
    return candidates.join(small_side(ranks), ["country", "total_amount"], "inner")
