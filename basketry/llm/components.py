"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import written


# A key with more than one in FREQUENT of all rows is frequent, so there are never more than FREQUENT such keys.
FREQUENT = 10_000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``facts``, one row per ``key`` with the number ``n`` of its rows, to the ``total`` rows of ``rows``.

    The facts of frequent keys go to every task, so the rows of such a key stay spread; only the others are shuffled.
    """
    often = F.col("n") * FREQUENT > total
    frequent = F.broadcast(facts.where(often).drop("n"))
    others = rows.join(frequent.select(key), key, "left_anti").join(facts.where(~often).drop("n"), key)
    return rows.join(frequent, key).unionByName(others)


def _large_star(links: DataFrame, total: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).select("a", F.least("a", "m").alias("m"), "n")
    return join_facts(both.where("b > a"), least, "a", total).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame, total: int) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    found = join_facts(down, least, "a", total).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return found.union(least.select("a", "m"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The component of every linked node: rows ``(node, root)`` where root is the smallest node of the component.

    ``links`` has two orderable columns, the ends of each link; direction,
    repeats, self-links and null ends do not matter.  Roots are rows of their own.  Alternates the
    large-star and small-star steps until nothing changes, which takes a number
    of rounds in the logarithm of the component size; no step gathers a
    component, or the links of a node that has many, in one place.
    """
    edges = written(spark, links.toDF("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if seen[0] == 0 or seen == state:
            break
        state = seen
        moved = written(spark, _large_star(edges, seen[0]), "moved-links")  # as many as before
        edges = written(spark, _small_star(moved, seen[0]).where("a <> b").distinct(), "links")
    return edges.toDF("node", "root").union(edges.select("b", "b").distinct())
