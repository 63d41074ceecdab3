"""Allow or block pages by URL rules, and by trust over the graph of hosts where no rule fits.

Hosts that rules allow pages of are trusted seeds, hosts that a rule blocks whole are
distrusted seeds.  Trust follows links by personalised PageRank: what trusted hosts link
to gains trust.  Distrust follows links backwards: a host gains distrust by the share of
its links that lead to blocked hosts, however many others link there.  A host is blocked
when its distrust passes a threshold and its trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import written
from basketry.sources.tables import read_table

# (verdict, host, path): a rule covers the host, its subdomains, and paths that start with the path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
DAMPING = 0.85
SETTLED = 1e-6  # change of a score, as a share of a seed's own, from which it counts as settled
# Share of an average host's distrust from which a host is blocked.
DISTRUST = 0.1

_LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*([a-z][a-z0-9+.\-]*://[^/?#"'<>\s]+)"""


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; empty without one."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    found = None
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``(a, b)`` between different hosts: absolute links in the HTML, and each host to its parent domain."""
    linked = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINK), 1), host_of))
    parent = F.regexp_extract("host", r"\A[^.]+\.(.+\..+)\z", 1)
    targets = F.concat(F.coalesce(linked, F.array().cast("array<string>")), F.array(parent))
    return pages.select(host_of(F.col("url")).alias("host"), "html").select(
        F.col("host").alias("a"), F.explode(targets).alias("b")
    ).where("a <> '' and b <> '' and a <> b").distinct()


def spread(spark: SparkSession, links: DataFrame, seeds: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Scores ``(host, score)`` that pass from ``a`` to ``b`` by each link's ``share``, restarting at ``seeds`` (hosts, all weighted alike).

    Goes on until no score changes any more.  Hosts out of reach are absent, and a host without links
    keeps what reaches it.
    """
    weighted = links.select("a", "b", (damping * F.col("share")).alias("part"))
    start = seeds.select("host", F.lit(1.0 - damping).alias("score"))
    before = start
    while True:
        ranks = before
        for _ in range(4):
            moved = ranks.join(weighted, F.col("host") == F.col("a")).select(F.col("b").alias("host"), (F.col("score") * F.col("part")).alias("score"))
            ranks = start.union(moved).groupBy("host").agg(F.sum("score").alias("score"))
        ranks = written(spark, ranks, "host-ranks")
        change = ranks.union(before.select("host", -F.col("score"))).groupBy("host").agg(F.abs(F.sum("score")).alias("change"))
        if (change.agg(F.max("change")).first()[0] or 0) <= SETTLED * (1 - damping):
            return ranks
        before = ranks


def url_verdicts(spark: SparkSession, pages: DataFrame, rules=RULES, distrust: float = DISTRUST) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` of every page.

    The verdict is the longest fitting rule's; without one it is ``block`` where the host's distrust is at
    least ``distrust`` of a seed's share and more than its trust, else ``allow``.  Null URLs and URLs
    without ``://`` have empty host and path and are allowed.  Repeated rows are each returned.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("by_rule", rule_for(F.col("host"), F.col("path"), rules))
    whole = [h for v, h, p in rules if v == "block" and p == "/"]
    hosts = judged.groupBy("host").agg(F.max(F.coalesce(F.col("by_rule.verdict") == "allow", F.lit(False))).alias("allowed"))
    blocked = F.lit(False)
    for host in whole:
        blocked = blocked | (F.col("host") == host) | F.col("host").endswith("." + host)
    hosts = written(spark, hosts.withColumn("blocked", blocked & ~F.col("allowed")), "hosts")
    pairs = written(spark, host_links(pages), "host-pairs")
    degree = pairs.groupBy("a").agg(F.count("*").alias("degree"))
    links = written(spark, pairs.join(degree, "a").select("a", "b", (1 / F.col("degree")).alias("share")), "host-links")
    trust = spread(spark, links, hosts.where("allowed").select("host"))
    # Hosts that are only linked to are blocked whole where no rule allows any of their paths.
    partly = F.lit(False)
    for path in {p for v, _, p in rules if v == "allow"}:
        partly = partly | F.coalesce(rule_for(F.col("host"), F.lit(path), rules)["verdict"] == "allow", F.lit(False))
    linked = links.select(F.col("b").alias("host")).distinct().where(blocked & ~partly).join(hosts, "host", "left_anti")
    distrusted = written(spark, hosts.where("blocked").select("host").union(linked), "distrusted-hosts")
    back = spread(spark, links.select(F.col("b").alias("a"), F.col("a").alias("b"), "share"), distrusted)
    scores = trust.withColumnRenamed("score", "trust").join(back.withColumnRenamed("score", "distrust"), "host", "full")
    scored = judged.join(written(spark, scores, "host-scores"), "host", "left").fillna(0.0, ["trust", "distrust"])
    bad = (F.col("distrust") >= distrust * (1 - DAMPING)) & (F.col("distrust") > F.col("trust"))
    return scored.select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust",
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every crawled page."""
    return url_verdicts(spark, read_table(spark, tables_dir, "pages"))
