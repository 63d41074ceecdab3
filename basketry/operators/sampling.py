"""Exact-size, reproducible samples by seeded hash, and field blanking on samples.

A user is picked when its ``(h(seed:tag:id), id)`` pair is among the ``n``
smallest.  Because the hash depends only on the text, the sample is the same at
any partitioning.  Instead of sorting the table, the job finds the ``n``-th
smallest pair (the cut-off) and applies ``(h, id) <= cut-off`` as a filter or a
``CASE`` expression in one pass over the data:

1. Hash values are uniform on ``[0, 2**60)``, so ``h < t`` with
   ``t = 2**60 * 1.5n / rows`` keeps about ``1.5n`` candidates.  If too few
   distinct ids pass (copies, or bad luck) ``t`` grows and the scan repeats.
2. With at most ``LOCAL_LIMIT`` candidates the cut-off is the last of the ``n``
   smallest, found with a bounded top-n.  Larger candidate sets are narrowed by
   a histogram of hash buckets (one small aggregate per round) until the
   bucket that holds the cut-off is small enough.

Only scalars (counts and one cut-off pair) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.hashing import HASH_RANGE, keyed_hash
from basketry.operators.joins import small_side
from basketry.schemas import PURCHASES, USER_COLUMNS

LOCAL_LIMIT = 200_000
HISTOGRAM_BUCKETS = 1024
DEFAULT_SEED = 42

Cutoff = tuple[int, int]


def _nth_smallest(cand: DataFrame, n: int) -> Cutoff:
    """The n-th smallest (h, id) of a distinct candidate set holding at least n rows."""
    lo, hi, need = 0, HASH_RANGE, n
    window = cand
    while True:
        size = window.count()
        if size <= LOCAL_LIMIT:
            top = window.orderBy("h", "id").limit(need)
            row = top.agg(F.max(F.struct("h", "id")).alias("m")).first()["m"]
            return int(row["h"]), int(row["id"])
        width = -(-(hi - lo) // HISTOGRAM_BUCKETS)
        bucket = F.expr(f"(h - {lo}L) div {width}L")
        counts = sorted(
            (int(r["b"]), int(r["c"]))
            for r in window.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()
        )
        before = 0
        for b, c in counts:
            if before + c >= need:
                need -= before
                lo, hi = lo + b * width, min(hi, lo + (b + 1) * width)
                break
            before += c
        window = cand.where((F.col("h") >= F.lit(lo)) & (F.col("h") < F.lit(hi)))


def hash_cutoffs(ids: DataFrame, sizes: dict[str, int], seed: int) -> dict[str, Cutoff | None]:
    """For each tag, the n-th smallest distinct ``(h(seed:tag:id), id)``; None when fewer than n ids exist.

    ``ids`` needs only an ``id`` column; repeated ids count once.  All tags share
    one scan per round: each row emits a candidate for every tag whose
    threshold its hash passes, so four samples cost the same passes as one.
    """
    if any(n < 0 for n in sizes.values()):
        raise ValueError("sample sizes must not be negative")
    result: dict[str, Cutoff | None] = {tag: (-1, -1) for tag, n in sizes.items() if n == 0}
    rows = ids.count()
    pending = {tag: n for tag, n in sizes.items() if n > 0}
    for tag, n in list(pending.items()):
        if rows <= n:
            result[tag] = None
            del pending[tag]
    thresholds = {
        tag: min(HASH_RANGE, int(HASH_RANGE * min(1.0, 1.5 * n / max(rows, 1))) + 1)
        for tag, n in pending.items()
    }
    while pending:
        options = [
            F.when(
                keyed_hash(seed, tag, "id") < F.lit(thresholds[tag]),
                F.struct(F.lit(tag).alias("tag"), keyed_hash(seed, tag, "id").alias("h")),
            )
            for tag in pending
        ]
        cand = (
            ids.select("id", F.explode(F.filter(F.array(*options), lambda o: o.isNotNull())).alias("o"))
            .select(F.col("o.tag").alias("tag"), F.col("o.h").alias("h"), "id")
            .distinct()
            .persist()
        )
        try:
            found = {r["tag"]: r["c"] for r in cand.groupBy("tag").agg(F.count(F.lit(1)).alias("c")).collect()}
            ready = [t for t in pending if found.get(t, 0) >= pending[t]]
            small = [t for t in ready if found[t] <= LOCAL_LIMIT]
            if small:
                order = Window.partitionBy("tag").orderBy("h", "id")
                nth = (
                    cand.where(F.col("tag").isin(small))
                    .withColumn("_rn", F.row_number().over(order))
                    .where(
                        F.col("_rn")
                        == F.element_at(F.create_map(*[x for t in small for x in (F.lit(t), F.lit(pending[t]))]), F.col("tag"))
                    )
                    .collect()
                )
                for r in nth:
                    result[r["tag"]] = (int(r["h"]), int(r["id"]))
            for tag in ready:
                if tag not in small:
                    result[tag] = _nth_smallest(cand.where(F.col("tag") == tag).select("h", "id"), pending[tag])
            for tag in ready:
                del pending[tag]
        finally:
            cand.unpersist()
        for tag in list(pending):
            if thresholds[tag] >= HASH_RANGE:
                result[tag] = None
                del pending[tag]
            else:
                thresholds[tag] = min(HASH_RANGE, thresholds[tag] * 4)
    return result


def hash_cutoff(ids: DataFrame, n: int, seed: int, tag: str) -> Cutoff | None:
    """The n-th smallest distinct ``(h(seed:tag:id), id)``, or None when fewer than n ids exist."""
    return hash_cutoffs(ids, {tag: n}, seed)[tag]


def is_picked(seed: int, tag: str, cutoff: Cutoff | None, id_col: str = "id") -> Column:
    """True for rows whose (hash, id) is at or below the cut-off (all rows for None)."""
    if cutoff is None:
        return F.lit(True)
    h = keyed_hash(seed, tag, id_col)
    ch, cid = cutoff
    return (h < F.lit(ch)) | ((h == F.lit(ch)) & (F.col(id_col) <= F.lit(cid)))


def sample_exact(users: DataFrame, n: int, seed: int = DEFAULT_SEED, tag: str = "sample") -> DataFrame:
    """Exactly min(n, users) distinct users, the n smallest by (h(seed:tag:id), id)."""
    cutoff = hash_cutoff(users.select("id"), n, seed, tag)
    return users.where(is_picked(seed, tag, cutoff)).select(*USER_COLUMNS).distinct()


def blank_value(field: str) -> Column:
    """The value a blanked field takes: an empty list for purchases, NULL otherwise."""
    if field == "purchases":
        return F.array().cast(PURCHASES)
    dtype = {"username": "string", "age": "int", "phonenumber": "string"}[field]
    return F.lit(None).cast(dtype)


def blank_on_sample(users: DataFrame, field: str, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every distinct user, with ``field`` blanked on the n users picked by h(seed:field:id)."""
    cutoff = hash_cutoff(users.select("id"), n, seed, field)
    picked = is_picked(seed, field, cutoff)
    distinct = users.select(*USER_COLUMNS).distinct()
    return distinct.withColumn(field, F.when(picked, blank_value(field)).otherwise(F.col(field)))


# Blanking passes of the missing-value job, in the order they run: field and sample size.
MISSING_VALUE_PASSES = [("phonenumber", 100), ("age", 100), ("username", 500), ("purchases", 100)]


def last_pass_edits(users: DataFrame, passes=MISSING_VALUE_PASSES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows picked by any pass, rewritten with only the edit of the last pass that picked them.

    All passes sample the same snapshot; a later pass writes a whole row taken
    from that snapshot, so it undoes an earlier pass's edit on the same row.
    """
    cutoffs = hash_cutoffs(users.select("id"), dict(passes), seed)
    flags = [(field, is_picked(seed, field, cutoffs[field])) for field, _ in passes]
    last = F.lit(None).cast("int")
    for i, (_, flag) in enumerate(flags):
        last = F.when(flag, F.lit(i)).otherwise(last)
    marked = users.select(*USER_COLUMNS).withColumn("_pass", last).where(F.col("_pass").isNotNull())
    for i, (field, _) in enumerate(flags):
        marked = marked.withColumn(
            field, F.when(F.col("_pass") == i, blank_value(field)).otherwise(F.col(field))
        )
    return marked.drop("_pass").distinct()


def sample_per_group(
    users: DataFrame, group: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Per group, the n distinct users with the smallest h(seed:<group value>:id), with their rank.

    ``dense_rank() <= n`` over (hash, id) becomes a partial ``WindowGroupLimit``
    before the shuffle, so a group holding a third of all users sends at most n
    users per task.  Copies of a user share its (hash, id), hence its dense
    rank, which is then exactly the user's 1-based position.  Only keys are
    sorted; the picked users' rows are fetched afterwards and deduplicated.
    """
    window = Window.partitionBy("_g").orderBy(F.col("_h").asc(), F.col("_id").asc())
    keys = users.select(F.col(group).alias("_g"), F.col("id").alias("_id"), keyed_hash(seed, F.col(group), "id").alias("_h"))
    ranked = keys.withColumn("rank", F.dense_rank().over(window).cast("int"))
    picked = small_side(ranked.where(F.col("rank") <= n).drop("_h").distinct())
    same = F.col(group).eqNullSafe(F.col("_g")) & F.col("id").eqNullSafe(F.col("_id"))
    return users.select(*USER_COLUMNS).join(picked, same).drop("_g", "_id").distinct()
