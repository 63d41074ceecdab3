"""Equi-joins: record pairs, flat joins, outer joins with placeholders, lookups and join-backs.

Join keys use SQL equality, so a NULL key matches nothing.  A dimension table is
broadcast only after its row count has been checked against a bound; beyond the
bound the join falls back to Spark's shuffle join.  Outer joins against a small
dimension stream the large side once through a broadcast join and find
dimension rows without a match with a key-only anti join, so the large side is
never shuffled by a skewed key (one country may hold a third of all rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schemas import UNKNOWN_CITY, UNKNOWN_CONTINENT, UNKNOWN_REGION

# Largest dimension (in rows) that is sent whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000

JOIN_TYPES = ("inner", "left", "right", "full")


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted, so the bound is proven)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it is proven to hold at most ``max_rows`` rows.

    Meant for small derived tables such as per-country aggregates: the rows are
    fetched up to the bound, so the table is computed once and nothing stays
    cached; beyond the bound the table is returned as it is and the join
    shuffles instead.
    """
    rows = df.limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def outer_join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str,
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a large ``facts`` table to a small ``dim`` table on ``fact_key = dim_key``.

    The two inputs must have disjoint column names.  The result has every column
    of both plus ``_has_fact`` and ``_has_dim`` flags that are NULL for the
    missing side of an unmatched row.  When ``dim`` fits the broadcast bound the
    facts stream once through a broadcast hash join (inner for ``inner`` and
    ``right``, left outer for ``left`` and ``full``); dimension rows without a
    fact (``right``/``full``) come from an anti join of ``dim`` against the
    distinct fact keys, a key-only scan with map-side deduplication.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}, got {how!r}")
    f = facts.withColumn("_has_fact", F.lit(True))
    d = dim.withColumn("_has_dim", F.lit(True))
    if not fits_broadcast(dim, max_rows):
        return f.join(d, f[fact_key] == d[dim_key], how)
    small = F.broadcast(d)
    streamed = f.join(small, f[fact_key] == small[dim_key], "left" if how in ("left", "full") else "inner")
    if how in ("inner", "left"):
        return streamed
    keys = facts.select(F.col(fact_key).alias("_fk")).where(F.col("_fk").isNotNull()).distinct()
    lonely = d.join(keys, d[dim_key] == keys["_fk"], "left_anti")
    return streamed.unionByName(lonely, allowMissingColumns=True)


def _sides(cities: DataFrame, continents: DataFrame) -> tuple[DataFrame, DataFrame]:
    left = cities.select(
        F.col("country").alias("_city_key"),
        F.col("city").alias("_city"),
        F.struct("city", "country").alias("city"),
    )
    right = continents.select(
        F.col("country").alias("_cont_key"),
        F.col("continent").alias("_continent"),
        F.col("region").alias("_region"),
        F.struct("country", "continent", "region").alias("continent"),
    )
    return left, right


def record_pairs(cities: DataFrame, continents: DataFrame, how: str = "inner") -> DataFrame:
    """Key plus both whole records; for a left join the unmatched right record is NULL."""
    if how not in ("inner", "left"):
        raise ValueError("record pairs support inner and left joins")
    left, right = _sides(cities, continents)
    joined = outer_join_dimension(left, right, "_city_key", "_cont_key", how)
    return joined.select(F.col("_city_key").alias("country"), "city", "continent")


def flat_inner_join(cities: DataFrame, continents: DataFrame) -> DataFrame:
    """City, Country, Continent, Region with the cities side's country dropped."""
    left, right = _sides(cities, continents)
    joined = outer_join_dimension(left, right, "_city_key", "_cont_key", "inner")
    return joined.select(
        F.col("_city").alias("City"),
        F.col("_cont_key").alias("Country"),
        F.col("_continent").alias("Continent"),
        F.col("_region").alias("Region"),
    )


def _placeholder(present: Column, value: Column, default: str) -> Column:
    """``value`` for a row whose side exists (NULL fields kept), else ``default``."""
    return F.when(present.isNull(), F.lit(default)).otherwise(value)


def city_continent(cities: DataFrame, continents: DataFrame, how: str = "right") -> DataFrame:
    """City, Continent, Region with placeholders only for a missing side.

    A missing cities side gives 'Unknown City'; a missing continents side gives
    'Unknown Continent' and 'Unknown Region'.  A matched row keeps NULL fields.
    """
    left, right = _sides(cities, continents)
    joined = outer_join_dimension(left, right, "_city_key", "_cont_key", how)
    return joined.select(
        _placeholder(F.col("_has_fact"), F.col("_city"), UNKNOWN_CITY).alias("City"),
        _placeholder(F.col("_has_dim"), F.col("_continent"), UNKNOWN_CONTINENT).alias("Continent"),
        _placeholder(F.col("_has_dim"), F.col("_region"), UNKNOWN_REGION).alias("Region"),
    )


def city_counts_by_continent(cities: DataFrame, continents: DataFrame) -> DataFrame:
    """City rows and distinct non-NULL city names per (continent, region), full outer.

    Cities stream through a broadcast join with continents; the distinct count
    is aggregated map-side on (continent, region, city), so no shuffle carries
    whole city rows.
    """
    facts = cities.select("country", "city", F.lit(1).alias("_n"))
    right = continents.select(
        F.col("country").alias("_cont_key"), "continent", "region"
    )
    joined = outer_join_dimension(facts, right, "country", "_cont_key", "full")
    has_dim = F.col("_has_dim")
    grouped = joined.select(
        _placeholder(has_dim, F.col("continent"), UNKNOWN_CONTINENT).alias("continent"),
        _placeholder(has_dim, F.col("region"), UNKNOWN_REGION).alias("region"),
        F.coalesce(F.col("_n"), F.lit(0)).alias("_n"),
        F.col("city"),
    )
    return grouped.groupBy("continent", "region").agg(
        F.sum("_n").cast("long").alias("cities"),
        F.countDistinct("city").alias("distinct_cities"),
    )


def spend_by_continent(amounts: DataFrame, continents: DataFrame) -> DataFrame:
    """users and total_spend per (continent, region); unmatched countries get placeholders.

    Users are totalled per country before the join, so the join sees one row per
    country instead of one per user.
    """
    per_country = amounts.groupBy("country").agg(
        F.count(F.lit(1)).alias("_users"), F.sum("total_amount").alias("_spend")
    )
    right = continents.select(F.col("country").alias("_cont_key"), "continent", "region")
    joined = outer_join_dimension(per_country, right, "country", "_cont_key", "left")
    has_dim = F.col("_has_dim")
    return (
        joined.select(
            _placeholder(has_dim, F.col("continent"), UNKNOWN_CONTINENT).alias("continent"),
            _placeholder(has_dim, F.col("region"), UNKNOWN_REGION).alias("region"),
            "_users",
            "_spend",
        )
        .groupBy("continent", "region")
        .agg(
            F.sum("_users").cast("long").alias("users"),
            F.sum("_spend").cast("long").alias("total_spend"),
        )
    )


def lookup(users: DataFrame, lookup_table: DataFrame, columns: list[str], keep_all: bool = False) -> DataFrame:
    """Each distinct user joined to the lookup row with the same (country, id).

    Copies of a user are removed after the join, which leaves the rows partitioned and
    sorted by (country, id), so the store is shuffled and sorted once.  With ``keep_all``
    users without a lookup row stay too, with NULL in ``columns``.
    """
    right = lookup_table.select("country", "id", *columns)
    if keep_all:
        right = right.dropDuplicates(["country", "id"])
        return users.repartition("country", "id").join(right, ["country", "id"], "left").distinct()
    return users.join(right, ["country", "id"], "inner").dropDuplicates(["country", "id"])


def lookup_misses(users: DataFrame, lookup_table: DataFrame) -> DataFrame:
    """Users with no lookup row under the same (country, id), and how many rows their id has elsewhere."""
    keys = users.select("country", "id").distinct()
    missing = keys.join(lookup_table.select("country", "id"), ["country", "id"], "left_anti")
    per_id = lookup_table.groupBy("id").agg(F.count(F.lit(1)).alias("other_country_rows"))
    return missing.join(per_id, "id", "left").select(
        "country",
        "id",
        F.coalesce(F.col("other_country_rows"), F.lit(0)).cast("long").alias("other_country_rows"),
    )


def extremes_long(extremes: DataFrame) -> DataFrame:
    """(kind, country, amount) rows: 'max' for the maximum, 'min' for the minimum positive total."""
    return extremes.select(
        "country",
        F.expr("stack(2, 'max', max_amount, 'min', min_amount) AS (kind, amount)"),
    ).where(F.col("amount").isNotNull())


def join_back_composite(costs: DataFrame, extremes: DataFrame) -> DataFrame:
    """Users behind each country's extreme amounts, matched on country and amount.

    The extremes table has one row per country and kind; it is broadcast once
    its size is proven, so the user side is never shuffled by country.
    """
    ext = small_side(extremes_long(extremes).withColumnRenamed("country", "_c"))
    joined = costs.join(
        ext, (costs["country"] == ext["_c"]) & (costs["total_amount"] == ext["amount"]), "inner"
    )
    return joined.select(
        "kind", "country", "id", "username", "age", "phonenumber", "total_amount"
    ).distinct()


def join_back_amount(costs: DataFrame, extremes: DataFrame, keep_user_country: bool = False) -> DataFrame:
    """Users matched to each country's extreme amounts on the amount alone.

    The output's country is the aggregate's country, not the user's, so a user
    can appear under several countries.
    """
    ext = small_side(extremes_long(extremes).withColumnRenamed("country", "_c"))
    joined = costs.join(ext, costs["total_amount"] == ext["amount"], "inner")
    cols = [
        F.col("kind"),
        F.col("_c").alias("country"),
        F.col("id"),
        F.col("username"),
        F.col("age"),
        F.col("phonenumber"),
        F.col("total_amount"),
    ]
    if keep_user_country:
        cols.append(F.col("country").alias("user_country"))
    return joined.select(*cols).distinct()
