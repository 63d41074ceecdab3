"""Jobs that generate synthetic tables shaped like the stored ones.

The stored table is read only for its schema: generated columns take the stored
names and types, and the stored rows do not affect the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.plans.sampling import load_store, open_store
from basketry.sources import generators
from basketry.sources.tables import read_table


def _shaped_like(generated: DataFrame, stored: DataFrame, extra: list[str]) -> DataFrame:
    """Cast generated columns to the stored table's names and types (keeping ``extra`` first)."""
    cols = [generated[c] for c in extra] + [generated[f.name].cast(f.dataType).alias(f.name) for f in stored.schema]
    return generated.select(*cols)


def gen_purchase_log(spark: SparkSession, tables_dir: str, n: int = 20000, seed: int = 42) -> DataFrame:
    """n synthetic users with ids 1..n and nested purchase lists, not stored."""
    stored = read_table(spark, tables_dir, "purchaselog")
    return _shaped_like(generators.purchase_log(spark, n, seed), stored, [])


def gen_camp_log(
    spark: SparkSession, tables_dir: str, batches: int = 10, size: int = 100, seed: int = 42
) -> DataFrame:
    """``batches * size`` synthetic camp registrations with a ``row`` number."""
    stored = read_table(spark, tables_dir, "camp_log")
    return _shaped_like(generators.camp_log(spark, batches, size, seed), stored, ["row"])


def gen_robots(
    spark: SparkSession, tables_dir: str, n: int = 10, prefix: str = "CR-", seed: int = 42
) -> DataFrame:
    """n synthetic robots with a ``row`` number."""
    stored = read_table(spark, tables_dir, "robots")
    return _shaped_like(generators.robots(spark, n, prefix, seed), stored, ["row"])


def generate_user_histories(
    spark: SparkSession,
    tables_dir: str,
    n: int = 20000,
    seed: int = 42,
    store_root: str | None = None,
) -> DataFrame:
    """Generate n users and write them as a country-partitioned store keyed by (country, id); read back."""
    users = gen_purchase_log(spark, tables_dir, n, seed)
    store = open_store(spark, store_root, "generated-store")
    load_store(store, users, note=f"generated n={n} seed={seed}")
    return store.read()

# Jobs of this module that run from a tables folder alone.
JOBS = [
    "gen_purchase_log",
    "gen_camp_log",
    "gen_robots",
    "generate_user_histories",
]
