"""Per-row text search and digit checksums, applied to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import checksums
from basketry.functions.text import found, search_status
from basketry.sources.tables import read_table

DEFAULT_PATTERN = "tionble"


def text_search(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Each text marked 'YES' or 'NO' for containing ``pattern`` (case-sensitive, literal)."""
    df = read_table(spark, tables_dir, "search_pairs")
    return df.select("pair_id", found(F.col("text"), F.lit(pattern)).alias("found"))


TEXT_SEARCH_SQL = """
SELECT pair_id, CASE WHEN text IS NULL THEN NULL WHEN contains(text, 'tionble') THEN 'YES' ELSE 'NO' END AS found
FROM search_pairs
"""


def text_search_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text/pattern pair validated, then searched: a status per row."""
    df = read_table(spark, tables_dir, "search_pairs")
    return df.select("pair_id", search_status(F.col("text"), F.col("pattern")).alias("status"))


def search_hits_per_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pattern (NULL is one group): rows and the count of each search status."""
    df = read_table(spark, tables_dir, "search_pairs")
    s = search_status(F.col("text"), F.col("pattern"))
    return df.select("pattern", s.alias("s")).groupBy("pattern").agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            F.count(F.when(F.col("s") == v, 1)).alias(name)
            for name, v in [
                ("yes", "YES"),
                ("no", "NO"),
                ("invalid_input", "invalid_input"),
                ("invalid_format", "invalid_format"),
            ]
        ],
    )


def digit_root_checksums(df: DataFrame) -> DataFrame:
    """input_id, checksum and status for each (n, k) row."""
    n, k = F.col("n"), F.col("k")
    return df.select(
        "input_id",
        checksums.digit_root_checksum(n, k).alias("checksum"),
        checksums.checksum_status(n, k).alias("status"),
    )


def digit_root_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digital root of n written k times, per row, with a status for bad input."""
    return digit_root_checksums(read_table(spark, tables_dir, "digit_inputs"))


def checksum_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (status, checksum)."""
    sums = digit_root_checksums(read_table(spark, tables_dir, "digit_inputs"))
    return sums.groupBy("status", "checksum").agg(F.count(F.lit(1)).alias("rows"))


_STATUS_SQL = r"""CASE WHEN text IS NULL OR pattern IS NULL THEN 'invalid_format'
     WHEN length(pattern) > length(text) THEN 'invalid_input'
     WHEN NOT regexp_full_match(text, '\p{Ll}+') THEN 'invalid_format'
     WHEN NOT regexp_full_match(pattern, '\p{Ll}+') THEN 'invalid_format'
     WHEN contains(text, pattern) THEN 'YES' ELSE 'NO' END"""

TEXT_SEARCH_VALIDATED_SQL = f"SELECT pair_id, {_STATUS_SQL} AS status FROM search_pairs"

SEARCH_HITS_PER_PATTERN_SQL = f"""
SELECT pattern, count(*) AS rows, count(*) FILTER (WHERE s = 'YES') AS yes, count(*) FILTER (WHERE s = 'NO') AS no,
       count(*) FILTER (WHERE s = 'invalid_input') AS invalid_input,
       count(*) FILTER (WHERE s = 'invalid_format') AS invalid_format
FROM (SELECT pattern, {_STATUS_SQL} AS s FROM search_pairs) GROUP BY pattern
"""

_CHECKSUM_SQL = r"""
SELECT input_id, status,
       CASE WHEN status <> 'ok' THEN NULL WHEN s = 0 OR k = 0 THEN 0
            ELSE CAST(1 + ((s % 9) * (k % 9) + 8) % 9 AS INTEGER) END AS checksum
FROM (SELECT input_id, k,
             CASE WHEN n IS NULL OR k IS NULL OR NOT regexp_full_match(n, '-?[0-9]+') THEN 'invalid_format'
                  WHEN starts_with(n, '-') OR k < 0 THEN 'negative_input' ELSE 'ok' END AS status,
             CASE WHEN regexp_full_match(n, '-?[0-9]+')
                  THEN list_sum(list_transform(string_split(replace(n, '-', ''), ''), lambda d: CAST(d AS BIGINT)))
             END AS s
      FROM digit_inputs)
"""

DIGIT_ROOT_CHECKSUM_SQL = f"SELECT input_id, CAST(checksum AS INTEGER) AS checksum, status FROM ({_CHECKSUM_SQL})"

CHECKSUM_DISTRIBUTION_SQL = f"SELECT status, checksum, count(*) AS rows FROM ({_CHECKSUM_SQL}) GROUP BY ALL"

# Jobs of this module that run from a tables folder alone.
JOBS = [
    "text_search",
    "text_search_validated",
    "search_hits_per_pattern",
    "digit_root_checksum",
    "checksum_distribution",
]
