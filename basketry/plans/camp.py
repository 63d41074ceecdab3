"""Camp registration log: counts, per-camp maxima, typing, age classes and scaling.

``camp_log`` arrives as raw tuples: ``individual_id`` is text that should be 12
digits but may be malformed, and dates or cut-offs may be missing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import major_minor
from basketry.operators import aggregates
from basketry.operators.filters import keep_above, parse_ids, scale_column
from basketry.session import fresh_dir, write_reports
from basketry.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2022, 2, 28)


def camp_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "camp_log")


def agg_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of camp log rows, repeated rows and NULL fields included."""
    return aggregates.row_count(camp_log(spark, tables_dir))


AGG_COUNT_SQL = "SELECT count(*) AS row_count FROM camp_log"


def agg_count_if(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """Number of camp log rows with cut_off above ``threshold``."""
    return aggregates.count_above(camp_log(spark, tables_dir), "cut_off", threshold)


AGG_COUNT_IF_SQL = "SELECT count(*) AS row_count FROM camp_log WHERE cut_off > 100"


def agg_max_per_camp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest individual_id per camp among ids that are 1-18 plain digits."""
    return aggregates.max_id_per_camp(camp_log(spark, tables_dir))


AGG_MAX_PER_CAMP_SQL = r"""
SELECT camp_id,
       max(CASE WHEN regexp_full_match(individual_id, '[0-9]{1,18}') THEN CAST(individual_id AS BIGINT) END)
         AS max_individual_id
FROM camp_log GROUP BY camp_id
"""


def filter_compare(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """Camp log rows with cut_off strictly above ``threshold``, columns unchanged."""
    return keep_above(camp_log(spark, tables_dir), "cut_off", threshold)


FILTER_COMPARE_SQL = "SELECT * FROM camp_log WHERE cut_off > 100"


def project_scale(spark: SparkSession, tables_dir: str, factor: int = 2) -> DataFrame:
    """The camp log with cut_off multiplied by ``factor``."""
    return scale_column(camp_log(spark, tables_dir), "cut_off", factor)


PROJECT_SCALE_SQL = (
    "SELECT camp_id, individual_id, pass_code, date_of_birth, CAST(cut_off * 2 AS INTEGER) AS cut_off FROM camp_log"
)


def project_cast(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None, write_rejected: bool = True
) -> DataFrame:
    """Typed camp records: individual_id parsed to bigint.

    Rows whose id is not 1-18 plain digits are set aside and written to
    ``quarantine_dir`` (a fresh folder under the shared work root by default).
    """
    split = parse_ids(camp_log(spark, tables_dir))
    if write_rejected:
        split.rejected.write.parquet(quarantine_dir or fresh_dir(spark, "camp-quarantine"))
    return split.accepted


PROJECT_CAST_SQL = r"""
SELECT camp_id, CAST(individual_id AS BIGINT) AS individual_id, pass_code, date_of_birth, cut_off
FROM camp_log WHERE regexp_full_match(individual_id, '[0-9]{1,18}')
"""


def classify_age(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each camp log row with 'Major' or 'Minor' by completed years on ``as_of``."""
    df = camp_log(spark, tables_dir)
    return df.withColumn("major", major_minor(F.col("date_of_birth"), as_of))


_YEARS_SQL = (
    "((2022 * 10000 + 2 * 100 + 28) - (year(date_of_birth) * 10000 + month(date_of_birth) * 100"
    " + day(date_of_birth))) // 10000"
)

CLASSIFY_AGE_SQL = f"""
SELECT *, CASE WHEN date_of_birth IS NULL THEN NULL WHEN {_YEARS_SQL} >= 18 THEN 'Major' ELSE 'Minor' END AS major
FROM camp_log
"""


def camp_age_profile(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per camp: rows, adults, minors and rows of unknown age on ``as_of``."""
    df = camp_log(spark, tables_dir).select(
        "camp_id", major_minor(F.col("date_of_birth"), as_of).alias("m")
    )
    return df.groupBy("camp_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("m") == "Major", 1)).alias("majors"),
        F.count(F.when(F.col("m") == "Minor", 1)).alias("minors"),
        F.count(F.when(F.col("m").isNull(), 1)).alias("unknown"),
    )


CAMP_AGE_PROFILE_SQL = f"""
SELECT camp_id, count(*) AS rows,
       count(*) FILTER (WHERE date_of_birth IS NOT NULL AND {_YEARS_SQL} >= 18) AS majors,
       count(*) FILTER (WHERE date_of_birth IS NOT NULL AND {_YEARS_SQL} < 18) AS minors,
       count(*) FILTER (WHERE date_of_birth IS NULL) AS unknown
FROM camp_log GROUP BY camp_id
"""


@dataclass
class CampLogJob:
    """Outputs of the camp log job."""

    log: DataFrame
    rejected: DataFrame
    row_count: DataFrame
    count_above_100: DataFrame
    max_per_camp: DataFrame


def run_camp_log_job(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, factor: int = 2) -> CampLogJob:
    """Type the raw log, set aside unparseable ids, report counts and maxima, double cut_off.

    The reports are computed on the typed rows; ``log`` is the typed log with
    the age class and the scaled cut-off.
    """
    split = parse_ids(raw)
    typed = split.accepted
    classified = typed.withColumn("major", major_minor(F.col("date_of_birth"), as_of))
    return CampLogJob(
        log=scale_column(classified, "cut_off", factor),
        rejected=split.rejected,
        row_count=aggregates.row_count(typed),
        count_above_100=aggregates.count_above(typed, "cut_off", 100),
        max_per_camp=typed.groupBy("camp_id").agg(F.max("individual_id").alias("max_individual_id")),
    )


def camp_log_job(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    quarantine_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """The typed, classified camp log with cut_off doubled (valid ids only).

    Rows with an id that is not plain digits are written to ``quarantine_dir``
    and the reports – number of valid rows, number with cut_off above 100, largest
    id per camp – to ``report_dir`` (fresh folders under the shared work root by
    default).
    """
    job = run_camp_log_job(camp_log(spark, tables_dir), as_of)
    job.rejected.write.parquet(quarantine_dir or fresh_dir(spark, "camp-quarantine"))
    reports = {"row_count": job.row_count, "count_above_100": job.count_above_100, "max_per_camp": job.max_per_camp}
    write_reports(spark, reports, report_dir, "camp-reports")
    return job.log


CAMP_LOG_JOB_SQL = f"""
SELECT camp_id, CAST(individual_id AS BIGINT) AS individual_id, pass_code, date_of_birth,
       CAST(cut_off * 2 AS INTEGER) AS cut_off,
       CASE WHEN date_of_birth IS NULL THEN NULL WHEN {_YEARS_SQL} >= 18 THEN 'Major' ELSE 'Minor' END AS major
FROM camp_log WHERE regexp_full_match(individual_id, '[0-9]{{1,18}}')
"""

# Jobs of this module that run from a tables folder alone.
JOBS = [
    "agg_count",
    "agg_count_if",
    "agg_max_per_camp",
    "filter_compare",
    "project_scale",
    "project_cast",
    "classify_age",
    "camp_age_profile",
    "camp_log_job",
]
