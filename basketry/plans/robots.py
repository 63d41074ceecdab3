"""Robot records: renaming, classification, rendering, conversions and fleet summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.robots import is_known_type, mobility, render_plain, render_record, require_known_type
from basketry.operators.filters import Split, rename_columns, snake_case_columns
from basketry.schemas import IMMOBILE_TYPES, MOBILE_TYPES, ROBOT_RECORD
from basketry.session import fresh_dir, write_reports
from basketry.sources.records import roundtrip
from basketry.sources.tables import bind_record, read_table
from basketry.sources.text_lines import write_lines

# Display names of the robot columns, in table order.
DISPLAY_NAMES = ["Robot ID", "Type", "Robot UUID"]


def robots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "robots")


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robot columns renamed to their display names, delivered as snake_case names."""
    return snake_case_columns(rename_columns(robots(spark, tables_dir), DISPLAY_NAMES))


PROJECT_RENAME_SQL = "SELECT robot_id, robot_type AS type, universal_id AS robot_uuid FROM robots"


def classify_mobility(spark: SparkSession, tables_dir: str, on_unknown: str = "null") -> DataFrame:
    """Each robot with 'Mobile' or 'Immobile'; an unknown type gives NULL, or fails the job under ``on_unknown='fail'``."""
    df = robots(spark, tables_dir)
    if on_unknown == "fail":
        df = df.where(require_known_type(F.col("robot_type")))
    return df.select(
        "robot_id", "robot_type", mobility(F.col("robot_type"), on_unknown).alias("mobility"), "universal_id"
    )


CLASSIFY_MOBILITY_SQL = """
SELECT robot_id, robot_type,
       CASE WHEN robot_type IN ('AMR', 'AGV', 'Humanoid', 'Hybrid') THEN 'Mobile'
            WHEN robot_type IN ('Articulated Robot', 'Cobot') THEN 'Immobile' END AS mobility,
       universal_id
FROM robots
"""


def format_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each robot as a ' , '-joined line and in record form ``RobotRecord(a,b,c)``."""
    cols = [F.col("robot_id"), F.col("robot_type"), F.col("universal_id")]
    return robots(spark, tables_dir).select(
        "robot_id",
        render_plain(*cols).alias("plain"),
        render_record("RobotRecord", *cols).alias("record"),
    )


FORMAT_RECORDS_SQL = """
SELECT robot_id,
       concat_ws(' , ', coalesce(robot_id, 'null'), coalesce(robot_type, 'null'), coalesce(universal_id, 'null')) AS plain,
       'RobotRecord(' || concat_ws(',', coalesce(robot_id, 'null'), coalesce(robot_type, 'null'),
                                   coalesce(universal_id, 'null')) || ')' AS record
FROM robots
"""


def classify_known(df: DataFrame) -> Split:
    """Robots with a known type get their mobility; the others are set aside."""
    known = is_known_type(F.col("robot_type"))
    accepted = df.where(known).withColumn("mobility", mobility(F.col("robot_type"), "null"))
    return Split(accepted.select("robot_id", "robot_type", "mobility", "universal_id"), df.where(~known))


@dataclass
class MobilityReport:
    report: DataFrame
    rejected: DataFrame


def build_mobility_report(df: DataFrame) -> MobilityReport:
    """Classified robots with their text line; unknown types are set aside."""
    split = classify_known(df)
    line = render_plain(F.col("robot_id"), F.col("robot_type"), F.col("mobility"), F.col("universal_id"))
    return MobilityReport(split.accepted.withColumn("line", line), split.rejected)


def robot_mobility_report(
    spark: SparkSession, tables_dir: str, lines_dir: str | None = None, write: bool = True
) -> DataFrame:
    """Known-type robots with mobility and a text line; the lines are also written as text.

    The lines go to ``<lines_dir>/lines`` and robots of unknown type are set
    aside in ``<lines_dir>/quarantine`` (``lines_dir`` is a fresh folder under
    the shared work root by default).
    """
    out = build_mobility_report(robots(spark, tables_dir))
    if write:
        target = lines_dir or fresh_dir(spark, "robot-report")
        write_lines(out.report.select("line"), f"{target}/lines")
        out.rejected.write.parquet(f"{target}/quarantine")
    return out.report


_MOBILE = ", ".join(f"'{t}'" for t in MOBILE_TYPES)
_IMMOBILE = ", ".join(f"'{t}'" for t in IMMOBILE_TYPES)

ROBOT_MOBILITY_REPORT_SQL = f"""
SELECT robot_id, robot_type, mobility, universal_id,
       concat_ws(' , ', robot_id, robot_type, mobility, universal_id) AS line
FROM (SELECT *, CASE WHEN robot_type IN ({_MOBILE}) THEN 'Mobile' ELSE 'Immobile' END AS mobility
      FROM robots WHERE robot_type IN ({_MOBILE}, {_IMMOBILE}))
"""


def robot_record_conversions(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Robots renamed to the record's names, bound to it, converted to records and back.

    The typed table, its records as text and the converted table are written in full
    to ``report_dir`` (a fresh folder under the shared work root by default).
    """
    renamed = rename_columns(robots(spark, tables_dir), ROBOT_RECORD.fieldNames())
    typed = bind_record(renamed, ROBOT_RECORD)
    back = roundtrip(typed, ROBOT_RECORD)
    fields = [F.coalesce(F.col(c), F.lit("null")) for c in ROBOT_RECORD.fieldNames()]
    records = typed.select(F.concat(F.lit("RobotRecord("), F.concat_ws(",", *fields), F.lit(")")).alias("record"))
    write_reports(spark, {"table": typed, "records": records, "converted": back}, report_dir, "robot-reports")
    return back


ROBOT_RECORD_CONVERSIONS_SQL = 'SELECT robot_id AS "RobotID", robot_type AS "Type", universal_id AS "UUID" FROM robots'


def robot_fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per robot id: records, distinct UUIDs, and mobile, immobile and unknown counts."""
    df = robots(spark, tables_dir).select(
        "robot_id", "universal_id", mobility(F.col("robot_type"), "null").alias("m")
    )
    return df.groupBy("robot_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("universal_id").alias("uuids"),
        F.count(F.when(F.col("m") == "Mobile", 1)).alias("mobile"),
        F.count(F.when(F.col("m") == "Immobile", 1)).alias("immobile"),
        F.count(F.when(F.col("m").isNull(), 1)).alias("unknown"),
    )


ROBOT_FLEET_SUMMARY_SQL = f"""
SELECT robot_id, count(*) AS records, count(DISTINCT universal_id) AS uuids,
       count(*) FILTER (WHERE robot_type IN ({_MOBILE})) AS mobile,
       count(*) FILTER (WHERE robot_type IN ({_IMMOBILE})) AS immobile,
       count(*) FILTER (WHERE robot_type IS NULL OR robot_type NOT IN ({_MOBILE}, {_IMMOBILE})) AS unknown
FROM robots GROUP BY robot_id
"""


def sink_text_lines(spark: SparkSession, tables_dir: str, lines_dir: str | None = None) -> DataFrame:
    """Write one ' , '-joined line per robot to ``lines_dir`` and read the lines back."""
    lines_dir = lines_dir or fresh_dir(spark, "robot-lines")
    df = robots(spark, tables_dir)
    line = render_plain(F.col("robot_id"), F.col("robot_type"), F.col("universal_id"))
    write_lines(df.select(line.alias("value")), lines_dir)
    return spark.read.text(lines_dir)


SINK_TEXT_LINES_SQL = """
SELECT concat_ws(' , ', coalesce(robot_id, 'null'), coalesce(robot_type, 'null'), coalesce(universal_id, 'null'))
  AS value FROM robots
"""

# Jobs of this module that run from a tables folder alone.
JOBS = [
    "project_rename",
    "classify_mobility",
    "format_records",
    "robot_mobility_report",
    "robot_record_conversions",
    "robot_fleet_summary",
    "sink_text_lines",
]
