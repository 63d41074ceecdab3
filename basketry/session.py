"""Where jobs put the tables they write, and how to size partitions for an input.

Jobs that store data (bulk loads, upserts, streaming checkpoints) write under the
shared checkpoint folder the cluster names in ``spark.checkpoint.dir`` – a folder
every executor can reach and that survives the loss of any one machine.  Each job
takes a fresh sub-folder so runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint directory."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all "
            "executors (or call SparkContext.setCheckpointDir) before running jobs "
            "that write tables"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work root, for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], folder: str | None, label: str) -> str:
    """Write each report in full as a table of its own under ``folder`` (by default a fresh one); returns the folder."""
    target = folder or fresh_dir(spark, label)
    for name, report in reports.items():
        report.write.parquet(f"{target}/{name}")
    return target


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to a fresh folder under the shared work root and read it back.

    What follows starts from the written files: it is computed once, and a lost executor costs a re-read.
    """
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Target size of one shuffle or scan partition: large enough to amortise task
# overhead, small enough to sort and aggregate in executor memory without spilling much.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Run-time SQL settings for reading about ``input_bytes`` of Parquet.

    Shuffle partitions are sized so each holds about ``target_bytes`` before
    adaptive execution coalesces small ones; scans split files at the same size;
    skewed shuffle partitions of joins are split by adaptive execution.
    """
    partitions = max(1, -(-int(input_bytes) // target_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
    }


def apply_sizing(spark: SparkSession, input_bytes: int, override: bool = False) -> dict[str, str]:
    """Set :func:`sizing_for` on the session; settings the session already has are kept unless ``override``.

    Returns the settings that were applied.
    """
    applied = {}
    for key, value in sizing_for(input_bytes).items():
        if override or spark.conf.get(key, None) in (None, _DEFAULTS.get(key)):
            spark.conf.set(key, value)
            applied[key] = value
    return applied


# Spark's own defaults for the settings above (a session still at a default is tuned).
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.shuffle.partitions": "200",
}
