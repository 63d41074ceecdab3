"""Publishing tables in the session's catalog, in any storage format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(rows: DataFrame, name: str, path: str, source: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to the new folder ``path`` and register it as table ``name`` of the current database; returns the table.

    An earlier table of that name is replaced only once the new data is complete.  The files
    it points to stay, so readers that hold it open are not disturbed.  A managed table,
    whose files would go with it, is refused.
    """
    spark = rows.sparkSession
    # The full name also finds the table where a temporary view has the same short one.
    name = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}"
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; publish under another name or drop it first")
    rows.write.format(source).options(**(options or {})).save(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=source, schema=rows.schema, **(options or {}))
    return spark.table(name)


def fingerprint(rows: DataFrame) -> tuple:
    """Number of rows and two checksums over them that don't depend on their order; one scan, no shuffle of rows."""
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    text = F.to_json(F.struct(*rows.columns), exact)
    sums = [F.sum(F.xxhash64(F.lit(seed), text).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(rows.agg(F.count(F.lit(1)), *sums).first())


def column_counts(table: DataFrame, name: str, at_once: int = 32) -> DataFrame:
    """Per column: rows, NULLs and distinct other values.

    The values of up to ``at_once`` columns are counted in one scan, each column being a grouping
    set of its own.  Equal values are added up map-side before they are shuffled, so wide rows
    never move and a frequent value costs no more than a rare one.
    """
    parts = []
    for start in range(0, len(table.columns), at_once):
        columns = table.columns[start : start + at_once]
        keys = [f"c{i}" for i in range(len(columns))]
        rows = table.toDF(*[f"c{i - start}" if 0 <= i - start < at_once else f"other{i}" for i in range(len(table.columns))])
        values = rows.groupingSets([[k] for k in keys], *keys).agg(F.count(F.lit(1)).alias("n"), *[F.grouping(k).alias(f"not_{k}") for k in keys])
        counts = []
        for column, key in zip(columns, keys):
            own, value = F.col(f"not_{key}") == 0, F.col(key)
            counts.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(own & value.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                F.count(F.when(own & value.isNotNull(), F.lit(1))).alias("distinct_values"),
            ))
        parts.append(values.agg(F.array(*counts).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.unionAll, parts)


def copy_tables(
    spark: SparkSession, sources: dict[str, DataFrame], folder: str, source: str = "orc", options: dict[str, str] | None = None
) -> DataFrame:
    """Copy each table to the catalog under its name and count every column of the copies; fails where a copy differs."""
    counts: list[DataFrame] = []
    for name, rows in sources.items():
        copy = publish(rows, name, f"{folder}/{name}", source, options)
        if copy.dtypes != rows.dtypes or fingerprint(copy) != fingerprint(rows):
            raise RuntimeError(f"the copy of {name} differs from its source")
        counts.append(column_counts(copy, name))
    return reduce(DataFrame.unionAll, counts)
