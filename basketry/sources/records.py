"""Tables from local records, and tables converted to distributed records and back."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: Iterable, schema: T.StructType) -> DataFrame:
    """A typed table from a small local list of tuples or records (declared schema, no inference)."""
    return spark.createDataFrame(list(rows), schema)


def to_records(df: DataFrame) -> RDD:
    """The table as a distributed collection of Row records."""
    return df.rdd


def from_records(spark: SparkSession, records: RDD, schema: T.StructType) -> DataFrame:
    """Records back to a table with the declared schema.

    Passing the schema keeps every type (without it ``int`` fields would be
    inferred as ``bigint``) and nested lists keep their order.
    """
    return spark.createDataFrame(records, schema, verifySchema=False)


def to_record_batches(df: DataFrame, handle=None, schema: T.StructType | None = None) -> DataFrame:
    """Hand the table to Python workers as Arrow record batches and take back what ``handle`` yields.

    Batches travel in Arrow's columnar format (no per-row pickling), nested
    lists included; ``schema`` describes the batches ``handle`` yields
    (default: the input schema).  Without ``handle`` the batches come back
    unchanged.  The handler is shipped to the workers by value, so they do not
    need this package installed.
    """
    if handle is None:

        def handle(batches):
            yield from batches

    return df.mapInArrow(handle, schema or df.schema)


def roundtrip(df: DataFrame, schema: T.StructType | None = None, via: str = "batches") -> DataFrame:
    """Convert to distributed records and back, keeping every value and type.

    ``via="batches"`` (the default) moves the records as Arrow record batches;
    ``via="rows"`` goes through an RDD of Row objects, the form for code that
    works on one record at a time (every row is pickled, so it is much slower).
    """
    schema = schema or df.schema
    if via == "batches":
        return to_record_batches(df.to(schema) if df.schema != schema else df, schema=schema)
    if via == "rows":
        return from_records(df.sparkSession, to_records(df), schema)
    raise ValueError("via must be 'batches' or 'rows'")
