"""Filters and projections written as column expressions.

Column predicates (never Python lambdas) let Catalyst push comparisons into
the Parquet scan and partition filters into a stored table's folder listing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.patterns import PLAIN_DIGITS_18


class Split(NamedTuple):
    """Rows that passed a check and the rows set aside by it."""

    accepted: DataFrame
    rejected: DataFrame


def keep_above(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows with ``column`` strictly above ``threshold``; NULLs and equal values are dropped."""
    return df.where(F.col(column) > F.lit(threshold))


def keep_where(df: DataFrame, condition: str) -> DataFrame:
    """Rows satisfying a SQL predicate given as text, e.g. ``"total_amount > 0"``."""
    return df.where(condition)


def keep_equal(df: DataFrame, column: str, value, columns: list[str] | None = None) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly, optionally narrowed to ``columns``."""
    out = df.where(F.col(column) == F.lit(value))
    return out.select(*columns) if columns else out


def keep_in(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly."""
    return df.where(F.col(column).isin(list(values)))


def scale_column(df: DataFrame, column: str, factor: int) -> DataFrame:
    """Multiply an integer column by ``factor`` in place, keeping its type; NULL stays NULL."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, (F.col(column) * F.lit(factor)).cast(dtype))


def parse_ids(df: DataFrame, column: str = "individual_id") -> Split:
    """Parse a text id to bigint; rows that are not 1-18 ASCII digits are set aside.

    The check and the cast are plain column expressions, so both outputs are
    produced by the same scan and nothing is evaluated in Python.
    """
    ok = F.coalesce(F.col(column).rlike(PLAIN_DIGITS_18), F.lit(False))
    accepted = df.where(ok).withColumn(column, F.col(column).cast("long"))
    rejected = df.where(~ok)
    return Split(accepted, rejected)


def rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename every column by position (names may contain spaces)."""
    return df.toDF(*names)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name and replace each space by an underscore."""
    return df.withColumnsRenamed({c: c.lower().replace(" ", "_") for c in df.columns})
