"""Age in completed years, counted in whole birthdays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ADULT_AGE = 18


def _as_date(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def _yyyymmdd(date: Column) -> Column:
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def completed_years(date_of_birth: Column, as_of: str | dt.date | Column) -> Column:
    """Whole birthdays passed on ``as_of``.

    Uses the yyyymmdd difference, so someone born on 29 February turns a year
    older on 1 March in non-leap years.  NULL in, NULL out.
    """
    return F.floor((_yyyymmdd(_as_date(as_of)) - _yyyymmdd(date_of_birth)) / 10000).cast("int")


def major_minor(date_of_birth: Column, as_of: str | dt.date | Column) -> Column:
    """'Major' from 18 completed years on, else 'Minor'; NULL for a NULL date."""
    years = completed_years(date_of_birth, as_of)
    return (
        F.when(date_of_birth.isNull(), F.lit(None).cast("string"))
        .when(years >= ADULT_AGE, F.lit("Major"))
        .otherwise(F.lit("Minor"))
    )
