"""Robot classification and text rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.schemas import IMMOBILE_TYPES, MOBILE_TYPES

ON_UNKNOWN = ("null", "fail")


def mobility(robot_type: Column, on_unknown: str = "null") -> Column:
    """'Mobile' or 'Immobile' by exact type name (case and spaces matter).

    Any other type, NULL included, gives NULL under ``on_unknown='null'`` and
    raises a job error under ``on_unknown='fail'``.  The error is raised inside the
    executors by ``raise_error`` so no row has to leave the JVM.
    """
    if on_unknown not in ON_UNKNOWN:
        raise ValueError(f"on_unknown must be one of {ON_UNKNOWN}, got {on_unknown!r}")
    known = F.when(robot_type.isin(MOBILE_TYPES), F.lit("Mobile")).when(
        robot_type.isin(IMMOBILE_TYPES), F.lit("Immobile")
    )
    if on_unknown == "null":
        return known
    message = F.concat(
        F.lit("unknown robot type: "), F.coalesce(robot_type, F.lit("null"))
    )
    return known.otherwise(F.raise_error(message).cast("string"))


def require_known_type(robot_type: Column) -> Column:
    """A row predicate that is true for a known type and raises a job error otherwise.

    Used as a filter it is evaluated for every row whatever the action, so a
    count fails on an unknown type just like a collect does.
    """
    message = F.concat(F.lit("unknown robot type: "), F.coalesce(robot_type, F.lit("null")))
    return F.when(is_known_type(robot_type), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


def is_known_type(robot_type: Column) -> Column:
    """True for the six known types; False for anything else, NULL included."""
    return F.coalesce(robot_type.isin(MOBILE_TYPES + IMMOBILE_TYPES), F.lit(False))


def render_plain(*cols: Column) -> Column:
    """Values joined by ' , '; a NULL value is written as the text null."""
    return F.concat_ws(" , ", *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])


def render_record(name: str, *cols: Column) -> Column:
    """Case-class form ``Name(a,b,c)``; a NULL value is written as null."""
    body = F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])
    return F.concat(F.lit(f"{name}("), body, F.lit(")"))
