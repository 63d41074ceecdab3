"""Literal substring search over text columns, with input validation.

Spark strings are UTF-8 and ``contains`` compares byte sequences, which for valid
UTF-8 is the same as comparing code point by code point.  ``length`` counts code
points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.patterns import LOWER_LETTERS


def found(text: Column, pattern: Column) -> Column:
    """'YES' when ``pattern`` occurs contiguously in ``text``, else 'NO'; NULL text gives NULL."""
    return F.when(text.isNull() | pattern.isNull(), F.lit(None).cast("string")).when(
        F.contains(text, pattern), F.lit("YES")
    ).otherwise(F.lit("NO"))


def _bad_format(value: Column) -> Column:
    return ~F.coalesce(value.rlike(LOWER_LETTERS), F.lit(False))


def search_status(text: Column, pattern: Column) -> Column:
    """Validated search outcome, the first rule that applies:

    'invalid_format' for a NULL text or pattern; 'invalid_input' when the pattern
    has more code points than the text; 'invalid_format' when the text, then the
    pattern, is empty or holds a character that is not a Unicode lower-case
    letter; otherwise 'YES' or 'NO'.
    """
    return (
        F.when(text.isNull() | pattern.isNull(), F.lit("invalid_format"))
        .when(F.length(pattern) > F.length(text), F.lit("invalid_input"))
        .when(_bad_format(text), F.lit("invalid_format"))
        .when(_bad_format(pattern), F.lit("invalid_format"))
        .when(F.contains(text, pattern), F.lit("YES"))
        .otherwise(F.lit("NO"))
    )
