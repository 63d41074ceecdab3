"""Anchored format checks.

Java regular expressions let ``$`` match before a trailing newline, so every
pattern here is anchored with ``\\A`` and ``\\z`` to test the whole value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1 to 18 ASCII digits: always fits a signed 64-bit integer.
PLAIN_DIGITS_18 = r"\A[0-9]{1,18}\z"
# One or more ASCII digits, optionally preceded by a single minus sign.
SIGNED_DIGITS = r"\A-?[0-9]+\z"
# One or more Unicode lower-case letters (general category Ll).
LOWER_LETTERS = r"\A\p{Ll}+\z"
# Generated name: a capital letter, then 4 to 13 lower-case ASCII letters.
NAME_FORMAT = r"\A[A-Z][a-z]{4,13}\z"
# Generated phone number: digits 0-8 grouped 3-3-4.
PHONE_FORMAT = r"\A[0-8]{3}-[0-8]{3}-[0-8]{4}\z"


def matches(col: Column, pattern: str) -> Column:
    """True when the whole non-NULL value matches ``pattern``; NULL for NULL."""
    return col.rlike(pattern)


def parse_plain_id(text: Column) -> Column:
    """The 64-bit value of 1-18 ASCII digits, else NULL (never raises)."""
    return F.when(text.rlike(PLAIN_DIGITS_18), text.cast("long"))
