"""Repairs of values that are only written wrongly; anything else stays exactly as it is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.schemas import COUNTRIES

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _trimmed(text: Column) -> Column:
    """``text`` without tabs, line ends and spaces at both ends."""
    return F.regexp_replace(text, r"\A[\x09-\x0D\x20]+|[\x09-\x0D\x20]+\z", "")


def country(text: Column) -> Column:
    """The known country that ``text`` names but for white space around it and the case of A-Z."""
    known = F.create_map(*[F.lit(x) for name in COUNTRIES for x in (name.lower(), name)])
    return F.coalesce(F.element_at(known, F.translate(_trimmed(text), _UPPER, _LOWER)), text)


def username(text: Column) -> Column:
    """A name of 5 to 14 letters A-Z in any case, as a capital and small letters."""
    name = _trimmed(text)
    proper = F.concat(F.upper(F.substring(name, 1, 1)), F.lower(F.substring(name, 2, 14)))
    return F.when(F.regexp_like(name, F.lit(r"\A[A-Za-z]{5,14}\z")), proper).otherwise(text)


def phonenumber(text: Column) -> Column:
    """Ten digits 0-8 among spaces, hyphens and parentheses, as ddd-ddd-dddd."""
    digits = F.regexp_replace(text, r"[ ()-]", "")
    proper = F.regexp_replace(digits, r"\A(\d{3})(\d{3})(\d{4})\z", "$1-$2-$3")
    return F.when(F.regexp_like(digits, F.lit(r"\A[0-8]{10}\z")), proper).otherwise(text)
