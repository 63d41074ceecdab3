"""Digital-root checksum of a decimal number written k times.

For ``n`` repeated ``k`` times the digit sum is ``s * k`` with ``s`` the digit sum
of ``n``, and the digital root of a positive number ``m`` is ``1 + (m - 1) mod 9``.
So the checksum is 0 when ``s`` or ``k`` is 0 and otherwise
``1 + ((s mod 9) * (k mod 9) + 8) mod 9`` – no big integers and no overflow,
however long ``n`` or large ``k`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.patterns import SIGNED_DIGITS


def digit_sum(digits: Column) -> Column:
    """Sum of the ASCII digits of a digit string, as a bigint.

    Counts each digit with ``length - length(replace(...))`` so the whole sum is
    nine simple string functions inside whole-stage code generation.
    """
    total = F.lit(0).cast("long")
    n_len = F.length(digits)
    for d in range(1, 10):
        count = n_len - F.length(F.replace(digits, F.lit(str(d)), F.lit("")))
        total = total + count.cast("long") * d
    return total


def checksum_status(n: Column, k: Column) -> Column:
    """'invalid_format', 'negative_input' or 'ok' for a (n, k) pair."""
    return (
        F.when(n.isNull() | k.isNull(), F.lit("invalid_format"))
        .when(~n.rlike(SIGNED_DIGITS), F.lit("invalid_format"))
        .when(n.startswith("-") | (k < 0), F.lit("negative_input"))
        .otherwise(F.lit("ok"))
    )


def digit_root_checksum(n: Column, k: Column) -> Column:
    """The checksum digit 0-9 for valid input, NULL otherwise."""
    s = digit_sum(n)
    value = F.when((s == 0) | (k == 0), F.lit(0)).otherwise(
        (F.lit(1) + F.pmod((s % 9) * (k.cast("long") % 9) + 8, F.lit(9))).cast("int")
    )
    return F.when(checksum_status(n, k) == "ok", value.cast("int"))
