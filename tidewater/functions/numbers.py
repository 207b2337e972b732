"""Strict number parsing and Java-style 32-bit arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits and nothing else (\z: not even a
# trailing line terminator, which `$` would let through).
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """BIGINT of ``text`` if it is an optionally signed digit run within the
    signed 64-bit range, else null (no spaces, decimals or exponents)."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """INT of ``text`` under the same rule, within the signed 32-bit range."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def wrap_int32(value: Column) -> Column:
    """Reduce a BIGINT to INT with two's-complement wrap-around, as Java's
    32-bit arithmetic does."""
    return (F.pmod(value + F.lit(2147483648), F.lit(4294967296)) - F.lit(2147483648)).cast("int")
