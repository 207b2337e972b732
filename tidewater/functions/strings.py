"""String functions with Java's semantics, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def split_on_space(text: Column) -> Column:
    """Tokens of ``text`` split on U+0020, as Java's ``String.split(" ")``.

    Leading and inner empty tokens are kept and trailing ones dropped; a line
    of only spaces gives no tokens and the empty line one empty token.  Other
    white space (tab, no-break space) stays inside tokens.
    """
    trimmed = F.rtrim(text)  # strips U+0020 only
    return (F.when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units (characters outside the basic plane count 2)."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


# SQL body of the 31-based 32-bit string hash (Java's String.hashCode): fold
# h = h * 31 + unit over the UTF-16 code units modulo 2^32, then read the
# result as a signed 32-bit integer.  The string is walked by code point; a
# code point above U+FFFF contributes its two surrogate units.  ``{s}`` is
# the argument.
STRING_HASH_SQL = (
    "CASE WHEN {s} IS NULL THEN NULL ELSE CAST(("
    "aggregate(split({s}, ''), 0L, (h, c) -> CASE WHEN ascii(c) > 65535 THEN "
    "pmod((h * 31 + 55296 + shiftright(ascii(c) - 65536, 10)) * 31 "
    "+ 56320 + ((ascii(c) - 65536) & 1023), 4294967296L) "
    "ELSE pmod(h * 31 + ascii(c), 4294967296L) END)"
    " + 2147483648L) % 4294967296L - 2147483648L AS INT) END"
)

STRING_HASH_FUNCTION = "string_hash31"


def string_hash(text: Column) -> Column:
    """Column form of the 31-based string hash; null gives null."""
    modulus = F.lit(4294967296)

    def step(h: Column, c: Column) -> Column:
        cp = F.ascii(c).cast("bigint")
        astral = cp - 65536
        high = F.lit(55296) + F.shiftright(astral, 10)
        low = F.lit(56320) + astral.bitwiseAND(F.lit(1023))
        return F.when(cp > 65535, F.pmod((h * 31 + high) * 31 + low, modulus)).otherwise(
            F.pmod(h * 31 + cp, modulus))

    folded = F.aggregate(F.split(text, ""), F.lit(0).cast("bigint"), step)
    signed = (folded + F.lit(2147483648)) % modulus - F.lit(2147483648)
    return F.when(text.isNull(), F.lit(None)).otherwise(signed.cast("int"))


def register_string_hash(spark: SparkSession, name: str = STRING_HASH_FUNCTION) -> str:
    """Register the hash as a session SQL function ``name(s STRING) -> INT``."""
    body = STRING_HASH_SQL.format(s="s")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {body}")
    return name


SPLIT_WORDS_FUNCTION = "split_words"


def register_split_words(spark: SparkSession, name: str = SPLIT_WORDS_FUNCTION) -> str:
    """Register the SQL table function ``name(words STRING)`` returning
    ``(pos INT, word STRING, length INT)``: one row per space-separated token
    with its UTF-16 length.  Call it laterally:
    ``SELECT ... FROM lines, LATERAL split_words(words)``."""
    tokens = ("CASE WHEN words = '' THEN array('') WHEN rtrim(words) = '' THEN array() "
              "ELSE split(rtrim(words), ' ', -1) END")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(words STRING) "
        "RETURNS TABLE(pos INT, word STRING, length INT) RETURN "
        "SELECT pos, col AS word, CAST(octet_length(encode(col, 'UTF-16BE')) DIV 2 AS INT) AS length "
        f"FROM (SELECT posexplode({tokens}))")
    return name
