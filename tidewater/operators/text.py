"""Tokenizing lines and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.strings import split_on_space, utf16_length
from tidewater.operators.scan import DEFAULT_ROWS_PER_BUCKET, running_aggregates, scan_bounds


def tokenize(lines: DataFrame, text: str = "value", order: str = "seq") -> DataFrame:
    """One row per space-separated token: ``order`` of the line, ``pos``
    (0-based) and ``word``.  No case folding or trimming."""
    return lines.select(order, F.posexplode(split_on_space(F.col(text))).alias("pos", "word"))


def word_lengths(lines: DataFrame, text: str = "value", order: str = "seq") -> DataFrame:
    """:func:`tokenize` plus ``length``, the token's UTF-16 length."""
    return tokenize(lines, text, order).withColumn("length", utf16_length(F.col("word")))


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of each token over all lines.  The count is a partial
    aggregation, so frequent words are combined before the shuffle."""
    tokens = lines.select(F.explode(split_on_space(F.col(text))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(lines: DataFrame, text: str = "value", order: str = "seq",
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per token occurrence with the count of that word so far in
    ``(order, pos)`` order.  Frequent words are scanned in line-range buckets
    so that no word lands in a single task; the buckets are measured on the
    lines, each weighted by its token count, without expanding them."""
    bounds = scan_bounds(lines, order, rows_per_bucket,
                         weight=F.size(split_on_space(F.col(text))).cast("bigint"))
    tokens = tokenize(lines, text, order)
    out = running_aggregates(tokens, ["word"], [order, "pos"],
                             [("cnt", "count", F.col("pos"))], rows_per_bucket,
                             bucket_on=order, bounds=bounds)
    return out.select(order, "pos", "word", "cnt")
