"""Event-time and processing-time windows per sensor: tumbling, sliding,
session, count-based and unkeyed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import as_timestamp, format_utc, window_start
from tidewater.operators.scan import (
    BUCKET, DEFAULT_ROWS_PER_BUCKET, Scan, int_div, running_aggregates,
)


def tumbling_count(readings: DataFrame, size: int = 10, key: str = "id",
                   ts: str = "ts") -> DataFrame:
    """Readings per key and ``[start, start + size)`` window of epoch-second
    ``ts``, bounds formatted in UTC.  Every reading counts, however late."""
    df = readings.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    counts = (df.groupBy(key, window_start(F.col(ts), size).alias("_start"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    return counts.select(
        key,
        format_utc(as_timestamp(F.col("_start"))).alias("window_start"),
        format_utc(as_timestamp(F.col("_start") + size)).alias("window_end"),
        "cnt")


def unkeyed_count(readings: DataFrame, size: int = 10, ts: str = "ts") -> DataFrame:
    """Readings per ``size``-second event-time window across all keys."""
    df = readings.where(F.col(ts).isNotNull())
    counts = (df.groupBy(window_start(F.col(ts), size).alias("_start"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    return counts.select(as_timestamp(F.col("_start")).alias("window_start"),
                         as_timestamp(F.col("_start") + size).alias("window_end"), "cnt")


def sliding_count(readings: DataFrame, size: str = "10 seconds", slide: str = "2 seconds",
                  key: str = "id", time_col: str = "arrival_time") -> DataFrame:
    """Readings per key in every ``size`` window starting each ``slide``, on
    a TIMESTAMP column (processing time by default)."""
    df = readings.where(F.col(key).isNotNull())
    counts = (df.groupBy(key, F.window(time_col, size, slide).alias("w"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    return counts.select(key, F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "cnt")


def window_reduce(readings: DataFrame, size: str = "20 seconds", key: str = "id",
                  order: str = "seq", time_col: str = "arrival_time") -> DataFrame:
    """Per key and tumbling window on ``time_col``: ``ts`` of the last reading
    (largest ``order``) and the summed level.  Both aggregates combine
    partially before the shuffle."""
    df = readings.where(F.col(key).isNotNull() & F.col("vc").isNotNull())
    agg = (df.groupBy(key, F.window(time_col, size).alias("w"))
           .agg(F.max_by(F.struct(F.col("ts").alias("ts")), F.col(order)).alias("_last"),
                F.sum("vc").cast("bigint").alias("vc_sum")))
    return agg.select(key, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), F.col("_last.ts").alias("ts"), "vc_sum")


def count_windows(readings: DataFrame, n: int = 5, key: str = "id", order: str = "seq",
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every ``n`` consecutive readings of a key form a group; only full
    groups are returned, with their first and last ``order`` and level sum."""
    df = readings.where(F.col(key).isNotNull() & F.col("vc").isNotNull()).select(order, key, "vc")
    numbered = running_aggregates(df, [key], [order], [("_r", "count", F.col(order))],
                                  rows_per_bucket)
    groups = numbered.withColumn("window_no", int_div(F.col("_r") - 1, F.lit(n)))
    return (groups.groupBy(key, "window_no")
            .agg(F.min(order).alias("first_seq"), F.max(order).alias("last_seq"),
                 F.sum("vc").cast("bigint").alias("vc_sum"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == n).drop("_n"))


def sessions(readings: DataFrame, gap: int = 10, key: str = "id", ts: str = "ts",
             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Sessions per key over epoch-second ``ts``: maximal runs where each
    reading is at most ``gap`` after the previous one (exactly ``gap`` apart
    still joins).  Returns ``session_start``, ``session_end`` (last + gap) and
    ``cnt``.

    A key's readings are cut into ``ts``-range buckets; sessions are found
    inside each bucket, then a bucket's first session is merged into the
    previous bucket's last one when the gap between them allows it.  The merge
    decision is a scan over one summary row per ``(key, bucket)``.
    """
    df = readings.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, ts)
    scan = Scan(df, [key], [ts], rows_per_bucket=rows_per_bucket)
    prev = F.lag(ts).over(scan.within)
    starts = (prev.isNull() | (F.col(ts) - prev > gap)).cast("int")
    local = scan.rows.withColumn("_start", starts).withColumn(
        "_j", F.sum("_start").over(scan.upto) - 1)
    if scan.single:
        out = local.groupBy(key, "_j").agg(
            F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("cnt"))
    else:
        part = [key, BUCKET]
        pieces = local.groupBy(*part, "_j").agg(
            F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.count(F.lit(1)).alias("_cnt"))
        per_bucket = pieces.groupBy(*part).agg(
            F.min("_lo").alias("_blo"), F.max("_hi").alias("_bhi"), F.count(F.lit(1)).alias("_bn"))
        prev_hi = F.lag("_bhi").over(scan.buckets)
        merged = (prev_hi.isNotNull() & (F.col("_blo") - prev_hi <= gap)).cast("bigint")
        carry = (per_bucket.withColumn("_merge", merged)
                 .withColumn("_new", F.col("_bn") - F.col("_merge"))
                 .withColumn("_before", F.coalesce(F.sum("_new").over(scan.earlier_buckets),
                                                   F.lit(0)))
                 .select(*part, "_merge", "_before"))
        numbered = pieces.join(carry, on=part).withColumn(
            "_session", F.col("_before") + F.col("_j") - F.col("_merge"))
        out = numbered.groupBy(key, "_session").agg(
            F.min("_lo").alias("_first"), F.max("_hi").alias("_last"),
            F.sum("_cnt").cast("bigint").alias("cnt"))
    return out.select(key, as_timestamp(F.col("_first")).alias("session_start"),
                      as_timestamp(F.col("_last") + gap).alias("session_end"), "cnt")
