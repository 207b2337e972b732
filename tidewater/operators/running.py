"""Per-sensor running aggregates: one result per reading, in arrival order.

Each function takes readings (``seq, id, ts, vc, ...``), skips rows whose key
or value is null, and orders a key's readings by ``seq``.  Keys compare
exactly: case and white space make different sensors.  All of them run on
:mod:`tidewater.operators.scan`, so a sensor holding a large share of the
rows is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import (
    DEFAULT_ROWS_PER_BUCKET, ScanBounds, int_div, running_aggregates, running_top_values,
)


def valid_readings(readings: DataFrame, key: str = "id", value: str = "vc") -> DataFrame:
    """Readings whose key and value are both present."""
    return readings.where(F.col(key).isNotNull() & F.col(value).isNotNull())


def running_sum(readings: DataFrame, key: str = "id", order: str = "seq",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                bounds: ScanBounds | None = None) -> DataFrame:
    """Running sum of ``vc``; ``ts`` stays that of the key's first reading."""
    df = valid_readings(readings, key).select(order, key, "ts", "vc")
    out = running_aggregates(df, [key], [order], [
        ("vc_sum", "sum", F.col("vc")),
        ("first_ts", "first", F.col("ts")),
    ], rows_per_bucket, bounds=bounds)
    return out.select(order, key, F.col("first_ts").alias("ts"), "vc_sum")


def running_max(readings: DataFrame, key: str = "id", order: str = "seq",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                bounds: ScanBounds | None = None) -> DataFrame:
    """Running maximum of ``vc``; ``ts`` stays that of the key's first reading."""
    df = valid_readings(readings, key).select(order, key, "ts", "vc")
    out = running_aggregates(df, [key], [order], [
        ("vc_max", "max", F.col("vc")),
        ("first_ts", "first", F.col("ts")),
    ], rows_per_bucket, bounds=bounds)
    return out.select(order, key, F.col("first_ts").alias("ts"), "vc_max")


def running_max_by(readings: DataFrame, key: str = "id", order: str = "seq",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                bounds: ScanBounds | None = None) -> DataFrame:
    """The whole reading with the largest ``vc`` so far; the earliest wins ties.

    Readings compare as ``(vc, -seq)``, so a later equal value never replaces
    the holder.
    """
    df = valid_readings(readings, key).select(order, key, "ts", "vc")
    best = F.struct(F.col("vc").alias("vc"), (-F.col(order)).alias("neg_seq"),
                    F.col(order).alias("seq"), F.col("ts").alias("ts"))
    out = running_aggregates(df, [key], [order], [("best", "max", best)], rows_per_bucket, bounds=bounds,
                             one_exchange=True)
    return out.select(order, key, F.col("best.seq").alias("max_seq"),
                      F.col("best.ts").alias("ts"), F.col("best.vc").alias("vc"))


def running_reduce(readings: DataFrame, key: str = "id", order: str = "seq",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                bounds: ScanBounds | None = None) -> DataFrame:
    """Fold keeping the latest reading's ``ts`` and the summed ``vc``."""
    df = valid_readings(readings, key).select(order, key, "ts", "vc")
    out = running_aggregates(df, [key], [order], [("vc_sum", "sum", F.col("vc"))],
                             rows_per_bucket, bounds=bounds)
    return out.select(order, key, "ts", "vc_sum")


def running_total(readings: DataFrame, key: str = "id", order: str = "seq",
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                bounds: ScanBounds | None = None) -> DataFrame:
    """Total ``vc`` so far as a BIGINT that does not wrap."""
    df = valid_readings(readings, key).select(order, key, "vc")
    out = running_aggregates(df, [key], [order], [("total", "sum", F.col("vc"))],
                             rows_per_bucket, bounds=bounds)
    return out.select(order, key, "total")


def running_avg(readings: DataFrame, key: str = "id", order: str = "seq",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                bounds: ScanBounds | None = None) -> DataFrame:
    """Mean so far, both truncated toward zero (as integer division of sum by
    count, then widened) and exact."""
    df = valid_readings(readings, key).select(order, key, "vc")
    out = running_aggregates(df, [key], [order], [
        ("s", "sum", F.col("vc")),
        ("c", "count", F.col("vc")),
    ], rows_per_bucket, bounds=bounds)
    return out.select(order, key,
                      int_div(F.col("s"), F.col("c")).cast("double").alias("avg_trunc"),
                      (F.col("s") / F.col("c")).cast("double").alias("avg"))


def running_top_k(readings: DataFrame, k: int = 3, key: str = "id", order: str = "seq",
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                bounds: ScanBounds | None = None) -> DataFrame:
    """The k largest ``vc`` so far, descending, duplicates kept."""
    df = valid_readings(readings, key).select(order, key, "vc")
    out = running_top_values(df, [key], [order], "vc", k, "top", rows_per_bucket, bounds=bounds)
    return out.select(order, key, "top")


def running_histogram(readings: DataFrame, key: str = "id", order: str = "seq",
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                bounds: ScanBounds | None = None) -> DataFrame:
    """The histogram entry each reading changes: its ``vc`` and the key's
    count of that ``vc`` so far.  The full histogram after any reading is the
    latest ``vc_count`` of every ``vc`` up to it."""
    df = valid_readings(readings, key).select(order, key, "vc")
    out = running_aggregates(df, [key, "vc"], [order], [("vc_count", "count", F.col(order))],
                             rows_per_bucket, bounds=bounds)
    return out.select(order, key, "vc", "vc_count")


def histogram_map(readings: DataFrame, key: str = "id") -> DataFrame:
    """Final histogram per key as ``map<vc, count>``.

    Counts are a partial aggregation on ``(key, vc)``; the map per key holds
    one entry per distinct value of that key, not one per reading.
    """
    counts = valid_readings(readings, key).groupBy(key, "vc").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(key).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("vc", "n")))).alias("histogram"))


def histogram_at(changes: DataFrame, upto_seq: int, key: str = "id",
                 order: str = "seq") -> DataFrame:
    """Full histogram of every key right after reading ``upto_seq``, from the
    rows of :func:`running_histogram`: each value's latest count so far."""
    latest = (changes.where(F.col(order) <= upto_seq)
              .groupBy(key, "vc").agg(F.max("vc_count").alias("n")))
    return latest.groupBy(key).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("vc", "n")))).alias("histogram"))
