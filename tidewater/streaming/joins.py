"""Joins of two live streams by key and event time.

The equi-join key holds a stretch of time besides the key, so a busy key is spread
over its stretches.  With a ``delay`` both streams carry a watermark: Spark lets go of rows that
no later row can meet, and rows that come later than that are not joined.  Without one nothing is
too late, and the state keeps every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import window_start

PAIRS = "key string, left_ts long, right_ts long, payload int"


def _side(rows: DataFrame, name: str, delay: str | None, stretch: Column, *more: str) -> DataFrame:
    timed = (rows.where("key IS NOT NULL AND ts IS NOT NULL")
             .withColumn("_at", F.timestamp_seconds("ts")))
    timed = timed.withWatermark("_at", delay) if delay else timed
    return timed.select("key", F.col("ts").alias(f"{name}_ts"), *more, F.col("_at").alias(f"{name}_at"), stretch.alias("_stretch"))


def _joined(left: DataFrame, right: DataFrame, lower: int, upper: int) -> DataFrame:
    """Pairs of one key and stretch with the right row ``lower`` to ``upper`` seconds after the left one."""
    near = F.col("right_at").between(F.col("left_at") + F.expr(f"INTERVAL {lower} SECONDS"), F.col("left_at") + F.expr(f"INTERVAL {upper} SECONDS"))
    l, r = left.alias("l"), right.alias("r")
    met = l.join(r, (F.col("l.key") == F.col("r.key")) & (F.col("l._stretch") == F.col("r._stretch")) & near)
    return met.select("l.key", "left_ts", "right_ts", "payload")


def window_join_stream(left: DataFrame, right: DataFrame, size: int = 5, delay: str | None = "1 hour") -> DataFrame:
    """Pairs of one key in the same ``size``-second window."""
    window = window_start(F.col("ts"), size)
    return _joined(_side(left, "left", delay, window), _side(right, "right", delay, window, "payload"), -size, size)


def interval_join_stream(left: DataFrame, right: DataFrame, lower: int = -2, upper: int = 2, delay: str | None = "1 hour") -> DataFrame:
    """Pairs of one key with ``left.ts + lower <= right.ts <= left.ts + upper``.  A right row
    goes to the one or two stretches of time that its partners can stand in."""
    width = max(upper - lower, 1)
    stretches = F.explode(F.array_distinct(F.array(*[window_start(F.col("ts") - shift, width) for shift in (upper, lower)])))
    return _joined(_side(left, "left", delay, window_start(F.col("ts"), width)), _side(right, "right", delay, stretches, "payload"), lower, upper)


def nearest(marks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every row of ``marks`` with the closest of its ``pairs``: on a tie the earlier, then the smaller payload, null last."""
    order = F.struct(F.abs(F.col("right_ts") - F.col("left_ts")), "right_ts", F.col("payload").isNull(), "payload")
    best = pairs.groupBy("key", F.col("left_ts").alias("ts")).agg(F.min_by(F.struct(F.col("right_ts").alias("probe_ts"), "payload"), order).alias("best"))
    return marks.select("key", "ts").join(best, ["key", "ts"], "left").select("key", "ts", "best.probe_ts", "best.payload")
