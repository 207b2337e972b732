"""Stream joins: same-window, interval and threshold (as-of) joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.functions.time import window_start
from tidewater.operators.scan import BUCKET, DEFAULT_ROWS_PER_BUCKET, Scan, int_div


def window_join(left: DataFrame, right: DataFrame, size: int = 5, key: str = "key",
                ts: str = "ts") -> DataFrame:
    """Every left/right pair with equal key in the same ``size``-second
    window.  The window start is part of the equi-join key, so a hot key is
    spread over its windows."""
    lw = left.where(F.col(key).isNotNull()).select(
        key, F.col(ts).alias("left_ts"), window_start(F.col(ts), size).alias("_w"))
    rw = right.where(F.col(key).isNotNull()).select(
        key, F.col(ts).alias("right_ts"), "payload", window_start(F.col(ts), size).alias("_w"))
    return lw.join(rw, on=[key, "_w"]).select(key, "left_ts", "right_ts", "payload")


def interval_join(left: DataFrame, right: DataFrame, lower: int = -2, upper: int = 2,
                  key: str = "key", ts: str = "ts") -> DataFrame:
    """Pairs with equal key and ``left.ts + lower <= right.ts <= left.ts + upper``.

    Time is cut into buckets of width ``upper - lower``; a left row sits in
    one bucket and a right row is sent to the (at most two) buckets its
    partners can occupy.  The join is then an equi-join on ``(key, bucket)``
    plus the exact bound check, so a hot key is split by time and no key is
    compared all-pairs.
    """
    width = max(upper - lower, 1)
    lw = left.where(F.col(key).isNotNull()).select(
        key, F.col(ts).alias("left_ts"),
        int_div(F.col(ts) - F.pmod(F.col(ts), F.lit(width)), F.lit(width)).alias("_b"))
    lo = F.col(ts) - upper
    hi = F.col(ts) - lower
    first_b = int_div(lo - F.pmod(lo, F.lit(width)), F.lit(width))
    last_b = int_div(hi - F.pmod(hi, F.lit(width)), F.lit(width))
    rw = right.where(F.col(key).isNotNull()).select(
        key, F.col(ts).alias("right_ts"), "payload",
        F.explode(F.sequence(first_b, last_b)).alias("_b"))
    cond = (F.col("right_ts") >= F.col("left_ts") + lower) & (F.col("right_ts") <= F.col("left_ts") + upper)
    return lw.join(rw, on=[key, "_b"]).where(cond).select(key, "left_ts", "right_ts", "payload")


def threshold_alert(readings: DataFrame, thresholds: DataFrame, order: str = "seq",
                    broadcast_limit: int | None = 100_000,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                    initial: int = 0) -> DataFrame:
    """Readings whose level exceeds the threshold in force when they arrived
    (see :func:`thresholds_in_force`).  One threshold applies to all sensors."""
    out = thresholds_in_force(readings, thresholds, order, broadcast_limit, rows_per_bucket, initial)
    return out.where(F.col("vc") > F.col("threshold")).select(order, "id", "vc", "threshold")


def thresholds_in_force(readings: DataFrame, thresholds: DataFrame, order: str = "seq",
                        broadcast_limit: int | None = 100_000,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, initial: int = 0,
                        keep: tuple[str, ...] = ("id", "vc")) -> DataFrame:
    """Readings that have a level, with the ``threshold`` in force when they arrived:
    that of the control row with the largest ``order`` below the reading's,
    or ``initial`` (0) before the first.

    When the control table has at most ``broadcast_limit`` rows (counted
    first), its validity ranges are broadcast and the readings are never
    shuffled: the span of the control rows is cut into about four integer
    buckets per range, each range is listed under every bucket it covers,
    and a reading is joined on its bucket and checked against the exact
    bounds, so it meets one or two ranges instead of all of them.  Larger
    control tables are merged with the readings in arrival order and scanned
    per ``order`` bucket, with the last threshold of earlier buckets carried in.
    """
    vals = readings.where(F.col("vc").isNotNull()).select(order, *keep)
    n_ctl = None
    if broadcast_limit is not None:
        n_ctl = thresholds.limit(broadcast_limit + 1).count()
    if n_ctl is not None and n_ctl <= broadcast_limit:
        out = _broadcast_thresholds(vals, thresholds, order, n_ctl, initial)
    else:
        ctl = thresholds.select(order, "threshold")
        merged = vals.withColumn("threshold", F.lit(None).cast("int")).unionByName(ctl, allowMissingColumns=True)
        scan = Scan(merged, [], [order], rows_per_bucket=rows_per_bucket)
        if scan.single:
            out = scan.df.withColumn("_cthr", F.lit(None).cast("int"))
        else:
            marked = F.when(F.col("threshold").isNotNull(), F.col(order))
            summary = scan.summarize(F.max_by("threshold", marked).alias("_bthr"))
            carry = summary.select(
                BUCKET, F.last("_bthr", ignorenulls=True).over(scan.earlier_buckets).alias("_cthr"))
            out = scan.attach(carry)
        current = F.last("threshold", ignorenulls=True).over(scan.before)
        out = (out.withColumn("_in_force", F.coalesce(current, F.col("_cthr"), F.lit(initial)))
               .where(F.col("vc").isNotNull())
               .drop("threshold", BUCKET).withColumnRenamed("_in_force", "threshold"))
    return out.select(order, *keep, F.col("threshold").cast("int").alias("threshold"))


def _broadcast_thresholds(vals: DataFrame, thresholds: DataFrame, order: str,
                          n_ctl: int, initial: int = 0) -> DataFrame:
    """Attach the threshold in force through a broadcast hash join on integer
    buckets of ``order``; the control table has ``n_ctl`` rows, checked small."""
    if n_ctl == 0:
        return vals.withColumn("threshold", F.lit(initial))
    bounds = thresholds.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    lo, hi = int(bounds.lo), int(bounds.hi)
    n_buckets = 4 * n_ctl
    width = (hi - lo) // n_buckets + 1

    def bucket_of(col):
        return F.least(F.lit(n_buckets), int_div(col - F.lit(lo), F.lit(width)))

    # The global window sees at most ``n_ctl`` rows, bounded by the check.
    ranges = thresholds.select(F.col(order).alias("_from"),
                               F.lead(order).over(Window.orderBy(order)).alias("_to"),
                               F.col("threshold").alias("_thr"))
    last_bucket = F.when(F.col("_to").isNull(), F.lit(n_buckets)).otherwise(
        bucket_of(F.col("_to") - 1))
    listed = ranges.select("_from", "_to", "_thr", F.explode(
        F.sequence(bucket_of(F.col("_from")), last_bucket)).alias("_b"))
    keyed = vals.withColumn("_b", bucket_of(F.col(order)))
    cond = ((keyed["_b"] == listed["_b"]) & (F.col(order) > F.col("_from"))
            & (F.col("_to").isNull() | (F.col(order) < F.col("_to"))))
    joined = keyed.join(F.broadcast(listed), cond, "left")
    return joined.select(*[keyed[c] for c in vals.columns],
                         F.coalesce(F.col("_thr"), F.lit(initial)).alias("threshold"))
