"""Late data under one watermark shared by all sensors.

The watermark seen by a reading is ``hi - delay``, where ``hi`` is the
largest event time among readings that arrived before it (smaller ``seq``),
over all sensors.  Against the end of the reading's window a reading is
``on_time`` (window still open), ``late_allowed`` (closed, but within the
allowed lateness: it yields a corrected count) or ``too_late`` (sent to the
side output).  ``hi`` is a prefix maximum over the whole table; it is
computed per ``seq`` bucket plus a carry from earlier buckets, so no single
task sees every reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import as_timestamp, shifted, window_start
from tidewater.operators.scan import (
    BUCKET, DEFAULT_ROWS_PER_BUCKET, Scan, ScanBounds, running_aggregates,
)

ON_TIME, LATE_ALLOWED, TOO_LATE = "on_time", "late_allowed", "too_late"


def late_classes(readings: DataFrame, size: int = 10, delay: int = 3, lateness: int = 2,
                 key: str = "id", order: str | list[str] = "seq", ts: str = "ts",
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 bounds: ScanBounds | None = None) -> DataFrame:
    """Readings (non-null key and ``ts``) with ``hi``, ``window_start``
    (epoch seconds) and ``class``.

    ``order`` is the arrival order: one column, or several compared in turn
    (the first must be an integer that never decreases along the order).
    """
    df = readings.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    cols = [order] if isinstance(order, str) else list(order)
    scan = Scan(df, [], cols, rows_per_bucket=rows_per_bucket, bounds=bounds)
    if scan.single:
        out = scan.df.withColumn("_carry", F.lit(None).cast("bigint"))
    else:
        summary = scan.summarize(F.max(ts).alias("_bmax"))
        carry = summary.select(BUCKET, F.max("_bmax").over(scan.earlier_buckets).alias("_carry"))
        out = scan.attach(carry)
    hi = F.greatest(F.max(ts).over(scan.before), F.col("_carry"))
    out = (out.withColumn("hi", hi).drop("_carry", BUCKET)
           .withColumn("window_start", window_start(F.col(ts), size)))
    end = shifted(F.col("window_start"), size)
    mark = shifted(F.col("hi"), -delay)
    cls = (F.when(F.col("hi").isNull() | (mark < end), F.lit(ON_TIME))
           .when(mark < shifted(end, lateness), F.lit(LATE_ALLOWED))
           .otherwise(F.lit(TOO_LATE)))
    return out.withColumn("class", cls)


def late_bounds(readings: DataFrame, order: str | list[str] = "seq",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> ScanBounds:
    """Bucket bounds of the arrival order, measured once on the readings and
    shared by :func:`late_classes` and :func:`window_versions`."""
    from tidewater.operators.scan import scan_bounds
    first = order if isinstance(order, str) else order[0]
    return scan_bounds(readings, first, rows_per_bucket)


def on_time_counts(classes: DataFrame, size: int = 10, key: str = "id") -> DataFrame:
    """Per key and window, the count of on-time readings (windows with none
    are absent)."""
    counts = (classes.where(F.col("class") == ON_TIME)
              .groupBy(key, "window_start").agg(F.count(F.lit(1)).alias("cnt")))
    return counts.select(key, as_timestamp(F.col("window_start")).alias("window_start"),
                         as_timestamp(shifted(F.col("window_start"), size)).alias("window_end"), "cnt")


def window_versions(classes: DataFrame, size: int = 10, key: str = "id",
                    order: str | list[str] = "seq",
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                    bounds: ScanBounds | None = None) -> DataFrame:
    """Results of windows that accept late readings: version 0 is the
    on-time count (when there is one); the j-th late-allowed reading of a
    window, in arrival order, gives version j with count on-time + j.

    One ordered scan per ``(key, window)`` gives each row the window's
    on-time total, its running on-time count (the first on-time row emits
    version 0) and its running late count (version j).  ``bounds`` measured
    on the classified table's source (see :func:`late_bounds`) spare a second
    pass over the classification.
    """
    cols = [order] if isinstance(order, str) else list(order)
    on = (F.col("class") == ON_TIME).cast("int")
    late = (F.col("class") == LATE_ALLOWED).cast("int")
    rows = (classes.where(F.col("class").isin(ON_TIME, LATE_ALLOWED))
            .select(key, "window_start", *cols, on.alias("_on"), late.alias("_late")))
    scanned = running_aggregates(rows, [key, "window_start"], cols, [
        ("_on_total", "total", F.col("_on")),
        ("_on_run", "sum", F.col("_on")),
        ("_j", "sum", F.col("_late")),
    ], rows_per_bucket, bounds=bounds)
    first_on = (F.col("_on") == 1) & (F.col("_on_run") == 1)
    out = scanned.where(first_on | (F.col("_late") == 1)).select(
        key, "window_start",
        F.when(first_on, F.lit(0)).otherwise(F.col("_j")).cast("int").alias("version"),
        F.when(first_on, F.col("_on_total")).otherwise(F.col("_on_total") + F.col("_j")).alias("cnt"))
    return out.select(key, as_timestamp(F.col("window_start")).alias("window_start"),
                      as_timestamp(shifted(F.col("window_start"), size)).alias("window_end"),
                      "version", F.col("cnt").cast("bigint").alias("cnt"))


def delays_needed(readings: DataFrame, size: int = 10, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """How many ``readings`` need each watermark delay ``delay_s`` to find their window still open,
    and how many need a longer one and would be ``lost``."""
    seen = late_classes(readings, size, 0, 0, rows_per_bucket=rows_per_bucket)
    end = shifted(F.col("window_start"), size)
    needed = F.when(F.col("hi").isNull() | (F.col("hi") < end), F.lit(0)).otherwise(F.col("hi") - end + 1)
    counts = seen.groupBy(needed.cast("bigint").alias("delay_s")).agg(F.count(F.lit(1)).alias("readings"))
    summed = running_aggregates(counts, [], ["delay_s"], [("_upto", "sum", F.col("readings")), ("_all", "total", F.col("readings"))], rows_per_bucket)
    return summed.select("delay_s", "readings", (F.col("_all") - F.col("_upto")).alias("lost"))


def too_late(classes: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """The side output: readings whose window had finally closed."""
    return classes.where(F.col("class") == TOO_LATE).select(order, key, "ts", "vc")


def write_window_results(classes: DataFrame, path: str, size: int = 10, key: str = "id", order: str = "seq",
                         bounds: ScanBounds | None = None) -> None:
    """Write ``windows`` (see :func:`window_versions`) and ``too_late`` side by side under ``path``.
    Readings are classed once, so each is in exactly one of the two, also when the job is repeated."""
    classes = classes.persist()
    try:
        window_versions(classes, size, key, order, bounds=bounds).write.mode("overwrite").parquet(f"{path}/windows")
        too_late(classes, key, order).write.mode("overwrite").parquet(f"{path}/too_late")
    finally:
        classes.unpersist()
