"""Per-sensor alerts over arrival order: jumps, expiring jumps and episodes above a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import thresholds_in_force
from tidewater.operators.running import valid_readings
from tidewater.operators.scan import DEFAULT_ROWS_PER_BUCKET, ScanBounds, running_aggregates, with_previous


def jump_alert(readings: DataFrame, limit: int = 10, key: str = "id", order: str = "seq",
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
               bounds: ScanBounds | None = None) -> DataFrame:
    """Readings whose ``vc`` differs from the key's previous reading by more
    than ``limit``.  The previous level starts at 0 and moves on every
    reading, alerting or not."""
    df = valid_readings(readings, key).select(order, key, "vc")
    df = with_previous(df, [key], [order], F.col("vc"), "prev", rows_per_bucket, bounds=bounds)
    prev = F.coalesce(F.col("prev"), F.lit(0)).cast("int")
    return (df.withColumn("prev_vc", prev)
            .where(F.abs(F.col("vc").cast("bigint") - F.col("prev_vc").cast("bigint")) > limit)
            .select(order, key, "vc", "prev_vc"))


def jump_alert_ttl(readings: DataFrame, limit: int = 10, ttl_seconds: float = 10.0,
                   key: str = "id", order: str = "seq", time_col: str = "arrival_time",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   bounds: ScanBounds | None = None) -> DataFrame:
    """:func:`jump_alert` where the remembered level expires: it counts only
    if this reading arrived less than ``ttl_seconds`` after the previous one,
    otherwise the previous level is 0.  Every reading rewrites the memory."""
    df = valid_readings(readings, key).select(order, key, "vc", time_col)
    remembered = F.struct(F.col("vc").alias("vc"), F.unix_micros(time_col).alias("t"))
    df = with_previous(df, [key], [order], remembered, "prev", rows_per_bucket, bounds=bounds)
    fresh = (F.unix_micros(time_col) - F.col("prev.t")) < F.lit(int(ttl_seconds * 1_000_000))
    prev = F.when(F.col("prev").isNotNull() & fresh, F.col("prev.vc")).otherwise(F.lit(0))
    return (df.withColumn("prev_vc", prev.cast("int"))
            .where(F.abs(F.col("vc").cast("bigint") - F.col("prev_vc").cast("bigint")) > limit)
            .select(order, key, "vc", "prev_vc"))


def alert_episodes(readings: DataFrame, thresholds: DataFrame, time_col: str = "arrival_time",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Longest runs of a sensor's consecutive readings that are all above the threshold in force.

    Every reading is numbered by the readings of its sensor so far that were not above; those above
    with one number are one episode.  ``is_open``: no later reading of the sensor has ended it.
    """
    rows = thresholds_in_force(readings.where(F.col("id").isNotNull()), thresholds, keep=("id", "vc", time_col), rows_per_bucket=rows_per_bucket)
    calm = (F.col("vc") <= F.col("threshold")).cast("int")
    rows = running_aggregates(rows, ["id"], ["seq"], [("_before", "sum", calm), ("_in_all", "total", calm)], rows_per_bucket)
    return (rows.where(F.col("vc") > F.col("threshold")).groupBy("id", "_before", "_in_all")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.min_by(time_col, "seq").alias("first_time"),
                 F.max_by(time_col, "seq").alias("last_time"), F.count(F.lit(1)).alias("readings"), F.max("vc").alias("vc_max"))
            .withColumn("is_open", F.col("_before") == F.col("_in_all")).drop("_before", "_in_all"))
