"""Reports on sensor feeds: levels over time, and messages lost or repeated on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import DEFAULT_ROWS_PER_BUCKET, scan_bounds, with_previous


def level_report(readings: DataFrame, hold: int = 10, period: int = 3600, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per sensor and period the lowest, highest and time-weighted mean level, and the seconds that readings cover.

    A level holds until the sensor's next event time, but ``hold`` seconds at most.  Redeliveries
    (equal id, time and level) count once; of several readings of one second the latest arrival counts.
    """
    whole = readings.where("id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL")
    # Both groupings work inside these partitions, whose size does not grow with the table.
    bounds = scan_bounds(whole.select((-F.col("ts")).alias("_back")), "_back", rows_per_bucket)
    whole = whole.select("id", "ts", "vc", "seq").repartition(bounds.tasks, "id", "ts")
    once = whole.groupBy("id", "ts", "vc").agg(F.min("seq").alias("seq"))
    levels = once.groupBy("id", "ts").agg(F.max_by("vc", "seq").alias("vc")).withColumn("_back", -F.col("ts"))
    held = with_previous(levels, ["id"], ["_back"], F.col("ts"), "_next", bounds=bounds)
    held = held.withColumn("_end", F.least(F.col("_next"), F.col("ts") + hold))
    hour = lambda t: t - F.pmod(t, F.lit(period))
    parts = held.withColumn("hour_start", F.explode(F.sequence(hour(F.col("ts")), hour(F.col("_end") - 1), F.lit(period).cast("bigint"))))
    seconds = F.least(F.col("_end"), F.col("hour_start") + period) - F.greatest(F.col("ts"), F.col("hour_start"))
    return (parts.withColumn("_s", seconds).groupBy("id", "hour_start")
            .agg(F.min("vc").alias("level_min"), F.max("vc").alias("level_max"),
                 (F.sum(F.col("vc") * F.col("_s")) / F.sum("_s")).alias("level_mean"), F.sum("_s").alias("covered_s")))


def delivery_audit(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Per sensor the readings ``sent`` and ``received``, how many of them match one to one, and what was ``lost`` or came ``extra``.

    Readings match on id, time and level; one with a null matches nothing.  Both sides are
    counted together, so no reading is compared with another.
    """
    triple = ["id", "ts", "vc"]
    both = sent.select(*triple, F.lit(1).alias("s"), F.lit(0).alias("r")).unionByName(received.select(*triple, F.lit(0).alias("s"), F.lit(1).alias("r")))
    whole = F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("vc").isNotNull()
    counts = both.groupBy(*triple).agg(F.sum("s").alias("s"), F.sum("r").alias("r"))
    found = counts.groupBy("id").agg(F.sum("s").alias("sent"), F.sum("r").alias("received"),
                                     F.sum(F.when(whole, F.least("s", "r")).otherwise(0)).alias("matched"))
    return found.withColumn("lost", F.col("sent") - F.col("matched")).withColumn("extra", F.col("received") - F.col("matched"))
