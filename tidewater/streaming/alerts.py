"""Threshold alerts on a live stream with a second, control stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.joins import threshold_alert
from tidewater.streaming.runner import read_carried, save_carried, with_trigger, write_batch


def threshold_alerts_stream(readings: DataFrame, thresholds: DataFrame, out_path: str,
                            state_path: str, checkpoint: str, trigger: str | None = None,
                            order: str = "seq") -> StreamingQuery:
    """Alert on readings above the threshold in force, with thresholds
    arriving on their own stream.

    Each micro-batch applies the thresholds carried from earlier batches plus
    any that arrived in this batch (in ``order``), writes its alerts, then
    hands on what later readings can still need: the last
    threshold at or below the highest reading seen, and every one above it.  So a
    threshold may arrive any time ahead of its readings.  A replayed batch
    reads the same carried rows and overwrites its own output.
    """
    merged = (readings.select(order, "id", "vc", F.lit(None).cast("int").alias("threshold"))
              .unionByName(thresholds.select(order, F.lit(None).cast("string").alias("id"),
                                             F.lit(None).cast("int").alias("vc"), "threshold")))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        carried = read_carried(batch.sparkSession, state_path, "seq long, threshold int", batch_id)
        known = (batch.where(F.col("threshold").isNotNull()).select(order, "threshold")
                 .unionByName(carried.withColumnRenamed("seq", order)))
        arrived = batch.where(F.col("threshold").isNull())
        write_batch(threshold_alert(arrived, known, order), out_path, batch_id)
        highest = arrived.agg(F.max(order)).first()[0]
        current = known.where(F.col(order) <= F.lit(highest)).agg(F.max(order)).first()[0]
        in_force = known if current is None else known.where(F.col(order) >= current)
        save_carried(in_force.withColumnRenamed(order, "seq"), state_path, batch_id)

    writer = (merged.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(run_batch))
    return with_trigger(writer, trigger).start()
