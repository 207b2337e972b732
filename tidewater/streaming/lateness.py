"""Late-data window results on a live stream.

Each micro-batch classes its readings against the shared watermark, where
``hi`` starts from the largest event time of earlier batches (handed on from
batch to batch).  Per window that is not yet finally closed the job keeps the on-time
total and the number of late-allowed readings seen.  A batch emits:

* version 0 with the window's on-time count so far, for every window that
  gained on-time readings (later rows for the same version supersede it);
* version j with count on-time + j for the j-th late-allowed reading.

Once ``hi - delay >= end + lateness`` no reading can change a window again,
so its state is dropped: state holds only windows within the last
``size + delay + lateness`` seconds of event time, per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.time import as_timestamp, shifted
from tidewater.operators import lateness as L
from tidewater.operators.scan import running_aggregates
from tidewater.streaming.runner import (
    latest_rows, read_batches, read_carried, save_carried, with_trigger, write_batch,
)

START_SECOND = "start_second"  # tells windows apart, also those beyond the timestamp range
_FIRST = -(2 ** 63)


def late_report_stream(readings: DataFrame, out_path: str, too_late_path: str, state_path: str,
                       checkpoint: str, size: int = 10, delay: int = 3, lateness: int = 2,
                       order: list[str] | None = None, key: str = "id",
                       trigger: str | None = None) -> StreamingQuery:
    """Run the late-data report over a stream of typed readings.

    ``order`` lists the arrival-order columns (the first an integer); each
    batch must bring readings in that order after those of earlier batches.
    """
    order = order or ["seq"]

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_hi = read_carried(spark, f"{state_path}/hi", "hi long", batch_id)
        base = read_carried(spark, f"{state_path}/windows", f"`{key}` string, window_start long, on_total long, late_seen long", batch_id)
        rows = batch.where(F.col(key).isNotNull() & F.col("ts").isNotNull()).select(
            *order, key, "ts", "vc")
        # A row ahead of the batch carrying the earlier high-water mark.
        carrier = prev_hi.select(*[F.lit(_FIRST).cast("bigint").alias(order[0])],
                                 *[F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                   for c in order[1:]],
                                 F.lit("\u0000carry").alias(key), F.col("hi").alias("ts"),
                                 F.lit(None).cast("int").alias("vc"))
        classes = L.late_classes(rows.unionByName(carrier), size, delay, lateness, key=key, order=order)
        classes = classes.where(F.col(order[0]) != F.lit(_FIRST)).persist()
        try:
            on = (F.col("class") == L.ON_TIME).cast("long")
            late = (F.col("class") == L.LATE_ALLOWED).cast("long")
            deltas = (classes.where(F.col("class") != L.TOO_LATE)
                      .groupBy(key, "window_start")
                      .agg(F.sum(on).alias("_on"), F.sum(late).alias("_late")))
            merged = (base.join(deltas, on=[key, "window_start"], how="full")
                      .select(key, "window_start",
                              (F.coalesce("on_total", F.lit(0)) + F.coalesce("_on", F.lit(0))).alias("on_total"),
                              F.coalesce("late_seen", F.lit(0)).alias("_late_before"),
                              (F.coalesce("late_seen", F.lit(0)) + F.coalesce("_late", F.lit(0))).alias("late_seen"),
                              F.coalesce("_on", F.lit(0)).alias("_on_new")))
            firsts = merged.where((F.col("_on_new") > 0) & (F.col("on_total") > 0)).select(
                key, "window_start", F.lit(0).alias("version"), F.col("on_total").alias("cnt"))
            ranked = (classes.where(F.col("class") == L.LATE_ALLOWED)
                      .select(key, "window_start", *order))
            ranked = running_aggregates(ranked, [key, "window_start"], order,
                                        [("_j", "count", F.lit(1))])
            corrections = (ranked.join(merged.select(key, "window_start", "on_total", "_late_before"),
                                       on=[key, "window_start"])
                           .select(key, "window_start",
                                   (F.col("_late_before") + F.col("_j")).alias("version"),
                                   (F.col("on_total") + F.col("_late_before") + F.col("_j")).alias("cnt")))
            results = firsts.unionByName(corrections).select(
                key, as_timestamp(F.col("window_start")).alias("window_start"),
                as_timestamp(shifted(F.col("window_start"), size)).alias("window_end"),
                F.col("window_start").alias(START_SECOND),
                F.col("version").cast("int").alias("version"), F.col("cnt").cast("bigint").alias("cnt"))
            write_batch(results, out_path, batch_id)
            write_batch(classes.where(F.col("class") == L.TOO_LATE).select(*order, key, "ts", "vc"),
                        too_late_path, batch_id)
            hi_value = classes.select("ts").union(prev_hi).agg(F.max("ts")).first()[0]
            save_carried(spark.createDataFrame([(hi_value,)], "hi long"), f"{state_path}/hi", batch_id)
            still_open = merged.where(F.lit(hi_value).isNull() |
                                      (shifted(F.lit(hi_value).cast("bigint"), -delay) < shifted(F.col("window_start"), size + lateness)))
            save_carried(still_open.select(key, "window_start", "on_total", "late_seen"),
                         f"{state_path}/windows", batch_id)
        finally:
            classes.unpersist()

    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run_batch)
    return with_trigger(writer, trigger).start()


def final_results(spark: SparkSession, out_path: str, key: str = "id") -> DataFrame:
    """The last emitted count of every (key, window, version).  Windows beyond the
    timestamp range have null bounds but stay apart."""
    rows = read_batches(spark, out_path)
    return latest_rows(rows, [key, START_SECOND, "version"]).select(
        key, "window_start", "window_end", "version", "cnt")
