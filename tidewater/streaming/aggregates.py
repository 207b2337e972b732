"""Update-mode and watermarked streaming aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.strings import split_on_space
from tidewater.streaming.runner import with_trigger, write_batch


def word_count_updates(lines: DataFrame, text: str = "value") -> DataFrame:
    """Running count per word; in update mode each micro-batch emits the
    words it touched with their totals so far."""
    tokens = lines.select(F.explode(split_on_space(F.col(text))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def shard_counts(readings: DataFrame, shard: str = "source_partition") -> DataFrame:
    """Rows seen per input shard: a load and skew report."""
    return readings.groupBy(shard).agg(F.count(F.lit(1)).alias("cnt"))


def windowed_counts(readings: DataFrame, size: str = "10 seconds", delay: str = "3 seconds",
                    key: str = "id", ts: str = "ts") -> DataFrame:
    """Per key and event-time window counts under the engine's watermark
    (``delay`` behind the largest event time seen).  In append mode a window
    is emitted once, after the watermark passes its end; later rows for it
    are dropped and the window's state is released."""
    timed = (readings.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
             .withColumn("event_time", F.timestamp_seconds(F.col(ts))))
    counts = (timed.withWatermark("event_time", delay)
              .groupBy(key, F.window("event_time", size).alias("w"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    return counts.select(key, F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "cnt")


def session_counts(readings: DataFrame, gap: int = 10, delay: str = "1 hour", key: str = "id", ts: str = "ts") -> DataFrame:
    """Sessions of :func:`tidewater.operators.windows.sessions` on a live stream.  A late reading can
    still join two sessions until the watermark, ``delay`` behind the largest event
    time seen, has passed their end; then the session is appended and its state released."""
    timed = (readings.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
             .withColumn("event_time", F.timestamp_seconds(F.col(ts))).withWatermark("event_time", delay))
    found = (timed.groupBy(key, F.session_window("event_time", f"{gap} seconds").alias("s"))
             .agg(F.count(F.lit(1)).alias("cnt")))
    return found.select(key, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "cnt")


def record_updates(updates: DataFrame, path: str, checkpoint: str,
                   trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Run an update-mode aggregation, recording every micro-batch's changed
    rows under ``path`` (one folder per batch id, replaced on replay)."""
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(df, path, batch_id)))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def record_appends(rows: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                   fmt: str = "parquet") -> StreamingQuery:
    """Run an append-mode query into a file sink; the sink's log makes each
    batch's files visible once, so restarts add no duplicates."""
    writer = (rows.writeStream.outputMode("append").format(fmt)
              .option("checkpointLocation", checkpoint).option("path", path))
    return with_trigger(writer, trigger).start()
