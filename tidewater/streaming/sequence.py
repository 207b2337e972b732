"""Numbered rows released by the arrivals of another stream."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewater.sources.generators import numbered_rows
from tidewater.streaming.runner import read_carried, save_carried, with_trigger


def numbered_per_arrival(arrivals: DataFrame, sink_batch: Callable[[DataFrame, int], None],
                         state_path: str, checkpoint: str, start: int = 0,
                         trigger: str | None = None, prefix: str = "Number:",
                         rows_per_second: float | None = None) -> StreamingQuery:
    """Each micro-batch of ``arrivals`` releases as many new indices: rows
    ``prefix || i`` continuing from the previous batch, handed with the batch
    id to ``sink_batch``.  The next index is handed on from batch to batch, so a replayed
    batch releases the same indices again and none is missing or repeated.

    With ``rows_per_second`` the next batch waits until the rows of this one are due at
    that rate.  Smaller batches (``maxFilesPerTrigger`` of the arrivals) make it steadier."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        began, spark = time.monotonic(), batch.sparkSession
        saved = read_carried(spark, state_path, "next long", batch_id).first()
        first = saved.next if saved else start
        n = batch.count()
        sink_batch(numbered_rows(spark, n, start=first, prefix=prefix), batch_id)
        save_carried(spark.createDataFrame([(first + n,)], "next long"), state_path, batch_id)
        if rows_per_second:
            time.sleep(max(0.0, n / rows_per_second - (time.monotonic() - began)))

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run_batch)
    return with_trigger(writer, trigger).start()


def kafka_batch_sink(servers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """Batch sink sending ``value`` rows (no key) to a Kafka topic."""
    def send(rows: DataFrame, batch_id: int) -> None:
        (rows.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    return send
