"""Ingest and delivery: parsing raw sensor messages, exactly-once file
delivery, JDBC loads in small batches, topic and file sinks, and the topic
source."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.numbers import strict_int, strict_long
from tidewater.streaming.runner import with_trigger, write_batch

KEEP = ("partition_id", "record_offset")


def _fields(value: Column) -> Column:
    return F.split(value, ",", -1)


def is_valid_line(value: Column) -> Column:
    """``id,ts,vc`` with at least three comma fields, ``ts`` a signed digit run
    within 64 bits and ``vc`` one within 32 bits; extra fields are ignored.
    Never null: a null message is invalid."""
    f = _fields(value)
    ok = (value.isNotNull() & (F.size(f) >= 3)
          & strict_long(F.get(f, 1)).isNotNull() & strict_int(F.get(f, 2)).isNotNull())
    return F.coalesce(ok, F.lit(False))


def parse_lines(messages: DataFrame, value: str = "value",
                keep: tuple[str, ...] = KEEP, strict: bool = False) -> DataFrame:
    """Typed readings ``(*keep, id, ts, vc)`` from valid messages; the id is
    the first field exactly as written.  Invalid messages are skipped (see
    :func:`rejected_lines` for the quarantine), or with ``strict`` fail the
    job naming the first bad message met."""
    v = F.col(value)
    f = _fields(v)
    ident = F.get(f, 0)
    if strict:
        # No filter: every message is projected, and an invalid one raises.
        ident = F.when(is_valid_line(v), ident).otherwise(F.raise_error(
            F.concat(F.lit("invalid sensor message: "), F.coalesce(v, F.lit("<null>")))))
    else:
        messages = messages.where(is_valid_line(v))
    return messages.select(*keep, ident.alias("id"), strict_long(F.get(f, 1)).alias("ts"),
                           strict_int(F.get(f, 2)).alias("vc"))


def rejected_lines(messages: DataFrame, value: str = "value",
                   keep: tuple[str, ...] = KEEP) -> DataFrame:
    """The quarantine: every message that is not a valid line, unchanged."""
    return messages.where(~is_valid_line(F.col(value))).select(*keep, value)


def ingest_stream(messages: DataFrame, readings_path: str, quarantine_path: str,
                  checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Validate every message of a stream; accepted readings and rejected
    messages go to their own tables, each batch written idempotently."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(parse_lines(batch), readings_path, batch_id)
            write_batch(rejected_lines(batch), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run_batch)
    return with_trigger(writer, trigger).start()


def deliver_exactly_once(messages: DataFrame, dest: str, checkpoint: str,
                         trigger: str | None = "10 seconds") -> StreamingQuery:
    """Deliver every message once to ``dest``, across stops and restarts.

    Each row carries a stable ``record_id`` (partition and offset).  A
    micro-batch is written into its own batch folder, which a replay of that
    batch replaces, and the checkpoint records the batch only after the
    write: a batch written but not recorded is rewritten, not added.
    """
    rows = messages.select("partition_id", "record_offset", "value",
                           F.concat_ws(":", "partition_id", "record_offset").alias("record_id"))
    writer = (rows.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(df, dest, batch_id)))
    return with_trigger(writer, trigger).start()


def read_once(messages: DataFrame, delay: str = "1 hour", ids: tuple[str, ...] = ("record_id",), time: str = "record_time") -> DataFrame:
    """Messages of a topic that may hold some of them again, as after a sender's crash: each
    ``ids`` passes once.  An id is remembered until the watermark, ``delay`` behind
    the newest ``time``, has passed it by ``delay``, so the memory stays bounded; repeats must come within that time.
    Messages without a ``time`` pass as they are not late, and a null id counts as one id."""
    return messages.withWatermark(time, delay).dropDuplicatesWithinWatermark(list(ids))


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_rows: int = 100, retries: int = 3, backoff_seconds: float = 1.0) -> None:
    """Insert ``df`` into ``table``, ``batch_rows`` rows per statement batch,
    retrying a failed write up to ``retries`` times.  A retried write may
    repeat rows a failed attempt had already inserted."""
    props = {**properties, "batchsize": str(batch_rows)}
    for attempt in range(retries + 1):
        try:
            df.write.mode("append").jdbc(url, table, properties=props)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_seconds * (attempt + 1))


def jdbc_load_stream(messages: DataFrame, url: str, table: str, properties: dict[str, str],
                     checkpoint: str, trigger: str | None = "3 seconds",
                     batch_rows: int = 100, retries: int = 3) -> StreamingQuery:
    """Parse sensor messages and insert the valid readings ``(id, ts, vc)``
    into a database table, flushing every ``trigger`` interval in statement
    batches of ``batch_rows``."""
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        jdbc_append(parse_lines(batch).select("id", "ts", "vc"), url, table, properties,
                    batch_rows, retries)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run_batch)
    return with_trigger(writer, trigger).start()


def read_topic(spark: SparkSession, servers: str, topics: str, group_id: str | None = None,
               starting: str = "latest", committed_only: bool = False,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic's messages as ``partition_id, record_offset, record_time,
    msg_key, value`` (key and value as text).  ``starting`` is ``latest``, ``earliest`` or a JSON offset
    map; ``committed_only`` hides messages of open or aborted transactions;
    ``max_offsets_per_trigger`` bounds the messages of one micro-batch."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if committed_only:
        reader = reader.option("kafka.isolation.level", "read_committed")
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(F.col("partition").alias("partition_id"),
                                F.col("offset").alias("record_offset"),
                                F.col("timestamp").alias("record_time"),
                                F.col("key").cast("string").alias("msg_key"),
                                F.col("value").cast("string").alias("value"))


def topic_messages(rows: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """Rows as topic messages: ``value`` text and an optional ``key``."""
    cols = [F.col(value).cast("string").alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    return rows.select(*cols)


def write_topic_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str,
                       trigger: str | None = "2 seconds") -> StreamingQuery:
    """At-least-once delivery of ``key``/``value`` messages to a Kafka topic.
    After a failure the last batch may be sent again."""
    writer = (messages.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def write_topic_files(messages: DataFrame, path: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """The same delivery into a folder of Parquet files, for environments
    without a broker; the file sink's log gives exactly-once file output."""
    writer = (messages.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()
