"""Change-capture streams: publishing flat changes, a continuously updated
live-rows table, and a mirrored table kept as a few Parquet folders.

Mirror layout under ``path``:

* ``data/version=N`` holds the latest change of every product that micro-batch ``N``
  brought, deletes included, together with those of older folders that it has taken in;
* ``manifest`` lists the folders that make up the table.  The lists of the last two batches are kept.

A batch takes in older folders as long as they are at most twice as large as what it has.
A small batch thus writes little, a row is rewritten only a few times however long the
job runs, and the folders stay few.  Data comes before the manifest, so a reader sees either the
old or the new table, and a repeated batch replaces its own folder and list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import cdc
from tidewater.streaming.runner import BATCH_ID, read_batches, read_saved, with_trigger, write_batch

STATE_SCHEMA = ("id long, name string, description string, age int, op string, "
                "source_file string, source_pos long, source_row int")
MANIFEST_SCHEMA = "version long, rows long, upto long, batch_id int"


def current_versions(spark: SparkSession, path: str, before: int | None = None) -> list[tuple[int, int]]:
    """Folders of the newest table (optionally that from before batch ``before``) and
    their rows, oldest first.  Each is more than twice as large as the next, so they are few."""
    manifests = read_saved(spark, f"{path}/manifest", MANIFEST_SCHEMA)
    if manifests is None:  # nothing published yet
        return []
    known = [r for r in manifests.collect() if before is None or r.upto < before]
    newest = max((r.upto for r in known), default=None)
    return sorted((r.version, r.rows) for r in known if r.upto == newest and r.rows)


def read_state(spark: SparkSession, path: str, versions: list[int] | None = None) -> DataFrame:
    """The latest change of every id in the given folders, by default those of the newest table."""
    if versions is None:
        versions = [v for v, _ in current_versions(spark, path)]
    if not versions:
        return spark.createDataFrame([], STATE_SCHEMA)
    return cdc.latest_per_key(spark.read.schema(STATE_SCHEMA).parquet(*[f"{path}/data/version={v}" for v in versions]))


def read_mirror(spark: SparkSession, path: str) -> DataFrame:
    """The mirrored products table: ids whose latest change is not a delete."""
    return cdc.present_rows(read_state(spark, path))


def merge_changes(changes: DataFrame, path: str, batch_id: int, messages_path: str | None = None) -> None:
    """Add one batch of unwrapped changes to the mirror.

    With ``messages_path`` the upsert messages of the ids whose latest change
    moved forward are written there as batch ``batch_id``.
    """
    spark = changes.sparkSession
    latest = cdc.latest_per_key(changes).persist()
    try:
        versions = current_versions(spark, path, before=batch_id)
        if messages_path is not None:
            touched = read_state(spark, path, [v for v, _ in versions]).join(latest.select("id"), "id", "left_semi")
            now = cdc.latest_per_key(touched.unionByName(latest))
            position = ["id", *cdc.POSITION, "op"]
            write_batch(cdc.upsert_messages(now.join(touched.select(*position), position, "left_anti")), messages_path, batch_id)
        rows, taken = latest.count(), []
        while versions and versions[-1][1] <= 2 * rows:
            version, more = versions.pop()
            taken.append(version)
            rows += more
        whole = cdc.latest_per_key(read_state(spark, path, taken).unionByName(latest)) if taken else latest
        whole.write.mode("overwrite").parquet(f"{path}/data/version={batch_id}")
        listed = [(v, n, batch_id) for v, n in [*versions, (batch_id, rows)]]
        write_batch(spark.createDataFrame(listed, "version long, rows long, upto long").coalesce(1), f"{path}/manifest", batch_id % 2)
    finally:
        latest.unpersist()


def mirror_stream(envelopes: DataFrame, path: str, checkpoint: str,
                  trigger: str | None = "60 seconds",
                  messages_path: str | None = None) -> StreamingQuery:
    """Keep a mirrored table current from a stream of change envelopes,
    starting from whatever the stream delivers first (read it from the
    earliest offset to rebuild from scratch)."""
    changes = cdc.unwrap(envelopes)
    writer = (changes.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: merge_changes(df, path, batch_id, messages_path)))
    return with_trigger(writer, trigger).start()


def compacted(spark: SparkSession, messages_path: str) -> DataFrame:
    """What a compacted topic keeps: the last message of every key."""
    msgs = read_batches(spark, messages_path, "key string, value string, batch_id long")
    return (msgs.groupBy("key").agg(F.max_by(F.struct("value"), F.col(BATCH_ID)).alias("m"))
            .select("key", "m.value"))


def live_row_changes(envelopes: DataFrame) -> DataFrame:
    """Streaming keyed table of the latest change per product id; in update
    mode each micro-batch emits the ids it changed, ``change`` being
    ``upsert`` while the latest change is a create or update and ``delete``
    otherwise (which retracts the row)."""
    changes = cdc.unwrap(envelopes)
    order = F.struct(*[F.col(c) for c in cdc.POSITION], "op", "name", "description", "age")
    latest = (changes.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max_by(F.struct("name", "description", "age", "op"), order).alias("l")))
    return latest.select("id", "l.*",
                         F.when(F.col("l.op").isin("c", "u"), F.lit("upsert"))
                         .otherwise(F.lit("delete")).alias("change"))


def flat_json_stream(envelopes: DataFrame, sink, checkpoint: str,
                     trigger: str | None = "5 seconds") -> StreamingQuery:
    """Publish every change as flat JSON keyed by product id.  ``sink`` is a
    function ``(messages, checkpoint, trigger) -> StreamingQuery`` such as
    :func:`tidewater.streaming.delivery.write_topic_stream` bound to servers
    and topic."""
    flat = cdc.flat_json(cdc.unwrap(envelopes))
    return sink(flat, checkpoint, trigger)
