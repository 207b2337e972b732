"""Change data capture: clean change-topic messages, unwrap change envelopes
and reduce a change log to the current table.

Changes of one row are ordered by their source position ``(file, pos, row)``;
the latest position wins, so replayed or reordered messages never revive a
deleted row or overwrite a newer one.  Reductions are ``max_by`` aggregations
that combine partially before the shuffle on the row key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

SOURCE_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("connector", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("sequence", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("server_id", T.LongType()),
    T.StructField("gtid", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("thread", T.LongType()),
    T.StructField("query", T.StringType()),
])

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("before", IMAGE_SCHEMA),
    T.StructField("after", IMAGE_SCHEMA),
    T.StructField("source", SOURCE_SCHEMA),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("transaction", T.StringType()),
])

OPS = ("r", "c", "u", "d")
POSITION = ("source_file", "source_pos", "source_row")


def is_tombstone(value: Column) -> Column:
    """Null, blank, or ``null`` once white space is trimmed (case-sensitive)."""
    return value.isNull() | ~value.rlike(r"\S") | value.rlike(r"^\s*null\s*$")


def drop_tombstones(messages: DataFrame, value: str = "value") -> DataFrame:
    """Messages that carry content; everything else passes unchanged."""
    return messages.where(~is_tombstone(F.col(value)))


def _envelopes(messages: DataFrame, value: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, the parsed envelope ``_e`` and its row image ``_img``, of messages that hold a change."""
    v = F.col(value)
    env = F.from_json(v, ENVELOPE_SCHEMA)
    # The one-element explode keeps the parse in a single place: filters on
    # the parsed fields cannot be pushed below it, so each message is parsed
    # once instead of once per filter.
    parsed = (messages.where(~is_tombstone(v) & v.rlike(r"^\s*\{"))
              .select(*keep, F.explode(F.array(env)).alias("_e")))
    op = F.col("_e.op")
    image = F.when(op == "d", F.col("_e.before")).otherwise(F.col("_e.after"))
    return parsed.where(op.isin(*OPS)).withColumn("_img", image).where(F.col("_img").isNotNull())


def unwrap(messages: DataFrame, value: str = "value",
           keep: tuple[str, ...] = ("partition_id", "record_offset")) -> DataFrame:
    """Typed changes from envelope messages.

    Skips tombstones, text that is not a JSON object, envelopes whose ``op``
    is not one of r, c, u, d, and changes without an image.  The image is
    ``before`` for a delete and ``after`` otherwise.
    """
    return _envelopes(messages, value, keep).select(
        *keep, F.col("_e.op").alias("op"), F.col("_img.id").alias("id"), F.col("_img.name").alias("name"),
        F.col("_img.description").alias("description"), F.col("_img.age").alias("age"),
        F.col("_e.source.db").alias("db"), F.col("_e.source.table").alias("table_name"),
        F.col("_e.source.file").alias("source_file"), F.col("_e.source.pos").alias("source_pos"),
        F.col("_e.source.row").alias("source_row"))


def flat_json(changes: DataFrame) -> DataFrame:
    """Each change as compact JSON with sorted keys (age, description, id,
    name, op) and null fields left out, keyed by ``{"id":N}``."""
    value = F.to_json(F.struct("age", "description", "id", "name", "op"))
    return changes.select("partition_id", "record_offset",
                          F.to_json(F.struct("id")).alias("key"), value.alias("value"))


def latest_per_key(changes: DataFrame, key: str = "id") -> DataFrame:
    """The latest change of every key by source position, deletes included.

    The ordering adds the change's content after the position, so even two
    different changes at one position reduce the same way on every run.
    """
    order = F.struct(*[F.col(c) for c in POSITION], "op", "name", "description", "age")
    latest = F.max_by(F.struct("name", "description", "age", "op", *POSITION), order)
    return (changes.where(F.col(key).isNotNull()).groupBy(key).agg(latest.alias("_l"))
            .select(key, "_l.*"))


def live_rows(latest: DataFrame, include_snapshot: bool = False) -> DataFrame:
    """Keys whose latest change is a create or an update (and a snapshot
    read when ``include_snapshot``)."""
    ops = ("c", "u", "r") if include_snapshot else ("c", "u")
    return latest.where(F.col("op").isin(*ops)).select("id", "name", "description", "age", "op")


def present_rows(latest: DataFrame) -> DataFrame:
    """The mirrored table: keys whose latest change is not a delete."""
    return latest.where(F.col("op").isin("r", "c", "u")).select("id", "name", "description")


def upsert_messages(latest: DataFrame) -> DataFrame:
    """Keyed upsert messages: JSON key ``{"id":N}`` and JSON value with id,
    name and description (nulls written), or a null value for a delete."""
    value = F.to_json(F.struct("id", "name", "description"), {"ignoreNullFields": "false"})
    return latest.select(F.to_json(F.struct("id")).alias("key"),
                         F.when(F.col("op") != "d", value).alias("value"))
