"""Starting, finishing and recording streaming queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

BATCH_ID = "batch_id"


def finish(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish (or ``timeout_seconds``),
    stop it, and re-raise a failure."""
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` runs what is available and stops; otherwise a processing-time
    interval such as ``"5 seconds"``."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch into ``path/batch_id=N``, replacing that folder
    only.  A replayed batch overwrites its own earlier, possibly partial,
    output, so the folder never holds a batch twice."""
    (df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_ID).format(fmt).save(path))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches written by :func:`write_batch` (``batch_id`` included)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the highest ``batch_id``: the final state of an
    update-mode output."""
    values = [c for c in batches.columns if c not in keys and c != BATCH_ID]
    last = F.max_by(F.struct(*values), F.col(BATCH_ID))
    return batches.groupBy(*keys).agg(last.alias("_l")).select(*keys, "_l.*")


def read_carried(spark: SparkSession, path: str, schema: str | StructType, batch_id: int) -> DataFrame:
    """What the batch before ``batch_id`` handed on with :func:`save_carried`; no rows for the first batch."""
    if not batch_id:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{(batch_id - 1) % 2}")


def save_carried(df: DataFrame, path: str, batch_id: int) -> None:
    """Hand ``df`` on to the next batch.  Two folders take turns: a batch reads one
    and replaces the other, so it can be repeated after a crash, and nothing piles up."""
    df.write.mode("overwrite").parquet(f"{path}/{batch_id % 2}")


def read_saved(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Parquet saved under ``path`` by earlier batches, or None when nothing
    has been saved there yet."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
