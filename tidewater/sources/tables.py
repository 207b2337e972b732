"""Typed access to the project tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("source_partition", T.IntegerType()),
])

SENSOR_LINES_SCHEMA = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

WORD_LINES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
])

CDC_ENVELOPES_SCHEMA = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

THRESHOLDS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("set_time", T.TimestampType()),
    T.StructField("threshold", T.IntegerType()),
])

MARKS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.LongType()),
])

PROBES_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("payload", T.IntegerType()),
])

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "sensor_lines": SENSOR_LINES_SCHEMA,
    "word_lines": WORD_LINES_SCHEMA,
    "cdc_envelopes": CDC_ENVELOPES_SCHEMA,
    "thresholds": THRESHOLDS_SCHEMA,
    "marks": MARKS_SCHEMA,
    "probes": PROBES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``.

    A table is either one Parquet file ``<root>/<name>.parquet`` or a folder
    of that name holding part files; new files dropped into the folder are
    picked up by later micro-batches.  The check goes through the Hadoop
    file system, so it works for any file system the cluster can read.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())
