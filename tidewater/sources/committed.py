"""Reading only committed output of transactional writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.streaming.delivery import read_topic


def read_committed_files(spark: SparkSession, path: str, fmt: str = "parquet",
                         schema: str | None = None) -> DataFrame:
    """Read a folder written by a streaming file sink.

    The sink lists each batch's files in its ``_spark_metadata`` log only
    when the batch commits, and the reader lists files from that log: files
    of a batch that failed or never committed stay invisible even though
    they sit in the folder.
    """
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def read_committed_topic(spark: SparkSession, servers: str, topics: str,
                         starting: str = "earliest") -> DataFrame:
    """Stream a Kafka topic hiding messages of open or aborted transactions."""
    return read_topic(spark, servers, topics, starting=starting, committed_only=True)
