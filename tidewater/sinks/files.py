"""Text part files with a chosen name prefix and suffix in hourly folders.

A batch is written by Spark's text writer into a hidden staging folder,
then the part files, many at a time, are renamed into ``<path>/<yyyy-MM-dd--HH>/`` as
``<prefix>-<batch>-<n><suffix>``.  Renames are atomic per file and readers
skip the staging folder, so no in-progress file is ever visible.  A replayed
batch first removes the files it wrote before, wherever they landed.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.runner import with_trigger

RENAMES_AT_ONCE = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jvm


def write_part_files(df: DataFrame, path: str, batch_id: int, prefix: str = "part",
                     suffix: str = ".txt", max_records_per_file: int | None = None,
                     column: str = "value") -> list[str]:
    """Write one batch of text lines; returns the published file paths."""
    spark = df.sparkSession
    fs, jvm = _fs(spark, path)
    Path = jvm.org.apache.hadoop.fs.Path
    hour = time.strftime("%Y-%m-%d--%H", time.gmtime())
    staging = f"{path}/_staging/batch-{batch_id}"
    writer = df.select(column).write.mode("overwrite").option("lineSep", "\n")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.text(staging)
    stale = fs.globStatus(Path(f"{path}/*/{prefix}-{batch_id}-*{suffix}"))
    for status in stale or []:
        fs.delete(status.getPath(), False)
    target_dir = Path(f"{path}/{hour}")
    fs.mkdirs(target_dir)
    parts = sorted(s.getPath().toString() for s in fs.listStatus(Path(staging))
                   if s.getPath().getName().startswith("part-"))

    def publish(n: int) -> str:
        target = Path(target_dir, f"{prefix}-{batch_id}-{n}{suffix}")
        if not fs.rename(Path(parts[n]), target):
            raise IOError(f"could not publish {parts[n]} as {target}")
        return target.toString()

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        published = list(pool.map(publish, range(len(parts))))
    fs.delete(Path(staging), True)  # the staging folder this call created
    return published


def part_file_stream(lines: DataFrame, path: str, checkpoint: str, prefix: str = "part",
                     suffix: str = ".txt", trigger: str | None = None,
                     max_records_per_file: int | None = None) -> StreamingQuery:
    """Stream text lines into part files; each micro-batch rolls new files,
    and ``max_records_per_file`` rolls by size within a batch."""
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_part_files(
                  df, path, batch_id, prefix, suffix, max_records_per_file)))
    return with_trigger(writer, trigger).start()


def read_part_files(spark: SparkSession, path: str) -> DataFrame:
    """All published lines under ``path`` (hour folders included)."""
    return (spark.read.schema("value string").option("lineSep", "\n")
            .option("recursiveFileLookup", "true").text(path))
