"""Line-oriented text input: UTF-8 files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.sources.tables import table_path

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_lines(spark: SparkSession, path: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the UTF-8 text file or folder at ``path`` as ``value``.

    Lines end at a line feed only, so carriage returns and other characters
    stay in the value byte for byte.  With ``streaming`` new files in the
    folder are read as they appear.
    """
    if streaming:
        reader = spark.readStream.schema(LINE_SCHEMA).option("lineSep", "\n")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.text(path)
    return spark.read.schema(LINE_SCHEMA).option("lineSep", "\n").text(path)


def lines_of_table(spark: SparkSession, root: str, name: str, column: str = "value") -> DataFrame:
    """The text column of a stored table read with a declared one-column schema."""
    schema = T.StructType([T.StructField(column, T.StringType())])
    return spark.read.schema(schema).parquet(table_path(root, name)).withColumnRenamed(column, "value")


def write_lines(df: DataFrame, path: str, column: str = "value", mode: str = "overwrite") -> None:
    """Write one UTF-8 line per row, each ending in a line feed."""
    df.select(column).write.mode(mode).option("lineSep", "\n").text(path)
