"""SQL over registered views of the feeds: filters, views, inserts, and SQL
results carried on by DataFrame operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import running
from tidewater.sources.tables import read_table

SQL_FILTER_SQL = "SELECT seq, id, ts, vc FROM readings WHERE id = 's1'"
SQL_INSERT_SELECT_SQL = "SELECT id, ts, vc FROM readings WHERE id = 's1'"
SQL_TO_STREAM_SQL = """
SELECT seq, id, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM readings WHERE id = 's1' AND vc IS NOT NULL
"""


def view_with_columns(df: DataFrame, name: str, columns: list[str] | None = None) -> str:
    """Register ``df`` (batch or streaming) as temp view ``name``, optionally
    renaming its columns; returns the view name."""
    (df.toDF(*columns) if columns else df).createOrReplaceTempView(name)
    return name


def select_by_id(spark: SparkSession, view: str, sensor: str | None = "s1") -> DataFrame:
    """``SELECT seq, id, ts, vc`` from ``view``, filtered on an exact id bound
    as a SQL parameter (no filter when ``sensor`` is None)."""
    if sensor is None:
        return spark.sql(f"SELECT seq, id, ts, vc FROM {view}")
    return spark.sql(f"SELECT seq, id, ts, vc FROM {view} WHERE id = :sensor",
                     args={"sensor": sensor})


def sql_filter(spark: SparkSession, root: str, sensor: str | None = "s1") -> DataFrame:
    """Readings of one sensor selected in SQL over a registered view."""
    view = view_with_columns(read_table(spark, root, "readings"), "tidewater_readings")
    return select_by_id(spark, view, sensor)


def insert_select(spark: SparkSession, source_view: str, sink_table: str, sink_path: str,
                  sensor: str = "s1") -> DataFrame:
    """Save the query for one sensor as its own view, declare a Parquet sink
    table at ``sink_path`` and fill it with ``INSERT INTO ... SELECT``."""
    query_view = f"{source_view}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {query_view} AS "
              f"SELECT id, ts, vc FROM {source_view} WHERE id = :sensor", args={"sensor": sensor})
    spark.sql(f"CREATE TABLE IF NOT EXISTS {sink_table} (id STRING, ts BIGINT, vc INT) "
              f"USING parquet LOCATION '{sink_path}'")
    spark.sql(f"INSERT INTO {sink_table} SELECT id, ts, vc FROM {query_view}")
    return spark.table(sink_table)


def insert_select_stream(spark: SparkSession, source_view: str, sink_table: str,
                         sink_path: str, checkpoint: str, sensor: str = "s1",
                         trigger: str | None = None):
    """Streaming form of :func:`insert_select`: the saved query over a
    streaming view continuously appends to the declared sink table."""
    from tidewater.streaming.runner import with_trigger
    query_view = f"{source_view}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {query_view} AS "
              f"SELECT id, ts, vc FROM {source_view} WHERE id = :sensor", args={"sensor": sensor})
    spark.sql(f"CREATE TABLE IF NOT EXISTS {sink_table} (id STRING, ts BIGINT, vc INT) "
              f"USING parquet LOCATION '{sink_path}'")
    writer = (spark.table(query_view).writeStream.option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return with_trigger(writer, trigger).toTable(sink_table)


def sql_insert_select(spark: SparkSession, root: str) -> DataFrame:
    """One sensor's readings inserted into a declared sink table through SQL."""
    from tidewater.session import run_dir
    view = view_with_columns(read_table(spark, root, "readings"), "tidewater_readings")
    table = f"tidewater_sink_{uuid.uuid4().hex[:12]}"
    path = run_dir(spark, "sql_insert_select")
    schema = insert_select(spark, view, table, path).schema
    spark.sql(f"DROP TABLE {table}")  # only the catalog entry: the rows stay at their path
    return spark.read.schema(schema).parquet(path)


def sql_to_stream(spark: SparkSession, root: str, sensor: str = "s1") -> DataFrame:
    """SQL selects one sensor's readings; a per-key running total carries on."""
    view = view_with_columns(read_table(spark, root, "readings"), "tidewater_readings")
    selected = spark.sql(f"SELECT seq, id, ts, vc FROM {view} WHERE id = :sensor AND vc IS NOT NULL",
                         args={"sensor": sensor})
    return selected.transform(running.running_total)
