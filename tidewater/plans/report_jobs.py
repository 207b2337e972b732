"""Reports over the sensor feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import reports
from tidewater.plans import stream_jobs
from tidewater.sources.tables import read_table
from tidewater.streaming.delivery import parse_lines

LEVEL_REPORT_SQL = """
WITH once AS (SELECT id, ts, vc, min(seq) AS seq FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL GROUP BY 1, 2, 3),
level AS (SELECT id, ts, arg_max(vc, seq) AS vc FROM once GROUP BY 1, 2),
held AS (SELECT id, vc, unnest(range(ts, least(ts + 10, coalesce(lead(ts) OVER (PARTITION BY id ORDER BY ts), ts + 10)))) AS s FROM level)
SELECT id, CAST(s - s % 3600 AS BIGINT) AS hour_start, min(vc) AS level_min, max(vc) AS level_max, sum(vc) / count(*) AS level_mean, count(*) AS covered_s
FROM held GROUP BY 1, 2
"""

DELIVERY_AUDIT_SQL = f"""
WITH t AS (SELECT id, ts, vc, count(*) FILTER (side = 's') AS s, count(*) FILTER (side = 'r') AS r
           FROM (SELECT id, ts, vc, 's' AS side FROM ({stream_jobs.SENSOR_INGEST_SQL}) UNION ALL SELECT id, ts, vc, 'r' FROM readings) GROUP BY 1, 2, 3)
SELECT id, CAST(sum(s) AS BIGINT) AS sent, CAST(sum(r) AS BIGINT) AS received, CAST(sum(least(s, r)) AS BIGINT) AS matched,
       CAST(sum(s) - sum(least(s, r)) AS BIGINT) AS lost, CAST(sum(r) - sum(least(s, r)) AS BIGINT) AS extra
FROM t GROUP BY id
"""


def level_report(spark: SparkSession, root: str) -> DataFrame:
    """Every sensor's lowest, highest and time-weighted mean level in each hour."""
    return reports.level_report(read_table(spark, root, "readings"))


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sensor messages sent against readings that arrived, per sensor."""
    return reports.delivery_audit(parse_lines(read_table(spark, root, "sensor_lines")), read_table(spark, root, "readings"))
