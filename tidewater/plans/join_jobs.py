"""Jobs joining or merging the ``marks``/``probes`` streams and the alert
threshold control stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import alerts, joins, projections
from tidewater.sources.tables import read_table

WINDOW_JOIN_SQL = """
SELECT m.key, m.ts AS left_ts, p.ts AS right_ts, p.payload
FROM marks m JOIN probes p ON m.key = p.key AND floor(m.ts / 5) = floor(p.ts / 5)
"""

INTERVAL_JOIN_SQL = """
SELECT m.key, m.ts AS left_ts, p.ts AS right_ts, p.payload
FROM marks m JOIN probes p ON m.key = p.key AND p.ts BETWEEN m.ts - 2 AND m.ts + 2
"""

THRESHOLD_ALERT_SQL = """
SELECT r.seq, r.id, r.vc, CAST(coalesce(
         (SELECT arg_max(t.threshold, t.seq) FROM thresholds t WHERE t.seq < r.seq), 0) AS INTEGER) AS threshold
FROM readings r
WHERE r.vc IS NOT NULL
  AND r.vc > coalesce((SELECT arg_max(t.threshold, t.seq) FROM thresholds t WHERE t.seq < r.seq), 0)
"""

ALERT_EPISODES_SQL = """
WITH r AS (SELECT readings.seq, id, vc, arrival_time, vc > coalesce(threshold, 0) AS over
           FROM readings ASOF LEFT JOIN thresholds ON thresholds.seq < readings.seq WHERE id IS NOT NULL AND vc IS NOT NULL),
n AS (SELECT *, count(*) FILTER (NOT over) OVER (PARTITION BY id ORDER BY seq) AS calm, max(seq) OVER (PARTITION BY id) AS newest FROM r)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(arrival_time, seq)::TIMESTAMP AS first_time, arg_max(arrival_time, seq)::TIMESTAMP AS last_time,
       count(*) AS readings, max(vc) AS vc_max, max(seq) = any_value(newest) AS is_open
FROM n WHERE over GROUP BY id, calm
"""

UNION_ALL_SQL = """
SELECT key, ts FROM marks UNION ALL SELECT key, ts FROM probes
"""

CONNECT_STREAMS_SQL = """
SELECT CAST(vc AS VARCHAR) AS value FROM readings WHERE vc IS NOT NULL
UNION ALL SELECT value FROM word_lines
"""


def window_join(spark: SparkSession, root: str) -> DataFrame:
    """Marks and probes of one key in the same 5 s event-time window."""
    return joins.window_join(read_table(spark, root, "marks"), read_table(spark, root, "probes"), 5)


def interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Marks paired with probes of the same key within 2 s either side."""
    return joins.interval_join(read_table(spark, root, "marks"), read_table(spark, root, "probes"),
                               -2, 2)


def threshold_alert(spark: SparkSession, root: str) -> DataFrame:
    """Readings above the alert threshold in force when they arrived."""
    return joins.threshold_alert(read_table(spark, root, "readings"),
                                 read_table(spark, root, "thresholds"))


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's consecutive threshold alerts joined into episodes."""
    return alerts.alert_episodes(read_table(spark, root, "readings"), read_table(spark, root, "thresholds"))


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Marks and probes (key, ts) merged, duplicates kept."""
    return projections.union_all(read_table(spark, root, "marks").select("key", "ts"),
                                 read_table(spark, root, "probes").select("key", "ts"))


def connect_streams(spark: SparkSession, root: str) -> DataFrame:
    """Reading levels and text lines merged into one text stream."""
    return projections.connect_as_text(read_table(spark, root, "readings"), "vc",
                                       read_table(spark, root, "word_lines"), "value")
