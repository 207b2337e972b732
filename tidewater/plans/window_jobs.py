"""Windowed jobs over ``readings``: event-time and processing-time windows,
late-data classes and window results with allowed lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import lateness, windows
from tidewater.session import run_dir
from tidewater.sources.tables import read_table

# Expected-result SQL (DuckDB dialect, tables as views).
_WS = "(ts - ((ts % {n}) + {n}) % {n})"
_CLASSES = f"""
SELECT seq, id, ts, vc, {_WS.format(n=10)} AS ws,
       max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL
"""


def _class_sql(delay: int, allowed: int) -> str:
    return (f"CASE WHEN hi IS NULL OR hi - {delay} < ws + 10 THEN 'on_time' "
            f"WHEN hi - {delay} < ws + 10 + {allowed} THEN 'late_allowed' ELSE 'too_late' END")


TUMBLING_COUNT_SQL = f"""
SELECT id, strftime(make_timestamp({_WS.format(n=10)} * 1000000), '%Y-%m-%d %H:%M:%S') || '.000' AS window_start,
       strftime(make_timestamp(({_WS.format(n=10)} + 10) * 1000000), '%Y-%m-%d %H:%M:%S') || '.000' AS window_end,
       count(*) AS cnt
FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
"""

UNKEYED_WINDOW_SQL = f"""
SELECT make_timestamp({_WS.format(n=10)} * 1000000) AS window_start,
       make_timestamp(({_WS.format(n=10)} + 10) * 1000000) AS window_end, count(*) AS cnt
FROM readings WHERE ts IS NOT NULL GROUP BY 1, 2
"""

WINDOW_REDUCE_SQL = """
SELECT id, time_bucket(INTERVAL 20 SECOND, arrival_time::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 20 SECOND, arrival_time::TIMESTAMP) + INTERVAL 20 SECOND AS window_end,
       arg_max({'t': ts}, seq).t AS ts, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL GROUP BY 1, 2, 3
"""

SLIDING_WINDOW_SQL = """
SELECT id, w AS window_start, w + INTERVAL 10 SECOND AS window_end, count(*) AS cnt
FROM (SELECT id, time_bucket(INTERVAL 2 SECOND, arrival_time::TIMESTAMP) - INTERVAL (k * 2) SECOND AS w
      FROM readings, range(0, 5) AS r(k) WHERE id IS NOT NULL)
GROUP BY 1, 2, 3
"""

SESSION_WINDOW_SQL = """
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 10) * 1000000) AS session_end, count(*) AS cnt
FROM (SELECT id, ts, sum(CASE WHEN prev IS NULL OR ts - prev > 10 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
      FROM (SELECT id, ts, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS prev
            FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL))
GROUP BY id, s
"""

COUNT_WINDOW_SQL = """
SELECT id, (r - 1) // 5 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS r
      FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL)
GROUP BY 1, 2 HAVING count(*) = 5
"""

LATE_DATA_CLASSES_SQL = f"""
SELECT seq, id, ts, ws AS window_start, {_class_sql(3, 2)} AS class FROM ({_CLASSES})
"""

LATE_SIDE_OUTPUT_SQL = f"""
SELECT seq, id, ts, vc FROM ({_CLASSES}) WHERE {_class_sql(3, 2)} = 'too_late'
"""


def _counts_sql(delay: int) -> str:
    return f"""
SELECT id, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 10) * 1000000) AS window_end, count(*) AS cnt
FROM ({_CLASSES}) WHERE {_class_sql(delay, 0)} = 'on_time' GROUP BY 1, 2, 3
"""


WATERMARK_MONOTONIC_SQL = _counts_sql(0)
WATERMARK_OUT_OF_ORDER_SQL = _counts_sql(3)

ALLOWED_LATENESS_SQL = f"""
WITH c AS (SELECT *, {_class_sql(3, 2)} AS class FROM ({_CLASSES})),
base AS (SELECT id, ws, count(*) AS n FROM c WHERE class = 'on_time' GROUP BY 1, 2),
late AS (SELECT id, ws, CAST(row_number() OVER (PARTITION BY id, ws ORDER BY seq) AS INTEGER) AS version
         FROM c WHERE class = 'late_allowed'),
res AS (SELECT id, ws, 0 AS version, n AS cnt FROM base
        UNION ALL
        SELECT l.id, l.ws, l.version, coalesce(b.n, 0) + l.version FROM late l
        LEFT JOIN base b ON l.id = b.id AND l.ws = b.ws)
SELECT id, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 10) * 1000000) AS window_end, version, CAST(cnt AS BIGINT) AS cnt
FROM res
"""


WATERMARK_DELAY_REPORT_SQL = f"""
WITH d AS (SELECT CASE WHEN hi IS NULL OR hi < ws + 10 THEN 0 ELSE hi - (ws + 10) + 1 END AS delay_s FROM ({_CLASSES}))
SELECT delay_s, count(*) AS readings, CAST((SELECT count(*) FROM d e WHERE e.delay_s > d.delay_s) AS BIGINT) AS lost FROM d GROUP BY delay_s
"""


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def tumbling_count(spark: SparkSession, root: str) -> DataFrame:
    """Readings per sensor and 10 s event-time window, bounds as UTC text."""
    return windows.tumbling_count(_readings(spark, root), size=10)


def unkeyed_window(spark: SparkSession, root: str) -> DataFrame:
    """Readings per 10 s event-time window over all sensors."""
    return windows.unkeyed_count(_readings(spark, root), size=10)


def window_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 20 s arrival-time window: last event time and level sum."""
    return windows.window_reduce(_readings(spark, root), size="20 seconds")


def sliding_window(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, counts in 10 s arrival-time windows starting every 2 s."""
    return windows.sliding_count(_readings(spark, root), "10 seconds", "2 seconds")


def session_window(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, sessions of readings separated by more than 10 s of event time."""
    return windows.sessions(_readings(spark, root), gap=10)


def count_window(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, the level sum of every full group of 5 consecutive readings."""
    return windows.count_windows(_readings(spark, root), n=5)


def late_data_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each reading classed on time, late but allowed, or too late."""
    c = lateness.late_classes(_readings(spark, root), size=10, delay=3, lateness=2)
    return c.select("seq", "id", "ts", "window_start", "class")


def watermark_monotonic(spark: SparkSession, root: str) -> DataFrame:
    """10 s window counts closing as soon as any reading passes their end."""
    c = lateness.late_classes(_readings(spark, root), size=10, delay=0, lateness=0)
    return lateness.on_time_counts(c, size=10)


def watermark_out_of_order(spark: SparkSession, root: str) -> DataFrame:
    """10 s window counts waiting 3 s for stragglers and dropping later ones."""
    c = lateness.late_classes(_readings(spark, root), size=10, delay=3, lateness=0)
    return lateness.on_time_counts(c, size=10)


def allowed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Window counts kept open 2 s past closing, one correction per late reading."""
    readings = _readings(spark, root)
    bounds = lateness.late_bounds(readings)
    c = lateness.late_classes(readings, size=10, delay=3, lateness=2, bounds=bounds)
    return lateness.window_versions(c, size=10, bounds=bounds)


def late_side_output(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Readings that arrived after their window finally closed, written to their own output
    ``too_late`` beside the results of the ``windows``."""
    readings = _readings(spark, root)
    bounds = lateness.late_bounds(readings)
    path = out_path or run_dir(spark, "late_side_output")
    c = lateness.late_classes(readings, size=10, delay=3, lateness=2, bounds=bounds)
    lateness.write_window_results(c, path, size=10, bounds=bounds)
    return spark.read.schema("seq long, id string, ts long, vc int").parquet(f"{path}/too_late")


def watermark_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """How many readings each watermark delay would lose from 10 s windows."""
    return lateness.delays_needed(_readings(spark, root), size=10)
