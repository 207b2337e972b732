"""Jobs over the ``readings`` table: running aggregates and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import alerts, running
from tidewater.sources.tables import read_table

# Expected-result SQL (DuckDB dialect, tables as views) for the per-reading results.
_VALID = "FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL"
_RUN = "PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

JUMP_ALERT_SQL = f"""
SELECT seq, id, vc, prev_vc FROM (
  SELECT seq, id, vc,
         CAST(coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS INTEGER) AS prev_vc
  {_VALID})
WHERE abs(CAST(vc AS BIGINT) - prev_vc) > 10
"""

JUMP_ALERT_TTL_SQL = f"""
SELECT seq, id, vc, prev_vc FROM (
  SELECT seq, id, vc,
         CAST(CASE WHEN arrival_time - lag(arrival_time) OVER w < INTERVAL 10 SECOND
                   THEN lag(vc) OVER w ELSE 0 END AS INTEGER) AS prev_vc
  {_VALID} WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE abs(CAST(vc AS BIGINT) - prev_vc) > 10
"""

RUNNING_SUM_SQL = f"""
SELECT seq, id,
       first(ts) OVER (PARTITION BY id ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ts,
       CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS vc_sum
{_VALID}
"""

RUNNING_MAX_SQL = f"""
SELECT seq, id,
       first(ts) OVER (PARTITION BY id ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ts,
       max(vc) OVER ({_RUN}) AS vc_max
{_VALID}
"""

RUNNING_MAX_BY_SQL = f"""
SELECT seq, id, arg_max({{'s': seq, 't': ts}}, (vc, -seq)) OVER w AS best
{_VALID} WINDOW w AS ({_RUN})
"""
RUNNING_MAX_BY_SQL = f"""
SELECT seq, id, best.s AS max_seq, best.t AS ts, max(vc) OVER w AS vc
FROM (SELECT seq, id, vc, arg_max({{'s': seq, 't': ts}}, (vc, -seq)) OVER w AS best
      {_VALID} WINDOW w AS ({_RUN}))
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_REDUCE_SQL = f"""
SELECT seq, id, ts, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS vc_sum
{_VALID}
"""

RUNNING_TOTAL_SQL = f"""
SELECT seq, id, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS total
{_VALID}
"""

RUNNING_AVG_SQL = f"""
SELECT seq, id,
       CAST(CAST(sum(vc) OVER w AS BIGINT) // count(vc) OVER w AS DOUBLE) AS avg_trunc,
       CAST(sum(vc) OVER w / count(vc) OVER w AS DOUBLE) AS avg
{_VALID} WINDOW w AS ({_RUN})
"""

RUNNING_TOP_K_SQL = f"""
SELECT seq, id, list_slice(list_sort(list(vc) OVER w, 'DESC'), 1, 3) AS top
{_VALID} WINDOW w AS ({_RUN})
"""

LEVEL_HISTOGRAMS_SQL = f"""
SELECT id, map_from_entries(list((vc, n) ORDER BY vc)) AS histogram
FROM (SELECT id, vc, count(*) AS n {_VALID} GROUP BY 1, 2) GROUP BY id
"""

RUNNING_HISTOGRAM_SQL = f"""
SELECT seq, id, vc, row_number() OVER (PARTITION BY id, vc ORDER BY seq) AS vc_count
{_VALID}
"""


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def _seq_bounds(readings: DataFrame):
    """Scan bounds measured on the bare ``seq`` column (a one-column scan);
    they also serve the filtered readings each job keeps."""
    from tidewater.operators.scan import scan_bounds
    return scan_bounds(readings.select("seq"), "seq")


def jump_alert(spark: SparkSession, root: str) -> DataFrame:
    """Sensors whose level jumped by more than 10 since their previous reading."""
    r = _readings(spark, root)
    return alerts.jump_alert(r, bounds=_seq_bounds(r))


def jump_alert_ttl(spark: SparkSession, root: str) -> DataFrame:
    """Jump alert whose remembered level expires 10 s (arrival time) after a reading."""
    r = _readings(spark, root)
    return alerts.jump_alert_ttl(r, bounds=_seq_bounds(r))


def running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Running level sum per sensor, keeping the first reading's event time."""
    r = _readings(spark, root)
    return running.running_sum(r, bounds=_seq_bounds(r))


def running_max(spark: SparkSession, root: str) -> DataFrame:
    """Running maximum level per sensor, keeping the first reading's event time."""
    r = _readings(spark, root)
    return running.running_max(r, bounds=_seq_bounds(r))


def running_max_by(spark: SparkSession, root: str) -> DataFrame:
    """The reading holding each sensor's highest level so far."""
    r = _readings(spark, root)
    return running.running_max_by(r, bounds=_seq_bounds(r))


def running_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor fold: latest event time with the summed level."""
    r = _readings(spark, root)
    return running.running_reduce(r, bounds=_seq_bounds(r))


def running_total(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor total level so far."""
    r = _readings(spark, root)
    return running.running_total(r, bounds=_seq_bounds(r))


def running_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor mean level so far, truncated and exact."""
    r = _readings(spark, root)
    return running.running_avg(r, bounds=_seq_bounds(r))


def running_top_k(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor three highest levels so far."""
    r = _readings(spark, root)
    return running.running_top_k(r, k=3, bounds=_seq_bounds(r))


def running_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor count of each level so far, one changed entry per reading."""
    r = _readings(spark, root)
    return running.running_histogram(r, bounds=_seq_bounds(r))


def level_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Final level histogram of every sensor as a map."""
    return running.histogram_map(_readings(spark, root))


# Row-wise jobs, routing, partitioning and generated rows.

MAP_PROJECT_SQL = "SELECT seq, CAST(vc * 2 AS INTEGER) AS vc_doubled FROM readings"
FILTER_PREDICATE_SQL = "SELECT seq, vc FROM readings WHERE vc IS NOT NULL AND vc % 2 = 0"
FILTER_BY_KEY_SQL = "SELECT seq, id, ts, vc FROM readings WHERE id = 's1'"
LABEL_PARITY_SQL = """
SELECT seq, CASE WHEN vc % 2 = 0 THEN '偶数' ELSE '奇数' END || CAST(vc AS VARCHAR) AS label
FROM readings WHERE vc IS NOT NULL
"""
ROUTE_OUTPUTS_SQL = """
SELECT seq, CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS route
FROM readings
"""
HASH_KEY_COLUMN_SQL = """
SELECT seq, id, CASE WHEN id IS NULL THEN NULL ELSE CAST(
  (list_reduce(list_prepend(0::BIGINT, list_transform(
       list_filter(string_split(id, ''), lambda c: c <> ''), lambda c: ord(c)::BIGINT)),
     lambda h, u: (h * 31 + u) % 4294967296) + 2147483648) % 4294967296 - 2147483648 AS INTEGER) END
  AS hash_id
FROM readings
"""
SEQUENCE_SOURCE_SQL = "SELECT 'Number:' || CAST(i AS VARCHAR) AS value FROM range(0, (SELECT count(*) FROM readings)) t(i)"


def map_project(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's level doubled."""
    from tidewater.operators import projections
    return projections.map_project(_readings(spark, root))


def filter_predicate(spark: SparkSession, root: str) -> DataFrame:
    """Readings with an even level."""
    from tidewater.operators import projections
    return projections.filter_predicate(_readings(spark, root))


def filter_by_key(spark: SparkSession, root: str, sensor: str = "s1") -> DataFrame:
    """Readings of one sensor (exact id match)."""
    from tidewater.operators import projections
    return projections.filter_by_key(_readings(spark, root), sensor).select("seq", "id", "ts", "vc")


def label_parity(spark: SparkSession, root: str) -> DataFrame:
    """Levels labelled even or odd."""
    from tidewater.operators import projections
    return projections.label_parity(_readings(spark, root))


def route_outputs(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Route s1 and s2 to their own outputs and the rest to the main one.

    Each route is written to its own folder ``route=<name>`` under
    ``out_path`` (a fresh folder under the shared folder by default); the
    result lists every reading's route.
    """
    from tidewater.operators import projections
    from tidewater.session import run_dir
    routed = projections.route(_readings(spark, root))
    projections.write_routes(routed, out_path or run_dir(spark, "route_outputs"))
    return routed.select("seq", "route")


def hash_key_column(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the 31-based string hash of its id, applied in SQL
    through a registered function."""
    from tidewater.functions.strings import register_string_hash
    fn = register_string_hash(spark)
    _readings(spark, root).createOrReplaceTempView("tidewater_readings")
    return spark.sql(f"SELECT seq, id, {fn}(id) AS hash_id FROM tidewater_readings")


def partition_by_key(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Readings redistributed so that one sensor's rows share a partition."""
    from tidewater.operators import partitioning
    return partitioning.partition_by_key(_readings(spark, root).select("seq", "id"), n)


def partition_random(spark: SparkSession, root: str, n: int = 4, seed: int = 42) -> DataFrame:
    """Readings spread evenly by a seeded, retry-stable hash."""
    from tidewater.operators import partitioning
    return partitioning.partition_random(_readings(spark, root).select("seq"), n, seed)


def partition_rebalance(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Readings spread round-robin."""
    from tidewater.operators import partitioning
    return partitioning.partition_rebalance(_readings(spark, root).select("seq"), n)


def generated_table(spark: SparkSession, root: str, seed: int = 42, first: int = 1) -> DataFrame:
    """A generated table with one row per reading: sequence ``ts`` from
    ``first``, ``id`` in 1-10 and ``vc`` in 1-100 drawn from seeded hashes."""
    from tidewater.sources import generators
    n = _readings(spark, root).count()
    return generators.generated_table(spark, n, seed=seed, first=first)


def sequence_source(spark: SparkSession, root: str, start: int = 0) -> DataFrame:
    """Numbered text rows 'Number:i', one per reading."""
    from tidewater.sources import generators
    n = _readings(spark, root).count()
    return generators.numbered_rows(spark, n, start=start)
