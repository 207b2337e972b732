"""Change-capture jobs over the ``cdc_envelopes`` topic of the products table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cdc, changelog
from tidewater.sources.tables import read_table

# Expected-result SQL (DuckDB dialect).
_UNWRAP = r"""
WITH m AS (
  SELECT partition_id, record_offset, value FROM cdc_envelopes
  WHERE value IS NOT NULL AND regexp_matches(value, '\S')
    AND NOT regexp_matches(value, '^\s*null\s*$')
    AND json_valid(value) AND json_type(value) = 'OBJECT'),
e AS (
  SELECT partition_id, record_offset, value->>'$.op' AS op,
         CASE WHEN value->>'$.op' = 'd' THEN value->'$.before' ELSE value->'$.after' END AS img,
         value->>'$.source.db' AS db, value->>'$.source.table' AS table_name,
         value->>'$.source.file' AS source_file,
         TRY_CAST(value->>'$.source.pos' AS BIGINT) AS source_pos,
         TRY_CAST(value->>'$.source.row' AS INTEGER) AS source_row
  FROM m WHERE value->>'$.op' IN ('r', 'c', 'u', 'd'))
SELECT partition_id, record_offset, op, TRY_CAST(img->>'$.id' AS BIGINT) AS id,
       img->>'$.name' AS name, img->>'$.description' AS description,
       TRY_CAST(img->>'$.age' AS INTEGER) AS age, db, table_name, source_file, source_pos, source_row
FROM e WHERE img IS NOT NULL AND json_type(img) = 'OBJECT'
"""

CDC_UNWRAP_SQL = _UNWRAP

CDC_DROP_TOMBSTONES_SQL = r"""
SELECT partition_id, record_offset, value FROM cdc_envelopes
WHERE value IS NOT NULL AND regexp_matches(value, '\S') AND NOT regexp_matches(value, '^\s*null\s*$')
"""

_LATEST = f"""
SELECT id, name, description, age, op FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, source_pos DESC,
                                                        source_row DESC) AS rn
  FROM ({_UNWRAP}) WHERE id IS NOT NULL)
WHERE rn = 1
"""

UPSERT_LATEST_SQL = _LATEST
CDC_LIVE_ROWS_SQL = f"SELECT id, name, description, age, op FROM ({_LATEST}) WHERE op IN ('c', 'u')"
PRODUCTS_MIRROR_SQL = f"SELECT id, name, description FROM ({_LATEST}) WHERE op IN ('r', 'c', 'u')"
CDC_TABLE_COUNT_SQL = f"SELECT count(*) AS cnt FROM ({_LATEST}) WHERE op IN ('r', 'c', 'u')"

_DISTINCT = r"""
SELECT DISTINCT ON (id, source_file, source_pos, source_row) * FROM (
  SELECT TRY_CAST(img->>'$.id' AS BIGINT) AS id, value->>'$.source.file' AS source_file,
         TRY_CAST(value->>'$.source.pos' AS BIGINT) AS source_pos, TRY_CAST(value->>'$.source.row' AS INTEGER) AS source_row,
         op, TRY_CAST(value->>'$.source.ts_ms' AS BIGINT) AS changed_at, json_type(before) = 'OBJECT' AS had, json_type(after) = 'OBJECT' AS has,
         before->>'$.name' AS name0, before->>'$.description' AS description0, TRY_CAST(before->>'$.age' AS INTEGER) AS age0,
         after->>'$.name' AS name, after->>'$.description' AS description, TRY_CAST(after->>'$.age' AS INTEGER) AS age,
         count(*) OVER (PARTITION BY TRY_CAST(img->>'$.id' AS BIGINT), value->>'$.source.file', value->>'$.source.pos', value->>'$.source.row') AS copies
  FROM (SELECT value, value->>'$.op' AS op, value->'$.before' AS before, value->'$.after' AS after,
               CASE WHEN value->>'$.op' = 'd' THEN value->'$.before' ELSE value->'$.after' END AS img
        FROM cdc_envelopes WHERE json_valid(value) AND json_type(value) = 'OBJECT')
  WHERE op IN ('r', 'c', 'u', 'd') AND json_type(img) = 'OBJECT')
WHERE id IS NOT NULL
"""
_LOG_ORDER = "OVER (PARTITION BY id ORDER BY source_file, source_pos, source_row)"

CDC_HISTORY_SQL = f"""
SELECT id, version_no, op, name, description, age, changed_at AS valid_from, valid_to FROM (
  SELECT *, count(*) FILTER (op <> 'd') {_LOG_ORDER} AS version_no, lead(changed_at) {_LOG_ORDER} AS valid_to FROM ({_DISTINCT}))
WHERE op <> 'd'
"""
CDC_LOG_CHECK_SQL = f"""
SELECT id, count(*) AS changes, CAST(sum(copies - 1) AS BIGINT) AS repeats, count(*) FILTER (gap) AS gaps,
       arg_min(changed_at, (source_file, source_pos, source_row)) FILTER (gap) AS first_gap_at
FROM (SELECT *, op <> 'r' AND CASE WHEN coalesce(had, false) AND coalesce(lag(has AND op <> 'd') {_LOG_ORDER}, false)
                  THEN (name0, description0, age0) IS DISTINCT FROM lag((name, description, age)) {_LOG_ORDER}
                  ELSE coalesce(had, false) <> coalesce(lag(has AND op <> 'd') {_LOG_ORDER}, false) END AS gap
      FROM ({_DISTINCT}))
GROUP BY id
"""
CDC_CHANGE_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT id, source_file, source_pos, source_row, '{f}' AS field, op, changed_at,
       CAST({f}0 AS VARCHAR) AS old_value, CAST({f} AS VARCHAR) AS new_value FROM ({_DISTINCT}) WHERE {f}0 IS DISTINCT FROM {f}
""" for f in ("name", "description", "age"))


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.unwrap(read_table(spark, root, "cdc_envelopes"))


def cdc_drop_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Change-topic messages without tombstones, blanks and 'null' texts."""
    msgs = read_table(spark, root, "cdc_envelopes")
    return cdc.drop_tombstones(msgs).select("partition_id", "record_offset", "value")


def cdc_unwrap(spark: SparkSession, root: str) -> DataFrame:
    """Typed changes: row image, operation and source position."""
    return _changes(spark, root)


def upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """The change log read as a keyed table: latest change per product."""
    latest = cdc.latest_per_key(_changes(spark, root))
    return latest.select("id", "name", "description", "age", "op")


def cdc_live_rows(spark: SparkSession, root: str, include_snapshot: bool = False) -> DataFrame:
    """Products whose latest change is a create or update, queried in SQL over
    the keyed table view."""
    latest = cdc.latest_per_key(_changes(spark, root))
    latest.createOrReplaceTempView("tidewater_products_changelog")
    ops = "('c', 'u', 'r')" if include_snapshot else "('c', 'u')"
    return spark.sql("SELECT id, name, description, age, op FROM tidewater_products_changelog "
                     f"WHERE op IN {ops}")


def cdc_table_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the products table mirrored from its change log."""
    present = cdc.present_rows(cdc.latest_per_key(_changes(spark, root)))
    return present.agg(F.count(F.lit(1)).alias("cnt"))


def products_mirror(spark: SparkSession, root: str) -> DataFrame:
    """The products table as of the whole change log (batch form)."""
    return cdc.present_rows(cdc.latest_per_key(_changes(spark, root)))


def cdc_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version each product has had, with the time it held."""
    return changelog.history(changelog.distinct_changes(read_table(spark, root, "cdc_envelopes")))


def cdc_log_check(spark: SparkSession, root: str) -> DataFrame:
    """Products whose change log has lost changes, and since when."""
    return changelog.log_gaps(changelog.distinct_changes(read_table(spark, root, "cdc_envelopes")))


def cdc_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every product field that a change altered, with its old and new value."""
    return changelog.altered_fields(changelog.distinct_changes(read_table(spark, root, "cdc_envelopes")))
