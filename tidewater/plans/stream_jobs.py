"""Streaming jobs over the project tables, each run until the available
input is consumed.  Outputs and checkpoints go to a fresh folder under the
session's shared folder; the returned DataFrame reads the job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import text
from tidewater.session import run_dir
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming import aggregates, alerts, cdc_stream, delivery, joins, scans
from tidewater.streaming.runner import finish, latest_rows, read_batches, write_batch


def _scanned(stream: DataFrame, scan: scans.RowScan, work: str, trigger: str | None) -> DataFrame:
    """The results of a per-row scan, once the stream has been read."""
    finish(scans.record_scan(stream, scan, f"{work}/out", f"{work}/state", f"{work}/checkpoint", trigger))
    return scans.read_results(stream, scan, f"{work}/out")


def jump_alert_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Jump alerts as a long-lived stream with per-sensor state."""
    work = run_dir(spark, "jump_alert_stream")
    return _scanned(stream_table(spark, root, "readings"), scans.jump_scan(), work, trigger)


def threshold_alert_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Threshold alerts with readings and thresholds both arriving as streams."""
    work = run_dir(spark, "threshold_alert_stream")
    finish(alerts.threshold_alerts_stream(
        stream_table(spark, root, "readings"), stream_table(spark, root, "thresholds"),
        f"{work}/out", f"{work}/state", f"{work}/checkpoint", trigger))
    return read_batches(spark, f"{work}/out",
                        "seq long, id string, vc int, threshold int, batch_id long").drop("batch_id")


def nearest_probe(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Every mark with the closest probe of its sensor within 2 s, from two live streams.  No row
    is ever too late, so the join keeps all of them in its state."""
    work = run_dir(spark, "nearest_probe")
    marks, probes = (stream_table(spark, root, t) for t in ("marks", "probes"))
    seen = aggregates.record_appends(marks, f"{work}/marks", f"{work}/checkpoint-marks", trigger)
    pairs = joins.interval_join_stream(marks, probes, -2, 2, delay=None)
    met = aggregates.record_appends(pairs, f"{work}/pairs", f"{work}/checkpoint-pairs", trigger)
    finish(seen)
    finish(met)
    return joins.nearest(spark.read.schema(marks.schema).parquet(f"{work}/marks"), spark.read.schema(joins.PAIRS).parquet(f"{work}/pairs"))


NEAREST_PROBE_SQL = """
WITH m AS (SELECT *, row_number() OVER () AS n FROM marks)
SELECT m.key, m.ts, arg_min({'ts': p.ts, 'payload': p.payload}, (abs(p.ts - m.ts), p.ts, coalesce(p.payload, 1 << 30))).ts AS probe_ts,
       arg_min({'ts': p.ts, 'payload': p.payload}, (abs(p.ts - m.ts), p.ts, coalesce(p.payload, 1 << 30))).payload AS payload
FROM m LEFT JOIN probes p ON m.key = p.key AND p.ts BETWEEN m.ts - 2 AND m.ts + 2 GROUP BY m.n, m.key, m.ts
"""


def running_word_count(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Streaming word count emitting the count so far at every occurrence."""
    work = run_dir(spark, "running_word_count")
    tokens = text.tokenize(stream_table(spark, root, "word_lines"))
    return _scanned(tokens, scans.word_scan(), work, trigger)


def word_count_latest(spark: SparkSession, root: str, work: str | None = None,
                      trigger: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming word count emitting each changed word's total per micro-batch;
    returns every word's last emitted count.  Rerunning on the same ``work``
    folder resumes from its checkpoint."""
    work = work or run_dir(spark, "word_count_latest")
    lines = stream_table(spark, root, "word_lines", max_files_per_trigger)
    finish(aggregates.record_updates(aggregates.word_count_updates(lines), f"{work}/out",
                                     f"{work}/checkpoint", trigger))
    return latest_rows(read_batches(spark, f"{work}/out", "word string, cnt long, batch_id long"),
                       ["word"])


def partition_row_count(spark: SparkSession, root: str, work: str | None = None,
                        trigger: str | None = None) -> DataFrame:
    """Rows per input shard, counted in checkpointed streaming state."""
    work = work or run_dir(spark, "partition_row_count")
    readings = stream_table(spark, root, "readings")
    finish(aggregates.record_updates(aggregates.shard_counts(readings), f"{work}/out",
                                     f"{work}/checkpoint", trigger))
    return latest_rows(read_batches(spark, f"{work}/out",
                                    "source_partition int, cnt long, batch_id long"),
                       ["source_partition"])


def tumbling_count_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """10 s window counts under a 3 s watermark, appended once final."""
    work = run_dir(spark, "tumbling_count_stream")
    counts = aggregates.windowed_counts(stream_table(spark, root, "readings"))
    finish(aggregates.record_appends(counts, f"{work}/out", f"{work}/checkpoint", trigger))
    return spark.read.parquet(f"{work}/out")


def cdc_live_rows_stream(spark: SparkSession, root: str, work: str | None = None,
                         trigger: str | None = None) -> DataFrame:
    """Continuously updated live products; returns the final table."""
    work = work or run_dir(spark, "cdc_live_rows_stream")
    changes = cdc_stream.live_row_changes(stream_table(spark, root, "cdc_envelopes"))
    finish(aggregates.record_updates(changes, f"{work}/out", f"{work}/checkpoint", trigger))
    final = latest_rows(read_batches(
        spark, f"{work}/out", "id long, name string, description string, age int, op string, "
        "change string, batch_id long"), ["id"])
    return final.where(F.col("change") == "upsert").select("id", "name", "description", "age", "op")


def cdc_replicate(spark: SparkSession, root: str, work: str | None = None,
                  trigger: str | None = None) -> DataFrame:
    """Products mirrored from the change log into a versioned table."""
    work = work or run_dir(spark, "cdc_replicate")
    finish(cdc_stream.mirror_stream(stream_table(spark, root, "cdc_envelopes"), f"{work}/table",
                                    f"{work}/checkpoint", trigger))
    return cdc_stream.read_mirror(spark, f"{work}/table")


def cdc_upsert_sink(spark: SparkSession, root: str, work: str | None = None,
                    trigger: str | None = None) -> DataFrame:
    """Keyed upsert messages of the mirrored table, as a compacted topic keeps them."""
    work = work or run_dir(spark, "cdc_upsert_sink")
    finish(cdc_stream.mirror_stream(stream_table(spark, root, "cdc_envelopes"), f"{work}/table",
                                    f"{work}/checkpoint", trigger,
                                    messages_path=f"{work}/messages"))
    return cdc_stream.compacted(spark, f"{work}/messages")


def cdc_flat_json(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Every change published as flat JSON keyed by product id."""
    work = run_dir(spark, "cdc_flat_json")

    def to_files(messages, checkpoint, trig):
        return delivery.write_topic_files(messages, f"{work}/topic", checkpoint, trig)

    finish(cdc_stream.flat_json_stream(stream_table(spark, root, "cdc_envelopes"), to_files,
                                       f"{work}/checkpoint", trigger))
    return (spark.read.schema("partition_id int, record_offset long, key string, value string")
            .parquet(f"{work}/topic").select("partition_id", "record_offset", "value"))


def exactly_once_delivery(spark: SparkSession, root: str, work: str | None = None,
                          trigger: str | None = None) -> DataFrame:
    """Every sensor message delivered once to the destination."""
    work = work or run_dir(spark, "exactly_once_delivery")
    finish(delivery.deliver_exactly_once(stream_table(spark, root, "sensor_lines"),
                                         f"{work}/dest", f"{work}/checkpoint", trigger))
    return (read_batches(spark, f"{work}/dest",
                         "partition_id int, record_offset long, value string, record_id string, "
                         "batch_id long")
            .select("partition_id", "record_offset", "value"))


def sensor_ingest(spark: SparkSession, root: str, work: str | None = None,
                  trigger: str | None = None) -> DataFrame:
    """Raw sensor messages validated into typed readings; rejects quarantined."""
    work = work or run_dir(spark, "sensor_ingest")
    finish(delivery.ingest_stream(stream_table(spark, root, "sensor_lines"), f"{work}/readings",
                                  f"{work}/quarantine", f"{work}/checkpoint", trigger))
    return (read_batches(spark, f"{work}/readings",
                         "partition_id int, record_offset long, id string, ts long, vc int, "
                         "batch_id long").drop("batch_id"))


def sensor_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every raw sensor message that is not a valid id,ts,vc line."""
    return delivery.rejected_lines(read_table(spark, root, "sensor_lines"))


def kafka_source(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Topic messages read from the start as a stream (messages stored as files)."""
    work = run_dir(spark, "kafka_source")
    msgs = stream_table(spark, root, "sensor_lines").select("partition_id", "record_offset", "value")
    finish(aggregates.record_appends(msgs, f"{work}/out", f"{work}/checkpoint", trigger))
    return spark.read.schema("partition_id int, record_offset long, value string").parquet(f"{work}/out")


def sequence_file_sink(spark: SparkSession, root: str, prefix: str = "readings",
                       suffix: str = ".log", trigger: str | None = None) -> DataFrame:
    """Numbered rows released by arriving readings, written as prefixed text
    part files in hourly folders, then read back."""
    from tidewater.sinks.files import read_part_files, write_part_files
    from tidewater.streaming.sequence import numbered_per_arrival
    work = run_dir(spark, "sequence_file_sink")

    def sink(rows, batch_id):
        write_part_files(rows, f"{work}/files", batch_id, prefix, suffix,
                         max_records_per_file=1_000_000)

    finish(numbered_per_arrival(stream_table(spark, root, "readings").select("seq"), sink,
                                f"{work}/state", f"{work}/checkpoint", trigger=trigger))
    return read_part_files(spark, f"{work}/files")


def sequence_source_stream(spark: SparkSession, root: str, start: int = 0, rows_per_second: float | None = None,
                           trigger: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Numbered rows released one by one as readings arrive, at most ``rows_per_second``."""
    from tidewater.streaming.sequence import numbered_per_arrival
    work = run_dir(spark, "sequence_source_stream")
    arrivals = stream_table(spark, root, "readings", max_files_per_trigger).select("seq")
    finish(numbered_per_arrival(arrivals, lambda rows, batch_id: write_batch(rows, f"{work}/out", batch_id), f"{work}/state",
                                f"{work}/checkpoint", start, trigger, rows_per_second=rows_per_second))
    return read_batches(spark, f"{work}/out", "value string, batch_id long").select("value")


def session_window_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Sessions of every sensor, appended once no reading can change them any more."""
    work = run_dir(spark, "session_window_stream")
    found = aggregates.session_counts(stream_table(spark, root, "readings"))
    finish(aggregates.record_appends(found, f"{work}/out", f"{work}/checkpoint", trigger))
    return spark.read.schema("id string, session_start timestamp, session_end timestamp, cnt long").parquet(f"{work}/out")


def sequence_kafka_sink(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Numbered rows released by arriving readings, delivered as keyless
    topic messages (stored as files here); returns the distinct values."""
    from tidewater.streaming.sequence import numbered_per_arrival
    work = run_dir(spark, "sequence_kafka_sink")

    def sink(rows, batch_id):
        write_batch(delivery.topic_messages(rows), f"{work}/topic", batch_id)

    finish(numbered_per_arrival(stream_table(spark, root, "readings").select("seq"), sink,
                                f"{work}/state", f"{work}/checkpoint", trigger=trigger))
    return read_batches(spark, f"{work}/topic", "value string, batch_id long").select("value").distinct()


def window_late_report_batch(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Raw messages parsed, then 10 s window counts with 2 s allowed lateness
    under a 3 s shared watermark, in arrival order.

    With ``out_path`` the window results, the too-late side output and the
    quarantined messages are written to ``windows``, ``too_late`` and
    ``quarantine`` beneath it.
    """
    from tidewater.operators import lateness
    lines = read_table(spark, root, "sensor_lines")
    parsed = delivery.parse_lines(lines, keep=("partition_id", "record_offset", "record_time"))
    parsed = parsed.withColumn("_t", F.unix_micros("record_time"))
    order = ["_t", "partition_id", "record_offset"]
    bounds = lateness.late_bounds(parsed, order)
    classes = lateness.late_classes(parsed, 10, 3, 2, order=order, bounds=bounds)
    results = lateness.window_versions(classes, 10, order=order, bounds=bounds)
    if out_path:
        results.write.mode("overwrite").parquet(f"{out_path}/windows")
        (classes.where(F.col("class") == lateness.TOO_LATE)
         .select("partition_id", "record_offset", "id", "ts", "vc")
         .write.mode("overwrite").parquet(f"{out_path}/too_late"))
        delivery.rejected_lines(lines).write.mode("overwrite").parquet(f"{out_path}/quarantine")
    return results


def window_late_report(spark: SparkSession, root: str, work: str | None = None,
                       trigger: str | None = None) -> DataFrame:
    """Whole late-data job on the raw message stream: messages are parsed and
    validated (invalid ones quarantined), then counted per 10 s window with
    2 s allowed lateness under a 3 s watermark shared by all sensors, in
    arrival order; too-late readings go to their own output.  Returns the
    last emitted count of every window result."""
    from tidewater.streaming.lateness import final_results, late_report_stream
    work = work or run_dir(spark, "window_late_report")
    lines = stream_table(spark, root, "sensor_lines")
    parsed = delivery.parse_lines(lines, keep=("partition_id", "record_offset", "record_time"))
    parsed = parsed.withColumn("arrival_us", F.unix_micros("record_time"))
    quarantine = aggregates.record_appends(delivery.rejected_lines(lines), f"{work}/quarantine",
                                           f"{work}/checkpoint-quarantine", trigger)
    report = late_report_stream(parsed, f"{work}/windows", f"{work}/too_late", f"{work}/state",
                                f"{work}/checkpoint", order=["arrival_us", "partition_id",
                                                             "record_offset"], trigger=trigger)
    finish(report)
    finish(quarantine)
    return final_results(spark, f"{work}/windows")


def sql_to_stream(spark: SparkSession, root: str, sensor: str = "s1",
                  trigger: str | None = None) -> DataFrame:
    """SQL over the readings stream selects one sensor's readings; a per-key
    running total carries on as a stream."""
    from tidewater.plans.sql_jobs import view_with_columns
    work = run_dir(spark, "sql_to_stream")
    view = view_with_columns(stream_table(spark, root, "readings"), "readings_live")
    selected = spark.sql(f"SELECT seq, id, ts, vc FROM {view} WHERE id = :sensor AND vc IS NOT NULL",
                         args={"sensor": sensor})
    return _scanned(selected, scans.running_scan("total"), work, trigger)


def sql_stream_view(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """The text feed registered as a streaming SQL view (seq, words) and selected in SQL."""
    from tidewater.plans.sql_jobs import view_with_columns
    work = run_dir(spark, "sql_stream_view")
    view = view_with_columns(stream_table(spark, root, "word_lines"), "word_stream_live",
                             ["seq", "words"])
    finish(aggregates.record_appends(spark.sql(f"SELECT * FROM {view}"), f"{work}/out",
                                     f"{work}/checkpoint", trigger))
    return spark.read.schema("seq long, words string").parquet(f"{work}/out")


# Expected-result SQL (DuckDB dialect).for the final results of the jobs above.
_VALID_LINES = r"""
WITH f AS (SELECT partition_id, record_offset, record_time, value,
                  string_split(value, ',') AS p FROM sensor_lines)
SELECT partition_id, record_offset, record_time, p[1] AS id, CAST(p[2] AS BIGINT) AS ts,
       CAST(p[3] AS INTEGER) AS vc
FROM f
WHERE value IS NOT NULL AND len(p) >= 3
  AND regexp_full_match(p[2], '[+-]?[0-9]+') AND regexp_full_match(p[3], '[+-]?[0-9]+')
  AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
"""

SENSOR_INGEST_SQL = f"SELECT partition_id, record_offset, id, ts, vc FROM ({_VALID_LINES})"

SENSOR_REJECTS_SQL = f"""
SELECT s.partition_id, s.record_offset, s.value FROM sensor_lines s
WHERE NOT EXISTS (SELECT 1 FROM ({_VALID_LINES}) v
                  WHERE v.partition_id = s.partition_id AND v.record_offset = s.record_offset)
"""

EXACTLY_ONCE_DELIVERY_SQL = "SELECT partition_id, record_offset, value FROM sensor_lines"
KAFKA_SOURCE_SQL = EXACTLY_ONCE_DELIVERY_SQL
PARTITION_ROW_COUNT_SQL = "SELECT source_partition, count(*) AS cnt FROM readings GROUP BY 1"

WINDOW_LATE_REPORT_SQL = f"""
WITH v AS ({_VALID_LINES}),
c0 AS (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws,
              max(ts) OVER (ORDER BY record_time, partition_id, record_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi FROM v),
c AS (SELECT *, CASE WHEN hi IS NULL OR hi - 3 < ws + 10 THEN 'on_time'
                     WHEN hi - 3 < ws + 12 THEN 'late_allowed' ELSE 'too_late' END AS class FROM c0),
base AS (SELECT id, ws, count(*) AS n FROM c WHERE class = 'on_time' GROUP BY 1, 2),
late AS (SELECT id, ws, CAST(row_number() OVER (PARTITION BY id, ws
                             ORDER BY record_time, partition_id, record_offset) AS INTEGER) AS version
         FROM c WHERE class = 'late_allowed'),
res AS (SELECT id, ws, 0 AS version, n AS cnt FROM base
        UNION ALL
        SELECT l.id, l.ws, l.version, coalesce(b.n, 0) + l.version FROM late l
        LEFT JOIN base b ON l.id = b.id AND l.ws = b.ws)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       version, CAST(cnt AS BIGINT) AS cnt FROM res
"""

def _upsert_sql() -> str:
    from tidewater.plans.cdc_jobs import UPSERT_LATEST_SQL
    return f"""
SELECT '{{"id":' || CAST(id AS VARCHAR) || '}}' AS key,
       CASE WHEN op = 'd' THEN NULL
            ELSE json_object('id', id, 'name', name, 'description', description)::VARCHAR END AS value
FROM ({UPSERT_LATEST_SQL})
"""


CDC_UPSERT_SINK_SQL = _upsert_sql()


def _flat_json_sql() -> str:
    from tidewater.plans.cdc_jobs import CDC_UNWRAP_SQL
    return f"""
SELECT partition_id, record_offset,
       '{{' || array_to_string(list_filter([
           '"age":' || CAST(age AS VARCHAR),
           '"description":' || to_json(description),
           '"id":' || CAST(id AS VARCHAR),
           '"name":' || to_json(name),
           '"op":' || to_json(op)], lambda x: x IS NOT NULL), ',') || '}}' AS value
FROM ({CDC_UNWRAP_SQL})
"""


CDC_FLAT_JSON_SQL = _flat_json_sql()


def _running_stream_job(spark: SparkSession, root: str, kind: str, trigger: str | None) -> DataFrame:
    work = run_dir(spark, f"running_{kind}_stream")
    return _scanned(stream_table(spark, root, "readings"), scans.running_scan(kind), work, trigger)


def running_sum_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Running level sum per sensor (first reading's time kept), as a stream."""
    return _running_stream_job(spark, root, "sum", trigger)


def running_max_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Running maximum level per sensor (first reading's time kept), as a stream."""
    return _running_stream_job(spark, root, "max", trigger)


def running_max_by_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """The reading holding each sensor's highest level so far, as a stream."""
    return _running_stream_job(spark, root, "max_by", trigger)


def running_reduce_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Per-sensor fold (latest time, summed level), as a stream."""
    return _running_stream_job(spark, root, "reduce", trigger)


def running_avg_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Per-sensor mean level so far, truncated and exact, as a stream."""
    return _running_stream_job(spark, root, "avg", trigger)


def running_top_k_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Per-sensor three highest levels so far, as a stream."""
    return _running_stream_job(spark, root, "top_k", trigger)


def running_histogram_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Per-sensor count of each level so far, one changed entry per reading, as a stream."""
    work = run_dir(spark, "running_histogram_stream")
    return _scanned(stream_table(spark, root, "readings"), scans.running_scan("histogram"), work, trigger)


def running_total_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Per-sensor total level so far, as a stream."""
    work = run_dir(spark, "running_total_stream")
    return _scanned(stream_table(spark, root, "readings"), scans.running_scan("total"), work, trigger)


def _batch_sql(name: str) -> str:
    from tidewater.plans import sensor_jobs
    return getattr(sensor_jobs, f"{name.upper()}_SQL")


RUNNING_SUM_STREAM_SQL = _batch_sql("running_sum")
RUNNING_MAX_STREAM_SQL = _batch_sql("running_max")
RUNNING_MAX_BY_STREAM_SQL = _batch_sql("running_max_by")
RUNNING_REDUCE_STREAM_SQL = _batch_sql("running_reduce")
RUNNING_AVG_STREAM_SQL = _batch_sql("running_avg")
RUNNING_TOP_K_STREAM_SQL = _batch_sql("running_top_k")
RUNNING_HISTOGRAM_STREAM_SQL = _batch_sql("running_histogram")
RUNNING_TOTAL_STREAM_SQL = _batch_sql("running_total")


def jump_alert_ttl_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Jump alerts with a 10 s expiring memory, as a long-lived stream."""
    work = run_dir(spark, "jump_alert_ttl_stream")
    return _scanned(stream_table(spark, root, "readings"), scans.jump_scan(ttl_seconds=10.0), work, trigger)


JUMP_ALERT_TTL_STREAM_SQL = _batch_sql("jump_alert_ttl")


def sql_filter(spark: SparkSession, root: str, sensor: str | None = "s1",
               trigger: str | None = None) -> DataFrame:
    """Continuous SQL select over the readings stream registered as a view,
    with the sensor id bound as a SQL parameter (no filter when None)."""
    from tidewater.plans.sql_jobs import select_by_id, view_with_columns
    work = run_dir(spark, "sql_filter")
    view = view_with_columns(stream_table(spark, root, "readings"), "readings_continuous")
    finish(aggregates.record_appends(select_by_id(spark, view, sensor), f"{work}/out",
                                     f"{work}/checkpoint", trigger))
    return spark.read.schema("seq long, id string, ts long, vc int").parquet(f"{work}/out")


SQL_FILTER_SQL = "SELECT seq, id, ts, vc FROM readings WHERE id = 's1'"
SQL_STREAM_VIEW_SQL = "SELECT seq, value AS words FROM word_lines"


def count_window_stream(spark: SparkSession, root: str, trigger: str | None = None) -> DataFrame:
    """Per-sensor groups of 5 consecutive readings, emitted once full, as a stream."""
    work = run_dir(spark, "count_window_stream")
    return _scanned(stream_table(spark, root, "readings"), scans.count_window_scan(5), work, trigger)


def _window_sql(name: str) -> str:
    from tidewater.plans import window_jobs
    return getattr(window_jobs, f"{name.upper()}_SQL")


COUNT_WINDOW_STREAM_SQL = _window_sql("count_window")
