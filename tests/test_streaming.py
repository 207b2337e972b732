"""Streams equal their batch forms for any micro-batch cuts, and survive a
stop and restart on the same checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, normalize
from tests.helpers import arrow_schema, write_chunks
from tidewater.operators import alerts, cdc, joins, text
from tidewater.sinks.files import read_part_files, write_part_files
from tidewater.sources.tables import SCHEMAS, read_table, stream_table
from tidewater.streaming import aggregates, cdc_stream, delivery, scans, sequence
from tidewater.streaming.alerts import threshold_alerts_stream
from tidewater.streaming.runner import finish, latest_rows, read_batches, write_batch

SMALL = "sf0.001"


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def chunked_table(spark, work, name, n_chunks, order):
    """The sample table ``name`` as a folder of ``n_chunks`` files in ``order``."""
    pdf = read_table(spark, data_root(SMALL), name).orderBy(*order).toPandas()
    root = os.path.join(work, "input")
    paths = write_chunks(pdf, os.path.join(root, f"{name}.parquet"), n_chunks,
                         arrow_schema(SCHEMAS[name]))
    return root, paths


def _aside(path):
    return os.path.join(os.path.dirname(os.path.dirname(os.path.dirname(path))), "aside",
                        os.path.basename(path))


def record(stream, scan, work):
    """Run a per-row scan with buckets so small that busy keys span several."""
    finish(scans.record_scan(stream, scan, f"{work}/out", f"{work}/state", f"{work}/ckpt", rows_per_bucket=60))


def recorded(spark, name, scan, work, prepare=lambda df: df):
    assert {f for f in os.listdir(f"{work}/state")} <= {"0", "1"}
    return normalize(scans.read_results(prepare(read_table(spark, data_root(SMALL), name)), scan, f"{work}/out").collect())


def hide(paths):
    """Move chunk files out of the input so a first run sees only part of it."""
    for p in paths:
        os.makedirs(os.path.dirname(_aside(p)), exist_ok=True)
        os.rename(p, _aside(p))
    return list(paths)


def reveal(paths):
    import time
    now = time.time()
    for i, p in enumerate(paths):
        os.rename(_aside(p), p)
        os.utime(p, (now + i, now + i))


def test_jump_alert_stream_restart(spark, work):
    root, paths = chunked_table(spark, work, "readings", 6, ["seq"])
    later = hide(paths[3:])

    def run():
        src = stream_table(spark, root, "readings", max_files_per_trigger=1)
        record(src, scans.jump_scan(), work)

    run()
    reveal(later)
    run()
    got = recorded(spark, "readings", scans.jump_scan(), work)
    want = normalize(alerts.jump_alert(read_table(spark, data_root(SMALL), "readings")).collect())
    assert got and got == want


def test_word_counts_stream_restart(spark, work):
    root, paths = chunked_table(spark, work, "word_lines", 5, ["seq"])
    later = hide(paths[2:])
    out, ckpt = f"{work}/out", f"{work}/ckpt"

    def run():
        lines = stream_table(spark, root, "word_lines", max_files_per_trigger=1)
        finish(aggregates.record_updates(aggregates.word_count_updates(lines), out, ckpt))

    run()
    reveal(later)
    run()
    got = normalize(latest_rows(read_batches(spark, out), ["word"]).collect())
    want = normalize(text.word_count(read_table(spark, data_root(SMALL), "word_lines")).collect())
    assert got and got == want
    assert read_batches(spark, out).select("batch_id").distinct().count() == 5


def test_running_word_count_stream(spark, work):
    root, _ = chunked_table(spark, work, "word_lines", 4, ["seq"])
    tokens = text.tokenize(stream_table(spark, root, "word_lines", max_files_per_trigger=1))
    record(tokens, scans.word_scan(), work)
    got = recorded(spark, "word_lines", scans.word_scan(), work, text.tokenize)
    want = normalize(text.running_word_count(read_table(spark, data_root(SMALL), "word_lines")).collect())
    assert got == want


@pytest.mark.parametrize("form", ["window", "interval"])
def test_live_joins_equal_batch(spark, work, form):
    from tidewater.streaming import joins as live
    for name in ("marks", "probes"):
        root, _ = chunked_table(spark, work, name, 3, ["ts"])
    left, right = (stream_table(spark, root, t, max_files_per_trigger=1) for t in ("marks", "probes"))
    join = {"window": live.window_join_stream, "interval": live.interval_join_stream}[form]
    finish(aggregates.record_appends(join(left, right), f"{work}/out", f"{work}/ckpt"))
    batch = {"window": joins.window_join, "interval": joins.interval_join}[form]
    want = normalize(batch(*(read_table(spark, data_root(SMALL), t) for t in ("marks", "probes"))).collect())
    assert want and normalize(spark.read.schema(live.PAIRS).parquet(f"{work}/out").collect()) == want


def test_joined_rows_leave_the_state(spark, work):
    from tidewater.streaming import joins as live
    schema = "key string, ts long, payload int"
    for i in range(6):  # each batch is an hour later than the one before
        for name in ("left", "right"):
            rows = spark.createDataFrame([(f"k{j}", 3600 * (i + 1) + j, j) for j in range(50)], schema)
            write_chunks(rows.toPandas(), f"{work}/{name}/{i}", 1, first=i)
    left, right = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
                   .parquet(f"{work}/{n}") for n in ("left", "right"))
    query = finish(aggregates.record_appends(live.interval_join_stream(left, right, delay="10 minutes"), f"{work}/out", f"{work}/ckpt"))
    assert spark.read.schema(live.PAIRS).parquet(f"{work}/out").count() == 300
    kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert max(kept) <= 450  # at most three batches of two sides, right rows in up to two stretches


def test_threshold_stream_cuts(spark, work):
    readings = read_table(spark, data_root(SMALL), "readings")
    thresholds = read_table(spark, data_root(SMALL), "thresholds")
    # Cut both streams at the same seq bounds so each threshold arrives no
    # later than the readings after it.
    bounds = sorted(r.seq for r in thresholds.collect())
    cuts = [bounds[0], bounds[-1] + 1]
    root = os.path.join(work, "input")
    for name, df in (("readings", readings), ("thresholds", thresholds)):
        pdf = df.orderBy("seq").toPandas()
        parts = [pdf[pdf.seq < cuts[0]], pdf[(pdf.seq >= cuts[0]) & (pdf.seq < cuts[1])],
                 pdf[pdf.seq >= cuts[1]]]
        for i, part in enumerate(parts):
            write_chunks(part, os.path.join(root, f"{name}.parquet", f"c{i}"), 1,
                         arrow_schema(SCHEMAS[name]), first=i)
    finish(threshold_alerts_stream(
        spark.readStream.schema(SCHEMAS["readings"]).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(f"{root}/readings.parquet"),
        spark.readStream.schema(SCHEMAS["thresholds"]).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(f"{root}/thresholds.parquet"),
        f"{work}/out", f"{work}/state", f"{work}/ckpt"))
    got = normalize(read_batches(spark, f"{work}/out").drop("batch_id").collect())
    want = normalize(joins.threshold_alert(readings, thresholds).collect())
    assert got and got == want


def test_thresholds_may_arrive_long_before_their_readings(spark, work):
    root, paths = chunked_table(spark, work, "readings", 4, ["seq"])
    thresholds = read_table(spark, data_root(SMALL), "thresholds")
    write_chunks(thresholds.toPandas(), os.path.join(root, "thresholds.parquet"), 1, arrow_schema(SCHEMAS["thresholds"]))
    later = hide(paths[2:])

    def run():
        finish(threshold_alerts_stream(
            spark.readStream.schema(SCHEMAS["readings"]).option("maxFilesPerTrigger", 1).parquet(f"{root}/readings.parquet"),
            spark.readStream.schema(SCHEMAS["thresholds"]).parquet(f"{root}/thresholds.parquet"),
            f"{work}/out", f"{work}/state", f"{work}/ckpt"))

    run()
    reveal(later)
    run()
    got = normalize(read_batches(spark, f"{work}/out").drop("batch_id").collect())
    want = normalize(joins.threshold_alert(read_table(spark, data_root(SMALL), "readings"), thresholds).collect())
    assert got == want


def test_late_report_takes_every_time(spark, work):
    from pyspark.sql import functions as F
    from tidewater.operators import lateness as L
    from tidewater.streaming.lateness import final_results, late_report_stream

    top = 2**63 - 1
    rows = spark.createDataFrame([(1, "s1", 5, 1), (2, "s1", -2**63, 1), (3, "s1", top, 1), (4, "s1", top - 20, 1), (5, "s1", top - 40, 2)],
                                 "seq long, id string, ts long, vc int")
    assert L.window_versions(L.late_classes(rows)).count() == 2
    rows.coalesce(1).write.parquet(f"{work}/in")
    finish(late_report_stream(spark.readStream.schema(rows.schema).parquet(f"{work}/in"),
                              f"{work}/out", f"{work}/late", f"{work}/state", f"{work}/ckpt"))
    assert final_results(spark, f"{work}/out").count() == 2
    assert final_results(spark, f"{work}/out").where(F.col("window_start").isNull()).count() == 1


def test_cdc_mirror_replay_and_restart(spark, work):
    root, paths = chunked_table(spark, work, "cdc_envelopes", 4,
                                ["record_time", "partition_id", "record_offset"])
    later = hide(paths[2:])
    table, msgs, ckpt = f"{work}/table", f"{work}/messages", f"{work}/ckpt"

    def run():
        finish(cdc_stream.mirror_stream(stream_table(spark, root, "cdc_envelopes", 1), table, ckpt,
                                        trigger=None, messages_path=msgs))

    run()
    reveal(later)
    run()
    envelopes = read_table(spark, data_root(SMALL), "cdc_envelopes")
    latest = cdc.latest_per_key(cdc.unwrap(envelopes))
    want = normalize(cdc.present_rows(latest).collect())
    assert normalize(cdc_stream.read_mirror(spark, table).collect()) == want
    assert normalize(cdc_stream.compacted(spark, msgs).collect()) == normalize(
        cdc.upsert_messages(latest).collect())
    # Replaying an old batch again publishes an equal version.
    cdc_stream.merge_changes(cdc.unwrap(envelopes), table, batch_id=99)
    assert normalize(cdc_stream.read_mirror(spark, table).collect()) == want


def test_small_batches_write_little(spark, work):
    rows = [(i, f"n{i}", None, 1, "c", "bin.1", i, 0) for i in range(1000)]
    frame = lambda some: spark.createDataFrame(some, cdc_stream.STATE_SCHEMA)
    cdc_stream.merge_changes(frame(rows), work, 0)
    written = []
    for batch in range(1, 12):  # one changed product each
        cdc_stream.merge_changes(frame([(batch, "new", None, 2, "u", "bin.2", batch, 0)]), work, batch)
        written.append(spark.read.parquet(f"{work}/data/version={batch}").count())
        assert len(cdc_stream.current_versions(spark, work)) <= 5
    assert written[0] == 1 and sum(written) <= 4 * len(written)
    mirror = {r.id: r.name for r in cdc_stream.read_mirror(spark, work).collect()}
    assert mirror == {i: "new" if 1 <= i < 12 else f"n{i}" for i in range(1000)}


def test_live_rows_stream(spark, work):
    root, _ = chunked_table(spark, work, "cdc_envelopes", 3, ["record_time", "partition_id", "record_offset"])
    changes = cdc_stream.live_row_changes(stream_table(spark, root, "cdc_envelopes", 1))
    finish(aggregates.record_updates(changes, f"{work}/out", f"{work}/ckpt"))
    final = latest_rows(read_batches(spark, f"{work}/out"), ["id"])
    got = normalize(final.where("change = 'upsert'").select("id", "name", "description", "age", "op").collect())
    latest = cdc.latest_per_key(cdc.unwrap(read_table(spark, data_root(SMALL), "cdc_envelopes")))
    assert got == normalize(cdc.live_rows(latest).collect())


def test_exactly_once_replay(spark, work):
    root, paths = chunked_table(spark, work, "sensor_lines", 3, ["partition_id", "record_offset"])
    later = hide(paths[1:])
    dest, ckpt = f"{work}/dest", f"{work}/ckpt"
    finish(delivery.deliver_exactly_once(stream_table(spark, root, "sensor_lines", 1), dest, ckpt, None))
    # A batch written again, as after a crash before the checkpoint commit.
    first = read_batches(spark, dest).where("batch_id = 0").drop("batch_id")
    write_batch(first.toDF(*first.columns), dest, 0)
    reveal(later)
    finish(delivery.deliver_exactly_once(stream_table(spark, root, "sensor_lines", 1), dest, ckpt, None))
    out = read_batches(spark, dest)
    total = read_table(spark, data_root(SMALL), "sensor_lines").count()
    assert out.count() == total
    assert out.select("partition_id", "record_offset").distinct().count() == total


def test_ingest_partitions_messages(spark, work):
    lines = read_table(spark, data_root(SMALL), "sensor_lines")
    ok = delivery.parse_lines(lines).select("partition_id", "record_offset")
    bad = delivery.rejected_lines(lines).select("partition_id", "record_offset")
    assert ok.count() + bad.count() == lines.count()
    assert ok.intersect(bad).count() == 0
    # Made-up raw messages covering the validation rules.
    samples = ["s1,1,1", "s1,1,1,x", "s1,1", "s1,1, 2", "s1,1,1.5", "s1,1,2147483648", "",
               "s1,+5,-5", ",1,1", "s1;1;1", "s1,1,1\r", None, " s1,9223372036854775807,1",
               "s1,9223372036854775808,1"]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(samples)],
                               "partition_id int, record_offset long, value string")
    got = [(r.record_offset, r.id, r.ts, r.vc) for r in delivery.parse_lines(df).orderBy("record_offset").collect()]
    assert got == [(0, "s1", 1, 1), (1, "s1", 1, 1), (7, "s1", 5, -5), (8, "", 1, 1),
                   (12, " s1", 9223372036854775807, 1)]


def test_ingest_stream_tables(spark, work):
    root, _ = chunked_table(spark, work, "sensor_lines", 3, ["partition_id", "record_offset"])
    finish(delivery.ingest_stream(stream_table(spark, root, "sensor_lines", 1), f"{work}/ok",
                                  f"{work}/bad", f"{work}/ckpt"))
    ok, bad = read_batches(spark, f"{work}/ok"), read_batches(spark, f"{work}/bad")
    assert ok.count() + bad.count() == read_table(spark, data_root(SMALL), "sensor_lines").count()


def test_part_files(spark, work):
    rows = spark.range(25).select(F.col("id").cast("string").alias("value")).repartition(3)
    published = write_part_files(rows, f"{work}/files", 7, "sensor", ".log", max_records_per_file=4)
    assert all(os.path.basename(p).startswith("sensor-7-") and p.endswith(".log") for p in published)
    write_part_files(rows, f"{work}/files", 7, "sensor", ".log", max_records_per_file=4)
    got = sorted(int(r.value) for r in read_part_files(spark, f"{work}/files").collect())
    assert got == list(range(25))
    assert not os.path.exists(f"{work}/files/_staging/batch-7")


def test_numbered_per_arrival(spark, work):
    root, _ = chunked_table(spark, work, "readings", 4, ["seq"])
    sink = lambda rows, batch_id: write_batch(rows, f"{work}/out", batch_id)
    finish(sequence.numbered_per_arrival(stream_table(spark, root, "readings", 1).select("seq"),
                                         sink, f"{work}/state", f"{work}/ckpt", start=1))
    values = sorted(int(r.value.split(":")[1]) for r in read_batches(spark, f"{work}/out").collect())
    assert values == list(range(1, read_table(spark, data_root(SMALL), "readings").count() + 1))


def test_numbered_rows_keep_their_pace(spark, work):
    import time
    rows = spark.range(30).withColumnRenamed("id", "seq").toPandas()
    write_chunks(rows, f"{work}/in", 3)
    arrivals = spark.readStream.schema("seq long").option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    began, handed = time.monotonic(), []

    def sink(some, batch_id):
        write_batch(some, f"{work}/out", batch_id)
        handed.append(time.monotonic() - began)

    finish(sequence.numbered_per_arrival(arrivals, sink, f"{work}/state", f"{work}/ckpt", rows_per_second=5))
    assert time.monotonic() - began >= 30 / 5 and handed[2] - handed[0] >= 3
    assert {r.value for r in read_batches(spark, f"{work}/out").collect()} == {f"Number:{i}" for i in range(30)}
    assert {f for f in os.listdir(f"{work}/state")} == {"0", "1"}


def test_live_sessions_equal_batch(spark, work):
    from tidewater.operators.windows import sessions
    # Made-up readings: b's sessions are joined by a late one, a's last two are exactly one gap apart.
    first = [("a", 0), ("a", 5), ("b", 0), ("b", 15), (None, 3), ("c", None)]
    late = [("b", 8), ("a", 100), ("a", 110), ("b", 121), ("a", 4)]
    for i, rows in enumerate((first, late, [("end", 100_000)])):
        write_chunks(spark.createDataFrame(rows, "id string, ts long").toPandas(), f"{work}/in/{i}", 1,
                     arrow_schema(spark.createDataFrame(rows, "id string, ts long").schema), first=i)
    stream = (spark.readStream.schema("id string, ts long").option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{work}/in"))
    query = finish(aggregates.record_appends(aggregates.session_counts(stream), f"{work}/out", f"{work}/ckpt"))
    got = normalize(spark.read.parquet(f"{work}/out").collect())
    want = normalize(sessions(spark.createDataFrame(first + late, "id string, ts long")).collect())
    assert len(want) == 4 and got == want
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1  # only the session that is still open


def test_repeated_messages_are_read_once(spark, work):
    lines = read_table(spark, data_root(SMALL), "sensor_lines").orderBy("record_time").toPandas()
    half = len(lines) // 2
    schema = arrow_schema(SCHEMAS["sensor_lines"])
    for i, part in enumerate((lines[:half], lines[half - 50:], lines[-50:])):  # a sender that begins again twice
        write_chunks(part, f"{work}/in/{i}", 1, schema, first=i)
    topic = (spark.readStream.schema(SCHEMAS["sensor_lines"]).option("maxFilesPerTrigger", 1)
             .option("recursiveFileLookup", "true").parquet(f"{work}/in"))
    once = delivery.read_once(topic, "1 hour", ("partition_id", "record_offset"))
    query = finish(aggregates.record_appends(once, f"{work}/out", f"{work}/ckpt"))
    got = spark.read.parquet(f"{work}/out")
    assert normalize(got.collect()) == normalize(read_table(spark, data_root(SMALL), "sensor_lines").collect())
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < len(lines)


def test_silent_sensors_are_forgotten(spark, work):
    schema = "seq long, id string, ts long, vc int, arrival_time timestamp"
    for i in range(4):  # every batch has sensors of its own, a minute after the one before
        rows = spark.range(20).selectExpr(f"id + {20 * i} AS seq", f"concat('s', {i}, '-', id) AS id", "0L AS ts", "50 AS vc",
                                          f"timestamp_seconds({60 * i} + id / 10) AS arrival_time")
        write_chunks(rows.toPandas(), f"{work}/in/{i}", 1, arrow_schema(spark.createDataFrame([], schema).schema), first=i)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{work}/in"))
    record(stream, scans.jump_scan(ttl_seconds=10.0), work)
    assert {r.id.split("-")[0] for r in spark.read.parquet(f"{work}/state/1").collect()} == {"s3"}


def test_shard_counts_restart(spark, work):
    root, paths = chunked_table(spark, work, "readings", 4, ["seq"])
    later = hide(paths[2:])

    def run():
        src = stream_table(spark, root, "readings", max_files_per_trigger=1)
        finish(aggregates.record_updates(aggregates.shard_counts(src), f"{work}/out", f"{work}/ckpt"))

    run()
    reveal(later)
    run()
    got = latest_rows(read_batches(spark, f"{work}/out"), ["source_partition"])
    assert got.agg(F.sum("cnt")).first()[0] == read_table(spark, data_root(SMALL), "readings").count()


def test_running_total_stream(spark, work):
    root, _ = chunked_table(spark, work, "readings", 3, ["seq"])
    src = stream_table(spark, root, "readings", 1).where(F.col("id") == "s1")
    record(src, scans.running_scan("total"), work)
    got = recorded(spark, "readings", scans.running_scan("total"), work)
    from tidewater.operators.running import running_total
    want = normalize(running_total(read_table(spark, data_root(SMALL), "readings")
                                   .where(F.col("id") == "s1")).collect())
    assert got == want


def test_late_report_stream_equals_batch(spark, work):
    from tidewater.operators import lateness
    from tidewater.streaming.lateness import final_results, late_report_stream
    root, paths = chunked_table(spark, work, "readings", 5, ["seq"])
    later = hide(paths[2:])

    def run():
        src = stream_table(spark, root, "readings", max_files_per_trigger=1)
        finish(late_report_stream(src, f"{work}/out", f"{work}/late", f"{work}/state", f"{work}/ckpt"))

    run()
    reveal(later)
    run()
    readings = read_table(spark, data_root(SMALL), "readings")
    classes = lateness.late_classes(readings, 10, 3, 2)
    want = normalize(lateness.window_versions(classes, 10).collect())
    assert normalize(final_results(spark, f"{work}/out").collect()) == want
    got_late = normalize(read_batches(spark, f"{work}/late").drop("batch_id").collect())
    assert got_late == normalize(lateness.too_late(classes).collect())


@pytest.mark.parametrize("kind", ["sum", "max", "max_by", "reduce", "avg", "top_k"])
def test_running_stream_equals_batch(spark, work, kind):
    from tidewater.operators import running
    root, paths = chunked_table(spark, work, "readings", 4, ["seq"])
    later = hide(paths[2:])

    def run():
        src = stream_table(spark, root, "readings", max_files_per_trigger=1)
        record(src, scans.running_scan(kind), work)

    run()
    reveal(later)
    run()
    got = recorded(spark, "readings", scans.running_scan(kind), work)
    batch = {"sum": running.running_sum, "max": running.running_max, "max_by": running.running_max_by,
             "reduce": running.running_reduce, "avg": running.running_avg,
             "top_k": running.running_top_k}[kind]
    want = normalize(batch(read_table(spark, data_root(SMALL), "readings")).collect())
    assert got and got == want


def test_histogram_stream_equals_batch(spark, work):
    from tidewater.operators import running
    root, _ = chunked_table(spark, work, "readings", 3, ["seq"])
    src = stream_table(spark, root, "readings", max_files_per_trigger=1)
    record(src, scans.running_scan("histogram"), work)
    got = recorded(spark, "readings", scans.running_scan("histogram"), work)
    want = normalize(running.running_histogram(read_table(spark, data_root(SMALL), "readings")).collect())
    assert got == want


def test_jump_alert_ttl_stream_restart(spark, work):
    root, paths = chunked_table(spark, work, "readings", 4, ["seq"])
    later = hide(paths[2:])

    def run():
        src = stream_table(spark, root, "readings", max_files_per_trigger=1)
        record(src, scans.jump_scan(ttl_seconds=10.0), work)

    run()
    reveal(later)
    run()
    got = recorded(spark, "readings", scans.jump_scan(ttl_seconds=10.0), work)
    want = normalize(alerts.jump_alert_ttl(read_table(spark, data_root(SMALL), "readings")).collect())
    assert got and got == want


def test_mirror_version_published_only_when_complete(spark, work, monkeypatch):
    from tidewater.streaming import cdc_stream as mirror
    envelopes = read_table(spark, data_root(SMALL), "cdc_envelopes")
    changes = cdc.unwrap(envelopes).orderBy("partition_id", "record_offset")
    first = changes.where("record_offset % 2 = 0")
    table = f"{work}/table"
    mirror.merge_changes(first, table, batch_id=0)
    before = normalize(mirror.read_mirror(spark, table).collect())

    real_write = mirror.write_batch

    def fail_on_manifest(df, path, batch_id, fmt="parquet"):
        if path.endswith("/manifest"):
            raise RuntimeError("writer lost before publishing")  # made up for the test
        return real_write(df, path, batch_id, fmt)

    monkeypatch.setattr(mirror, "write_batch", fail_on_manifest)
    with pytest.raises(RuntimeError):
        mirror.merge_changes(changes, table, batch_id=1)
    # The new version's data files exist, but readers still see version 0.
    assert normalize(mirror.read_mirror(spark, table).collect()) == before
    monkeypatch.setattr(mirror, "write_batch", real_write)
    mirror.merge_changes(changes, table, batch_id=1)  # the replay
    latest = cdc.latest_per_key(cdc.unwrap(envelopes))
    assert normalize(mirror.read_mirror(spark, table).collect()) == normalize(
        cdc.present_rows(latest).collect())


def test_strict_parsing_fails_on_bad_line(spark):
    # Made-up raw messages: one valid line and one with a decimal level.
    df = spark.createDataFrame([(0, 0, "s1,1,1"), (0, 1, "s1,1,1.5")],
                               "partition_id int, record_offset long, value string")
    assert delivery.parse_lines(df).count() == 1
    with pytest.raises(Exception, match="invalid sensor message"):
        delivery.parse_lines(df, strict=True).collect()


def test_insert_select_stream(spark, work):
    import uuid
    from tidewater.plans.sql_jobs import insert_select_stream, view_with_columns
    root, _ = chunked_table(spark, work, "readings", 2, ["seq"])
    view = view_with_columns(stream_table(spark, root, "readings", 1), "readings_for_insert")
    table = f"sink_{uuid.uuid4().hex[:8]}"
    finish(insert_select_stream(spark, view, table, f"{work}/sink", f"{work}/ckpt"))
    got = normalize(spark.table(table).collect())
    want = normalize(read_table(spark, data_root(SMALL), "readings")
                     .where(F.col("id") == "s1").select("id", "ts", "vc").collect())
    assert got and got == want


def test_count_windows_stream_restart(spark, work):
    from tidewater.operators.windows import count_windows
    root, paths = chunked_table(spark, work, "readings", 4, ["seq"])
    later = hide(paths[2:])

    def run():
        src = stream_table(spark, root, "readings", max_files_per_trigger=1)
        record(src, scans.count_window_scan(5), work)

    run()
    reveal(later)
    run()
    got = recorded(spark, "readings", scans.count_window_scan(5), work)
    want = normalize(count_windows(read_table(spark, data_root(SMALL), "readings"), 5).collect())
    assert got and got == want
