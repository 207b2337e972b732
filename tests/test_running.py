"""Running aggregates and alerts: small built rows plus whole-table checks
against SQL window functions."""

import pytest

from tests.conftest import data_root, normalize
from tidewater.operators import alerts, running
from tidewater.plans import sensor_jobs
from tidewater.sources.tables import READINGS_SCHEMA, read_table


def readings_df(spark, rows):
    """rows: (seq, id, ts, vc) with arrival one second per seq."""
    import datetime as dt
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    full = [(s, i, t, v, base + dt.timedelta(seconds=s), 0) for s, i, t, v in rows]
    return spark.createDataFrame(full, READINGS_SCHEMA)


KEYED = [(1, "s1", 0, 11), (2, "s1", 1, 21), (3, "s1", 2, 5), (4, "s1", 3, 21), (5, "s1", 4, 3)]
# Odd rows: null key, null level, case and space variants of the key.
ODD = [(6, None, 5, 99), (7, "s1", 6, None), (8, "S1", 7, 40), (9, " s1", None, 1)]


@pytest.mark.parametrize("rpb", [1_000_000, 2])
def test_keyed_state_example(spark, rpb):
    df = readings_df(spark, KEYED + ODD)
    alerts_out = alerts.jump_alert(df, rows_per_bucket=rpb).orderBy("seq").collect()
    assert [(r.seq, r.prev_vc) for r in alerts_out] == [(1, 0), (3, 21), (4, 5), (5, 21), (8, 0)]
    top = {r.seq: r.top for r in running.running_top_k(df, rows_per_bucket=rpb).collect()}
    assert [top[s] for s in range(1, 6)] == [[11], [21, 11], [21, 11, 5], [21, 21, 11], [21, 21, 11]]
    hist = {r.seq: r.vc_count for r in running.running_histogram(df, rows_per_bucket=rpb).collect()}
    assert [hist[s] for s in range(1, 6)] == [1, 1, 1, 2, 1]
    tot = {r.seq: r.total for r in running.running_total(df, rows_per_bucket=rpb).collect()}
    assert [tot[s] for s in range(1, 6)] == [11, 32, 37, 58, 61]
    avg = {r.seq: r.avg_trunc for r in running.running_avg(df, rows_per_bucket=rpb).collect()}
    assert [avg[s] for s in range(1, 6)] == [11.0, 16.0, 12.0, 14.0, 12.0]
    assert 6 not in tot and 7 not in tot and tot[8] == 40 and tot[9] == 1


@pytest.mark.parametrize("rpb", [1_000_000, 1])
def test_first_row_fields(spark, rpb):
    df = readings_df(spark, [(1, "s1", 1, 1), (2, "s1", 11, 11), (3, "s2", 2, 2), (4, "s3", 3, 3)])
    rows = normalize(running.running_sum(df, rows_per_bucket=rpb).collect())
    assert rows == [(1, "s1", 1, 1), (2, "s1", 1, 12), (3, "s2", 2, 2), (4, "s3", 3, 3)]
    rows = normalize(running.running_max(df, rows_per_bucket=rpb).collect())
    assert rows == [(1, "s1", 1, 1), (2, "s1", 1, 11), (3, "s2", 2, 2), (4, "s3", 3, 3)]
    rows = normalize(running.running_max_by(df, rows_per_bucket=rpb).collect())
    assert rows == [(1, "s1", 1, 1, 1), (2, "s1", 2, 11, 11), (3, "s2", 3, 2, 2), (4, "s3", 4, 3, 3)]


def test_max_by_keeps_earliest_tie(spark):
    df = readings_df(spark, [(1, "a", 10, 5), (2, "a", 20, 5), (3, "a", 30, 4)])
    rows = normalize(running.running_max_by(df, rows_per_bucket=1).collect())
    assert [r[2] for r in rows] == [1, 1, 1]


def test_ttl_expiry(spark):
    import datetime as dt
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(1, "s1", 0, 50, base, 0), (2, "s1", 9, 52, base + dt.timedelta(seconds=9), 0),
            (3, "s1", 19, 53, base + dt.timedelta(seconds=19), 0)]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    out = alerts.jump_alert_ttl(df).orderBy("seq").collect()
    assert [(r.seq, r.prev_vc) for r in out] == [(1, 0), (3, 0)]


def test_histogram_map_law(spark):
    df = readings_df(spark, KEYED)
    changes = running.running_histogram(df)
    snap = running.histogram_at(changes, 4).collect()[0].histogram
    assert snap == {5: 1, 11: 1, 21: 2}
    final = running.histogram_map(df).collect()[0].histogram
    assert sum(final.values()) == 5


@pytest.mark.parametrize("name", ["jump_alert", "jump_alert_ttl", "running_sum", "running_max",
                                  "running_max_by", "running_reduce", "running_total",
                                  "running_avg", "running_top_k", "running_histogram"])
def test_against_sql(spark, duck, name):
    job = getattr(sensor_jobs, name)
    sql = getattr(sensor_jobs, f"{name.upper()}_SQL")
    got = normalize(job(spark, data_root()).collect())
    want = normalize(duck.execute(sql).fetchall())
    assert got and got == want


def test_bucketed_matches_plain(spark):
    df = read_table(spark, data_root(), "readings")
    a = normalize(running.running_top_k(df, rows_per_bucket=5_000).collect())
    b = normalize(running.running_top_k(df).collect())
    assert a == b


def test_stream_input_is_refused(spark):
    from tidewater.sources.tables import stream_table
    stream = stream_table(spark, data_root("sf0.001"), "readings")
    with pytest.raises(TypeError, match="tidewater.streaming"):
        running.running_total(stream)
