"""Windows, sessions, count groups and late-data classes on built rows."""

import datetime as dt

import pytest

from tests.conftest import normalize
from tidewater.operators import joins, lateness, windows
from tidewater.sources.tables import READINGS_SCHEMA

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def readings(spark, rows):
    """rows: (seq, id, ts, vc)."""
    return spark.createDataFrame(
        [(s, i, t, v, BASE + dt.timedelta(seconds=s), 0) for s, i, t, v in rows], READINGS_SCHEMA)


# One key, window 10 s, delay 3 s, lateness 2 s.
LATE = [(1, "s1", 1, 0), (2, "s1", 9, 0), (3, "s1", 12, 0), (4, "s1", 5, 0), (5, "s1", 13, 0),
        (6, "s1", 6, 0), (7, "s1", 15, 0), (8, "s1", 7, 0), (9, "s1", 8, 0)]


@pytest.mark.parametrize("rpb", [1_000_000, 2])
def test_late_classes_fixture(spark, rpb):
    c = lateness.late_classes(readings(spark, LATE), 10, 3, 2, rows_per_bucket=rpb)
    got = [r["class"] for r in c.orderBy("seq").collect()]
    assert got == ["on_time"] * 5 + ["late_allowed", "on_time", "too_late", "too_late"]
    versions = normalize(lateness.window_versions(c, 10, rows_per_bucket=rpb)
                         .select("window_start", "version", "cnt").collect())
    w0, w10 = BASE.replace(tzinfo=None) - (BASE.replace(tzinfo=None) - dt.datetime(1970, 1, 1)), None
    assert [(v[1], v[2]) for v in versions] == [(0, 3), (1, 4), (0, 3)]
    assert [r.seq for r in lateness.too_late(c).collect()] == [8, 9]


def test_lateness_ignores_null_key_and_time(spark):
    rows = LATE + [(10, None, 100, 0), (11, "s1", None, 0)]
    c = lateness.late_classes(readings(spark, rows), 10, 3, 2)
    assert c.count() == 9


@pytest.mark.parametrize("rpb", [1_000_000, 1])
def test_sessions_gap_inclusive(spark, rpb):
    rows = [(1, "a", 0, 1), (2, "a", 10, 1), (3, "a", 21, 1), (4, "a", 25, 1), (5, "b", 3, 1),
            (6, "a", 100, 1), (7, "a", 5, 1), (8, None, 1, 1), (9, "a", None, 1)]
    got = normalize(windows.sessions(readings(spark, rows), 10, rows_per_bucket=rpb).collect())
    ts = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    assert got == [("a", ts(0), ts(20), 3), ("a", ts(21), ts(35), 2), ("a", ts(100), ts(110), 1),
                   ("b", ts(3), ts(13), 1)]


@pytest.mark.parametrize("rpb", [1_000_000, 2])
def test_count_windows(spark, rpb):
    rows = [(i, "a", i, i) for i in range(1, 13)] + [(20, "b", 1, 1), (21, None, 1, 1)]
    got = normalize(windows.count_windows(readings(spark, rows), 5, rows_per_bucket=rpb).collect())
    assert got == [("a", 0, 1, 5, 15), ("a", 1, 6, 10, 40)]


def test_window_reduce_all_in_one_window(spark):
    rows = [(1, "s1", 1, 1), (2, "s1", 11, 11), (3, "s1", 21, 21), (4, "s2", 2, 2), (5, "s3", 3, 3)]
    got = normalize(windows.window_reduce(readings(spark, rows), "20 seconds").select("id", "ts", "vc_sum").collect())
    assert got == [("s1", 21, 33), ("s2", 2, 2), ("s3", 3, 3)]


def test_tumbling_format(spark):
    got = windows.tumbling_count(readings(spark, [(1, "s1", 1772409605, 1), (2, "s1", 1772409609, None)]), 10).collect()
    assert [tuple(r) for r in got] == [("s1", "2026-03-02 00:00:00.000", "2026-03-02 00:00:10.000", 2)]


def test_joins_fixture(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("c", 1), ("e", 4), (None, 1)],
                                 "key string, ts long")
    right = spark.createDataFrame(
        [("a", 1, 1), ("a", 11, 1), ("b", 2, 1), ("b", 12, 1), ("c", 14, 1), ("d", 15, 1),
         ("e", 0, 1), ("e", 6, 1), ("e", 7, None), (None, 1, 1)], "key string, ts long, payload int")
    wj = normalize(joins.window_join(left, right, 5).select("key", "left_ts", "right_ts").collect())
    ij = normalize(joins.interval_join(left, right, -2, 2).select("key", "left_ts", "right_ts").collect())
    assert wj == [("a", 1, 1), ("a", 2, 1), ("b", 1, 2), ("e", 4, 0)]
    assert ij == [("a", 1, 1), ("a", 2, 1), ("b", 1, 2), ("e", 4, 6)]


def test_interval_join_matches_brute_force(spark):
    import random
    rnd = random.Random(5)
    left = [(rnd.choice("abc"), rnd.randint(-20, 20)) for _ in range(200)]
    right = [(rnd.choice("abc"), rnd.randint(-20, 20), rnd.randint(0, 9)) for _ in range(200)]
    want = sorted((lk, lt, rt, p) for lk, lt in left for rk, rt, p in right
                  if lk == rk and lt - 3 <= rt <= lt + 1)
    l = spark.createDataFrame(left, "key string, ts long")
    r = spark.createDataFrame(right, "key string, ts long, payload int")
    assert sorted(tuple(x) for x in joins.interval_join(l, r, -3, 1).collect()) == want


@pytest.mark.parametrize("limit", [256, 0])
def test_threshold_alert_fixture(spark, limit):
    rs = readings(spark, [(1, "s1", 0, 5), (3, "s1", 0, 10), (4, "s2", 0, 11), (5, None, 0, 12),
                          (6, "s1", 0, None)])
    th = spark.createDataFrame([(2, BASE, 10)], "seq long, set_time timestamp, threshold int")
    got = normalize(joins.threshold_alert(rs, th, broadcast_limit=limit, rows_per_bucket=2).collect())
    assert got == [(1, "s1", 5, 0), (4, "s2", 11, 10), (5, None, 12, 10)]


def test_window_bounds_are_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks skip 02:00 to 03:00 that day
    try:
        got = windows.tumbling_count(readings(spark, [(1, "a", 1772937005, 1), (2, "a", -5, 1)]), 10).orderBy("window_start").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.window_start, r.window_end) for r in got] == [
        ("1969-12-31 23:59:50.000", "1970-01-01 00:00:00.000"), ("2026-03-08 02:30:00.000", "2026-03-08 02:30:10.000")]


def test_too_late_readings_stand_beside_the_windows(spark, tmp_path):
    c = lateness.late_classes(readings(spark, LATE), 10, 3, 2, rows_per_bucket=3)
    for _ in range(2):  # a repeated job replaces both
        lateness.write_window_results(c, str(tmp_path))
    assert sorted(r.seq for r in spark.read.parquet(f"{tmp_path}/too_late").collect()) == [8, 9]
    counts = spark.read.parquet(f"{tmp_path}/windows").groupBy("window_start").agg({"cnt": "max"}).collect()
    assert sum(r[1] for r in counts) == len(LATE) - 2
