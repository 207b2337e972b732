"""The bucketed scan equals a brute-force per-key scan for random inputs and
random bucket sizes (one key usually dominating, values repeating)."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators.scan import running_aggregates, running_top_values, with_previous

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", "B", " a"]),
              st.integers(min_value=-5, max_value=5)),
    min_size=1, max_size=60)


def brute(rows):
    out = {}
    by_key = {}
    for seq, (key, v) in enumerate(rows):
        seen = by_key.setdefault(key, [])
        prev = seen[-1] if seen else None
        seen.append(v)
        out[seq] = (key, sum(seen), max(seen), seen[0], prev, sorted(seen, reverse=True)[:3])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, rpb=st.integers(min_value=1, max_value=25))
def test_scan_matches_brute_force(spark, rows, rpb):
    pdf = pd.DataFrame({"seq": range(len(rows)), "k": [r[0] for r in rows], "v": [r[1] for r in rows]})
    df = spark.createDataFrame(pdf, "seq long, k string, v int")
    agg = running_aggregates(df, ["k"], ["seq"], [("s", "sum", F.col("v")), ("m", "max", F.col("v")),
                                                 ("f", "first", F.col("v"))], rows_per_bucket=rpb)
    prev = with_previous(df, ["k"], ["seq"], F.col("v"), "p", rows_per_bucket=rpb)
    top = running_top_values(df, ["k"], ["seq"], "v", 3, "t", rows_per_bucket=rpb)
    want = brute(rows)
    got_agg = {r.seq: (r.k, r.s, r.m, r.f) for r in agg.collect()}
    got_prev = {r.seq: r.p for r in prev.collect()}
    got_top = {r.seq: r.t for r in top.collect()}
    assert got_agg == {s: w[:4] for s, w in want.items()}
    assert got_prev == {s: w[4] for s, w in want.items()}
    assert got_top == {s: w[5] for s, w in want.items()}


def _readings(spark, rows):
    import datetime as dt
    from tidewater.sources.tables import READINGS_SCHEMA
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(s, k, t, v, base + dt.timedelta(seconds=s), 0) for s, (k, t, v) in enumerate(rows)],
        READINGS_SCHEMA)


reading_rows = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "a", "b"]), st.integers(min_value=0, max_value=80),
              st.integers(min_value=0, max_value=3)),
    min_size=1, max_size=50)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=reading_rows, rpb=st.integers(min_value=1, max_value=20), gap=st.integers(0, 12))
def test_sessions_match_brute_force(spark, rows, rpb, gap):
    from tidewater.operators.windows import sessions
    want = []
    for key in sorted({k for k, _, _ in rows}):
        times = sorted(t for k, t, _ in rows if k == key)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                want.append((key, start, prev + gap, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((key, start, prev + gap, n))
    got = sessions(_readings(spark, rows), gap, rows_per_bucket=rpb)
    got = sorted((r.id, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.cnt)
                 for r in got.collect())
    assert got == sorted(want)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=reading_rows, rpb=st.integers(min_value=1, max_value=20))
def test_late_classes_match_brute_force(spark, rows, rpb):
    from tidewater.operators.lateness import late_classes
    want, hi = {}, None
    for seq, (_, t, _) in enumerate(rows):
        end = t - t % 10 + 10
        if hi is None or hi - 3 < end:
            want[seq] = "on_time"
        elif hi - 3 < end + 2:
            want[seq] = "late_allowed"
        else:
            want[seq] = "too_late"
        hi = t if hi is None else max(hi, t)
    got = {r.seq: r["class"] for r in late_classes(_readings(spark, rows), rows_per_bucket=rpb).collect()}
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=st.lists(st.tuples(st.booleans(), st.integers(min_value=-3, max_value=40)),
                       min_size=1, max_size=60),
       rpb=st.integers(min_value=1, max_value=20))
def test_threshold_paths_match_brute_force(spark, events, rpb):
    import datetime as dt
    from tidewater.operators.joins import threshold_alert
    from tidewater.sources.tables import READINGS_SCHEMA, THRESHOLDS_SCHEMA
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Sparse, uneven seq values on one clock; True marks a threshold row.
    seqs = [1000 + i * 7 + (i * i) % 5 for i in range(len(events))]
    readings = [(s, "s1", 0, v, base, 0) for s, (is_thr, v) in zip(seqs, events) if not is_thr]
    thresholds = [(s, base, v) for s, (is_thr, v) in zip(seqs, events) if is_thr]
    want, current = [], 0
    for s, (is_thr, v) in zip(seqs, events):
        if is_thr:
            current = v
        elif v > current:
            want.append((s, "s1", v, current))
    r = spark.createDataFrame(readings, READINGS_SCHEMA)
    t = spark.createDataFrame(thresholds, THRESHOLDS_SCHEMA)
    for limit in (100_000, 0):
        got = sorted(tuple(x) for x in threshold_alert(r, t, broadcast_limit=limit,
                                                       rows_per_bucket=rpb).collect())
        assert got == sorted(want)
