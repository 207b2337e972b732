"""Ordered scans deal their rows out by number, so a task's share does not grow with the table."""

import datetime as dt
import re

import pytest

from tidewater.operators import alerts, reports, running, scan, windows
from tidewater.sources.tables import READINGS_SCHEMA
from tidewater.streaming import scans

CASES = {
    "running_max_by": running.running_max_by,
    "count_window_stream": lambda r, rows_per_bucket: (lambda s: s.scan(s.own_values(r), scan.scan_bounds(r, "seq", rows_per_bucket)))(scans.count_window_scan()),
    "jump_alert_ttl": alerts.jump_alert_ttl,
    "running_reduce": running.running_reduce,
    "jump_alert": alerts.jump_alert,
    "running_avg": running.running_avg,
    "running_total": running.running_total,
    "count_window": windows.count_windows,
    "running_max": running.running_max,
    "running_sum": running.running_sum,
    "level_report": reports.level_report,
    "session_window": windows.sessions,
}


@pytest.mark.parametrize("name", CASES)
def test_rows_of_a_task_are_bounded(spark, monkeypatch, name):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 10, raising=False)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, f"s{i % 7}", 20 * i, 20 * (i % 5), start + dt.timedelta(seconds=i), 0) for i in range(200)]
    out = CASES[name](spark.createDataFrame(rows, READINGS_SCHEMA), rows_per_bucket=50)
    plan = out._jdf.queryExecution().executedPlan().toString()
    # The session deals a shuffle out to 8 partitions; 200 rows at 10 a task make 20.
    dealt = re.findall(r"Exchange hashpartitioning\(id#\d+, _bucket#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)
    assert dealt and set(dealt) == {"20"}
    assert out.count() > 0


def test_report_groups_readings_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 10, raising=False)
    rows = [(i, "s1", i, i % 5, None, 0) for i in range(200)]
    out = reports.level_report(spark.createDataFrame(rows, READINGS_SCHEMA), rows_per_bucket=50)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(id#\d+, ts#\d+L, 20\), REPARTITION_BY_NUM", plan)
    assert [(r.level_min, r.level_max, r.covered_s) for r in out.collect()] == [(0, 4, 209)]
