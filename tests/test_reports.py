"""Episodes, delays and level reports do not depend on how the scan is cut."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, normalize
from tidewater.operators import alerts, joins, lateness, reports
from tidewater.sources.tables import READINGS_SCHEMA, read_table

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 3])
def test_episode_over_several_buckets(spark, rows_per_bucket):
    levels = [1, 5, 6, 7, 8, 9, 8, 7, 6, 1, None, 9, 2, 3]  # above 4 from the second to the ninth reading
    rows = [(10 * i, "a", i, v, BASE + dt.timedelta(seconds=i), 0) for i, v in enumerate(levels)]
    rows += [(10 * i + 1, "b", i, 0, BASE, 0) for i in range(9)] + [(5, None, 1, 99, BASE, 0)]
    thresholds = spark.createDataFrame([(-1, BASE, 4), (115, BASE, 2)], "seq long, set_time timestamp, threshold int")
    got = alerts.alert_episodes(spark.createDataFrame(rows, READINGS_SCHEMA), thresholds, rows_per_bucket=rows_per_bucket)
    assert normalize(got.select("id", "first_seq", "last_seq", "readings", "vc_max", "is_open").collect()) == [
        ("a", 10, 80, 8, 9, False), ("a", 110, 110, 1, 9, False), ("a", 130, 130, 1, 3, True)]


def test_laws_on_the_sample(spark):
    readings, thresholds = (read_table(spark, data_root("sf0.001"), t) for t in ("readings", "thresholds"))
    episodes = alerts.alert_episodes(readings, thresholds, rows_per_bucket=50)
    over = joins.threshold_alert(readings, thresholds).where("id IS NOT NULL").count()
    assert episodes.agg(F.sum("readings")).first()[0] == over
    delays = lateness.delays_needed(readings, rows_per_bucket=40).collect()
    for r in sorted(delays, key=lambda r: r.delay_s)[::7]:
        dropped = lateness.late_classes(readings, 10, r.delay_s, 0).where("class <> 'on_time'").count()
        assert r.lost == dropped
    assert normalize(reports.level_report(readings, rows_per_bucket=30).collect()) == normalize(reports.level_report(readings).collect())
    doubled = readings.unionAll(readings.withColumn("seq", F.col("seq") + 2**61))
    assert normalize(reports.level_report(doubled).collect()) == normalize(reports.level_report(readings).collect())


def test_audit_counts_one_to_one(spark):
    frame = lambda rows: spark.createDataFrame(rows, "id string, ts long, vc int")
    got = reports.delivery_audit(frame([("a", 1, 1)] * 2 + [("", 1, 1)]), frame([("a", 1, 1)] * 3 + [("a", 1, None), (None, 1, 1)]))
    assert normalize(got.collect()) == normalize([("a", 2, 4, 2, 0, 2), ("", 1, 0, 0, 1, 0), (None, 0, 1, 0, 0, 1)])
