"""Row-wise operators, routing and partitioning laws."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, normalize
from tidewater.operators import partitioning, projections
from tidewater.sources.generators import generated_table, numbered_rows
from tidewater.sources.tables import read_table


def ints(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values, 1)], "seq long, vc int")


def test_scalar_fixtures(spark):
    df = ints(spark, [1, 2, 3, 4, 5, 6])
    assert [r.vc_doubled for r in projections.map_project(df).orderBy("seq").collect()] == [2, 4, 6, 8, 10, 12]
    assert [r.vc for r in projections.filter_predicate(df).orderBy("seq").collect()] == [2, 4, 6]
    assert [r.label for r in projections.label_parity(df).orderBy("seq").collect()] == [
        "奇数1", "偶数2", "奇数3", "偶数4", "奇数5", "偶数6"]


def test_odd_values(spark):
    df = ints(spark, [None, -3, 2147483647])
    assert [r.vc_doubled for r in projections.map_project(df).orderBy("seq").collect()] == [None, -6, -2]
    assert [r.label for r in projections.label_parity(df).orderBy("seq").collect()] == ["奇数-3", "奇数2147483647"]


def test_routes_partition_readings(spark):
    df = spark.createDataFrame([(1, "s1"), (2, "s1"), (3, "s2"), (4, "s3"), (5, None), (6, " s1")],
                               "seq long, id string")
    routes = dict((r.seq, r.route) for r in projections.route(df).collect())
    assert routes == {1: "s1", 2: "s1", 3: "s2", 4: "main", 5: "main", 6: "main"}


def test_union_and_connect(spark):
    a = spark.createDataFrame([(i,) for i in range(1, 6)], "v int")
    b = spark.createDataFrame([(11,), (22,), (33,)], "v int")
    assert projections.union_all(a, b).count() == 8
    t = spark.createDataFrame([("aaa",), ("bbb",), ("ccc",)], "value string")
    got = sorted(r.value for r in projections.connect_as_text(a, "v", t, "value").collect())
    assert got == sorted(["1", "2", "3", "4", "5", "aaa", "bbb", "ccc"])


def test_partition_laws(spark):
    readings = read_table(spark, data_root(), "readings").select("seq", "id")
    total = readings.count()
    by_key = partitioning.partition_by_key(readings, 4)
    assert by_key.count() == total
    per_key = by_key.groupBy("id").agg(F.countDistinct("partition_no").alias("n"))
    assert per_key.where("n > 1").count() == 0
    rnd = partitioning.partition_random(readings, 4, seed=7)
    first = {r.seq: r.partition_no for r in rnd.collect()}
    again = {r.seq: r.partition_no for r in partitioning.partition_random(readings, 4, seed=7).collect()}
    assert first == again and len(first) == total
    sizes = [v for v in __import__("collections").Counter(first.values()).values()]
    assert max(sizes) < 1.2 * total / 4
    rr = partitioning.partition_rebalance(readings, 4)
    sizes = [r["count"] for r in rr.groupBy("partition_no").count().collect()]
    assert sum(sizes) == total and max(sizes) - min(sizes) <= readings.rdd.getNumPartitions()


def test_generated_rows(spark):
    assert [r.value for r in numbered_rows(spark, 3).collect()] == ["Number:0", "Number:1", "Number:2"]
    g = generated_table(spark, 2000, seed=3)
    stats = g.agg(F.min("id"), F.max("id"), F.min("vc"), F.max("vc"), F.countDistinct("ts"),
                  F.min("ts"), F.max("ts")).first()
    assert tuple(stats) == (1, 10, 1, 100, 2000, 1, 2000)
    shares = [r["count"] / 2000 for r in g.groupBy("id").count().collect()]
    assert all(0.05 <= s <= 0.15 for s in shares)
    again = generated_table(spark, 2000, seed=3).repartition(7)
    assert normalize(g.collect()) == normalize(again.collect())


def test_routes_written_apart(spark, tmp_path):
    df = spark.createDataFrame([(1, "s1"), (2, "s2"), (3, "x"), (4, None)], "seq long, id string")
    projections.write_routes(projections.route(df), str(tmp_path / "routes"))
    back = spark.read.parquet(str(tmp_path / "routes"))
    assert sorted((r.seq, r.route) for r in back.collect()) == [(1, "s1"), (2, "s2"), (3, "main"), (4, "main")]
    assert sorted(p.name for p in (tmp_path / "routes").iterdir() if p.name.startswith("route=")) == [
        "route=main", "route=s1", "route=s2"]


def test_jdbc_retries_then_fails(spark, monkeypatch):
    from tidewater.streaming import delivery
    calls = []
    real_jdbc = type(spark.range(1).write).jdbc

    def counting(self, *args, **kwargs):
        calls.append(kwargs.get("properties", {}).get("batchsize"))
        return real_jdbc(self, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1).write), "jdbc", counting)
    df = spark.createDataFrame([("s1", 1, 1)], "id string, ts long, vc int")
    with pytest.raises(Exception):
        # No such driver: every attempt fails without contacting anything.
        delivery.jdbc_append(df, "jdbc:nosuchdb://nowhere/none", "readings",
                             {"driver": "no.such.Driver"}, batch_rows=100, retries=3,
                             backoff_seconds=0)
    assert calls == ["100"] * 4
