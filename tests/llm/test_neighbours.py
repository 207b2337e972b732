"""Nearest neighbours against a comparison with every vector."""

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewater.llm.neighbours import nearest_neighbours


def exact(vectors, query, k):
    scores = sorted((-float(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query and len(v) == len(vectors[query]))
    return [(i, -s) for s, i in scores[:k]]


def test_recall_on_sample(spark):
    table = spark.read.parquet(f"{data_root('sf0.1')}/embeddings.parquet")
    vectors = {r.vec_id: np.array(r.embedding, np.float64) for r in table.collect()}
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = [len({i for i, _ in exact(vectors, q, 20)} & {i for i, _ in found}) / 20 for q, found in got.items()]
    assert len(got) == sum(i % 20 == 0 for i in vectors) and np.mean(hits) > 0.95


def test_copies_ties_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(100)] + [(200, [0.5, -1.0]), (201, [3.0, 1.0]), (202, [0.0, 0.0]), (203, None), (204, [nan, 1.0]),
                                                    (205, [inf, 1.0]), (206, [None, 1.0]), (207, []), (208, [1.0]), (201, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("shard", F.lit("x"))
    vectors = {i: np.array(v) for i, v in rows if i not in range(202, 208)}
    got = {}
    for r in nearest_neighbours(table, table, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {q: exact(vectors, q, 5) for q in vectors if q != 208}
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
