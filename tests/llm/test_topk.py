"""Best matches against a full comparison, on vectors made up here."""

import math
import random

import pytest

from tidewater.llm import topk

SCHEMA = "vec_id long, embedding array<double>, id long, v string"


def brute(rows, asked, k):
    whole = {}
    good = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    for i, v in good:
        if asked(i) and i not in whole:
            score = [(-sum(a * b for a, b in zip(v, w)), j) for j, w in good if j != i and len(w) == len(v)]
            whole[i] = [(j, -s) for s, j in sorted(score)[:k]]
    return {(q, r, i, s) for q, found in whole.items() for r, (i, s) in enumerate(found, 1)}


@pytest.mark.parametrize("size, lists", [(1.0, 2), (1.0, 5), (1e4, 3), (1e6, 2)])
def test_equals_full_comparison(spark, monkeypatch, size, lists):
    monkeypatch.setattr(topk, "QUERY_BYTES", 700)  # several blocks of queries
    draw = random.Random(3)
    point = lambda n: [draw.gauss(0, size) for _ in range(n)]
    rows = [(i, point(6)) for i in range(300)]
    rows += [(1000 + i, rows[i % 2][1]) for i in range(200)]  # two very common vectors
    rows += [(2000 + i, point(3)) for i in range(12)]  # fewer candidates than asked for
    rows += [(None, point(6)), (3000, None), (3010, []), (3020, [1.0, None]), (3030, [math.nan] * 6), (3040, [math.inf] * 6), (3050, [0.0] * 6)]
    table = spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA).repartition(5)
    got = topk.best_matches(table, table.where("vec_id % 10 = 0"), k=20, lists=lists)
    assert {tuple(r) for r in got.collect()} == brute(rows, lambda i: i % 10 == 0, 20)
    assert got.count() == len(brute(rows, lambda i: i % 10 == 0, 20))


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (2, [0.5, 0.0])]
    table = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    got = topk.best_matches(table, table.where("vec_id = 1"), k=5)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(1, 1, 2, 4096), (1, 2, 2, 4096), (1, 3, 2, 2048)]
    assert topk.best_matches(table, table.limit(0)).count() == 0
    assert topk.best_matches(table.limit(0), table).count() == 0
