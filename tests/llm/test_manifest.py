"""Manifests against a plain recursive version, on rows made up here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, `group` int, leaf string, proof int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout):
    """Top digest, and for each node the siblings on the way up."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, members = [], []
        for a in range(0, len(nodes), fanout):
            run = nodes[a:a + fanout]
            for j in range(len(run)):
                for leaf in below[a + j]:
                    paths[leaf] += run[:j] + run[j + 1:]
            up.append(h(*run))
            members.append(sum(below[a:a + fanout], []))
        nodes, below = up, members
    return nodes[0], paths


def plain(rows, fanout):
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0], h(*map(part, r))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([x[2] for x in sorted(groups[s])], fanout) for s in order}
    root, upper = climb([trees[s][0] for s in order], fanout)
    return sorted((str(x[1]), x[2], trees[s][0], root, h(*path, *upper[i]))
                  for i, s in enumerate(order) for x, path in zip(sorted(groups[s]), trees[s][1]))


@pytest.mark.parametrize("fanout", [2, 3])
def test_equals_plain_tree(spark, fanout):
    rows = [(7 * i % 1000, "hot" if i % 3 else f"s{i % 25}", "é\n" * (i % 4)) for i in range(300)]
    rows += [(1001, None, None), (1002, "", ""), (1003, "ß", "x"), (1004, "zz", "y"), (None, "zz", "y"), (1005, "one", "b"), (1005, "one", "b"), (1005, "one", "a")]
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(6)
    made = manifest.build_manifest(table, COLUMNS, fanout=fanout)
    got = made.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")))
    assert sorted(map(tuple, got.collect())) == plain(rows, fanout)


def test_changes_are_noticed(spark):
    rows = [(i, f"s{i % 7}", f"text {i}") for i in range(60)] + [(None, None, None), (100, "s1", None), (101, "s1", "")]
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)
    made = manifest.build_manifest(table, COLUMNS)
    same = manifest.verify(table, made, COLUMNS)
    assert same.count() == len(rows) and same.where("verified").count() == len(rows)
    changed = table.withColumn("text", F.when(F.col("doc_id") % 5 == 0, "text 1").when(F.col("doc_id") == 100, "").otherwise(F.col("text")))
    added = changed.unionAll(table.where("doc_id = 1").withColumn("doc_id", F.lit(500).cast("long")))
    got = manifest.verify(added, made, COLUMNS)
    assert {r.doc_id for r in got.where("NOT verified").collect()} == {*range(0, 60, 5), 100, 500}


def test_small_tables(spark):
    table = spark.createDataFrame([(1, "s", "x", 0, "", 0)], SCHEMA)
    made = manifest.build_manifest(table, COLUMNS).first()
    assert made.leaf == made.subroot == made.root and made.proof == []
    assert manifest.build_manifest(table.limit(0), COLUMNS).count() == 0
    assert manifest.verify(table, manifest.build_manifest(table.limit(0), COLUMNS), COLUMNS).first().verified is False
