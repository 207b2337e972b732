"""Removal of repeated passages against a plain search of every string."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm.passages import remove_repeated_passages


def by_search(rows, length):
    seen, out = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for a in range(len(data) - length + 1):
            if data[a:a + length] in seen:
                gone[a:a + length] = [True] * length
            seen.setdefault(data[a:a + length], i)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not h for g, h in zip(gone, [False, *gone]))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("length", [6, 40, 100])
def test_equals_plain_search(spark, length):
    draw = random.Random(length)
    text = lambda n: "".join(draw.choices("abcdé \n", k=n))
    shared = [text(n) for n in (length - 1, length, length + 3, 3 * length)]
    rows = [(i, "".join(draw.choice([text(draw.randint(0, 60)), draw.choice(shared), "x" * draw.randint(0, 2 * length)]) for _ in range(5)))
            for i in range(150)]
    rows += [(i + 200, rows[7][1]) for i in range(60)] + [(300, None), (301, ""), (302, "a" * 3 * length)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4, F.rand(2))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_passages(df, length=length).collect()}
    assert got == by_search(rows, length)


def test_rows_sharing_an_id_and_no_rows(spark):
    rows = [(3, "same text " * 9), (3, "same text " * 9), (None, "b" * 5), (None, "b" * 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit(1)).withColumn("parts", F.lit(1))
    got = remove_repeated_passages(df, length=100).collect()
    assert sorted(r.n_removed for r in got) == [0, 0, 0, 0]
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_their_own_text(spark):
    shared, own = "a passage that stands twice " * 6, " ".join(str(i * i) for i in range(100, 140))
    rows = [(1, shared), (3, shared), (3, own), (None, own[::-1]), (None, "x" + shared[1:])]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got)
    assert len(got) == 5 and (3, len(own), 0) in kept and (0, len(own), 0) in kept
    assert [r.n_removed for r in got if r.doc_id == 3 and r.n_bytes == len(shared)] == [len(shared)]
