"""Similar documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.shingles import SKETCH, _may_link, _same_enough_signatures, _signatures, drop_similar, group_similar


def by_pairs(rows, size, percent):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()
    comp = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((comp[i], comp[j]))
                comp = {k: a if c == b else c for k, c in comp.items()}
    return {i: (len(sets[i]), comp[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_equals_all_pairs(spark, size, percent):
    draw = random.Random(size)
    vocabulary = [f"W{i}" for i in range(60)]
    base = [draw.choices(vocabulary, k=draw.choice([1, 2, 4, 30, 80, 200])) for _ in range(12)]
    rows = []
    for i in range(260):  # chains of ever more edited copies
        text = list(draw.choice(base))
        for _ in range(draw.randint(0, 4)):
            text[draw.randrange(len(text))] = draw.choice(vocabulary)
        if i % 7 == 0:
            base[draw.randrange(12)] = text
        rows.append((i, draw.choice([" ", "\n", "\t "]).join(text)))
    rows += [(300, None), (301, ""), (302, " \n"), (303, "É x w1"), (304, "é x w1")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4, F.rand(1))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(df, size=size, percent=percent).collect()}
    assert got == by_pairs(rows, size, percent)


def test_one_stays_and_odd_rows(spark):
    rows = [(5, "a b c d e f"), (2, "A b c d e f"), (9, None), (9, None), (None, "x y"), (None, "x y"), (4, "x y")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(1)).withColumn("comp", F.lit("x"))
    got = drop_similar(df)
    assert got.columns == df.columns
    assert {2, 9} <= {r.doc_id for r in got.collect()} and 5 not in {r.doc_id for r in got.collect()}
    assert sorted((r.doc_id or 0) for r in got.collect()) == [0, 0, 2, 9, 9]
    assert drop_similar(df.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.a: r.b for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 140)}


def test_signatures_of_different_lengths_rule_out_only_unlinked_sets():
    draw = np.random.default_rng(5)
    common, own, other = (draw.integers(0, 2**63, n).astype(np.uint64) for n in (4000, 200, 4200))
    sets = [common, np.concatenate([common, own]), other]  # 4000 of 4200 shingles shared; none shared
    width = np.array([4096, 8192, 8192])
    packed, at = _signatures(np.concatenate(sets), np.repeat(np.arange(3), [len(x) for x in sets]), width)
    a, b, c = (packed[i:j].tobytes() for i, j in zip(at, at[1:]))
    n = np.array([4000, 4000]), np.array([4200, 4200])
    assert list(_same_enough_signatures([a, a], [b, c], *n, 90)) == [True, False]


def test_sets_with_too_many_rarer_shingles_are_not_compared(spark):
    # Of 400 and 400 shingles, 88 may differ at a similarity of 0.8.
    rows = spark.createDataFrame([(44, 44), (45, 44), (None, 89)], "before_a int, before_b int").withColumns(
        {"n_a": F.lit(400), "n_b": F.lit(400)} | {f"{c}_{x}": F.lit(0) for c in SKETCH for x in "ab"})
    assert {r.before_a for r in rows.where(_may_link(80)).collect()} == {44, None}
