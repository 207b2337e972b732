"""Tokens split like Java's split(" "), word counts and their running form."""

import pytest

from tests.conftest import normalize
from tidewater.functions.strings import (
    register_split_words, register_string_hash, split_on_space, string_hash, utf16_length,
)
from tidewater.operators import text


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values, start=1)), "seq long, value string")


def test_split_edge_cases(spark):
    df = lines(spark, ["a  b  ", " a", "", "  ", "x\ty z ", "Ka ka ka,"])
    got = [r.t for r in df.orderBy("seq").select(split_on_space(df.value).alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty z"], ["Ka", "ka", "ka,"]]


def test_word_count_fixture(spark):
    df = lines(spark, ["hello river", "hello word", "hello java"])
    assert normalize(text.word_count(df).collect()) == [
        ("hello", 3), ("java", 1), ("river", 1), ("word", 1)]


@pytest.mark.parametrize("rpb", [1_000_000, 1])
def test_running_word_count_fixture(spark, rpb):
    df = lines(spark, ["hello river", "hello word", "hello java"])
    rows = normalize(text.running_word_count(df, rows_per_bucket=rpb).collect())
    assert [(r[2], r[3]) for r in rows] == [
        ("hello", 1), ("river", 1), ("hello", 2), ("word", 1), ("hello", 3), ("java", 1)]


def test_utf16_length(spark):
    df = spark.createDataFrame([("é",), ("流",), ("😀",), ("a️",), ("",)], "w string")
    assert [r.n for r in df.select(utf16_length(df.w).alias("n")).collect()] == [1, 1, 2, 2, 0]


def test_string_hash_checks(spark):
    vals = ["", "hello world", "polygenelubricants", "😀", "s1", "s2", "s3", None]
    want = [0, 1794106052, -2147483648, 1772899, 3614, 3615, 3616, None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r.h for r in df.select(string_hash(df.s).alias("h")).collect()] == want
    fn = register_string_hash(spark)
    df.createOrReplaceTempView("hash_input")
    assert [r.h for r in spark.sql(f"SELECT {fn}(s) AS h FROM hash_input").collect()] == want


def test_split_words_table_function(spark):
    fn = register_split_words(spark)
    spark.createDataFrame([(1, "hello world"), (2, "hello river"), (3, "a  😀 ")],
                          "seq long, words string").createOrReplaceTempView("udtf_input")
    rows = spark.sql(f"SELECT l.seq, t.pos, t.word, t.length FROM udtf_input l, "
                     f"LATERAL {fn}(l.words) t ORDER BY l.seq, t.pos").collect()
    assert [tuple(r) for r in rows] == [
        (1, 0, "hello", 5), (1, 1, "world", 5), (2, 0, "hello", 5), (2, 1, "river", 5),
        (3, 0, "a", 1), (3, 1, "", 0), (3, 2, "😀", 2)]
