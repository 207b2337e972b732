"""Jobs over the ``word_lines`` text feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import text
from tidewater.sources.tables import read_table

# Tokens split on U+0020 like Java's split(" "): trailing empty tokens dropped.
_TOKENS = """
SELECT seq, CAST(t.pos - 1 AS INTEGER) AS pos, t.word
FROM (SELECT seq, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM word_lines),
     LATERAL (SELECT unnest(toks) AS word, generate_subscripts(toks, 1) AS pos) t
"""

TOKENIZE_SQL = _TOKENS
WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({_TOKENS}) GROUP BY word"
RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS cnt FROM ({_TOKENS})
"""
SQL_STREAM_VIEW_SQL = "SELECT seq, value AS words FROM word_lines"
SPLIT_WORDS_TABLE_SQL = f"""
SELECT seq, pos, word,
       CAST(length(word) + length(regexp_replace(word, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))
            AS INTEGER) AS length
FROM ({_TOKENS})
"""


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per space-separated token of each line, with its position."""
    return text.tokenize(read_table(spark, root, "word_lines"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token over all lines, read through the text reader."""
    from tidewater.sources.text import lines_of_table
    return text.word_count(lines_of_table(spark, root, "word_lines"))


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """At every token occurrence, the count of that word so far (batch form)."""
    return text.running_word_count(read_table(spark, root, "word_lines"))


def split_words_table(spark: SparkSession, root: str) -> DataFrame:
    """Tokens with their UTF-16 length through a SQL table function called laterally."""
    from tidewater.functions.strings import register_split_words
    fn = register_split_words(spark)
    read_table(spark, root, "word_lines").toDF("seq", "words").createOrReplaceTempView(
        "tidewater_word_lines")
    return spark.sql(f"SELECT l.seq, t.pos, t.word, t.length "
                     f"FROM tidewater_word_lines l, LATERAL {fn}(l.words) t")


def sql_stream_view(spark: SparkSession, root: str) -> DataFrame:
    """The text feed exposed as a SQL view with columns (seq, words)."""
    from tidewater.plans.sql_jobs import view_with_columns
    name = view_with_columns(read_table(spark, root, "word_lines"), "word_stream", ["seq", "words"])
    return spark.sql(f"SELECT * FROM {name}")
