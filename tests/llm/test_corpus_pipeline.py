"""Stages of the corpus pipeline on small rows made up here."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_without_labels_stay(spark):
    rows = [(1, "Some words.", None), (2, "été", None), (3, "12 + 3", None), (4, "", None), (5, None, None), (6, "слово", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert got.columns == docs.columns
    assert {r.doc_id for r in got.collect()} == {1, 2, 6}


def test_mixture_reaches_the_weights(spark):
    text = "word " * 500  # long enough to count as an article
    sizes = {"en": 600, "de": 200, "fr": 200, "es": 100}
    rows = [(1000 * k + i, text, lang, "web") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert got.columns == docs.columns
    words = {r.lang: r.n for r in got.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    weights = {"en": 4, "de": 2, "fr": 2, "es": 1}
    for lang, weight in weights.items():
        assert abs(words[lang] / sum(words.values()) - weight / sum(weights.values())) < 0.1 * weight / 9, words
