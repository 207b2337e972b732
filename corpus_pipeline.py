"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``; its result is saved as Parquet and
read again as the next stage's ``docs``.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import exact, jobs, language, mixing, packing, shingles
from tidewater.llm.store import stored
from tidewater.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language; without labels to learn from, those without a letter."""
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = language.label_languages(docs, model)
    return labelled.where("lang_pred <> 'und'").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the oldest of each group of identical texts."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents that share most of their five-word shingles."""
    return shingles.drop_similar(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw as many words as there are to the target weights; small sources are passed over twice."""
    rows = docs.withColumn("_domain", jobs.domain(F.col("text")))
    mixed = mixing.mix_sources(rows, ["_domain", "lang", "source"], mixing.word_count(F.col("text")),
                               weights=jobs.MIX_WEIGHTS, max_epochs=2, seed=7)
    return mixed.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training."""
    return packing.pack_documents(docs, jobs.tokenizer_path(), length=jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
