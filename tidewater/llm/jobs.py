"""Corpus jobs over a folder of tables: each reads whole tables and returns
the full result of one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import exact, hosts, language, lines, mixing, neighbours, packing, passages, personal, shingles, topk
from tidewater.sources.tables import read_table

SEQUENCE_TOKENS = 4096


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(row_id: str) -> Column:
    """Rows kept from training: every third, by a checksum of the id."""
    return F.crc32(F.col(row_id).cast("string")) % 3 == 1


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of at most 4,096 tokens."""
    docs = read_table(spark, root, "documents")
    pieces = packing.pack_documents(docs, tokenizer_path(), length=SEQUENCE_TOKENS)
    pieces = packing.ids_checksum(pieces.withColumn("length", F.size("ids").cast("long")))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled rows that are not held out."""
    docs = read_table(spark, root, "documents")
    model = language.fit_languages(docs.where(~held_out("doc_id")))
    labelled = language.label_languages(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred",
                           F.col("lang_score").alias("score"), "lang_spans")


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with identical texts; the newest of each stays."""
    found = exact.find_copies(read_table(spark, root, "documents"), keep="largest")
    return found.withColumnRenamed("digest", "text_sha256")


#: Relative weights of the mixture's branches; 1 where none is given.
MIX_WEIGHTS = {("long", "en"): 4.0, ("long", "de"): 2.0, ("long", "fr"): 2.0, ("short",): 0.5, ("short", "en"): 3.0}


def domain(text: Column) -> Column:
    """Rough domain of a text: short notes or long articles."""
    return F.when(F.length(text) < 2000, "short").otherwise("long")


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn to target weights of domain, language and source; small sources are passed over twice."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", domain(F.col("text")).alias("domain"), "lang", "source", mixing.word_count(F.col("text")).alias("words"))
    return mixing.mix_sources(docs, ["domain", "lang", "source"], F.col("words"), weights=MIX_WEIGHTS, max_epochs=2, seed=7)


def find_personal(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs)
    kinds = ["email", "ip", "card", "phone"]
    of = lambda *names: F.filter("spans", lambda s: s["kind"].isin(*names))
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(personal.describe_spans(of(*kinds)), 256).alias("base_sha256"),
        personal.describe_spans(F.col("spans")).alias("spans"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes seen earlier are cut."""
    cut = passages.remove_repeated_passages(read_table(spark, root, "documents"))
    return cut.drop("kept")


def group_similar(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingles.group_similar(read_table(spark, root, "documents"), size=3, percent=90)


def find_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    table = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"))


def find_best_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches to every twentieth vector among all others, by exact whole-number scores."""
    table = read_table(spark, root, "embeddings")
    return topk.best_matches(table, table.where("vec_id % 20 = 0"))


#: Address rules: verdict, host, start of the path.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by rules and else by the links between hosts."""
    return hosts.judge_pages(read_table(spark, root, "pages"), URL_RULES)


def delete_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has."""
    found = lines.delete_shared_blocks(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_lines", "n_deleted", F.sha2("kept", 256).alias("kept_sha256"), F.length("kept").cast("long").alias("kept_chars"), "blocks")
