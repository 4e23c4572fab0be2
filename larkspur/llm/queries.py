"""The operators of this package applied to stored tables, with their production settings.

Each function takes the session and the folder of the tables and covers a whole
table. Where a result may hold long texts, it carries their digests instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import (bpe, byte_passages, decontamination, hard_negatives, language, lexical, line_templates, mixing,
                          personal_data, sharding, simhash, vector_search, word_passages)
from larkspur.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that favours small sources."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(docs.select("doc_id", "source"))


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that repeat."""
    cleaned = word_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"), words=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_template_lines(read_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return decontamination.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that repeat."""
    cleaned = byte_passages.remove_repeated_strings(read_table(spark, tables_dir, "documents"), length=200)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vector_search.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    of = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards with equal numbers of documents, equal texts together."""
    found = sharding.shard_documents(read_table(spark, tables_dir, "documents"), shards=16)
    return found.select(F.col("doc").alias("doc_id"), "size", F.coalesce("crc", F.lit(0)).alias("text_crc32"),
                        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical.top_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=20)


def training_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector has a wrong label, as in noisy training data."""
    vectors = read_table(spark, tables_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 100 == 0)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids, and the text that these stand for."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(read_table(spark, tables_dir, "documents"), tokenizer).withColumns(
        {"n_tokens": (F.octet_length("ids") / 4).cast("long"), "ids_sha256": F.sha2("ids", 256)})
    return bpe.decode(encoded, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
