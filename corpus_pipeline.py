"""Prepare a corpus for training: identify languages, drop near duplicates and benchmark passages, mix and shard.

Every stage takes the documents that the one before kept and returns a
DataFrame; ``run`` writes each result to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import decontamination, language, mixing, sharding, simhash
from larkspur.llm.numbering import numbered_by_slice
from larkspur.llm.stored import stored
from larkspur.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language: those without text or without a letter."""
    model = language.fit(docs)
    if not model.languages:  # nothing to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.labelled(docs.select(F.struct("*").alias("row"), "text"), model, keep=["row"])
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, words=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def _with_place(docs: DataFrame) -> DataFrame:
    """(row, place): every row of ``docs`` as a struct, and where it stands in the files it is read from.

    ``place`` has ``file`` and ``at`` and sorts rows as they were written. Rows
    that don't come straight from files are written first.
    """
    try:
        origin = docs.metadataColumn("_metadata")
        name = origin["file_path"]
        # Longer names come later: part-100000 follows part-99999.
        file = F.concat(F.lpad(F.length(name).cast("string"), 4, "0"), F.lit(" "), name)
        return docs.select(F.struct("*").alias("row"), F.struct(file.alias("file"), origin["row_index"].alias("at")).alias("place"))
    except AnalysisException:
        return _with_place(stored(docs, "documents"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in the order of the mix; nothing is dropped."""
    rows = _with_place(docs)
    # Only places and sources are scheduled; the texts join them in the end.
    order = mixing.mix(rows.select("place", F.col("row.source").alias("source")), id_col="place").select("place", "position")
    return rows.join(order, "place").orderBy("position").select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's shard and its slot there; within a shard, documents keep the order of the mix.

    Columns named shard or slot are replaced.
    """
    rows = _with_place(docs)
    shards = sharding.shard_documents(rows, shards=16, id_col="place", text_col="row.text").select(F.col("doc").alias("place"), "shard")
    slots = numbered_by_slice(shards, "shard", F.col("place.file"), ["place.at"], "slot")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return rows.join(slots, "place").select(*kept, "shard", "slot")


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
