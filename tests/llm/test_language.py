"""Held-out accuracy of language identification, and rows without language."""

from __future__ import annotations

from pyspark.sql import functions as F

from larkspur.llm.language import fit, identify
from larkspur.tables import read_table
from tests.conftest import tables_dir


def test_held_out_accuracy(spark):
    docs = read_table(spark, tables_dir("sf0.01"), "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.where(~held_out))
    named = identify(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, rows = named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 150 and right > 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 0.5), (2, "le chat et le chien", "fr", 0.5), (3, None, "en", 0.1), (4, "12 34 !", None, 0.1),
            (5, "", "fr", 0.0), (None, "the dog", None, None), (2, "le chat et le chien", "fr", 0.5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = sorted((r.doc_id or 0, r.lang_pred) for r in identify(df, fit(df)).collect())
    assert got == [(0, "en"), (1, "en"), (2, "fr"), (2, "fr"), (3, "und"), (4, "und"), (5, "und")]
    assert identify(df.limit(0), fit(df.limit(0))).count() == 0
    assert {r.lang_pred for r in identify(df, fit(df.limit(0))).collect()} == {"und"}
