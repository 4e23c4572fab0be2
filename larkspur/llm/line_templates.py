"""Drop lines made from templates that recur across documents.

Lines are parsed down a tree of fixed depth: by their number of words, then by
their first words. Words with digits count as variable fields from the start.
Within a leaf of the tree, words are ranked by how many lines have them at the
same place. The most common words of a line are its template, and the rest are
variable fields, so what counts as a field doesn't depend on the number of
documents. A line whose template occurs in enough documents is boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.stored import stored

LEADING = 2
FIELD = "<*>"


#: What tells documents apart: the id, and a hash of the text where several share one or have none.
DOC = ("doc", "check")


def _document(id_col: str, text_col: str) -> list[Column]:
    return [F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("check")]


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, check, at, words, leaf) for every line that isn't blank."""
    # Hash each text before it is split into rows.
    texts = docs.select(*_document(id_col, text_col), F.split(text_col, "\n").alias("lines"))
    lines = texts.select(*DOC, F.posexplode("lines").alias("at", "line"))
    fields = F.regexp_replace("line", r"(?<!\S)[^\s0-9]*+[0-9]\S*+", FIELD)
    # Fields alone say nothing: text written without spaces is one word. Such lines only have their numbers masked.
    fields = F.when(fields.rlike(r"^\s*+(?:<\*>\s*+)++$"), F.regexp_replace("line", "[0-9]++", "0")).otherwise(fields)
    # Most lines have no digit, and looking for one is much cheaper than replacing.
    masked = F.when(F.col("line").rlike("[0-9]"), fields).otherwise(F.col("line"))
    lines = lines.select(*DOC, "at", F.btrim(masked, F.lit(" \t\r\f\x0b")).alias("line")).where("line != ''")
    return lines.select(*DOC, "at", F.split("line", r"\s+").alias("words")).withColumn(
        "leaf", F.xxhash64(F.size("words"), F.slice("words", 1, LEADING)))


def template_lines(docs: DataFrame, min_docs: int = 10, alike: float = 0.8,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, check, dropped) for every document with boilerplate; ``dropped`` lists line numbers from 0.

    ``doc`` is the document's id and ``check`` a hash of its text.
    """
    lines = _lines(docs, id_col, text_col)
    leaves = stored(lines.select(*DOC, "leaf").distinct().groupBy("leaf").count().where(F.col("count") >= min_docs).select("leaf"), "leaves")
    # Repeated rows count once.
    likely = stored(lines.join(leaves, "leaf").withColumn("line", F.xxhash64("words")).dropDuplicates([*DOC, "at", "line"]), "likely-lines")
    words = likely.select(*DOC, "at", "line", "leaf", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    # Rarer words can't be part of a template that enough documents have.
    usual = stored(words.groupBy("leaf", "place", "word").count().where(F.col("count") >= min_docs).select(
        "leaf", "place", "word", F.struct((-F.col("count")).alias("rank"), "place", F.xxhash64("word").alias("part")).alias("known")), "usual-words")
    fixed = F.ceil(F.round(alike * F.col("size"), 6)).cast("int")
    shapes = stored(words.join(usual, ["leaf", "place", "word"]).groupBy(*DOC, "at", "line", "leaf", "size")
                    .agg(F.sort_array(F.collect_list("known")).alias("known")).where(F.size("known") >= fixed)
                    .select(*DOC, "at", "leaf", F.xxhash64(F.slice("known", F.lit(1), fixed)).alias("template")), "templates")
    common = stored(shapes.select(*DOC, "leaf", "template").distinct().groupBy("leaf", "template").count()
                    .where(F.col("count") >= min_docs).select("leaf", "template"), "common-templates")
    return shapes.join(common, ["leaf", "template"]).groupBy(*DOC).agg(F.collect_set("at").alias("dropped"))


def drop_template_lines(docs: DataFrame, min_docs: int = 10, alike: float = 0.8,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines whose template occurs in at least ``min_docs`` documents.

    A template fixes a share of ``alike`` of a line's words, rounded up; blank
    lines stay. Returns ``doc_id, n_lines, n_removed, kept`` with one row per
    input row. A null text has no lines and stays null. Rows that are equal in id
    and text count as one document, also if they have no id. Other columns are
    ignored.
    """
    dropped = template_lines(docs, min_docs, alike, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_check"), F.split(text_col, "\n").alias("lines"))
    joined = rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("text_check") == F.col("check")), "left")
    others = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(others, lambda i: F.get("lines", i)))
    return joined.select("doc_id", F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), "lines", kept.alias("kept")).select(
        "doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_removed"), F.array_join("kept", "\n").alias("kept"))
