"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.stored import stored


def _hook(links: DataFrame, upwards: bool) -> DataFrame:
    """Link nodes to the smallest node that their common neighbour ``u`` knows.

    ``upwards`` moves the neighbours above ``u`` and otherwise those below it.
    The smallest neighbour is an aggregate joined back to the links, so a node
    with very many neighbours is never gathered in one task.
    """
    both = links if not upwards else links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("least"))
    moved = both.where("v > u") if upwards else both
    out = moved.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return out if upwards else out.union(least.select("u", F.col("least").alias("v")))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node.

    ``links`` has two columns of node ids, in any order; null ids are ignored.
    Each pass links every node to smaller ones until all components are stars;
    the number of passes grows with the logarithm of their size. Every pass is
    written to the shared folder, so a lost executor repeats one pass at most.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        f"`{a}` is not null and `{b}` is not null and u <> v")
    links = stored(links.distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = state
        stars = _hook(links, upwards=True).where("u <> v").distinct()
        stars = _hook(stars, upwards=False).where("u <> v").distinct()
        links = stored(stars, "links")
