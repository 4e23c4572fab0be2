"""Blog post expressions: doubled hits, big-hitter flags, author ids and the most-read posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.expressions import concat_key, flag_above, flag_at_least
from larkspur.operators.ordering import top_k
from larkspur.tables import read_table

BIG_HITTER_LIMIT = 10000


def hits_doubled(posts: DataFrame) -> DataFrame:
    """Each post's hits times two, as an integer."""
    return posts.select("Id", (F.col("Hits") * 2).alias("hits_doubled"))


def big_hitters(posts: DataFrame, limit: int = BIG_HITTER_LIMIT) -> DataFrame:
    """Flag posts with strictly more than ``limit`` hits."""
    return posts.select("Id", "Hits", flag_above("Hits", limit).alias("Is_BigHitters"))


def big_hitters_at_least(posts: DataFrame, limit: int = BIG_HITTER_LIMIT) -> DataFrame:
    """Flag posts with ``limit`` hits or more."""
    return posts.select("Id", "Hits", flag_at_least("Hits", limit).alias("Is_BigHitters"))


def author_ids(posts: DataFrame) -> DataFrame:
    """``First_Last_Id``; null when a name part is null."""
    return posts.select("Id", concat_key(["First", "Last", "Id"]).alias("Author_ID"))


def top_hits(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-read posts, ranked by hits (nulls last), then id."""
    order = [F.col("Hits").desc_nulls_last(), F.col("Id").asc()]
    return top_k(posts.select("Id", "First", "Last", "Hits"), order, k)


def campaign_report(posts: DataFrame) -> DataFrame:
    """Per campaign and year of publication: posts, hits, the campaign's share of the hits, and the most-read post.

    Campaigns are compared without case and surrounding spaces; a post's hits are
    shared equally among its campaigns. A date that names no real day has a null year.
    """
    day = F.when(F.col("Published").rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date("Published", "M/d/yyyy"))
    names = F.array_distinct(F.filter(F.transform("Campaigns", lambda c: F.lower(F.trim(c))), lambda c: c != ""))
    shared = posts.select("Id", F.year(day).alias("year"), F.coalesce(F.col("Hits").cast("long"), F.lit(0)).alias("hits"), names.alias("names"))
    each = shared.select("Id", "year", "hits", (F.col("hits") / F.nullif(F.size("names"), F.lit(0))).alias("part"), F.explode("names").alias("campaign"))
    return each.groupBy("campaign", "year").agg(
        F.count("*").alias("posts"), F.sum("hits").alias("hits"), F.sum("part").alias("credited_hits"),
        F.max_by("Id", F.struct("hits", -F.col("Id"))).alias("best_post"))


def expressions(posts: DataFrame, limit: int = BIG_HITTER_LIMIT) -> DataFrame:
    """Doubled hits, both big-hitter flags and author ids, sorted by hits descending."""
    return (posts.select(
        "Id", "Hits",
        (F.col("Hits") * 2).alias("hits_doubled"),
        flag_above("Hits", limit).alias("Is_BigHitters"),
        flag_at_least("Hits", limit).alias("Is_BigHitters_ge"),
        concat_key(["First", "Last", "Id"]).alias("Author_ID"))
        .orderBy(F.col("Hits").desc_nulls_last()))


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "blog_posts")


def blog_campaign_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_report(_posts(spark, tables_dir))


def blog_hits_doubled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits_doubled(_posts(spark, tables_dir))


def blog_big_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return big_hitters(_posts(spark, tables_dir))


def blog_big_hitters_at_least(spark: SparkSession, tables_dir: str) -> DataFrame:
    return big_hitters_at_least(_posts(spark, tables_dir))


def blog_author_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_ids(_posts(spark, tables_dir))


def blog_top_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_hits(_posts(spark, tables_dir))


HITS_DOUBLED_SQL = "SELECT Id, CAST(Hits * 2 AS INTEGER) AS hits_doubled FROM blog_posts"

BIG_HITTERS_SQL = "SELECT Id, Hits, Hits > 10000 AS Is_BigHitters FROM blog_posts"

BIG_HITTERS_AT_LEAST_SQL = "SELECT Id, Hits, Hits >= 10000 AS Is_BigHitters FROM blog_posts"

AUTHOR_IDS_SQL = "SELECT Id, First || '_' || Last || '_' || CAST(Id AS VARCHAR) AS Author_ID FROM blog_posts"

TOP_HITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Hits DESC NULLS LAST, Id) AS INTEGER) AS rank,
       Id, First, Last, Hits
FROM blog_posts ORDER BY rank LIMIT 20
"""

CAMPAIGN_REPORT_SQL = """
WITH p AS (
  SELECT Id, COALESCE(Hits, 0) AS hits,
         CASE WHEN regexp_full_match(Published, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN year(try_strptime(Published, '%m/%d/%Y')) END AS year,
         list_distinct(list_filter(list_transform(Campaigns, lambda c: lower(trim(c))), lambda c: c <> '')) AS names
  FROM blog_posts),
e AS (SELECT Id, hits, year, hits / len(names) AS part, unnest(names) AS campaign FROM p)
SELECT campaign, CAST(year AS INTEGER) AS year, COUNT(*) AS posts, CAST(SUM(hits) AS BIGINT) AS hits, SUM(part) AS credited_hits,
       first(Id ORDER BY hits DESC, Id) AS best_post
FROM e GROUP BY ALL
"""
