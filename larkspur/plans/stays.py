"""Customer stays on nodes as date ranges: which overlap, and what each node handled while they lasted.

A stay covers every day from its start to its end. Matching days to stays by
customer alone would compare everything a heavy customer ever did, so a stay is
first spread over the months it touches; the join then runs on customer and
month, and only dates within that month are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import month_start, parse_ymd_date
from larkspur.plans.sqltext import ymd_date
from larkspur.tables import read_table


def _stays(nodes: DataFrame) -> DataFrame:
    """Distinct stays with two real dates in order."""
    return (nodes.select("customer_id", "node_id", parse_ymd_date("start_date").alias("start"),
                         parse_ymd_date("end_date").alias("end"))
            .where(F.col("start") <= F.col("end")).distinct())


def _by_month(stays: DataFrame, days: DataFrame, day: str) -> DataFrame:
    """One row per stay and month that it touches, for the months in which ``days`` has a ``day``.

    These months are one row of at most 12 dates a year. However far an open
    stay or a single odd date reaches, it adds no empty months.
    """
    known = days.agg(F.collect_set(month_start(day)).alias("_months"))
    touched = F.filter("_months", lambda m: m.between(month_start("start"), F.col("end")))
    return stays.crossJoin(F.broadcast(known)).withColumn("month", F.explode(touched)).drop("_months")


def allocation_overlaps(nodes: DataFrame, corrections: DataFrame) -> DataFrame:
    """Pairs of different stays of one customer that share a day, over both tables; each pair once.

    The stay that starts first comes first (then the one that ends first, then
    the lower node, null lowest), so it must cover the other one's first day.
    """
    stays = _stays(nodes.select("customer_id", "node_id", "start_date", "end_date").unionByName(
        corrections.select("customer_id", "node_id", "start_date", "end_date")))

    def named(rows: DataFrame, prefix: str, *more: Column) -> DataFrame:
        return rows.select("customer_id", *more, *(F.col(c).alias(f"{prefix}_{c}") for c in ("node_id", "start", "end")))

    first = named(_by_month(stays, stays, "start"), "first", F.col("month"))
    second = named(stays, "second", month_start("start").alias("month"))
    order = lambda prefix: F.struct(*(F.col(f"{prefix}_{c}").alias(c) for c in ("start", "end", "node_id")))
    pairs = first.join(second, ["customer_id", "month"]).where(
        (F.col("first_end") >= F.col("second_start")) & (order("first") < order("second")))
    shared = F.datediff(F.least("first_end", "second_end"), "second_start") + 1
    return pairs.drop("month").withColumn("overlap_days", shared)


def node_monthly_load(nodes: DataFrame, txns: DataFrame) -> DataFrame:
    """Per node and month: transactions, customers and money, each transaction on its customer's node of that day.

    Of several stays covering a day, the one that started last counts, then the
    highest node. Days without a stay, or on a stay without a node, fall under a
    null node, so that the transactions add up to all dated ones. They are
    reduced to one row per customer and day before the join.
    """
    daily = (txns.select("customer_id", parse_ymd_date("txn_date").alias("day"), "txn_amount")
             .where(F.col("day").isNotNull()).groupBy("customer_id", "day")
             .agg(F.count("*").alias("txns"), F.sum("txn_amount").alias("amount"))
             .withColumn("month", month_start("day")))
    dated = txns.select(parse_ymd_date("txn_date").alias("day"))
    stays = _by_month(_stays(nodes), dated, "day")
    covering = daily.join(stays, (daily.customer_id == stays.customer_id) & (daily.month == stays.month)
                          & (F.col("start") <= F.col("day")) & (F.col("day") <= F.col("end")), "left")
    placed = covering.groupBy(daily.customer_id, "day", daily.month.alias("month_start"), "txns", "amount").agg(
        F.max_by("node_id", F.struct("start", "node_id")).alias("node_id"))
    per_customer = placed.groupBy("node_id", "month_start", "customer_id").agg(
        F.sum("txns").alias("txns"), F.sum("amount").alias("amount"))
    return per_customer.groupBy("node_id", "month_start").agg(
        F.sum("txns").alias("txns"), F.count("customer_id").alias("customers"), F.sum("amount").alias("total_amount"))


def bank_allocation_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocation_overlaps(read_table(spark, tables_dir, "customer_nodes"),
                               read_table(spark, tables_dir, "node_corrections"))


def bank_node_monthly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return node_monthly_load(read_table(spark, tables_dir, "customer_nodes"),
                             read_table(spark, tables_dir, "customer_transactions"))


# The same answers in DuckDB's dialect over the stored tables.

ALLOCATION_OVERLAPS_SQL = f"""
WITH s AS (
  SELECT DISTINCT customer_id, node_id, {ymd_date('start_date')} AS a, {ymd_date('end_date')} AS b
  FROM (SELECT customer_id, node_id, start_date, end_date FROM customer_nodes
        UNION ALL SELECT customer_id, node_id, start_date, end_date FROM node_corrections) u),
v AS (SELECT *, row_number() OVER (ORDER BY a, b, node_id NULLS FIRST, customer_id) AS place FROM s WHERE a <= b)
SELECT f.customer_id, f.node_id, f.a, f.b, g.node_id, g.a, g.b,
       CAST(date_diff('day', g.a, least(f.b, g.b)) + 1 AS INTEGER) AS overlap_days
FROM v f JOIN v g ON f.customer_id = g.customer_id AND f.place < g.place AND f.b >= g.a
"""

NODE_MONTHLY_LOAD_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS id, customer_id, {ymd_date('txn_date')} AS day, txn_amount
           FROM customer_transactions),
s AS (SELECT customer_id, node_id, {ymd_date('start_date')} AS a, {ymd_date('end_date')} AS b FROM customer_nodes),
p AS (SELECT t.*, s.node_id, row_number() OVER (PARTITION BY t.id ORDER BY s.a DESC NULLS LAST, s.node_id DESC NULLS LAST) AS rn
      FROM t LEFT JOIN s ON s.customer_id = t.customer_id AND t.day BETWEEN s.a AND s.b
      WHERE t.day IS NOT NULL)
SELECT node_id, CAST(date_trunc('month', day) AS DATE) AS month_start, COUNT(*) AS txns,
       COUNT(DISTINCT customer_id) AS customers, CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM p WHERE rn = 1 GROUP BY ALL
"""
