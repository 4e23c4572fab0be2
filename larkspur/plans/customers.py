"""Bank customers over time: interest on their balances, scores, and one clean history of their nodes."""

from __future__ import annotations

from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import month_start, parse_ymd_date
from larkspur.functions.expressions import signed_amount
from larkspur.operators.aggregates import values_at_ranks
from larkspur.plans.sqltext import ymd_date
from larkspur.session import work_folder
from larkspur.tables import read_table

RATE = 0.06
FIGURES = {"last_txn_date": "recency_score", "txns": "frequency_score", "total_amount": "amount_score"}


def interest(txns: DataFrame, rate: float = RATE) -> DataFrame:
    """Per customer and month: interest earned and the closing balance, with daily interest on balances above 0.

    Transactions are first added up per customer and day. A balance grows by
    the same factor every day until the next one, so only days with transactions
    are gone through, and a month's interest follows from how long it lasts.
    """
    day = parse_ymd_date("txn_date")
    daily = (txns.select("customer_id", day.alias("day"), signed_amount(F.trim("txn_type"), "txn_amount").alias("amount"))
             .where(F.col("day").isNotNull()).groupBy("customer_id", "day").agg(F.sum("amount").alias("net")))
    last = F.broadcast(txns.agg(F.last_day(F.max(day)).alias("last")))
    factor = 1 + rate / 365
    grown = lambda balance, days: F.when(balance > 0, balance * F.pow(F.lit(factor), days)).otherwise(balance)

    # At most one entry per calendar day and customer.
    steps = daily.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("day", "net"))).alias("steps"))
    start = F.struct(F.lit(0.0).alias("balance"), F.col("steps")[0]["day"].alias("day"), F.array().cast("array<struct<day:date,balance:double>>").alias("done"))

    def add(state, step):
        balance = grown(state["balance"], F.datediff(step["day"], state["day"])) + step["net"]
        return F.struct(balance.alias("balance"), step["day"].alias("day"),
                        F.concat(state["done"], F.array(F.struct(step["day"].alias("day"), balance.alias("balance")))).alias("done"))

    balances = steps.select("customer_id", F.aggregate("steps", start, add, lambda state: state["done"]).alias("b"))
    until_next = F.transform("b", lambda s, i: F.struct(
        s["day"].alias("day"), s["balance"].alias("balance"),
        F.coalesce(F.get("b", i + 1)["day"], F.date_add("last", 1)).alias("next")))
    ranges = balances.crossJoin(last).select("customer_id", F.inline(until_next))
    months = ranges.withColumn("month", F.explode(F.sequence(month_start("day"), month_start(F.date_sub("next", 1)), F.expr("INTERVAL 1 MONTH"))))
    month_end = F.last_day("month")
    at = lambda date: grown(F.col("balance"), F.datediff(date, F.col("day")))
    until = F.least(F.col("next"), F.date_add(month_end, 1))
    return months.groupBy("customer_id", month_end.alias("month_end")).agg(
        F.sum(at(until) - at(F.greatest("day", "month"))).alias("interest"),
        F.max_by(at(until), "day").alias("closing_balance"))


def customer_scores(txns: DataFrame, parts: int = 5) -> DataFrame:
    """Per customer: last transaction, number and total, each with a score from 1 to ``parts``.

    A score says in which fifth of all customers the figure lies. The limits
    between them are the figures at four ranks, so customers are never put in
    order by one task. Equal figures get equal scores.
    """
    day = parse_ymd_date("txn_date")
    figures = txns.where(day.isNotNull()).groupBy("customer_id").agg(
        F.max(day).alias("last_txn_date"), F.count("*").alias("txns"), F.coalesce(F.sum("txn_amount"), F.lit(0)).alias("total_amount"))
    number = {c: F.unix_date(c).cast("long") if c == "last_txn_date" else F.col(c) for c in FIGURES}
    listed = figures.select(F.inline(F.array(*(F.struct(F.lit(c).alias("figure"), number[c].alias("value")) for c in FIGURES))))
    ranks = {f"limit{i}": (lambda n, i=i: F.floor((n * i + parts - 1) / parts)) for i in range(1, parts)}
    limits = values_at_ranks(listed, "figure", "value", ranks).select("figure", F.array(*ranks).alias("limits"))
    one_row = limits.agg(*(F.max(F.when(F.col("figure") == c, F.col("limits"))).alias(f"{c}_limits") for c in FIGURES))
    score = lambda c: (F.size(F.filter(f"{c}_limits", lambda limit: limit < number[c])) + 1).alias(FIGURES[c])
    return figures.crossJoin(F.broadcast(one_row)).select(*figures.columns, *map(score, FIGURES))


def _runs(stays: pa.Table) -> pa.Table:
    """One customer's runs of days on a node, from stays as (start, booked, node, end) with days as numbers."""
    rows = sorted(stays.to_pylist(), key=lambda r: r["start"])
    places = sorted({r["start"] for r in rows} | {r["end"] + 1 for r in rows})
    covering, runs, at = [], [], 0  # the stay that decides comes first in the heap
    for day, following in zip(places, [*places[1:], None], strict=True):
        while at < len(rows) and rows[at]["start"] == day:
            r = rows[at]
            heappush(covering, (-day, -r["booked"], r["node_id"] is None, -(r["node_id"] or 0), r["end"], r["node_id"]))
            at += 1
        while covering and covering[0][4] < day:
            heappop(covering)
        if covering:
            node = covering[0][5]
            if runs and runs[-1][0] == node and runs[-1][2] == day - 1:
                runs[-1][2] = following - 1
            else:
                runs.append([node, day, following - 1])
    node, first, last = zip(*runs, strict=True)
    return pa.table({"customer_id": pa.array([rows[0]["customer_id"]] * len(runs), pa.int64()), "node_id": pa.array(node, pa.int32()),
                     "first": pa.array(first, pa.int32()), "last": pa.array(last, pa.int32())})


def allocation_history(nodes: DataFrame, corrections: DataFrame, out_dir: str) -> DataFrame:
    """One history per customer with at most one node a day: customer_id, node_id, valid_from, valid_to.

    Where stays overlap, the one that started last counts, then one booked by
    hand, then the highest node. Rows without two real dates in order are written
    to ``{out_dir}/set_aside`` with the name of their table. Before a customer's
    stays meet in one task, those with the same start and node become one, so
    their number is bounded by that of calendar days and nodes.
    """
    every = nodes.withColumn("origin", F.lit("allocations")).unionByName(corrections.withColumn("origin", F.lit("corrections")))
    start, end = parse_ymd_date("start_date"), parse_ymd_date("end_date")
    good = F.coalesce(start <= end, F.lit(False))
    every.where(~good).write.parquet(f"{out_dir}/set_aside")
    stays = every.where(good).groupBy("customer_id", F.unix_date(start).alias("start"), (F.col("origin") == "corrections").cast("int").alias("booked"),
                                      "node_id").agg(F.max(F.unix_date(end)).alias("end"))
    runs = stays.groupBy("customer_id").applyInArrow(_runs, "customer_id long, node_id int, first int, last int")
    return runs.select("customer_id", "node_id", F.date_from_unix_date("first").alias("valid_from"), F.date_from_unix_date("last").alias("valid_to"))


def bank_interest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest(read_table(spark, tables_dir, "customer_transactions"))


def bank_customer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_scores(read_table(spark, tables_dir, "customer_transactions"))


def bank_allocation_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocation_history(read_table(spark, tables_dir, "customer_nodes"), read_table(spark, tables_dir, "node_corrections"),
                              work_folder(spark, "allocation-history"))


# The same answers in DuckDB's dialect over the stored tables.

INTEREST_SQL = f"""
WITH RECURSIVE t AS (
  SELECT customer_id, {ymd_date('txn_date')} AS day, SUM(COALESCE(CASE trim(txn_type) WHEN 'deposit' THEN txn_amount
         WHEN 'purchase' THEN -txn_amount WHEN 'withdrawal' THEN -txn_amount ELSE 0 END, 0)) AS net
  FROM customer_transactions GROUP BY ALL),
c AS (SELECT customer_id, MIN(day) AS first FROM t WHERE day IS NOT NULL GROUP BY customer_id),
days AS (SELECT CAST(unnest(generate_series(MIN(day), last_day(MAX(day)), INTERVAL 1 DAY)) AS DATE) AS day FROM t),
n AS (SELECT days.day, c.customer_id, CAST(COALESCE(t.net, 0) AS DOUBLE) AS net
      FROM days JOIN c ON days.day >= c.first LEFT JOIN t ON t.customer_id = c.customer_id AND t.day = days.day),
l AS (SELECT customer_id, list(struct_pack(d := day, net := net) ORDER BY day) AS steps FROM n GROUP BY customer_id),
r AS (SELECT customer_id, steps, 1 AS i, steps[1].net AS b FROM l
      UNION ALL SELECT customer_id, steps, i + 1, (CASE WHEN b > 0 THEN b * (1 + {RATE} / 365) ELSE b END) + steps[i + 1].net
      FROM r WHERE i < len(steps))
SELECT customer_id, last_day(steps[i].d) AS month_end, SUM(GREATEST(b, 0) * {RATE} / 365) AS interest,
       max_by(b + GREATEST(b, 0) * {RATE} / 365, i) AS closing_balance
FROM r GROUP BY ALL
"""

CUSTOMER_SCORES_SQL = f"""
WITH f AS (
  SELECT customer_id, MAX(day) AS last_txn_date, COUNT(*) AS txns, CAST(COALESCE(SUM(txn_amount), 0) AS BIGINT) AS total_amount
  FROM (SELECT customer_id, {ymd_date('txn_date')} AS day, txn_amount FROM customer_transactions) t
  WHERE day IS NOT NULL GROUP BY customer_id),
r AS (SELECT *, COUNT(*) OVER () AS n, rank() OVER (ORDER BY last_txn_date) - 1 AS a, rank() OVER (ORDER BY txns) - 1 AS b,
             rank() OVER (ORDER BY total_amount) - 1 AS c FROM f)
SELECT customer_id, last_txn_date, txns, total_amount, CAST(1 + 5 * a // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * b // n AS INTEGER) AS frequency_score, CAST(1 + 5 * c // n AS INTEGER) AS amount_score
FROM r
"""

ALLOCATION_HISTORY_SQL = f"""
WITH s AS (
  SELECT DISTINCT customer_id, node_id, booked, {ymd_date('start_date')} AS a, {ymd_date('end_date')} AS b
  FROM (SELECT customer_id, node_id, start_date, end_date, 0 AS booked FROM customer_nodes
        UNION ALL SELECT customer_id, node_id, start_date, end_date, 1 FROM node_corrections) u),
v AS (SELECT * FROM s WHERE a <= b),
p AS (SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS following
      FROM (SELECT customer_id, a AS day FROM v UNION SELECT customer_id, b + 1 FROM v) x),
w AS (SELECT p.customer_id, p.day, p.following, v.node_id
      FROM p JOIN v ON v.customer_id = p.customer_id AND p.day BETWEEN v.a AND v.b
      QUALIFY row_number() OVER (PARTITION BY p.customer_id, p.day ORDER BY v.a DESC, v.booked DESC, v.node_id DESC NULLS LAST) = 1),
g AS (SELECT *, lag(following) OVER o IS NOT DISTINCT FROM day AND lag(node_id) OVER o IS NOT DISTINCT FROM node_id AS goes_on
      FROM w WINDOW o AS (PARTITION BY customer_id ORDER BY day)),
r AS (SELECT *, COUNT(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY customer_id ORDER BY day) AS run FROM g)
SELECT customer_id, any_value(node_id) AS node_id, MIN(day) AS valid_from, MAX(following) - 1 AS valid_to FROM r GROUP BY customer_id, run
"""
