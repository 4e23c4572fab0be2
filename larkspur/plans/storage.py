"""How much storage the bank must provide if customers get as much as their balance.

Three rules are compared per month: the balance at the end of the month before,
the mean balance of the 30 days before the month, and the month's highest
balance. A balance only changes on days with transactions, so each one is kept
as a range of days instead of one row per customer and calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.dates import month_start, parse_ymd_date
from larkspur.functions.expressions import signed_amount
from larkspur.plans.sqltext import ymd_date
from larkspur.tables import read_table

AVERAGED_DAYS = 30


def storage_plan(txns: DataFrame) -> DataFrame:
    """Per month from the first to the last with a dated transaction: previous_close, average_30_days, month_peak.

    Each figure adds up all customers; one whose part is negative counts as 0.
    The window runs after the reduction to one row per customer and day.
    """
    daily = (txns.select("customer_id", parse_ymd_date("txn_date").alias("day"),
                         signed_amount(F.trim("txn_type"), "txn_amount").alias("amount"))
             .where(F.col("day").isNotNull()).groupBy("customer_id", "day").agg(F.sum("amount").alias("net")))
    day = parse_ymd_date("txn_date")
    span = txns.agg(month_start(F.min(day)).alias("first"), F.last_day(F.max(day)).alias("last")).where("last IS NOT NULL")
    so_far = Window.partitionBy("customer_id").orderBy("day")
    ranges = daily.crossJoin(F.broadcast(span)).select(
        "customer_id", "day", "last", F.coalesce(F.sum("net").over(so_far), F.lit(0)).alias("balance"),
        F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), F.col("last")).alias("until"))

    # A month that a range covers together with the 30 days before it has one balance in all figures. There
    # may be very many such months, so a range only notes where they begin and what follows them.
    ranges = ranges.withColumns({"steady": month_start(F.add_months(F.date_add("day", AVERAGED_DAYS - 1), 1)),
                                 "after": month_start(F.date_add("until", 1)),
                                 "final": month_start(F.least(F.date_add("until", AVERAGED_DAYS), F.col("last")))})
    kept = F.greatest("balance", F.lit(0))
    steps = F.array(*(F.struct(F.col(month).alias("month_start"), step.alias("step")) for month, step in (("steady", kept), ("after", -kept))))
    steady = ranges.where("steady < after").select(F.inline(steps)).groupBy("month_start").agg(F.sum("step").alias("step"))

    months = lambda start, end: F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
    first = month_start("day")
    other = F.when(F.col("steady") < F.col("after"), F.concat(months(first, F.add_months("steady", -1)), months(F.col("after"), F.col("final")))
                   ).otherwise(months(first, F.col("final")))
    before = F.date_sub("month_start", 1)
    averaged = F.datediff(F.least(F.col("until"), before),
                          F.greatest(F.col("day"), F.date_sub("month_start", AVERAGED_DAYS))) + 1
    per_customer = ranges.withColumn("month_start", F.explode(other)).groupBy("customer_id", "month_start").agg(
        F.max(F.when(before.between(F.col("day"), F.col("until")), F.col("balance"))).alias("close"),
        F.sum(F.col("balance") * F.greatest(averaged, F.lit(0))).alias("balance_days"),
        F.max(F.when(F.col("until") >= F.col("month_start"), F.col("balance"))).alias("peak"))
    total = lambda c: F.sum(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0))).alias(c)
    changing = per_customer.groupBy("month_start").agg(total("close"), total("balance_days"), total("peak"))

    # One row per calendar month.
    calendar = span.select(F.explode(F.sequence("first", month_start("last"), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    together = calendar.join(changing, "month_start", "left").join(steady, "month_start", "left").fillna(0)
    same = F.sum("step").over(Window.orderBy("month_start"))
    return together.select("month_start", (F.col("close") + same).alias("previous_close"),
                           ((F.col("balance_days") + AVERAGED_DAYS * same) / AVERAGED_DAYS).alias("average_30_days"),
                           (F.col("peak") + same).alias("month_peak"))


def bank_storage_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage_plan(read_table(spark, tables_dir, "customer_transactions"))


# The same answer in DuckDB's dialect, from a row per customer and calendar day.
STORAGE_PLAN_SQL = f"""
WITH d AS (
  SELECT customer_id, {ymd_date('txn_date')} AS day,
         CASE trim(txn_type) WHEN 'deposit' THEN txn_amount WHEN 'purchase' THEN -txn_amount
              WHEN 'withdrawal' THEN -txn_amount END AS amount
  FROM customer_transactions),
n AS (SELECT customer_id, day, SUM(COALESCE(amount, 0)) AS net FROM d WHERE day IS NOT NULL GROUP BY ALL),
span AS (SELECT date_trunc('month', MIN(day)) AS lo, last_day(MAX(day)) AS hi FROM n),
days AS (SELECT CAST(unnest(generate_series(CAST(lo - INTERVAL 30 DAY AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
         FROM span),
months AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m FROM span),
b AS (SELECT c.customer_id, days.day, SUM(COALESCE(n.net, 0)) OVER (PARTITION BY c.customer_id ORDER BY days.day) AS balance
      FROM (SELECT DISTINCT customer_id FROM n) c CROSS JOIN days
      LEFT JOIN n ON n.customer_id = c.customer_id AND n.day = days.day),
p AS (SELECT b.customer_id, m, MAX(balance) FILTER (WHERE day = m - 1) AS closed,
             SUM(balance) FILTER (WHERE day < m) AS balance_days, MAX(balance) FILTER (WHERE day >= m) AS peak
      FROM b JOIN months ON b.day BETWEEN m - 30 AND last_day(m) GROUP BY ALL)
SELECT m AS month_start, CAST(SUM(GREATEST(closed, 0)) AS BIGINT) AS previous_close,
       CAST(SUM(GREATEST(balance_days, 0)) AS DOUBLE) / 30 AS average_30_days,
       CAST(SUM(GREATEST(peak, 0)) AS BIGINT) AS month_peak
FROM p GROUP BY m
"""
