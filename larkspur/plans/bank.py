"""Bank analytics over node allocations and transactions.

``nodes`` is the allocation table (customer_id, region_id, node_id, start_date,
end_date; dates as received text, ``9999-12-31`` marking the open allocation)
and ``txns`` the transaction table (customer_id, txn_date, txn_type,
txn_amount). Text is trimmed before it is compared or parsed; malformed dates
become null rather than failing the job.

Scale notes. Every grouping below is a built-in aggregate, so Spark combines
rows inside each map task before shuffling: a customer holding a third of all
transactions reaches the reducers as one partial row per task and month, not
as a third of the table. The only window (closing balances) runs after that
reduction, over at most one row per customer and month.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.dates import days_between, month_start, parse_ymd_date
from larkspur.functions.expressions import ratio_half_up, signed_amount
from larkspur.operators.aggregates import approx_quantiles, distinct_count_with_null, exact_percentiles, ranked_quantiles
from larkspur.operators.ordering import preview_rows
from larkspur.plans.sqltext import half_up, ymd_date
from larkspur.tables import read_table

OPEN_END = "9999-12-31"
TXN_TYPES = ("deposit", "purchase", "withdrawal")


# --------------------------------------------------------------------------
# Allocations
# --------------------------------------------------------------------------

def unique_nodes(nodes: DataFrame) -> DataFrame:
    """Distinct node ids, null counting as one value; one row ``unique_nodes``."""
    return nodes.agg(distinct_count_with_null("node_id").alias("unique_nodes"))


def allocations_per_region(nodes: DataFrame) -> DataFrame:
    """Allocation rows that have a node, per region (null region a group)."""
    return nodes.groupBy("region_id").agg(F.count("node_id").alias("allocations"))


def nodes_per_region(nodes: DataFrame) -> DataFrame:
    """Distinct non-null nodes per region."""
    return nodes.groupBy("region_id").agg(F.count_distinct("node_id").alias("nodes"))


def customers_per_region(nodes: DataFrame) -> DataFrame:
    """Distinct customers per region, ordered by region (null first)."""
    return (nodes.groupBy("region_id")
            .agg(F.count_distinct("customer_id").alias("num_customers_per_region"))
            .orderBy(F.col("region_id").asc_nulls_first()))


def _closed_allocations(nodes: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct closed allocations with trimmed date texts and their length in days."""
    keyed = nodes.select(
        *extra_keys, "customer_id", "node_id",
        F.trim("start_date").alias("start_date"),
        F.trim("end_date").alias("end_date"))
    closed = keyed.where(F.col("end_date") != OPEN_END).distinct()
    return closed.withColumn(
        "num_days",
        days_between(parse_ymd_date("end_date"), parse_ymd_date("start_date")).cast("int"))


def allocation_days(nodes: DataFrame) -> DataFrame:
    """Length in days of each distinct closed allocation, ordered by customer and node."""
    return (_closed_allocations(nodes)
            .orderBy("customer_id", "node_id", "start_date", "end_date"))


def _node_stay_sums(closed: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Total days per key, return visits added up; keys with no known length are dropped."""
    return (closed.groupBy(*keys)
            .agg(F.sum("num_days").alias("sum_days"))
            .where(F.col("sum_days").isNotNull()))


def avg_reallocation_days(nodes: DataFrame) -> DataFrame:
    """Mean total days a customer stays on a node, rounded half up to two places."""
    sums = _node_stay_sums(_closed_allocations(nodes), ("customer_id", "node_id"))
    return sums.agg(
        ratio_half_up(F.sum("sum_days"), F.count("sum_days"), 2).alias("avg_reallocation_days"))


def quantiles_of_average(nodes: DataFrame, rel_error: float = 0.1) -> DataFrame:
    """0.8 and 0.95 quantiles of the one-row average, with the given rank error."""
    q = approx_quantiles("avg_reallocation_days", (0.8, 0.95), rel_error)
    return (avg_reallocation_days(nodes).agg(q.alias("q"))
            .select(F.col("q")[0].alias("q80"), F.col("q")[1].alias("q95")))


def reallocation_percentiles(nodes: DataFrame) -> DataFrame:
    """Exact median, 80th and 95th percentile of per-customer, per-node stay totals per region."""
    sums = _node_stay_sums(_closed_allocations(nodes, ("region_id",)),
                           ("region_id", "customer_id", "node_id"))
    p = exact_percentiles("sum_days", (0.5, 0.8, 0.95))
    return (sums.groupBy("region_id").agg(p.alias("p"))
            .select("region_id",
                    F.col("p")[0].alias("p50"), F.col("p")[1].alias("p80"),
                    F.col("p")[2].alias("p95")))


def customer_current_node(nodes: DataFrame) -> DataFrame:
    """Each customer's open allocation: latest start, then highest node, then highest region."""
    open_rows = (nodes.where(F.trim("end_date") == OPEN_END)
                 .select("customer_id", "region_id", "node_id",
                         parse_ymd_date("start_date").alias("start_date")))
    # Struct comparison puts null fields first, so nulls rank lowest in max_by.
    pick = F.max_by(F.struct("region_id", "node_id", "start_date"),
                    F.struct("start_date", "node_id", "region_id"))
    return (open_rows.groupBy("customer_id").agg(pick.alias("r"))
            .select("customer_id", "r.region_id", "r.node_id", "r.start_date"))


def region_summary(regions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per named region: allocation rows, distinct nodes and customers, with the name.

    Allocations are reduced to one row per region before the join, so the
    join's inputs are both bounded by the number of regions.
    """
    per_region = (nodes.where(F.col("region_id").isNotNull())
                  .groupBy("region_id")
                  .agg(F.count("node_id").alias("allocations"),
                       F.count_distinct("node_id").alias("nodes"),
                       F.count_distinct("customer_id").alias("customers")))
    named = regions.select("region_id", F.rtrim("region_name").alias("region_name"))
    joined = named.join(per_region, "region_id", "left")
    return joined.select(
        "region_id", "region_name",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("allocations", "nodes", "customers")])


# --------------------------------------------------------------------------
# Transactions
# --------------------------------------------------------------------------

def _typed(txns: DataFrame) -> DataFrame:
    return txns.withColumn("txn_type", F.trim("txn_type"))


def txn_type_totals(txns: DataFrame) -> DataFrame:
    """Per trimmed type: distinct count of the type itself (1, or 0 for null) and total amount.

    ``count(DISTINCT txn_type)`` grouped by ``txn_type`` is 1 for a non-null
    group and 0 for the null one; computing it as that indicator keeps the
    plan to one partially aggregated shuffle instead of a distinct expansion.
    """
    return (_typed(txns).groupBy("txn_type")
            .agg(F.max(F.col("txn_type").isNotNull().cast("bigint")).alias("unique_count"),
                 F.sum("txn_amount").alias("total_amount")))


def txn_type_summary(txns: DataFrame) -> DataFrame:
    """Per trimmed type: number of rows and total amount."""
    return (_typed(txns).groupBy("txn_type")
            .agg(F.count(F.lit(1)).alias("num_txns"), F.sum("txn_amount").alias("total_amount")))


def _deposits(txns: DataFrame) -> DataFrame:
    return txns.where(F.trim("txn_type") == "deposit")


def deposit_totals(txns: DataFrame) -> DataFrame:
    """Deposit rows with a customer and their total amount (rows, not distinct customers)."""
    return _deposits(txns).agg(F.count("customer_id").alias("deposit_customer_count"),
                               F.sum("txn_amount").alias("total_deposit_txn_amount"))


def deposit_averages(txns: DataFrame) -> DataFrame:
    """Mean deposit count and mean deposit total per depositing customer, two places."""
    per_customer = (_deposits(txns).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.coalesce(F.sum("txn_amount"), F.lit(0).cast("bigint")).alias("amount")))
    return per_customer.agg(
        ratio_half_up(F.sum("n"), F.count(F.lit(1)), 2).alias("avg_deposit_count"),
        ratio_half_up(F.sum("amount"), F.count(F.lit(1)), 2).alias("avg_deposit_amount"))


def _dated(txns: DataFrame) -> DataFrame:
    """Trimmed type and the parsed transaction date (null when malformed)."""
    return txns.select("customer_id", F.trim("txn_type").alias("txn_type"), "txn_amount",
                       parse_ymd_date("txn_date").alias("txn_day"))


def monthly_activity(txns: DataFrame) -> DataFrame:
    """Per customer, type and month: row count, kept when deposits > 1 or purchases or withdrawals = 1."""
    dated = _dated(txns).select("customer_id", "txn_type",
                                F.month("txn_day").alias("txn_month"),
                                F.year("txn_day").alias("txn_year"))
    counted = (dated.groupBy("customer_id", "txn_type", "txn_month", "txn_year")
               .agg(F.count(F.lit(1)).alias("num_txn")))
    keep = (((F.col("txn_type") == "deposit") & (F.col("num_txn") > 1))
            | ((F.col("txn_type") == "purchase") & (F.col("num_txn") == 1))
            | ((F.col("txn_type") == "withdrawal") & (F.col("num_txn") == 1)))
    return counted.where(keep)


def active_customer_count(txns: DataFrame) -> DataFrame:
    """Distinct customers with at least one kept group in the monthly activity."""
    return monthly_activity(txns).agg(F.count_distinct("customer_id").alias("active_customers"))


def monthly_active_customers(txns: DataFrame, at_least: bool = False) -> DataFrame:
    """Per month: customers with more than one deposit and one purchase or one withdrawal.

    With ``at_least`` the purchase and withdrawal tests become "one or more".
    """
    dated = _dated(txns).where(F.col("txn_day").isNotNull())
    per_customer = (dated.groupBy("customer_id",
                                  F.year("txn_day").alias("txn_year"),
                                  F.month("txn_day").alias("txn_month"))
                    .agg(F.count_if(F.col("txn_type") == "deposit").alias("d"),
                         F.count_if(F.col("txn_type") == "purchase").alias("p"),
                         F.count_if(F.col("txn_type") == "withdrawal").alias("w")))
    if at_least:
        other = (F.col("p") >= 1) | (F.col("w") >= 1)
    else:
        other = (F.col("p") == 1) | (F.col("w") == 1)
    qualifies = (F.col("d") > 1) & other
    return (per_customer.groupBy("txn_year", "txn_month")
            .agg(F.count_if(qualifies).alias("customers")))


def customer_monthly_summary(txns: DataFrame) -> DataFrame:
    """Per customer and month: counts and amounts of each type and the net change."""
    dated = (_dated(txns).where(F.col("txn_day").isNotNull()
                                & F.col("txn_type").isin(*TXN_TYPES))
             .withColumn("month_start", month_start("txn_day")))
    aggs = []
    for t in TXN_TYPES:
        is_t = F.col("txn_type") == t
        aggs.append(F.count_if(is_t).alias(f"{t}_count"))
        aggs.append(F.coalesce(F.sum(F.when(is_t, F.col("txn_amount"))),
                               F.lit(0).cast("bigint")).alias(f"{t}_amount"))
    summary = dated.groupBy("customer_id", "month_start").agg(*aggs)
    return summary.withColumn(
        "net_change", F.col("deposit_amount") - F.col("purchase_amount") - F.col("withdrawal_amount"))


def allocation_breaks(nodes: DataFrame) -> DataFrame:
    """Closed allocations that no allocation of the same customer follows the next day.

    Stays are meant to follow each other (the next starts the day after the
    previous ends); this lists each distinct closed stay with a valid end
    whose customer has no stay starting on the following day. An anti-join
    on (customer_id, day) rather than a per-customer window: the composite
    key spreads a customer with many stays across partitions.
    """
    stays = nodes.select("customer_id", "node_id",
                         parse_ymd_date("start_date").alias("start_date"),
                         F.trim("end_date").alias("end_text"))
    closed = (stays.where(F.col("end_text") != OPEN_END)
              .select("customer_id", "node_id", "start_date",
                      parse_ymd_date("end_text").alias("end_date"))
              .where(F.col("end_date").isNotNull())
              .distinct())
    starts = (stays.where(F.col("start_date").isNotNull())
              .select(F.col("customer_id").alias("next_customer"),
                      F.col("start_date").alias("next_start")).distinct())
    followed = ((F.col("customer_id") == F.col("next_customer"))
                & (F.date_add(F.col("end_date"), 1) == F.col("next_start")))
    return closed.join(starts, followed, "left_anti")


def _last_month(txns: DataFrame) -> DataFrame:
    """One row: the first day of the latest month with a valid transaction date.

    A partially aggregated maximum over one column; it is broadcast wherever
    it is used, its size being one row.
    """
    return (_dated(txns).where(F.col("txn_day").isNotNull())
            .agg(F.max(month_start("txn_day")).alias("last_month")))


def closing_balance(txns: DataFrame) -> DataFrame:
    """Each customer's balance at every month end, first dated month to the table's last.

    1. Reduce to one signed net amount per (customer, month) - partial
       aggregation absorbs hot customers.
    2. Running sum per customer over its months (a window over the reduced
       rows), with the month of the customer's next activity.
    3. Spread each balance over the empty months up to that next activity
       (or the table's last month) with ``sequence`` + ``explode``: no join
       against a calendar, no second pass over the transactions.
    """
    dated = (_dated(txns).where(F.col("txn_day").isNotNull())
             .select("customer_id", month_start("txn_day").alias("month"),
                     signed_amount("txn_type", "txn_amount").alias("amount")))
    monthly = dated.groupBy("customer_id", "month").agg(F.sum("amount").alias("net"))
    last = F.broadcast(_last_month(txns))
    w = Window.partitionBy("customer_id").orderBy("month")
    running = monthly.select(
        "customer_id", "month",
        F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("closing_balance"),
        F.lead("month").over(w).alias("next_month"))
    spans = running.crossJoin(last).select(
        "customer_id", "closing_balance",
        F.explode(F.sequence(
            F.col("month"),
            F.coalesce(F.add_months("next_month", -1), F.col("last_month")),
            F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return spans.select("customer_id", F.last_day("m").alias("month_end"),
                        F.col("closing_balance").cast("bigint").alias("closing_balance"))


def negative_balance_months(txns: DataFrame) -> DataFrame:
    """Customer months that close below zero."""
    return closing_balance(txns).where(F.col("closing_balance") < 0)


def region_month_end_balance(nodes: DataFrame, txns: DataFrame) -> DataFrame:
    """Per region and month end: customers and their total closing balance.

    A customer-month belongs to the region of the allocation that covers the
    month end (the latest-starting one if several do, then the highest
    region, null lowest); months no allocation covers fall under a null
    region. Rather than a range join (every stay of
    a customer against every month of that customer, quadratic for a heavy
    customer), each stay is exploded into the month ends it covers, capped at
    the table's last month, and joined on (customer_id, month_end): the rows
    produced are bounded by months covered, and the composite key spreads a
    heavy customer over its months.
    """
    balances = closing_balance(txns)
    last = F.broadcast(_last_month(txns).select(F.last_day("last_month").alias("last_end")))
    stays = (nodes.select("customer_id", "region_id",
                          parse_ymd_date("start_date").alias("start"),
                          F.when(F.trim("end_date") == OPEN_END, F.lit(None).cast("date"))
                          .otherwise(parse_ymd_date("end_date")).alias("end"),
                          (F.trim("end_date") == OPEN_END).alias("open"))
             .where(F.col("start").isNotNull() & (F.col("open") | F.col("end").isNotNull()))
             .dropDuplicates(["customer_id", "region_id", "start", "end", "open"]))
    stop = F.least(F.coalesce(F.col("end"), F.col("last_end")), F.col("last_end"))
    first_month, last_month = F.trunc("start", "month"), F.trunc(stop, "month")
    months = F.when(first_month <= last_month,
                    F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")))
    covered = (stays.crossJoin(last)
               .select("customer_id", "region_id", "start", stop.alias("stop"),
                       F.explode(months).alias("m"))
               .select("customer_id", "region_id", "start", "stop",
                       F.last_day("m").alias("month_end"))
               .where((F.col("month_end") >= F.col("start")) & (F.col("month_end") <= F.col("stop"))))
    # Struct ordering puts a null region below any region on equal starts.
    chosen = (covered.groupBy("customer_id", "month_end")
              .agg(F.max_by("region_id", F.struct("start", "region_id")).alias("region_id")))
    placed = balances.join(chosen, ["customer_id", "month_end"], "left")
    return (placed.groupBy("region_id", "month_end")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("closing_balance").alias("total_balance")))


def txns_preview(txns: DataFrame, n: int = 5) -> DataFrame:
    """A first look: ``n`` rows, text without surrounding spaces and null if nothing remains."""
    clean = lambda c: F.nullif(F.trim(c), F.lit("")).alias(c)
    return preview_rows(txns.select("customer_id", clean("txn_date"), clean("txn_type"), "txn_amount"), n)


def txn_amount_quantiles_approx(txns: DataFrame) -> DataFrame:
    """The 0.8 and 0.95 quantiles of amounts per known type, each the amount at the nearest rank."""
    typed = _typed(txns).where(F.col("txn_type").isin(*TXN_TYPES))
    return ranked_quantiles(typed, "txn_type", "txn_amount", {"q80": 0.8, "q95": 0.95})


def classify_transactions(txns: DataFrame) -> DataFrame:
    """Every row with ``reason``: the first failed check, or null when the row is valid.

    Checks run in order: ``bad_date`` (not a real year-month-day), ``bad_type``
    (not deposit, purchase or withdrawal once trimmed), ``null_amount``.
    """
    day = parse_ymd_date("txn_date")
    typ = F.trim("txn_type")
    reason = (F.when(day.isNull(), F.lit("bad_date"))
              .when(typ.isNull() | ~typ.isin(*TXN_TYPES), F.lit("bad_type"))
              .when(F.col("txn_amount").isNull(), F.lit("null_amount")))
    return txns.withColumn("reason", reason)


def split_transactions(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows trimmed and typed, quarantined rows as received with their reason)."""
    classified = classify_transactions(txns)
    valid = (classified.where(F.col("reason").isNull())
             .select("customer_id", parse_ymd_date("txn_date").alias("txn_date"),
                     F.trim("txn_type").alias("txn_type"), "txn_amount"))
    quarantine = (classified.where(F.col("reason").isNotNull())
                  .select("customer_id", "txn_date", "txn_type", "txn_amount", "reason"))
    return valid, quarantine


def validate_transactions(spark: SparkSession, txns: DataFrame, valid_path: str,
                          quarantine_path: str) -> DataFrame:
    """Write valid rows and quarantined rows as Parquet tables; return the quarantine.

    The two writes are independent Spark jobs and run concurrently.
    """
    valid, quarantine = split_transactions(txns)
    with ThreadPoolExecutor(max_workers=2) as pool:
        writes = [pool.submit(valid.write.parquet, valid_path),
                  pool.submit(quarantine.write.parquet, quarantine_path)]
        for future in writes:
            future.result()
    return spark.read.parquet(quarantine_path)


# --------------------------------------------------------------------------
# Entry points over a folder of stored tables
# --------------------------------------------------------------------------

def _nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_nodes")


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_transactions")


def bank_unique_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_nodes(_nodes(spark, tables_dir))


def bank_allocations_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations_per_region(_nodes(spark, tables_dir))


def bank_nodes_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nodes_per_region(_nodes(spark, tables_dir))


def bank_customers_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_per_region(_nodes(spark, tables_dir))


def bank_allocation_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocation_days(_nodes(spark, tables_dir))


def bank_avg_reallocation_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_reallocation_days(_nodes(spark, tables_dir))


def bank_quantiles_of_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantiles_of_average(_nodes(spark, tables_dir))


def bank_reallocation_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reallocation_percentiles(_nodes(spark, tables_dir))


def bank_customer_current_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_current_node(_nodes(spark, tables_dir))


def bank_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_summary(read_table(spark, tables_dir, "bank_regions"), _nodes(spark, tables_dir))


def bank_txn_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return txn_type_totals(_txns(spark, tables_dir))


def bank_txn_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return txn_type_summary(_txns(spark, tables_dir))


def bank_deposit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deposit_totals(_txns(spark, tables_dir))


def bank_deposit_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deposit_averages(_txns(spark, tables_dir))


def bank_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_activity(_txns(spark, tables_dir))


def bank_active_customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_customer_count(_txns(spark, tables_dir))


def bank_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_active_customers(_txns(spark, tables_dir))


def bank_closing_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closing_balance(_txns(spark, tables_dir))


def bank_negative_balance_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_balance_months(_txns(spark, tables_dir))


def bank_customer_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_monthly_summary(_txns(spark, tables_dir))


def bank_txns_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return txns_preview(_txns(spark, tables_dir))


def bank_txn_amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return txn_amount_quantiles_approx(_txns(spark, tables_dir))


def bank_region_month_end_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_month_end_balance(_nodes(spark, tables_dir), _txns(spark, tables_dir))


def bank_allocation_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocation_breaks(_nodes(spark, tables_dir))


def bank_txn_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the stored transactions into two tables under the shared folder."""
    from larkspur.session import work_folder

    out = work_folder(spark, "txn_validation")
    return validate_transactions(spark, _txns(spark, tables_dir),
                                 f"{out}/valid", f"{out}/quarantine")


# --------------------------------------------------------------------------
# The same answers in DuckDB's dialect over the stored tables
# --------------------------------------------------------------------------

_CLOSED_DAYS_SQL = f"""
SELECT customer_id, node_id, start_date, end_date,
       CAST(date_diff('day', {ymd_date('start_date')}, {ymd_date('end_date')}) AS INTEGER) AS num_days
FROM (SELECT DISTINCT customer_id, node_id, trim(start_date) AS start_date, trim(end_date) AS end_date
      FROM customer_nodes WHERE trim(end_date) <> '{OPEN_END}') c
"""

UNIQUE_NODES_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS unique_nodes FROM (SELECT DISTINCT node_id FROM customer_nodes) d
"""

ALLOCATIONS_PER_REGION_SQL = """
SELECT region_id, COUNT(node_id) AS allocations FROM customer_nodes GROUP BY region_id
"""

NODES_PER_REGION_SQL = """
SELECT region_id, COUNT(DISTINCT node_id) AS nodes FROM customer_nodes GROUP BY region_id
"""

CUSTOMERS_PER_REGION_SQL = """
SELECT region_id, COUNT(DISTINCT customer_id) AS num_customers_per_region
FROM customer_nodes GROUP BY region_id ORDER BY region_id NULLS FIRST
"""

ALLOCATION_DAYS_SQL = _CLOSED_DAYS_SQL + " ORDER BY customer_id, node_id NULLS FIRST"

AVG_REALLOCATION_DAYS_SQL = f"""
WITH sums AS (
  SELECT customer_id, node_id, SUM(num_days) AS s FROM ({_CLOSED_DAYS_SQL}) d
  GROUP BY customer_id, node_id HAVING SUM(num_days) IS NOT NULL)
SELECT {half_up('SUM(s)', 'COUNT(*)')} AS avg_reallocation_days FROM sums
"""

QUANTILES_OF_AVERAGE_SQL = f"""
SELECT CAST(quantile_disc(avg_reallocation_days, 0.8) AS DOUBLE) AS q80,
       CAST(quantile_disc(avg_reallocation_days, 0.95) AS DOUBLE) AS q95
FROM ({AVG_REALLOCATION_DAYS_SQL}) a
"""

REALLOCATION_PERCENTILES_SQL = f"""
WITH closed AS (
  SELECT region_id, customer_id, node_id,
         date_diff('day', {ymd_date('start_date')}, {ymd_date('end_date')}) AS num_days
  FROM (SELECT DISTINCT region_id, customer_id, node_id, trim(start_date) AS start_date,
               trim(end_date) AS end_date
        FROM customer_nodes WHERE trim(end_date) <> '{OPEN_END}') c),
sums AS (
  SELECT region_id, customer_id, node_id, SUM(num_days) AS s FROM closed
  GROUP BY region_id, customer_id, node_id HAVING SUM(num_days) IS NOT NULL)
SELECT region_id,
       CAST(quantile_cont(s, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(s, 0.8) AS DOUBLE) AS p80,
       CAST(quantile_cont(s, 0.95) AS DOUBLE) AS p95
FROM sums GROUP BY region_id
"""

CUSTOMER_CURRENT_NODE_SQL = f"""
SELECT customer_id, region_id, node_id, start_date FROM (
  SELECT customer_id, region_id, node_id, {ymd_date('start_date')} AS start_date,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY {ymd_date('start_date')} DESC NULLS LAST,
                                     node_id DESC NULLS LAST, region_id DESC NULLS LAST) AS rn
  FROM customer_nodes WHERE trim(end_date) = '{OPEN_END}') o
WHERE rn = 1
"""

REGION_SUMMARY_SQL = """
SELECT r.region_id, rtrim(r.region_name) AS region_name,
       COALESCE(COUNT(n.node_id), 0) AS allocations,
       COALESCE(COUNT(DISTINCT n.node_id), 0) AS nodes,
       COALESCE(COUNT(DISTINCT n.customer_id), 0) AS customers
FROM bank_regions r LEFT JOIN customer_nodes n ON n.region_id = r.region_id
GROUP BY r.region_id, r.region_name
"""

TXN_TYPE_TOTALS_SQL = """
SELECT trim(txn_type) AS txn_type, COUNT(DISTINCT trim(txn_type)) AS unique_count,
       CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM customer_transactions GROUP BY trim(txn_type)
"""

TXN_TYPE_SUMMARY_SQL = """
SELECT trim(txn_type) AS txn_type, COUNT(*) AS num_txns, CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM customer_transactions GROUP BY trim(txn_type)
"""

DEPOSIT_TOTALS_SQL = """
SELECT COUNT(customer_id) AS deposit_customer_count,
       CAST(SUM(txn_amount) AS BIGINT) AS total_deposit_txn_amount
FROM customer_transactions WHERE trim(txn_type) = 'deposit'
"""

DEPOSIT_AVERAGES_SQL = f"""
WITH c AS (SELECT customer_id, COUNT(*) AS n, COALESCE(SUM(txn_amount), 0) AS amount
           FROM customer_transactions WHERE trim(txn_type) = 'deposit' GROUP BY customer_id)
SELECT {half_up('SUM(n)', 'COUNT(*)')} AS avg_deposit_count,
       {half_up('SUM(amount)', 'COUNT(*)')} AS avg_deposit_amount
FROM c
"""

MONTHLY_ACTIVITY_SQL = f"""
SELECT customer_id, txn_type, txn_month, txn_year, num_txn FROM (
  SELECT customer_id, trim(txn_type) AS txn_type,
         CAST(month({ymd_date('txn_date')}) AS INTEGER) AS txn_month,
         CAST(year({ymd_date('txn_date')}) AS INTEGER) AS txn_year,
         COUNT(*) AS num_txn
  FROM customer_transactions GROUP BY ALL) g
WHERE (txn_type = 'deposit' AND num_txn > 1) OR (txn_type = 'purchase' AND num_txn = 1)
   OR (txn_type = 'withdrawal' AND num_txn = 1)
"""

ACTIVE_CUSTOMER_COUNT_SQL = f"""
SELECT COUNT(DISTINCT customer_id) AS active_customers FROM ({MONTHLY_ACTIVITY_SQL}) a
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH d AS (SELECT customer_id, trim(txn_type) AS t, {ymd_date('txn_date')} AS day
           FROM customer_transactions),
c AS (SELECT customer_id, CAST(year(day) AS INTEGER) AS txn_year,
             CAST(month(day) AS INTEGER) AS txn_month,
             COUNT(*) FILTER (WHERE t = 'deposit') AS dn,
             COUNT(*) FILTER (WHERE t = 'purchase') AS pn,
             COUNT(*) FILTER (WHERE t = 'withdrawal') AS wn
      FROM d WHERE day IS NOT NULL GROUP BY ALL)
SELECT txn_year, txn_month, COUNT(*) FILTER (WHERE dn > 1 AND (pn = 1 OR wn = 1)) AS customers
FROM c GROUP BY txn_year, txn_month
"""

CLOSING_BALANCE_SQL = f"""
WITH d AS (
  SELECT customer_id, date_trunc('month', {ymd_date('txn_date')}) AS m,
         CASE trim(txn_type) WHEN 'deposit' THEN COALESCE(txn_amount, 0)
              WHEN 'purchase' THEN -COALESCE(txn_amount, 0)
              WHEN 'withdrawal' THEN -COALESCE(txn_amount, 0) ELSE 0 END AS amount
  FROM customer_transactions),
n AS (SELECT customer_id, CAST(m AS DATE) AS m, SUM(amount) AS net FROM d
      WHERE m IS NOT NULL GROUP BY ALL),
firsts AS (SELECT customer_id, MIN(m) AS first_m FROM n GROUP BY customer_id),
grid AS (SELECT f.customer_id, CAST(g.m AS DATE) AS m FROM firsts f,
         LATERAL generate_series(f.first_m, (SELECT MAX(m) FROM n), INTERVAL 1 MONTH) AS g(m))
SELECT g.customer_id, CAST(last_day(g.m) AS DATE) AS month_end,
       CAST(SUM(COALESCE(n.net, 0)) OVER (PARTITION BY g.customer_id ORDER BY g.m
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing_balance
FROM grid g LEFT JOIN n ON n.customer_id = g.customer_id AND n.m = g.m
"""

NEGATIVE_BALANCE_MONTHS_SQL = f"""
SELECT * FROM ({CLOSING_BALANCE_SQL}) b WHERE closing_balance < 0
"""

CUSTOMER_MONTHLY_SUMMARY_SQL = f"""
WITH d AS (SELECT customer_id, trim(txn_type) AS t, txn_amount,
                  CAST(date_trunc('month', {ymd_date('txn_date')}) AS DATE) AS month_start
           FROM customer_transactions)
SELECT customer_id, month_start,
       COUNT(*) FILTER (WHERE t = 'deposit') AS deposit_count,
       CAST(COALESCE(SUM(txn_amount) FILTER (WHERE t = 'deposit'), 0) AS BIGINT) AS deposit_amount,
       COUNT(*) FILTER (WHERE t = 'purchase') AS purchase_count,
       CAST(COALESCE(SUM(txn_amount) FILTER (WHERE t = 'purchase'), 0) AS BIGINT) AS purchase_amount,
       COUNT(*) FILTER (WHERE t = 'withdrawal') AS withdrawal_count,
       CAST(COALESCE(SUM(txn_amount) FILTER (WHERE t = 'withdrawal'), 0) AS BIGINT) AS withdrawal_amount,
       CAST(COALESCE(SUM(txn_amount) FILTER (WHERE t = 'deposit'), 0)
            - COALESCE(SUM(txn_amount) FILTER (WHERE t = 'purchase'), 0)
            - COALESCE(SUM(txn_amount) FILTER (WHERE t = 'withdrawal'), 0) AS BIGINT) AS net_change
FROM d WHERE month_start IS NOT NULL AND t IN ('deposit', 'purchase', 'withdrawal')
GROUP BY customer_id, month_start
"""

TXN_VALIDATION_SQL = f"""
SELECT customer_id, txn_date, txn_type, txn_amount, reason FROM (
  SELECT *, CASE WHEN {ymd_date('txn_date')} IS NULL THEN 'bad_date'
                 WHEN trim(txn_type) IS NULL
                      OR trim(txn_type) NOT IN ('deposit', 'purchase', 'withdrawal') THEN 'bad_type'
                 WHEN txn_amount IS NULL THEN 'null_amount' END AS reason
  FROM customer_transactions) c
WHERE reason IS NOT NULL
"""

REGION_MONTH_END_BALANCE_SQL = f"""
WITH b AS ({CLOSING_BALANCE_SQL}),
s AS (
  SELECT DISTINCT customer_id, region_id, {ymd_date('start_date')} AS start,
         CASE WHEN trim(end_date) = '{OPEN_END}' THEN DATE '9999-12-31'
              ELSE {ymd_date('end_date')} END AS "end"
  FROM customer_nodes),
m AS (
  SELECT b.customer_id, b.month_end, b.closing_balance,
         arg_max_null(s.region_id, (s.start, s.region_id IS NOT NULL, s.region_id)) AS region_id
  FROM b LEFT JOIN s ON s.customer_id = b.customer_id AND s.start IS NOT NULL
       AND s."end" IS NOT NULL AND s.start <= b.month_end AND b.month_end <= s."end"
  GROUP BY b.customer_id, b.month_end, b.closing_balance)
SELECT region_id, month_end, COUNT(*) AS customers, CAST(SUM(closing_balance) AS BIGINT) AS total_balance
FROM m GROUP BY region_id, month_end
"""

ALLOCATION_BREAKS_SQL = f"""
WITH s AS (SELECT customer_id, node_id, {ymd_date('start_date')} AS start_date,
                  trim(end_date) AS end_text FROM customer_nodes),
c AS (SELECT DISTINCT customer_id, node_id, start_date, {ymd_date('end_text')} AS end_date
      FROM s WHERE end_text <> '{OPEN_END}'),
n AS (SELECT DISTINCT customer_id, start_date AS next_start FROM s WHERE start_date IS NOT NULL)
SELECT * FROM c WHERE end_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM n WHERE n.customer_id = c.customer_id
                  AND n.next_start = c.end_date + INTERVAL 1 DAY)
"""
