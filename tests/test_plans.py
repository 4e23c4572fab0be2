"""Physical plan shapes the analyses rely on to scale: pruning, pushdown, shuffle counts."""

from __future__ import annotations

import re

import pytest

from larkspur.plans import bank, calls, devices, incidents
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def plan_of(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")

    def executed(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    yield executed
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def test_scan_reads_only_needed_columns(spark, plan_of):
    plan = plan_of(incidents.fire_calls_by_zip(spark, tables_dir("sf0.01")))
    assert "FileScan parquet [CallNumber#" in plan or "FileScan parquet [Zipcode#" in plan
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert all(sorted(c.split("#")[0] for c in s.split(",")) == ["CallNumber", "Zipcode"] for s in scans)


def test_null_filter_reaches_the_scan(spark, plan_of):
    plan = plan_of(bank.bank_region_summary(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(region_id)]" in plan


def test_device_stats_have_two_shuffles_and_no_expand(spark, plan_of):
    plan = plan_of(devices.device_country_stats(spark, tables_dir("sf0.01")))
    assert "Expand" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_" in plan


def test_type_totals_avoid_distinct_expansion(spark, plan_of):
    plan = plan_of(bank.bank_txn_type_totals(spark, tables_dir("sf0.01")))
    assert "Expand" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_distinct_customers_shuffle_on_region_and_customer_first(spark, plan_of):
    plan = plan_of(bank.bank_customers_per_region(spark, tables_dir("sf0.01")))
    first = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)[-1]
    assert "region_id" in first and "customer_id" in first


def test_closing_balance_window_runs_after_reduction(spark, plan_of):
    plan = plan_of(bank.bank_closing_balance(spark, tables_dir("sf0.01")))
    window_at = plan.index("Window [")
    below = plan[window_at:]
    assert "HashAggregate(keys=[customer_id" in below and "partial_sum" in below
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def test_month_end_balance_has_no_range_join(spark, plan_of):
    plan = plan_of(bank.bank_region_month_end_balance(spark, tables_dir("sf0.01")))
    joins = re.findall(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin|BroadcastNestedLoopJoin)"
                       r" \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert joins and all("customer_id" in left and "month_end" in left for _, left, _ in joins)
    # The only nested-loop joins attach one-row aggregates.
    assert plan.count("BroadcastNestedLoopJoin BuildRight, Cross") == plan.count("BroadcastExchange IdentityBroadcastMode")


def test_caller_stats_reduce_before_each_shuffle(spark, plan_of):
    plan = plan_of(calls.call_caller_stats(spark, tables_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("partial_") >= 3


def test_recent_calls_compute_newest_day_once(spark, plan_of):
    plan = plan_of(incidents.fire_recent_calls(spark, tables_dir("sf0.01")))
    defined = re.findall(r"(?<!ReusedSubquery )Subquery scalar-subquery", plan)
    assert "ReusedSubquery" in plan and len(defined) == 1
