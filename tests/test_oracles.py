"""Each analysis against its DuckDB statement, on the stored tables and on the odd copy.

The odd copy holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from larkspur.plans import bank, blogs, call_log, calls, candy, customers, devices, incidents, stays, storage, users
from tests.compare import duck_rows, explain_diff, same_rows, spark_rows
from tests.conftest import duckdb_views, tables_dir

CASES = [
    (bank.bank_unique_nodes, bank.UNIQUE_NODES_SQL),
    (bank.bank_allocations_per_region, bank.ALLOCATIONS_PER_REGION_SQL),
    (bank.bank_nodes_per_region, bank.NODES_PER_REGION_SQL),
    (bank.bank_customers_per_region, bank.CUSTOMERS_PER_REGION_SQL),
    (bank.bank_allocation_days, bank.ALLOCATION_DAYS_SQL),
    (bank.bank_avg_reallocation_days, bank.AVG_REALLOCATION_DAYS_SQL),
    (bank.bank_quantiles_of_average, bank.QUANTILES_OF_AVERAGE_SQL),
    (bank.bank_reallocation_percentiles, bank.REALLOCATION_PERCENTILES_SQL),
    (bank.bank_customer_current_node, bank.CUSTOMER_CURRENT_NODE_SQL),
    (bank.bank_region_summary, bank.REGION_SUMMARY_SQL),
    (bank.bank_txn_type_totals, bank.TXN_TYPE_TOTALS_SQL),
    (bank.bank_txn_type_summary, bank.TXN_TYPE_SUMMARY_SQL),
    (bank.bank_deposit_totals, bank.DEPOSIT_TOTALS_SQL),
    (bank.bank_deposit_averages, bank.DEPOSIT_AVERAGES_SQL),
    (bank.bank_monthly_activity, bank.MONTHLY_ACTIVITY_SQL),
    (bank.bank_active_customer_count, bank.ACTIVE_CUSTOMER_COUNT_SQL),
    (bank.bank_monthly_active_customers, bank.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (bank.bank_closing_balance, bank.CLOSING_BALANCE_SQL),
    (bank.bank_negative_balance_months, bank.NEGATIVE_BALANCE_MONTHS_SQL),
    (bank.bank_customer_monthly_summary, bank.CUSTOMER_MONTHLY_SUMMARY_SQL),
    (bank.bank_txn_validation, bank.TXN_VALIDATION_SQL),
    (bank.bank_region_month_end_balance, bank.REGION_MONTH_END_BALANCE_SQL),
    (bank.bank_allocation_breaks, bank.ALLOCATION_BREAKS_SQL),
    (stays.bank_allocation_overlaps, stays.ALLOCATION_OVERLAPS_SQL),
    (stays.bank_node_monthly_load, stays.NODE_MONTHLY_LOAD_SQL),
    (storage.bank_storage_plan_job, storage.STORAGE_PLAN_SQL),
    (customers.bank_interest_job, customers.INTEREST_SQL),
    (customers.bank_customer_scores, customers.CUSTOMER_SCORES_SQL),
    (customers.bank_allocation_history_job, customers.ALLOCATION_HISTORY_SQL),
    (blogs.blog_campaign_report_job, blogs.CAMPAIGN_REPORT_SQL),
    (incidents.fire_surge_days, incidents.SURGE_DAYS_SQL),
    (call_log.fire_call_log_job, call_log.CALL_LOG_SQL),
    (calls.call_peak_concurrency, calls.PEAK_CONCURRENCY_SQL),
    (incidents.fire_call_type_count, incidents.CALL_TYPE_COUNT_SQL),
    (incidents.fire_known_call_type_count, incidents.KNOWN_CALL_TYPE_COUNT_SQL),
    (incidents.fire_call_types, incidents.CALL_TYPES_SQL),
    (incidents.fire_normalize_dates, incidents.NORMALIZE_DATES_SQL),
    (incidents.fire_latest_incident, incidents.LATEST_INCIDENT_SQL),
    (incidents.fire_recent_calls, incidents.RECENT_CALLS_SQL),
    (incidents.fire_recent_dates, incidents.RECENT_DATES_SQL),
    (incidents.fire_incident_years, incidents.INCIDENT_YEARS_SQL),
    (incidents.fire_distinct_years, incidents.DISTINCT_YEARS_SQL),
    (incidents.fire_calls_by_type, incidents.CALLS_BY_TYPE_SQL),
    (incidents.fire_calls_by_zip, incidents.CALLS_BY_ZIP_SQL),
    (incidents.fire_top_zip_codes, incidents.TOP_ZIP_CODES_SQL),
    (incidents.fire_alarm_delay_stats, incidents.ALARM_DELAY_STATS_SQL),
    (incidents.fire_type_dates_in_year, incidents.TYPE_DATES_IN_YEAR_SQL),
    (incidents.fire_types_in_year, incidents.TYPES_IN_YEAR_SQL),
    (incidents.fire_monthly_calls, incidents.MONTHLY_CALLS_SQL),
    (incidents.fire_peak_month_count, incidents.PEAK_MONTH_COUNT_SQL),
    (incidents.fire_peak_months, incidents.PEAK_MONTHS_SQL),
    (incidents.fire_worst_delay, incidents.WORST_DELAY_SQL),
    (incidents.fire_delay_by_call_type, incidents.DELAY_BY_CALL_TYPE_SQL),
    (incidents.fire_yearly_calls_by_type, incidents.YEARLY_CALLS_BY_TYPE_SQL),
    (incidents.fire_battalion_delay_percentiles, incidents.BATTALION_DELAY_PERCENTILES_SQL),
    (blogs.blog_hits_doubled, blogs.HITS_DOUBLED_SQL),
    (blogs.blog_big_hitters, blogs.BIG_HITTERS_SQL),
    (blogs.blog_big_hitters_at_least, blogs.BIG_HITTERS_AT_LEAST_SQL),
    (blogs.blog_author_ids, blogs.AUTHOR_IDS_SQL),
    (blogs.blog_top_hits, blogs.TOP_HITS_SQL),
    (candy.candy_state_color_totals, candy.STATE_COLOR_TOTALS_SQL),
    (candy.candy_row_callback, candy.DELIVERED_COUNTS_SQL),
    (devices.device_country_stats, devices.COUNTRY_STATS_SQL),
    (calls.call_caller_stats, calls.CALLER_STATS_SQL),
    (calls.call_dedup_replays, calls.DEDUP_REPLAYS_SQL),
    (calls.call_hourly_counts, calls.HOURLY_COUNTS_SQL),
    (calls.call_daily_top_callees, calls.DAILY_TOP_CALLEES_SQL),
    (users.user_avro_roundtrip, users.AVRO_ROUNDTRIP_SQL),
]

# Results whose row order is part of the answer, with the SQL giving that order.
ORDERED = {
    bank.bank_customers_per_region, incidents.fire_recent_dates, incidents.fire_incident_years,
    incidents.fire_distinct_years, incidents.fire_calls_by_type, incidents.fire_calls_by_zip,
    incidents.fire_top_zip_codes, blogs.blog_top_hits, candy.candy_state_color_totals,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_views(tables_dir(folder))


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_duckdb(spark, folder, con, query, sql):
    got = spark_rows(query(spark, tables_dir(folder)))
    want = duck_rows(con, sql)
    assert same_rows(got, want, ordered=query in ORDERED), explain_diff(got, want)


def test_allocation_days_ordered_by_customer_then_node(spark):
    rows = bank.bank_allocation_days(spark, tables_dir("odd")).collect()
    keys = [((r.customer_id is not None, r.customer_id or 0), (r.node_id is not None, r.node_id or 0))
            for r in rows]
    assert keys == sorted(keys)
