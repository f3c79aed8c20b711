"""Every query with a SQL statement of its result matches DuckDB over the same tables,
on the smallest sample and on the sample with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from ordermart import queries as q
from ordermart.operators import (
    audits,
    cleaning,
    cube,
    history,
    model,
    people,
    profile,
    rebuild,
    reports,
    snapshots,
    spellings,
    training,
)
from ordermart.plans import load_repair, mart_load, resume_load, retention, summary_refresh
from ordermart.sources import incremental
from ordermart.testing import diff_rows

CASES = {
    "repair_header": (q.repair_header, cleaning.REPAIR_HEADER_SQL),
    "dedup_rows": (q.dedup_rows, cleaning.DEDUP_ROWS_SQL),
    "dedup_by_key": (q.dedup_by_key, cleaning.DEDUP_BY_KEY_SQL),
    "drop_null_required": (q.drop_null_required, cleaning.DROP_NULL_REQUIRED_SQL),
    "drop_blank_required": (q.drop_blank_required, cleaning.DROP_BLANK_REQUIRED_SQL),
    "cast_columns": (q.cast_columns, cleaning.CAST_COLUMNS_SQL),
    "parse_dates": (q.parse_dates, cleaning.PARSE_DATES_SQL),
    "rename_columns": (q.rename_columns, cleaning.RENAME_COLUMNS_SQL),
    "null_key_count": (q.null_key_count, cleaning.NULL_KEY_COUNT_SQL),
    "drop_invalid_keys": (q.drop_invalid_keys, cleaning.DROP_INVALID_KEYS_SQL),
    "surviving_row_count": (q.surviving_row_count, cleaning.SURVIVING_ROW_COUNT_SQL),
    "derive_free_products": (q.derive_free_products, cleaning.DERIVE_FREE_PRODUCTS_SQL),
    "reconcile_totals": (q.reconcile_totals, cleaning.RECONCILE_TOTALS_SQL),
    "normalize_strings": (q.normalize_strings, cleaning.NORMALIZE_STRINGS_SQL),
    "uppercase_codes": (q.uppercase_codes, cleaning.UPPERCASE_CODES_SQL),
    "clean_orders": (q.clean_orders, cleaning.CLEANED_ORDERS_SQL),
    "monthly_summary": (q.monthly_summary, reports.MONTHLY_SUMMARY_SQL),
    "summary_over_sql_view": (q.summary_over_sql_view, reports.MONTHLY_SUMMARY_SQL),
    "distinct_order_count": (q.distinct_order_count, reports.DISTINCT_ORDER_COUNT_SQL),
    "revenue_sum": (q.revenue_sum, reports.REVENUE_SUM_SQL),
    "rounded_averages": (q.rounded_averages, reports.ROUNDED_AVERAGES_SQL),
    "monthly_trend": (q.monthly_trend, reports.MONTHLY_TREND_SQL),
    "filtered_trend": (q.filtered_trend, reports.FILTERED_TREND_SQL),
    "customer_demographics": (q.customer_demographics, reports.CUSTOMER_DEMOGRAPHICS_SQL),
    "revenue_by_geography": (q.revenue_by_geography, reports.REVENUE_BY_GEOGRAPHY_SQL),
    "top_customers_by_revenue": (q.top_customers_by_revenue, reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "category_month_over_month": (q.category_month_over_month, reports.CATEGORY_MONTH_OVER_MONTH_SQL),
    "product_rank_in_category": (q.product_rank_in_category, reports.PRODUCT_RANK_IN_CATEGORY_SQL),
    "customer_lifetime_summary": (q.customer_lifetime_summary, reports.CUSTOMER_LIFETIME_SUMMARY_SQL),
    "payment_method_share": (q.payment_method_share, reports.PAYMENT_METHOD_SHARE_SQL),
    "weekend_weekday_revenue": (q.weekend_weekday_revenue, reports.WEEKEND_WEEKDAY_REVENUE_SQL),
    "cohort_retention": (q.cohort_retention, reports.COHORT_RETENTION_SQL),
    "order_size_distribution": (q.order_size_distribution, reports.ORDER_SIZE_DISTRIBUTION_SQL),
    "discount_depth_by_category": (q.discount_depth_by_category, reports.DISCOUNT_DEPTH_BY_CATEGORY_SQL),
    "free_units_by_category": (q.free_units_by_category, reports.FREE_UNITS_BY_CATEGORY_SQL),
    "status_mix_by_month": (q.status_mix_by_month, reports.STATUS_MIX_BY_MONTH_SQL),
    "rolling_7day_revenue": (q.rolling_7day_revenue, reports.ROLLING_7DAY_REVENUE_SQL),
    "repeat_purchase_rate": (q.repeat_purchase_rate, reports.REPEAT_PURCHASE_RATE_SQL),
    "market_basket_pairs": (q.market_basket_pairs, reports.MARKET_BASKET_PAIRS_SQL),
    "dim_customers": (q.dim_customers, model.DIM_CUSTOMERS_SQL),
    "dim_products": (q.dim_products, model.DIM_PRODUCTS_SQL),
    "dim_location": (q.dim_location, model.DIM_LOCATION_SQL),
    "dim_date": (q.dim_date, model.DIM_DATE_SQL),
    "fact_orders": (q.fact_orders, model.FACT_ORDERS_SQL),
    "star_join": (q.star_join, model.STAR_JOIN_SQL),
    "mart_star_join": (q.mart_star_join, model.STAR_JOIN_SQL),
    "quarantine_rejected_lines": (q.quarantine_rejected_lines, audits.QUARANTINE_REJECTED_LINES_SQL),
    "cleaning_audit_counts": (q.cleaning_audit_counts, audits.CLEANING_AUDIT_COUNTS_SQL),
    "duplicate_line_report": (q.duplicate_line_report, audits.DUPLICATE_LINE_REPORT_SQL),
    "late_arrival_report": (q.late_arrival_report, audits.LATE_ARRIVAL_REPORT_SQL),
    "reconciliation_failures": (q.reconciliation_failures, audits.RECONCILIATION_FAILURES_SQL),
    "scd2_customers": (q.scd2_customers, history.SCD2_CUSTOMERS_SQL),
    "scd2_products": (q.scd2_products, history.SCD2_PRODUCTS_SQL),
    "upsert_locations": (q.upsert_locations, history.UPSERT_LOCATIONS_SQL),
    "merge_dates_by_scope": (q.merge_dates_by_scope, history.MERGE_DATES_BY_SCOPE_SQL),
    "customer_change_events": (q.customer_change_events, history.CUSTOMER_CHANGE_EVENTS_SQL),
    "customer_as_of": (q.customer_as_of, history.CUSTOMER_AS_OF_SQL),
    "fact_with_customer_version": (q.fact_with_customer_version, history.FACT_WITH_CUSTOMER_VERSION_SQL),
    "history_integrity_check": (q.history_integrity_check, history.HISTORY_INTEGRITY_CHECK_SQL),
    "location_drift_report": (q.location_drift_report, history.LOCATION_DRIFT_REPORT_SQL),
    "fact_dimension_orphans": (q.fact_dimension_orphans, history.FACT_DIMENSION_ORPHANS_SQL),
    "incremental_scan": (q.incremental_scan, incremental.INCREMENTAL_SCAN_SQL),
    "pending_file_restart": (q.pending_file_restart, incremental.PENDING_FILE_RESTART_SQL),
    "clean_order_exports": (q.clean_order_exports, cleaning.CLEANED_ORDERS_SQL),
    "raw_table_sink": (q.raw_table_sink, cleaning.REPAIR_HEADER_SQL),
    "cleaned_parquet_sink": (q.cleaned_parquet_sink, cleaning.CLEANED_ORDERS_SQL),
    "cleaned_table_sink": (q.cleaned_table_sink, cleaning.CLEANED_ORDERS_SQL),
    "partitioned_write": (q.partitioned_write, model.FACT_ORDERS_SQL),
    "clustered_write": (q.clustered_write, model.DIM_CUSTOMERS_SQL),
    "append_fact": (q.append_fact, model.FACT_TWICE_SQL),
    "full_refresh_load": (q.full_refresh_load, model.FACT_ORDERS_SQL),
    "resume_fact_load": (q.resume_fact_load, resume_load.RESUME_FACT_LOAD_SQL),
    "rebuild_customer_history": (q.rebuild_customer_history, rebuild.CUSTOMER_VERSIONS_SQL),
    "dashboard_cube": (q.dashboard_cube, cube.DASHBOARD_CUBE_SQL),
    "customer_identity_groups": (q.customer_identity_groups, people.IDENTITY_GROUPS_SQL),
    "export_column_profile": (q.export_column_profile, profile.COLUMN_PROFILE_SQL),
    "cleaned_table_export": (q.cleaned_table_export, cleaning.CLEANED_ORDERS_SQL),
    "refund_rate_by_segment": (q.refund_rate_by_segment, reports.REFUND_RATE_BY_SEGMENT_SQL),
    "customer_monthly_snapshot": (q.customer_monthly_snapshot, snapshots.CUSTOMER_MONTHLY_SNAPSHOT_SQL),
    "standard_spellings": (q.standard_spellings, spellings.STANDARD_SPELLINGS_SQL),
    "refund_training_set": (q.refund_training_set, training.REFUND_TRAINING_SET_SQL),
    "repair_double_loads": (q.repair_double_loads, load_repair.REPAIR_DOUBLE_LOADS_SQL),
    "refresh_monthly_summary": (q.refresh_monthly_summary, summary_refresh.SUMMARY_CHANGES_SQL),
    "expire_personal_data": (q.expire_personal_data, retention.EXPIRED_LINES_SQL),
    "pipeline_two_batch_load": (q.pipeline_two_batch_load, mart_load.TWO_BATCH_HISTORY_SQL),
}


def _check(spark, tables, con, name):
    query, sql = CASES[name]
    extra, missing = diff_rows(query(spark, tables), con.sql(sql).fetchall(), digits=6)
    assert not extra and not missing, f"{name}: +{list(extra.items())[:3]} -{list(missing.items())[:3]}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small_sample(spark, small_tables, small_duck, name):
    _check(spark, small_tables, small_duck, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_sample(spark, odd_tables, odd_duck, name):
    _check(spark, odd_tables, odd_duck, name)
