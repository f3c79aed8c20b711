"""Invariants across reports: revenue agrees wherever it is reported, and the star join
keeps the fact's row count."""

from __future__ import annotations

from decimal import Decimal

from ordermart import queries as q
from ordermart.operators import cleaning
from ordermart.sources.tables import read_order_lines


def _total(rows, column="revenue"):
    return sum(Decimal(str(r[column])) for r in rows if r[column] is not None)


def test_revenue_agrees_across_reports(spark, small_tables):
    cleaned = cleaning.clean_orders(read_order_lines(spark, small_tables)).collect()
    everything = sum(Decimal(str(r.total_amount)) for r in cleaned)
    dated = sum(Decimal(str(r.total_amount)) for r in cleaned if r.order_date is not None)
    with_customer = sum(Decimal(str(r.total_amount)) for r in cleaned if r.customer_id is not None)
    # each group is rounded to the cent, so totals agree within half a cent per group
    summary = q.monthly_summary(spark, small_tables).collect()
    assert abs(_total(summary, "total_revenue") - everything) <= Decimal("0.005") * len(summary)
    trend = q.monthly_trend(spark, small_tables).collect()
    assert abs(_total(trend) - dated) <= Decimal("0.005") * len(trend)
    demographics = q.customer_demographics(spark, small_tables).collect()
    assert abs(_total(demographics) - with_customer) <= Decimal("0.005") * len(demographics)
    geography = q.revenue_by_geography(spark, small_tables).collect()
    assert abs(_total(geography) - everything) <= Decimal("0.005") * len(geography)
    categories = q.revenue_sum(spark, small_tables).collect()
    assert abs(_total(categories, "total_revenue") - everything) <= Decimal("0.005") * len(categories)


def test_star_join_keeps_fact_rows_and_lines_add_up(spark, small_tables):
    facts = q.fact_orders(spark, small_tables).count()
    assert q.star_join(spark, small_tables).count() == facts
    sizes = q.order_size_distribution(spark, small_tables).collect()
    assert sum(r.lines * r.orders for r in sizes) == facts
    shares = q.payment_method_share(spark, small_tables).collect()
    by_month: dict = {}
    for r in shares:
        by_month[r.month] = by_month.get(r.month, 0.0) + (r.share or 0.0)
    assert all(abs(v - 1.0) < 1e-9 for v in by_month.values())
