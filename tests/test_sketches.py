"""Approximate aggregates stay within their stated error of exact answers from DuckDB."""

from __future__ import annotations

import math

import pytest

from ordermart import queries as q
from ordermart.operators.cleaning import cleaned_cte
from tests_support import duck, sample_dir


@pytest.fixture(scope="module")
def mid_tables():
    return sample_dir("sf0.01")


def test_distinct_customers_within_five_percent(spark, mid_tables):
    con = duck(mid_tables)
    exact = dict(con.sql(cleaned_cte(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id) "
        "FROM cleaned WHERE order_date IS NOT NULL GROUP BY 1")).fetchall())
    got = {r.month: r.customers_estimate for r in q.approx_distinct_customers_by_month(spark, mid_tables).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, mid_tables):
    con = duck(mid_tables)
    values: dict[str, list[float]] = {}
    for category, total in con.sql(cleaned_cte(
            "SELECT category, total_amount FROM cleaned WHERE total_amount IS NOT NULL")).fetchall():
        values.setdefault(category, []).append(total)
    got = q.approx_line_total_quantiles(spark, mid_tables).collect()
    assert {r.category for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.category])
        n = len(ordered)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks, f"{v} is not a value of {r.category}"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
