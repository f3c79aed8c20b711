"""A snapshot of every customer for every month, quiet months included.

Lines are first reduced to one row per customer and month with orders, so everything that
follows is bounded by the calendar, however many lines a customer has.  Quiet months are then
filled in from each active month up to the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import exact_sum, large_sum, total_of
from ordermart.functions.parsing import month_start
from ordermart.operators.cleaning import cleaned_cte

DEFAULT_LAST_MONTH = dt.date(2021, 9, 1)


def _active_months(cleaned: DataFrame, last_month: dt.date) -> DataFrame:
    """Per customer and month with lines: distinct orders, those never seen before, revenue."""
    lines = cleaned.withColumn("month", month_start("order_date")).filter(
        F.col("customer_id").isNotNull() & (F.col("month") <= F.lit(last_month))
    )
    orders = lines.groupBy("customer_id", "order_id", "month").agg(
        exact_sum("total_amount").alias("revenue"), large_sum("total_amount").alias("large")
    )
    first = F.min("month").over(Window.partitionBy("customer_id", "order_id"))
    return orders.withColumn("is_first", F.col("month") == first).groupBy("customer_id", "month").agg(
        F.count("*").alias("orders"), F.count_if("is_first").alias("new_orders"),
        F.sum("revenue").alias("revenue"), F.sum("large").alias("large"),
    )


def customer_monthly_snapshot(cleaned: DataFrame, last_month: dt.date = DEFAULT_LAST_MONTH) -> DataFrame:
    """One row per customer and month, from the first order's month through ``last_month``.

    An order that spans months counts once in ``orders_to_date``. ``state`` is ``new`` in the
    first month, ``active`` or ``returned`` in a later month with lines, depending on the month
    before it, and ``idle`` in one without.
    """
    last_month = last_month.replace(day=1)
    by_month = Window.partitionBy("customer_id").orderBy("month")
    before, after = F.lag("month").over(by_month), F.lead("month").over(by_month)
    state = (
        F.when(before.isNull(), "new").when(before == F.add_months("month", -1), "active").otherwise("returned")
    )
    active = _active_months(cleaned, last_month).select(
        "customer_id", F.col("month").alias("active_month"), "orders", total_of(F.col("revenue"), F.col("large")).alias("revenue"),
        F.sum("new_orders").over(by_month).alias("orders_to_date"),
        total_of(F.sum("revenue").over(by_month), F.sum("large").over(by_month)).alias("revenue_to_date"),
        state.alias("state"), F.coalesce(F.add_months(after, -1), F.lit(last_month)).alias("until"),
    )
    months = active.withColumn("month", F.explode(F.expr("sequence(active_month, until, interval 1 month)")))
    quiet = F.col("month") > F.col("active_month")
    idle = F.months_between("month", "active_month").cast("int")
    return months.select(
        "customer_id", "month",
        F.when(quiet, F.lit(0)).otherwise(F.col("orders")).cast("bigint").alias("orders"),
        F.when(quiet, F.lit(0.0)).otherwise(F.col("revenue")).alias("revenue"),
        "orders_to_date", "revenue_to_date", idle.alias("idle_months"),
        F.when(quiet, "idle").otherwise(F.col("state")).alias("state"),
    )


_REVENUE = "CAST(round(coalesce(sum(CAST(total_amount AS DECIMAL(38,10))){}, 0), 2) AS DOUBLE)"

# The snapshot in DuckDB SQL over ``order_lines_raw``: each month looks at all lines up to it.
CUSTOMER_MONTHLY_SNAPSHOT_SQL = cleaned_cte(f"""
, lines AS (
  SELECT customer_id, order_id, total_amount, CAST(date_trunc('month', order_date) AS DATE) AS line_month FROM cleaned
  WHERE customer_id IS NOT NULL AND order_date < DATE '{DEFAULT_LAST_MONTH}' + INTERVAL 1 MONTH
), months AS (
  SELECT customer_id, CAST(unnest(generate_series(min(line_month), DATE '{DEFAULT_LAST_MONTH}', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM lines GROUP BY customer_id
)
SELECT customer_id, month, count(DISTINCT order_id) FILTER (line_month = month) AS orders,
       {_REVENUE.format(" FILTER (line_month = month)")} AS revenue,
       count(DISTINCT order_id) AS orders_to_date, {_REVENUE.format("")} AS revenue_to_date,
       date_diff('month', max(line_month), month) AS idle_months,
       CASE WHEN min(line_month) = month THEN 'new' WHEN max(line_month) < month THEN 'idle'
            WHEN bool_or(line_month = month - INTERVAL 1 MONTH) THEN 'active' ELSE 'returned' END AS state
FROM months JOIN lines USING (customer_id) WHERE line_month <= month
GROUP BY customer_id, month
""")
