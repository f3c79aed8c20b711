"""Reports over cleaned order lines: the monthly summary and the dashboard queries.

Every report is computed from lines (never by adding up another report, because one
order can span categories and months, so distinct-order counts are not additive).
Money is summed exactly and rounded half-up once (see ``ordermart.functions.money``).
Every status counts, refunds and cancellations included.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import (
    exact_count,
    exact_sum,
    large_sum,
    mean_of_parts,
    round_decimal,
    rounded_mean,
    rounded_sum,
    total_of,
)
from ordermart.functions.parsing import age_band, month_start
from ordermart.operators.cleaning import clean_deduplicated, cleaned_cte, cleaned_orders_sql, dedup_by_key, export_rows
from ordermart.operators.common import materialize, with_global_value

DEFAULT_TREND_CATEGORIES = ("Books", "Toys", "Audio")
DEFAULT_TREND_PAYMENT_METHODS = ("cod", "card")


def _dated(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("order_date").isNotNull())


def _per_order(df: DataFrame, groups: list, **parts: Column) -> DataFrame:
    """First step of a report that counts distinct orders: one row per group and order.

    Distinct orders then become a plain count in the second step.  This replaces the
    row expansion Spark plans when a distinct count is mixed with sums, and the
    map-side partial aggregate already collapses an order's lines.
    """
    return df.groupBy(*groups, "order_id").agg(*[c.alias(n) for n, c in parts.items()])


def monthly_summary(cleaned: DataFrame) -> DataFrame:
    """Distinct orders, revenue and mean quantity and unit price per category, payment
    method and order month (the first day of the month; NULL for undated lines)."""
    keys = ["category", "payment_method", "month"]
    orders = _per_order(
        cleaned.withColumn("month", month_start("order_date")), keys,
        _revenue=exact_sum("total_amount"), _large=large_sum("total_amount"),
        _qty=exact_sum("quantity"), _qty_n=exact_count("quantity"), _qty_large=large_sum("quantity"),
        _price=exact_sum("unit_price"), _price_n=exact_count("unit_price"), _price_large=large_sum("unit_price"),
    )
    return orders.groupBy(*keys).agg(
        F.count("order_id").alias("orders_count"),
        total_of(F.sum("_revenue"), F.sum("_large")).alias("total_revenue"),
        mean_of_parts(F.sum("_qty"), F.sum("_qty_n"), F.sum("_qty_large")).alias("avg_quantity"),
        mean_of_parts(F.sum("_price"), F.sum("_price_n"), F.sum("_price_large")).alias("avg_unit_price"),
    )


def _orders_lines_revenue(df: DataFrame, groups: list) -> DataFrame:
    """Distinct orders, lines and revenue per group, in two aggregation steps."""
    orders = _per_order(df, groups, _lines=F.count(F.lit(1)), _revenue=exact_sum("total_amount"), _large=large_sum("total_amount"))
    return orders.groupBy(*groups).agg(
        F.count("order_id").alias("orders"),
        F.sum("_lines").alias("lines"),
        total_of(F.sum("_revenue"), F.sum("_large")).alias("revenue"),
    )


def distinct_order_count(cleaned: DataFrame) -> DataFrame:
    """Distinct orders per order month, with a NULL month for undated lines."""
    return cleaned.groupBy(month_start("order_date").alias("month")).agg(
        F.count_distinct("order_id").alias("orders_count")
    )


def revenue_sum(cleaned: DataFrame) -> DataFrame:
    """Total revenue per category, compared exactly ('' is a category of its own)."""
    return cleaned.groupBy("category").agg(rounded_sum("total_amount").alias("total_revenue"))


def rounded_averages(cleaned: DataFrame) -> DataFrame:
    """Per payment method, the mean quantity and unit price per line (one line, one vote)."""
    return cleaned.groupBy("payment_method").agg(
        rounded_mean("quantity").alias("avg_quantity"),
        rounded_mean("unit_price").alias("avg_unit_price"),
    )


def monthly_trend(cleaned: DataFrame) -> DataFrame:
    """Orders, lines and revenue per order month; undated lines are left out."""
    return _orders_lines_revenue(_dated(cleaned).withColumn("month", month_start("order_date")), ["month"])


def filtered_trend(
    cleaned: DataFrame,
    categories: Iterable[str] = DEFAULT_TREND_CATEGORIES,
    payment_methods: Iterable[str] = DEFAULT_TREND_PAYMENT_METHODS,
) -> DataFrame:
    """The monthly trend for chosen categories and payment methods (exact matches)."""
    kept = cleaned.filter(
        F.col("category").isin(list(categories)) & F.col("payment_method").isin(list(payment_methods))
    )
    return monthly_trend(kept)


def customer_demographics(cleaned: DataFrame) -> DataFrame:
    """Customers, orders and revenue by gender and ten-year age band, as recorded per line."""
    return (
        cleaned.filter(F.col("customer_id").isNotNull())
        .groupBy("gender", age_band("age").alias("age_band"))
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("order_id").alias("orders"),
            rounded_sum("total_amount").alias("revenue"),
        )
    )


def revenue_by_geography(cleaned: DataFrame) -> DataFrame:
    """Orders, lines and revenue by region and state, from the address on each line."""
    return _orders_lines_revenue(cleaned, ["region", "state"])


def top_customers_by_revenue(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, ties to the smaller customer id.

    Per-customer totals are aggregated first; the top-k is a ``TakeOrderedAndProject``
    that keeps ``k`` rows per partition, so no partition is ever sorted in full.
    """
    orders = _per_order(cleaned.filter(F.col("customer_id").isNotNull()), ["customer_id"],
                        _revenue=exact_sum("total_amount"), _large=large_sum("total_amount"))
    per_customer = orders.groupBy("customer_id").agg(
        total_of(F.sum("_revenue"), F.sum("_large")).alias("revenue"), F.count("order_id").alias("orders")
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "customer_id", "orders", "revenue")


def category_month_over_month(cleaned: DataFrame) -> DataFrame:
    """Monthly revenue per category with the previous calendar month's revenue and the
    growth between them (NULL when there was no previous month or it was zero)."""
    monthly = (
        _dated(cleaned)
        .groupBy("category", month_start("order_date").alias("month"))
        .agg(rounded_sum("total_amount").alias("revenue"))
    )
    previous = monthly.select(
        "category",
        F.add_months("month", 1).alias("month"),
        F.col("revenue").alias("prev_revenue"),
    )
    out = monthly.join(previous, ["category", "month"], "left")
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return out.select("category", "month", "revenue", "prev_revenue", growth.alias("growth"))


def product_rank_in_category(cleaned: DataFrame, top: int = 5) -> DataFrame:
    """Items ranked by revenue within each line's category; ties share a rank (1, 1, 3).

    Items are aggregated first, so the window only sees one row per (category, item),
    and the ``rank() <= top`` filter becomes a partial ``WindowGroupLimit``.
    """
    per_item = (
        cleaned.filter(F.col("item_id").isNotNull())
        .groupBy("category", "item_id")
        .agg(
            total_of(exact_sum("quantity"), large_sum("quantity"), 10).alias("units"),
            rounded_sum("total_amount").alias("revenue"),
        )
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last())
    ranked = per_item.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("category", "item_id", "rank", "units", "revenue")


def customer_lifetime_summary(cleaned: DataFrame) -> DataFrame:
    """Per customer: first and last order date, orders, lines, revenue and recency.

    Recency is counted in days up to the latest order date anywhere in the data.  Lines
    are aggregated per customer once, with a group for lines without a customer so the
    latest date covers every line; that table is checkpointed and the latest date is a
    scalar subquery over it, not a second pass over the lines.
    """
    orders = _per_order(
        cleaned, ["customer_id"],
        _first=F.min("order_date"), _last=F.max("order_date"),
        _lines=F.count(F.lit(1)), _revenue=exact_sum("total_amount"), _large=large_sum("total_amount"),
    )
    per_customer = materialize(orders.groupBy("customer_id").agg(
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
        F.count("order_id").alias("orders"),
        F.sum("_lines").alias("lines"),
        total_of(F.sum("_revenue"), F.sum("_large")).alias("revenue"),
    ))
    latest = per_customer.agg(F.max("last_order_date").alias("latest"))
    out = with_global_value(per_customer.filter(F.col("customer_id").isNotNull()), latest, "_latest")
    return out.select(
        "customer_id", "first_order_date", "last_order_date", "orders", "lines", "revenue",
        F.datediff("_latest", "last_order_date").cast("int").alias("recency_days"),
    )


def payment_method_share(cleaned: DataFrame) -> DataFrame:
    """Each payment method's share of its month's revenue, from exact sums, unrounded."""
    per_method = (
        _dated(cleaned)
        .groupBy(month_start("order_date").alias("month"), "payment_method")
        .agg(exact_sum("total_amount").alias("_exact"), large_sum("total_amount").alias("_large"))
    )
    month = Window.partitionBy("month")
    month_total = total_of(F.sum("_exact").over(month), F.sum("_large").over(month), 10)
    return per_method.select(
        "month",
        "payment_method",
        total_of(F.col("_exact"), F.col("_large")).alias("revenue"),
        F.when(month_total != 0, total_of(F.col("_exact"), F.col("_large"), 10) / month_total).alias("share"),
    )


def weekend_weekday_revenue(cleaned: DataFrame) -> DataFrame:
    """Orders, lines and revenue on weekends (Saturday, Sunday) versus weekdays."""
    flagged = _dated(cleaned).withColumn("is_weekend", F.dayofweek("order_date").isin(1, 7))
    return _orders_lines_revenue(flagged, ["is_weekend"])


def _customer_months(cleaned: DataFrame) -> DataFrame:
    """Distinct (customer, order month) pairs of dated lines with a customer."""
    return (
        cleaned.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )


def cohort_retention(cleaned: DataFrame) -> DataFrame:
    """Active customers per joining cohort (month of first order) and order month."""
    active = _customer_months(cleaned)
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select("cohort_month", "month", "active_customers", "cohort_size")


def repeat_purchase_rate(cleaned: DataFrame) -> DataFrame:
    """Share of each month's customers who had ordered in an earlier month."""
    active = _customer_months(cleaned)
    first = active.groupBy("customer_id").agg(F.min("month").alias("_first"))
    flagged = active.join(first, "customer_id").withColumn("_repeat", F.col("_first") < F.col("month"))
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("_repeat").cast("bigint").alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def order_size_distribution(cleaned: DataFrame) -> DataFrame:
    """How many orders have each number of lines."""
    sizes = cleaned.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    return sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


def discount_depth_by_category(cleaned: DataFrame) -> DataFrame:
    """Lines, discounted lines, mean discount percent and total discount per category."""
    return cleaned.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("discount_amount") > 0).cast("bigint").alias("discounted_lines"),
        rounded_mean("discount_percent").alias("avg_discount_percent"),
        rounded_sum("discount_amount").alias("discount_total"),
    )


def free_units_by_category(cleaned: DataFrame) -> DataFrame:
    """Lines, lines with at least half a free unit, and free units given away per category."""
    return cleaned.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("free_products") >= 0.5).cast("bigint").alias("lines_with_free"),
        rounded_sum("free_products").alias("free_units"),
    )


def status_mix_by_month(cleaned: DataFrame) -> DataFrame:
    """Lines and revenue per order month and status, statuses compared exactly."""
    return (
        _dated(cleaned)
        .groupBy(month_start("order_date").alias("month"), "status")
        .agg(F.count(F.lit(1)).alias("lines"), rounded_sum("total_amount").alias("revenue"))
    )


def rolling_7day_revenue(cleaned: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue and the total over the trailing ``days`` calendar days.

    Each day's exact revenue is sent to the ``days`` days whose window contains it and
    summed there, then kept only for days that had rows.  This is a distributed
    aggregate instead of a window over one global partition.
    """
    daily = _dated(cleaned).groupBy("order_date")
    daily = daily.agg(exact_sum("total_amount").alias("_exact"), large_sum("total_amount").alias("_large"))
    spread = daily.select(
        F.explode(F.sequence(F.col("order_date"), F.date_add("order_date", days - 1))).alias("order_date"),
        F.col("_exact").alias("_part"),
        F.col("_large").alias("_large_part"),
    )
    window_sums = spread.groupBy("order_date").agg(total_of(F.sum("_part"), F.sum("_large_part")).alias("revenue_7d"))
    return daily.join(window_sums, "order_date").select(
        "order_date",
        total_of(F.col("_exact"), F.col("_large")).alias("revenue"),
        "revenue_7d",
    )


def market_basket_pairs(
    cleaned: DataFrame,
    min_orders: int = 20,
    items_per_bucket: int = 256,
) -> DataFrame:
    """Item pairs bought together in at least ``min_orders`` orders, with their order counts.

    Each order contributes its set of distinct items.  Two measures keep the pair
    generation bounded and spread out:

    * Apriori pruning: an item found in fewer than ``min_orders`` orders cannot be part
      of a frequent pair, so such items never enter the self-join;
    * splitting large orders: an order with ``m`` frequent items is cut into
      ``ceil(m / items_per_bucket)`` item buckets and the self-join runs on
      ``(order_id, bucket_a, bucket_b)``, so one huge order is paired up across many
      tasks with at most about ``items_per_bucket ** 2`` pairs each, instead of in one task.

    Every pair of an order meets under exactly one bucket pair, so counts are exact.
    """
    baskets = cleaned.filter(F.col("item_id").isNotNull()).select("order_id", "item_id").distinct()
    item_support = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("_support"))
    frequent_items = item_support.filter(F.col("_support") >= min_orders).select("item_id")
    frequent = baskets.join(frequent_items, "item_id", "left_semi")
    sizes = frequent.groupBy("order_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(items_per_bucket)).cast("int").alias("_buckets")
    )
    bucketed = frequent.join(sizes, "order_id").withColumn(
        "_bucket", F.pmod(F.xxhash64("item_id"), F.col("_buckets").cast("long")).cast("int")
    )
    others = F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))
    left = bucketed.select(
        "order_id", F.col("item_id").alias("item_a"),
        F.col("_bucket").alias("_ba"), others.alias("_bb"),
    )
    right = bucketed.select(
        "order_id", F.col("item_id").alias("item_b"),
        others.alias("_ba"), F.col("_bucket").alias("_bb"),
    )
    pairs = left.join(right, ["order_id", "_ba", "_bb"]).filter(F.col("item_a") < F.col("item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))
    return counts.filter(F.col("orders") >= min_orders)


def refund_rate_by_segment(raw: DataFrame) -> DataFrame:
    """Lines and refunded lines by gender, age band and category.

    Cleaning keeps one copy of a line, often not its ``refund`` copy.  So refunds are looked up
    among all raw copies by the line's raw key before the other copies go.
    """
    refund = F.lower(F.trim("status", F.lit(" \t"))) == "refund"
    refunds = raw.filter(refund).select("order_id", "item_id", F.lit(True).alias("_refunded")).distinct()
    lines = dedup_by_key(export_rows(raw)).join(refunds, ["order_id", "item_id"], "left")
    segments = ["gender", age_band("age").alias("age_band"), "category"]
    counts = clean_deduplicated(lines, ["_refunded"]).groupBy(*segments).agg(
        F.count("*").alias("lines"), F.count("_refunded").alias("refunded_lines")
    )
    return counts.withColumn("refund_rate", F.col("refunded_lines") / F.col("lines"))


# --- The reports stated in SQL (DuckDB dialect) over ``order_lines_raw`` --------------
# Money sums are exact decimal sums rounded half-up; means use integer cents and
# exact half-up integer division.  These check the Spark plans above.

def _sql_sum(c: str) -> str:
    return f"CAST(round(sum(TRY_CAST({c} AS DECIMAL(38,10))), 2) AS DOUBLE)"


def _sql_mean(c: str) -> str:
    cents = f"TRY_CAST(round({c} * 100) AS BIGINT)"
    s, k = f"sum({cents})", f"count({cents})"
    return f"(CASE WHEN {k} > 0 THEN sign({s}) * CAST((2 * abs({s}) + {k}) // (2 * {k}) AS DOUBLE) / 100 END)"


_MONTH = "CAST(date_trunc('month', order_date) AS DATE)"


def _cleaned_sql(query: str) -> str:
    return cleaned_cte(query)


MONTHLY_SUMMARY_SQL = _cleaned_sql(f"""
SELECT category, payment_method, {_MONTH} AS month,
       count(DISTINCT order_id) AS orders_count,
       {_sql_sum('total_amount')} AS total_revenue,
       {_sql_mean('quantity')} AS avg_quantity,
       {_sql_mean('unit_price')} AS avg_unit_price
FROM cleaned GROUP BY 1, 2, 3
""")

DISTINCT_ORDER_COUNT_SQL = _cleaned_sql(f"""
SELECT {_MONTH} AS month, count(DISTINCT order_id) AS orders_count FROM cleaned GROUP BY 1
""")

REVENUE_SUM_SQL = _cleaned_sql(f"""
SELECT category, {_sql_sum('total_amount')} AS total_revenue FROM cleaned GROUP BY 1
""")

ROUNDED_AVERAGES_SQL = _cleaned_sql(f"""
SELECT payment_method, {_sql_mean('quantity')} AS avg_quantity, {_sql_mean('unit_price')} AS avg_unit_price
FROM cleaned GROUP BY 1
""")

MONTHLY_TREND_SQL = _cleaned_sql(f"""
SELECT {_MONTH} AS month, count(DISTINCT order_id) AS orders, count(*) AS lines,
       {_sql_sum('total_amount')} AS revenue
FROM cleaned WHERE order_date IS NOT NULL GROUP BY 1
""")

FILTERED_TREND_SQL = _cleaned_sql(f"""
SELECT {_MONTH} AS month, count(DISTINCT order_id) AS orders, count(*) AS lines,
       {_sql_sum('total_amount')} AS revenue
FROM cleaned
WHERE order_date IS NOT NULL AND category IN ('Books', 'Toys', 'Audio') AND payment_method IN ('cod', 'card')
GROUP BY 1
""")

CUSTOMER_DEMOGRAPHICS_SQL = _cleaned_sql(f"""
SELECT gender, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       {_sql_sum('total_amount')} AS revenue
FROM cleaned WHERE customer_id IS NOT NULL GROUP BY 1, 2
""")

REVENUE_BY_GEOGRAPHY_SQL = _cleaned_sql(f"""
SELECT region, state, count(DISTINCT order_id) AS orders, count(*) AS lines,
       {_sql_sum('total_amount')} AS revenue
FROM cleaned GROUP BY 1, 2
""")

TOP_CUSTOMERS_BY_REVENUE_SQL = _cleaned_sql(f"""
, per_customer AS (
  SELECT customer_id, sum(TRY_CAST(total_amount AS DECIMAL(38,10))) AS exact,
         count(DISTINCT order_id) AS orders
  FROM cleaned WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY exact DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, orders, CAST(round(exact, 2) AS DOUBLE) AS revenue
FROM per_customer ORDER BY rank LIMIT 10
""")

CATEGORY_MONTH_OVER_MONTH_SQL = _cleaned_sql(f"""
, monthly AS (
  SELECT category, {_MONTH} AS month, {_sql_sum('total_amount')} AS revenue
  FROM cleaned WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.category, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (m.revenue - p.revenue) / p.revenue END AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.category = m.category AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = m.month
""")

PRODUCT_RANK_IN_CATEGORY_SQL = _cleaned_sql(f"""
, per_item AS (
  SELECT category, item_id, CAST(sum(TRY_CAST(quantity AS DECIMAL(38,10))) AS DOUBLE) AS units,
         {_sql_sum('total_amount')} AS revenue
  FROM cleaned WHERE item_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
  FROM per_item
)
SELECT category, item_id, rank, units, revenue FROM ranked WHERE rank <= 5
""")

CUSTOMER_LIFETIME_SUMMARY_SQL = _cleaned_sql(f"""
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS orders, count(*) AS lines, {_sql_sum('total_amount')} AS revenue,
       CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM cleaned)) AS INTEGER) AS recency_days
FROM cleaned WHERE customer_id IS NOT NULL GROUP BY 1
""")

PAYMENT_METHOD_SHARE_SQL = _cleaned_sql(f"""
, per_method AS (
  SELECT {_MONTH} AS month, payment_method, sum(TRY_CAST(total_amount AS DECIMAL(38,10))) AS exact
  FROM cleaned WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT month, payment_method, CAST(round(exact, 2) AS DOUBLE) AS revenue,
       CASE WHEN sum(exact) OVER (PARTITION BY month) <> 0
            THEN CAST(exact AS DOUBLE) / CAST(sum(exact) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM per_method
""")

WEEKEND_WEEKDAY_REVENUE_SQL = _cleaned_sql(f"""
SELECT dayofweek(order_date) IN (0, 6) AS is_weekend, count(DISTINCT order_id) AS orders,
       count(*) AS lines, {_sql_sum('total_amount')} AS revenue
FROM cleaned WHERE order_date IS NOT NULL GROUP BY 1
""")

COHORT_RETENTION_SQL = _cleaned_sql(f"""
, active AS (
  SELECT DISTINCT customer_id, {_MONTH} AS month FROM cleaned
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT c.cohort_month, a.month, count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2
""")

ORDER_SIZE_DISTRIBUTION_SQL = _cleaned_sql("""
SELECT lines, count(*) AS orders FROM (SELECT order_id, count(*) AS lines FROM cleaned GROUP BY 1) GROUP BY 1
""")

DISCOUNT_DEPTH_BY_CATEGORY_SQL = _cleaned_sql(f"""
SELECT category, count(*) AS lines, count(*) FILTER (WHERE discount_amount > 0) AS discounted_lines,
       {_sql_mean('discount_percent')} AS avg_discount_percent, {_sql_sum('discount_amount')} AS discount_total
FROM cleaned GROUP BY 1
""")

FREE_UNITS_BY_CATEGORY_SQL = _cleaned_sql(f"""
SELECT category, count(*) AS lines, count(*) FILTER (WHERE free_products >= 0.5) AS lines_with_free,
       {_sql_sum('free_products')} AS free_units
FROM cleaned GROUP BY 1
""")

STATUS_MIX_BY_MONTH_SQL = _cleaned_sql(f"""
SELECT {_MONTH} AS month, status, count(*) AS lines, {_sql_sum('total_amount')} AS revenue
FROM cleaned WHERE order_date IS NOT NULL GROUP BY 1, 2
""")

ROLLING_7DAY_REVENUE_SQL = _cleaned_sql("""
, daily AS (
  SELECT order_date, sum(TRY_CAST(total_amount AS DECIMAL(38,10))) AS exact
  FROM cleaned WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT d.order_date, CAST(round(d.exact, 2) AS DOUBLE) AS revenue,
       CAST(round((SELECT sum(e.exact) FROM daily e
                   WHERE e.order_date BETWEEN d.order_date - INTERVAL 6 DAY AND d.order_date), 2) AS DOUBLE)
         AS revenue_7d
FROM daily d
""")

REPEAT_PURCHASE_RATE_SQL = _cleaned_sql(f"""
, active AS (
  SELECT DISTINCT customer_id, {_MONTH} AS month FROM cleaned
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), flagged AS (
  SELECT month, min(month) OVER (PARTITION BY customer_id) < month AS is_repeat FROM active
)
SELECT month, count(*) AS customers, count(*) FILTER (WHERE is_repeat) AS repeat_customers,
       count(*) FILTER (WHERE is_repeat) / count(*) AS repeat_rate
FROM flagged GROUP BY 1
""")

MARKET_BASKET_PAIRS_SQL = _cleaned_sql("""
, baskets AS (SELECT DISTINCT order_id, item_id FROM cleaned WHERE item_id IS NOT NULL)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING count(*) >= 20
""")


def _spark_sql_sums(c: str) -> tuple[str, str]:
    """The exact sum of a column's values, and the sum of those too large for it."""
    exact = f"try_cast({c} AS decimal(38,10))"
    return f"sum({exact})", f"sum(CASE WHEN {exact} IS NULL AND NOT isnan({c}) THEN {c} END)"


def _spark_sql_total(c: str) -> str:
    s, large = _spark_sql_sums(c)
    total = f"CAST(round({s}, 2) AS double)"
    return f"CASE WHEN {large} IS NULL THEN {total} ELSE coalesce({total}, 0) + {large} END"


def _spark_sql_mean(c: str) -> str:
    (s, large), k = _spark_sql_sums(c), f"count(CASE WHEN NOT isnan({c}) THEN {c} END)"
    n, d = f"(abs({s}) * 200 + {k})", f"({k} * 2)"
    exact = f"signum({s}) * CAST(({n} - {n} % {d}) / {d} AS double) / 100"
    return f"""CASE WHEN {k} > 0 THEN CASE WHEN {large} IS NULL THEN {exact}
            ELSE (coalesce(CAST({s} AS double), 0) + {large}) / {k} END END"""


def monthly_summary_statement(view: str) -> str:
    """The monthly summary as one Spark SQL statement over a view of cleaned rows."""
    return f"""
SELECT category, payment_method, trunc(order_date, 'MM') AS month,
       count(DISTINCT order_id) AS orders_count,
       {_spark_sql_total('total_amount')} AS total_revenue,
       {_spark_sql_mean('quantity')} AS avg_quantity,
       {_spark_sql_mean('unit_price')} AS avg_unit_price
FROM {view}
GROUP BY category, payment_method, trunc(order_date, 'MM')
"""


def summary_over_sql_view(cleaned: DataFrame, view: str = "cleaned_orders") -> DataFrame:
    """Register the cleaned rows under ``view`` (session-scoped) and answer the monthly
    summary as a SQL statement over that name; the view stays for later queries."""
    cleaned.createOrReplaceTempView(view)
    return cleaned.sparkSession.sql(monthly_summary_statement(view))

# The mark of a refunded line travels where cleaning carries ``landed_at`` along.
_REFUNDS = "SELECT order_id, item_id FROM order_lines_raw WHERE lower(trim(status, ' ' || chr(9))) = 'refund'"
_MARKED = f"(SELECT * REPLACE (coalesce((order_id, item_id) IN ({_REFUNDS}), false) AS landed_at) FROM order_lines_raw)"
REFUND_RATE_BY_SEGMENT_SQL = f"""
SELECT gender, CASE WHEN NOT isnan(age) THEN TRY_CAST(floor(age / 10) * 10 AS INTEGER) END AS age_band, category,
       count(*) AS lines, count(*) FILTER (landed_at) AS refunded_lines, count(*) FILTER (landed_at) / count(*) AS refund_rate
FROM ({cleaned_orders_sql(_MARKED, also=["landed_at"])}) GROUP BY 1, 2, 3
"""
