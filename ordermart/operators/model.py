"""Dimensional model: customer, product, location and date dimensions, the order fact
and the star join that puts them back together for analysis.

Dimensions are derived from cleaned lines with one aggregate per key.  A
``max(struct(...))`` aggregate picks a single source row per key; its partial step
runs map-side, so a very popular customer or product collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.columns import (
    CUSTOMER_ATTRIBUTES,
    FACT_COLUMNS,
    LOCATION_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
)
from ordermart.functions.parsing import month_start

# Attributes each dimension contributes to the star join, by dimension.
STAR_CUSTOMER = ["gender", "age", "zip"]
STAR_PRODUCT = ["sku", "category"]
STAR_DATE = ["date_key", "quarter", "day_of_week", "is_weekend"]
STAR_LOCATION = ["state", "region"]


def latest_row_per_key(
    df: DataFrame, key: str, attributes: Sequence[str], recency: str | None = "order_date"
) -> DataFrame:
    """One row per non-NULL ``key``: the attributes of its most recent row.

    Rows are ranked by ``recency`` (NULL earliest), ties going to the greatest
    attribute tuple in the listed order, so the pick is deterministic.  Without
    ``recency`` the greatest attribute tuple wins.
    """
    fields: list[Column] = []
    if recency is not None:
        fields.append(F.col(recency).alias("_recency"))
    fields += [F.col(a) for a in attributes]
    best = F.max(F.struct(*fields)).alias("_best")
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best)
        .select(key, *[F.col(f"_best.{a}").alias(a) for a in attributes])
    )


def customer_batch(cleaned: DataFrame) -> DataFrame:
    """Current customer attributes, one row per customer, from its latest line."""
    with_month = cleaned.withColumn("customer_since_month", month_start("customer_since"))
    return latest_row_per_key(with_month, "customer_id", CUSTOMER_ATTRIBUTES)


def dim_customers(cleaned: DataFrame) -> DataFrame:
    """Customer dimension: identity, contact, zip and joining month per customer.

    Personal fields (e-mail, phone, social security number) pass through unmasked;
    restrict access to this table accordingly.
    """
    return customer_batch(cleaned)


def dim_products(cleaned: DataFrame) -> DataFrame:
    """Product dimension: one row per item with its sku and category (latest line wins)."""
    return latest_row_per_key(cleaned, "item_id", PRODUCT_ATTRIBUTES)


def location_batch(cleaned: DataFrame) -> DataFrame:
    """One row per non-empty zip; the greatest attribute tuple wins when lines disagree."""
    return latest_row_per_key(
        cleaned.filter(F.col("zip") != ""), "zip", LOCATION_ATTRIBUTES, recency=None
    )


def dim_location(cleaned: DataFrame) -> DataFrame:
    """Location dimension: place, county, city, state and region per zip (exact text)."""
    return location_batch(cleaned)


def calendar_attributes(date: Column) -> list[Column]:
    """``date_key``, year, quarter label, month name, day name and weekend flag of a date."""
    return [
        (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int").alias("date_key"),
        F.year(date).cast("int").alias("year"),
        F.concat(F.lit("Q"), F.quarter(date).cast("string")).alias("quarter"),
        F.date_format(date, "MMMM").alias("month"),
        F.date_format(date, "EEEE").alias("day_of_week"),
        F.dayofweek(date).isin(1, 7).alias("is_weekend"),
    ]


def dim_date(cleaned: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Date dimension over the observed order dates (gaps are not filled)."""
    dates = cleaned.select(F.col(date_column).alias("date")).filter(F.col("date").isNotNull()).distinct()
    return dates.select("date", *calendar_attributes(F.col("date")))


def fact_orders(cleaned: DataFrame) -> DataFrame:
    """Order fact at line grain; ``order_id`` alone is not a key and nothing is deduplicated."""
    return cleaned.select(*FACT_COLUMNS)


def star_join(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Attach customer, product, date and location attributes to every fact row.

    Every join is a left join, so the fact's row count is kept and unmatched or NULL
    keys give NULL attributes.  Location hangs off the customer's zip, so customers and
    locations are joined first (dimension to dimension) and the fact meets customers
    once.  No side is forced into a broadcast: adaptive execution broadcasts a
    dimension only when its measured size is under the threshold (the date dimension
    always is in practice) and otherwise sort-merge joins and splits skewed customer
    keys.
    """
    cust = customers.select("customer_id", *STAR_CUSTOMER).join(
        locations.select("zip", *STAR_LOCATION), "zip", "left"
    )
    out = (
        fact.join(cust, "customer_id", "left")
        .join(products.select("item_id", *STAR_PRODUCT), "item_id", "left")
        .join(dates.select(F.col("date").alias("order_date"), *STAR_DATE), "order_date", "left")
    )
    return out.select(*FACT_COLUMNS, *STAR_CUSTOMER, *STAR_PRODUCT, *STAR_DATE, *STAR_LOCATION)


# --- The model stated in SQL (DuckDB dialect) over ``order_lines_raw`` ----------------

def latest_row_sql(key: str, attributes: list[str], recency: str | None, source: str) -> str:
    order = ([f"{recency} DESC NULLS LAST"] if recency else []) + [f"{a} DESC NULLS LAST" for a in attributes]
    cols = ", ".join([key] + attributes)
    return f"""
SELECT {cols} FROM (
  SELECT {cols}, row_number() OVER (PARTITION BY {key} ORDER BY {', '.join(order)}) AS pick
  FROM {source} WHERE {key} IS NOT NULL
) WHERE pick = 1
"""


def _model_sql(query: str) -> str:
    from ordermart.operators.cleaning import cleaned_cte

    return cleaned_cte(query)


CUSTOMER_SOURCE_SQL = "(SELECT *, CAST(date_trunc('month', customer_since) AS DATE) AS customer_since_month FROM cleaned)"
DIM_CUSTOMERS_SQL = _model_sql(latest_row_sql("customer_id", CUSTOMER_ATTRIBUTES, "order_date", CUSTOMER_SOURCE_SQL))
DIM_PRODUCTS_SQL = _model_sql(latest_row_sql("item_id", PRODUCT_ATTRIBUTES, "order_date", "cleaned"))
DIM_LOCATION_SQL = _model_sql(
    latest_row_sql("zip", LOCATION_ATTRIBUTES, None, "(SELECT * FROM cleaned WHERE zip <> '')")
)

DATE_ATTRIBUTES_SQL = """
  CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(date) AS INTEGER) AS year,
  'Q' || CAST(quarter(date) AS VARCHAR) AS quarter, strftime(date, '%B') AS month,
  strftime(date, '%A') AS day_of_week, dayofweek(date) IN (0, 6) AS is_weekend
"""
DIM_DATE_SQL = _model_sql(f"""
SELECT date, {DATE_ATTRIBUTES_SQL}
FROM (SELECT DISTINCT order_date AS date FROM cleaned WHERE order_date IS NOT NULL)
""")

FACT_ORDERS_SQL = _model_sql(f"SELECT {', '.join(FACT_COLUMNS)} FROM cleaned")

STAR_JOIN_SQL = _model_sql(f"""
, customers AS ({latest_row_sql("customer_id", CUSTOMER_ATTRIBUTES, "order_date", CUSTOMER_SOURCE_SQL)}),
products AS ({latest_row_sql("item_id", PRODUCT_ATTRIBUTES, "order_date", "cleaned")}),
locations AS ({latest_row_sql("zip", LOCATION_ATTRIBUTES, None, "(SELECT * FROM cleaned WHERE zip <> '')")}),
dates AS (SELECT date, {DATE_ATTRIBUTES_SQL} FROM (SELECT DISTINCT order_date AS date FROM cleaned WHERE order_date IS NOT NULL))
SELECT {', '.join('f.' + c for c in FACT_COLUMNS)}, c.gender, c.age, c.zip, p.sku, p.category,
       d.date_key, d.quarter, d.day_of_week, d.is_weekend, l.state, l.region
FROM cleaned f
LEFT JOIN customers c ON c.customer_id = f.customer_id
LEFT JOIN locations l ON l.zip = c.zip
LEFT JOIN products p ON p.item_id = f.item_id
LEFT JOIN dates d ON d.date = f.order_date
""")

# The fact appended twice to an empty table: every fact row exactly twice.
FACT_TWICE_SQL = f"SELECT * FROM ({FACT_ORDERS_SQL}) UNION ALL SELECT * FROM ({FACT_ORDERS_SQL})"
