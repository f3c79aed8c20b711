"""Customers as persons: ids that belong to one person, and order lines without personal data."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import age_band
from ordermart.operators.cleaning import CLEANED_ORDERS_SQL
from ordermart.operators.common import materialize
from ordermart.operators.components import connected_components

# What analysts may see of an order line, besides the customer's token and age band.
SHARED_COLUMNS = [
    "order_id", "order_date", "status", "item_id", "quantity", "free_products", "unit_price", "line_value",
    "discount_amount", "total_amount", "discount_percent", "payment_method", "bi_st", "year", "month", "sku", "category",
]


def identity_groups(cleaned: DataFrame) -> DataFrame:
    """Customer ids with the same social security number or e-mail (case ignored), directly or
    through others: ``customer_id``, ``group_id`` (the smallest id of the group), ``group_size``.

    Each id is linked to the smallest id with the same value, never to all of them, so a value
    that many ids share adds one link an id.  Empty values link nothing.
    """
    known = cleaned.filter(F.col("customer_id").isNotNull())
    known = materialize(known.select("customer_id", "social_security_number", F.lower("email").alias("email")).distinct())
    values = [known.select("customer_id", F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("social_security_number", "email")]
    held = values[0].unionByName(values[1]).filter("value != ''").distinct()
    first = held.groupBy("kind", "value").agg(F.min("customer_id").alias("first_id"))
    roots = connected_components(held.join(first, ["kind", "value"]).select("customer_id", "first_id"))
    groups = known.select("customer_id").distinct().join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left")
    groups = groups.select("customer_id", F.coalesce("root", "customer_id").alias("group_id"))
    return groups.join(groups.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select(
        "customer_id", "group_id", "group_size"
    )


def deidentify(cleaned: DataFrame, secret: bytes) -> DataFrame:
    """Cleaned lines without personal data; ``customer_token`` stands for the customer.

    The token is an HMAC of the id.  Equal ids have equal tokens under one secret, and without
    it no id can be found by trying all of them.  The secret travels inside the function sent
    to the tasks, so it shows in no query plan, event log or table.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs at least 16 bytes")

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        known = {i: hmac.digest(secret, i.encode(), "sha256").hex() for i in ids.dropna().unique()}
        return ids.map(known).astype(object).where(ids.notna(), None)

    return cleaned.select(
        *SHARED_COLUMNS, token(F.col("customer_id").cast("string")).alias("customer_token"),
        "gender", age_band("age").alias("age_band"), "state", "region",
    )


# The groups in DuckDB SQL over ``order_lines_raw``, by following all links from every id.
IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE cleaned AS ({CLEANED_ORDERS_SQL}), held AS (
  SELECT DISTINCT customer_id, 's' || social_security_number AS value FROM cleaned
  WHERE customer_id IS NOT NULL AND social_security_number <> ''
  UNION SELECT DISTINCT customer_id, 'e' || lower(email) FROM cleaned WHERE customer_id IS NOT NULL AND email <> ''
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM held a JOIN held b USING (value) WHERE a.customer_id <> b.customer_id
), reached(id, other) AS (
  SELECT DISTINCT customer_id, customer_id FROM cleaned WHERE customer_id IS NOT NULL
  UNION SELECT id, b FROM reached JOIN links ON other = a
)
SELECT id AS customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
"""
