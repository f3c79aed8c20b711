"""Training rows for the refund model, with each customer's and item's past as it was known.

A line is known on a day if it was ordered and had landed before that day began; its refund
may become known later.  Both are dated by the first day that could *not* yet see them.  Lines
are then counted per customer (or item) and day, and running totals over these days give the
past of every order date.  So a customer with a tenth of all lines costs one row a day, and
lines never meet each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.cleaning import clean_deduplicated, cleaned_orders_sql, dedup_by_key, export_rows
from ordermart.operators.common import materialize

LINE_COLUMNS = [
    "order_id", "item_id", "customer_id", "order_date", "category", "payment_method", "quantity",
    "unit_price", "discount_percent",
]


def _dated_lines(raw: DataFrame) -> DataFrame:
    """Cleaned lines with an order date, and when they (``seen``) and their refund
    (``refund_seen``, NULL if none) could last not be known."""
    refund = F.lower(F.trim("status", F.lit(" \t"))) == "refund"
    landings = raw.groupBy("order_id", "item_id").agg(
        F.to_date(F.min("landed_at")).alias("_landed"), F.to_date(F.min(F.when(refund, F.col("landed_at")))).alias("_refund_landed")
    )
    lines = dedup_by_key(export_rows(raw)).join(landings, ["order_id", "item_id"], "left")
    lines = clean_deduplicated(lines, ["_landed", "_refund_landed"]).filter(F.col("order_date").isNotNull())
    refund_seen = F.when(F.col("_refund_landed").isNotNull(), F.greatest("order_date", "_refund_landed"))
    return lines.select(*LINE_COLUMNS, F.greatest("order_date", "_landed").alias("seen"), refund_seen.alias("refund_seen"))


def _known_past(lines: DataFrame, key: str, name: str) -> DataFrame:
    """Per value of ``key`` and day: lines, refunds and latest order known before that day."""
    event = lambda day, known, refunded, ordered: F.struct(
        F.col(day).alias("day"), F.lit(known).alias("known"), F.lit(refunded).alias("refunded"), ordered.alias("ordered")
    )
    nothing = F.lit(None).cast("date")
    events = F.array(
        event("order_date", 0, 0, nothing), event("seen", 1, 0, F.col("order_date")), event("refund_seen", 0, 1, nothing)
    )
    days = lines.filter(F.col(key).isNotNull()).select(key, F.inline(events)).filter("day IS NOT NULL")
    days = days.groupBy(key, "day").agg(F.sum("known").alias("known"), F.sum("refunded").alias("refunded"), F.max("ordered").alias("ordered"))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        key, F.col("day").alias("order_date"),
        F.coalesce(F.sum("known").over(earlier), F.lit(0)).alias(f"{name}_lines"),
        F.coalesce(F.sum("refunded").over(earlier), F.lit(0)).alias(f"{name}_refunds"),
        F.datediff("day", F.max("ordered").over(earlier)).alias(f"{name}_days"),
    )


def refund_training_set(raw: DataFrame) -> DataFrame:
    """One row per cleaned line with an order date: its attributes, whether it was refunded,
    and what was known of its customer and item when it was ordered (NULL without an id)."""
    lines = materialize(_dated_lines(raw))
    rows = lines.join(_known_past(lines, "customer_id", "customer"), ["customer_id", "order_date"], "left")
    rows = rows.join(_known_past(lines, "item_id", "item").drop("item_days"), ["item_id", "order_date"], "left")
    return rows.select(
        *LINE_COLUMNS, F.col("refund_seen").isNotNull().alias("refunded"),
        "customer_lines", "customer_refunds", "customer_days", "item_lines", "item_refunds",
    )


# Both landing times travel where cleaning carries ``landed_at`` along.
_LANDINGS = """(SELECT * REPLACE ({
  'line': min(landed_at) OVER (PARTITION BY order_id, item_id),
  'refund': min(landed_at) FILTER (lower(trim(status, ' ' || chr(9))) = 'refund') OVER (PARTITION BY order_id, item_id)
} AS landed_at) FROM order_lines_raw)"""


def _past_sql(key: str, value: str, refund: bool = False) -> str:
    seen = "p.landed_at.line < l.order_date" + (" AND p.landed_at.refund < l.order_date" if refund else "")
    past = f"SELECT {value} FROM lines p WHERE p.{key} = l.{key} AND p.order_date < l.order_date AND {seen}"
    return f"CASE WHEN l.{key} IS NOT NULL THEN ({past}) END"


# The same rows in DuckDB SQL, each looking through all lines for its own past.
REFUND_TRAINING_SET_SQL = f"""
WITH lines AS (
  SELECT * FROM ({cleaned_orders_sql(_LANDINGS, also=["landed_at"])}) WHERE order_date IS NOT NULL
)
SELECT {", ".join(LINE_COLUMNS)}, landed_at.refund IS NOT NULL AS refunded,
       {_past_sql("customer_id", "count(*)")} AS customer_lines, {_past_sql("customer_id", "count(*)", True)} AS customer_refunds,
       l.order_date - {_past_sql("customer_id", "max(p.order_date)")} AS customer_days,
       {_past_sql("item_id", "count(*)")} AS item_lines, {_past_sql("item_id", "count(*)", True)} AS item_refunds
FROM lines l
"""
