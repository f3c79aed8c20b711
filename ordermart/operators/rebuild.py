"""Customer history rebuilt from every export that ever landed.

A mart that only kept current values has lost what its customers were before, but the
exports still say it.  Each export that mentions a customer is one state of that customer,
as of its landing.  Late files bring old states, which are ignored; blanks are filled from
earlier states; and equal neighbours form one version.

A customer has at most one state per landing.  So even an account with a tenth of all
lines is reduced, before its states are put in order, to the number of export files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.columns import CUSTOMER_ATTRIBUTES, DEDUP_KEY, EXPORT_COLUMNS
from ordermart.functions.parsing import month_start
from ordermart.operators.cleaning import SURVIVOR_ORDER_SQL, clean_deduplicated, cleaned_orders_sql, dedup_by_key


def first_landed_lines(raw: DataFrame) -> DataFrame:
    """Cleaned lines with their ``landed_at``, the first-landed copy of each raw key kept."""
    others = [F.col(c).asc_nulls_last() for c in EXPORT_COLUMNS if c not in DEDUP_KEY]
    order = [F.col("landed_at").asc_nulls_last(), *others]
    return clean_deduplicated(dedup_by_key(raw.select(*EXPORT_COLUMNS, "landed_at"), DEDUP_KEY, order), ["landed_at"])


def customer_versions(lines: DataFrame) -> DataFrame:
    """Type 2 history of every customer in ``lines`` (cleaned, with ``landed_at``).

    * A customer's state at a landing is that of its line with the latest order date there
      (NULL earliest; ties to the greatest attributes in order).
    * A state is ignored if an earlier-landed one has a later order date.
    * A missing or empty attribute takes the latest earlier value that is neither.
    * Equal states in a row are one version; a former value that returns opens a new one.
    """
    per_landing = (
        lines.filter(F.col("customer_id").isNotNull())
        .withColumn("customer_since_month", month_start("customer_since"))
        .groupBy("customer_id", "landed_at")
        .agg(F.max(F.struct("order_date", *CUSTOMER_ATTRIBUTES)).alias("state"))
    )
    landings = Window.partitionBy("customer_id").orderBy("landed_at")
    earlier = landings.rowsBetween(Window.unboundedPreceding, -1)
    so_far = landings.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.max("state.order_date").over(earlier)
    states = per_landing.withColumn("newest", newest).filter("newest IS NULL OR state.order_date >= newest")

    def filled(name: str) -> Column:
        value = F.col(f"state.{name}")
        known = F.nullif(value, F.lit("")) if isinstance(lines.schema[name].dataType, T.StringType) else value
        return F.coalesce(F.last(known, ignorenulls=True).over(so_far), value).alias(name)

    own = [c for c in CUSTOMER_ATTRIBUTES if c != "customer_since_month"]
    states = states.select("customer_id", "landed_at", *[filled(c) for c in own])
    states = states.withColumn("customer_since_month", month_start("customer_since"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(landings)) for c in own])
    changed = states.withColumn("_same", same & (F.row_number().over(landings) > 1)).filter(~F.col("_same"))
    return changed.select(
        "customer_id", *CUSTOMER_ATTRIBUTES, F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(landings).alias("valid_to"),
    )


# The rebuilt history in DuckDB SQL over ``order_lines_raw``.
def _versions_sql() -> str:
    lines = cleaned_orders_sql("order_lines_raw", "landed_at ASC NULLS LAST, " + SURVIVOR_ORDER_SQL, also=["landed_at"])
    own = [c for c in CUSTOMER_ATTRIBUTES if c != "customer_since_month"]
    known = {c: c if c in ("ref_num", "age", "customer_since") else f"nullif({c}, '')" for c in own}
    greatest = ", ".join(f"{c} DESC NULLS LAST" for c in own)
    filled = ", ".join(f"coalesce(last_value({k} IGNORE NULLS) OVER so_far, {c}) AS {c}" for c, k in known.items())
    differs = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in own)
    month = "CAST(date_trunc('month', customer_since) AS DATE)"
    return f"""
WITH states AS (
  SELECT * FROM ({lines}) WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY order_date DESC NULLS LAST, {greatest}) = 1
), ordered AS (
  SELECT *, max(order_date) OVER (PARTITION BY customer_id ORDER BY landed_at
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM states
), filled AS (
  SELECT customer_id, landed_at, {filled}
  FROM ordered WHERE newest IS NULL OR order_date >= newest
  WINDOW so_far AS (PARTITION BY customer_id ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), changed AS (
  SELECT * FROM filled WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at)
  QUALIFY row_number() OVER w = 1 OR {differs}
)
SELECT customer_id, {', '.join(month if c == 'customer_since_month' else c for c in CUSTOMER_ATTRIBUTES)},
       landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS valid_to
FROM changed
"""


CUSTOMER_VERSIONS_SQL = _versions_sql()
