"""Approximate aggregates for cheap dashboards at scale.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna quantile
summary), so partial sketches are built map-side and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import month_start

# Relative standard deviation asked of HyperLogLog++: 1% keeps the estimate well
# within 5% of the exact count.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy, i.e. 0.01% of the rows.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_month(cleaned: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per order month (undated lines left out)."""
    return (
        cleaned.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


def approx_line_total_quantiles(
    cleaned: DataFrame,
    percentages: tuple[float, float, float] = (0.5, 0.9, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate p50, p90 and p99 of line totals per category (values from the data)."""
    q = F.percentile_approx("total_amount", list(percentages), accuracy)
    return (
        cleaned.filter(F.col("total_amount").isNotNull())
        .groupBy("category")
        .agg(q.alias("_q"))
        .select("category", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )
