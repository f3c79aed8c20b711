"""The dashboard's figures for every choice of filters, computed ahead.

Distinct orders and customers can't be added up: an order with lines in two categories counts
once in the month.  So each of the 16 choices of filters needs figures of its own.  Copying every
line 16 times would be the plain way.  Here lines are first reduced to distinct (filters, order)
and (filters, customer) pairs.  Those are dealt by order or customer, so that their 16 copies meet
in the task that made them, and only counts move between machines.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import exact_sum, large_sum, total_of
from ordermart.functions.parsing import month_start
from ordermart.operators.cleaning import cleaned_cte
from ordermart.operators.common import materialize

FILTERS = ["month", "category", "payment_method", "region"]
# A task tells the 16 copies of its pairs apart in memory. Tasks sized by the pairs alone would get
# so many that the copies go to disk.
PAIRS_PER_TASK = 200_000


def _for_each_choice(rows: DataFrame, *others: str) -> DataFrame:
    """``others`` once for each subset of the filters, whose names are in ``filters``; the
    columns of filters outside it are NULL."""
    choices = [chosen for n in range(len(FILTERS) + 1) for chosen in combinations(FILTERS, n)]
    value = lambda c, chosen: (F.col(c) if c in chosen else F.lit(None).cast(rows.schema[c].dataType)).alias(c)
    cells = [F.struct(F.lit(",".join(chosen)).alias("filters"), *[value(c, chosen) for c in FILTERS]) for chosen in choices]
    return rows.select(*others, F.inline(F.array(*cells)))


def dashboard_cube(cleaned: DataFrame) -> DataFrame:
    """Distinct orders and customers, lines and revenue for every combination of values of
    every subset of month, category, payment method and region."""
    lines = cleaned.withColumn("month", month_start("order_date"))
    lines = materialize(lines.select(*FILTERS, "order_id", "customer_id", "total_amount"))
    totals = lines.groupBy(*FILTERS).agg(
        F.count("*").alias("lines"), exact_sum("total_amount").alias("revenue"), large_sum("total_amount").alias("large")
    )
    tasks = 1 + lines.count() // PAIRS_PER_TASK
    parts = [_for_each_choice(totals, "lines", "revenue", "large")]
    for key, name in (("order_id", "orders"), ("customer_id", "customers")):
        pairs = lines.filter(F.col(key).isNotNull()).select(*FILTERS, key).distinct()
        once = _for_each_choice(pairs.repartition(tasks, key), key).distinct()
        parts.append(once.select("filters", *FILTERS, F.lit(1).alias(name)))
    figures = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return figures.groupBy("filters", *FILTERS).agg(
        count("orders"), count("customers"), count("lines"), total_of(F.sum("revenue"), F.sum("large")).alias("revenue")
    )


# The same cube in DuckDB SQL over ``order_lines_raw``.
DASHBOARD_CUBE_SQL = cleaned_cte(f"""
SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in FILTERS)}) AS filters,
       {', '.join(FILTERS)}, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       count(*) AS lines, CAST(round(sum(TRY_CAST(total_amount AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue
FROM (SELECT * REPLACE (CAST(date_trunc('month', order_date) AS DATE) AS month) FROM cleaned)
GROUP BY CUBE ({', '.join(FILTERS)})
""")
