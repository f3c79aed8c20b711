"""Keeping the published monthly summary up to date, and saying which figures change.

Late lines restate old months, and a new copy of a line can displace the one that was
published.  So the new summary is computed over all lines, compared with the stored one, and only
the differences are applied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.cleaning import clean_orders, cleaned_orders_sql
from ordermart.operators.common import materialize
from ordermart.operators.reports import MONTHLY_SUMMARY_SQL, monthly_summary
from ordermart.plans.mart_load import register_table, table_location
from ordermart.plans.resume_load import RUN_COLUMNS, new_runs, record_runs
from ordermart.sources.incremental import loaded_files

SUMMARY_TARGET = "orders_clean"
KEYS = ["category", "payment_method", "month"]
FIGURES = ["orders_count", "total_revenue", "avg_quantity", "avg_unit_price"]


def summary_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The groups that only one summary has (``added``, ``removed``) or whose figures differ
    (``restated``), with both sets of figures. NULL and not-a-number equal themselves."""
    figures = F.struct(*FIGURES)
    side = lambda df, mine, other: df.select(*KEYS, figures.alias(mine), F.lit(None).cast(df.select(figures.alias("f")).schema["f"].dataType).alias(other))
    both = side(old, "old", "new").unionByName(side(new, "new", "old"))
    groups = both.groupBy(*KEYS).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("restated")
    return groups.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *KEYS, change.alias("change"), *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in FIGURES for s in ("old", "new")]
    )


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The summary ``old`` brought up to date by ``summary_changes``."""
    same = [old[c].eqNullSafe(changes[c]) for c in KEYS]
    current = changes.filter("change <> 'removed'").select(*KEYS, *[F.col(f"new_{c}").alias(c) for c in FIGURES])
    return old.join(changes, same, "left_anti").unionByName(current)


def write_summary(spark: SparkSession, summary: DataFrame, name: str, root: str) -> None:
    """Store ``summary`` in a new folder, then point the table at it."""
    location = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    summary.write.parquet(location)
    register_table(spark, name, location, summary.schema)


def read_summary(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.parquet(table_location(spark, name))


def published_lines(raw: DataFrame, load_runs: DataFrame) -> DataFrame:
    """The lines of files that the log lists as published in the summary."""
    return raw.join(loaded_files(load_runs, SUMMARY_TARGET), "source_file", "left_semi")


def refresh_monthly_summary(spark: SparkSession, raw: DataFrame, runs_path: str, name: str, root: str) -> DataFrame:
    """Bring the summary table ``name`` up to date with ``raw`` and return what changed.

    Files are recorded as published only after the table has changed. A refresh that was stopped
    in between finds no difference the next time, and records them then.
    """
    runs = materialize(new_runs(raw, spark.read.parquet(runs_path), SUMMARY_TARGET).select(*RUN_COLUMNS))
    old = read_summary(spark, name)
    changes = materialize(summary_changes(old, monthly_summary(clean_orders(raw))))
    write_summary(spark, apply_changes(old, changes), name, root)
    record_runs(runs, runs_path)
    return changes


_PUBLISHED = """(SELECT * FROM order_lines_raw WHERE source_file IN (
  SELECT source_file FROM load_runs WHERE target = 'orders_clean' AND status = 'succeeded'))"""
_OLD_SQL = MONTHLY_SUMMARY_SQL.replace(cleaned_orders_sql(), cleaned_orders_sql(_PUBLISHED))

# The changes in DuckDB SQL over the input tables.
SUMMARY_CHANGES_SQL = f"""
SELECT coalesce(o.category, n.category) AS category, coalesce(o.payment_method, n.payment_method) AS payment_method,
       coalesce(o.month, n.month) AS month,
       CASE WHEN o.orders_count IS NULL THEN 'added' WHEN n.orders_count IS NULL THEN 'removed' ELSE 'restated' END AS change,
       {", ".join(f"o.{c} AS old_{c}, n.{c} AS new_{c}" for c in FIGURES)}
FROM ({_OLD_SQL}) o FULL JOIN ({MONTHLY_SUMMARY_SQL}) n
  ON o.category = n.category AND o.payment_method = n.payment_method
     AND coalesce(o.month, DATE '0001-01-01') = coalesce(n.month, DATE '0001-01-01')
WHERE {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in FIGURES)}
"""
