"""Loading the export files that the load log does not yet list as loaded.

``resume_fact_load`` cleans the lines of every pending file (deduplicating within that
batch only), appends their fact rows, and records one succeeded run per loaded file in
the load log.  Files already loaded are never read into the batch, so their lines
cannot reappear even when a pending file repeats them.  Running it again after the
runs are recorded finds nothing pending and appends nothing.  ``load_new_files`` does the
same for the whole mart: it also merges the pending files' rows into the dimensions.

Both can be stopped anywhere and run again.  A load is named after the number of succeeded
runs in the log, which changes only once the load is recorded; a repeated load therefore
replaces the fact rows of the attempt that was not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.columns import CLEANED_SCHEMA
from ordermart.operators import cleaning, model
from ordermart.operators.common import with_global_value
from ordermart.plans.mart_load import append_fact, incremental_load
from ordermart.sources.incremental import FACT_TARGET, SUCCEEDED, pending_files, pending_lines

RUN_COLUMNS = ["run_id", "target", "source_file", "started_at", "finished_at", "status", "rows_read"]


def pending_fact_rows(raw: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Fact rows of the pending files, cleaned as one batch."""
    return model.fact_orders(cleaning.clean_orders(pending_lines(raw, load_runs)))


def new_runs(raw: DataFrame, load_runs: DataFrame, target: str = FACT_TARGET) -> DataFrame:
    """One succeeded run for ``target`` per pending file, numbered after the last run."""
    files = pending_files(raw, load_runs, target)
    last = load_runs.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("last"))
    now = F.current_timestamp().cast("timestamp_ntz")
    numbered = with_global_value(files, last, "_last")
    return numbered.select(
        (F.col("_last") + 1 + F.monotonically_increasing_id()).alias("run_id"),
        F.lit(target).alias("target"),
        "source_file",
        now.alias("started_at"),
        now.alias("finished_at"),
        F.lit(SUCCEEDED).alias("status"),
        F.col("lines").alias("rows_read"),
    )


def resume_fact_load(spark: SparkSession, raw: DataFrame, runs_path: str, root: str, prefix: str = "mart_") -> DataFrame:
    """Append the pending files' fact rows to the mart and log their runs.

    ``runs_path`` is the load log's Parquet folder; new runs are appended to it after the
    fact append succeeds.  The batch and its runs are both staged before either table
    changes, so the batch cannot shift under the write.  Returns the rows that were appended.
    """
    load_runs = spark.read.parquet(runs_path)
    batch = pending_fact_rows(raw, load_runs)
    staged = f"{root.rstrip('/')}/_resume_batch"
    batch.write.mode("overwrite").parquet(staged)
    appended = spark.read.parquet(staged)
    runs, load = _staged_runs(spark, raw, load_runs, root), load_name(load_runs)
    append_fact(spark, appended, root, prefix, load)
    record_runs(runs, runs_path)
    return appended


def load_name(load_runs: DataFrame) -> str:
    """The name of the next load, the same until that load is recorded."""
    done = load_runs.filter((F.col("target") == FACT_TARGET) & (F.col("status") == SUCCEEDED))
    return f"after-{done.count()}-runs"


def _staged_runs(spark: SparkSession, raw: DataFrame, load_runs: DataFrame, root: str) -> DataFrame:
    staged = f"{root.rstrip('/')}/_resume_runs"
    new_runs(raw, load_runs).select(*RUN_COLUMNS).write.mode("overwrite").parquet(staged)
    return spark.read.parquet(staged)


def record_runs(runs: DataFrame, runs_path: str) -> None:
    """Append runs to the log. They hold one short row per export file and are written as one
    file, so that a stop cannot leave half of them recorded."""
    runs.coalesce(1).write.mode("append").parquet(runs_path)


def load_new_files(
    spark: SparkSession, raw: DataFrame, runs_path: str, root: str, load_ts: dt.datetime, prefix: str = "mart_"
) -> None:
    """Merge the pending files into all five tables of the loaded mart and log their runs.

    The files are cleaned as one batch. Customers and products that it does not mention, or
    mentions only in orders older than those stored, keep their open version. Dates replace
    those of the same month name.
    """
    load_runs = spark.read.parquet(runs_path)
    staged = f"{root.rstrip('/')}/_new_lines"
    cleaning.clean_orders(pending_lines(raw, load_runs)).write.mode("overwrite").parquet(staged)
    batch = spark.read.schema(CLEANED_SCHEMA).parquet(staged)
    runs, load = _staged_runs(spark, raw, load_runs, root), load_name(load_runs)
    incremental_load(spark, batch, root, load_ts, prefix, full_extract=False, replace_months=True, load=load)
    record_runs(runs, runs_path)


def _resume_sql() -> str:
    from ordermart.columns import FACT_COLUMNS
    from ordermart.operators.cleaning import cleaned_orders_sql

    loaded = "SELECT DISTINCT source_file FROM load_runs WHERE target = 'fact_orders' AND status = 'succeeded'"
    return f"""
WITH pending AS (SELECT * FROM order_lines_raw WHERE source_file NOT IN ({loaded})),
cleaned AS ({cleaned_orders_sql('pending')})
SELECT {', '.join(FACT_COLUMNS)} FROM cleaned
"""


# The rows a resumed fact load appends, in DuckDB SQL over the input tables.
RESUME_FACT_LOAD_SQL = _resume_sql()
