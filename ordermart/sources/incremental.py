"""Incremental reading of landed export lines, driven by the load log.

The load log (``load_runs``) records one row per attempt to load an export file into a
target.  A file counts as loaded into the fact once it has a ``succeeded`` run for
``fact_orders``; every other file is pending, whatever its earlier attempts did.
Selection is by landing, never by order date, so late lines for old orders are picked
up when their file lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FACT_TARGET = "fact_orders"
SUCCEEDED = "succeeded"


def loaded_files(load_runs: DataFrame, target: str = FACT_TARGET) -> DataFrame:
    """Distinct files with at least one succeeded run for ``target``."""
    return (
        load_runs.filter((F.col("target") == target) & (F.col("status") == SUCCEEDED))
        .select("source_file")
        .distinct()
    )


def landing_mark(raw: DataFrame, load_runs: DataFrame, target: str = FACT_TARGET):
    """The latest ``landed_at`` of lines whose file is loaded into ``target`` (or None).

    One small aggregate over two columns; a single value reaches Spark's driver.
    """
    loaded = raw.select("source_file", "landed_at").join(loaded_files(load_runs, target), "source_file", "left_semi")
    return loaded.agg(F.max("landed_at")).first()[0]


def rows_after_mark(raw: DataFrame, load_runs: DataFrame, target: str = FACT_TARGET) -> DataFrame:
    """Lines that landed after the last loaded file (all lines when nothing is loaded).

    The mark is computed first and applied as a literal, so the filter is pushed into
    the Parquet scan: row groups whose ``landed_at`` statistics lie at or before the
    mark are skipped, and an incremental run reads little more than the new files.
    """
    mark = landing_mark(raw, load_runs, target)
    if mark is None:
        return raw
    return raw.filter(F.col("landed_at") > F.to_timestamp_ntz(F.lit(mark.isoformat(sep=" "))))


def pending_lines(raw: DataFrame, load_runs: DataFrame, target: str = FACT_TARGET) -> DataFrame:
    """Lines of files without a succeeded run for ``target`` (failed or running only)."""
    return raw.join(loaded_files(load_runs, target), "source_file", "left_anti")


def pending_files(raw: DataFrame, load_runs: DataFrame, target: str = FACT_TARGET) -> DataFrame:
    """One row per pending file: first landing, line count and its attempt history."""
    files = raw.groupBy("source_file").agg(
        F.min("landed_at").alias("first_landed_at"), F.count(F.lit(1)).alias("lines")
    )
    runs = load_runs.filter(F.col("target") == target)
    history = runs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
    )
    return (
        files.join(loaded_files(load_runs, target), "source_file", "left_anti")
        .join(history, "source_file", "left")
        .select(
            "source_file", "first_landed_at", "lines",
            F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status",
        )
    )


# The incremental selections stated in SQL (DuckDB dialect) over the input tables.
_LOADED_SQL = "SELECT DISTINCT source_file FROM load_runs WHERE target = 'fact_orders' AND status = 'succeeded'"
_MARK_SQL = f"(SELECT max(landed_at) FROM order_lines_raw WHERE source_file IN ({_LOADED_SQL}))"

INCREMENTAL_SCAN_SQL = f"SELECT * FROM order_lines_raw WHERE {_MARK_SQL} IS NULL OR landed_at > {_MARK_SQL}"

PENDING_FILE_RESTART_SQL = f"""
WITH files AS (
  SELECT source_file, min(landed_at) AS first_landed_at, count(*) AS lines
  FROM order_lines_raw GROUP BY 1
), attempts AS (
  SELECT source_file, count(*) AS attempts FROM load_runs WHERE target = 'fact_orders' GROUP BY 1
), last_runs AS (
  SELECT source_file, status AS last_status FROM (
    SELECT source_file, status,
           row_number() OVER (PARTITION BY source_file ORDER BY started_at DESC, run_id DESC) AS pick
    FROM load_runs WHERE target = 'fact_orders'
  ) WHERE pick = 1
)
SELECT f.source_file, f.first_landed_at, f.lines, coalesce(a.attempts, 0) AS attempts, l.last_status
FROM files f LEFT JOIN attempts a USING (source_file) LEFT JOIN last_runs l USING (source_file)
WHERE f.source_file NOT IN ({_LOADED_SQL})
"""
