"""A profile of the export as it is delivered, one row per column.

All columns are turned into (column, value) pairs and counted once.  Everything else comes from
those counts, which are as many as there are distinct values, so a value that half of all lines
hold is one row from the first step on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.columns import DATE_COLUMNS, DOUBLE_COLUMNS, EXPORT_COLUMNS, INTEGER_COLUMNS
from ordermart.functions.parsing import parse_integer, parse_mdy_date, parse_number
from ordermart.operators.cleaning import sql_date, sql_integer, sql_number


def column_profile(raw: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Per column: missing, blank and invalid values, distinct values, the longest value's
    length and the most frequent value (ties to the smallest) with its count."""
    pairs = F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).alias("value")) for i, c in enumerate(columns, 1)])
    counts = raw.select(F.inline(pairs)).groupBy("position", "value").agg(F.count("*").alias("n"))
    of_type = lambda names: F.col("position").isin([i for i, c in enumerate(columns, 1) if c in names])
    typed = (
        F.when(of_type(INTEGER_COLUMNS), parse_integer("value").isNotNull())
        .when(of_type(DOUBLE_COLUMNS), parse_number("value").isNotNull())
        .when(of_type(DATE_COLUMNS), parse_mdy_date("value").isNotNull())
        .otherwise(True)
    )
    blank = F.trim("value") == ""
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value")))
    found = counts.groupBy("position").agg(
        rows(F.col("value").isNull()).alias("nulls"),
        rows(blank).alias("blanks"),
        rows(~blank & ~typed).alias("invalid"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        top.alias("top"),
    )
    names = raw.sparkSession.createDataFrame(list(enumerate(columns, 1)), "position int, column_name string")
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return names.join(found, "position", "left").select(
        "position", "column_name", none("nulls"), none("blanks"), none("invalid"), none("distinct_values"), "max_length",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"),
    )


def _profile_sql(position: int, c: str) -> str:
    typed = (sql_integer(c) if c in INTEGER_COLUMNS else sql_number(c) if c in DOUBLE_COLUMNS
             else sql_date(c) if c in DATE_COLUMNS else c)
    top = f"FROM order_lines_raw WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1"
    return f"""SELECT {position} AS position, '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS nulls,
  count(*) FILTER (trim({c}) = '') AS blanks, count(*) FILTER (trim({c}) <> '' AND {typed} IS NULL) AS invalid,
  count(DISTINCT {c}) AS distinct_values, max(length({c})) AS max_length,
  (SELECT {c} {top}) AS top_value, coalesce((SELECT count(*) {top}), 0) AS top_count FROM order_lines_raw"""


# The profile in DuckDB SQL over ``order_lines_raw``.
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(i, c) for i, c in enumerate(EXPORT_COLUMNS, 1))
