"""One spelling for each category, payment method, status and place.

Only distinct values are compared, never lines.  Applying the result joins each column with the
few values that change, so a category that holds most lines is not dealt to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.cleaning import cleaned_cte

SPELLED_COLUMNS = ["status", "category", "payment_method", "place_name", "county", "city", "state", "region", "zip"]
ZIP_DIGITS = 5


def _folded(value: Column) -> Column:
    """What two spellings of one thing share: letter case and blanks don't count."""
    return F.lower(F.regexp_replace(F.trim(value, F.lit(" \t")), "[ \t]+", " "))


def _full_zip(value: Column) -> Column:
    """A zip of fewer than five digits with its leading zeros restored."""
    return F.when(value.rlike(rf"\A[0-9]{{1,{ZIP_DIGITS - 1}}}\z"), F.lpad(value, ZIP_DIGITS, "0")).otherwise(value)


def standard_spellings(cleaned: DataFrame) -> DataFrame:
    """Each value of the spelled columns with its lines and the spelling to use for it.

    That is the spelling with most lines, of equally frequent ones the smallest. Zips have
    theirs by rule. Blank values are left out.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SPELLED_COLUMNS])
    values = cleaned.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("lines"))
    values = values.filter(F.trim("value", F.lit(" \t")) != "")
    same = Window.partitionBy("column_name", _folded(F.col("value"))).orderBy(F.desc("lines"), "value")
    standard = F.when(F.col("column_name") == "zip", _full_zip(F.col("value"))).otherwise(F.first("value").over(same))
    return values.select("column_name", "value", standard.alias("standard"), "lines")


def with_standard_spellings(cleaned: DataFrame, spellings: DataFrame) -> DataFrame:
    """``cleaned`` with every value replaced by its standard. ``spellings`` should be stored
    already, so that Spark knows its size when it picks the joins."""
    changed = spellings.filter(F.col("value") != F.col("standard"))
    lines = cleaned
    for c in SPELLED_COLUMNS:
        if c == "zip":
            lines = lines.withColumn(c, _full_zip(F.col(c)))
            continue
        new = changed.filter(F.col("column_name") == c).select(F.col("value").alias(c), F.col("standard").alias("_standard"))
        lines = lines.join(new, c, "left").withColumn(c, F.coalesce("_standard", c)).drop("_standard")
    return lines.select(*cleaned.columns)


# The same spellings in DuckDB SQL over ``order_lines_raw``.
STANDARD_SPELLINGS_SQL = cleaned_cte(f"""
, counted AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS lines FROM cleaned GROUP BY {c}" for c in SPELLED_COLUMNS)}
), folded AS (
  SELECT *, lower(regexp_replace(trim(value, ' ' || chr(9)), '[ \\t]+', ' ', 'g')) AS thing FROM counted
)
SELECT column_name, value,
       CASE WHEN column_name <> 'zip' THEN
              (SELECT arg_min(b.value, (-b.lines, b.value)) FROM folded b WHERE b.column_name = a.column_name AND b.thing = a.thing)
            WHEN regexp_full_match(value, '[0-9]{{1,4}}') THEN lpad(value, 5, '0') ELSE value END AS standard, lines
FROM folded a WHERE thing <> ''
""")
