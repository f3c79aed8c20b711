"""Removing the personal data of customers who no longer order, while their sales stay.

Customers are told apart by their typed id, so ``'7'`` and ``' 7.0 '`` are one.  A customer's
last order decides for all lines; a line without a usable id is judged by its own date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.columns import RAW_COLUMNS, RENAMES
from ordermart.functions.parsing import parse_integer, parse_mdy_date
from ordermart.operators.cleaning import sql_date, sql_integer

PERSONAL_COLUMNS = [
    "ref_num", "name_prefix", "first_name", "middle_initial", "last_name", "full_name", "e_mail", "ssn",
    "phone_no", "user_name",
]
DEFAULT_AS_OF = dt.date(2021, 10, 15)
DEFAULT_MAX_DAYS = 180
MOST_ID_WORDS = 1 << 20


def _too_old(day: Column, as_of: dt.date, max_days: int) -> Column:
    return F.datediff(F.lit(as_of), day) > max_days


def _line_date() -> Column:
    return F.coalesce(parse_mdy_date("order_date"), F.to_date("landed_at"))


def expired_customers(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, max_days: int = DEFAULT_MAX_DAYS) -> DataFrame:
    """Ids of customers whose latest line is more than ``max_days`` days before ``as_of``."""
    lines = raw.select(parse_integer("cust_id").alias("customer_id"), _line_date().alias("day"))
    latest = lines.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max("day").alias("day"))
    return latest.filter(_too_old(F.col("day"), as_of, max_days)).select("customer_id")


def _cleared(df: DataFrame, expired: Column, missing_text: str | None = None) -> DataFrame:
    """``df`` without personal values where ``expired``, in whichever names its columns have."""
    names = [n for c in PERSONAL_COLUMNS if (n := RENAMES.get(c, c)) in df.columns or (n := c) in df.columns]
    empty = lambda c: F.lit(missing_text if isinstance(df.schema[c].dataType, T.StringType) else None)
    return df.withColumns({c: F.when(~expired, F.col(c)).otherwise(empty(c)) for c in names})


def _with_expired(df: DataFrame, customer_id: Column, expired: DataFrame) -> DataFrame:
    """``df`` with ``_expired``, which tells whether the line's customer is among ``expired``.

    Ids are mostly consecutive, so 64 of them share one row as bits. That table is small enough to
    be sent to all tasks, and lines stay where they are. Beyond ``MOST_ID_WORDS`` rows Spark joins
    as it sees fit.
    """
    word, bit = F.shiftright(customer_id, 6), F.pmod(customer_id, F.lit(64)).cast("int")
    ids = expired.select(F.shiftright("customer_id", 6).alias("_word"), F.pmod("customer_id", F.lit(64)).cast("int").alias("_bit"))
    words = ids.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    if words.count() <= MOST_ID_WORDS:
        words = F.broadcast(words)
    known = df.join(words, word == F.col("_word"), "left")
    return known.withColumn("_expired", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)))


def expire_raw_lines(
    raw: DataFrame, expired: DataFrame, as_of: dt.date = DEFAULT_AS_OF, max_days: int = DEFAULT_MAX_DAYS
) -> DataFrame:
    """All raw lines, with NULL personal fields in those of expired customers and in old ones
    without a customer id."""
    own_date = parse_integer("cust_id").isNull() & _too_old(_line_date(), as_of, max_days)
    lines = _with_expired(raw, parse_integer("cust_id"), expired)
    return _cleared(lines, F.col("_expired") | own_date).select(*raw.columns)


def expire_cleaned_lines(
    cleaned: DataFrame, expired: DataFrame, as_of: dt.date = DEFAULT_AS_OF, max_days: int = DEFAULT_MAX_DAYS
) -> DataFrame:
    """The cleaned table after the same job. Its missing texts are ``''``, as everywhere in it.

    The table doesn't hold landing times. A line with neither customer id nor order date is
    therefore cleared, since nothing would ever show that it is old.
    """
    own_date = F.col("customer_id").isNull() & F.coalesce(_too_old(F.col("order_date"), as_of, max_days), F.lit(True))
    lines = _with_expired(cleaned, F.col("customer_id"), expired)
    return _cleared(lines, F.col("_expired") | own_date, "").select(*cleaned.columns)


def expire_history(customers: DataFrame, expired: DataFrame) -> DataFrame:
    """The customer dimension with NULL personal fields in every version of expired customers."""
    versions = _with_expired(customers, F.col("customer_id"), expired)
    return _cleared(versions, F.col("_expired")).select(*customers.columns)


_SQL_COLUMNS = ", ".join(
    f"CASE WHEN {DEFAULT_MAX_DAYS} >= DATE '{DEFAULT_AS_OF}' - last_day THEN {c} END AS {c}" if c in PERSONAL_COLUMNS else c
    for c in RAW_COLUMNS
)

# The raw lines after the job in DuckDB SQL over ``order_lines_raw``.
EXPIRED_LINES_SQL = f"""
WITH dated AS (
  SELECT *, {sql_integer("cust_id")} AS typed_id, coalesce({sql_date("order_date")}, CAST(landed_at AS DATE)) AS day FROM order_lines_raw
), judged AS (
  SELECT *, CASE WHEN typed_id IS NULL THEN day ELSE max(day) OVER (PARTITION BY typed_id) END AS last_day FROM dated
)
SELECT {_SQL_COLUMNS} FROM judged
"""
