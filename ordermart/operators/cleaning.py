"""Cleaning operators: from raw export lines to the 37-column cleaned table.

Each step is a plain ``DataFrame -> DataFrame`` function so callers can compose them in
another order; ``clean_orders`` chains them in the mart's order:

1. identical lines count once (``dedup_rows``);
2. one line per raw ``(order_id, item_id)`` text pair, the survivor chosen
   deterministically (``dedup_by_key``; it also removes identical lines, so step 1 is
   implied);
3. lines missing a required field, or holding only spaces there, are dropped;
4. numeric and date columns are typed leniently and columns get their mart names;
5. lines whose order id does not type are dropped;
6. ``free_products`` is derived;
7. lines whose total does not reconcile with value minus discount are dropped;
8. text columns are normalised and the state code upper-cased.

Deduplication runs before validation on purpose: an invalid copy can win the key and
then be dropped, which is what the mart has always done.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.columns import (
    CLEANED_COLUMNS,
    DATE_COLUMNS,
    DEDUP_KEY,
    DOUBLE_COLUMNS,
    EXPORT_COLUMNS,
    INTEGER_COLUMNS,
    PHONE_COLUMN,
    RAW_PHONE_HEADER,
    RENAMES,
    REPAIRED_PHONE_COLUMN,
    REQUIRED_COLUMNS,
)
from ordermart.functions.parsing import (
    parse_integer,
    parse_mdy_date,
    parse_number,
    trim_spaces,
)
from ordermart.operators.common import split_repeated

RECONCILE_TOLERANCE = 1e-6


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def export_rows(df: DataFrame) -> DataFrame:
    """The 36 export columns only; landing columns are not part of a line."""
    return df.select(*EXPORT_COLUMNS)


def repair_header(df: DataFrame, new_name: str = REPAIRED_PHONE_COLUMN) -> DataFrame:
    """Rename the phone column (``'Phone No. '`` as exported, or ``phone_no``) to ``phone``.

    Uses ``withColumnsRenamed`` because the raw header, with its dot and trailing
    space, cannot be addressed as an unquoted column name.  A table that already has
    ``phone`` is returned unchanged.
    """
    for old in (RAW_PHONE_HEADER, PHONE_COLUMN):
        if old in df.columns and new_name not in df.columns:
            return df.withColumnsRenamed({old: new_name})
    return df


def dedup_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of lines identical in every listed column (default: all).

    NULLs compare equal and text compares exactly.  Lines that occur once stay where they
    are (``split_repeated``).  The others go through a hash aggregate with a map-side partial
    step, so a line repeated millions of times is collapsed before the shuffle.
    """
    cols = list(columns) if columns is not None else df.columns
    single, others = split_repeated(df.select(*cols), cols)
    return single.union(others.distinct())


def survivor_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Default survivor order: every non-key column in table order, ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str] = DEDUP_KEY,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep one row per key, the first by ``order_by`` (default: ``survivor_order``).

    Rows whose key occurs once stay where they are (``split_repeated``); ``first_by_key``
    chooses among the others.
    """
    single, others = split_repeated(df, keys)
    return single.union(first_by_key(others, keys, order_by))


def first_by_key(
    df: DataFrame,
    keys: Sequence[str] = DEDUP_KEY,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per key as in ``dedup_by_key``, for rows whose keys mostly repeat.

    NULL keys group together.  The ``row_number() == 1`` form lets Spark insert a
    partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at most
    one row per key and a hot key cannot overload a single reducer.  Ties in the
    default order mean the rows are identical, so the result is deterministic.

    A 64-bit hash of the key leads the window partitioning.  It is a function of the
    key, so the groups are the same, but it gives the sorts a selective prefix: keys
    that share long common text prefixes (such as numeric ids) would otherwise be
    told apart only by full row comparisons.
    """
    order = list(order_by) if order_by is not None else survivor_order(df, keys)
    w = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    return (
        df.withColumn("_survivor_rank", F.row_number().over(w))
        .filter(F.col("_survivor_rank") == 1)
        .drop("_survivor_rank")
    )


def drop_null_required(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows where any required column is NULL (blank text is kept)."""
    return df.filter(_all(F.col(c).isNotNull() for c in columns))


def not_blank(c: str | Column) -> Column:
    """True for non-NULL text that is not empty after trimming spaces."""
    return trim_spaces(c) != F.lit("")


def drop_blank_required(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows where any required column is NULL or only spaces (a tab is not blank)."""
    return df.filter(_all(not_blank(F.col(c).cast("string")) for c in columns))


def cast_columns(
    df: DataFrame,
    integers: Sequence[str] = INTEGER_COLUMNS,
    doubles: Sequence[str] = DOUBLE_COLUMNS,
) -> DataFrame:
    """Type integer and double columns leniently; bad values become NULL, never errors."""
    typed = {c: parse_integer(c) for c in integers if c in df.columns}
    typed.update({c: parse_number(c) for c in doubles if c in df.columns})
    return df.withColumns(typed)


def parse_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Parse month-first date text (``M/d/yyyy``) into dates; anything else becomes NULL."""
    return df.withColumns({c: parse_mdy_date(c) for c in columns if c in df.columns})


def rename_columns(df: DataFrame, mapping: dict[str, str] = RENAMES) -> DataFrame:
    """Rename export headers to the mart's canonical names; absent columns are skipped."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def valid_key(c: str | Column) -> Column:
    """True when the key is usable: typed already, or text that types to an integer."""
    return parse_integer(c).isNotNull()


def drop_invalid_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Drop rows whose key is NULL or, for text keys, does not type to an integer."""
    if isinstance(df.schema[key].dataType, T.StringType):
        return df.filter(valid_key(key))
    return df.filter(F.col(key).isNotNull())


def free_products_expr(quantity: Column, line_value: Column, unit_price: Column) -> Column:
    """Units not charged for: ``quantity - line_value / unit_price``, unrounded.

    NULL when the price is zero or any input is NULL; negative or fractional results
    are kept because they flag dirty lines.
    """
    return F.when(unit_price != 0, quantity - F.try_divide(line_value, unit_price))


def derive_free_products(
    df: DataFrame,
    quantity: str = "quantity",
    line_value: str = "line_value",
    unit_price: str = "unit_price",
    name: str = "free_products",
) -> DataFrame:
    """Add ``free_products`` from typed quantity, line value and unit price."""
    return df.withColumn(name, free_products_expr(F.col(quantity), F.col(line_value), F.col(unit_price)))


def reposition_column(df: DataFrame, column: str, after: str) -> DataFrame:
    """Move ``column`` to just after ``after``, keeping every other column in place."""
    others = [c for c in df.columns if c != column]
    at = others.index(after) + 1
    return df.select(*others[:at], column, *others[at:])


def reconciles(total: Column, value: Column, discount: Column, eps: float = RECONCILE_TOLERANCE) -> Column:
    """``|total - (value - discount)| < eps``; NULL and NaN inputs fail."""
    return F.coalesce(F.abs(total - (value - discount)) < F.lit(eps), F.lit(False))


def reconcile_totals(
    df: DataFrame,
    total: str = "total_amount",
    value: str = "line_value",
    discount: str = "discount_amount",
    eps: float = RECONCILE_TOLERANCE,
) -> DataFrame:
    """Keep rows whose total equals value minus discount within ``eps`` (strictly).

    Text columns are typed on the fly, so the operator also runs on raw export rows and
    returns them unchanged.
    """
    def typed(c: str) -> Column:
        return parse_number(c) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)

    return df.filter(reconciles(typed(total), typed(value), typed(discount), eps))


def normalize_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every text column (or the listed ones): NULL becomes ``''``, spaces trimmed at both ends.

    Only the space character is trimmed; tabs, line breaks and non-breaking spaces stay.
    Idempotent.
    """
    cols = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    ]
    return df.withColumns({c: trim_spaces(F.coalesce(F.col(c), F.lit(""))) for c in cols})


def uppercase_codes(df: DataFrame, columns: Sequence[str] = ("state",)) -> DataFrame:
    """Upper-case code columns; NULL stays NULL and spaces are not trimmed here."""
    return df.withColumns({c: F.upper(F.col(c)) for c in columns})


def typed_export(df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Steps 4 and the reordering: type every column and name it as the cleaned table does.

    One projection builds the 36 typed, renamed columns in cleaned-table order (without
    ``free_products``). The columns ``also`` follow them unchanged.
    """
    exprs = {}
    for c in EXPORT_COLUMNS:
        if c in INTEGER_COLUMNS:
            e = parse_integer(c)
        elif c in DOUBLE_COLUMNS:
            e = parse_number(c)
        elif c in DATE_COLUMNS:
            e = parse_mdy_date(c)
        else:
            e = F.col(c)
        exprs[RENAMES.get(c, c)] = e
    return df.select(*[exprs[c].alias(c) for c in CLEANED_COLUMNS if c != "free_products"], *also)


def required_present(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Step 3 predicate: every required field non-NULL and not only spaces."""
    return _all(not_blank(c) for c in columns)


def clean_orders(raw: DataFrame) -> DataFrame:
    """The whole cleaning chain: raw export lines to the 37-column cleaned table."""
    return clean_deduplicated(dedup_by_key(export_rows(raw)))


def clean_deduplicated(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Steps 3 to 8 on lines already unique per key: validate, type, derive, reconcile
    and normalise.  Streaming jobs deduplicate by arrival and then call this.  The columns
    ``also``, none of them text, are kept after the 37 of the cleaned table."""
    lines = lines.filter(required_present())
    typed = typed_export(lines, also).filter(F.col("order_id").isNotNull())
    typed = derive_free_products(typed)
    typed = typed.filter(reconciles(F.col("total_amount"), F.col("line_value"), F.col("discount_amount")))
    typed = uppercase_codes(normalize_strings(typed))
    return typed.select(*CLEANED_COLUMNS, *also)


def after_required(raw: DataFrame) -> DataFrame:
    """Rows left after steps 1 to 3, typed (step 4): the rows the audit counts look at."""
    lines = dedup_by_key(export_rows(raw)).filter(required_present())
    return typed_export(lines)


def audit_counts(raw: DataFrame) -> DataFrame:
    """One row: ``null_order_ids`` after typing and ``surviving_rows`` after dropping them."""
    return after_required(raw).agg(
        F.count_if(F.col("order_id").isNull()).cast("bigint").alias("null_order_ids"),
        F.count(F.col("order_id")).alias("surviving_rows"),
    )


# --- The same cleaning stated in SQL (DuckDB dialect), used to check clean_orders ----

def sql_integer(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS BIGINT) END"
    )


def sql_number(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"
    )


def sql_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
    )


def _sql_typed_column(c: str) -> str:
    if c in INTEGER_COLUMNS:
        e = sql_integer(c)
    elif c in DOUBLE_COLUMNS:
        e = sql_number(c)
    elif c in DATE_COLUMNS:
        e = sql_date(c)
    else:
        e = c
    return f"{e} AS {RENAMES.get(c, c)}"


def _sql_final_column(c: str, string_columns: set[str]) -> str:
    if c == "state":
        return "upper(trim(coalesce(state, ''))) AS state"
    if c in string_columns:
        return f"trim(coalesce({c}, '')) AS {c}"
    return c


EXPORT_LIST_SQL = ", ".join(EXPORT_COLUMNS)
SURVIVOR_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in EXPORT_COLUMNS if c not in DEDUP_KEY)
REQUIRED_SQL = " AND ".join(f"trim({c}) <> ''" for c in REQUIRED_COLUMNS)
_TYPED_SQL = ",\n    ".join(_sql_typed_column(c) for c in EXPORT_COLUMNS)
_STRING_CLEANED = {
    "status", "sku", "category", "payment_method", "bi_st", "month", "name_prefix", "first_name",
    "middle_initial", "last_name", "gender", "full_name", "email", "social_security_number",
    "phone", "place_name", "county", "city", "state", "zip", "region", "user_name",
}
_FINAL_SQL = ",\n    ".join(_sql_final_column(c, _STRING_CLEANED) for c in CLEANED_COLUMNS)


def cleaning_stages_sql(
    source: str = "order_lines_raw", survivor_order: str = SURVIVOR_ORDER_SQL, key: str = "order_id, item_id"
) -> str:
    """The cleaning stages over ``source`` as DuckDB common table expressions, ending in
    ``derived`` (after step 6) and ``reconciled`` (after step 7).  ``survivor_order``
    picks the row kept per ``key`` (both may use ``landed_at``)."""
    return f"""
export AS (
  SELECT {EXPORT_LIST_SQL}, landed_at FROM {source}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {survivor_order}) AS survivor_rank
  FROM export
), required AS (
  SELECT * EXCLUDE (survivor_rank) FROM ranked WHERE survivor_rank = 1 AND {REQUIRED_SQL}
), typed AS (
  SELECT
    {_TYPED_SQL}, landed_at
  FROM required
), derived AS (
  SELECT *, CASE WHEN unit_price <> 0 THEN quantity - line_value / unit_price END AS free_products
  FROM typed
  WHERE order_id IS NOT NULL
), reconciled AS (
  SELECT * FROM derived WHERE abs(total_amount - (line_value - discount_amount)) < 1e-6
)"""


CLEANING_STAGES_SQL = cleaning_stages_sql()


def cleaned_orders_sql(
    source: str = "order_lines_raw", survivor_order: str = SURVIVOR_ORDER_SQL, also: Sequence[str] = (),
    key: str = "order_id, item_id",
) -> str:
    """The cleaned rows of ``source`` as one DuckDB statement (``also`` may add ``landed_at``)."""
    return f"""
WITH {cleaning_stages_sql(source, survivor_order, key)}
SELECT
    {", ".join([_FINAL_SQL, *also])}
FROM reconciled
"""


# The cleaned table from ``order_lines_raw`` in DuckDB SQL: key dedup with the default
# survivor order, required fields, lenient typing, valid order ids, free products,
# total reconciliation and text normalisation.
CLEANED_ORDERS_SQL = cleaned_orders_sql()


def cleaned_cte(query: str) -> str:
    """Prefix a DuckDB query with the cleaned rows as the relation ``cleaned``."""
    return f"WITH cleaned AS ({CLEANED_ORDERS_SQL})\n{query}"


# The single cleaning steps stated in SQL (DuckDB dialect) over ``order_lines_raw``.
_RAW_LIST = ", ".join(EXPORT_COLUMNS + ["source_file", "landed_at"])

REPAIR_HEADER_SQL = "SELECT * RENAME (phone_no AS phone) FROM order_lines_raw"

DEDUP_ROWS_SQL = f"SELECT DISTINCT {EXPORT_LIST_SQL} FROM order_lines_raw"

DEDUP_BY_KEY_SQL = f"""
SELECT {EXPORT_LIST_SQL} FROM (
  SELECT {EXPORT_LIST_SQL},
         row_number() OVER (PARTITION BY order_id, item_id ORDER BY {SURVIVOR_ORDER_SQL}) AS survivor_rank
  FROM order_lines_raw
) WHERE survivor_rank = 1
"""

DROP_NULL_REQUIRED_SQL = (
    f"SELECT {_RAW_LIST} FROM order_lines_raw WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS)
)

DROP_BLANK_REQUIRED_SQL = f"SELECT {_RAW_LIST} FROM order_lines_raw WHERE {REQUIRED_SQL}"

CAST_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{sql_integer(c)} AS {c}" if c in INTEGER_COLUMNS
    else f"{sql_number(c)} AS {c}" if c in DOUBLE_COLUMNS
    else c
    for c in EXPORT_COLUMNS + ["source_file", "landed_at"]
) + " FROM order_lines_raw"

PARSE_DATES_SQL = "SELECT " + ", ".join(
    f"{sql_date(c)} AS {c}" if c in DATE_COLUMNS else c for c in EXPORT_COLUMNS + ["source_file", "landed_at"]
) + " FROM order_lines_raw"

RENAME_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{c} AS {RENAMES.get(c, c)}" for c in EXPORT_COLUMNS + ["source_file", "landed_at"]
) + " FROM order_lines_raw"

_AFTER_REQUIRED_SQL = f"""
WITH ranked AS (
  SELECT {EXPORT_LIST_SQL},
         row_number() OVER (PARTITION BY order_id, item_id ORDER BY {SURVIVOR_ORDER_SQL}) AS survivor_rank
  FROM order_lines_raw
)
SELECT {sql_integer('order_id')} AS order_id FROM ranked WHERE survivor_rank = 1 AND {REQUIRED_SQL}
"""

NULL_KEY_COUNT_SQL = f"SELECT count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids FROM ({_AFTER_REQUIRED_SQL})"

SURVIVING_ROW_COUNT_SQL = f"SELECT count(order_id) AS surviving_rows FROM ({_AFTER_REQUIRED_SQL})"

DROP_INVALID_KEYS_SQL = f"SELECT {_RAW_LIST} FROM order_lines_raw WHERE {sql_integer('order_id')} IS NOT NULL"

DERIVE_FREE_PRODUCTS_SQL = f"""
SELECT order_id, item_id, quantity, line_value, unit_price,
       CASE WHEN unit_price <> 0 THEN quantity - line_value / unit_price END AS free_products
FROM (SELECT order_id, item_id, {sql_number('qty_ordered')} AS quantity, {sql_number('value')} AS line_value,
             {sql_number('price')} AS unit_price FROM order_lines_raw)
"""

RECONCILE_TOTALS_SQL = f"""
SELECT {_RAW_LIST} FROM order_lines_raw
WHERE abs({sql_number('total')} - ({sql_number('value')} - {sql_number('discount_amount')})) < 1e-6
"""

NORMALIZE_STRINGS_SQL = "SELECT " + ", ".join(
    [f"trim(coalesce({c}, '')) AS {c}" for c in EXPORT_COLUMNS + ["source_file"]] + ["landed_at"]
) + " FROM order_lines_raw"

UPPERCASE_CODES_SQL = "SELECT * REPLACE (upper(state) AS state) FROM order_lines_raw"
