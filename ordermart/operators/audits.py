"""Audits of the cleaning job: what was rejected and why, step counts, duplicates,
late arrivals and reconciliation failures.

``classify_lines`` gives every distinct export line, with its number of copies, the
reason it is rejected (or NULL when it becomes a cleaned row).  Quarantine and step
counts both derive from it, so they always agree with ``clean_orders``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.columns import DEDUP_KEY, EXPORT_COLUMNS, REQUIRED_COLUMNS
from ordermart.functions.parsing import parse_integer, parse_mdy_date, parse_number
from ordermart.operators.cleaning import (
    dedup_by_key,
    export_rows,
    first_by_key,
    reconciles,
    required_present,
    typed_export,
)
from ordermart.operators.common import split_repeated

# Rejection reasons, in the order of the cleaning steps that apply them.
REASONS = [
    "duplicate_row",      # step 1: a further copy of an identical line
    "duplicate_key",      # step 2: not the survivor of its (order_id, item_id) key
    "missing_required",   # step 3: a required field is NULL
    "blank_required",     # step 3: a required field holds only spaces
    "invalid_order_id",   # step 5: the order id does not type to an integer
    "total_mismatch",     # step 7: total differs from value minus discount
]

COPIES_AT_ONCE = 10_000

# The cleaning steps as the run log names them.
STEP_NAMES = [
    "dedup_rows", "dedup_by_key", "drop_required", "cast_and_parse",
    "drop_invalid_keys", "derive_free_products", "reconcile_totals", "normalize_strings",
]


def _counted_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct export lines with ``_copies`` (their multiplicity): those alone with their key,
    which stay where they are, and all others, from a hash aggregate (partial counts map-side)."""
    single, others = split_repeated(export_rows(raw), DEDUP_KEY)
    counted = others.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return single.withColumn("_copies", F.lit(1).cast("bigint")), counted


def classify_lines(raw: DataFrame) -> DataFrame:
    """Distinct export lines with ``_copies`` (their multiplicity) and ``reason``.

    A line alone with its key survives.  Among the others the survivor of each key comes from ``first_by_key`` and is matched back on the whole
    line as one struct key (NULL fields compare equal inside a struct); distinct lines
    are unique on it, so that join has no hot key even when one order id holds most
    lines.
    """
    single, counted = _counted_lines(raw)
    survivors = first_by_key(counted.select(*EXPORT_COLUMNS)).select(
        F.struct(*EXPORT_COLUMNS).alias("_line"), F.lit(True).alias("_survivor")
    )
    tagged = counted.withColumn("_line", F.struct(*EXPORT_COLUMNS)).join(survivors, "_line", "left").select(
        *EXPORT_COLUMNS, "_copies", "_survivor"
    )
    tagged = single.withColumn("_survivor", F.lit(True)).unionByName(tagged)
    total = parse_number("total")
    value = parse_number("value")
    discount = parse_number("discount_amount")
    required_null = reduce(lambda a, b: a | b, [F.col(x).isNull() for x in REQUIRED_COLUMNS])
    reason = (
        F.when(F.col("_survivor").isNull(), F.lit("duplicate_key"))
        .when(required_null, F.lit("missing_required"))
        .when(~required_present(), F.lit("blank_required"))
        .when(parse_integer("order_id").isNull(), F.lit("invalid_order_id"))
        .when(~reconciles(total, value, discount), F.lit("total_mismatch"))
    )
    return tagged.select(*EXPORT_COLUMNS, "_copies", reason.alias("reason"))


def quarantine_rejected_lines(raw: DataFrame) -> DataFrame:
    """Every export line the cleaning rejects, as exported, with the first reason.

    Of ``n`` identical lines, ``n - 1`` are listed as ``duplicate_row``; the remaining copy
    carries the reason of any later step that rejects it.  Cleaned rows plus these rows
    equal the input row count.
    """
    classified = classify_lines(raw)
    # A line may be resent any number of times: its copies are made in chunks of bounded size.
    chunks = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies") - 1, F.lit(COPIES_AT_ONCE).cast("bigint")))
    chunked = classified.filter(F.col("_copies") > 1).select(*EXPORT_COLUMNS, "_copies", chunks.alias("_from"))
    here = F.least(F.col("_copies") - F.col("_from"), F.lit(COPIES_AT_ONCE).cast("bigint")).cast("int")
    copies = chunked.select(*EXPORT_COLUMNS, F.explode(F.array_repeat(F.lit("duplicate_row"), here)).alias("reason"))
    rejected = classified.filter(F.col("reason").isNotNull()).select(*EXPORT_COLUMNS, "reason")
    return copies.unionByName(rejected)


def cleaning_audit_counts(raw: DataFrame) -> DataFrame:
    """Rows into and out of each of the eight cleaning steps, for the run log.

    Only lines that may share their key are grouped; the input and distinct line counts
    come from scalar subqueries, and one pass over the key survivors counts what steps 3, 5
    and 7 remove (step 2 removes the distinct lines that do not survive).
    """
    single, others = _counted_lines(raw)
    counted = single.unionByName(others)
    order = [F.col(c).asc_nulls_last() for c in EXPORT_COLUMNS if c not in DEDUP_KEY]
    survivors = single.unionByName(first_by_key(others, DEDUP_KEY, order))
    required_null = reduce(lambda a, b: a | b, [F.col(x).isNull() for x in REQUIRED_COLUMNS])
    missing = required_null | ~F.coalesce(required_present(), F.lit(False))
    invalid = ~missing & parse_integer("order_id").isNull()
    mismatch = ~missing & ~invalid & ~reconciles(
        parse_number("total"), parse_number("value"), parse_number("discount_amount")
    )
    n0 = counted.agg(F.sum("_copies")).scalar()
    distinct = counted.agg(F.count(F.lit(1))).scalar()
    totals = survivors.agg(
        F.count(F.lit(1)).alias("kept2"),
        F.count_if(missing).cast("bigint").alias("l3"),
        F.count_if(invalid).cast("bigint").alias("l5"),
        F.count_if(mismatch).cast("bigint").alias("l7"),
    ).select(
        n0.alias("n0"),
        (n0 - distinct).alias("l1"),
        (distinct - F.col("kept2")).alias("l2"),
        "l3", "l5", "l7",
    )
    losses = ["l1", "l2", "l3", None, "l5", None, "l7", None]
    rows = []
    rows_in: Column = F.col("n0")
    for i, (name, loss) in enumerate(zip(STEP_NAMES, losses), start=1):
        rows_out = rows_in - F.col(loss) if loss else rows_in
        rows.append(F.struct(
            F.lit(i).alias("step"), F.lit(name).alias("name"),
            rows_in.cast("bigint").alias("rows_in"), rows_out.cast("bigint").alias("rows_out"),
        ))
        rows_in = rows_out
    return totals.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Keys (raw order and item text) delivered more than once: copies, distinct
    versions and the distinct statuses among them."""
    keyed = export_rows(raw).filter(F.col("order_id").isNotNull() & F.col("item_id").isNotNull())
    _, repeated = split_repeated(keyed, DEDUP_KEY)
    versions = repeated.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(*DEDUP_KEY)
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
        .filter(F.col("copies") > 1)
    )


def late_arrival_report(raw: DataFrame, max_days: int = 2) -> DataFrame:
    """Per landing day: lines, lines landing more than ``max_days`` after their order
    date, and the longest delay in days."""
    landed = F.to_date("landed_at")
    delay = F.datediff(landed, parse_mdy_date("order_date"))
    return (
        raw.select(landed.alias("landed_date"), delay.alias("_delay"))
        .groupBy("landed_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_delay") > max_days).cast("bigint").alias("late_lines"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def reconciliation_failures(raw: DataFrame) -> DataFrame:
    """Lines that reach the total reconciliation (after steps 1 to 6) and fail it."""
    lines = dedup_by_key(export_rows(raw)).filter(required_present())
    typed = typed_export(lines).filter(F.col("order_id").isNotNull())
    failing = typed.filter(~reconciles(F.col("total_amount"), F.col("line_value"), F.col("discount_amount")))
    expected = F.col("line_value") - F.col("discount_amount")
    return failing.select(
        "order_id", "item_id", "total_amount", "line_value", "discount_amount",
        expected.alias("expected"), (F.col("total_amount") - expected).alias("difference"),
    )


def unusable_line(total: Column | None = None) -> Column:
    """True for a line that steps 3 to 7 would reject on its own (used by file audits)."""
    t = parse_number("total") if total is None else total
    return ~F.coalesce(
        required_present()
        & parse_integer("order_id").isNotNull()
        & reconciles(t, parse_number("value"), parse_number("discount_amount")),
        F.lit(False),
    )


__all__ = [
    "REASONS", "STEP_NAMES", "classify_lines", "cleaning_audit_counts", "duplicate_line_report",
    "late_arrival_report", "quarantine_rejected_lines", "reconciliation_failures",
    "unusable_line",
]


# --- The audits stated in SQL (DuckDB dialect) over ``order_lines_raw`` ---------------

def _classified_sql() -> str:
    from ordermart.operators.cleaning import (
        EXPORT_LIST_SQL, REQUIRED_SQL, SURVIVOR_ORDER_SQL, sql_integer, sql_number,
    )
    missing = " OR ".join(f"{c} IS NULL" for c in REQUIRED_COLUMNS)
    mismatch = (
        f"NOT coalesce(abs({sql_number('total')} - ({sql_number('value')} - "
        f"{sql_number('discount_amount')})) < 1e-6, false)"
    )
    return f"""
counted AS (
  SELECT {EXPORT_LIST_SQL}, count(*) AS copies FROM order_lines_raw GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, item_id ORDER BY {SURVIVOR_ORDER_SQL}) AS survivor_rank
  FROM counted
), classified AS (
  SELECT {EXPORT_LIST_SQL}, copies,
    CASE WHEN survivor_rank > 1 THEN 'duplicate_key'
         WHEN {missing} THEN 'missing_required'
         WHEN NOT ({REQUIRED_SQL}) THEN 'blank_required'
         WHEN {sql_integer('order_id')} IS NULL THEN 'invalid_order_id'
         WHEN {mismatch} THEN 'total_mismatch'
    END AS reason
  FROM ranked
)"""


_EXPORTS = ", ".join(EXPORT_COLUMNS)

QUARANTINE_REJECTED_LINES_SQL = f"""
WITH {_classified_sql()}
SELECT {_EXPORTS}, unnest(list_transform(range(copies - 1), lambda x: 'duplicate_row')) AS reason
FROM classified WHERE copies > 1
UNION ALL
SELECT {_EXPORTS}, reason FROM classified WHERE reason IS NOT NULL
"""

CLEANING_AUDIT_COUNTS_SQL = f"""
WITH {_classified_sql()}, totals AS (
  SELECT sum(copies) AS n0, sum(copies - 1) AS l1,
         count(*) FILTER (WHERE reason = 'duplicate_key') AS l2,
         count(*) FILTER (WHERE reason IN ('missing_required', 'blank_required')) AS l3,
         count(*) FILTER (WHERE reason = 'invalid_order_id') AS l5,
         count(*) FILTER (WHERE reason = 'total_mismatch') AS l7
  FROM classified
)
SELECT 1 AS step, 'dedup_rows' AS name, n0 AS rows_in, n0 - l1 AS rows_out FROM totals
UNION ALL SELECT 2, 'dedup_by_key', n0 - l1, n0 - l1 - l2 FROM totals
UNION ALL SELECT 3, 'drop_required', n0 - l1 - l2, n0 - l1 - l2 - l3 FROM totals
UNION ALL SELECT 4, 'cast_and_parse', n0 - l1 - l2 - l3, n0 - l1 - l2 - l3 FROM totals
UNION ALL SELECT 5, 'drop_invalid_keys', n0 - l1 - l2 - l3, n0 - l1 - l2 - l3 - l5 FROM totals
UNION ALL SELECT 6, 'derive_free_products', n0 - l1 - l2 - l3 - l5, n0 - l1 - l2 - l3 - l5 FROM totals
UNION ALL SELECT 7, 'reconcile_totals', n0 - l1 - l2 - l3 - l5, n0 - l1 - l2 - l3 - l5 - l7 FROM totals
UNION ALL SELECT 8, 'normalize_strings', n0 - l1 - l2 - l3 - l5 - l7, n0 - l1 - l2 - l3 - l5 - l7 FROM totals
"""

DUPLICATE_LINE_REPORT_SQL = f"""
WITH versions AS (
  SELECT {_EXPORTS}, count(*) AS copies FROM order_lines_raw
  WHERE order_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, item_id, sum(copies) AS copies, count(*) AS versions,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []) AS statuses
FROM versions GROUP BY 1, 2 HAVING sum(copies) > 1
"""


def _late_sql(max_days: int = 2) -> str:
    from ordermart.operators.cleaning import sql_date

    return f"""
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('day', {sql_date('order_date')}, CAST(landed_at AS DATE)) > {max_days}) AS late_lines,
       CAST(max(date_diff('day', {sql_date('order_date')}, CAST(landed_at AS DATE))) AS INTEGER) AS max_delay_days
FROM order_lines_raw GROUP BY 1
"""


LATE_ARRIVAL_REPORT_SQL = _late_sql()


def _failures_sql() -> str:
    from ordermart.operators.cleaning import CLEANING_STAGES_SQL

    return f"""
WITH {CLEANING_STAGES_SQL}
SELECT order_id, item_id, total_amount, line_value, discount_amount,
       line_value - discount_amount AS expected, total_amount - (line_value - discount_amount) AS difference
FROM derived
WHERE NOT coalesce(abs(total_amount - (line_value - discount_amount)) < 1e-6, false)
"""


RECONCILIATION_FAILURES_SQL = _failures_sql()


def partition_pruning(stored: DataFrame, partition: str) -> DataFrame:
    """Per value of a stored table's partition column, what a read filtered on it opens.

    Such a read opens all files of that partition and no others, so its rows and files are
    counted by file path, for all values in one pass. The counts come from the files'
    footers; no column is read.
    """
    files = stored.groupBy(partition, F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    read = files.groupBy(partition).agg(F.sum("rows").alias("rows_read"), F.count(F.lit(1)).alias("files_read"))
    # one row per partition value, so totals over all of them are small
    everything = Window.partitionBy(F.lit(0))
    return read.select(
        partition,
        F.sum("rows_read").over(everything).alias("rows_total"), "rows_read",
        F.sum("files_read").over(everything).alias("files_total"), "files_read",
    )
