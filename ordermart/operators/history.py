"""Keeping dimensions current: SCD type 2 history, keyed upserts, scoped merges, and
the checks and views that read versioned history.

Versioned tables carry ``valid_from`` and ``valid_to`` as a half-open interval, NULL
``valid_to`` meaning current.  Every merge is a pure DataFrame function of the target
and the batch; ``ordermart.sinks`` writes the result and switches to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LOAD_TS = dt.datetime(2021, 10, 15, 0, 0, 0)
DEFAULT_AS_OF = dt.datetime(2020, 1, 1, 0, 0, 0)


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _same(left: DataFrame | str, right: str, attributes: Sequence[str]) -> Column:
    """Null-safe equality of every attribute between two aliased sides."""
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}.{a}").eqNullSafe(F.col(f"{right}.{a}")) for a in attributes],
        F.lit(True),
    )


def scd2_merge(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    attributes: Sequence[str],
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
    merge_scope: str | None = None,
    retire_absent: bool = False,
) -> DataFrame:
    """Merge a batch (one row per non-NULL key) into type 2 history.

    * a batch key without an open version gets a version opening at ``load_ts``;
    * an open version equal to the batch row (NULL equals NULL) stays as it is;
    * an open version that differs is closed at ``load_ts`` and the batch row opens;
    * an open key absent from the batch is closed when its ``merge_scope`` value occurs
      in the batch (or, with no scope, when ``retire_absent`` declares a full
      snapshot), and kept otherwise;
    * closed versions never change.

    A merge that would close a version opened at or after ``load_ts`` fails while it
    runs (``raise_error``), so nothing is written.  Use scopes only with full extracts:
    a partial batch would retire every unmentioned key of a scope it touches.
    """
    load = _ts(load_ts)
    cols = [key, *attributes]
    b = batch.select(*cols).alias("b")
    t = target.alias("t")
    open_t = t.filter(F.col("t.valid_to").isNull())
    closed_t = t.filter(F.col("t.valid_to").isNotNull())

    matched = open_t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}"), "left")
    in_batch = F.col(f"b.{key}").isNotNull()
    unchanged = in_batch & _same("t", "b", attributes)
    if merge_scope is not None:
        scopes = batch.select(F.col(merge_scope).alias("_scope")).distinct().withColumn("_scoped", F.lit(True))
        matched = matched.join(scopes, F.col(f"t.{merge_scope}") == F.col("_scope"), "left")
        absent_closes = F.col("_scoped").isNotNull()
    else:
        absent_closes = F.lit(bool(retire_absent))
    closes = (in_batch & ~unchanged) | (~in_batch & absent_closes)
    too_early = closes & (F.col("t.valid_from") >= load)
    new_valid_to = (
        F.when(too_early, F.raise_error(F.lit(f"load_ts {load_ts} is not later than an open version it would close")))
        .when(closes, load)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )
    kept_open = matched.select(
        *[F.col(f"t.{c}") for c in cols], F.col("t.valid_from"), new_valid_to.alias("valid_to")
    )
    unchanged_keys = matched.filter(unchanged).select(F.col(f"t.{key}").alias(key))
    opened = (
        batch.select(*cols)
        .join(unchanged_keys, key, "left_anti")
        .withColumn("valid_from", load)
        .withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    )
    closed = closed_t.select(*[F.col(f"t.{c}") for c in cols], "t.valid_from", "t.valid_to")
    return closed.unionByName(kept_open).unionByName(opened)


def without_outdated(
    batch: DataFrame, target: DataFrame, key: str, lines: DataFrame, stored_lines: DataFrame, moment: str = "order_date"
) -> DataFrame:
    """``batch`` without the keys that it knows only from older lines than those stored.

    Late files bring old lines, whose attributes must not replace newer ones. A key is left out
    if it has an open version in ``target`` and its latest ``moment`` in ``lines`` is earlier
    than in ``stored_lines`` (NULL is earliest). Both sides are reduced to one row per key
    before they meet, so a frequent key costs no more than others.
    """
    arrived = lines.groupBy(key).agg(F.max(moment).alias("_arrived"))
    stored = stored_lines.groupBy(key).agg(F.max(moment).alias("_stored"))
    newer_stored = F.col("_stored").isNotNull() & (F.col("_arrived").isNull() | (F.col("_arrived") < F.col("_stored")))
    outdated = arrived.join(stored, key).filter(newer_stored)
    open_keys = target.filter(F.col("valid_to").isNull()).select(key)
    return batch.join(outdated.join(open_keys, key, "left_semi").select(key), key, "left_anti")


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows replace or add rows by key; target rows the batch does not mention stay."""
    return batch.unionByName(target.join(batch.select(key), key, "left_anti"))


def merge_by_scope(target: DataFrame, batch: DataFrame, key: str, merge_scope: str) -> DataFrame:
    """Like ``upsert_by_key``, and target rows whose ``merge_scope`` value occurs in the
    batch are deleted even when the batch does not hold their key."""
    scopes = batch.select(merge_scope).distinct()
    rest = target.join(batch.select(key), key, "left_anti").join(scopes, merge_scope, "left_anti")
    return batch.unionByName(rest)


def changed_attributes(
    target: DataFrame, batch: DataFrame, key: str, attributes: Sequence[str], open_only: bool = True
) -> DataFrame:
    """Per key present in both ``target`` (its open versions, unless ``open_only`` is off
    for unversioned tables) and ``batch``: the sorted names of the attributes that
    differ (NULL equal to NULL); unchanged keys give no row."""
    if open_only:
        target = target.filter(F.col("valid_to").isNull())
    t = target.select(key, *attributes).alias("t")
    b = batch.select(key, *attributes).alias("b")
    names = F.array(*[
        F.when(~F.col(f"t.{a}").eqNullSafe(F.col(f"b.{a}")), F.lit(a)) for a in attributes
    ])
    changed = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    out = t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}")).select(F.col(f"t.{key}").alias(key), changed.alias("changed"))
    return out.filter(F.size("changed") > 0)


def as_of(history: DataFrame, moment: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Versions valid at ``moment``: ``valid_from <= moment < valid_to`` (or still open)."""
    m = _ts(moment)
    return history.filter((F.col("valid_from") <= m) & (F.col("valid_to").isNull() | (m < F.col("valid_to"))))


def effective_intervals(history: DataFrame, key: str) -> DataFrame:
    """Versions with the time (``_effective_from`` to ``_effective_to``) in which they count.

    At any moment the latest-starting version that is valid counts.  In a sound history
    that is each version's own interval.  Where versions of a key overlap, its time is cut
    at every start and end, and each piece goes to the version that counts there; only
    such keys pair their versions.  Empty intervals never count.
    """
    end = F.coalesce(F.col("valid_to"), F.lit(dt.datetime(9999, 12, 31)).cast("timestamp_ntz"))
    sound = history.filter(F.col(key).isNotNull() & (end > F.col("valid_from")))
    before = Window.partitionBy(key).orderBy("valid_from", end).rowsBetween(Window.unboundedPreceding, -1)
    overlapping = (
        sound.select(key, "valid_from", F.max(end).over(before).alias("_prior_end"))
        .filter(F.col("valid_from") < F.col("_prior_end")).select(key).distinct()
    )
    own = sound.join(overlapping, key, "left_anti").select(
        *history.columns, F.col("valid_from").alias("_effective_from"), F.col("valid_to").alias("_effective_to")
    )
    mixed = sound.join(overlapping, key, "left_semi").select(*history.columns)
    cuts = mixed.select(key, F.explode(F.array("valid_from", "valid_to")).alias("_effective_from"))
    cuts = cuts.filter("_effective_from IS NOT NULL").distinct().withColumn(
        "_effective_to", F.lead("_effective_from").over(Window.partitionBy(key).orderBy("_effective_from"))
    )
    valid = (F.col("valid_from") <= F.col("_effective_from")) & (end > F.col("_effective_from"))
    latest = F.max_by(F.struct(*history.columns), F.struct(F.col("valid_from"), end)).alias("_version")
    pieces = mixed.join(cuts, key).filter(valid).groupBy(key, "_effective_from", "_effective_to").agg(latest)
    return own.unionByName(pieces.select("_version.*", "_effective_from", "_effective_to"))


def attach_version(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    moment: Column,
    attributes: Sequence[str],
    prefix_from: str = "version_from",
) -> DataFrame:
    """Point-in-time join: attach to each fact row the version of its ``key`` valid at
    ``moment`` (its ``valid_from`` as ``prefix_from`` and the listed attributes).

    Effective intervals never overlap, so at most one version matches and the fact's
    row count is kept.  To keep candidate pairs few even for a key with many versions
    and many facts, the join is split:

    * closed versions are spread over the calendar years they cover and joined on
      (key, year of ``moment``) plus the interval test, so a fact row only meets the
      versions that overlap its year;
    * the open-ended version (at most one per key) is joined on the key alone.

    Skewed keys are split further by adaptive execution.
    """
    versions = effective_intervals(history, key).select(
        F.col(key).alias("_vkey"),
        F.col("valid_from").alias("_vfrom"),
        F.col("_effective_from").alias("_vstart"),
        F.col("_effective_to").alias("_vto"),
        *[F.col(a).alias(f"_v_{a}") for a in attributes],
    )
    last_covered = F.col("_vto") - F.expr("INTERVAL 1 MICROSECOND")
    closed = versions.filter(F.col("_vto").isNotNull() & (F.col("_vto") > F.col("_vstart"))).withColumn(
        "_vyear", F.explode(F.sequence(F.year("_vstart"), F.year(last_covered)))
    )
    open_ended = versions.filter(F.col("_vto").isNull())
    closed_cols = {c: f"_c{c}" for c in closed.columns}
    closed = closed.select(*[F.col(c).alias(n) for c, n in closed_cols.items()])
    open_cols = {c: f"_o{c}" for c in open_ended.columns}
    open_ended = open_ended.select(*[F.col(c).alias(n) for c, n in open_cols.items()])

    with_moment = facts.withColumn("_moment", moment)
    in_closed = (
        (F.col(key) == F.col("_c_vkey"))
        & (F.year("_moment") == F.col("_c_vyear"))
        & (F.col("_c_vstart") <= F.col("_moment"))
        & (F.col("_moment") < F.col("_c_vto"))
    )
    step = with_moment.join(closed, in_closed, "left")
    in_open = (
        F.col("_c_vkey").isNull()
        & (F.col(key) == F.col("_o_vkey"))
        & (F.col("_o_vstart") <= F.col("_moment"))
    )
    joined = step.join(open_ended, in_open, "left")
    return joined.select(
        *[c for c in facts.columns],
        F.coalesce("_c_vfrom", "_o_vfrom").alias(prefix_from),
        *[F.coalesce(f"_c_v_{a}", f"_o_v_{a}").alias(a) for a in attributes],
    )


def integrity_problems(history: DataFrame, key: str, table_name: str) -> DataFrame:
    """Broken validity intervals per key: ``many_open``, ``overlap``, ``empty_interval``.

    Overlaps are found in one ordered pass per key (a version overlaps when it starts
    before the latest end of the versions that start before or with it), so no pairs
    of versions are ever formed.
    """
    far = F.lit(dt.datetime(9999, 12, 31)).cast("timestamp_ntz")
    end = F.coalesce(F.col("valid_to"), far)
    empty = F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))
    versions = history.select(F.col(key).alias("key"), "valid_from", "valid_to").withColumn("_empty", empty)
    w = (
        Window.partitionBy("key")
        .orderBy(F.col("valid_from").asc(), end.asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    nonempty = versions.filter(~F.col("_empty")).withColumn("_end", end)
    overlaps = (
        nonempty.withColumn("_prior_end", F.max("_end").over(w))
        .filter(F.col("valid_from") < F.col("_prior_end"))
        .select("key", F.lit("overlap").alias("problem"))
    )
    many_open = (
        versions.groupBy("key")
        .agg(F.count_if(F.col("valid_to").isNull()).alias("_open"))
        .filter(F.col("_open") > 1)
        .select("key", F.lit("many_open").alias("problem"))
    )
    empties = versions.filter("_empty").select("key", F.lit("empty_interval").alias("problem"))
    return (
        many_open.unionByName(overlaps).unionByName(empties)
        .distinct()
        .select(F.lit(table_name).alias("table_name"), F.col("key").cast("bigint").alias("key"), "problem")
    )


def dimension_orphans(facts: DataFrame, key: str, dimension_keys: DataFrame, name: str) -> DataFrame:
    """One row for a dimension: fact rows whose non-NULL key has no dimension row, the
    distinct such keys, and fact rows with a NULL key.  Rows are counted per key before the
    join, so a key with very many rows meets its dimension row once."""
    known = dimension_keys.select(F.col(dimension_keys.columns[0]).alias(key)).distinct().withColumn("_known", F.lit(True))
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).join(known, key, "left")
    missing = F.col(key).isNotNull() & F.col("_known").isNull()
    rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("_rows"))), F.lit(0)).cast("bigint")
    return counts.agg(
        F.lit(name).alias("dimension"),
        rows(missing).alias("missing_rows"),
        F.count_if(missing).cast("bigint").alias("missing_keys"),
        rows(F.col(key).isNull()).alias("null_keys"),
    )


# --- Merges and checks stated in SQL (DuckDB dialect) ----------------------------------

def _scd2_sql(batch_sql: str, target: str, key: str, attributes: Sequence[str], scope: str,
              load_ts: str = "2021-10-15 00:00:00") -> str:
    same = " AND ".join(f"t.{a} IS NOT DISTINCT FROM b.{a}" for a in attributes)
    cols = ", ".join([key, *attributes])
    tcols = ", ".join(f"t.{c}" for c in [key, *attributes])
    return f"""
, batch AS ({batch_sql}),
matched AS (
  SELECT {tcols}, t.valid_from, b.{key} IS NOT NULL AS in_batch,
         b.{key} IS NOT NULL AND {same} AS unchanged,
         coalesce(t.{scope} IN (SELECT {scope} FROM batch), false) AS scoped
  FROM (SELECT * FROM {target} WHERE valid_to IS NULL) t LEFT JOIN batch b ON t.{key} = b.{key}
)
SELECT {cols}, valid_from, valid_to FROM {target} WHERE valid_to IS NOT NULL
UNION ALL
SELECT {cols}, valid_from,
       CASE WHEN (in_batch AND NOT unchanged) OR (NOT in_batch AND scoped) THEN TIMESTAMP '{load_ts}' END
FROM matched
UNION ALL
SELECT {cols}, TIMESTAMP '{load_ts}', CAST(NULL AS TIMESTAMP) FROM batch
WHERE {key} NOT IN (SELECT {key} FROM matched WHERE unchanged)
"""


def _history_sql() -> dict[str, str]:
    from ordermart.columns import CUSTOMER_ATTRIBUTES, LOCATION_ATTRIBUTES, PRODUCT_ATTRIBUTES
    from ordermart.operators.cleaning import cleaned_cte
    from ordermart.operators.model import CUSTOMER_SOURCE_SQL, DATE_ATTRIBUTES_SQL, latest_row_sql

    customers = latest_row_sql("customer_id", CUSTOMER_ATTRIBUTES, "order_date", CUSTOMER_SOURCE_SQL)
    products = latest_row_sql("item_id", PRODUCT_ATTRIBUTES, "order_date", "cleaned")
    locations = latest_row_sql("zip", LOCATION_ATTRIBUTES, None, "(SELECT * FROM cleaned WHERE zip <> '')")
    dates = f"SELECT date, {DATE_ATTRIBUTES_SQL} FROM (SELECT DISTINCT order_date AS date FROM cleaned WHERE order_date IS NOT NULL)"

    def changed(target: str, attrs: Sequence[str], key: str) -> str:
        names = ", ".join(f"CASE WHEN t.{a} IS DISTINCT FROM b.{a} THEN '{a}' END" for a in attrs)
        return (
            f"SELECT t.{key}, list_sort(list_filter([{names}], lambda x: x IS NOT NULL)) AS changed "
            f"FROM {target} t JOIN batch b ON t.{key} = b.{key} "
            f"WHERE len(list_filter([{names}], lambda x: x IS NOT NULL)) > 0"
        )

    def orphans(name: str, key: str, dim: str) -> str:
        return f"""
SELECT '{name}' AS dimension,
       count(*) FILTER (WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT k FROM {dim})) AS missing_rows,
       count(DISTINCT f.{key}) FILTER (WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT k FROM {dim})) AS missing_keys,
       count(*) FILTER (WHERE f.{key} IS NULL) AS null_keys
FROM cleaned f"""

    def problems(table: str, key: str) -> str:
        far = "TIMESTAMP '9999-12-31'"
        return f"""
SELECT '{table}' AS table_name, {key} AS key, 'many_open' AS problem FROM {table}
GROUP BY {key} HAVING count(*) FILTER (WHERE valid_to IS NULL) > 1
UNION
SELECT '{table}', a.{key}, 'overlap' FROM {table} a JOIN {table} b
  ON a.{key} = b.{key} AND (a.valid_from, coalesce(a.valid_to, {far})) <> (b.valid_from, coalesce(b.valid_to, {far}))
  AND a.valid_from < coalesce(b.valid_to, {far}) AND b.valid_from < coalesce(a.valid_to, {far})
  AND coalesce(a.valid_to, {far}) > a.valid_from AND coalesce(b.valid_to, {far}) > b.valid_from
UNION
SELECT '{table}', {key}, 'empty_interval' FROM {table} WHERE valid_to <= valid_from"""

    return {
        "scd2_customers": cleaned_cte(_scd2_sql(customers, "customer_history", "customer_id", CUSTOMER_ATTRIBUTES, "customer_since")),
        "scd2_products": cleaned_cte(_scd2_sql(products, "product_history", "item_id", PRODUCT_ATTRIBUTES, "category")),
        "upsert_locations": cleaned_cte(f"""
, batch AS ({locations})
SELECT * FROM batch UNION ALL
SELECT zip, place_name, county, city, state, region FROM location_current WHERE zip NOT IN (SELECT zip FROM batch)"""),
        "merge_dates_by_scope": cleaned_cte(f"""
, batch AS ({dates})
SELECT * FROM batch UNION ALL
SELECT date, date_key, year, quarter, month, day_of_week, is_weekend FROM date_current
WHERE date NOT IN (SELECT date FROM batch) AND month NOT IN (SELECT month FROM batch)"""),
        "customer_change_events": cleaned_cte(
            f", batch AS ({customers})\n"
            + changed("(SELECT * FROM customer_history WHERE valid_to IS NULL)", CUSTOMER_ATTRIBUTES, "customer_id")
        ),
        "location_drift_report": cleaned_cte(
            f", batch AS ({locations})\n" + changed("location_current", LOCATION_ATTRIBUTES, "zip")
        ),
        "customer_as_of": (
            "SELECT * FROM customer_history WHERE valid_from <= TIMESTAMP '2020-01-01 00:00:00' "
            "AND (valid_to IS NULL OR TIMESTAMP '2020-01-01 00:00:00' < valid_to)"
        ),
        "fact_with_customer_version": cleaned_cte("""
SELECT f.order_id, f.item_id, f.order_date, f.customer_id, f.total_amount, h.valid_from AS version_from, h.zip
FROM cleaned f LEFT JOIN customer_history h
  ON h.customer_id = f.customer_id AND h.valid_from <= CAST(f.order_date AS TIMESTAMP)
 AND (h.valid_to IS NULL OR CAST(f.order_date AS TIMESTAMP) < h.valid_to)"""),
        "history_integrity_check": problems("customer_history", "customer_id") + "\nUNION\n"
        + problems("product_history", "item_id"),
        "fact_dimension_orphans": cleaned_cte(
            ", oc AS (SELECT customer_id AS k FROM customer_history WHERE valid_to IS NULL),"
            " op AS (SELECT item_id AS k FROM product_history WHERE valid_to IS NULL),"
            " od AS (SELECT date AS k FROM date_current)"
            + orphans("customer", "customer_id", "oc") + "\nUNION ALL"
            + orphans("product", "item_id", "op") + "\nUNION ALL" + orphans("date", "order_date", "od")
        ),
    }


HISTORY_SQL = _history_sql()
SCD2_CUSTOMERS_SQL = HISTORY_SQL["scd2_customers"]
SCD2_PRODUCTS_SQL = HISTORY_SQL["scd2_products"]
UPSERT_LOCATIONS_SQL = HISTORY_SQL["upsert_locations"]
MERGE_DATES_BY_SCOPE_SQL = HISTORY_SQL["merge_dates_by_scope"]
CUSTOMER_CHANGE_EVENTS_SQL = HISTORY_SQL["customer_change_events"]
LOCATION_DRIFT_REPORT_SQL = HISTORY_SQL["location_drift_report"]
CUSTOMER_AS_OF_SQL = HISTORY_SQL["customer_as_of"]
FACT_WITH_CUSTOMER_VERSION_SQL = HISTORY_SQL["fact_with_customer_version"]
HISTORY_INTEGRITY_CHECK_SQL = HISTORY_SQL["history_integrity_check"]
FACT_DIMENSION_ORPHANS_SQL = HISTORY_SQL["fact_dimension_orphans"]
