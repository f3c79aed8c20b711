"""Multi-batch loads: SCD type 2, upserts, scoped merges and checks of history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from ordermart.operators import history

T1 = dt.datetime(2021, 1, 1)
T2 = dt.datetime(2021, 2, 1)
PRODUCT = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("sku", T.StringType()),
                        T.StructField("category", T.StringType())])
HISTORY = T.StructType(PRODUCT.fields + [T.StructField("valid_from", T.TimestampNTZType()),
                                         T.StructField("valid_to", T.TimestampNTZType())])


def batch(spark, rows):
    return spark.createDataFrame(rows, PRODUCT)


def merge(spark, target, rows, load_ts):
    return history.scd2_merge(target, batch(spark, rows), "item_id", ["sku", "category"], load_ts, merge_scope="category")


def test_products_history_over_two_batches(spark):
    empty = spark.createDataFrame([], HISTORY)
    first = merge(spark, empty, [(1, "a", "toys"), (2, "b", "toys"), (3, "c", "toys"), (4, "d", "books"),
                                 (6, "f", "tools")], T1)
    second = merge(spark, first, [(1, "a", "toys"), (2, "b2", "toys"), (5, "e", "games"), (6, "f", "games")], T2)
    got = sorted(map(tuple, second.collect()), key=lambda r: (r[0], r[3]))
    assert got == [
        (1, "a", "toys", T1, None),
        (2, "b", "toys", T1, T2), (2, "b2", "toys", T2, None),
        (3, "c", "toys", T1, T2),
        (4, "d", "books", T1, None),
        (5, "e", "games", T2, None),
        (6, "f", "tools", T1, T2), (6, "f", "games", T2, None),
    ]
    replay = merge(spark, second, [(1, "a", "toys"), (2, "b2", "toys"), (5, "e", "games"), (6, "f", "games")],
                   dt.datetime(2021, 3, 1))
    assert sorted(map(tuple, replay.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)
    back = merge(spark, second, [(3, "c", "toys"), (1, "a", "toys"), (2, "b2", "toys")], dt.datetime(2021, 4, 1))
    assert len([r for r in back.collect() if r.item_id == 3]) == 2
    opened = [r.item_id for r in back.collect() if r.valid_to is None]
    assert len(opened) == len(set(opened))


def test_load_ts_not_later_than_open_version_is_rejected(spark):
    target = spark.createDataFrame([(1, "a", "toys", T2, None)], HISTORY)
    with pytest.raises(Exception, match="not later"):
        merge(spark, target, [(1, "changed", "toys")], T1).collect()


def test_upsert_by_key(spark):
    schema = "zip string, place_name string"
    target = spark.createDataFrame([("A", "a"), ("B", "b")], schema)
    updates = spark.createDataFrame([("B", "b2"), ("C", "c")], schema)
    got = sorted(map(tuple, history.upsert_by_key(target, updates, "zip").collect()))
    assert got == [("A", "a"), ("B", "b2"), ("C", "c")]


def test_merge_by_scope_deletes_dates_of_merged_months(spark):
    schema = "date date, month string"
    target = spark.createDataFrame([(dt.date(2020, 10, 1), "October"), (dt.date(2020, 11, 1), "November")], schema)
    updates = spark.createDataFrame([(dt.date(2021, 10, 5), "October")], schema)
    scoped = sorted(r.date for r in history.merge_by_scope(target, updates, "date", "month").collect())
    assert scoped == [dt.date(2020, 11, 1), dt.date(2021, 10, 5)]
    unscoped = history.upsert_by_key(target, updates, "date").count()
    assert unscoped == 3


def test_integrity_problems(spark):
    rows = [(1, T1, T2), (1, dt.datetime(2021, 1, 15), None), (1, dt.datetime(2021, 3, 1), None),
            (2, T2, T1), (3, T1, T2), (3, T2, None)]
    df = spark.createDataFrame(rows, "item_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted(map(tuple, history.integrity_problems(df, "item_id", "product_history").collect()))
    assert got == [("product_history", 1, "many_open"), ("product_history", 1, "overlap"),
                   ("product_history", 2, "empty_interval")]


def test_attach_version_keeps_fact_rows(spark):
    versions = spark.createDataFrame(
        [(1, "11111", T1, T2), (1, "22222", T2, None)],
        "customer_id bigint, zip string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    facts = spark.createDataFrame(
        [(1, dt.date(2021, 1, 20)), (1, dt.date(2021, 2, 1)), (1, dt.date(2020, 12, 1)), (None, dt.date(2021, 1, 2)),
         (1, None)], "customer_id bigint, order_date date")
    from pyspark.sql import functions as F
    out = history.attach_version(facts, versions, "customer_id", F.col("order_date").cast("timestamp_ntz"), ["zip"])
    got = sorted(((r.order_date, r.zip) for r in out.collect()), key=str)
    assert got == sorted([(dt.date(2021, 1, 20), "11111"), (dt.date(2021, 2, 1), "22222"),
                          (dt.date(2020, 12, 1), None), (dt.date(2021, 1, 2), None), (None, None)], key=str)


def test_attach_version_matches_brute_force_across_years(spark):
    from pyspark.sql import functions as F

    starts = [dt.datetime(2019, 6, 1), dt.datetime(2020, 6, 1), dt.datetime(2021, 1, 1),
              dt.datetime(2021, 1, 1, 0, 0, 1), dt.datetime(2021, 3, 1), dt.datetime(2022, 7, 9)]
    rows = [(1, f"z{i}", s, starts[i + 1] if i + 1 < len(starts) else None) for i, s in enumerate(starts)]
    versions = spark.createDataFrame(rows, "customer_id bigint, zip string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    days = [dt.date(2019, 1, 1), dt.date(2019, 6, 1), dt.date(2020, 12, 31), dt.date(2021, 1, 1),
            dt.date(2021, 2, 28), dt.date(2021, 3, 1), dt.date(2022, 7, 8), dt.date(2022, 7, 9), dt.date(2030, 1, 1)]
    facts = spark.createDataFrame([(1, d) for d in days] * 3, "customer_id bigint, order_date date")
    out = history.attach_version(facts, versions, "customer_id", F.col("order_date").cast("timestamp_ntz"), ["zip"])

    def expected(day):
        moment = dt.datetime(day.year, day.month, day.day)
        for _, zip_code, start, end in rows:
            if start <= moment and (end is None or moment < end):
                return zip_code
        return None

    got = sorted((r.order_date, r.zip) for r in out.collect())
    assert got == sorted((d, expected(d)) for d in days * 3)
