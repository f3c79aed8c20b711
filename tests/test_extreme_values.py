"""Values no real order has, but an export may: huge amounts, ages and fields, line breaks."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from ordermart.functions.money import rounded_mean, rounded_sum
from ordermart.functions.parsing import INTEGER_PATTERN, parse_integer, parse_number
from ordermart.operators import audits, history, reports
from ordermart.sources import archives
from rows import line, raw_frame


def test_text_ending_in_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12\n",), (" 12 ",)], "t string")
    assert [tuple(r) for r in df.select(parse_integer("t"), parse_number("t")).collect()] == [(None, None), (12, 12.0)]


def test_huge_amounts_stay_in_sums_and_means(spark):
    sums = lambda *v: tuple(spark.createDataFrame([(x,) for x in v], "v double").agg(rounded_sum("v"), rounded_mean("v")).first())
    assert sums(2e28, 5.0) == (2e28, 1e28)
    assert sums(1e20, 1e20) == (2e20, 1e20)
    assert sums(0.01, 0.02, float("nan")) == (0.03, 0.02)
    assert sums(None) == (None, None)


def test_huge_amounts_stay_in_reports(spark):
    rows = [(dt.date(2021, 5, d), m, 1, "Toys", a, a) for d, m, a in ((1, "cod", 2e28), (2, "cod", 5.0), (2, "card", 2e28))]
    lines = spark.createDataFrame(rows, "order_date date, payment_method string, item_id long, category string, total_amount double, quantity double")
    assert {tuple(r)[1:] for r in reports.payment_method_share(lines).collect()} == {("cod", 2e28, 0.5), ("card", 2e28, 0.5)}
    assert [tuple(r)[1:] for r in reports.rolling_7day_revenue(lines).sort("order_date").collect()] == [(2e28, 2e28), (2e28, 4e28)]
    assert reports.product_rank_in_category(lines).first()["units"] == 4e28


def cleaned_rows(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, order_id long, gender string, age double, total_amount double")


def test_absurd_age_has_no_band(spark):
    rows = cleaned_rows(spark, [(1, 1, "F", 99999999999.0, 1.0), (2, 2, "F", 1e300, 1.0), (3, 3, "F", 34.0, 1.0)])
    assert {(r["age_band"], r["customers"]) for r in reports.customer_demographics(rows).collect()} == {(None, 2), (30, 1)}


def test_customers_with_the_same_rounded_revenue_are_ranked_by_id(spark):
    rows = cleaned_rows(spark, [(7, 1, "F", 1.0, 15.001), (2, 2, "F", 1.0, 15.0)])
    assert [tuple(r) for r in reports.top_customers_by_revenue(rows).sort("rank").collect()] == [(1, 2, 1, 15.0), (2, 7, 1, 15.0)]


def test_long_fields_and_encrypted_archives(spark):
    def packed(text):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            z.writestr("a.csv", text)
        return out.getvalue()

    good = packed("Order Id,Sku\n1,short\n2," + "x" * 200_000 + "\n")
    locked = bytearray(packed("Order Id\n1\n"))
    for header, at in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):  # set the flag for encryption
        locked[locked.index(header) + at] |= 1
    df = spark.createDataFrame([(1, bytearray(good)), (2, locked)], "archive_id long, content binary")
    unpacked = archives.unpack_archives(df)
    assert archives.archive_rows(unpacked).select("order_id", F.length("sku")).sort("order_id").collect() == [("1", 5), ("2", 200_000)]
    assert [tuple(r) for r in archives.archive_problems(unpacked).collect()] == [(2, "unreadable")]


def test_every_copy_of_a_line_is_quarantined(spark, monkeypatch):
    monkeypatch.setattr(audits, "COPIES_AT_ONCE", 3)
    for n in (1, 2, 4, 5, 8):
        assert audits.quarantine_rejected_lines(raw_frame(spark, [line()] * n)).count() == n - 1


def test_version_valid_at_a_moment_in_a_damaged_history(spark):
    day = lambda n: None if n is None else dt.datetime(2021, 1, n)
    versions = [(1, "a", 1, None), (1, "b", 5, 8), (1, "empty", 6, 6), (2, "c", 1, 4), (2, "d", 4, None), (2, "none", 9, 9)]
    df = spark.createDataFrame([(k, z, day(a), day(b)) for k, z, a, b in versions],
                               "id long, zip string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    facts = spark.createDataFrame([(k, day(n)) for k in (1, 2, 3) for n in range(1, 12)], "id long, at timestamp_ntz")
    found = history.attach_version(facts, df, "id", F.col("at"), ["zip"]).collect()
    assert len(found) == 33
    for r in found:
        valid = [(a, z) for k, z, a, b in versions if k == r["id"] and a <= r["at"].day and (b is None or r["at"].day < b)]
        assert (r["version_from"], r["zip"]) == ((day(max(valid)[0]), max(valid)[1]) if valid else (None, None))


def test_whole_numbers_are_matched_once(spark):
    texts = [" 12.0 ", "+5", "-5.9", "12-1", "", "1\n", "1.", "-", None, "9223372036854775808"]
    typed = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_integer("t").alias("n"))
    assert typed._jdf.queryExecution().analyzed().toString().count(INTEGER_PATTERN) == 1
    assert [r.n for r in typed.collect()] == [12, 5, -5, None, None, None, None, None, None, None]
