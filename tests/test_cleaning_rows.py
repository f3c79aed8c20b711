"""Cleaning semantics on hand-built edge rows (all values made up for the tests)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ordermart.operators import audits, cleaning, model, reports
from rows import line, raw_frame


def cleaned_rows(spark, rows):
    return cleaning.clean_orders(raw_frame(spark, rows)).collect()


def test_valid_line_is_kept_with_one_free_unit(spark):
    [row] = cleaned_rows(spark, [line()])
    assert row.free_products == 1.0
    assert row.order_id == 12 and row.quantity == 3.0 and row.total_amount == 15.0


def test_complete_beats_refund_copy_under_any_partitioning(spark):
    rows = [line(status="refund"), line(status="complete")]
    for parts in (1, 3):
        df = raw_frame(spark, rows).repartition(parts)
        [row] = cleaning.clean_orders(df).collect()
        assert row.status == "complete"


def test_invalid_twin_wins_the_key_and_both_are_lost(spark):
    assert cleaned_rows(spark, [line(total="14.00"), line(total="15.00")]) == []


def test_order_id_forms(spark):
    kept = cleaned_rows(spark, [line(order_id=v, item_id=str(i)) for i, v in enumerate(["12.0", "12.7", " 12 "])])
    assert sorted(r.order_id for r in kept) == [12, 12, 12]
    assert cleaned_rows(spark, [line(order_id="12-1")]) == []


def test_audit_counts_the_invalid_order_id(spark):
    df = raw_frame(spark, [line(order_id="12-1"), line(item_id="8")])
    [counts] = cleaning.audit_counts(df).collect()
    assert counts.null_order_ids == 1 and counts.surviving_rows == 1


def test_dates(spark):
    rows = [line(order_date="01/02/2020", item_id="1")] + [
        line(order_date=d, item_id=str(i + 2)) for i, d in enumerate(["2/30/2021", "2020-10-01", "10/1/20", " 5/1/2021"])
    ]
    kept = {r.item_id: r.order_date for r in cleaned_rows(spark, rows)}
    assert str(kept[1]) == "2020-01-02"
    assert [kept[i] for i in (2, 3, 4, 5)] == [None] * 4


def test_date_dimension_attributes(spark):
    cleaned = cleaning.clean_orders(raw_frame(spark, [line(order_date="10/4/2020"), line(order_date="n/a", item_id="9")]))
    [row] = model.dim_date(cleaned).collect()
    assert (row.date_key, row.year, row.quarter, row.month, row.day_of_week, row.is_weekend) == (
        20201004, 2020, "Q4", "October", "Sunday", True)


def test_zero_price_keeps_the_line_with_null_free_products(spark):
    [row] = cleaned_rows(spark, [line(price="0.00")])
    assert row.free_products is None


def test_reconciliation_tolerance(spark):
    assert cleaned_rows(spark, [line(discount_amount=None)]) == []
    assert cleaned_rows(spark, [line(total="15.00001")]) == []
    assert cleaned_rows(spark, [line(total="NaN")]) == []
    assert len(cleaned_rows(spark, [line(total="15.0000001")])) == 1


def test_zip_keeps_leading_zero_and_state_is_upper_cased(spark):
    [row] = cleaned_rows(spark, [line(zip="01234", state=" ny ")])
    assert row.zip == "01234" and row.state == "NY"


def test_only_spaces_are_trimmed(spark):
    [row] = cleaned_rows(spark, [line(status="\tcomplete ")])
    assert row.status == "\tcomplete"


def test_null_category_becomes_empty(spark):
    [row] = cleaned_rows(spark, [line(category=None)])
    assert row.category == ""


def test_blank_and_null_required_fields_are_dropped(spark):
    assert cleaned_rows(spark, [line(qty_ordered="  ")]) == []
    assert cleaned_rows(spark, [line(price=None)]) == []
    kept = cleaning.drop_blank_required(raw_frame(spark, [line(qty_ordered="\t")])).count()
    assert kept == 1


def test_half_cent_mean_rounds_up(spark):
    rows = [line(item_id="1", price="1.00", value="3.00", total="3.00", discount_amount="0.00"),
            line(item_id="2", price="1.01", value="3.03", total="3.03", discount_amount="0.00")]
    cleaned = cleaning.clean_orders(raw_frame(spark, rows))
    [row] = reports.monthly_summary(cleaned).collect()
    assert row.orders_count == 1 and row.avg_unit_price == 1.01


def test_quarantine_plus_cleaned_equals_input(spark):
    rows = [line(), line(), line(status="refund"), line(item_id="2", order_id="12-1"),
            line(item_id="3", total="99.00"), line(item_id="4", price="  "), line(item_id="5", price=None)]
    raw = raw_frame(spark, rows)
    reasons = sorted(r.reason for r in audits.quarantine_rejected_lines(raw).collect())
    assert reasons == ["blank_required", "duplicate_key", "duplicate_row", "invalid_order_id",
                       "missing_required", "total_mismatch"]
    assert len(reasons) + cleaning.clean_orders(raw).count() == len(rows)
    steps = audits.cleaning_audit_counts(raw).orderBy("step").collect()
    assert steps[0].rows_in == len(rows) and steps[-1].rows_out == 1
    assert all(a.rows_out == b.rows_in for a, b in zip(steps, steps[1:]))


def test_results_do_not_depend_on_ansi_mode(spark):
    rows = [line(order_id="x", item_id="1"), line(price="abc", item_id="2"), line(order_date="99/99/2020", item_id="3")]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        out = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            out.append(sorted(map(tuple, cleaning.clean_orders(raw_frame(spark, rows)).collect()), key=str))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_free_products_can_be_fractional_or_negative(spark):
    [row] = cleaned_rows(spark, [line(qty_ordered="1", value="20.00", total="15.00")])
    assert math.isclose(row.free_products, -1.0)
    assert cleaning.clean_orders(raw_frame(spark, [line()])).select(F.col("free_products")).first()[0] == 1.0
