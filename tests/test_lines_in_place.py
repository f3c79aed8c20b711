"""Lines that occur once stay in the task that read them; only possible repeats meet (made-up lines)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart.columns import EXPORT_COLUMNS
from ordermart.operators import audits, cleaning
from rows import line, raw_frame

LINES, PARTS = 400, 4


@pytest.fixture()
def single_lines(spark):
    """Lines 0 to 399, their number as item id, in order over four partitions."""
    made = raw_frame(spark, [line()]).drop("item_id").collect()[0].asDict()
    numbers = spark.range(0, LINES, 1, PARTS)
    columns = [F.col("id").cast("string").alias("item_id") if c == "item_id" else F.lit(made[c]).alias(c) for c in EXPORT_COLUMNS]
    return numbers.select(*columns)


def _moved(df) -> int:
    at = F.spark_partition_id() != F.floor(F.col("item_id").cast("int") / (LINES // PARTS))
    return df.select("item_id", at.alias("moved")).agg(F.count_if("moved").alias("n"), F.count("*").alias("all")).collect()[0]


def test_single_lines_are_classified_in_place(single_lines):
    assert tuple(_moved(audits.classify_lines(single_lines))) == (0, LINES)


def test_single_lines_are_deduplicated_in_place(single_lines):
    assert tuple(_moved(cleaning.dedup_rows(single_lines))) == (0, LINES)


def test_single_keys_are_cleaned_in_place(single_lines):
    assert tuple(_moved(cleaning.dedup_by_key(single_lines))) == (0, LINES)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("report", [audits.cleaning_audit_counts, audits.duplicate_line_report])
def test_counts_group_only_possible_repeats(single_lines, report):
    assert "getbit" in _plan(report(single_lines)).lower()


def test_null_keys_and_copies_meet(spark):
    rows = [line(order_id=None), line(order_id=None, status="void"), line(item_id="8"), line(item_id="8"), line(item_id="9")]
    lines = cleaning.export_rows(raw_frame(spark, rows).repartition(3))
    assert sorted((r.order_id or "", r.item_id, r.status) for r in cleaning.dedup_by_key(lines).collect()) == [
        ("", "7", "complete"), ("12", "8", "complete"), ("12", "9", "complete")]
    assert cleaning.dedup_rows(lines).count() == 4
    steps = {r.name: (r.rows_in, r.rows_out) for r in audits.cleaning_audit_counts(lines).collect()}
    assert steps["dedup_rows"] == (5, 4) and steps["dedup_by_key"] == (4, 3)
