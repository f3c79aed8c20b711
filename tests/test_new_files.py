"""Merging newly delivered export files into a loaded mart, also after a stop."""

from __future__ import annotations

import datetime as dt

import pytest

from ordermart.operators import cleaning
from ordermart.plans import mart_load, resume_load
from rows import line, raw_frame

RUNS = ("run_id bigint, target string, source_file string, started_at timestamp_ntz, "
        "finished_at timestamp_ntz, status string, rows_read bigint")
FIRST, SECOND, THIRD = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1), dt.datetime(2021, 3, 1)
TABLES = ["fact_orders", *mart_load.DIMENSIONS]


def _loaded(spark, scratch, prefix):
    """A mart holding file ``a``, and a log that says so."""
    rows = [line(source_file="a"), line(order_id="13", cust_id="6", item_id="8", zip="02000", source_file="a")]
    mart_load.full_refresh_load(spark, cleaning.clean_orders(raw_frame(spark, rows)), scratch, FIRST, prefix)
    spark.createDataFrame([(4, "fact_orders", "a", FIRST, FIRST, "succeeded", 2)], RUNS).write.parquet(f"{scratch}/runs")
    return rows


def _rows(spark, prefix):
    return sorted(map(str, mart_load.mart_rows(spark, TABLES, prefix).collect()))


def test_late_lines_do_not_replace_newer_attributes(spark, scratch):
    rows = _loaded(spark, scratch, "n1_")
    rows += [
        line(order_id="20", order_date="9/1/2020", e_mail="old@example.com", category="Old", source_file="b"),
        line(order_id="21", order_date="11/1/2020", cust_id="6", item_id="8", e_mail="new@example.com", source_file="b"),
        line(order_id="22", order_date="1/1/2019", cust_id="7", item_id="9", source_file="b"),
    ]
    resume_load.load_new_files(spark, raw_frame(spark, rows), f"{scratch}/runs", scratch, SECOND, "n1_")
    customers = mart_load.read_mart_table(spark, "dim_customers", "n1_").collect()
    assert sorted((c.customer_id, c.email, c.valid_from, c.valid_to is None) for c in customers) == [
        (5, "user5@example.com", FIRST, True),
        (6, "new@example.com", SECOND, True),
        (6, "user5@example.com", FIRST, False),
        (7, "user5@example.com", SECOND, True),
    ]
    products = mart_load.read_mart_table(spark, "dim_products", "n1_").collect()
    assert sorted((p.item_id, p.category, p.valid_to) for p in products) == [
        (7, "Toys", None), (8, "Toys", None), (9, "Toys", None)]
    assert mart_load.read_mart_table(spark, "fact_orders", "n1_").count() == 5
    assert mart_load.read_mart_table(spark, "dim_location", "n1_").count() == 2
    log = spark.read.parquet(f"{scratch}/runs").filter("source_file = 'b'").collect()
    assert [(r.run_id, r.status, r.rows_read) for r in log] == [(5, "succeeded", 3)]

    before = _rows(spark, "n1_")
    resume_load.load_new_files(spark, raw_frame(spark, rows), f"{scratch}/runs", scratch, THIRD, "n1_")
    assert _rows(spark, "n1_") == before


@pytest.mark.parametrize("job", ["fact", "mart"])
def test_a_load_stopped_before_its_log_entry_can_be_repeated(spark, scratch, monkeypatch, job):
    prefix = f"n2{job}_"
    raw = raw_frame(spark, [*_loaded(spark, scratch, prefix), line(order_id="30", source_file="b")])

    def load():
        if job == "fact":
            resume_load.resume_fact_load(spark, raw, f"{scratch}/runs", scratch, prefix)
        else:
            resume_load.load_new_files(spark, raw, f"{scratch}/runs", scratch, SECOND, prefix)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(resume_load, "record_runs", stop)
        with pytest.raises(InterruptedError):
            load()
    load()
    orders = [r.order_id for r in mart_load.read_mart_table(spark, "fact_orders", prefix).collect()]
    assert sorted(orders) == [12, 13, 30]


def test_a_load_time_before_an_open_version_is_refused(spark, scratch):
    raw = raw_frame(spark, [*_loaded(spark, scratch, "n3_"), line(order_id="30", e_mail="x@example.com", source_file="b")])
    before = _rows(spark, "n3_")
    with pytest.raises(Exception, match="not later than an open version"):
        resume_load.load_new_files(spark, raw, f"{scratch}/runs", scratch, FIRST, "n3_")
    assert _rows(spark, "n3_") == before
