"""Jobs that write: the cleaning job, mart loads, partitioned storage and plan checks."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from ordermart import queries as q
from ordermart.columns import CLEANED_SCHEMA
from ordermart.operators import audits, cleaning, model
from ordermart.plans import cleaning_job, mart_load
from ordermart.sinks import tables
from ordermart.sources.tables import table_path
from rows import line, raw_frame


def test_cleaning_job_counts_and_outputs(spark, small_tables, small_duck, scratch):
    result = cleaning_job.run_cleaning_job(
        spark, table_path(small_tables, "order_lines_raw"), "t_raw", f"{scratch}/clean", "t_clean",
        f"{scratch}/summary", "t_summary", table_root=f"{scratch}/tables")
    nulls = small_duck.sql(cleaning.NULL_KEY_COUNT_SQL).fetchall()[0][0]
    survivors = small_duck.sql(cleaning.SURVIVING_ROW_COUNT_SQL).fetchall()[0][0]
    assert (result.null_order_ids, result.surviving_rows) == (nulls, survivors)
    assert result.cleaned.count() == spark.read.parquet(f"{scratch}/clean").count()
    assert "phone" in spark.table("t_raw").columns
    summary_rows = result.summary.count()
    again = cleaning_job.run_cleaning_job(
        spark, table_path(small_tables, "order_lines_raw"), "t_raw", f"{scratch}/clean", "t_clean",
        f"{scratch}/summary", "t_summary", table_root=f"{scratch}/tables")
    assert again.summary.count() == summary_rows
    assert spark.table("t_raw").count() == spark.read.parquet(table_path(small_tables, "order_lines_raw")).count()


def test_partitioned_round_trip_keeps_empty_text_and_zeros(spark, scratch):
    rows = [line(category=None, month=None, zip="00123"), line(item_id="8", category="Toys", month="2020-10")]
    cleaned = cleaning.clean_orders(raw_frame(spark, rows))
    fact = model.fact_orders(cleaned)
    tables.write_partitioned(fact, f"{scratch}/fact", "month", ["order_id"])
    back = tables.read_partitioned(spark, f"{scratch}/fact", fact.schema, "month")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, fact.collect()), key=str)
    products = model.dim_products(cleaned)
    tables.write_partitioned(products, f"{scratch}/products", "category", ["item_id"])
    back = tables.read_partitioned(spark, f"{scratch}/products", products.schema, "category")
    assert sorted(r.category for r in back.collect()) == ["", "Toys"]
    plan = back.filter(F.col("category") == "Toys")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*category#\d+[^]]* = Toys", plan), plan


def test_pruning_report_counts_what_filtered_reads_open(spark, scratch):
    months = ["2020-10"] * 5 + ["2020-11"] * 3 + ["", None]
    df = spark.createDataFrame(list(enumerate(months)), "id int, month string")
    tables.write_partitioned(df, f"{scratch}/fact", "month", ["id"])
    tables.write_partitioned(df.filter("id < 2"), f"{scratch}/fact", "month", ["id"], mode="append")
    stored = tables.read_partitioned(spark, f"{scratch}/fact", df.schema, "month")
    report = {r.month: r for r in audits.partition_pruning(stored, "month").collect()}
    assert {m: r.rows_read for m, r in report.items()} == {"2020-10": 7, "2020-11": 3, "": 1, None: 1}
    for month, r in report.items():
        read = stored.filter(F.col("month").eqNullSafe(F.lit(month)))
        plan = read._jdf.queryExecution().executedPlan()
        plan.executeCollect()
        scan = plan.collectLeaves().head()
        opened = scan.metrics().get("numFiles").get().value()
        assert (r.files_read, r.rows_total, r.files_total) == (opened, 12, sum(x.files_read for x in report.values()))


def test_partition_text_comes_back_as_written(spark, scratch):
    regions = [None, "", "_", "__", "East", "a_", "\n", "007"]
    df = spark.createDataFrame(list(enumerate(regions)), "id int, region string")
    tables.write_partitioned(df, f"{scratch}/regions", "region", ["id"])
    back = tables.read_partitioned(spark, f"{scratch}/regions", df.schema, "region")
    assert dict(back.collect()) == dict(enumerate(regions))


def test_full_refresh_twice_and_incremental_append(spark, scratch):
    cleaned = cleaning.clean_orders(raw_frame(spark, [line(), line(item_id="8")]))
    load_ts = dt.datetime(2021, 10, 15)
    first = mart_load.full_refresh_load(spark, cleaned, scratch, load_ts, prefix="m1_").count()
    second = mart_load.full_refresh_load(spark, cleaned, scratch, load_ts, prefix="m1_").count()
    assert first == second == 2
    mart_load.incremental_load(spark, cleaned, scratch, dt.datetime(2021, 11, 1), prefix="m1_")
    assert mart_load.read_mart_table(spark, "fact_orders", "m1_").count() == 4
    customers = mart_load.read_mart_table(spark, "dim_customers", "m1_").collect()
    assert len(customers) == 1 and customers[0].valid_from == load_ts and customers[0].valid_to is None


def test_clean_plan_stays_in_the_jvm_and_limits_before_the_shuffle(spark, small_tables):
    from ordermart import queries

    plan = queries.clean_orders(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_cleaned_read_back_has_declared_schema(spark, scratch):
    cleaned = cleaning.clean_orders(raw_frame(spark, [line()]))
    tables.write_parquet(cleaned, f"{scratch}/c")
    assert spark.read.parquet(f"{scratch}/c").schema == CLEANED_SCHEMA


def test_pipeline_full_then_incremental(spark, scratch):
    from ordermart.plans import pipeline

    first = [line(), line(item_id="8", category="Books")]
    second = [line(item_id="8", category="Games", order_date="11/2/2020", month="2020-11",
                   landed_at=dt.datetime(2020, 11, 3))]
    raw_frame(spark, first).write.parquet(f"{scratch}/in1")
    raw_frame(spark, second).write.parquet(f"{scratch}/in2")
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    assert pipeline.run(spark, f"{scratch}/in1", f"{scratch}/mart", load_ts=t1, prefix="p_").count() == 2
    fact = pipeline.run(spark, f"{scratch}/in2", f"{scratch}/mart", full_refresh=False, load_ts=t2,
                        prefix="p_", full_extract=False)
    assert fact.count() == 3
    products = sorted((r.item_id, r.category, r.valid_from, r.valid_to)
                      for r in mart_load.read_mart_table(spark, "dim_products", "p_").collect())
    assert products == [(7, "Toys", t1, None), (8, "Books", t1, t2), (8, "Games", t2, None)]
    dates = sorted(r.date for r in mart_load.read_mart_table(spark, "dim_date", "p_").collect())
    assert dates == [dt.date(2020, 10, 4), dt.date(2020, 11, 2)]


def test_scale_settings_bound_the_shuffle():
    from ordermart.session import MAX_SHUFFLE_PARTITIONS, scale_settings

    assert "spark.sql.shuffle.partitions" not in scale_settings(None)
    assert scale_settings(10 * 2**20)["spark.sql.shuffle.partitions"] == "200"
    assert scale_settings(100 * 2**40)["spark.sql.shuffle.partitions"] == str(MAX_SHUFFLE_PARTITIONS)
    assert scale_settings(100 * 2**30)["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_rows_after_mark_uses_landing_not_order_date(spark):
    from ordermart.sources import incremental

    t = dt.datetime(2021, 1, 1, 10, 0, 0, 123456)
    rows = [line(source_file="a", landed_at=t), line(item_id="8", source_file="b", landed_at=t + dt.timedelta(seconds=1),
                                                      order_date="1/1/2019")]
    raw = raw_frame(spark, rows)
    none_loaded = spark.createDataFrame([], "run_id bigint, target string, source_file string, status string")
    assert incremental.rows_after_mark(raw, none_loaded).count() == 2
    runs = spark.createDataFrame([(1, "fact_orders", "a", "succeeded"), (2, "fact_orders", "b", "failed")],
                                 "run_id bigint, target string, source_file string, status string")
    later = incremental.rows_after_mark(raw, runs).collect()
    assert [r.source_file for r in later] == ["b"]


def test_cleaned_rows_are_written_once(spark, small_tables, scratch, monkeypatch):
    monkeypatch.setattr(q, "run_folder", lambda *_: scratch)
    assert q.cleaned_table_sink(spark, small_tables).count() > 0
    assert [name.rsplit("_", 1)[0] for name in sorted(os.listdir(scratch.replace("file:", "")))] == ["cleaned_orders", "monthly_summary"]
