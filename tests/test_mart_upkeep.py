"""Repairing loads, refreshing the summary, retention, spellings, snapshots and training rows,
on made-up lines."""

from __future__ import annotations

import datetime as dt

from ordermart.operators import cleaning, reports, snapshots, spellings, training
from ordermart.plans import load_repair, retention, summary_refresh
from ordermart.session import run_tag
from ordermart.testing import row_multiset
from rows import line, raw_frame

RUNS = "run_id long, target string, source_file string, started_at timestamp_ntz, finished_at timestamp_ntz, status string, rows_read long"


def run(run_id: int, source_file: str, target: str = "fact_orders", status: str = "succeeded") -> tuple:
    return (run_id, target, source_file, dt.datetime(2020, 10, 5), None, status, 1)


def counted(df):
    return row_multiset(tuple(r) for r in df.collect())


def test_repair_keeps_first_loads_and_first_landed_lines(spark, scratch):
    at = lambda day: dt.datetime(2020, 10, day)
    raw = raw_frame(spark, [
        line(source_file=" late ", landed_at=at(2)), line(source_file="b", landed_at=at(1)), line(source_file="a", landed_at=at(1)),
        line(source_file="a", landed_at=at(3), order_id="12.0"),  # another text of the same key, in the same file
        line(source_file="b", landed_at=at(1), item_id="n/a"), line(source_file=" late ", landed_at=at(2), item_id="n/a"),
        line(source_file="failed", landed_at=at(1), order_id="99"),
    ])
    log = spark.createDataFrame([run(1, " late "), run(2, "a"), run(3, "b"), run(4, "b"), run(5, "failed", status="failed"), run(6, "gone")], RUNS)
    name, stored = f"traced_{run_tag()}", load_repair.lines_of_runs(raw, log)
    load_repair.write_traced_fact(spark, stored, name, scratch, "loaded")
    before = counted(load_repair.read_traced_fact(spark, name).drop("run_id"))
    removed = load_repair.repair_double_loads(spark, raw, name, scratch, "repaired")
    found = sorted((r.source_file, r.reason, r.item_id) for r in removed.collect() if r.item_id) + sorted(
        (r.source_file, r.reason) for r in removed.collect() if r.item_id is None
    )
    assert found == [(" late ", "repeated_key", 7), ("b", "repeated_key", 7), ("b", "repeated_load", 7),
                     (" late ", "repeated_key"), ("b", "repeated_load")]
    left = load_repair.read_traced_fact(spark, name).drop("run_id")
    assert counted(left) + counted(removed.drop("reason")) == before
    assert load_repair.repair_double_loads(spark, raw, name, scratch, "again").isEmpty()


def test_refresh_lists_changes_once_and_applies_them(spark, scratch):
    raw = raw_frame(spark, [
        line(source_file="old", order_id="1", status="b"), line(source_file="old", order_id="2", category="Gone", status="b"),
        line(source_file="old", order_id="3", category="Same"), line(source_file="old", order_id="4", order_date="unknown"),
        line(source_file="new", order_id="2", category="Books", status="a"),  # displaces the published copy
        line(source_file="new", order_id="5"), line(source_file="new", order_id="6", order_date="unknown"),
    ])
    log, name = spark.createDataFrame([run(1, "old", "orders_clean"), run(2, "new", "fact_orders")], RUNS), f"summary_{run_tag()}"
    log.write.parquet(f"{scratch}/runs")
    published = reports.monthly_summary(cleaning.clean_orders(summary_refresh.published_lines(raw, log)))
    summary_refresh.write_summary(spark, published, name, scratch)
    changes = summary_refresh.refresh_monthly_summary(spark, raw, f"{scratch}/runs", name, scratch)
    found = {(r.category, r.month and r.month.month, r.change, r.old_orders_count, r.new_orders_count) for r in changes.collect()}
    assert found == {("Gone", 10, "removed", 1, None), ("Books", 10, "added", None, 1), ("Toys", 10, "restated", 1, 2),
                     ("Toys", None, "restated", 1, 2)}
    assert counted(summary_refresh.read_summary(spark, name)) == counted(reports.monthly_summary(cleaning.clean_orders(raw)))
    assert summary_refresh.refresh_monthly_summary(spark, raw, f"{scratch}/runs", name, scratch).isEmpty()
    recorded = spark.read.parquet(f"{scratch}/runs").filter("target = 'orders_clean'")
    assert sorted(r.source_file for r in recorded.collect()) == ["new", "old"]


def test_expired_customers_lose_personal_data_in_every_table(spark):
    raw = raw_frame(spark, [
        line(order_id="1", cust_id="7", order_date="1/1/2020"), line(order_id="2", cust_id=" 7.0 ", order_date="10/1/2021"),
        line(order_id="3", cust_id="8", order_date="1/1/2020"), line(order_id="4", cust_id="8", order_date="4/17/2021"),
        line(order_id="5", cust_id="9", order_date="4/18/2021"), line(order_id="6", cust_id=None, order_date="1/1/2020"),
        line(order_id="7", cust_id="n/a", order_date=None, landed_at=dt.datetime(2021, 10, 1)),
    ])
    expired = retention.expired_customers(raw)
    assert [r.customer_id for r in expired.collect()] == [8]
    after = retention.expire_raw_lines(raw, expired)
    cleared = {r.order_id for r in after.collect() if r.e_mail is None and r.ref_num is None and r.user_name is None}
    assert cleared == {"3", "4", "6"} and after.columns == raw.columns
    untouched = [c for c in raw.columns if c not in retention.PERSONAL_COLUMNS]
    assert counted(after.select(untouched)) == counted(raw.select(untouched))
    assert counted(retention.expire_raw_lines(after, retention.expired_customers(after))) == counted(after)
    cleaned = cleaning.clean_orders(raw)
    rows = retention.expire_cleaned_lines(cleaned, expired).collect()
    assert {r.order_id for r in rows if r.email == r.phone == r.social_security_number == "" and r.ref_num is None} == {3, 4, 6}
    versions = cleaned.select("customer_id", "email", "zip").filter("customer_id IS NOT NULL")
    assert {(r.customer_id, r.email is None, r.zip) for r in retention.expire_history(versions, expired).collect()} == {
        (7, False, "01234"), (8, True, "01234"), (9, False, "01234")}


def test_expired_ids_are_found_without_moving_lines(spark, monkeypatch):
    ids = [-65, -64, -1, 0, 63, 64, 65, 2**62, None]
    expired = spark.createDataFrame([(i,) for i in (-64, -1, 63, 64, 2**62)], "customer_id long")
    versions = spark.createDataFrame([(i, "made-up@example.com") for i in ids], "customer_id long, email string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ids were too many
    try:
        after = retention.expire_history(versions, expired)
        assert "SortMergeJoin" not in after._jdf.queryExecution().executedPlan().toString()
        assert {r.customer_id for r in after.collect() if r.email is None} == {-64, -1, 63, 64, 2**62}
        monkeypatch.setattr(retention, "MOST_ID_WORDS", 0)
        assert counted(retention.expire_history(versions, expired)) == counted(after)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_one_spelling_for_each_value(spark):
    values = ["Toys", "Toys", "toys", "TOYS\t", "to  ys", "to ys", "Tóys", " ", "\t"]
    raw = raw_frame(spark, [line(order_id=str(i), category=c, zip=z) for i, (c, z) in enumerate(zip(values, ["123", "00123", "12345-1"] * 3))])
    cleaned = cleaning.clean_orders(raw)
    found = spellings.standard_spellings(cleaned)
    standards = {(r.column_name, r.value): r.standard for r in found.collect()}
    assert {v: s for (c, v), s in standards.items() if c == "category"} == {
        "Toys": "Toys", "toys": "Toys", "TOYS\t": "Toys", "to  ys": "to  ys", "to ys": "to  ys", "Tóys": "Tóys"}
    assert {v: s for (c, v), s in standards.items() if c == "zip"} == {"123": "00123", "00123": "00123", "12345-1": "12345-1"}
    after = spellings.with_standard_spellings(cleaned, found)
    again = {(r.value, r.standard) for r in spellings.standard_spellings(after).collect()}
    assert after.columns == cleaned.columns and after.count() == len(values) and all(v == s for v, s in again)


def test_snapshot_fills_quiet_months(spark):
    days = [("1", "1/31/2021"), ("2", "1/2/2021"), ("1", "2/1/2021"), ("3", "5/9/2021"), ("4", "8/1/2021"), ("5", None), ("6", "n/a")]
    raw = raw_frame(spark, [line(order_id=o, item_id=str(i), order_date=d) for i, (o, d) in enumerate(days)])
    rows = snapshots.customer_monthly_snapshot(cleaning.clean_orders(raw), dt.date(2021, 7, 15)).orderBy("month").collect()
    assert [(r.month.month, r.orders, r.revenue, r.orders_to_date, r.revenue_to_date, r.idle_months, r.state) for r in rows] == [
        (1, 2, 30.0, 2, 30.0, 0, "new"), (2, 1, 15.0, 2, 45.0, 0, "active"), (3, 0, 0.0, 2, 45.0, 1, "idle"),
        (4, 0, 0.0, 2, 45.0, 2, "idle"), (5, 1, 15.0, 3, 60.0, 0, "returned"), (6, 0, 0.0, 3, 60.0, 1, "idle"),
        (7, 0, 0.0, 3, 60.0, 2, "idle")]


def test_training_rows_see_only_what_had_landed(spark):
    at = lambda day, hour=0: dt.datetime(2021, 1, day, hour)
    raw = raw_frame(spark, [
        line(order_id="1", order_date="1/1/2021", landed_at=at(2)),
        line(order_id="1", order_date="1/1/2021", landed_at=at(5, 1), status=" Refund\t"),
        line(order_id="2", order_date="1/2/2021", landed_at=at(9)),  # lands late
        line(order_id="3", order_date="1/2/2021", landed_at=at(3)), line(order_id="4", order_date="1/5/2021", landed_at=at(5)),
        line(order_id="5", order_date="1/6/2021", landed_at=at(6), item_id="8"),
        line(order_id="6", order_date="1/6/2021", landed_at=at(6), cust_id=None),
    ])
    rows = training.refund_training_set(raw).orderBy("order_id").collect()
    assert [tuple(r)[9:] for r in rows] == [
        (True, 0, 0, None, 0, 0), (False, 0, 0, None, 0, 0), (False, 0, 0, None, 0, 0), (False, 2, 0, 3, 2, 0),
        (False, 3, 1, 1, 0, 0), (False, None, None, None, 3, 1)]
