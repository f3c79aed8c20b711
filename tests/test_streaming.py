"""Streaming jobs over a small landing folder built in the test (made-up lines)."""

from __future__ import annotations

import datetime as dt
import os

from ordermart.operators import cleaning
from ordermart.streaming import exports
from rows import line, raw_frame


def _land(spark, folder, name, rows, when):
    path = f"{folder}/{name}.parquet"
    raw_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/_tmp_{name}")
    tmp = f"{folder}/_tmp_{name}".replace("file:", "")
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    os.rename(f"{tmp}/{part}", path.replace("file:", ""))
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path.replace("file:", ""), (stamp, stamp))


def _files(spark, scratch):
    t0 = dt.datetime(2021, 1, 1, 1)
    first = [line(landed_at=t0, source_file="f1", status="refund"), line(landed_at=t0, source_file="f1", item_id="8")]
    second = [line(landed_at=t0 + dt.timedelta(hours=1), source_file="f2", status="complete"),
              line(landed_at=t0 + dt.timedelta(hours=1), source_file="f2", item_id="9", order_date="12/1/2020")]
    resend = [dict(r, source_file="f1_resend", landed_at=t0 + dt.timedelta(days=3)) for r in first]
    return [("f1", first, t0), ("f2", second, t0 + dt.timedelta(hours=1)),
            ("f1_resend", resend, t0 + dt.timedelta(days=3))]


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing.replace("file:", ""), exist_ok=True)
    files = _files(spark, scratch)
    _land(spark, landing, *files[0])
    exports.ingest_new_files(spark, landing, f"{scratch}/store", f"{scratch}/ckpt", max_files_per_trigger=1)
    for f in files[1:]:
        _land(spark, landing, *f)
    exports.ingest_new_files(spark, landing, f"{scratch}/store", f"{scratch}/ckpt", max_files_per_trigger=1)
    exports.ingest_new_files(spark, landing, f"{scratch}/store", f"{scratch}/ckpt", max_files_per_trigger=1)
    assert exports.read_raw_store(spark, f"{scratch}/store").count() == 6


def test_clean_stream_keeps_first_landed_copy(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing.replace("file:", ""), exist_ok=True)
    files = _files(spark, scratch)
    _land(spark, landing, *files[0])
    root, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    exports.clean_stream(spark, landing, root, ckpt, monthly=True, max_files_per_trigger=1)
    for f in files[1:]:
        _land(spark, landing, *f)
    exports.clean_stream(spark, landing, root, ckpt, monthly=True, max_files_per_trigger=1)
    rows = exports.cleaned_rows(spark, root).collect()
    # the refund copy landed first, so it is the kept copy of key (12, 7)
    assert sorted((r.item_id, r.status) for r in rows) == [(7, "refund"), (8, "complete"), (9, "complete")]
    months = sorted(map(tuple, exports.monthly_revenue(spark, root).collect()))
    assert months == [(dt.date(2020, 10, 1), 1, 2, 30.0), (dt.date(2020, 12, 1), 1, 1, 15.0)]


def test_dedup_and_file_audit_streams(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing.replace("file:", ""), exist_ok=True)
    for f in _files(spark, scratch):
        _land(spark, landing, *f)
    exports.dedup_stream(spark, landing, f"{scratch}/dedup", f"{scratch}/ck1", max_files_per_trigger=1)
    lines = exports.distinct_lines(spark, f"{scratch}/dedup").collect()
    assert len(lines) == 4 and {r.source_file for r in lines} == {"f1", "f2"}
    exports.file_audit_stream(spark, landing, f"{scratch}/audit", f"{scratch}/ck2", max_files_per_trigger=2)
    audit = sorted((r.source_file, r.lines, r.orders, r.bad_lines) for r in exports.file_audit(spark, f"{scratch}/audit").collect())
    assert audit == [("f1", 2, 1, 0), ("f1_resend", 2, 1, 0), ("f2", 2, 1, 0)]
    exports.late_line_monitor(spark, landing, f"{scratch}/late", f"{scratch}/ck3", max_files_per_trigger=1)
    late = sorted((r.landed_hour, r.lines, r.late_lines) for r in exports.late_lines(spark, f"{scratch}/late").collect())
    assert [x[1:] for x in late] == [(2, 2), (2, 2), (2, 2)]


def test_stream_equals_batch_cleaning_without_repeats(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing.replace("file:", ""), exist_ok=True)
    rows = [line(item_id=str(i), landed_at=dt.datetime(2021, 1, 1, i)) for i in range(1, 4)]
    for i, r in enumerate(rows):
        _land(spark, landing, f"f{i}", [r], r["landed_at"])
    exports.clean_stream(spark, landing, f"{scratch}/out", f"{scratch}/ck", monthly=False)
    batch = cleaning.clean_orders(raw_frame(spark, rows))
    assert sorted(map(tuple, exports.cleaned_rows(spark, f"{scratch}/out").collect()), key=str) == \
        sorted(map(tuple, batch.collect()), key=str)


def test_a_tie_split_over_two_batches_keeps_the_first_by_content(spark, scratch):
    landing, root, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(landing.replace("file:", ""), exist_ok=True)
    at = dt.datetime(2021, 1, 1, 1)
    _land(spark, landing, "a", [line(landed_at=at, status="refund"), line(landed_at=at, item_id="8", status="refund")], at)
    exports.clean_stream(spark, landing, root, ckpt)
    # item 7 gets a smaller copy that moved to another month; item 8 gets a greater one
    _land(spark, landing, "b", [line(landed_at=at, status="canceled", order_date="1/5/2021"),
                                line(landed_at=at, item_id="8", status="void")], at)
    exports.clean_stream(spark, landing, root, ckpt)
    kept = sorted((r.item_id, r.status, r.order_date.month) for r in exports.cleaned_rows(spark, root).collect())
    assert [(k[0], k[2]) for k in kept] == [(7, 1), (8, 10)]
    first = cleaning.clean_orders(raw_frame(spark, [
        line(status="refund"), line(item_id="8", status="refund"),
        line(status="canceled", order_date="1/5/2021"), line(item_id="8", status="void"),
    ]))
    assert kept == sorted((r.item_id, r.status, r.order_date.month) for r in first.collect())
    by_month = {r.month.month: (r.orders, r.lines) for r in exports.monthly_revenue(spark, root).collect()}
    assert by_month == {1: (1, 1), 10: (1, 1)}


def test_a_later_batch_reads_no_earlier_output(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    os.makedirs(landing.replace("file:", ""), exist_ok=True)
    first, second, resend = _files(spark, scratch)
    _land(spark, landing, *first)
    exports.dedup_stream(spark, landing, f"{scratch}/one", ckpt)
    _land(spark, landing, *second)
    _land(spark, landing, *resend)
    exports.dedup_stream(spark, landing, f"{scratch}/two", ckpt)
    assert {r.source_file for r in exports.distinct_lines(spark, f"{scratch}/two").collect()} == {"f2"}


def test_first_arrivals_are_written_once(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing.replace("file:", ""), exist_ok=True)
    _land(spark, landing, *_files(spark, scratch)[0])
    exports.dedup_stream(spark, landing, root, f"{scratch}/ckpt")
    assert set(os.listdir(root.replace("file:", ""))) == {"lines", "replaced"}
    assert exports.distinct_lines(spark, root).count() == 2


def test_streams_generate_methods_that_java_compiles(spark, scratch):
    landing, found, name = f"{scratch}/landing", [], "spark.sql.codegen.hugeMethodLimit"
    os.makedirs(landing.replace("file:", ""), exist_ok=True)
    _land(spark, landing, *_files(spark, scratch)[0])
    before = spark.conf.get(name)
    writer = exports.export_stream(spark, landing).writeStream.foreachBatch(
        lambda batch, _: found.append(int(batch.sparkSession.conf.get(name))))
    exports._drain(spark, writer, f"{scratch}/ckpt")
    assert found == [8000] and spark.conf.get(name) == before
