"""Rebuilt customer history, identity groups, tokens, exports and archives on made-up rows."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ordermart.columns import CLEANED_SCHEMA, EXPORT_COLUMNS
from ordermart.operators import cleaning, model, people, rebuild
from ordermart.plans import archive_load, mart_load
from ordermart.sources import files
from ordermart.testing import row_multiset
from rows import line, raw_frame


def landed(day: int, **changes):
    order_date = changes.pop("order_date", f"10/{day}/2020")
    return line(order_id=str(100 + day), order_date=order_date, landed_at=dt.datetime(2020, 10, day), **changes)


def test_a_returning_value_opens_a_new_version(spark):
    rows = [
        landed(1, e_mail="a@x.example"), landed(2, e_mail="b@x.example"), landed(3, e_mail=None),
        landed(4, e_mail="old@x.example", order_date="9/1/2020"),  # late, so it says nothing new
        landed(5, e_mail="a@x.example"), landed(6, e_mail="a@x.example"), landed(7, cust_id=None),
    ]
    versions = rebuild.customer_versions(rebuild.first_landed_lines(raw_frame(spark, rows + rows[:2])))
    found = [(r.email, r.valid_from.day, r.valid_to and r.valid_to.day) for r in versions.orderBy("valid_from").collect()]
    assert found == [("a@x.example", 1, 2), ("b@x.example", 2, 5), ("a@x.example", 5, None)]


def test_groups_reach_through_other_ids(spark):
    person = lambda i, ssn, email: line(order_id=str(i), cust_id=str(i), ssn=ssn, e_mail=email)
    rows = [person(9, "s1", "A@x"), person(4, "s2", "a@X"), person(7, "s2", ""), person(5, "", ""), person(6, None, None)]
    groups = people.identity_groups(cleaning.clean_orders(raw_frame(spark, rows)))
    assert {tuple(r) for r in groups.collect()} == {(9, 4, 3), (4, 4, 3), (7, 4, 3), (5, 5, 1), (6, 6, 1)}


def test_tokens_depend_on_a_secret_that_no_plan_shows(spark):
    ids = [None, "5", "5", "9007199254740993", "9007199254740992"]
    cleaned = cleaning.clean_orders(raw_frame(spark, [line(order_id=str(i), cust_id=c) for i, c in enumerate(ids)]))
    first, again, other = (people.deidentify(cleaned, s) for s in (b"made-up secret 1", b"made-up secret 1", b"made-up secret 2"))
    tokens = lambda df: [r.customer_token for r in df.orderBy("order_id").collect()]
    assert tokens(first) == tokens(again) and tokens(first)[0] is None and tokens(first)[1] == tokens(first)[2]
    assert len(set(tokens(first))) == 4 and not set(tokens(first)[1:]) & set(tokens(other)[1:])
    plan = first._jdf.queryExecution().toString()
    assert "made-up secret" not in plan and b"made-up secret 1".hex() not in plan
    assert not {"email", "zip", "full_name", "ref_num", "customer_id"} & set(first.columns)
    with pytest.raises(ValueError):
        people.deidentify(cleaned, b"short")


HARD = ["", None, "a;b,c", 'say "x"', "two\nlines", "tab\t", " padded ", "ünï", "\\", "crlf\r\nend", "'", "#x"]


def test_files_of_different_headers_read_by_name(spark, scratch):
    given = [{"sku": v, "zip": f"00{i}", "phone_no": v} for i, v in enumerate(HARD)]
    named = {"sku": "sku", "zip": "Zip", "phone_no": "Phone No. "}
    for part, order in enumerate((["sku", "zip", "phone_no"], ["phone_no", "zip", "sku"], ["zip", "sku"])):
        rows = [tuple(r[c] for c in order) for r in given[part::3]]
        df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in order))
        files.write_csv(df.select(*[F.col(c).alias(named[c]) for c in order]), f"{scratch}/a folder", "append")
    back = files.read_csv_by_header(spark, f"{scratch}/a folder", EXPORT_COLUMNS)
    expected = [(r["sku"], r["zip"], None if i % 3 == 2 else r["phone_no"]) for i, r in enumerate(given)]
    assert row_multiset(map(tuple, back.select("sku", "zip", "phone_no").collect())) == row_multiset(expected)
    assert {r.order_id for r in back.collect()} == {None}


@pytest.mark.parametrize("fmt, options", [
    ("csv", None), ("csv", {"header": False, "sep": "\t", "compression": "none"}), ("parquet", None), ("json", {"compression": "gzip"})])
def test_exports_keep_every_value(spark, scratch, fmt, options):
    rows = [tuple(
        {"string": HARD[i], "double": [0.1 + 0.2, float("nan"), None, 1e300][i % 4], "bigint": 2**60 + i, "date": dt.date(2020, 2, 29)}
        [f.dataType.simpleString()] for f in CLEANED_SCHEMA) for i in range(len(HARD))]
    df = spark.createDataFrame(rows, CLEANED_SCHEMA)
    for _ in range(2):  # the second run replaces the first
        files.export_table(df, f"{scratch}/out", fmt, options)
    back = files.read_exported(spark, f"{scratch}/out", CLEANED_SCHEMA, fmt, options)
    assert row_multiset(map(tuple, back.collect()), 17) == row_multiset(rows, 17)


def test_archives_fill_only_what_is_missing(spark, scratch):
    def archive(*lines) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            values = [",".join(EXPORT_COLUMNS)] + [",".join(r[c] for c in EXPORT_COLUMNS) for r in lines]
            z.writestr("orders.csv", "\n".join(values))
        return out.getvalue()

    stored = model.fact_orders(cleaning.clean_orders(raw_frame(spark, [line(), line(item_id="8")])))
    mart_load.append_fact(spark, stored, scratch, "bf_")
    content = [(1, archive(line(), line(order_id="13"))), (2, archive(line(order_id="13"), line(order_id="14"))), (3, b"no archive")]
    archives = spark.createDataFrame(content, "archive_id long, content binary")
    added, problems = archive_load.backfill_archives(spark, archives, scratch, "bf_")
    assert sorted(r.order_id for r in added.collect()) == [13, 14]
    assert [tuple(r) for r in problems.collect()] == [(3, "unreadable")]
    assert mart_load.read_mart_table(spark, "fact_orders", "bf_").count() == 4
    assert archive_load.backfill_archives(spark, archives, scratch, "bf_")[0].count() == 0
    assert mart_load.read_mart_table(spark, "fact_orders", "bf_").count() == 4
