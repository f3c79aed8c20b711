"""CSV and ZIP sources: exact round trips and a brute-force reading of archives."""

from __future__ import annotations

import csv
import io
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.columns import EXPORT_COLUMNS
from ordermart.sources import archives, files
from ordermart.sources.files import normalize_header, read_csv_text, write_csv
from rows import BASE


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # made-up values with separators, quotes, line breaks, padding and non-ASCII text
    values = [("a,b", " x ", None), ('say "hi"', "", "\tt"), ("line1\nline2", "é ü", "  "), ("crlf\r\nz", ",", '"')]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["c1", "Phone No. ", "c3"]])
    write_csv(spark.createDataFrame(values, schema), f"{scratch}/csv")
    back = read_csv_text(spark, f"{scratch}/csv")
    assert back.columns == ["c1", "Phone No. ", "c3"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(values, key=str)


HEADERS = ["Order_Id", "Order Date", "Status", "Item ID", "SKU", "Qty_Ordered", "Price", "Value",
           "Discount_Amount", "Total", "Category", "Payment_Method", "Bi_St", "Cust_Id", "Year", "Month",
           "Ref_Num", "Name Prefix", "First Name", "Middle Initial", "Last Name", "Gender", "Age",
           "Full_Name", "E Mail", "Customer Since", "SSN", "Phone No. ", "Zip", "Place Name", "County",
           "City", "State", "Region", "User Name", "Discount_Percent"]


def _csv_bytes(rows, line_end="\n") -> bytes:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=line_end)
    writer.writerow(HEADERS)
    writer.writerows(rows)
    return out.getvalue().encode("utf-8")


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_zip_scan_reads_every_csv_member_and_reports_bad_archives(spark):
    base = [BASE[c] for c in EXPORT_COLUMNS]
    odd = list(base)
    odd[1] = ""          # an empty field reads as NULL
    odd[4] = 'SKU, "7"'  # made-up sku with a comma and quotes
    odd[23] = "Zoë\nNewline"
    good = _zip({"a/one.csv": _csv_bytes([base, odd]), "a/TWO.CSV": _csv_bytes([base], "\r\n"), "note.txt": b"hi"})
    no_csv = _zip({"readme.txt": b"nothing here"})
    truncated = good[: len(good) // 2]
    table = spark.createDataFrame(
        [(1, bytearray(good)), (2, bytearray(no_csv)), (3, bytearray(truncated))],
        "archive_id bigint, content binary")
    unpacked = archives.unpack_archives(table)
    got = sorted((tuple(r) for r in archives.archive_rows(unpacked).collect()), key=str)
    expected_odd = list(odd)
    expected_odd[1] = None
    want = sorted([(1, "a/one.csv", *base), (1, "a/one.csv", *expected_odd), (1, "a/TWO.CSV", *base)], key=str)
    assert got == want
    problems = sorted(map(tuple, archives.archive_problems(unpacked).collect()))
    assert problems == [(2, "no_csv"), (3, "unreadable")]


def test_an_archive_damaged_at_its_end_gives_no_rows(spark):
    rows = b"order_id,sku\n" + b"".join(b"%d,made up\n" % i for i in range(20_000))
    packed = _zip({"first.csv": rows, "second.csv": rows})
    at = packed.rindex(b"PK\x01\x02", 0, packed.rindex(b"PK\x01\x02")) - 20  # the end of the second member's data
    damaged = packed[:at] + bytes([packed[at] ^ 255]) + packed[at + 1:]
    given = spark.createDataFrame([(1, packed), (2, damaged)], "archive_id long, content binary")
    unpacked = archives.unpack_archives(given)
    found = {(r.archive_id, r.problem): r["count"] for r in unpacked.groupBy("archive_id", "problem").count().collect()}
    assert found == {(1, None): 40_000, (2, "unreadable"): 1}


def test_header_normalisation():
    assert [normalize_header(h) for h in HEADERS] == [
        c if c != "phone_no" else "phone_no" for c in
        ["order_id", "order_date", "status", "item_id", "sku", "qty_ordered", "price", "value",
         "discount_amount", "total", "category", "payment_method", "bi_st", "cust_id", "year", "month",
         "ref_num", "name_prefix", "first_name", "middle_initial", "last_name", "gender", "age",
         "full_name", "e_mail", "customer_since", "ssn", "phone_no", "zip", "place_name", "county",
         "city", "state", "region", "user_name", "discount_percent"]]


def test_cleaning_job_reads_shop_csv_files(spark, scratch):
    import os

    from ordermart.plans import cleaning_job

    folder = f"{scratch}/exports".replace("file:", "")
    os.makedirs(folder)
    base = [BASE[c] for c in EXPORT_COLUMNS]
    other = list(base)
    other[3] = "8"
    with open(f"{folder}/orders_20201004T10.csv", "wb") as fh:
        fh.write(_csv_bytes([base, other, base]))
    result = cleaning_job.run_cleaning_job(
        spark, folder, "csv_raw", f"{scratch}/clean", "csv_clean", f"{scratch}/summary", "csv_summary",
        input_format="csv", table_root=f"{scratch}/tables")
    raw = spark.table("csv_raw").collect()
    assert len(raw) == 3 and {r.source_file for r in raw} == {"orders_20201004T10.csv"}
    assert all(r.landed_at is not None and r.phone == BASE["phone_no"] for r in raw)
    assert sorted(r.item_id for r in result.cleaned.collect()) == [7, 8]


def test_large_csv_writes_are_split_into_files(spark, scratch):
    lines = files.LINES_PER_FILE * 2 + 1
    files.write_csv(spark.range(0, lines, 1, 1).select(F.col("id").cast("string")), f"{scratch}/csv")
    back = files.read_csv_text(spark, f"{scratch}/csv")
    sizes = back.groupBy(F.input_file_name().alias("file")).count().collect()
    assert len(sizes) == 3 and sum(r["count"] for r in sizes) == lines
