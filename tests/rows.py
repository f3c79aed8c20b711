"""Builders of small, made-up export rows for the tests (every value is invented)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermart.columns import RAW_COLUMNS, RAW_SCHEMA

# A valid line: quantity 3, price 10, value 20, discount 5, total 15 (one free unit).
BASE = {
    "order_id": "12", "order_date": "10/4/2020", "status": "complete", "item_id": "7",
    "sku": "SKU-7", "qty_ordered": "3", "price": "10.00", "value": "20.00",
    "discount_amount": "5.00", "total": "15.00", "category": "Toys", "payment_method": "cod",
    "bi_st": "Net", "cust_id": "5", "year": "2020", "month": "2020-10", "ref_num": "100005",
    "name_prefix": "Mx.", "first_name": "First5", "middle_initial": "F", "last_name": "Last5",
    "gender": "F", "age": "34", "full_name": "First5 F. Last5", "e_mail": "user5@example.com",
    "customer_since": "1/2/2019", "ssn": "000-00-0005", "phone_no": "555-0105", "zip": "01234",
    "place_name": "Place 01234", "county": "County A", "city": "City 01234", "state": "ny",
    "region": "East", "user_name": "user5", "discount_percent": "25",
    "source_file": "orders_20201004T10_test.csv", "landed_at": dt.datetime(2020, 10, 4, 11, 5, 0),
}


def line(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)
