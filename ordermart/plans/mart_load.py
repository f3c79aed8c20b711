"""Loading the dimensional mart: four dimensions and the order fact.

Each mart table lives under a destination folder and is registered in the session
catalog under ``<prefix><table>``; the catalog entry points at the table's current
folder.  Dimensions are rewritten into a new folder and the entry is switched only
after the write succeeds (``publish``), so a failed load leaves the previous version
in place.  The fact is append-only: each load adds a folder (``load=<name>``) to it, and
a load repeated under its own name replaces what its first attempt left.

* ``full_refresh_load`` empties all five tables and loads them from the cleaned rows;
* ``incremental_load`` merges the cleaned rows into what is loaded: type 2 history
  for customers and products, an upsert for locations, a merge scoped by month name
  for dates, and an append for the fact.

Tables are partitioned as declared (fact and dates by ``month``, customers by
``customer_since_month``, products by ``category``, locations by ``region``) and
clustered by their key inside each partition.  ``read_mart_table`` reads a table back
exactly (declared schema and column order, ``''`` and NULL as written in text partition
columns); ``spark.table`` also works, but lists the partition column last and shows ``''``
in it as ``_``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.columns import (
    CLEANED_SCHEMA,
    CUSTOMER_ATTRIBUTES,
    FACT_COLUMNS,
    LOCATION_ATTRIBUTES,
    PARTITION_COLUMNS,
    PRODUCT_ATTRIBUTES,
)
from ordermart.operators import history, model
from ordermart.operators.cleaning import cleaned_orders_sql
from ordermart.sinks.tables import read_partitioned, write_partitioned

_VALIDITY = [T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType())]


def _fields(names: list[str], extra: dict[str, T.DataType] | None = None) -> T.StructType:
    extra = extra or {}
    types = {f.name: f.dataType for f in CLEANED_SCHEMA.fields}
    types["customer_since_month"] = T.DateType()
    types.update(extra)
    return T.StructType([T.StructField(n, types[n]) for n in names])


DATE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
])

# Declared schema of each mart table as stored.
MART_SCHEMAS: dict[str, T.StructType] = {
    "fact_orders": _fields(FACT_COLUMNS),
    "dim_customers": T.StructType(_fields(["customer_id", *CUSTOMER_ATTRIBUTES]).fields + _VALIDITY),
    "dim_products": T.StructType(_fields(["item_id", *PRODUCT_ATTRIBUTES]).fields + _VALIDITY),
    "dim_location": _fields(["zip", *LOCATION_ATTRIBUTES]),
    "dim_date": DATE_SCHEMA,
}

# Key each table is clustered by inside its partitions.
CLUSTER_KEYS = {
    "fact_orders": ["order_id", "item_id"],
    "dim_customers": ["customer_id"],
    "dim_products": ["item_id"],
    "dim_location": ["zip"],
    "dim_date": ["date"],
}

DIMENSIONS = ["dim_customers", "dim_products", "dim_location", "dim_date"]


def table_location(spark: SparkSession, name: str) -> str | None:
    """Current folder of a catalog table, or None when the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def read_mart_table(spark: SparkSession, table: str, prefix: str = "mart_") -> DataFrame:
    """Read a mart table from its current folder with its declared schema."""
    location = table_location(spark, prefix + table)
    if location is None:
        raise ValueError(f"mart table {prefix + table} is not loaded")
    return read_partitioned(spark, location, MART_SCHEMAS[table], PARTITION_COLUMNS[table])


def register_table(spark: SparkSession, name: str, location: str, schema: T.StructType) -> None:
    """Point catalog entry ``name`` at ``location``.

    Mart tables are read by location with their declared schema, so no partition listing is
    needed here. A new entry therefore starts at a folder that doesn't exist: Spark would list
    every partition of a full one.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=f"{location}-unlisted", source="parquet", schema=schema)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")


def publish_table(spark: SparkSession, df: DataFrame, table: str, root: str, prefix: str = "mart_") -> str:
    """Write a new version of a dimension and switch its catalog entry to it afterwards."""
    location = f"{root.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    schema = MART_SCHEMAS[table]
    write_partitioned(df.select(*schema.fieldNames()), location, PARTITION_COLUMNS[table], CLUSTER_KEYS[table])
    register_table(spark, prefix + table, location, schema)
    return location


def fact_location(root: str) -> str:
    return f"{root.rstrip('/')}/fact_orders/data"


def append_fact(
    spark: SparkSession, fact: DataFrame, root: str, prefix: str = "mart_", load: str | None = None
) -> None:
    """Append fact rows; earlier loads are never rewritten.

    No key is enforced, so a replayed batch is duplicated, unless both attempts name the same
    ``load``: the later one then takes the place of the earlier.
    """
    location = fact_location(root)
    schema = MART_SCHEMAS["fact_orders"]
    folder = f"{location}/load={load or 'batch-' + uuid.uuid4().hex}"
    write_partitioned(fact.select(*schema.fieldNames()), folder, "month", CLUSTER_KEYS["fact_orders"])
    register_table(spark, prefix + "fact_orders", location, schema)


def empty_mart(spark: SparkSession, root: str, prefix: str = "mart_") -> None:
    """Empty all five tables: new empty dimension versions and an emptied fact folder."""
    for table in DIMENSIONS:
        location = f"{root.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
        empty = spark.createDataFrame([], MART_SCHEMAS[table])
        empty.write.partitionBy(PARTITION_COLUMNS[table]).parquet(location)
        register_table(spark, prefix + table, location, MART_SCHEMAS[table])
    schema = MART_SCHEMAS["fact_orders"]
    spark.createDataFrame([], schema).write.mode("overwrite").partitionBy("month").parquet(fact_location(root))
    register_table(spark, prefix + "fact_orders", fact_location(root), schema)


def _versioned(df: DataFrame, load_ts: dt.datetime) -> DataFrame:
    return df.withColumn("valid_from", F.lit(load_ts).cast("timestamp_ntz")).withColumn(
        "valid_to", F.lit(None).cast("timestamp_ntz")
    )


def full_refresh_load(
    spark: SparkSession, cleaned: DataFrame, root: str, load_ts: dt.datetime, prefix: str = "mart_"
) -> DataFrame:
    """Empty the five tables, then load them from ``cleaned``; returns the fact read back.

    Running it twice gives the same tables: nothing is carried over or doubled.
    """
    empty_mart(spark, root, prefix)
    publish_table(spark, _versioned(model.dim_customers(cleaned), load_ts), "dim_customers", root, prefix)
    publish_table(spark, _versioned(model.dim_products(cleaned), load_ts), "dim_products", root, prefix)
    publish_table(spark, model.dim_location(cleaned), "dim_location", root, prefix)
    publish_table(spark, model.dim_date(cleaned), "dim_date", root, prefix)
    append_fact(spark, model.fact_orders(cleaned), root, prefix)
    return read_mart_table(spark, "fact_orders", prefix)


def incremental_load(
    spark: SparkSession, cleaned: DataFrame, root: str, load_ts: dt.datetime, prefix: str = "mart_",
    full_extract: bool = True, replace_months: bool | None = None, load: str | None = None,
) -> None:
    """Merge ``cleaned`` into the loaded mart.

    With ``full_extract`` (the batch is the whole export) the declared merge scopes
    apply: customers by ``customer_since``, products by ``category``, dates by month
    name.  For partial batches the merges use the key alone, because a scope would
    retire or delete every unmentioned key of a scope the batch touches, and customers and
    products keep their open version where the stored fact holds later orders of theirs.
    ``replace_months`` sets the dates' scope apart from the others; ``load`` names the load
    in the fact, so that it can be repeated (see ``append_fact``).
    """
    known_customers = read_mart_table(spark, "dim_customers", prefix)
    known_products = read_mart_table(spark, "dim_products", prefix)
    customer_batch, product_batch = model.customer_batch(cleaned), model.dim_products(cleaned)
    if not full_extract:
        stored = read_mart_table(spark, "fact_orders", prefix)
        customer_batch = history.without_outdated(customer_batch, known_customers, "customer_id", cleaned, stored)
        product_batch = history.without_outdated(product_batch, known_products, "item_id", cleaned, stored)
    customers = history.scd2_merge(
        known_customers, customer_batch, "customer_id",
        CUSTOMER_ATTRIBUTES, load_ts, merge_scope="customer_since" if full_extract else None,
    )
    products = history.scd2_merge(
        known_products, product_batch, "item_id",
        PRODUCT_ATTRIBUTES, load_ts, merge_scope="category" if full_extract else None,
    )
    locations = history.upsert_by_key(read_mart_table(spark, "dim_location", prefix), model.dim_location(cleaned), "zip")
    date_batch = model.dim_date(cleaned)
    dates_now = read_mart_table(spark, "dim_date", prefix)
    dates = (
        history.merge_by_scope(dates_now, date_batch, "date", "month")
        if (full_extract if replace_months is None else replace_months) else history.upsert_by_key(dates_now, date_batch, "date")
    )
    publish_table(spark, customers, "dim_customers", root, prefix)
    publish_table(spark, products, "dim_products", root, prefix)
    publish_table(spark, locations, "dim_location", root, prefix)
    publish_table(spark, dates, "dim_date", root, prefix)
    append_fact(spark, model.fact_orders(cleaned), root, prefix, load)


def mart_rows(spark: SparkSession, tables: list[str], prefix: str = "mart_") -> DataFrame:
    """The rows of several mart tables in one DataFrame, led by ``table_name``; columns that a
    table lacks are NULL."""
    rows = [read_mart_table(spark, t, prefix).select(F.lit(t).alias("table_name"), "*") for t in tables]
    validity = {f.name for f in _VALIDITY}
    last_versioned = [t for t in tables if validity <= set(MART_SCHEMAS[t].fieldNames())][-1:]
    names = dict.fromkeys(
        n for t in tables for n in MART_SCHEMAS[t].fieldNames() if t in last_versioned or n not in validity
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).select("table_name", *names)


def star_join_from_mart(spark: SparkSession, prefix: str = "mart_") -> DataFrame:
    """The star join over the loaded mart: every fact row with the attributes of the
    current (``valid_to`` NULL) customer and product versions, its date and the
    customer's location.  Fact rows keep their count; unmatched keys give NULLs."""
    current = F.col("valid_to").isNull()
    return model.star_join(
        read_mart_table(spark, "fact_orders", prefix),
        read_mart_table(spark, "dim_customers", prefix).filter(current),
        read_mart_table(spark, "dim_products", prefix).filter(current),
        read_mart_table(spark, "dim_date", prefix),
        read_mart_table(spark, "dim_location", prefix),
    )


def _two_batch_sql(cut_off: str = "2021-04-01", load_ts: str = "2021-10-15") -> str:
    landed_early = f"coalesce(landed_at < TIMESTAMP '{cut_off}', false)"

    def versions(key: str, attributes: list[str], shown: str) -> str:
        latest = {
            batch: model.latest_row_sql(key, attributes, "order_date", f"{batch}_lines") for batch in ("early", "late")
        }
        differs = " OR ".join(f"o.{a} IS DISTINCT FROM n.{a}" for a in attributes)
        last = f"(SELECT coalesce(max(order_date), DATE '0001-01-01') FROM %s_lines l WHERE l.{key} = o.{key})"
        replaced = f"n.{key} IS NOT NULL AND ({differs}) AND {last % 'late'} >= {last % 'early'}"
        pair = f"({latest['early']}) o %s JOIN ({latest['late']}) n ON o.{key} = n.{key}"
        return f"""
SELECT {shown % {'side': 'o'}}, TIMESTAMP '{cut_off}' AS valid_from,
       CASE WHEN {replaced} THEN TIMESTAMP '{load_ts}' END AS valid_to
FROM {pair % 'LEFT'}
UNION ALL
SELECT {shown % {'side': 'n'}}, TIMESTAMP '{load_ts}', NULL
FROM {pair % 'RIGHT'} WHERE o.{key} IS NULL OR ({replaced})"""

    customer = ["customer_id", *CUSTOMER_ATTRIBUTES]
    customers = ", ".join(["'dim_customers'", *(f"%(side)s.{c}" for c in customer), "NULL, NULL, NULL"])
    products = ", ".join(["'dim_products'", *("NULL" for _ in customer), "%(side)s.item_id, %(side)s.sku, %(side)s.category"])
    month = "CAST(date_trunc('month', customer_since) AS DATE) AS customer_since_month"
    return f"""
WITH early_raw AS (SELECT * FROM order_lines_raw WHERE {landed_early}),
late_raw AS (SELECT * FROM order_lines_raw WHERE NOT {landed_early}),
early_lines AS MATERIALIZED (SELECT *, {month} FROM ({cleaned_orders_sql('early_raw')})),
late_lines AS MATERIALIZED (SELECT *, {month} FROM ({cleaned_orders_sql('late_raw')}))
{versions('customer_id', CUSTOMER_ATTRIBUTES, customers)}
UNION ALL
{versions('item_id', PRODUCT_ATTRIBUTES, products)}
"""


# The customer and product histories after loading the files landed before April 2021 and
# merging the others, in DuckDB SQL over ``order_lines_raw``.
TWO_BATCH_HISTORY_SQL = _two_batch_sql()
