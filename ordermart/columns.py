"""Column names, types and orders of the export and of every mart table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 36 columns of an order-line export, in export order (headers lower-cased,
# dots dropped, spaces replaced by underscores).
EXPORT_COLUMNS = [
    "order_id", "order_date", "status", "item_id", "sku", "qty_ordered", "price",
    "value", "discount_amount", "total", "category", "payment_method", "bi_st",
    "cust_id", "year", "month", "ref_num", "name_prefix", "first_name",
    "middle_initial", "last_name", "gender", "age", "full_name", "e_mail",
    "customer_since", "ssn", "phone_no", "zip", "place_name", "county", "city",
    "state", "region", "user_name", "discount_percent",
]

# Columns added when an export file lands: the file name and its landing time.
LANDING_COLUMNS = ["source_file", "landed_at"]
RAW_COLUMNS = EXPORT_COLUMNS + LANDING_COLUMNS

EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
RAW_SCHEMA = T.StructType(
    EXPORT_SCHEMA.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())]
)

# The malformed phone header as the export writes it, and its repaired name.
RAW_PHONE_HEADER = "Phone No. "
PHONE_COLUMN = "phone_no"
REPAIRED_PHONE_COLUMN = "phone"

# Fields a line cannot do without.
REQUIRED_COLUMNS = ["order_id", "order_date", "item_id", "qty_ordered", "price"]
DEDUP_KEY = ["order_id", "item_id"]

# Declared types of the export's non-text columns.
INTEGER_COLUMNS = ["order_id", "item_id", "cust_id", "year", "ref_num"]
DOUBLE_COLUMNS = ["qty_ordered", "price", "value", "discount_amount", "total", "age", "discount_percent"]
DATE_COLUMNS = ["order_date", "customer_since"]

# Export header -> canonical mart name; unlisted columns keep their names.
RENAMES = {
    "qty_ordered": "quantity",
    "price": "unit_price",
    "value": "line_value",
    "total": "total_amount",
    "cust_id": "customer_id",
    "ssn": "social_security_number",
    "e_mail": "email",
    "phone_no": "phone",
}

# The 37-column cleaned table, in order.
CLEANED_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("free_products", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("line_value", T.DoubleType()),
    T.StructField("discount_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("bi_st", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("year", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("ref_num", T.LongType()),
    T.StructField("name_prefix", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("middle_initial", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("customer_since", T.DateType()),
    T.StructField("social_security_number", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("discount_percent", T.DoubleType()),
])
CLEANED_COLUMNS = CLEANED_SCHEMA.fieldNames()

# Order-line fact: keys, status and measures.
FACT_COLUMNS = [
    "order_id", "order_date", "status", "item_id", "quantity", "free_products",
    "unit_price", "line_value", "discount_amount", "total_amount", "discount_percent",
    "payment_method", "bi_st", "year", "month", "customer_id",
]

# Dimension attributes, in table order (the key comes first in each table).
CUSTOMER_ATTRIBUTES = [
    "ref_num", "name_prefix", "full_name", "first_name", "middle_initial", "last_name",
    "gender", "age", "email", "customer_since", "customer_since_month",
    "social_security_number", "phone", "user_name", "zip",
]
PRODUCT_ATTRIBUTES = ["sku", "category"]
LOCATION_ATTRIBUTES = ["place_name", "county", "city", "state", "region"]
DATE_ATTRIBUTES = ["date_key", "year", "quarter", "month", "day_of_week", "is_weekend"]

VALIDITY_COLUMNS = ["valid_from", "valid_to"]

# Partition column of each mart table when stored.
PARTITION_COLUMNS = {
    "fact_orders": "month",
    "dim_customers": "customer_since_month",
    "dim_products": "category",
    "dim_location": "region",
    "dim_date": "month",
}
