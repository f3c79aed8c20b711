"""Every report and job of the mart as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(``order_lines_raw``, ``customer_history``, ``product_history``, ``location_current``,
``date_current``, ``load_runs``, ``export_archives``).  Each function reads what it
needs, runs the operators and returns a DataFrame; jobs that write tables do so under
the session's shared work folder (see ``ordermart.session``) and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.columns import (
    CLEANED_SCHEMA,
    CUSTOMER_ATTRIBUTES,
    EXPORT_COLUMNS,
    LOCATION_ATTRIBUTES,
    PARTITION_COLUMNS,
    PRODUCT_ATTRIBUTES,
)
from ordermart.functions.parsing import parse_number
from ordermart.operators import (
    audits,
    cleaning,
    cube,
    history,
    learning,
    model,
    people,
    profile,
    rebuild,
    reports,
    sketches,
    snapshots,
    spellings,
    training,
)
from ordermart.operators.common import materialize
from ordermart.operators.history import DEFAULT_LOAD_TS
from ordermart.plans import archive_load, cleaning_job, load_repair, mart_load, resume_load, retention, summary_refresh
from ordermart.session import run_folder, run_tag
from ordermart.sinks import tables
from ordermart.sources import archives, files, incremental
from ordermart.sources.tables import read_order_lines, read_table, table_path


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_orders(read_order_lines(spark, tables_dir))


# --- cleaning steps, each applied to the raw export ---------------------------------

def repair_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines with the phone column renamed to ``phone``."""
    return cleaning.repair_header(read_order_lines(spark, tables_dir))


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct combination of the 36 export columns."""
    return cleaning.dedup_rows(read_order_lines(spark, tables_dir), EXPORT_COLUMNS)


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One export line per raw (order_id, item_id) text key, the survivor chosen deterministically."""
    return cleaning.dedup_by_key(cleaning.export_rows(read_order_lines(spark, tables_dir)))


def drop_null_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines with every required field present (blanks kept)."""
    return cleaning.drop_null_required(read_order_lines(spark, tables_dir))


def drop_blank_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines whose required fields are present and not only spaces."""
    return cleaning.drop_blank_required(read_order_lines(spark, tables_dir))


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines with numeric columns typed leniently (bad values NULL)."""
    return cleaning.cast_columns(read_order_lines(spark, tables_dir))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines with order and customer-since dates parsed from ``M/d/yyyy``."""
    return cleaning.parse_dates(read_order_lines(spark, tables_dir))


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines under the mart's canonical column names."""
    return cleaning.rename_columns(read_order_lines(spark, tables_dir))


def null_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit count: order ids that do not type, after dedup and required-field checks."""
    return cleaning.audit_counts(read_order_lines(spark, tables_dir)).select("null_order_ids")


def drop_invalid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines whose order id types to an integer."""
    return cleaning.drop_invalid_keys(read_order_lines(spark, tables_dir))


def surviving_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit count: lines left after dropping untyped order ids."""
    return cleaning.audit_counts(read_order_lines(spark, tables_dir)).select("surviving_rows")


def derive_free_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, the units not charged for, from typed quantity, value and price."""
    raw = read_order_lines(spark, tables_dir)
    typed = raw.select(
        "order_id", "item_id",
        parse_number("qty_ordered").alias("quantity"),
        parse_number("value").alias("line_value"),
        parse_number("price").alias("unit_price"),
    )
    return cleaning.derive_free_products(typed)


def reposition_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table, ``free_products`` placed right after ``quantity``."""
    return cleaning.reposition_column(_cleaned(spark, tables_dir), "free_products", after="quantity")


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines whose total equals value minus discount within 1e-6."""
    return cleaning.reconcile_totals(
        read_order_lines(spark, tables_dir), total="total", value="value", discount="discount_amount"
    )


def normalize_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines with NULL text as '' and spaces trimmed in every text column."""
    return cleaning.normalize_strings(read_order_lines(spark, tables_dir))


def uppercase_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines with the state code upper-cased."""
    return cleaning.uppercase_codes(read_order_lines(spark, tables_dir))


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table, computed without writing anything."""
    return _cleaned(spark, tables_dir)


# --- reports ---------------------------------------------------------------------

def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: distinct orders, revenue and mean quantity and price per category, payment method and month."""
    root, name = run_folder(spark, "monthly_summary"), f"monthly_summary_{run_tag()}"
    tables.write_parquet(reports.monthly_summary(_cleaned(spark, tables_dir)), f"{root}/summary")
    tables.overwrite_table(spark.read.parquet(f"{root}/summary"), name, f"{root}/{name}")
    return spark.table(name)


def distinct_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per order month."""
    return reports.distinct_order_count(_cleaned(spark, tables_dir))


def revenue_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category."""
    return reports.revenue_sum(_cleaned(spark, tables_dir))


def rounded_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quantity and unit price per payment method."""
    return reports.rounded_averages(_cleaned(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and revenue per order month."""
    return reports.monthly_trend(_cleaned(spark, tables_dir))


def filtered_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly trend for chosen categories and payment methods."""
    return reports.filtered_trend(_cleaned(spark, tables_dir))


def customer_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, orders and revenue by gender and ten-year age band."""
    return reports.customer_demographics(_cleaned(spark, tables_dir))


def revenue_by_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and revenue by region and state."""
    return reports.revenue_by_geography(_cleaned(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return reports.top_customers_by_revenue(_cleaned(spark, tables_dir))


def category_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per category with the previous month's and the growth."""
    return reports.category_month_over_month(_cleaned(spark, tables_dir))


def product_rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-selling items by revenue within each category."""
    return reports.product_rank_in_category(_cleaned(spark, tables_dir))


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: first and last order, orders, lines, revenue and recency."""
    return reports.customer_lifetime_summary(_cleaned(spark, tables_dir))


def payment_method_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment method's share of its month's revenue."""
    return reports.payment_method_share(_cleaned(spark, tables_dir))


def weekend_weekday_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and revenue on weekends against weekdays."""
    return reports.weekend_weekday_revenue(_cleaned(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per joining cohort and order month."""
    return reports.cohort_retention(_cleaned(spark, tables_dir))


def order_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders per order size in lines."""
    return reports.order_size_distribution(_cleaned(spark, tables_dir))


def discount_depth_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how deeply each category is discounted."""
    return reports.discount_depth_by_category(_cleaned(spark, tables_dir))


def free_units_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units given away free per category."""
    return reports.free_units_by_category(_cleaned(spark, tables_dir))


def status_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and revenue per order month and status."""
    return reports.status_mix_by_month(_cleaned(spark, tables_dir))


def rolling_7day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue with the trailing seven-day total."""
    return reports.rolling_7day_revenue(_cleaned(spark, tables_dir))


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's customers who ordered in an earlier month."""
    return reports.repeat_purchase_rate(_cleaned(spark, tables_dir))


def market_basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs bought together in at least 20 orders."""
    return reports.market_basket_pairs(_cleaned(spark, tables_dir))


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per order month (HyperLogLog++)."""
    return sketches.approx_distinct_customers_by_month(_cleaned(spark, tables_dir))


def approx_line_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of line totals per category."""
    return sketches.approx_line_total_quantiles(_cleaned(spark, tables_dir))


# --- dimensional model -------------------------------------------------------------

def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension from the cleaned lines."""
    return model.dim_customers(_cleaned(spark, tables_dir))


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension from the cleaned lines."""
    return model.dim_products(_cleaned(spark, tables_dir))


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension from the cleaned lines."""
    return model.dim_location(_cleaned(spark, tables_dir))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension over the observed order dates."""
    return model.dim_date(_cleaned(spark, tables_dir))


def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order fact at line grain."""
    return model.fact_orders(_cleaned(spark, tables_dir))


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with customer, product, date and location attributes attached."""
    cleaned = _staged_cleaned(spark, tables_dir, run_folder(spark, "star_join"))
    return model.star_join(
        model.fact_orders(cleaned),
        model.dim_customers(cleaned),
        model.dim_products(cleaned),
        model.dim_date(cleaned),
        model.dim_location(cleaned),
    )


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers, lines and revenue for every choice of dashboard filters."""
    return cube.dashboard_cube(_cleaned(spark, tables_dir))


def refund_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of refunded lines by gender, age band and category."""
    return reports.refund_rate_by_segment(read_order_lines(spark, tables_dir))


def customer_monthly_snapshot(
    spark: SparkSession, tables_dir: str, last_month: dt.date = snapshots.DEFAULT_LAST_MONTH
) -> DataFrame:
    """Orders, revenue and state of every customer in every month since the first order."""
    return snapshots.customer_monthly_snapshot(_cleaned(spark, tables_dir), last_month)


# --- audits of the cleaning job ------------------------------------------------------

def quarantine_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with their reason, written to their own table and read back."""
    root, name = run_folder(spark, "quarantine_rejected_lines"), f"quarantined_orders_{run_tag()}"
    rejected = audits.quarantine_rejected_lines(read_order_lines(spark, tables_dir))
    tables.overwrite_table(rejected, name, f"{root}/{name}")
    return spark.table(name)


def cleaning_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows into and out of each cleaning step."""
    return audits.cleaning_audit_counts(read_order_lines(spark, tables_dir))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw keys delivered more than once, with copies, versions and statuses."""
    return audits.duplicate_line_report(read_order_lines(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day, lines and lines landing more than two days after their order date."""
    return audits.late_arrival_report(read_order_lines(spark, tables_dir))


def reconciliation_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped because their total does not reconcile."""
    return audits.reconciliation_failures(read_order_lines(spark, tables_dir))


def export_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank, invalid, distinct and most frequent values of every export column."""
    return profile.column_profile(read_order_lines(spark, tables_dir))


# --- history: merges and checks of the versioned dimensions ---------------------------

def _published(spark: SparkSession, merged: DataFrame, table: str) -> DataFrame:
    """Write a merged dimension as the mart's new version, switch to it, and read it back."""
    root, prefix = run_folder(spark, table), f"merged_{run_tag()}_"
    mart_load.publish_table(spark, merged, table, root, prefix)
    return mart_load.read_mart_table(spark, table, prefix).select(*merged.columns)


def scd2_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer history merged with the current batch and published."""
    batch = model.customer_batch(_cleaned(spark, tables_dir))
    target = read_table(spark, tables_dir, "customer_history")
    merged = history.scd2_merge(target, batch, "customer_id", CUSTOMER_ATTRIBUTES, merge_scope="customer_since")
    return _published(spark, merged, "dim_customers")


def rebuild_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension with its whole history, rebuilt from all exports and published."""
    lines = rebuild.first_landed_lines(read_order_lines(spark, tables_dir))
    return _published(spark, rebuild.customer_versions(lines), "dim_customers")


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids that belong to one person, by shared social security number or e-mail."""
    return people.identity_groups(_cleaned(spark, tables_dir))


def scd2_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product history merged with the current batch (type 2, scoped by category)."""
    batch = model.dim_products(_cleaned(spark, tables_dir))
    target = read_table(spark, tables_dir, "product_history")
    merged = history.scd2_merge(target, batch, "item_id", PRODUCT_ATTRIBUTES, merge_scope="category")
    return _published(spark, merged, "dim_products")


def upsert_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension with the batch's zips replaced or added."""
    batch = model.location_batch(_cleaned(spark, tables_dir))
    merged = history.upsert_by_key(read_table(spark, tables_dir, "location_current"), batch, "zip")
    return _published(spark, merged, "dim_location")


def merge_dates_by_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension merged with observed dates, scoped by month name."""
    batch = model.dim_date(_cleaned(spark, tables_dir))
    merged = history.merge_by_scope(read_table(spark, tables_dir, "date_current"), batch, "date", "month")
    return _published(spark, merged, "dim_date")


def customer_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer changed in this batch, the names of the changed attributes."""
    batch = model.customer_batch(_cleaned(spark, tables_dir))
    target = read_table(spark, tables_dir, "customer_history")
    return history.changed_attributes(target, batch, "customer_id", CUSTOMER_ATTRIBUTES)


def customer_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension as it stood at 2020-01-01."""
    return history.as_of(read_table(spark, tables_dir, "customer_history"))


def fact_with_customer_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact line with the customer version valid on its order date."""
    facts = model.fact_orders(_cleaned(spark, tables_dir)).select(
        "order_id", "item_id", "order_date", "customer_id", "total_amount"
    )
    versions = read_table(spark, tables_dir, "customer_history")
    return history.attach_version(
        facts, versions, "customer_id", F.col("order_date").cast("timestamp_ntz"), ["zip"]
    )


def history_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken validity intervals in the customer and product histories."""
    customers = history.integrity_problems(read_table(spark, tables_dir, "customer_history"), "customer_id", "customer_history")
    products = history.integrity_problems(read_table(spark, tables_dir, "product_history"), "item_id", "product_history")
    return customers.unionByName(products)


def location_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zips whose export attributes differ from the loaded location dimension."""
    batch = model.location_batch(_cleaned(spark, tables_dir))
    current = read_table(spark, tables_dir, "location_current")
    return history.changed_attributes(current, batch, "zip", LOCATION_ATTRIBUTES, open_only=False)


def fact_dimension_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines whose customer, product or date has no current dimension row."""
    facts = model.fact_orders(_staged_cleaned(spark, tables_dir, run_folder(spark, "fact_dimension_orphans")))
    open_customers = read_table(spark, tables_dir, "customer_history").filter(F.col("valid_to").isNull())
    open_products = read_table(spark, tables_dir, "product_history").filter(F.col("valid_to").isNull())
    dates = read_table(spark, tables_dir, "date_current")
    return (
        history.dimension_orphans(facts, "customer_id", open_customers.select("customer_id"), "customer")
        .unionByName(history.dimension_orphans(facts, "item_id", open_products.select("item_id"), "product"))
        .unionByName(history.dimension_orphans(facts, "order_date", dates.select("date"), "date"))
    )


# --- jobs that write: each run writes under a fresh folder of the shared work folder ---

def clean_order_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job on ``order_lines_raw``; returns the cleaned table as written."""
    root, tag = run_folder(spark, "clean_order_exports"), run_tag()
    result = cleaning_job.run_cleaning_job(
        spark, table_path(tables_dir, "order_lines_raw"),
        raw_table=f"raw_orders_{tag}", cleaned_path=f"{root}/cleaned",
        cleaned_table=f"cleaned_orders_{tag}", summary_path=f"{root}/summary",
        summary_table=f"monthly_summary_{tag}", table_root=f"{root}/tables",
    )
    return result.cleaned


def summary_over_sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly summary answered by SQL over a named view of the cleaned rows."""
    return reports.summary_over_sql_view(_cleaned(spark, tables_dir), f"cleaned_orders_{run_tag()}")


def raw_table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export landed in a named table (overwritten) and read back."""
    root, name = run_folder(spark, "raw_table_sink"), f"raw_orders_{run_tag()}"
    tables.overwrite_table(cleaning.repair_header(read_order_lines(spark, tables_dir)), name, f"{root}/{name}")
    return spark.table(name)


def cleaned_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned rows written to a Parquet folder (overwritten) and read back."""
    path = f"{run_folder(spark, 'cleaned_parquet_sink')}/cleaned"
    tables.write_parquet(_cleaned(spark, tables_dir), path)
    return spark.read.parquet(path)


def cleaned_table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows published as a table, and the monthly summary of that table as another."""
    root, tag = run_folder(spark, "cleaned_table_sink"), run_tag()
    cleaned_name, summary_name = f"cleaned_orders_{tag}", f"monthly_summary_{tag}"
    tables.overwrite_table(_cleaned(spark, tables_dir), cleaned_name, f"{root}/{cleaned_name}")
    tables.overwrite_table(reports.monthly_summary(spark.table(cleaned_name)), summary_name, f"{root}/{summary_name}")
    return spark.table(cleaned_name)


def _staged_cleaned(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Clean once and read the written rows back, so several outputs share one cleaning."""
    staged = f"{root}/_cleaned"
    tables.write_parquet(_cleaned(spark, tables_dir), staged)
    return spark.read.schema(CLEANED_SCHEMA).parquet(staged)


def _stored_mart(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, dict[str, DataFrame]]:
    root = run_folder(spark, job)
    cleaned = _staged_cleaned(spark, tables_dir, root)
    return root, {
        "fact_orders": model.fact_orders(cleaned),
        "dim_customers": model.dim_customers(cleaned),
        "dim_products": model.dim_products(cleaned),
        "dim_location": model.dim_location(cleaned),
        "dim_date": model.dim_date(cleaned),
    }


def partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store fact and dimensions partitioned by their declared columns; the fact read back."""
    root, frames = _stored_mart(spark, tables_dir, "partitioned_write")
    for name, df in frames.items():
        tables.write_partitioned(df, f"{root}/{name}", PARTITION_COLUMNS[name], mart_load.CLUSTER_KEYS[name])
    schema = mart_load.MART_SCHEMAS["fact_orders"]
    return tables.read_partitioned(spark, f"{root}/fact_orders", schema, "month")


def fact_partition_pruning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the rows and files that a read of the stored fact filtered on it opens."""
    root = run_folder(spark, "fact_partition_pruning_report")
    fact, path = model.fact_orders(_cleaned(spark, tables_dir)), f"{root}/fact_orders"
    tables.write_partitioned(fact, path, PARTITION_COLUMNS["fact_orders"], mart_load.CLUSTER_KEYS["fact_orders"])
    stored = tables.read_partitioned(spark, path, mart_load.MART_SCHEMAS["fact_orders"], "month")
    return audits.partition_pruning(stored, "month")


def clustered_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers partitioned by joining month and ordered by customer id; read back."""
    path = f"{run_folder(spark, 'clustered_write')}/dim_customers"
    customers = model.dim_customers(_cleaned(spark, tables_dir))
    tables.write_partitioned(customers, path, "customer_since_month", ["customer_id"])
    return tables.read_partitioned(spark, path, customers.schema, "customer_since_month")


def append_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An empty fact table, the fact appended twice, read back (every row twice)."""
    root, prefix = run_folder(spark, "append_fact"), f"mart_{run_tag()}_"
    fact = model.fact_orders(_cleaned(spark, tables_dir))
    staged = f"{root}/_batch"
    tables.write_parquet(fact, staged)
    batch = spark.read.schema(mart_load.MART_SCHEMAS["fact_orders"]).parquet(staged)
    mart_load.empty_mart(spark, root, prefix)
    mart_load.append_fact(spark, batch, root, prefix)
    mart_load.append_fact(spark, batch, root, prefix)
    return mart_load.read_mart_table(spark, "fact_orders", prefix)


def full_refresh_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the five mart tables from empty; returns the fact read back."""
    root, prefix = run_folder(spark, "full_refresh_load"), f"mart_{run_tag()}_"
    cleaned = _staged_cleaned(spark, tables_dir, root)
    return mart_load.full_refresh_load(spark, cleaned, root, DEFAULT_LOAD_TS, prefix)


# --- incremental loading from the load log ---------------------------------------------

def incremental_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that landed after the last file loaded into the fact."""
    return incremental.rows_after_mark(read_order_lines(spark, tables_dir), read_table(spark, tables_dir, "load_runs"))


def pending_file_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files not yet loaded into the fact, with their attempt history."""
    return incremental.pending_files(read_order_lines(spark, tables_dir), read_table(spark, tables_dir, "load_runs"))


def resume_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume the fact load into a fresh mart whose load log starts as ``load_runs``."""
    root, prefix = run_folder(spark, "resume_fact_load"), f"mart_{run_tag()}_"
    runs_path = f"{root}/load_runs"
    read_table(spark, tables_dir, "load_runs").write.parquet(runs_path)
    mart_load.empty_mart(spark, root, prefix)
    return resume_load.resume_fact_load(spark, read_order_lines(spark, tables_dir), runs_path, root, prefix)


def mart_load_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the export files not yet loaded into a loaded mart; all five tables read back.

    The mart starts from the given dimension tables and the lines of the files that
    ``load_runs`` lists as loaded.
    """
    root, prefix = run_folder(spark, "mart_load_incremental"), f"mart_{run_tag()}_"
    raw, runs = read_order_lines(spark, tables_dir), read_table(spark, tables_dir, "load_runs")
    runs.write.parquet(f"{root}/load_runs")
    given = {"dim_customers": "customer_history", "dim_products": "product_history",
             "dim_location": "location_current", "dim_date": "date_current"}
    for table, source in given.items():
        mart_load.publish_table(spark, read_table(spark, tables_dir, source), table, root, prefix)
    loaded = raw.join(incremental.loaded_files(runs), "source_file", "left_semi")
    mart_load.append_fact(spark, model.fact_orders(cleaning.clean_orders(loaded)), root, prefix)
    resume_load.load_new_files(spark, raw, f"{root}/load_runs", root, DEFAULT_LOAD_TS, prefix)
    return mart_load.mart_rows(spark, ["fact_orders", *mart_load.DIMENSIONS], prefix)


def pipeline_two_batch_load(
    spark: SparkSession, tables_dir: str, cut_off: dt.datetime = dt.datetime(2021, 4, 1), load_ts: dt.datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Load the mart from the files landed before ``cut_off``, merge the rest as a partial
    batch, and return the stored customer and product histories."""
    root, prefix = run_folder(spark, "pipeline_two_batch_load"), f"mart_{run_tag()}_"
    raw = read_order_lines(spark, tables_dir)
    early = F.coalesce(F.col("landed_at") < F.lit(cut_off).cast("timestamp_ntz"), F.lit(False))
    for name, lines in (("first", raw.filter(early)), ("rest", raw.filter(~early))):
        tables.write_parquet(cleaning.clean_orders(lines), f"{root}/{name}")
    first, rest = (spark.read.schema(CLEANED_SCHEMA).parquet(f"{root}/{name}") for name in ("first", "rest"))
    mart_load.full_refresh_load(spark, first, root, cut_off, prefix)
    mart_load.incremental_load(spark, rest, root, load_ts, prefix, full_extract=False)
    return mart_load.mart_rows(spark, ["dim_customers", "dim_products"], prefix)


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the archives' lines that the stored fact lacks, and return them."""
    root, prefix = run_folder(spark, "archive_backfill"), f"mart_{run_tag()}_"
    mart_load.append_fact(spark, model.fact_orders(_cleaned(spark, tables_dir)), root, prefix)
    return archive_load.backfill_archives(spark, read_table(spark, tables_dir, "export_archives"), root, prefix)[0]


def cleaned_table_export(
    spark: SparkSession, tables_dir: str, target: str | None = None, fmt: str = "csv", options: dict[str, object] | None = None
) -> DataFrame:
    """The cleaned table written to ``target`` in the caller's format, and read back."""
    target = target or f"{run_folder(spark, 'cleaned_table_export')}/cleaned"
    files.export_table(_cleaned(spark, tables_dir), target, fmt, options)
    return files.read_exported(spark, target, CLEANED_SCHEMA, fmt, options)


def repair_double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact as the load log's runs appended it, repair it, and return the removed rows."""
    root, name = run_folder(spark, "repair_double_loads"), f"traced_fact_{run_tag()}"
    raw = read_order_lines(spark, tables_dir)
    stored = load_repair.lines_of_runs(raw, read_table(spark, tables_dir, "load_runs"))
    load_repair.write_traced_fact(spark, stored, name, root, "loaded")
    return load_repair.repair_double_loads(spark, raw, name, root, "repaired")


def refresh_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the summary of the files logged as published, refresh it with all files, and
    return the figures that changed."""
    root, name = run_folder(spark, "refresh_monthly_summary"), f"monthly_summary_{run_tag()}"
    raw, runs = read_order_lines(spark, tables_dir), read_table(spark, tables_dir, "load_runs")
    runs.write.parquet(f"{root}/load_runs")
    published = reports.monthly_summary(cleaning.clean_orders(summary_refresh.published_lines(raw, runs)))
    summary_refresh.write_summary(spark, published, name, root)
    return summary_refresh.refresh_monthly_summary(spark, raw, f"{root}/load_runs", name, root)


def standard_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One spelling for each category, payment method, status and place; the cleaned table is
    stored with it."""
    root, name = run_folder(spark, "standard_spellings"), f"cleaned_orders_{run_tag()}"
    cleaned = _staged_cleaned(spark, tables_dir, root)
    tables.write_parquet(spellings.standard_spellings(cleaned), f"{root}/spellings")
    found = spark.read.parquet(f"{root}/spellings")
    tables.overwrite_table(spellings.with_standard_spellings(cleaned, found), name, f"{root}/{name}")
    return found


def expire_personal_data(
    spark: SparkSession, tables_dir: str, as_of: dt.date = retention.DEFAULT_AS_OF, max_days: int = retention.DEFAULT_MAX_DAYS
) -> DataFrame:
    """Store the raw lines, the cleaned table and the customer history without the personal data
    of customers who no longer order, and return the raw lines."""
    root, tag = run_folder(spark, "expire_personal_data"), run_tag()
    raw = read_order_lines(spark, tables_dir)
    expired = materialize(retention.expired_customers(raw, as_of, max_days))
    stored = {
        "raw_orders": retention.expire_raw_lines(raw, expired, as_of, max_days),
        "cleaned_orders": retention.expire_cleaned_lines(_cleaned(spark, tables_dir), expired, as_of, max_days),
        "customer_history": retention.expire_history(read_table(spark, tables_dir, "customer_history"), expired),
    }
    for name, rows in stored.items():
        tables.overwrite_table(rows, f"{name}_{tag}", f"{root}/{name}")
    return spark.table(f"raw_orders_{tag}")


def deidentified_orders(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """Cleaned lines without personal data.  Tokens are the same in every run with one
    ``secret``; without it each run draws its own."""
    return people.deidentify(_cleaned(spark, tables_dir), secret or secrets.token_bytes(32))


# --- sources ---------------------------------------------------------------------------

def zip_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV row of every readable archive in ``export_archives``."""
    return archives.archive_rows(archives.unpack_archives(read_table(spark, tables_dir, "export_archives")))


def zip_archive_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives of ``export_archives`` that cannot be opened or hold no CSV member."""
    return archives.archive_problems(archives.unpack_archives(read_table(spark, tables_dir, "export_archives")))


# --- models -----------------------------------------------------------------------------

def customer_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in behaviour segments by recency, frequency and spend (k-means)."""
    return learning.customer_kmeans_segments(_cleaned(spark, tables_dir))


def category_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next three months' revenue per category from a linear trend."""
    return learning.category_revenue_forecast(_cleaned(spark, tables_dir))


def refund_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line scored by its chance of being refunded, with held-out AUC."""
    raw = read_order_lines(spark, tables_dir)
    return learning.refund_propensity_model(cleaning.clean_orders(raw), raw)


def refund_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with their refund label and what was known of customer and item when ordered."""
    return training.refund_training_set(read_order_lines(spark, tables_dir))


def mart_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the mart from empty, then join the stored fact to its current dimensions."""
    root, prefix = run_folder(spark, "mart_star_join"), f"mart_{run_tag()}_"
    cleaned = _staged_cleaned(spark, tables_dir, root)
    mart_load.full_refresh_load(spark, cleaned, root, DEFAULT_LOAD_TS, prefix)
    return mart_load.star_join_from_mart(spark, prefix)
