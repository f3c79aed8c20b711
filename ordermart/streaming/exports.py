"""Structured Streaming jobs over landed export files.

Export files land in a folder; each file holds the lines of one or more whole exports (the
36 export columns plus ``source_file`` and ``landed_at``).  The file source picks new files up
in modification-time order, and every job keeps its progress in a checkpoint folder,
so a stopped job restarts where it left off and no file is processed twice.

Jobs whose rule is "keep the first arrival" (``clean_stream``, ``dedup_stream``) hold the first
line of each key in Spark's state store. A batch looks up and changes only the keys that it
brings, so its cost does not grow with what was processed before. Each batch writes the lines
that became first to a folder named after the batch id; a replayed batch overwrites its own folder.

A line can still lose its place to one of a later batch: copies that landed at the same instant
may be split over two batches, and a file may be picked up late. The later batch then notes the
key as replaced, and readers leave out what earlier batches wrote for it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.columns import CLEANED_SCHEMA, DEDUP_KEY, EXPORT_COLUMNS, RAW_SCHEMA
from ordermart.functions.money import exact_sum, large_sum, rounded_sum, total_of
from ordermart.functions.parsing import month_start, parse_mdy_date
from ordermart.operators.audits import unusable_line
from ordermart.operators.cleaning import clean_deduplicated
from ordermart.session import SMALL_METHODS, temporary_settings

# Files older than this relative to the newest seen file are still picked up: exports
# can be resent or land very late.
MAX_FILE_AGE = "36500d"
BATCH_COLUMN = "batch_id"
REPLACES = "replaces_earlier"
# State on local disk with only a batch's changes uploaded, so that neither memory nor the cost
# of a batch depends on how many keys were seen.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys held would look each one up once more as it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def export_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New export files of ``landing_dir`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _drain(spark: SparkSession, writer, checkpoint: str) -> None:
    """Run a stream until every file present at start is processed, then stop."""
    with temporary_settings(spark, STATE_STORE | SMALL_METHODS):  # a query keeps the settings that it was started with
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- exactly-once file ingest ---------------------------------------------------------

def ingest_new_files(
    spark: SparkSession, landing_dir: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append every newly landed file's rows to the raw store exactly once.

    The Parquet file sink commits each batch in its own log, so readers of ``store``
    see only committed batches and a restarted job neither skips nor repeats a file.
    """
    stream = export_stream(spark, landing_dir, max_files_per_trigger)
    _drain(spark, stream.writeStream.format("parquet").option("path", store).outputMode("append"), checkpoint)


def read_raw_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(store)


# --- helpers for batch-folder stores ----------------------------------------------------

def _batch_path(root: str, store: str, batch_id: int) -> str:
    return f"{root}/{store}/{BATCH_COLUMN}={batch_id}"


def _init_store(spark: SparkSession, root: str, store: str, schema: T.StructType) -> None:
    """Create a store with an empty batch -1 (once), so it can always be read."""
    try:
        spark.read.schema(schema).parquet(_batch_path(root, store, -1))
        return
    except AnalysisException:
        pass
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(_batch_path(root, store, -1))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])


def read_store(spark: SparkSession, root: str, store: str, schema: T.StructType) -> DataFrame:
    """Everything a store holds, without the batch id."""
    return spark.read.schema(_with_batch(schema)).parquet(f"{root}/{store}").drop(BATCH_COLUMN)


def _versions(spark: SparkSession, root: str, store: str, schema: T.StructType, keys: Sequence[str], how: str) -> DataFrame:
    """Rows of a store that no later batch replaced (``left_anti``), or those replaced (``left_semi``)."""
    rows = spark.read.schema(_with_batch(schema)).parquet(f"{root}/{store}")
    key_schema = T.StructType([schema[k] for k in keys])
    replaced = spark.read.schema(_with_batch(key_schema)).parquet(f"{root}/replaced")
    replaced = replaced.withColumnsRenamed({c: f"_replaced_{c}" for c in replaced.columns})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_replaced_{k}")) for k in keys])
    later = F.col(f"_replaced_{BATCH_COLUMN}") > F.col(BATCH_COLUMN)
    return rows.join(replaced, same & later, how).drop(BATCH_COLUMN)


def _write_batch(df: DataFrame, root: str, store: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(root, store, batch_id))


# --- keeping the first arrival of each key ----------------------------------------------

def first_arrivals(lines: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Of a stream of lines, each batch's new first line per key (nulls equal).

    The first line is the one with the smallest ``landed_at`` and then ``order`` columns, which are
    text, nulls last. They are compared as one array of bytes, in which a byte that no text holds
    stands for null: an ordering over dozens of separate columns runs far slower. ``REPLACES`` tells
    whether an earlier batch had already given another line for the key. Keys whose first line
    stays as it was give nothing, so repeated lines add nothing.

    All rows of a batch carry that batch's own time, which a replay repeats. Kept beside the
    first line, it tells whether the line came with the present batch.
    """
    batch_time, no_text = F.current_timestamp(), F.lit(b"\xff")
    texts = F.array(*[F.coalesce(F.col(c).cast("binary"), no_text) for c in order])
    first = F.struct(F.col("landed_at").isNull().alias("undated"), "landed_at", texts.alias("texts"), batch_time.alias("batch_time"))
    state = lines.select(*keys, first.alias("_first"), batch_time.alias("_batch_time")).groupBy(*keys).agg(
        F.min("_first").alias("_first"), F.min("_batch_time").alias("_opened"), F.max("_batch_time").alias("_touched")
    )
    return state.filter(F.col("_first.batch_time") == F.col("_touched")).select(
        *keys,
        F.col("_first.landed_at").alias("landed_at"),
        *[F.nullif(F.col("_first.texts")[i], no_text).cast("string").alias(c) for i, c in enumerate(order)],
        (F.col("_opened") != F.col("_touched")).alias(REPLACES),
    )


def _keep_first(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint: str,
    keys: Sequence[str],
    order: Sequence[str],
    step: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None,
    store: str | None = None,
) -> None:
    """Run ``step`` on each batch's first arrivals, written once so that state is read once.

    With ``store``, what is written is that store's batch and stays; ``step`` need not copy it.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        staged = _batch_path(root, store, batch_id) if store else f"{root}/_batch"
        batch.write.mode("overwrite").parquet(staged)
        step(batch.sparkSession.read.schema(batch.schema).parquet(staged), batch_id)

    stream = first_arrivals(export_stream(spark, landing_dir, max_files_per_trigger), keys, order)
    _drain(spark, stream.writeStream.outputMode("update").foreachBatch(run), checkpoint)


# --- streaming cleaning, keeping the first-landed copy of each order line ---------------

# The export's own key text, kept beside the cleaned row: cleaning can give two keys one order id.
RAW_KEY = ["raw_order_id", "raw_item_id"]
KEYED_CLEANED_SCHEMA = T.StructType(CLEANED_SCHEMA.fields + [T.StructField(c, T.BinaryType()) for c in RAW_KEY])
RAW_KEY_SCHEMA = T.StructType([KEYED_CLEANED_SCHEMA[c] for c in RAW_KEY])


def clean_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint: str,
    monthly: bool = True,
    max_files_per_trigger: int | None = None,
) -> None:
    """Clean export lines as files land, keeping the first-landed copy of each
    ``(order_id, item_id)`` key; optionally keep monthly revenue up to date.

    Among copies landed at the same instant, the first by the other 34 export columns in table
    order stays, nulls last. Stores under ``root``: ``cleaned`` (cleaned rows), ``replaced`` (keys
    whose earlier row no longer counts), and with ``monthly`` the totals of ``monthly_revenue``.
    """
    _init_store(spark, root, "cleaned", KEYED_CLEANED_SCHEMA)
    _init_store(spark, root, "replaced", RAW_KEY_SCHEMA)

    def step(lines: DataFrame, batch_id: int) -> None:
        keyed = lines.withColumns({new: F.col(old).cast("binary") for new, old in zip(RAW_KEY, DEDUP_KEY)})
        _write_batch(keyed.filter(REPLACES).select(*RAW_KEY), root, "replaced", batch_id)
        _write_batch(clean_deduplicated(keyed, RAW_KEY), root, "cleaned", batch_id)

    order = [c for c in EXPORT_COLUMNS if c not in DEDUP_KEY]
    _keep_first(spark, landing_dir, root, checkpoint, DEDUP_KEY, order, step, max_files_per_trigger)
    if monthly:
        _update_months(spark, root, checkpoint)


def _dated(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("order_date").isNotNull()).withColumn("month", month_start("order_date"))


def _update_months(spark: SparkSession, root: str, checkpoint: str) -> None:
    """Add newly cleaned rows to the totals of their months, which the state store holds."""
    def publish(store: str) -> Callable[[DataFrame, int], None]:
        return lambda totals, batch_id: totals.write.mode("overwrite").parquet(f"{root}/{store}")

    cleaned = spark.readStream.schema(_with_batch(KEYED_CLEANED_SCHEMA)).option("maxFileAge", MAX_FILE_AGE).parquet(f"{root}/cleaned")
    sums = _dated(cleaned).groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("total_amount").alias("exact"), large_sum("total_amount").alias("large")
    )
    orders = _dated(cleaned).select("month", "order_id").dropDuplicates().groupBy("month").agg(F.count(F.lit(1)).alias("orders"))
    for store, totals in (("month_sums", sums), ("month_orders", orders)):
        _drain(spark, totals.writeStream.outputMode("complete").foreachBatch(publish(store)), f"{checkpoint}_{store}")


def cleaned_rows(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned store of ``clean_stream``."""
    return _versions(spark, root, "cleaned", KEYED_CLEANED_SCHEMA, RAW_KEY, "left_anti").drop(*RAW_KEY)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Current monthly totals of ``clean_stream``: orders, lines and revenue per month.

    The running totals also count rows that a later batch replaced. Months with such a row,
    normally none, are added up anew from the cleaned store.
    """
    replaced = _versions(spark, root, "cleaned", KEYED_CLEANED_SCHEMA, RAW_KEY, "left_semi")
    stale = _dated(replaced).select("month").distinct()
    running = spark.read.parquet(f"{root}/month_sums").join(spark.read.parquet(f"{root}/month_orders"), "month")
    anew = _dated(cleaned_rows(spark, root)).join(stale, "month", "left_semi").groupBy("month").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"), rounded_sum("total_amount").alias("revenue")
    )
    kept = running.join(stale, "month", "left_anti")
    return kept.select("month", "orders", "lines", total_of(F.col("exact"), F.col("large")).alias("revenue")).unionByName(anew)


# --- streaming deduplication of whole lines ----------------------------------------------

LINE_SCHEMA = RAW_SCHEMA


def dedup_stream(
    spark: SparkSession, landing_dir: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep the first arrival of every distinct export line (all 36 columns), with the
    file and landing time of its earliest copy (ties to the smallest file name)."""
    _init_store(spark, root, "lines", LINE_SCHEMA)
    _init_store(spark, root, "replaced", T.StructType([LINE_SCHEMA[c] for c in EXPORT_COLUMNS]))

    def step(lines: DataFrame, batch_id: int) -> None:
        _write_batch(lines.filter(REPLACES).select(*EXPORT_COLUMNS), root, "replaced", batch_id)

    _keep_first(spark, landing_dir, root, checkpoint, EXPORT_COLUMNS, ["source_file"], step, max_files_per_trigger, "lines")


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    return _versions(spark, root, "lines", LINE_SCHEMA, EXPORT_COLUMNS, "left_anti")


# --- per-file audit ------------------------------------------------------------------------

FILE_AUDIT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("lines", T.LongType()),
    T.StructField("orders", T.LongType()),
    T.StructField("bad_lines", T.LongType()),
])


def file_audit_stream(
    spark: SparkSession, landing_dir: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """One record per landed file: landing time, lines, distinct order ids and lines
    that the cleaning would reject on their own.  A file is read whole by one batch."""
    _init_store(spark, root, "files", FILE_AUDIT_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        audit = batch.groupBy("source_file").agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.count_if(unusable_line()).cast("bigint").alias("bad_lines"),
        )
        _write_batch(audit, root, "files", batch_id)

    stream = export_stream(spark, landing_dir, max_files_per_trigger)
    _drain(spark, stream.writeStream.foreachBatch(step), checkpoint)


def file_audit(spark: SparkSession, root: str) -> DataFrame:
    return read_store(spark, root, "files", FILE_AUDIT_SCHEMA)


# --- late lines per landing hour (native streaming aggregation) -----------------------

def late_line_monitor(
    spark: SparkSession, landing_dir: str, output: str, checkpoint: str,
    max_days: int = 2, max_files_per_trigger: int | None = None,
) -> None:
    """Per landing hour, lines landed and lines landing more than ``max_days`` after their
    order date.  Counts live in the streaming state store; each batch rewrites the
    (small, one row per hour) result folder in full."""
    stream = export_stream(spark, landing_dir, max_files_per_trigger)
    delay = F.datediff(F.to_date("landed_at"), parse_mdy_date("order_date"))
    counts = stream.groupBy(F.date_trunc("hour", "landed_at").cast("timestamp_ntz").alias("landed_hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > max_days).cast("bigint").alias("late_lines"),
    )

    def publish(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(output)

    _drain(spark, counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def late_lines(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)
