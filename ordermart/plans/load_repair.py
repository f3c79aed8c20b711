"""Taking lines out of the fact that separate loads appended more than once.

Nothing keeps a load from appending a file twice, and a line may come in several files.  The
fact checked here therefore names the file and the load run of every row.  The repair keeps the
first load of each file and, of each order line, the rows of the file that landed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.columns import CLEANED_SCHEMA, DEDUP_KEY, EXPORT_COLUMNS, FACT_COLUMNS
from ordermart.operators.cleaning import clean_deduplicated, cleaned_orders_sql, dedup_by_key
from ordermart.plans.mart_load import CLUSTER_KEYS, register_table, table_location
from ordermart.sinks.tables import read_partitioned, write_partitioned
from ordermart.sources.incremental import FACT_TARGET, SUCCEEDED

LINE_KEY = ["order_id", "item_id"]
TRACED_FACT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("run_id", T.LongType()),
    *[CLEANED_SCHEMA[c] for c in FACT_COLUMNS],
])


def lines_of_runs(raw: DataFrame, load_runs: DataFrame) -> DataFrame:
    """The fact rows that the succeeded runs of the log appended, each file cleaned by itself."""
    runs = load_runs.filter((F.col("target") == FACT_TARGET) & (F.col("status") == SUCCEEDED)).select("source_file", "run_id")
    loaded = raw.join(runs.select("source_file").distinct(), "source_file", "left_semi")
    lines = dedup_by_key(loaded.select(*EXPORT_COLUMNS, "source_file"), ["source_file", *DEDUP_KEY])
    # Cleaning trims text, so the file's name passes it as bytes.
    cleaned = clean_deduplicated(lines.withColumn("_file", F.col("source_file").cast("binary")), ["_file"])
    return cleaned.withColumn("source_file", F.col("_file").cast("string")).join(runs, "source_file").select(
        *TRACED_FACT_SCHEMA.fieldNames()
    )


def repeated_rows(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """``fact`` with a ``reason`` for each row to remove: ``repeated_load`` for a file's later
    loads, ``repeated_key`` for lines that an earlier landed file holds, NULL for the rest.

    Both comparisons are with a minimum that is aggregated before it is shuffled. Only lines
    found in several files are looked up again.
    """
    files = raw.groupBy("source_file").agg(F.min("landed_at").alias("_landed"))
    loads = fact.groupBy("source_file").agg(F.min("run_id").alias("_first_run")).join(files, "source_file", "left")
    rows = fact.join(loads, "source_file").withColumn("_file", F.struct("_landed", "source_file"))
    firsts = rows.groupBy(*LINE_KEY).agg(F.min("_file").alias("_first_file"), F.max("_file").alias("_last_file"))
    shared = firsts.filter(F.col("_first_file") != F.col("_last_file")).select(
        *[F.col(c).alias(f"_{c}") for c in LINE_KEY], "_first_file"
    )
    same_line = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE_KEY]
    reason = F.when(F.col("run_id") != F.col("_first_run"), "repeated_load").when(
        F.col("_file") != F.col("_first_file"), "repeated_key"
    )
    return rows.join(shared, same_line, "left").select(*fact.columns, reason.alias("reason"))


def write_traced_fact(spark: SparkSession, fact: DataFrame, name: str, root: str, version: str) -> None:
    """Store ``fact`` as a new version in a folder of its own, then point the table at it."""
    location = f"{root.rstrip('/')}/{name}/{version}"
    write_partitioned(fact.select(*TRACED_FACT_SCHEMA.fieldNames()), location, "month", CLUSTER_KEYS["fact_orders"])
    register_table(spark, name, location, TRACED_FACT_SCHEMA)


def read_traced_fact(spark: SparkSession, name: str) -> DataFrame:
    return read_partitioned(spark, table_location(spark, name), TRACED_FACT_SCHEMA, "month")


def repair_double_loads(spark: SparkSession, raw: DataFrame, name: str, root: str, version: str) -> DataFrame:
    """Replace the stored fact by one without repeated rows, and return the removed rows.

    The judged rows are written first, so what is removed and what stays come from one result.
    The table changes last: a stopped repair leaves it as it was.
    """
    judged = f"{root.rstrip('/')}/{name}-judged/{version}"
    repeated_rows(read_traced_fact(spark, name), raw).write.mode("overwrite").parquet(judged)
    rows = spark.read.parquet(judged)
    write_traced_fact(spark, rows.filter("reason IS NULL"), name, root, version)
    return rows.filter("reason IS NOT NULL").select("source_file", "reason", *FACT_COLUMNS)


_FILE_LINES_SQL = cleaned_orders_sql(
    "(SELECT * REPLACE (source_file AS landed_at) FROM order_lines_raw)",
    also=["landed_at AS source_file"], key="landed_at, order_id, item_id",
)

# The removed rows in DuckDB SQL over the input tables.
REPAIR_DOUBLE_LOADS_SQL = f"""
WITH loads AS (
  SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY run_id) AS load
  FROM load_runs WHERE target = 'fact_orders' AND status = 'succeeded'
), files AS (
  SELECT source_file, row_number() OVER (ORDER BY min(landed_at), source_file) AS place FROM order_lines_raw GROUP BY 1
), stored AS (
  SELECT *, min(place) OVER (PARTITION BY order_id, item_id) AS first_place
  FROM ({_FILE_LINES_SQL}) JOIN loads USING (source_file) JOIN files USING (source_file)
)
SELECT source_file, CASE WHEN load > 1 THEN 'repeated_load' ELSE 'repeated_key' END AS reason, {", ".join(FACT_COLUMNS)}
FROM stored WHERE load > 1 OR place > first_place
"""
