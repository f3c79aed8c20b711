"""Loading order lines from zipped exports that the mart's fact does not hold yet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.columns import FACT_COLUMNS
from ordermart.operators import model
from ordermart.operators.cleaning import clean_orders
from ordermart.operators.common import materialize
from ordermart.plans import mart_load
from ordermart.sources.archives import archive_problems, archive_rows, unpack_archives


def missing_lines(fact: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``fact`` whose order and item occur in no row of ``stored`` (NULL equals NULL)."""
    keys = stored.select(F.col("order_id").alias("_order"), F.col("item_id").alias("_item")).distinct()
    same = F.col("order_id").eqNullSafe(F.col("_order")) & F.col("item_id").eqNullSafe(F.col("_item"))
    return fact.join(keys, same, "left_anti")


def backfill_archives(
    spark: SparkSession, archives: DataFrame, root: str, prefix: str = "mart_"
) -> tuple[DataFrame, DataFrame]:
    """Clean the lines of all archives together and append the missing ones to the stored fact.

    Returns the appended rows and the archives that gave no lines, with the reason.  A run that
    stops leaves nothing behind, since Spark publishes the files of a write at its end; running
    again appends what is still missing, and nothing after a complete run.
    """
    unpacked = materialize(unpack_archives(archives))
    fact = model.fact_orders(clean_orders(archive_rows(unpacked)))
    added = materialize(missing_lines(fact, mart_load.read_mart_table(spark, "fact_orders", prefix)))
    mart_load.append_fact(spark, added, root, prefix, load=f"archives-{uuid.uuid4().hex}")
    return added.select(*FACT_COLUMNS), archive_problems(unpacked)
