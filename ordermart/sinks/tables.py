"""Writing the mart's tables.

Writes are ordinary Spark writes: overwrite or append to a Parquet folder, or save as a
named table.  Partitioned writes balance their tasks by range-partitioning on the
partition column and a clustering key, so a month holding a third of the rows is
written by several tasks, each producing few, internally sorted files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.session import SMALL_METHODS, temporary_settings


def overwrite_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Replace the named table's content (created when missing; ``path`` makes it external).

    The session's cached file listing of the table is refreshed afterwards, so later
    reads in the session see the new files.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if path is not None:
        writer = writer.option("path", path)
    with temporary_settings(df.sparkSession, SMALL_METHODS):
        writer.saveAsTable(name)
    df.sparkSession.catalog.refreshTable(name)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write a Parquet folder; one file only on request (it funnels the data through one task)."""
    out = df.repartition(1) if single_file else df
    with temporary_settings(df.sparkSession, SMALL_METHODS):
        out.write.mode(mode).parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet folder in place; earlier files are never rewritten."""
    df.write.mode("append").parquet(path)


# Spark stores an empty string partition value like NULL. Values of underscores alone, none
# included, are therefore stored with one more.

def _folder_value(name: str) -> Column:
    return F.regexp_replace(name, r"\A(_*)\z", "$1_")


def _text_value(name: str) -> Column:
    return F.regexp_replace(name, r"\A_(_*)\z", "$1")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: str,
    cluster_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` partitioned by ``partition_by``, rows ordered by ``cluster_by`` within
    each partition.

    ``repartitionByRange`` on (partition column, clustering keys) samples the data and
    splits a large partition value over several tasks, so a hot value does not become
    one straggler task; each task then sorts its rows and writes at most a few files
    per partition value it holds.  The writer count is the session's shuffle
    parallelism, stated explicitly so that adaptive execution does not fold a table
    with hundreds of partition values into a single writing task.
    """
    if isinstance(df.schema[partition_by].dataType, T.StringType):
        df = df.withColumn(partition_by, _folder_value(partition_by))
    keys = [partition_by, *cluster_by]
    writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(writers, *[F.col(k).asc_nulls_first() for k in keys]).sortWithinPartitions(*keys)
    laid_out.write.mode(mode).partitionBy(partition_by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, partition_by: str) -> DataFrame:
    """Read a folder written by ``write_partitioned`` back with its declared schema.

    The declared schema stops partition values from being re-typed (``'007'`` stays
    text), and ``''`` and NULL come back as they were written.
    """
    df = spark.read.schema(schema).parquet(path)
    if isinstance(schema[partition_by].dataType, T.StringType):
        df = df.withColumn(partition_by, _text_value(partition_by))
    return df.select(*schema.fieldNames())
