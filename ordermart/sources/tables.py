"""Reading the mart's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.columns import RAW_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed export lines with the declared all-text schema (no inference).

    ``fmt`` is ``"parquet"`` for landed tables, or ``"csv"`` for export files as the
    shop writes them (headers matched by name; file name and modification time become
    the landing columns).
    """
    if fmt == "csv":
        from ordermart.sources.files import read_export_csv

        return read_export_csv(spark, path)
    return spark.read.schema(RAW_SCHEMA).format(fmt).load(path)


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed export, ``order_lines_raw``, with its declared schema."""
    return read_export(spark, table_path(tables_dir, "order_lines_raw"))
