"""The whole pipeline in one call: export files to cleaned table to loaded mart.

``run`` reads landed export lines, cleans them into ``<destination>/cleaned`` (written
once and read back, so every table below is built from the same rows), and then
either loads the mart from empty (``full_refresh``) or merges the batch into what is
already loaded.  Tables are registered as ``<prefix><table>``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermart.columns import CLEANED_SCHEMA
from ordermart.operators import cleaning
from ordermart.plans import mart_load
from ordermart.session import apply_settings, scale_settings
from ordermart.sinks.tables import write_parquet
from ordermart.sources.tables import read_export


def run(
    spark: SparkSession,
    source: str,
    destination: str,
    full_refresh: bool = True,
    load_ts: dt.datetime | None = None,
    input_format: str = "parquet",
    prefix: str = "mart_",
    full_extract: bool = True,
) -> DataFrame:
    """Clean ``source`` and load the mart under ``destination``; returns the fact table.

    ``load_ts`` stamps new dimension versions (default: now).  For incremental runs,
    ``full_extract`` says whether the batch is the whole export (merge scopes apply) or
    only new files (merges by key alone).
    """
    stamp = load_ts or dt.datetime.now().replace(microsecond=0)
    cleaned_path = f"{destination.rstrip('/')}/cleaned"
    write_parquet(cleaning.clean_orders(read_export(spark, source, input_format)), cleaned_path)
    cleaned = spark.read.schema(CLEANED_SCHEMA).parquet(cleaned_path)
    if full_refresh:
        return mart_load.full_refresh_load(spark, cleaned, destination, stamp, prefix)
    mart_load.incremental_load(spark, cleaned, destination, stamp, prefix, full_extract)
    return mart_load.read_mart_table(spark, "fact_orders", prefix)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Clean order-line exports and load the sales mart.")
    parser.add_argument("--source", required=True, help="landed export (Parquet folder or CSV files)")
    parser.add_argument("--destination", required=True, help="folder holding the mart's tables")
    parser.add_argument("--input_format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--incremental", action="store_true", help="merge into the loaded mart instead of reloading")
    parser.add_argument("--partial_batch", action="store_true", help="the batch holds only new files")
    parser.add_argument("--prefix", default="mart_", help="prefix of the registered table names")
    parser.add_argument("--input_bytes", type=int, default=None, help="size of the input, to size shuffles")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("ordermart-load").getOrCreate()
    apply_settings(spark, scale_settings(args.input_bytes))
    fact = run(spark, args.source, args.destination, full_refresh=not args.incremental,
               input_format=args.input_format, prefix=args.prefix, full_extract=not args.partial_batch)
    print(f"fact rows: {fact.count()}")


if __name__ == "__main__":
    main()
