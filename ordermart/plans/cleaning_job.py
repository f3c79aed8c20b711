"""The cleaning job: land the raw export, clean it, publish the cleaned table and the
monthly summary.

Run it with ``python -m ordermart.plans.cleaning_job --input_path ... --raw_table ...``
(see ``main``) or call ``run_cleaning_job`` from a session.  Steps:

1. read the export with the declared all-text schema (no inference pass);
2. overwrite the raw table with the rows as read (phone header repaired);
3. clean them, counting during the same pass the typed order ids that are NULL and the
   rows that survive dropping them (an ``Observation``, so no extra scan);
4. overwrite the cleaned Parquet folder, then read it back once: the cleaned table, the
   summary and the optional quarantine all come from that one materialised result,
   so every output reflects the same rows and the export is not re-read and
   re-cleaned for each output;
5. overwrite the cleaned table, the summary folder and the summary table.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermart.columns import CLEANED_SCHEMA
from ordermart.operators import audits, cleaning, reports
from ordermart.session import apply_settings, scale_settings
from ordermart.sinks.tables import overwrite_table, write_parquet
from ordermart.sources.tables import read_export


@dataclass
class CleaningResult:
    """What a cleaning run reports for its run log."""

    null_order_ids: int
    surviving_rows: int
    cleaned: DataFrame
    summary: DataFrame


def clean_with_audit(raw: DataFrame, observation: Observation) -> DataFrame:
    """``clean_orders`` with the two audit counts observed as rows stream past."""
    lines = cleaning.dedup_by_key(cleaning.export_rows(raw)).filter(cleaning.required_present())
    typed = cleaning.typed_export(lines).observe(
        observation,
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
        F.count(F.col("order_id")).alias("surviving_rows"),
    )
    typed = cleaning.derive_free_products(typed.filter(F.col("order_id").isNotNull()))
    typed = typed.filter(cleaning.reconciles(F.col("total_amount"), F.col("line_value"), F.col("discount_amount")))
    return cleaning.uppercase_codes(cleaning.normalize_strings(typed)).select(*CLEANED_SCHEMA.fieldNames())


def run_cleaning_job(
    spark: SparkSession,
    input_path: str,
    raw_table: str,
    cleaned_path: str,
    cleaned_table: str,
    summary_path: str,
    summary_table: str,
    input_format: str = "parquet",
    quarantine_table: str | None = None,
    table_root: str | None = None,
) -> CleaningResult:
    """Run the whole cleaning job; see the module docstring for the steps.

    ``table_root`` makes the named tables external tables under that folder (one
    subfolder per table); without it they are managed by the session catalog.
    """
    def where(name: str) -> str | None:
        return f"{table_root.rstrip('/')}/{name}" if table_root else None

    raw = read_export(spark, input_path, input_format)
    overwrite_table(cleaning.repair_header(raw), raw_table, where(raw_table))

    observation = Observation("cleaning_audit")
    write_parquet(clean_with_audit(raw, observation), cleaned_path)
    counts = observation.get

    cleaned = spark.read.schema(CLEANED_SCHEMA).parquet(cleaned_path)
    overwrite_table(cleaned, cleaned_table, where(cleaned_table))
    summary = reports.monthly_summary(cleaned)
    write_parquet(summary, summary_path)
    summary_written = spark.read.parquet(summary_path)
    overwrite_table(summary_written, summary_table, where(summary_table))
    if quarantine_table:
        overwrite_table(audits.quarantine_rejected_lines(raw), quarantine_table, where(quarantine_table))
    return CleaningResult(
        null_order_ids=int(counts.get("null_order_ids", 0)),
        surviving_rows=int(counts.get("surviving_rows", 0)),
        cleaned=spark.table(cleaned_table),
        summary=spark.table(summary_table),
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Clean an order-line export and publish the monthly summary.")
    parser.add_argument("--input_path", required=True, help="landed export (Parquet folder or CSV files)")
    parser.add_argument("--input_format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--raw_table", required=True, help="table receiving the uncleaned rows")
    parser.add_argument("--output_parquet", required=True, help="folder for the cleaned rows")
    parser.add_argument("--output_table", required=True, help="table for the cleaned rows")
    parser.add_argument("--output_agg_parquet", required=True, help="folder for the monthly summary")
    parser.add_argument("--output_agg_table", required=True, help="table for the monthly summary")
    parser.add_argument("--quarantine_table", default=None, help="table for rejected lines (optional)")
    parser.add_argument("--input_bytes", type=int, default=None, help="size of the input, to size shuffles")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("ordermart-cleaning").getOrCreate()
    apply_settings(spark, scale_settings(args.input_bytes))
    result = run_cleaning_job(
        spark, args.input_path, args.raw_table, args.output_parquet, args.output_table,
        args.output_agg_parquet, args.output_agg_table, args.input_format, args.quarantine_table,
    )
    print(f"null order ids after typing: {result.null_order_ids}")
    print(f"rows after dropping them: {result.surviving_rows}")


if __name__ == "__main__":
    main()
