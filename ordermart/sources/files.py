"""Export files as CSV: reading them back exactly as written, and writing them.

CSV keeps values as text.  NULL and the empty string must stay apart: the writer
emits NULL as an empty field and ``''`` as a quoted empty field (``""``); the reader
declares a NULL marker that never occurs in text (a NUL character), so only truly
empty fields read as NULL.  Whitespace is never trimmed, quotes inside values are
doubled, and values may hold line breaks (``multiLine``), which makes each file one
read task; export files are many and small, so the read stays parallel across files.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.columns import EXPORT_COLUMNS, RAW_PHONE_HEADER

# Never part of export text: marks NULL on read so quoted empty fields stay ''.
NULL_MARKER = "\u0000"

# A file whose values may hold line breaks is read by one task, so written files stay small.
LINES_PER_FILE = 100_000

_COMMON = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files of bounded size, each with one header row of its column names."""
    df.write.mode(mode).options(header=True, encoding="UTF-8", maxRecordsPerFile=LINES_PER_FILE, **_COMMON).csv(path)


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header row, as written (no type inference)."""
    return spark.read.options(header=True, multiLine=True, **_COMMON).csv(path).columns


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read CSV files with a header row, every column declared as text.

    Column names are the header texts unchanged (or ``columns`` when given); values
    come back exactly as written, including spaces, tabs, quotes, commas and line
    breaks; NULL stays NULL and ``''`` stays ``''``.  A file whose header differs from the
    names fails the read, since its values would land in the wrong columns.
    """
    names = columns if columns is not None else header_names(spark, path)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, enforceSchema=False, nullValue=NULL_MARKER, encoding="UTF-8", **_COMMON)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files inferring column types (an extra pass over the data).

    Inference reads ZIP codes such as ``01234`` as numbers and loses the zero; the
    pipeline reads text and types columns itself.  The phone header is repaired.
    """
    df = spark.read.options(header=True, inferSchema=True, multiLine=True, **_COMMON).csv(path)
    return df.withColumnsRenamed({RAW_PHONE_HEADER: "phone"}) if RAW_PHONE_HEADER in df.columns else df


def normalize_header(name: str) -> str:
    """Export header text to column name: ``'Phone No. '`` becomes ``phone_no``."""
    return name.strip().lower().replace(".", "").replace(" ", "_")


def files_by_header(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The different headers of a folder's CSV files, each with the files that have it.

    Headers are read by the tasks, as the first line of each file; the driver gets one row
    for each different header, which a folder has few of, with its file names.
    """
    text = spark.read.option("recursiveFileLookup", True).text(path)
    placed = text.select("value", F.monotonically_increasing_id().alias("at"), F.col("_metadata.file_path").alias("file"))
    first = placed.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    headers = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    return [(next(csv.reader([r["header"].lstrip("\ufeff")]), []), [unquote(f) for f in r["files"]]) for r in headers]


def read_csv_by_header(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All CSV files of a folder as text, each value under the name that its own file's header
    gives it (``normalize_header``), with ``source_file`` and ``landed_at``.

    Files are read together where their headers agree.  Neither the order of files nor that of
    columns matters.  A column that a file lacks is NULL in its rows, others are left out, and of
    repeated names the first counts.  Values come back exactly as written.
    """
    parts = []
    for header, files in files_by_header(spark, path):
        names = [normalize_header(h) for h in header]
        schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        rows = spark.read.schema(schema).options(header=True, multiLine=True, nullValue=NULL_MARKER, encoding="UTF-8", **_COMMON).csv(files)
        named = [(F.col(f"_{names.index(c)}") if c in names else F.lit(None).cast("string")).alias(c) for c in columns]
        parts.append(rows.select(
            *named,
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        ))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "source_file"]]
                                                      + [T.StructField("landed_at", T.TimestampNTZType())]))
    return reduce(DataFrame.unionByName, parts)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Export files as written by the shop (36 headers such as ``Name Prefix`` or
    ``Phone No. ``) as landed lines: the 36 export columns as text, matched by each file's own
    header (absent ones NULL), plus ``source_file`` (the file name) and ``landed_at`` (the
    file's modification time, in the session time zone)."""
    return read_csv_by_header(spark, path, EXPORT_COLUMNS)


# How a table is handed out unless the caller says otherwise.
CSV_EXPORT = {"header": True, "sep": ";", "compression": "gzip"}


def export_table(df: DataFrame, target: str, fmt: str = "csv", options: dict[str, object] | None = None) -> None:
    """Write ``df`` to ``target`` for outside consumers, replacing what it held.

    ``options`` reach the writer unchanged and come after those that keep CSV values whole.
    Without them CSV has a header row, ``;`` between values and gzip compression.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**{**_COMMON, "encoding": "UTF-8", **(CSV_EXPORT if options is None else options)})
    else:
        writer = writer.options(**(options or {}))
    writer.save(target)


def read_exported(
    spark: SparkSession, target: str, schema: T.StructType, fmt: str = "csv", options: dict[str, object] | None = None
) -> DataFrame:
    """Read what ``export_table`` wrote with the same format and options, with declared types."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        whole = {**_COMMON, "multiLine": True, "lineSep": "\n", "nullValue": NULL_MARKER, "encoding": "UTF-8"}
        reader = reader.options(**{**whole, **(CSV_EXPORT if options is None else options)})
    else:
        reader = reader.options(**(options or {}))
    return reader.load(target)
