"""Zipped export files: unpack every archive and read every CSV member inside.

Spark's CSV reader does not open ZIP archives, so archives (stored as binary values,
one per row) are unpacked by ``mapInPandas`` on the executors: each archive is opened
by one task, archives are spread over tasks, and the rows come back as an ordinary
DataFrame.  Work grows with the number of archives.  A task holds one packed archive, which is
a single value already, and a batch of rows, never all rows that are inside.

Every member whose name ends in ``.csv`` (any case) is read with its header row;
headers are normalised to the export's column names (trimmed, lower-cased, dots
dropped, spaces as ``_``), empty fields become NULL.  Archives that cannot be opened,
or whose CSV members cannot be read to the end, give no rows and a ``problem`` record
(``unreadable``); archives without a CSV member give ``no_csv``.
"""

from __future__ import annotations

import csv
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.columns import EXPORT_COLUMNS
from ordermart.sources.files import normalize_header

UNPACKED_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("member", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS]
)
_OUT_COLUMNS = UNPACKED_SCHEMA.fieldNames()
_BATCH_ROWS = 10_000

# The unpacking functions (and the package helpers they call) run in executor Python
# workers; shipping the package's code by value means executors need not have it
# installed.
cloudpickle.register_pickle_by_value(sys.modules["ordermart"])


def _member_rows(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[list[str | None]]:
    with zf.open(info) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
        csv.field_size_limit(2**31 - 1)  # the default refuses fields over 128 KB
        reader = csv.reader(text)
        positions = {normalize_header(h): i for i, h in enumerate(next(reader, []))}
        index = [positions.get(c) for c in EXPORT_COLUMNS]
        for fields in reader:
            if fields:
                yield [(fields[i] or None) if i is not None and i < len(fields) else None for i in index]


def _unpack_one(archive_id: int, content: bytes) -> Iterator[list]:
    """The archive's rows, read twice: damage may show at the very end, and an unreadable archive
    must give no rows, yet its rows are too many to hold back."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        members = [m for m in zf.infolist() if not m.is_dir() and m.filename.lower().endswith(".csv")]
        for m in members:
            for _ in _member_rows(zf, m):
                pass
    except (zipfile.BadZipFile, zlib.error, EOFError, UnicodeDecodeError, csv.Error, OSError, ValueError,
            RuntimeError, lzma.LZMAError):  # RuntimeError: encrypted, or an unknown compression
        yield [archive_id, None, "unreadable"] + [None] * len(EXPORT_COLUMNS)
        return
    if not members:
        yield [archive_id, None, "no_csv"] + [None] * len(EXPORT_COLUMNS)
        return
    for m in members:
        for row in _member_rows(zf, m):
            yield [archive_id, m.filename, None] + row


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out: list[list] = []
        for archive_id, content in zip(pdf["archive_id"], pdf["content"]):
            for row in _unpack_one(int(archive_id), bytes(content)):
                out.append(row)
                if len(out) >= _BATCH_ROWS:
                    yield pd.DataFrame(out, columns=_OUT_COLUMNS)
                    out = []
        if out:
            yield pd.DataFrame(out, columns=_OUT_COLUMNS)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """All CSV rows of all archives, plus one ``problem`` row per unusable archive."""
    spread = archives.select("archive_id", "content").repartition("archive_id")
    return spread.mapInPandas(_unpack_batches, UNPACKED_SCHEMA)


def archive_rows(unpacked: DataFrame) -> DataFrame:
    """Rows read from the archives: ``archive_id``, ``member`` and the 36 export columns."""
    return unpacked.filter(F.col("problem").isNull()).drop("problem")


def archive_problems(unpacked: DataFrame) -> DataFrame:
    """Archives that gave no rows: ``archive_id`` and ``problem`` (unreadable or no_csv)."""
    return unpacked.filter(F.col("problem").isNotNull()).select("archive_id", "problem")
