"""Running a Python function over every whole text of a table.

Spark partitions the rows; each task receives them in Arrow batches, so a text is held
in Python one at a time and never moves between machines. The package's code travels
with the task, so executors need not have it installed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

cloudpickle.register_pickle_by_value(sys.modules["ordermart"])

# Output rows are sent on once they hold about this many values, so a batch of long
# texts does not gather all its results in memory.
_VALUES_PER_BATCH = 500_000

# Tables up to this size may be sent to every task.
BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_BYTES = 48  # what a row of a join's hash table takes besides its values, about


def column(name: str):
    """The column of this exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def _array(value: pa.Scalar) -> np.ndarray | None:
    return np.asarray(value.values) if value.is_valid else None


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcasting if its rows take less than ``BROADCAST_BYTES``.

    ``df`` should be stored already, since it is read once to measure it. A larger one stays
    an ordinary join side, which Spark shuffles and, where a key is frequent, splits.
    """
    sizes = [
        F.size(column(f.name)) * 8 if isinstance(f.dataType, T.ArrayType)
        else F.length(column(f.name)) if isinstance(f.dataType, T.StringType)
        else F.lit(8)
        for f in df.schema
    ]
    total = df.agg(F.sum(sum(sizes, F.lit(_ROW_BYTES)).cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_BYTES else df


def map_texts(
    df: DataFrame,
    text: str,
    prepare: Callable[[], Callable[..., Sequence[Any]]],
    fields: Sequence[T.StructField],
    keep: Sequence[str],
    skip_nulls: bool = False,
    also: Sequence[str] = (),
) -> DataFrame:
    """The columns ``keep`` of ``df``, followed by ``fields`` computed from each text.

    ``prepare`` runs once in each task (it loads a model or compiles patterns) and
    returns a function from a text, as UTF-8 bytes, to one value per field. A null text
    counts as empty, or with ``skip_nulls`` has null in every field. A kept column whose name is among the new fields is replaced.
    ``also`` names array columns that the function gets after the text, as numpy arrays.
    """
    made = {f.name for f in fields}
    kept = [c for c in keep if c not in made]
    source = df.select(
        *[column(c) for c in kept],
        *[column(c).alias(f"\u0000{c}") for c in also],
        column(text).cast("string").cast("binary").alias("\u0000text"),
    )
    schema = T.StructType([df.schema[c] for c in kept] + list(fields))
    names = schema.fieldNames()
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure, nothing = prepare(), [None] * len(fields)
        for batch in batches:
            others, given, texts = batch.columns[: len(kept)], batch.columns[len(kept) : -1], batch.columns[-1]
            rows: list[Sequence[Any]] = []
            first = held = 0
            for i in range(batch.num_rows):
                data = texts[i].as_py()
                row = nothing if data is None and skip_nulls else measure(data or b"", *[_array(g[i]) for g in given])
                rows.append(row)
                held += sum(len(v) if hasattr(v, "__len__") else 1 for v in row)
                if held >= _VALUES_PER_BATCH or i == batch.num_rows - 1:
                    columns = [c.slice(first, len(rows)) for c in others]
                    columns += [pa.array([r[k] for r in rows], type=t) for k, t in enumerate(types)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    rows, first, held = [], i + 1, 0

    return source.mapInArrow(run, schema)
