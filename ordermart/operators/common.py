"""Small DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of 64 bits in the filter of ``split_repeated``: it stays small however many rows there are.
FILTER_WORDS = 1 << 20


def with_global_value(df: DataFrame, value: DataFrame, name: str) -> DataFrame:
    """Attach a global aggregate (one row, one column) to every row of ``df``.

    The value is a scalar subquery: Spark computes it as its own small job (a partial
    and a final aggregate) and uses the result as a constant, so ``df`` is neither
    joined nor shuffled for it.
    """
    return df.withColumn(name, value.select(F.col(value.columns[0])).scalar())


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose key certainly occurs once, and all others (NULLs equal).

    Most order lines are delivered once and need not meet others.  A first pass counts 64-bit
    hashes of the keys and marks those that repeat as bits of a filter, which is sent to all
    tasks.  Chance hits only put a single row among the others, so callers treat those as if
    any key could repeat.  ``df`` is read anew by each use of the two parts.
    """
    hashed = F.xxhash64(*keys)
    word, bit = F.pmod("_hash", F.lit(FILTER_WORDS)), F.shiftrightunsigned("_hash", 58).cast("int")
    repeated = df.select(hashed.alias("_hash")).groupBy("_hash").count().filter("count > 1")
    words = repeated.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")
    )
    looked_up = df.withColumn("_hash", hashed).withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    maybe = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return tuple(looked_up.filter(rows).drop("_hash", "_word", "_bits") for rows in (~maybe, maybe))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and cut its lineage, so
    several later uses read it instead of recomputing it."""
    from ordermart.session import shared_folder

    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
