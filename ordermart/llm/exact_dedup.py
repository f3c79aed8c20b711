"""Exact duplicates among documents, shuffling only those that may have one.

Most texts occur once, so they need not meet others. Two passes of Bloom filtering find
them. The first pass sets two bits for each text's hash and keeps the bits that were set
more than once. The second pass looks up every text's bits in that filter: if one was set
only once, the text is unique and its row passes straight through. What remains, the true
copies and a few chance hits, is grouped by SHA-256. The groups of frequent texts are sent to
all tasks, so the copies of a text that fills a third of the table stay where they are.

The filter has at least 32 bits a text and is split into 64-bit words. Only words with a
repeated bit are stored. If they take less than the bound of ``small_side`` they are sent to all
tasks, otherwise the lookup is an ordinary join.

Defined results for odd rows: a null text counts as empty. Of equal texts the row with the
largest id stays, a null id being the smallest; of rows that repeat both, one stays. An
empty table gives an empty result, and other columns do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.texts import column, small_side
from ordermart.operators.common import materialize

BITS_PER_TEXT = 32
# A text is frequent if it takes more than one in this many rows, so fewer texts than that are.
FREQUENT_TEXTS = 100_000


def _word(hashed: str, words: int) -> Column:
    return F.pmod(F.col(hashed), F.lit(words)).alias("word")


def _bits(hashed: str) -> list[Column]:
    """Two of the 64 bits of a word, from the hash's upper digits."""
    return [F.shiftrightunsigned(hashed, by).bitwiseAND(F.lit(63)).cast("int") for by in (52, 58)]


def repeated_bits(hashes: DataFrame, hashed: str, words: int) -> DataFrame:
    """First pass: the filter's words (``word``, ``bits``) with the bits set more than once."""
    cells = hashes.select(_word(hashed, words), F.explode(F.array_distinct(F.array(*_bits(hashed)))).alias("bit"))
    repeated = cells.groupBy("word", "bit").count().filter("count > 1")
    return repeated.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))


def maybe_repeated(rows: DataFrame, hashed: str, filter_words: DataFrame, words: int) -> DataFrame:
    """Second pass: ``rows`` with ``maybe``, false where the text is certainly unique."""
    first, second = (F.getbit("bits", b) == 1 for b in _bits(hashed))
    found = rows.withColumn("word", _word(hashed, words)).join(small_side(filter_words), "word", "left")
    return found.withColumn("maybe", F.coalesce(first & second, F.lit(False))).drop("word", "bits")


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id that stays of its equal
    texts), ``group_size``, ``kept`` and ``text_sha256``."""
    sha = F.sha2(F.coalesce(column(text).cast("string"), F.lit("")).cast("binary"), 256)
    rows = materialize(
        docs.select(column(doc_id).alias("id"), sha.alias("text_sha256"))
        .withColumn("hash", F.xxhash64("text_sha256"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    total = rows.count()
    words = max(1, total * BITS_PER_TEXT // 64)
    filter_words = materialize(repeated_bits(rows, "hash", words))
    rows = maybe_repeated(rows, "hash", filter_words, words)
    # Distinct single rows pass; the others meet the rows of the same text.
    unique = rows.filter(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    again = rows.filter("maybe")
    last = F.max(F.struct(F.col("id").isNotNull(), "id", "row")).alias("last")
    groups = materialize(again.groupBy("text_sha256").agg(last, F.count("*").alias("group_size")))
    frequent = F.broadcast(groups.filter(F.col("group_size") * FREQUENT_TEXTS > total))
    others = again.join(frequent, "text_sha256", "left_anti").join(groups, "text_sha256")
    copies = again.join(frequent, "text_sha256").unionByName(others).select(
        "id", F.col("last.id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256"
    )
    return unique.unionByName(copies).withColumnRenamed("id", doc_id)
