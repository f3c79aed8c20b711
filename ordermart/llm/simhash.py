"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has a 1 wherever most hashes of the text's word shingles have one, so texts
that share most shingles differ in few bits. Two texts are linked when their fingerprints
differ in at most ``distance`` bits, and linked texts form groups.

Only distinct fingerprints are compared. They are sorted into tiles by their number of one
bits. Fingerprints whose numbers of one bits differ by more than ``distance`` cannot be
that close, so tile pairs beyond it are never formed. The others are compared in full with
numpy: exclusive-or, then a bit count. A tile pair returns links that hold its groups
together, not all links in them, so a large group of near copies stays small in the output.

Defined results for odd rows:

- Texts without words, null ones included, have fingerprint zero and are linked like others.
- A text of fewer words than a shingle is hashed as a whole.
- A group whose ids are all null has a null id; ids may repeat.
- An empty table gives an empty result, and columns other than id and text do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.texts import column, map_texts
from ordermart.operators.common import materialize
from ordermart.operators.components import connected_components

SHINGLE_WORDS = 3
DISTANCE = 3
# Fingerprints in a tile, about. Two tiles take 256 KB; more of them per tile means fewer
# copies of each tile are sent around, and longer tasks.
TILE_SIZE = 16_384
_SEED = 42
_HASHES_AT_ONCE = 8_192
_ROWS_AT_ONCE = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text in UTF-8, as a signed integer.

    Words are what stands between ASCII white space, A-Z in lower case. A bit is 1 if over
    half of the shingles' XXH64 hashes have it; repeated shingles count each time.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[shingle_words:] or starts[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(ends), _HASHES_AT_ONCE):
        spans = zip(starts[i : i + _HASHES_AT_ONCE], ends[i : i + _HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a : b - 1], _SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<i8")[0])


def tile_links(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of two tiles that hold together all that are close.

    Every pair is compared. A link is kept only if it joins groups that were apart, so
    there are fewer links than fingerprints.
    """
    both = np.concatenate([left, right])
    group = np.arange(len(both))
    for i in range(0, len(left), _ROWS_AT_ONCE):
        row, col = np.nonzero(np.bitwise_count(left[i : i + _ROWS_AT_ONCE, None] ^ right) <= distance)
        row, col = row + i, col + len(left)
        while True:
            a, b = group[row], group[col]
            apart = a != b
            if not apart.any():
                break
            row, col, a, b = row[apart], col[apart], a[apart], b[apart]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group[group] != group).any():
                group = group[group]
    joined = both != both[group]
    return both[joined], both[group][joined]


def _compare_tiles(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                left, right = (np.asarray(batch.column(k)[i].values).view(np.uint64) for k in range(2))
                a, b = tile_links(left, right, distance)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])

    return run


def close_fingerprints(distinct: DataFrame, distance: int = DISTANCE, tile_size: int = TILE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``distance`` apart.

    ``distinct`` has one column, ``fingerprint``. The number of fingerprints with each count
    of one bits, 65 numbers at most, says how many tiles each count needs.
    """
    ones = F.bit_count("fingerprint")
    counts = dict(distinct.groupBy(ones.alias("ones")).count().collect())
    tiles_of = [-(-counts.get(k, 0) // tile_size) for k in range(65)]
    first = [0, *accumulate(tiles_of)]
    of = lambda numbers: F.element_at(F.lit(numbers), ones + 1)
    tiles = (
        distinct.select(
            "fingerprint",
            (of(first[:65]) + F.pmod(F.xxhash64("fingerprint"), of([max(1, n) for n in tiles_of]))).cast("long").alias("tile"),
            (of([first[min(65, k + distance + 1)] for k in range(65)]) - 1).cast("long").alias("last"),
        )
        .groupBy("tile", "last")
        .agg(F.collect_list("fingerprint").alias("held"))
    )
    # A set number of partitions: the tiles are few bytes but much work, so adaptive
    # execution must not merge them into a few tasks.
    parts = max(2, min(first[-1], int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    right = tiles.select("tile", F.col("held").alias("right")).repartition(parts, "tile")
    left = tiles.select(F.col("held").alias("left"), F.explode(F.sequence("tile", "last")).alias("tile"))
    pairs = left.repartition(parts, "tile").join(right.hint("merge"), "tile").select("left", "right")
    return pairs.mapInArrow(_compare_tiles(distance), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    keep: list[str],
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
) -> DataFrame:
    """``keep`` for each row, with ``fingerprint``, ``group`` and ``component_id``.

    ``group`` is one of the group's fingerprints; ``component_id`` is its smallest id.
    """
    prepare = lambda: lambda data: (fingerprint(data, shingle_words),)
    signed = materialize(map_texts(docs, text, prepare, [T.StructField("fingerprint", T.LongType())], keep))
    nodes = materialize(signed.groupBy("fingerprint").agg(F.min(column(doc_id)).alias("first_id")))
    roots = connected_components(close_fingerprints(nodes.select("fingerprint"), distance))
    nodes = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")
    )
    groups = nodes.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return signed.join(nodes.drop("first_id").join(groups, "group"), "fingerprint").select(
        *[column(c) for c in keep], "fingerprint", "group", "component_id"
    )


def fingerprint_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its fingerprint in hexadecimal, and the smallest id among its near copies."""
    grouped = near_duplicate_groups(docs, [doc_id], doc_id, text)
    return grouped.select(
        column(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id.

    Rows without an id stay only where none in the group has one. Of rows that repeat an id
    and its text, one stays.
    """
    key = "\u0000key"
    keyed = docs.withColumn(key, F.concat_ws(":", column(doc_id), F.xxhash64(column(text)), F.length(column(text))))
    grouped = near_duplicate_groups(keyed, [doc_id, key], doc_id, text, shingle_words, distance)
    first = F.min(F.struct(column(doc_id).isNull().alias("none"), column(doc_id).alias("id"), F.col(key).alias(key)))
    stay = grouped.groupBy("group").agg(first.alias("first")).select(F.col("first")[key].alias(key))
    return keyed.join(stay, key, "left_semi").dropDuplicates([key]).drop(key)
