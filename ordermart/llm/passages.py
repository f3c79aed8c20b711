"""Removing long passages that occur more than once, byte for byte.

Every byte is removed that lies in a string of ``length`` bytes which also starts somewhere
else, in the same document or another. To know this for each position, the strings that
start there are ranked in rounds of growing length. Equal strings have equal ranks, and a
position whose rank is unique drops out before the next, longer round. Only equality counts
here, not the order of the suffixes, so a rank is a 64-bit hash and Spark groups by it.

The first round looks at few positions. Every string of ``length`` bytes is represented by
the smallest rank among the shorter strings inside it, wherever it occurs; neighbouring
strings mostly share their representative. So the rounds are:

1. Rank the representatives by ``FIRST_SHARE`` of the length. Unique ones drop out, and all
   strings they stand for.
2. Rank the whole stretch a representative stands for. If it occurs again, so does every
   string in it.
3. Where stretches agree in part, rank each string of the full length in one copy of each.

All counts have a partial step and joins carry positions, not texts, so a passage found in a
third of all documents is never gathered in one task.

Defined results for odd rows: a null text counts as empty. Texts shorter than ``length``
stay whole. Rows that repeat a document are copies like any other, so both lose their text.
Other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.texts import column, map_texts, small_side
from ordermart.operators.common import materialize

LENGTH = 400
FIRST_SHARE = 0.75
_SEGMENT = 1 << 20  # string starts handled at once, which bounds a task's memory
_BASE = 0x9E3779B97F4A7C15 | 1
_RANGE = T.ArrayType(T.LongType())


class Ranks:
    """Hashes of any parts of a text, from prefix sums of a polynomial modulo 2**64."""

    def __init__(self, longest: int):
        self.codes = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
        self.powers = np.full(longest + 1, _BASE, dtype=np.uint64)
        self.inverse = np.full(longest + 1, pow(_BASE, -1, 2**64), dtype=np.uint64)
        for p in (self.powers, self.inverse):
            p[0] = 1
            np.multiply.accumulate(p, out=p)

    def load(self, text: np.ndarray) -> None:
        self.sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(self.codes[text] * self.powers[: len(text)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        """Hashes of the bytes from each start to each end; both may be slices."""
        rank = (self.sums[end] - self.sums[start]) * self.inverse[start]
        rank ^= rank >> np.uint64(32)
        rank *= np.uint64(0xD6E8FEB86659FD93)
        return rank ^ (rank >> np.uint64(32))


def _segments(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that together hold every string of ``length`` bytes once."""
    data = np.frombuffer(text, dtype=np.uint8)
    for at in range(0, len(data) - length + 1, _SEGMENT):
        yield at, data[at : at + _SEGMENT + length - 1]


def stretches(ranks: Ranks, text: bytes, length: int, first: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each part of a text: ``start`` and ``end`` of the stretches of string starts with
    one representative, the representative's rank, and the rank of all the stretch's bytes."""
    for at, data in _segments(text, length):
        ranks.load(data)
        n = len(data) - length + 1
        inner = ranks.of(slice(0, len(data) - first + 1), slice(first, len(data) + 1))
        # The smallest hash, and the leftmost of equal ones: positions fill the lower bits.
        low = np.uint64((1 << 21) - 1)
        best = (inner & ~low) | np.arange(len(inner), dtype=np.uint64)
        width, span = 1, length - first + 1
        while width * 2 <= span:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        if width < span:
            best = np.minimum(best[: n], best[span - width : span - width + n])
        chosen = (best & low).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        end = np.append(start[1:], n)
        yield start + at, end + at, inner[chosen[start]], ranks.of(start, end + length - 1)


def merge_ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges that touch or overlap made into one, in order."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], start[1:] > end[:-1]])
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _lists(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _RANGE) for n in names]


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both = [
            merge_ranges(np.asarray(batch.column(1)[i].values), np.asarray(batch.column(2)[i].values))
            for i in range(batch.num_rows)
        ]
        merged = [pa.array([r[k] for r in both], pa.list_(pa.int64())) for k in range(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *merged], names=["key", "starts", "ends"])


def _by_document(ranges: DataFrame) -> DataFrame:
    """``key`` with the sorted, merged ranges of string starts of each document."""
    lists = ranges.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return materialize(lists.mapInArrow(_merge_batches, "key string, starts array<long>, ends array<long>"))


def repeated_starts(keyed: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``key``, ``starts`` and ``ends``: where strings start that also start elsewhere.

    ``keyed`` has a column ``key``; documents without such a string are left out.
    """
    first = int(length * FIRST_SHARE)

    def representatives():
        ranks = Ranks(_SEGMENT + length)
        none = np.zeros(0, np.uint64)
        return lambda data: (_signed(np.concatenate([none, *(s[2] for s in stretches(ranks, data, length, first))])),)

    def whole_stretches():
        ranks = Ranks(_SEGMENT + length)

        def rank(data: bytes):
            parts = list(stretches(ranks, data, length, first)) or [(np.zeros(0, np.uint64),) * 4]
            return [_signed(np.concatenate([p[k] for p in parts])) for k in range(4)]

        return rank

    def single_strings():
        ranks = Ranks(_SEGMENT + length)

        def rank(data: bytes, starts: np.ndarray, ends: np.ndarray):
            at_all, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for at, part in _segments(data, length):
                n = len(part) - length + 1
                a, b = np.clip(starts - at, 0, n), np.clip(ends - at, 0, n)
                if (a < b).any():
                    ranks.load(part)
                    wanted = np.concatenate([np.arange(x, y) for x, y in zip(a, b)])
                    at_all.append(wanted + at)
                    found.append(_signed(ranks.of(wanted, wanted + length)))
            return np.concatenate(at_all), np.concatenate(found)

        return rank

    ranked = map_texts(keyed, text, representatives, _lists("ranks"), [])
    common = materialize(ranked.select(F.explode("ranks").alias("rank")).groupBy("rank").count().filter("count > 1").select("rank"))
    left = map_texts(keyed, text, whole_stretches, _lists("starts", "ends", "ranks", "wholes"), ["key"])
    left = left.select("key", F.inline(F.arrays_zip("starts", "ends", "ranks", "wholes")))
    left = left.toDF("key", "start", "end", "rank", "whole")
    left = materialize(left.join(small_side(common), "rank", "left_semi"))

    copy = F.min(F.struct("key", "start", "end")).alias("copy")
    wholes = materialize(left.groupBy("rank", "whole").agg(F.count("*").alias("times"), copy))
    again = left.join(wholes.filter("times > 1").select("rank", "whole"), ["rank", "whole"], "left_semi")

    differing = wholes.groupBy("rank").count().filter("count > 1").select("rank")
    partly = _by_document(wholes.join(differing, "rank", "left_semi").select("copy.*"))
    chosen = keyed.join(small_side(partly), "key")
    strings = materialize(
        map_texts(chosen, text, single_strings, _lists("at", "found"), ["key"], also=["starts", "ends"])
        .select("key", F.inline(F.arrays_zip("at", "found")))
        .toDF("key", "start", "rank")
    )
    twice = strings.groupBy("rank").count().filter("count > 1").select("rank")
    single = strings.join(twice, "rank", "left_semi").select("key", "start", (F.col("start") + 1).alias("end"))
    return _by_document(again.select("key", "start", "end").unionByName(single))


def remove_repeated_passages(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``keep``, ``n_bytes``, ``removed`` (starts and ends of the removed runs) and ``rest``,
    the bytes left of each text. ``rest`` may cut a character in two."""
    key, starts, ends = (f"\u0000{n}" for n in ("key", "starts", "ends"))  # no other column has such a name
    keyed = docs.withColumn(key, F.concat_ws(":", column(doc_id), F.xxhash64(column(text)), F.length(column(text))))
    repeated = repeated_starts(keyed.select(column(key).alias("key"), column(text).alias("text")), "text", length)

    def remove():
        def cut(data: bytes, starts: np.ndarray | None, ends: np.ndarray | None):
            if starts is None:
                return len(data), [], [], data
            start, end = merge_ranges(starts, ends + length - 1)
            kept = [data[a:b] for a, b in zip([0, *end], [*start, len(data)])]
            return len(data), start, end, b"".join(kept)

        return cut

    fields = [T.StructField("n_bytes", T.LongType()), *_lists("run_starts", "run_ends"), T.StructField("rest", T.BinaryType())]
    found = keyed.join(small_side(repeated.toDF(key, starts, ends)), key, "left")
    return map_texts(found, text, remove, fields, keep, also=[starts, ends])


def passage_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its bytes, those removed, in how many runs, and a digest of the rest."""
    return remove_repeated_passages(docs, [doc_id], doc_id, text).select(
        column(doc_id),
        "n_bytes",
        (F.col("n_bytes") - F.length("rest")).cast("long").alias("n_removed"),
        F.size("run_starts").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )
