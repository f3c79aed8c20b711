"""Stretches of a text that repeat a few words over and over, and the text without the repeats.

A run is a stretch of words with a period: words that many places apart are the same. It has at
least ``LEAST_WORDS`` words and at least ``LEAST_TIMES`` periods, its period is the smallest one,
and it can't be made longer on either side.

Runs are found from the suffixes of a text, which are the word sequences from each position to
the end. Neighbours in the sorted list of suffixes are united in the order of how many words
they share, most first, as Kruskal's algorithm takes edges. Each class keeps its positions in
order. When two classes meet, positions of one become neighbours of positions of the other. If
two new neighbours share at least the words between them, those words repeat there, and a run
starts at the first unless the words before both are the same too.

Suffixes that share fewer words than the shortest run needs are never united. Most texts have no
others, so they are passed after one look at their short word sequences.

Defined results for odd rows: null and empty texts have no words and no runs. Words are what
stands between ASCII white space, and are compared byte for byte. Repeated rows stay repeated;
other columns do not matter.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.texts import column, map_texts

LEAST_WORDS = 6
LEAST_TIMES = 4
# The first words of a run and those one period on share at least this many words.
_LEAST_SHARED = min(max(LEAST_WORDS, LEAST_TIMES * period) - period for period in range(1, LEAST_WORDS))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]  # start, length, period


def may_repeat(words: np.ndarray) -> bool:
    """Whether some sequence of ``_LEAST_SHARED`` words may occur twice."""
    if len(words) < LEAST_WORDS:
        return False
    count = len(words) - _LEAST_SHARED + 1
    hashes = np.zeros(count, np.uint64)
    for i in range(_LEAST_SHARED):
        hashes = (hashes ^ words[i : i + count].astype(np.uint64)) * _FACTOR
        hashes ^= hashes >> np.uint64(29)
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def shared_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of each suffix in sorted order, and the words it shares with the next."""
    n, width = len(words), 1
    ranks = [np.append(words, -1).astype(np.int32)]  # by the first word, the first 2, 4, ...
    while True:
        later = np.full(n, -1, np.int64)
        later[: n - width] = ranks[-1][width:n]
        distinct, rank = np.unique(ranks[-1][:n].astype(np.int64) * (n + 1) + later + 1, return_inverse=True)
        width *= 2
        if len(distinct) == n:
            break
        ranks.append(np.append(rank, -1).astype(np.int32))
    order = np.argsort(rank)
    first, second = order[:-1].copy(), order[1:].copy()
    for rank in reversed(ranks):
        width //= 2
        step = np.where(rank[first] == rank[second], width, 0)
        first += step
        second += step
    return order, first - order[:-1]


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs, ordered by start and period. ``words`` has a number below its length for each word."""
    if not may_repeat(words):
        return []
    order, shared = shared_words(words)
    parent = list(range(len(order)))
    classes = {}

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    runs: list[Run] = []

    def meet(first: int, second: int, common: int) -> None:
        period = second - first
        if common + period >= max(LEAST_WORDS, LEAST_TIMES * period) and (first == 0 or words[first - 1] != words[second - 1]):
            runs.append((first, common + period, period))

    edges = np.argsort(-shared, kind="stable")[: np.count_nonzero(shared >= _LEAST_SHARED)]
    for edge, common in zip(edges.tolist(), shared[edges].tolist()):
        a, b = find(edge), find(edge + 1)
        large, small = (classes.pop(x, None) or [int(order[x])] for x in (a, b))
        if len(large) < len(small):
            large, small = small, large
        for i, position in enumerate(small):
            at = bisect_left(large, position)
            if at and (i == 0 or small[i - 1] < large[at - 1]):
                meet(large[at - 1], position, common)
            if at < len(large) and (i + 1 == len(small) or small[i + 1] > large[at]):
                meet(position, large[at], common)
        if len(small) == 1:
            large.insert(at, position)
        else:
            large += small
            large.sort()  # two ordered parts, which takes one pass
        parent[b] = a
        classes[a] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run contains after its first period."""
    kept, at = [], 0
    ends = sorted((start + period, start + length) for start, length, period in runs)
    for start, end in ends:
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


def collapse_repeats(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep``, the runs of each whole text as ``starts``, ``lengths`` and ``periods`` in words,
    and ``collapsed``: its words with one period left of each run, a space between them."""

    def prepare():
        def collapse(data: bytes):
            words = data.split()
            numbers: dict[bytes, int] = {}
            runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
            return *([run[k] for run in runs] for k in range(3)), b" ".join(without_repeats(words, runs))

        return collapse

    fields = [T.StructField(n, T.ArrayType(T.LongType())) for n in ("starts", "lengths", "periods")]
    return map_texts(docs, text, prepare, [*fields, T.StructField("collapsed", T.BinaryType())], keep)


def repetition_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many runs it has, the longest one (ties: the earliest, then the smallest
    period) with a thousand times its number of periods, and digests of all runs and of the
    collapsed text."""
    found = collapse_repeats(docs, [doc_id], text)
    runs = F.arrays_zip("starts", "lengths", "periods")
    line = lambda run: F.concat_ws(",", run["starts"], run["lengths"], run["periods"])
    longest = F.array_min(F.transform(runs, lambda run: F.struct(-run["lengths"], run["starts"].alias("start"), run["periods"].alias("period"), run["lengths"].alias("length"))))
    found = found.withColumn("longest", longest)
    return found.select(
        column(doc_id),
        F.size("starts").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        F.col("longest.length").alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(runs, lambda run: F.concat(line(run), F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
