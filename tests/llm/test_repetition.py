"""Repeated stretches of words, against a search over all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from ordermart.llm import repetition


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if end > start and len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randrange(50))]
    for _ in range(rng.randrange(3)):
        words += words[-rng.randrange(1, 9) :] * rng.randrange(6) + [rng.randrange(3)]
    return words


def test_runs_match_a_full_search():
    rng = random.Random(3)
    for _ in range(3000):
        words = periodic(rng)
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        assert repetition.find_runs(np.array([numbers[w] for w in words], np.int64)) == plain_runs(words), words


def test_reports_of_whole_texts(documents):
    rng = random.Random(8)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "x\x1cy " * 9, "no break " * 7, "tail " * 60_000 + "end", "a a a a a a"]
    texts += [" ".join(f"w{w}" for w in periodic(rng)) for _ in range(60)]
    docs = documents(texts).withColumnRenamed("lang", "starts").withColumn("longest", F.lit(1))  # clashing names
    rows = {r["doc_id"]: r for r in repetition.repetition_report(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 60_000, 1)] if i == 7 else plain_runs(words)
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        assert tuple(rows[i]) == (
            i, len(runs), start, length, period, 1000 * length // period if runs else None,
            hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest(),
            hashlib.sha256(b" ".join(w for k, w in enumerate(words) if k not in again)).hexdigest(),
        ), text
    assert repetition.repetition_report(docs.limit(0)).collect() == []
