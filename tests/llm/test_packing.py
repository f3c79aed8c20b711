"""Packed sequences: every token in one place, and as few sequences as can be."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermart.llm import packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def counts_of(lengths, size):
    return np.bincount(lengths, minlength=size + 1)


def fewest_by_search(lengths, size):
    """The least number of bins, by trying every place for each piece."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def put(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(bins)
            return
        for room in set(bins):
            if room >= lengths[i]:
                rest = [*bins]
                rest.remove(room)
                put(i + 1, [*rest, room - lengths[i]])
        put(i + 1, [*bins, size - lengths[i]])

    put(0, [])
    return best[0]


def check_plan(plan, counts):
    size, used = len(counts) - 1, np.zeros(len(counts), int)
    for times, held in plan:
        assert times > 0 and sum(k * n for k, n in held.items()) <= size
        for k, n in held.items():
            assert n > 0
            used[k] += n * times
    assert (used == counts).all()
    return sum(times for times, _ in plan)


def test_plans_are_optimal_for_few_pieces():
    rng = random.Random(4)
    for _ in range(60):
        size = rng.choice([10, 24, 50])
        lengths = [rng.randint(1, size) for _ in range(rng.randint(0, 9))]
        counts = counts_of(lengths, size)
        assert check_plan(packing.best_fit(counts), counts) >= fewest_by_search(lengths, size)
        assert check_plan(packing.plan(counts), counts) == fewest_by_search(lengths, size)


def test_plans_for_many_pieces_use_every_piece_once():
    rng = random.Random(8)
    for spread in (900, 2048):
        counts = counts_of([min(2048, 1 + int(rng.expovariate(1 / spread))) for _ in range(20_000)], 2048)
        n = check_plan(packing.plan(counts, 5_000), counts)
        assert n <= check_plan(packing.best_fit(counts), counts)
        assert n <= packing.least_sequences(counts) * 1.02
    huge = np.zeros(2049, np.int64)
    huge[[2048, 1000, 3]] = 10**12
    assert check_plan(packing.plan(huge), huge) < 1.6 * 10**12


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary files")
def test_word_ids_are_those_of_the_whole_text():
    vocabulary = open(VOCABULARY, encoding="utf-8").read()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    words = packing.WordIds(vocabulary)
    texts = ["", " ", "It's  A test,\n\nwe'll see", "a \x01 b\x01c", "Ünï ́x é 日本 \U0001f600", "ΟΔΟΣ ΣΑΣ. İx",
             "x" * 500 + " <|endoftext|> a b\tc\x1cd e \r\n f", "same same <|startoftext|>x",
             "I\u0307 A\u030a, B\u0301. one, two. three.. (four). five., ., . \u02b0, \u0345. \u2160. x\u0301, ⅷ"]
    for text in texts + texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.text_ids(text.encode()), "<u4").tolist() == ids, text


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary files")
def test_packed_documents_are_whole_and_gapless(documents):
    rng = random.Random(2)
    texts = [None, "", *("word " * rng.randint(0, 90) for _ in range(150)), "long one " * 100, "same", "same"]
    vocabulary = open(VOCABULARY, encoding="utf-8").read()
    rows = packing.packed_documents(documents(texts), vocabulary, size=64).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = [ids[k : k + 64] for k in range(0, len(ids), 64)]
        expected = [(k, 64 * k, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for k, p in enumerate(parts)]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in pieces[i]) == expected
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= -(-total // 64) + 1
    assert packing.packed_documents(documents(["x"]).limit(0), vocabulary).collect() == []
