"""SentencePiece ids and texts, against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece

from ordermart.llm import sentence_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = [None, "", " ", "\n\n  \t", "it's  two   words\n\n \nx ", "ünïcode 日本語 \U0001f600 ok", "a" * 3000, " " * 500, "▁ ▁▁ x",
       "same text", "same text", "<s> </s> <0x41>", "nul \x00 é", "x" * 20_000 + "word 12 " * 30_000]


def test_best_pair_merges_first_and_leftmost_of_equal_ones():
    scores = {"ab": -1.0, "bc": 0.0, "aa": -2.0, "bcd": -5.0}
    for merge in (sentence_pieces.merge_pairs, sentence_pieces.merge_short):
        assert merge("abcab", scores) == ["a", "bc", "ab"]
        assert merge("aaa", scores) == ["aa", "a"]
        assert merge("xbcd", scores) == ["x", "bcd"]
        assert merge("", scores) == []


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no vocabulary files")
def test_ids_and_texts_are_those_of_the_library(documents):
    model, library = sentence_pieces.read_model(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice("  abcdeè▁\n\t<>é日") for _ in range(rng.randrange(80))) for _ in range(200)]
    expected = {i: library.encode(t or "", add_bos=True, add_eos=True) for i, t in enumerate(texts)}
    docs = documents(texts).withColumnRenamed("lang", "token_ids")  # a clashing name
    encoded = sentence_pieces.encode(docs, model, ["doc_id"])
    assert {r["doc_id"]: r["token_ids"] for r in encoded.collect()} == expected
    decoded = {r["doc_id"]: r["decoded"] for r in sentence_pieces.decode(encoded, model, ["doc_id"]).collect()}
    assert decoded == {i: library.decode(ids) for i, ids in expected.items()}
    for r in sentence_pieces.piece_digests(docs, model).collect():
        ids = expected[r["doc_id"]]
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert r["n_tokens"] == len(ids) and r["ids_sha256"] == hashlib.sha256(packed).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no vocabulary files")
def test_empty_table_and_forgotten_words(documents, monkeypatch):
    model = sentence_pieces.read_model(MODEL)
    assert sentence_pieces.piece_digests(documents(["x"]).limit(0), model).collect() == []
    monkeypatch.setattr(sentence_pieces, "_CHARS_KEPT", 3)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encode = sentence_pieces.TextEncoder(library)
    text = "one two three four five one two " * 3
    for _ in range(2):
        assert encode(text.encode()).tolist() == library.encode(text, add_bos=True, add_eos=True)
