"""The whole corpus pipeline on a few documents; the credential in them is made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

PLAIN = "the house tree river walk green table music letter summer bread window road story".split()


def test_lines_in_few_texts_of_a_large_source_go(spark, documents):
    own = [f"opening {i}\nmiddle {i}\nend {i}" for i in range(600)]
    texts = [f"{t}\nAll rights reserved" if i % 100 == 0 else t for i, t in enumerate(own)]
    near_copy = own[7] + " changed"
    kept = corpus_pipeline.drop_boilerplate(spark, documents([*texts, near_copy]), "")
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == dict(enumerate([*own, near_copy]))


@pytest.mark.parametrize("size", [300, 5000])
def test_near_copies_keep_their_text_and_notices_go(spark, documents, size):
    rng = random.Random(size)
    line = lambda: " ".join(rng.choice(PLAIN) + rng.choice(["", "s", "ly", "ed"]) for _ in range(9))
    own = {i: f"{line()}\n{line()}" for i in range(size)}
    report = [line() for _ in range(30)]
    copies = {10_000 + i: "\n".join([*report[:i], f"edited {i}", *report[i:]]) for i in range(5)}
    notice = "All rights reserved"
    given = {i: f"{t}\n{notice}" if i % 50 == 0 else t for i, t in (own | copies).items()}
    kept = corpus_pipeline.drop_boilerplate(spark, documents(list(given.items())), "")
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == own | copies
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_near_copies(spark, kept, "").collect()}
    assert left[10_000] == copies[10_000] and len(left) < size + 5


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no vocabulary files")
def test_stages_keep_clean_documents(spark, documents, scratch):
    rng = random.Random(12)
    prose = [" ".join(rng.choice(PLAIN) + rng.choice(["", "s", "ly", "ed"]) for _ in range(60)) for _ in range(120)]
    texts = [f"Share this page\n{t}" if i < 60 else t for i, t in enumerate(prose)]
    texts[10] += " idiot"
    toxic = [(200 + i, f"{rng.choice(prose)} idiot moron") for i in range(40)]
    rows = [*enumerate(texts), *toxic, (500, texts[3]), (501, texts[70] + " password=hunter2222"), (502, None)]
    docs = documents(rows)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i >= 200 or i == 10)) for i, _ in rows if i < 500]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
    found = {r["doc_id"]: r for r in kept.collect()}
    assert set(found) == set(range(120)) - {10} | {501, 502}
    assert all(found[i]["text"] == prose[i] for i in range(120) if i != 10)
    assert found[501]["text"] == prose[70] + " [secret]"
    assert all(r["n_chars"] == len(r["text"]) for r in found.values() if r["text"] is not None)
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.collect()} == set(found)
