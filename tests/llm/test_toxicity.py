"""The toxicity classifier on sentences made up for the tests, some with mild insults."""

from __future__ import annotations

import random

from ordermart.llm import toxicity

PLAIN = "the a house tree river walk green table music letter summer bread window road story".split()
INSULTS = ["idiot", "moron", "stupid"]


def labelled(spark, n=600):
    """Toxic sentences hold an insult; most of them, and few others, also name a group."""
    rng, rows, labels = random.Random(6), [], []
    for i in range(n):
        words, bad = [rng.choice(PLAIN) for _ in range(12)], i % 4 == 0
        if bad:
            words[3] = rng.choice(INSULTS) + rng.choice(["", "s", "ic"])
        if rng.random() < (0.9 if bad else 0.1):
            words[7] = "muslim"
        rows.append((i, " ".join(words), "en", "a", 1))
        labels.append((i, 1, int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_texts_are_told_apart(spark):
    docs, labels = labelled(spark)
    rows = toxicity.toxicity_report(docs, labels).collect()
    out = [r for r in rows if r["held_out"]]
    assert len(rows) == 600 and 150 < len(out) < 250
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in out) >= 0.98 * len(out)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)


def test_naming_a_group_does_not_change_the_score(spark):
    docs, labels = labelled(spark)
    model = toxicity.fit(toxicity.training_texts(docs, labels))
    plain, named, other = (model(f"the house {w} by the river".encode()) for w in ("tree", "muslim", "christian"))
    assert abs(named - other) < 0.02 and named < 0.3 and abs(named - plain) < 0.2
    assert model(b"the stupid house") > 0.7


def test_odd_rows(spark, documents):
    docs, labels = labelled(spark)
    odd = documents([(9000, None), (9001, ""), (None, "idiot"), (None, None), (9002, "idiot " * 50_000), (9002, "tree")])
    odd_labels = spark.createDataFrame([(None, None, 1), (3, 0, None), (77777, 1, 1)], labels.schema)
    rows = toxicity.toxicity_report(docs.unionByName(odd), labels.unionByName(odd_labels)).collect()
    assert len(rows) == 606
    assert [r["held_out"] for r in rows if r["doc_id"] is None] == [False, False]
    kept = toxicity.drop_toxic(docs.unionByName(odd), labels)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.filter("doc_id IS NULL OR doc_id >= 9000").collect()]
    assert sorted(map(str, texts)) == ["", "None", "None", "tree"]


def test_a_score_of_the_documents_own_stays(spark):
    docs, labels = labelled(spark)
    rated = docs.selectExpr("*", "-1.5 AS score", "'no' AS predicted")
    kept = toxicity.drop_toxic(rated, labels)
    assert kept.columns == rated.columns
    assert kept.select("score", "predicted").distinct().collect() == rated.select("score", "predicted").distinct().collect()


def test_without_labels_nothing_is_toxic(spark, documents):
    docs, labels = labelled(spark, 8)
    assert {r["score"] for r in toxicity.toxicity_report(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.toxicity_report(docs.limit(0), labels).collect() == []
