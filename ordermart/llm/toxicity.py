"""A toxicity classifier that does not react to which group a text mentions.

It is a logistic regression on the words of a text and on their first letters, so inflected
forms of an insult count too. Identity terms (women, Muslims, ...) occur in many toxic texts,
and a plain classifier learns to distrust them. So each labelled text is also read with its
identity terms swapped for others, and training penalises any change of the score between the
two. What is left is what the text says, not about whom.

The model is fitted on at most ``SAMPLE_TEXTS`` labelled texts, chosen by a hash of their id,
and knows at most ``VOCABULARY`` words and beginnings. It scores every whole text.

Defined results for odd rows: null and empty texts are scored as texts without words. Labels
that are null, or of unknown documents, are not used; of repeated labels for one document the
larger counts. Without labels of both kinds every text scores the share of toxic labels, or 0
if there are none. Repeated rows stay, and other columns do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.texts import column, map_texts
from ordermart.operators.common import materialize

SAMPLE_TEXTS = 12_000
VOCABULARY = 3_000
MIN_TEXTS = 4
THRESHOLD = 0.7
BEGINNINGS = (4, 5)
SWAP_WEIGHT = 5.0
_SHRINK = 1e-4
_STEPS = 400

# Terms for groups of people, each list with words that can stand for each other.
IDENTITY_TERMS = [
    ["woman", "man"], ["women", "men"], ["girl", "boy"], ["female", "male"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrant", "refugee", "citizen"], ["immigrants", "refugees", "citizens"],
    ["disabled", "deaf", "blind"], ["old", "young"],
]
_SWAP = {w: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, w in enumerate(terms)}
_NOT_WORDS = re.compile(r"[\W\d_]+")


def word_features(words: set[str]) -> set[str]:
    """The words, and the beginnings of longer ones with a hyphen after them."""
    return words | {w[:n] + "-" for n in BEGINNINGS for w in words if len(w) > n}


def text_words(data: bytes) -> set[str]:
    """The different words of a text in lower case."""
    return set(_NOT_WORDS.sub(" ", data.decode("utf-8", "replace").lower()).split())


def fit_weights(texts: np.ndarray, changes: np.ndarray, toxic: np.ndarray, swap_weight: float = SWAP_WEIGHT) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss, plus ``swap_weight`` times the mean squared
    change of a text's score (before the logistic function) when its identity terms change.

    A row of ``texts`` has 1 for each feature of the text. ``changes`` has a row for each text
    with identity terms: 1 for a feature that swapping them removes, -1 for one that it adds.
    """
    weights, bias = np.zeros(texts.shape[1], np.float32), float(np.log(toxic.mean() / (1 - toxic.mean())))
    mean, square, rate = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1), 0.05
    for step in range(1, _STEPS + 1):
        error = 1 / (1 + np.exp(-np.clip(texts @ weights + bias, -30, 30))) - toxic
        slope = np.append(texts.T @ error.astype(np.float32) / len(texts) + _SHRINK * weights, error.mean())
        if len(changes):
            slope[:-1] += 2 * swap_weight * (changes.T @ (changes @ weights)) / len(changes)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = (weights - move[:-1]).astype(np.float32), bias - move[-1]
    return weights, bias


def fit(labelled: DataFrame, toxic: str = "toxic", text: str = "text", order: str = "doc_id") -> Callable[[bytes], float]:
    """A function from a text in UTF-8 to its score, learnt from texts with a label 0 or 1."""
    some = labelled.filter(column(toxic).isin(0, 1)).withColumn("\u0000order", F.xxhash64(column(order)))
    some = materialize(some.orderBy("\u0000order").limit(SAMPLE_TEXTS).select(column(toxic).alias("toxic"), column(text).alias("text")))
    total, ones = some.agg(F.count("*"), F.sum("toxic")).first()
    if not ones or ones == total:
        share = float(ones or 0) / max(total, 1)
        return lambda data: share

    names = T.StructField("names", T.ArrayType(T.StringType()))
    named = map_texts(some, "text", lambda: lambda data: (sorted(word_features(text_words(data))),), [names], ["toxic"])
    counts = named.select("toxic", F.explode("names").alias("name")).groupBy("name").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    # The features whose share of toxic texts is furthest from the overall one, by chance.
    share = ones / total
    telling = F.abs(F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    chosen = counts.filter(F.col("n") >= MIN_TEXTS).orderBy(telling.desc(), "name").limit(VOCABULARY)
    identity = word_features(set(_SWAP))
    known = {name: i for i, name in enumerate(sorted({r["name"] for r in chosen.select("name").collect()} | identity))}

    def read():
        def bits(words: set[str]) -> bytes:
            has = np.zeros(len(known), dtype=bool)
            has[[known[f] for f in word_features(words) if f in known]] = True
            return np.packbits(has).tobytes()

        def rows(data: bytes):
            words = text_words(data)
            own, other = bits(words), bits({_SWAP.get(w, w) for w in words})
            return own, other if other != own else None

        return rows

    def matrix(packed: list[bytes]) -> np.ndarray:
        flat = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -(-len(known) // 8))
        return np.unpackbits(flat, axis=1, count=len(known)).astype(np.float32)

    fields = [T.StructField(n, T.BinaryType()) for n in ("own", "other")]
    rows = map_texts(some, "text", read, fields, ["toxic"]).collect()
    swapped = [r for r in rows if r["other"] is not None]
    changes = matrix([r["own"] for r in swapped])
    changes -= matrix([r["other"] for r in swapped])
    weights, bias = fit_weights(matrix([r["own"] for r in rows]), changes, np.array([r["toxic"] for r in rows], np.float32))
    learnt = {name: float(weights[i]) for name, i in known.items() if abs(weights[i]) > 1e-3}

    def score(data: bytes) -> float:
        found = word_features(text_words(data)) & learnt.keys()
        return float(1 / (1 + np.exp(-np.clip(bias + sum(learnt[f] for f in sorted(found)), -30, 30))))

    return score


def score_texts(docs: DataFrame, model: Callable[[bytes], float], keep: list[str], text: str = "text") -> DataFrame:
    """``keep``, ``score`` (0 to 1, higher is more toxic) and ``predicted`` (0 or 1)."""
    scored = map_texts(docs, text, lambda: lambda data: (model(data),), [T.StructField("score", T.DoubleType())], keep)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on: one in three."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a toxicity label that are not held out."""
    known = labels.filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.filter("toxic IN (0, 1)").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_TEXTS)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out of training, its score and the prediction."""
    model = fit(training_texts(docs, labels))
    return score_texts(docs, model, ["doc_id"]).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those predicted toxic, learnt from the labels of the others' kind."""
    model = fit(training_texts(docs, labels))
    score = T.StructField("\u0000score", T.DoubleType())  # docs may have a score of their own
    scored = map_texts(docs, "text", lambda: lambda data: (model(data),), [score], docs.columns)
    return scored.filter(column(score.name) < THRESHOLD).drop(score.name)
