"""Finding licences that texts name, and how much they ask of whoever reuses the text.

One Aho-Corasick automaton reads the words of each text once and finds all notice phrases
and identifier tags together. What follows a tag such as ``SPDX-License-Identifier:`` is a
licence expression. A shunting-yard parser turns it into postfix order, and ``or`` (the
reader may choose), ``and`` (all hold) and ``with`` (an exception softens a licence) are
evaluated to one number.

The score runs from 0, no licence found, to 1, the strictest terms. A licence for any use
counts little, one that covers derived works much, and one that forbids uses most.
Several notices in a text all hold, so the strictest counts.

Null and empty texts have no words, no labels and a score of 0. Tags without a readable
expression add no labels. Repeated rows stay repeated, and other columns do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import Any

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.texts import column, map_texts

# Words that say a licence by themselves, and the label for each.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
OTHER_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}
TAG_PHRASE = "spdx license identifier"
TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)")

# What a licence asks for, by the start of its label; the longest start counts.
TERMS = {
    "0bsd": 0.1, "bsd": 0.1, "bsl": 0.1, "cc0": 0.1, "isc": 0.1, "mit": 0.1, "ncsa": 0.1, "postgresql": 0.1,
    "psf": 0.1, "unlicense": 0.1, "wtfpl": 0.1, "zlib": 0.1, "apache": 0.2, "artistic": 0.2, "cc-by": 0.2,
    "cddl": 0.5, "epl": 0.5, "lgpl": 0.5, "mpl": 0.5, "cc-by-sa": 0.6, "eupl": 0.7, "gpl": 0.7, "agpl": 0.8,
    "busl": 0.9, "cc-by-nc": 0.9, "cc-by-nd": 0.9, "sspl": 0.9, "proprietary": 1.0,
}
UNKNOWN_TERMS = 0.5
EXCEPTION_FACTOR = 0.7

# Separators to spaces and capitals to small letters; other bytes are parts of words.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def terms_of(label: str) -> float:
    """How much a licence asks for, from 0 to 1."""
    known = [start for start in TERMS if label.startswith(start)]
    return TERMS[max(known, key=len)] if known else UNKNOWN_TERMS


def postfix(expression: str) -> list[str]:
    """A lower-case licence expression in postfix order, by the shunting-yard method.

    Reading stops where the text can no longer be part of an expression, as in a comment
    that goes on after it. Parentheses that do not match are left out.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[^\s()]+", expression):
        if token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next:
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if waiting:
                waiting.pop()
        elif token in _PRECEDENCE and not operand_next:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif operand_next and token not in _PRECEDENCE and re.fullmatch(r"[a-z0-9][a-z0-9.+:-]*", token):
            out.append(token)
            operand_next = False
        else:
            break
    if operand_next and waiting and waiting[-1] != "(":
        waiting.pop()  # an operator whose right side is missing
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[float, list[str]]:
    """What a licence expression asks for, and the labels of the licences in it."""
    stack: list[float] = []
    labels: list[str] = []
    order = postfix(expression)
    for i, token in enumerate(order):
        if token not in _PRECEDENCE:
            exception = i + 1 < len(order) and order[i + 1] == "with"
            stack.append(0.0 if exception else terms_of(token))
            if not exception:
                labels.append(token)
        elif len(stack) >= 2:
            right, left = stack.pop(), stack.pop()
            stack.append({"or": min(left, right), "and": max(left, right), "with": left * EXCEPTION_FACTOR}[token])
    return (stack[-1] if stack else 0.0), labels


def _scanner(phrases: dict[str, str]) -> Callable[[bytes], Sequence[Any]]:
    automaton = ahocorasick.Automaton()
    for phrase, label in (*phrases.items(), (TAG_PHRASE, "")):
        automaton.add_word(f" {phrase} ", (label, len(phrase) + 1))
    automaton.make_automaton()

    def scan(data: bytes):
        words = data.translate(_WORDS).split()
        joined = " " + b" ".join(words).decode("latin-1") + " "
        notices, scores, tagged = [], [0.0], False
        word = at = 0
        for end, (label, length) in automaton.iter(joined):
            start = end - length
            if start >= at:
                word += joined.count(" ", at, start)
            else:
                word -= joined.count(" ", start, at)
            at = start
            if label:
                notices.append({"label": label, "word": word})
                scores.append(terms_of(label))
            tagged = tagged or not label
        tags: list[str] = []
        if tagged:
            for m in TAG.finditer(data.decode("utf-8", "replace").lower()):
                score, labels = evaluate(m[1])
                scores.append(score)
                tags += labels
        return len(words), notices, sorted(set(tags)), max(scores)

    return scan


def find_licenses(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep``, ``n_words``, ``notices`` (label and first word of each phrase found, words
    counted from 0), ``tags`` (licences in tagged expressions) and ``score``."""
    notice = T.StructType([T.StructField("label", T.StringType()), T.StructField("word", T.LongType())])
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("notices", T.ArrayType(notice)),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("score", T.DoubleType()),
    ]
    phrases = BASE_PHRASES | OTHER_PHRASES
    return map_texts(docs, text, lambda: _scanner(phrases), fields, keep)


def license_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the places of the three most common notices, all labels and the score."""
    base = F.filter("notices", lambda n: n["label"].isin(*BASE_PHRASES.values()))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (
        find_licenses(docs, [doc_id], text)
        .withColumn("base", base)
        .select(
            column(doc_id),
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.word").alias("first_word"),
            F.array_max("base.word").alias("last_word"),
            listed(F.col("base.label")).alias("base_labels"),
            listed(F.concat("notices.label", "tags")).alias("labels"),
            "score",
        )
    )
