"""Finding credentials in texts: known shapes, and strings too random to be words.

Three kinds have a known shape: an assignment to a name such as ``password`` or
``api_key``, an access key id, and a long run of hexadecimal digits. Besides these, every
unbroken string of key characters is measured with a sliding window. The Shannon entropy of
the window's characters tells random keys from words and numbers. It is kept up to date by
counts as the window moves, so a string of any length is read once. Hexadecimal strings
have fewer characters to choose from, so they have a lower threshold. Strings on the
allow-list (plain words, numbers, UUIDs) are never reported by their entropy. A placeholder
word such as ``example`` excuses only its own part of a string, up to the next separator; what
stands before and after it is measured like any other string.

Spans count code points, the end exclusive. Null texts count as empty and have no spans.
Repeated rows stay repeated, and columns other than the text do not matter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.texts import column, map_texts

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
# In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Bits a character that a window must reach, by character class. A random window of 20
# has about 3.3 bits from 16 characters and 4.1 from 64; words have about 3.5.
MIN_BITS = {"hex": 3.0, "base64": 3.85}
ALLOWED = (
    r"[A-Za-z]?[a-z/_=-]+|[A-Z/_=-]+"  # words in one case, paths and rules
    # Names of joined words. Possessive, or long words would be split in every possible way.
    r"|([A-Z]?[a-z]++[/_=-]*+|[A-Z]++[/_=-]++)++[0-9]{0,4}"
    r"|[0-9+/_=-]+"  # numbers and dates
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
)
PART = r"[^+/_=-]+[+/_=-]?"
PLACEHOLDER = r"(?i:example|placeholder|your[_-])"

SPAN = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
)


def random_spans(string: str, window: int = WINDOW, min_bits: float = MIN_BITS["base64"]) -> Iterator[tuple[int, int]]:
    """The parts of a string covered by windows of at least ``min_bits`` a character.

    The entropy of a window is log2(w) less the sum of c * log2(c) over its character
    counts, divided by w; a step of the window changes two counts.
    """
    weight = [c * math.log2(c) if c else 0.0 for c in range(window + 1)]
    most = window * (math.log2(window) - min_bits) + 1e-9
    counts: Counter[str] = Counter()
    total, start, end = 0.0, -1, -1
    for i, char in enumerate(string):
        if i >= window:
            old = string[i - window]
            total += weight[counts[old] - 1] - weight[counts[old]]
            counts[old] -= 1
        total += weight[counts[char] + 1] - weight[counts[char]]
        counts[char] += 1
        if i >= window - 1 and total <= most:
            if i - window + 1 > end:
                if end > 0:
                    yield start, end
                start = i - window + 1
            end = i + 1
    if end > 0:
        yield start, end


def measured_parts(string: str) -> Iterator[tuple[int, int]]:
    """The stretches of a string between its placeholders, those too short for a window left out."""
    start, placeholder = 0, re.compile(PLACEHOLDER)
    if placeholder.search(string):
        for part in re.finditer(PART, string):
            if placeholder.search(part[0]):
                if part.start() - 1 - start >= WINDOW:
                    yield start, part.start() - 1
                start = part.end()
    if len(string) - start >= WINDOW:
        yield start, len(string)


def scanner() -> Callable[[str], list[tuple[int, int, int]]]:
    """A function from a text to its secrets: (start, number of the kind, end), in order."""
    assign, access = re.compile(ASSIGN, re.IGNORECASE | re.ASCII), re.compile(ACCESS)
    hexes, candidate, allowed = re.compile(HEX), re.compile(CANDIDATE), re.compile(ALLOWED)
    all_hex = re.compile(r"[0-9a-f]+|[0-9A-F]+")

    def scan(text: str) -> list[tuple[int, int, int]]:
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in access.finditer(text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in hexes.finditer(text)]
        for m in candidate.finditer(text):
            if allowed.fullmatch(m[0]):
                continue
            for start, end in measured_parts(m[0]):
                part, at = m[0][start:end], m.start() + start
                if not allowed.fullmatch(part):
                    bits = MIN_BITS["hex" if all_hex.fullmatch(part) else "base64"]
                    found += [(at + a, 3, at + b) for a, b in random_spans(part, WINDOW, bits)]
        return sorted(found)

    return scan


def find_secrets(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` and ``secrets``: an array of (kind, start, end), by start and then kind."""

    def prepare():
        scan = scanner()
        return lambda data: (
            [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scan(data.decode("utf-8", "replace"))],
        )

    return map_texts(docs, text, prepare, [T.StructField("secrets", T.ArrayType(SPAN))], keep)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``.

    Spans that touch or overlap become one mark. Texts without a secret, and null ones,
    stay as they are.
    """

    def prepare():
        scan = scanner()

        def redact(data: bytes):
            whole = data.decode("utf-8", "replace")
            parts, done = [], -1
            for start, _, end in scan(whole):
                if start > done:
                    parts += [whole[max(done, 0) : start], mark]
                done = max(done, end)
            return ("".join(parts) + whole[max(done, 0) :],)

        return redact

    redacted = map_texts(docs, text, prepare, [T.StructField(text, T.StringType())], docs.columns, skip_nulls=True)
    return redacted.select(*[column(c) for c in docs.columns])


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, how many secrets of each known shape it has, and where they all are."""
    found = find_secrets(docs, [doc_id], text)
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    shaped = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        column(doc_id),
        *[of(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_listed(shaped).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
