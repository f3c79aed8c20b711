"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters. An agenda holds every pair of neighbours that form a
piece of the vocabulary, the best score first and the leftmost of equal ones. The first pair
is merged, its new neighbours enter the agenda, and so on until no pair is left. Characters
without a piece become one id for each of their bytes.

No piece of such a vocabulary goes on beyond the end of a word, so words are merged one by
one and each different word once a task. As the texts of an Arrow batch bring new words, their ids
are compared with those of the sentencepiece library, and a difference fails the job. The library
also normalises texts and decodes ids.

The model file is read once, where the job starts, and travels with the tasks.

Null texts count as empty, which gives the begin and end ids alone. Malformed UTF-8 reads as
U+FFFD. Repeated rows stay repeated; other columns do not matter.
"""

from __future__ import annotations

import re
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.texts import map_texts

SPACE = "▁"  # stands for a space in pieces
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_CHARS_KEPT = 8_000_000  # in words that a task remembers, about
_SHORT = 100  # characters; in short words it is faster to look through the agenda than to sort it


def read_model(path: str) -> bytes:
    """The contents of a model file."""
    with open(path, "rb") as f:
        return f.read()


def merge_short(text: str, scores: dict[str, float]) -> list[str]:
    """Like ``merge_pairs``, with the agenda as a plain list of the score at each place."""
    symbols, none = list(text), float("-inf")
    agenda = [scores.get(a + b, none) for a, b in zip(text, text[1:])]
    while agenda and (best := max(agenda)) > none:
        i = agenda.index(best)
        symbols[i] += symbols.pop(i + 1)
        del agenda[i]
        if i:
            agenda[i - 1] = scores.get(symbols[i - 1] + symbols[i], none)
        if i < len(agenda):
            agenda[i] = scores.get(symbols[i] + symbols[i + 1], none)
    return symbols


def merge_pairs(text: str, scores: dict[str, float]) -> list[str]:
    """The pieces of a text after merging pairs of neighbours in the order of their scores."""
    symbols: list[str | None] = list(text)
    end = len(symbols)
    before, after = list(range(-1, end)), list(range(1, end + 1))
    agenda = [(-scores[a + b], i, a + b) for i, (a, b) in enumerate(zip(text, text[1:])) if a + b in scores]
    heapify(agenda)
    while agenda:
        _, left, pair = heappop(agenda)
        right = after[left]
        if symbols[left] is None or right == end or symbols[left] + symbols[right] != pair:
            continue  # one of the two was merged with another neighbour
        symbols[left], symbols[right] = pair, None
        after[left] = after[right]
        before[after[right]] = left
        for a, b in ((before[left], left), (left, after[left])):
            if a >= 0 and b < end and symbols[a] + symbols[b] in scores:
                heappush(agenda, (-scores[symbols[a] + symbols[b]], a, symbols[a] + symbols[b]))
    return [s for s in symbols if s is not None]


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<i4").tobytes()


class TextEncoder:
    """The ids of texts, as little-endian 32-bit integers, by a model's pieces and scores."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor):
        special = lambda i: library.is_byte(i) or library.is_control(i) or library.is_unknown(i)
        pieces = {library.id_to_piece(i): i for i in range(library.get_piece_size()) if not special(i)}
        self.library = library
        self.scores = {piece: library.get_score(i) for piece, i in pieces.items()}
        self.ids = {piece: _packed([i]) for piece, i in pieces.items()}
        self.of_byte = [_packed([library.piece_to_id(f"<0x{b:02X}>")]) for b in range(256)]
        self.ends = _packed([library.bos_id()]), _packed([library.eos_id()])
        self.known = {a: library.encode_as_numpy(a).tobytes() for a in ("", "a")}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("this model has pieces of several words")
        self.words: dict[str, bytes] = {}
        self.chars = 0

    def _merge(self, word: str) -> bytes:
        pieces = (merge_short if len(word) <= _SHORT else merge_pairs)(word, self.scores)
        return b"".join([self.ids.get(p) or b"".join([self.of_byte[b] for b in p.encode()]) for p in pieces])

    def _learn(self, words: list[str]) -> None:
        self.words.update((w, self._merge(w)) for w in words)
        self.chars += sum(map(len, words))
        # Words that begin with a space are compared in one text, but spaces alone would join the next.
        apart = [w for w in words if w[0] != SPACE or w[-1] == SPACE]
        for group in ([w for w in words if w[0] == SPACE != w[-1]], *([w] for w in apart)):
            text = "".join(group)
            before = "a" if text[:1] == SPACE else ""  # else the library adds a space of its own
            found = self.known[before] + b"".join([self.words[w] for w in group])
            if self.library.encode_as_numpy(before + text).tobytes() != found:
                raise ValueError("this model does not merge its pieces by score alone")

    def __call__(self, text: bytes) -> np.ndarray:
        words = _WORD.findall(self.library.normalize(text.decode("utf-8", "replace")))
        if self.chars > _CHARS_KEPT:
            self.words, self.chars = {}, 0
        if new := list(set(words).difference(self.words)):
            self._learn(new)
        return np.frombuffer(b"".join([self.ends[0], *[self.words[w] for w in words], self.ends[1]]), "<i4")


def encode(docs: DataFrame, model: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` and ``token_ids``, the ids of each whole text between begin and end ids."""

    def prepare():
        ids = TextEncoder(sentencepiece.SentencePieceProcessor(model_proto=model))
        return lambda data: (ids(data),)

    return map_texts(docs, text, prepare, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], keep)


def decode(encoded: DataFrame, model: bytes, keep: list[str], ids: str = "token_ids") -> DataFrame:
    """``keep`` and ``decoded``, the text that the token ids of each row stand for.

    Null id lists decode to an empty text; ids outside the vocabulary fail the job.
    """

    def prepare():
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda _, held: (library.decode(held.tolist()) if held is not None else "",)

    plain = encoded.withColumn("\u0000no text", F.lit(""))
    return map_texts(plain, "\u0000no text", prepare, [T.StructField("decoded", T.StringType())], keep, also=[ids])


def piece_digests(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, its token count and digests of its ids and of the text decoded from them.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers. Both ways run in
    one pass, so the ids themselves never leave the task.
    """

    def prepare():
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = TextEncoder(library)

        def digests(data: bytes):
            found = ids(data)
            decoded = library.decode(found.tolist()).encode("utf-8", "replace")
            return len(found), sha256(found.tobytes()).hexdigest(), sha256(decoded).hexdigest()

        return digests

    fields = [T.StructField("n_tokens", T.LongType())]
    fields += [T.StructField(n, T.StringType()) for n in ("ids_sha256", "decoded_sha256")]
    return map_texts(docs, text, prepare, fields, [doc_id])
