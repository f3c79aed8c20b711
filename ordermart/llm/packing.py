"""Packing documents into as few token sequences of a fixed length as possible.

Documents are tokenised, cut only where they are longer than a sequence, and the pieces are
packed. Which pieces share a sequence depends on their lengths alone, so the plan is made
from the number of pieces of each length: a table with as many rows as a sequence has tokens,
however many documents there are. Spark then numbers the pieces of each length and looks up
their places.

The plan is found by bin completion, a branch-and-bound search. It takes the longest piece
left and lists the fillings for the rest of its sequence that waste least. A filling is
dominated, and left out, if a longer piece could replace one of its pieces. A branch ends when
its sequences and the least number for what is left cannot beat the best plan. That is at first
the best-fit plan, so the result is never worse. ``MAX_STEPS`` bounds the search, not the data.

Defined results for odd rows: a null text counts as empty and is the closing token alone.
Repeated rows are packed each. An empty table gives an empty result. Other columns do not
matter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ordermart.llm.texts import column, map_texts
from ordermart.operators.common import materialize

SEQUENCE_TOKENS = 2048
CLOSING_TOKEN = 0
MAX_STEPS = 4_000
_FILLINGS = 2
_TRIES = 400
_WORDS_HELD = 800_000
_LONG_WORD = 60

# A number of sequences filled alike, and how many pieces of each length one of them has.
Filling = tuple[int, dict[int, int]]


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers; a word is tokenised once.

    The vocabulary has small letters alone, drops white space, and no token spans it, so the
    ids of a text are those of its words in lower case. New words are tokenised together. A
    word of letters ends with its first token that the vocabulary marks as an end; between
    others a mark is set. A full stop or comma after letters is a word of its own.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        known = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(known.values()) + 1, dtype=bool)
        self.ends[[i for token, i in known.items() if token.endswith("</w>")]] = True
        self.mark = "\x01"
        (self.mark_id,) = self._ids(self.mark)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()]
        ids = self._ids(" ".join(letters))
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) == len(letters):
            data, starts = ids.tobytes(), [0, *ends.tolist()]
            self.update((w, data[4 * a : 4 * b]) for w, a, b in zip(letters, starts, starts[1:]))
            words = [w for w in words if not w.isalpha()]
        plain = [w for w in words if self.mark not in w]
        ids = self._ids(f" {self.mark} ".join(plain))
        parts = np.split(ids, np.flatnonzero(ids == self.mark_id))
        self.update(zip(plain, (p[i > 0 :].tobytes() for i, p in enumerate(parts))))
        self.update((w, self._ids(w).tobytes()) for w in words if self.mark in w)

    def text_ids(self, text: bytes) -> bytes:
        words = text.lower().decode("utf-8", "replace").replace("\n", " ").split(" ")
        new = {w for w in words if w not in self}
        if new:
            if len(self) + len(new) > _WORDS_HELD:
                self.clear()
                new = set(words)
            stopped = [w for w in new if w[-1:] in (".", ",") and w[:-1].isalpha()]
            parts = new.difference(stopped).union(w[:-1] for w in stopped).union(".,")
            self._learn([w for w in parts if w not in self])
            self.update((w, self[w[:-1]] + self[w[-1]]) for w in stopped)
        found = b"".join(map(self.__getitem__, words))
        for word in new:
            if len(word) > _LONG_WORD:
                del self[word]
        return found


def token_pieces(docs: DataFrame, vocabulary: str, keep: list[str], text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's tokens and a closing token, in pieces of at most ``size``: ``keep``,
    ``piece``, ``start``, ``length`` and ``ids_crc32``, a checksum of the ids."""

    def prepare():
        words = WordIds(vocabulary)
        closing = np.array([CLOSING_TOKEN], dtype="<u4").tobytes()

        def cut(data: bytes):
            ids = words.text_ids(data) + closing
            parts = [ids[i : i + 4 * size] for i in range(0, len(ids), 4 * size)]
            return [len(p) // 4 for p in parts], [zlib.crc32(p) for p in parts]

        return cut

    lists = [T.StructField(n, T.ArrayType(T.LongType())) for n in ("lengths", "checksums")]
    pieces = map_texts(docs, text, prepare, lists, keep)
    each = F.posexplode(F.arrays_zip("lengths", "checksums")).alias("piece", "of")
    return pieces.select(*[column(c) for c in keep], each).select(
        *[column(c) for c in keep],
        "piece",
        (F.col("piece").cast("long") * size).alias("start"),
        F.col("of.lengths").alias("length"),
        F.col("of.checksums").alias("ids_crc32"),
    )


def best_fit(counts: np.ndarray) -> list[Filling]:
    """Longest pieces first, each into the fullest sequence that has room for it."""
    size = len(counts) - 1
    rooms: dict[int, list[Filling]] = {}
    for length in range(size, 0, -1):
        left = int(counts[length])
        for room in sorted(r for r in rooms if r >= length):
            groups, kept = rooms.pop(room), []
            for times, held in groups:
                fit = room // length
                full, rest = (times, 0) if left >= times * fit else divmod(left, fit)
                for n, more in ((full, fit), (1 if rest else 0, rest)):
                    if n:
                        rooms.setdefault(room - more * length, []).append((n, {**held, length: more}))
                        left -= n * more
                if times > full + (rest > 0):
                    kept.append((times - full - (rest > 0), held))
            if kept:
                rooms.setdefault(room, []).extend(kept)
            if not left:
                break
        fit = size // length
        for n, more in ((left // fit, fit), (1 if left % fit else 0, left % fit)):
            if n:
                rooms.setdefault(size - more * length, []).append((n, {length: more}))
    return [group for groups in rooms.values() for group in groups]


def least_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no packing can go below."""
    size = len(counts) - 1
    return max(-(-int(counts @ np.arange(size + 1)) // size), int(counts[size // 2 + 1 :].sum()))


def fillings(counts: np.ndarray, room: int) -> list[dict[int, int]]:
    """Up to two undominated fillings for ``room``, the one that wastes least first.

    Lengths are tried from the longest that fits. A choice skips a longer piece only to
    waste less, so what is dominated never comes first.
    """
    lengths = np.flatnonzero(counts[: room + 1])[::-1]
    lengths = lengths[lengths > 0].tolist()
    found: list[tuple[int, dict[int, int]]] = []
    tries = 0

    def fill(at: int, left: int, held: dict[int, int]) -> bool:
        """True when the search can stop: enough fillings waste nothing."""
        nonlocal tries
        tries += 1
        i = at
        while i < len(lengths) and (lengths[i] > left or held.get(lengths[i], 0) >= counts[lengths[i]]):
            i += 1
        if i == len(lengths):
            if all(held != h for _, h in found):
                found.append((left, dict(held)))
            return sum(waste == 0 for waste, _ in found) >= _FILLINGS
        for j in range(i, min(len(lengths), i + 8)):
            length = lengths[j]
            if length > left or held.get(length, 0) >= counts[length]:
                continue
            held[length] = held.get(length, 0) + 1
            done = fill(j, left - length, held)
            held[length] -= 1
            if not held[length]:
                del held[length]
            if done or tries >= _TRIES:
                return True
        return False

    fill(0, room, {})
    return [held for _, held in sorted(found, key=lambda f: f[0])[:_FILLINGS]]


def plan(counts: np.ndarray, max_steps: int = MAX_STEPS) -> list[Filling]:
    """Fillings that use up ``counts`` pieces of each length, in few sequences."""
    best = best_fit(counts)
    fewest, least = sum(times for times, _ in best), least_sequences(counts)
    waiting = [(counts.astype(np.int64), 0, None)]
    for _ in range(max_steps):
        if not waiting or fewest == least:
            break
        left, used, path = waiting.pop()
        if not left.any():
            if used < fewest:
                fewest, best = used, []
                while path:
                    path, filling = path
                    best.append(filling)
            continue
        if used + least_sequences(left) >= fewest:
            continue
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        options = fillings(left, len(left) - 1 - longest)
        left[longest] += 1
        for held in reversed(options):
            whole = {**held, longest: held.get(longest, 0) + 1}
            times = min(int(left[length]) // n for length, n in whole.items())
            after = left.copy()
            for length, n in whole.items():
                after[length] -= n * times
            waiting.append((after, used + times, (path, (times, whole))))
    return best


def _places(best: list[Filling], size: int) -> np.ndarray:
    """Where the pieces of each length go, by their number within the length: rows of
    length, first number, pieces in a sequence, first sequence and first offset."""
    rows, taken, sequence = [], np.zeros(size + 1, dtype=np.int64), 0
    for times, held in best:
        offset = 0
        for length, n in held.items():
            rows.append((length, taken[length], n, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, max_steps: int = MAX_STEPS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, by their ``length`` (1 to ``size``)."""
    pieces = materialize(pieces.withColumn("\u0000part", F.spark_partition_id()).withColumn("\u0000row", F.monotonically_increasing_id()))
    by_part = pieces.groupBy("\u0000part", "length").count()
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = n
    places = _places(plan(counts, max_steps), size)
    # Pieces of one length are numbered part by part, so a frequent length stays spread out.
    before = Window.partitionBy("length").orderBy("\u0000part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("\u0000part", "length").orderBy("\u0000row")
    first = by_part.withColumn("\u0000first", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    numbered = pieces.withColumn("\u0000n", F.row_number().over(within) - 1).join(first, ["\u0000part", "length"])
    kept = [c for c in pieces.columns if c[0] != "\u0000" and c not in ("sequence_id", "offset")]
    schema = T.StructType([pieces.schema[c] for c in kept] + [T.StructField(n, T.LongType()) for n in ("sequence_id", "offset")])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, number = (np.asarray(batch.column(i)).astype(np.int64) for i in (-2, -1))
            row = places[np.searchsorted(starts, (length << 48) + number, side="right") - 1]
            sequence, place_in = np.divmod(number - row[:, 1], row[:, 2])
            made = [pa.array(row[:, 3] + sequence), pa.array(row[:, 4] + place_in * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *made], names=schema.names)

    return numbered.select(
        *[column(c) for c in kept], F.col("length").alias("\u0000length"), (F.col("\u0000first") + F.col("\u0000n")).alias("\u0000number")
    ).mapInArrow(place, schema)


def packed_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece of each document: its tokens' place in the packed sequences."""
    return pack(token_pieces(docs, vocabulary, [doc_id], text, size), size)
