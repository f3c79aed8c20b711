"""Byte-level BPE: texts to token ids and back to the same bytes.

Encoding uses the tiktoken library with a local rank file. The file is read once, where
the job starts, and its contents (a fixed vocabulary) travel with the tasks. Long texts
are encoded piece by piece. A piece ends between a letter, digit or mark and a following
space or line break. The split pattern never matches across such a place, and never looks
back over it, so the ids are those of the whole text.

Null texts count as empty and have no ids. Malformed UTF-8 reads as U+FFFD. Repeated rows
stay repeated; other columns do not matter.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.texts import column, map_texts

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 50_000
_SAFE_END = re.compile(r"(?<=[!-~])(?=[ \n])")


def read_ranks(path: str) -> bytes:
    """The contents of a rank file (one base64 token and its rank a line)."""
    with open(path, "rb") as f:
        return f.read()


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """An encoding without special tokens from a rank file's contents."""
    lines = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines},
        special_tokens={},
    )


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at places no match of the split pattern crosses.

    Each piece has at least ``piece_chars`` characters, but for the last; one without a
    safe place stays whole.
    """
    start = 0
    while len(text) - start > piece_chars:
        cut = _SAFE_END.search(text, start + piece_chars)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(docs: DataFrame, ranks: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` and ``token_ids``, the ids of each whole text."""

    def prepare():
        encoding = load_encoding(ranks)

        def ids(data: bytes):
            pieces = safe_pieces(data.decode("utf-8", "replace"))
            return (np.concatenate([np.array(encoding.encode_ordinary(p), dtype=np.int32) for p in pieces]),)

        return ids

    return map_texts(docs, text, prepare, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], keep)


def decode(encoded: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its token ids stand for.

    Null id lists decode to no bytes; ids outside the vocabulary fail the job.
    """
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = T.StructType([encoded.schema[c] for c in kept] + [T.StructField("decoded", T.BinaryType())])
    at = kept.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in batches:
            lists = batch.column(at)
            texts = [
                encoding.decode_bytes(lists[i].values.to_pylist()) if lists[i].is_valid else b""
                for i in range(batch.num_rows)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=schema.names)

    return encoded.select(*[column(c) for c in kept]).mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, its token count and digests of its ids and of the decoded text.

    The digests let two runs, or the text before and after, be compared without storing
    the tokens: ``ids_sha256`` is over the decimal ids joined by spaces.
    """
    both = decode(encode(docs, ranks, [doc_id], text), ranks)
    return both.select(
        column(doc_id),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
