"""Exact search for the vectors with the largest inner products, by vector approximation.

Vectors are kept in blocks. Each block holds its vectors twice: as cells, one small number a
component, and exactly. A search scans the cells first. They bound each inner product from
both sides, so most vectors are ruled out without reading them. The others are read exactly,
the best bound first, until no bound left can reach the k-th best score. The result is that
of comparing everything.

Every block of queries meets every block of vectors, and Spark merges the best of each pair.

Vectors that are null, or hold a null, NaN or infinite component, take no part. So do rows
without an id. Blocks with huge components are compared without cells, in whole numbers of any
length; scores beyond 64 bits count as the largest or smallest such number. Shorter vectors count as if zeros followed. Rows that repeat an id are
found each, but as a query the id is asked once. An empty table gives an empty result, and
other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import texts

SCALE = 64
CELLS = 32
_LARGEST = float(2**25)  # of a scaled component; sums of products of larger ones may not fit 64 bits
_SCORES = 2**63 - 1
_QUERIES_AT_ONCE = 64
_READ_AT_ONCE = 256
_BLOCK = "ids array<long>, width int, low long, step long, cells binary, exact binary, huge boolean"


def _pack_blocks(scale: int, cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch.column(0), batch.column(1)
            sizes = np.asarray(vectors.value_lengths())
            width = max(1, int(sizes.max()))
            exact = np.zeros((len(sizes), width))
            most = np.finfo(np.float64).max / scale
            exact[np.arange(width) < sizes[:, None]] = np.floor(scale * np.clip(np.asarray(vectors.flatten()).astype(np.float64), -most, most))
            huge = bool((np.abs(exact) >= _LARGEST).any())
            small = np.zeros((len(sizes), width), np.int32) if huge else exact.astype(np.int32)
            low, high = int(small.min()), int(small.max())
            step = (high - low) // cells + 1
            kept = exact if huge else small
            block = [ids.to_pylist()], [width], [low], [step], [((small - low) // step).astype(np.uint8).tobytes()], [kept.tobytes()], [huge]
            kinds = pa.list_(pa.int64()), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.bool_()
            names = ["ids", "width", "low", "step", "cells", "exact", "huge"]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(block, kinds)], names=names)

    return run


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """The rows with an id and a vector of finite components."""
    finite = F.forall(texts.column(embedding), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.filter(texts.column(vec_id).isNotNull() & texts.column(embedding).isNotNull() & finite)


def vector_blocks(vectors: DataFrame, vec_id: str, embedding: str, scale: int = SCALE, cells: int = CELLS) -> DataFrame:
    """Blocks of vectors, each component ``x`` as floor(``scale`` * x), and their cells."""
    good = usable(vectors, vec_id, embedding)
    both = good.select(texts.column(vec_id).cast("long"), texts.column(embedding).cast("array<double>"))
    return both.mapInArrow(_pack_blocks(scale, cells), _BLOCK)


def best_in_block(query: np.ndarray, query_id: int, middle: np.ndarray, off: float, ids: np.ndarray, exact: np.ndarray, k: int):
    """The ``k`` best of a block for one query: scores and ids, ties to the smaller id.

    ``middle`` has the inner products with the middles of the cells; the true ones are at
    most ``off`` away.
    """
    others = ids != query_id
    middle = np.where(others, middle, -np.inf)
    if others.sum() > k:
        sure = np.partition(middle, -k)[-k] - off
        near = np.flatnonzero(middle + off >= sure)
    else:
        near = np.flatnonzero(others)
    near = near[np.argsort(-middle[near], kind="stable")]
    scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(near), _READ_AT_ONCE):
        if len(scores) == k and middle[near[at]] + off < scores[-1]:
            break
        read = near[at : at + _READ_AT_ONCE]
        if exact.dtype == object or query.dtype == object:
            products = [sum(int(a) * int(b) for a, b in zip(vector, query)) for vector in exact[read]]
            products = np.array([max(-_SCORES - 1, min(_SCORES, p)) for p in products], np.int64)
        else:
            products = exact[read].astype(np.int64) @ query
        scores, found = np.append(scores, products), np.append(found, ids[read])
        best = np.lexsort((found, ~scores))[:k]  # ~ reverses the order of all 64-bit numbers
        scores, found = scores[best], found[best]
    return scores, found


def _search_pairs(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda name: batch.column(name)[row].as_py()
                held = lambda of: np.frombuffer(value(f"{of}exact"), "<f8" if value(f"{of}huge") else "<i4").reshape(-1, value(f"{of}width"))
                queries, exact = held("q_"), held("")
                width = min(queries.shape[1], exact.shape[1])  # what goes beyond meets zeros
                huge = value("q_huge") or value("huge")
                kind = object if huge else np.int64
                queries, exact = queries[:, :width].astype(kind), exact[:, :width].astype(kind if huge else np.int32)
                cells = np.frombuffer(value("cells"), np.uint8).reshape(len(exact), -1)[:, :width]
                half = (value("step") - 1) / 2
                middles = cells * float(value("step")) + (value("low") + half)
                ids, query_ids = (np.asarray(batch.column(n)[row].values) for n in ("ids", "q_ids"))
                out: list[tuple[int, int, int]] = []
                for at in range(0, len(queries), _QUERIES_AT_ONCE):
                    some = queries[at : at + _QUERIES_AT_ONCE]
                    bounds = np.zeros((len(some), len(exact))) if huge else some.astype(np.float64) @ middles.T
                    for i, query in enumerate(some):
                        off = np.inf if huge else half * float(np.abs(query).sum()) + 1e-6 * (1 + float(np.abs(bounds[i]).max()))
                        asked = int(query_ids[at + i])
                        out += ((asked, int(v), int(s)) for s, v in zip(*best_in_block(query, asked, bounds[i], off, ids, exact, k)))
                columns = [pa.array([r[j] for r in out], pa.int64()) for j in range(3)]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return run


def nearest(
    vectors: DataFrame,
    asked: Column,
    k: int = 20,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    scale: int = SCALE,
    cells: int = CELLS,
) -> DataFrame:
    """For each row where ``asked`` holds, the ``k`` other rows with the highest scores:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller id."""
    queries = vector_blocks(usable(vectors, vec_id, embedding).filter(asked).dropDuplicates([vec_id]), vec_id, embedding, scale, cells)
    queries = queries.select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "width", "exact", "huge")])
    # Blocks of a stated query set against blocks of all rows: the pairs are the work itself.
    pairs = vector_blocks(vectors, vec_id, embedding, scale, cells).crossJoin(queries)
    found = pairs.mapInArrow(_search_pairs(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
