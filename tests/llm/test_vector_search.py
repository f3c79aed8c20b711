"""Exact nearest vectors, against comparing every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def everything(rows, asked, k):
    vectors = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, _ in rows
               if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in {i: v for i, v in vectors if asked(i)}.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale_of", [0.12, 40.0])
def test_same_as_comparing_everything(spark, scale_of):
    rng = random.Random(9)
    vector = lambda: [rng.gauss(0, scale_of) for _ in range(16)]
    rows = [(i, vector(), 0) for i in range(900)]
    rows += [(i, rows[5][1], 1) for i in range(900, 1000)]  # many ties
    rows += [(1001, None, 0), (1002, [None] * 16, 0), (1020, [math.nan] * 16, 0), (1040, [math.inf] + [0.0] * 15, 0),
             (1060, [], 0), (1080, vector()[:5], 0), (None, vector(), 0), (7, vector(), 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = vector_search.nearest(df, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == everything(rows, lambda i: i % 20 == 0, 20)


def test_huge_components_take_part(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([1.0, -1.0]) * rng.choice([0.5, 3.0, 600_000.0, 2.0**22]) for _ in range(4)], 0) for i in range(60)]
    rows += [(20, None, 0), (20, [math.nan], 0)]  # beside a good vector of this id
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = vector_search.nearest(df, F.col("vec_id") % 20 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == everything(rows, lambda i: i % 20 == 0, 7)
    extreme = spark.createDataFrame([(0, [3e38, 3e38], 0), (1, [3e38, 1.0], 0), (2, [-3e38, 0.0], 0)], SCHEMA)
    scores = [r["score"] for r in vector_search.nearest(extreme, F.col("vec_id") == 0).sort("rank").collect()]
    assert scores == [2**63 - 1, -(2**63)]


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0], 0), (1, [2.0], 0), (2, [-1.0], 0)], SCHEMA)
    assert list(map(tuple, vector_search.nearest(df, F.col("vec_id") == 0).sort("rank").collect())) == [(0, 1, 1, 8192), (0, 2, 2, -4096)]
    assert vector_search.nearest(df.limit(0), F.col("vec_id") == 0).collect() == []
