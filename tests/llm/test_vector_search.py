"""Exact neighbours against all pairs, over several shards."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendmart.llm import vector_search
from trendmart.llm.vector_search import KdTree, parts, top_k

SCHEMA = "vec_id long, embedding array<float>"


def all_pairs(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    best = {}
    for q in (i for i in whole if i % 50 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        best |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return best


@pytest.mark.parametrize("shard_rows", [64, 4096])
def test_equals_all_pairs(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 4)
    chosen = random.Random(1)
    centres = [[chosen.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [0.125 * round(8 * (c + chosen.gauss(0, 0.2))) for c in centres[i % 5]]) for i in range(700)]  # coarse, so with ties
    rows += [(1000 + 50 * i, [1.0, 2.0]) for i in range(3)] + [(2000, [3e30, -2.0, 1.0]), (2001, [1.0, 1.0, 1.0])]
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()}
    want = all_pairs(rows, 5)
    assert {k: (i, min(s, 2**63 - 1)) for k, (i, s) in want.items()} == got


def test_odd_rows_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("own"))
    assert [tuple(r) for r in top_k(frame, F.col("vec_id") % 50 == 0).collect()] == [(0, 1, 1, 65536)]
    assert top_k(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_large_and_small_vectors_multiply_exactly(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 1)
    rows = [(0, [float(2**30 + 128), 1.0]), (1, [3.0, 0.00390625]), (2, [3.0, 0.0]), (0, [float(2**30 + 128), 1.0])]
    got = [tuple(r) for r in top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()]
    big = 256 * (2**30 + 128) * 768
    assert sorted(got) == [(0, 1, 1, big + 256), (0, 2, 2, big)]


@pytest.mark.parametrize("n", [10_000, 600_000, 3_000_000])
def test_vectors_sent_grow_no_faster_than_the_table(n):
    shards, blocks = parts(n, 64 * n, n // 50, 64 * n // 50)
    assert n * blocks + n // 50 * shards <= 3 * n
    assert 64 * n / shards <= vector_search.GROUP_VALUES


def test_many_queries_share_one_search_of_a_tree():
    chosen = np.random.default_rng(3)
    points = np.floor(chosen.normal(0, 4, (3000, 5)))  # coarse, so with ties
    ids = chosen.permutation(3000)
    found = KdTree(ids, points).search(ids[:400], points[:400], np.full(400, -np.inf), 5)
    got = sorted(zip(*(part.tolist() for part in found)))
    want = [(q, i, s) for q, x in zip(ids[:400].tolist(), points[:400])
            for s, i in sorted(((s, i) for s, i in zip((points @ x).tolist(), ids.tolist()) if i != q), key=lambda h: (-h[0], h[1]))[:5]]
    assert got == sorted(want)
