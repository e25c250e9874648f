"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are dealt into shards, and each shard is cut by median splits into
boxes that fit their points tightly.  No point of a box can score higher
against a query than the box's best corner, so a box is skipped by all queries
whose k-th best score so far is above that bound.  The others are compared with
its points by one matrix product.

Each query first searches one shard.  The k-th score found there starts its
search of all other shards, which can then skip most boxes of data that has
clusters.

A shard meets many queries at a time, so vectors are sent once for every
``BLOCK_QUERIES`` queries, and queries once for every shard.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.llm.stored import stored

SCALE = 256
SHARD_ROWS = 4096  # smaller shards are not worth a task
SPREAD = 64  # shards beyond this number are made only when their vectors would exceed GROUP_VALUES
BLOCK_QUERIES = 65536
GROUP_VALUES = 2**22  # components of the vectors or queries that a task holds at once
CHUNK_QUERIES = 2048  # queries that share a matrix product
LEAF_ROWS = 128
LONG = np.iinfo(np.int64)

HITS = "query_id long, vec_id long, score long"


def _integers(vectors: pd.Series) -> np.ndarray:
    """floor(SCALE * x) of each component: floats where all products are exact, else Python integers."""
    scaled = np.floor(np.array([np.asarray(v, np.float64) for v in vectors]) * SCALE)
    if scaled.size and np.abs(scaled).max() ** 2 * scaled.shape[1] >= 2**50:
        return _whole(scaled)
    return scaled


def _whole(values: np.ndarray) -> np.ndarray:
    """The same whole numbers as Python integers."""
    return np.array([[int(x) for x in row] for row in values], object)


class KdTree:
    """Boxes in the order of their making: bounds, children, and the rows of the leaves."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.rows, self.low, self.high, self.children = [], [], [], []
        self.ids, self.points = ids, points
        self._split(np.arange(len(ids)))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _split(self, rows: np.ndarray) -> int:
        node, inside = len(self.rows), self.points[rows]
        low, high = inside.min(0), inside.max(0)
        self.low.append(low)
        self.high.append(high)
        self.rows.append(rows)
        self.children.append(())
        if len(rows) > LEAF_ROWS and (high > low).any():
            widest = int(np.argmax(high - low))
            order = np.argsort(inside[:, widest], kind="stable")
            middle = len(rows) // 2
            self.rows[node] = rows[:0]
            self.children[node] = (self._split(rows[order[:middle]]), self._split(rows[order[middle:]]))
        return node

    def search(self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row id and score of each query's k best rows that reach its floor; ties go to smaller ids."""
        positive = np.maximum(queries, 0)
        bounds = positive @ self.high.T + (queries - positive) @ self.low.T
        floors = floors.copy()
        scores = np.full((len(ids), k), -math.inf, queries.dtype)  # the best so far, in order
        found = np.full((len(ids), k), LONG.max)
        boxes = [0]
        while boxes:
            node = boxes.pop()
            near = np.flatnonzero(bounds[:, node] >= floors)
            if not len(near):
                continue
            # The child that promises more is on top.
            boxes += sorted(self.children[node], key=lambda child: bounds[near, child].sum())
            for rows in np.split(self.rows[node], range(LEAF_ROWS, len(self.rows[node]), LEAF_ROWS)):
                self._compare(rows, near, ids, queries, floors, scores, found)
        query, place = np.nonzero(scores > -math.inf)
        return ids[query], found[query, place], scores[query, place]

    def _compare(self, rows, near, ids, queries, floors, scores, found) -> None:
        """Put the leaf's rows that reach the floors of the queries ``near`` among the best, and raise the floors."""
        if not len(rows):
            return
        k = scores.shape[1]
        reached = queries[near] @ self.points[rows].T
        hit = (reached >= floors[near, None]) & (self.ids[rows] != ids[near, None])
        some = hit.any(1)
        near, reached, hit = near[some], reached[some], hit[some]
        reached[~hit] = -math.inf
        reached = np.concatenate([scores[near], reached], 1)
        owners = np.concatenate([found[near], np.broadcast_to(self.ids[rows], hit.shape)], 1)
        order = np.argsort(owners, 1, kind="stable")
        order = np.take_along_axis(order, np.argsort(-np.take_along_axis(reached, order, 1), 1, kind="stable"), 1)[:, :k]
        scores[near] = np.take_along_axis(reached, order, 1)
        found[near] = np.take_along_axis(owners, order, 1)
        floors[near] = np.maximum(floors[near], scores[near, -1])


def _search_shard(vectors: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best rows of one shard for a block of queries; a query without a floor takes any score."""
    hits = [np.empty((3, 0), np.int64)]
    if len(vectors) and len(asked):
        points, queries = _integers(vectors["embedding"]), _integers(asked["embedding"])
        if object in (points.dtype, queries.dtype):  # a product of both is exact in Python integers alone
            points, queries = _whole(points), _whole(queries)
        tree = KdTree(vectors["vec_id"].to_numpy(), points)
        ids = asked["query_id"].to_numpy()
        floors = np.array([-math.inf if pd.isna(f) or f == LONG.min else int(f) for f in asked["floor"]], queries.dtype)
        for at in range(0, len(ids), CHUNK_QUERIES):
            part = slice(at, at + CHUNK_QUERIES)
            query_ids, found, scores = tree.search(ids[part], queries[part], floors[part], k)
            scores = np.array([min(max(int(s), LONG.min), LONG.max) for s in scores], np.int64)
            hits.append(np.array([query_ids, found, scores]))
    return pd.DataFrame(np.concatenate(hits, 1).T, columns=["query_id", "vec_id", "score"])


def parts(n: int, values: int, n_asked: int, asked_values: int) -> tuple[int, int]:
    """Into how many shards the vectors go, and into how many blocks the queries, by their numbers and components."""
    shards = max(min(math.ceil(n / SHARD_ROWS), SPREAD), math.ceil(values / GROUP_VALUES), 1)
    return shards, max(math.ceil(n_asked / BLOCK_QUERIES), math.ceil(asked_values / GROUP_VALUES), 1)


def top_k(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """Each query's k rows of highest integer inner product: query_id, rank from 1, vec_id, score.

    ``vectors`` holds vec_id and embedding; ``is_query`` is a condition on
    vec_id.  A query never finds its own id.  Rows without an id, and vectors
    that are null, empty or hold null or non-finite components, take no part;
    vectors are compared only with those of their length.  Scores outside the
    range of a long stop at its ends.  A query id that repeats is asked once,
    with the greatest of its vectors; repeated candidates all count.
    """
    usable = (
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)))
    )
    rows = vectors.where(usable).select("vec_id", "embedding", F.size("embedding").alias("width"))
    asked = stored(
        rows.where(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.max("embedding").alias("embedding"))
        .withColumn("width", F.size("embedding")),
        "queries",
    )
    sizes = F.count("*"), F.coalesce(F.sum("width"), F.lit(0))
    (n, values), (n_asked, asked_values) = rows.agg(*sizes).first(), asked.agg(*sizes).first()
    shards, blocks = parts(n, values, n_asked, asked_values)

    def dealt(name: str, into: int):
        return F.pmod(F.xxhash64(name), F.lit(into))

    def every(into: int):
        return F.sequence(F.lit(0).cast("long"), F.lit(into - 1).cast("long"))

    group = ["width", "shard", "block"]
    candidates = rows.withColumn("shard", dealt("vec_id", shards)).withColumn("block", F.explode(every(blocks))).groupBy(*group)
    asked = asked.withColumn("block", F.pmod(F.hash("query_id"), F.lit(blocks)).cast("long"))
    home = dealt("query_id", shards)

    def searched(queries: DataFrame) -> DataFrame:
        return candidates.cogroup(queries.groupBy(*group)).applyInPandas(lambda rows, asked: _search_shard(rows, asked, k), HITS)

    first = stored(searched(asked.withColumn("shard", home).withColumn("floor", F.lit(None).cast("long"))), "hits")
    floors = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    others = F.filter(every(shards), lambda shard: shard != home)
    rest = searched(asked.join(floors, "query_id", "left").withColumn("shard", F.explode(others)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
