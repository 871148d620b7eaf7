"""Exact top-k search by inner product over sharded KD-trees.

Vectors are dealt into shards of bounded size, each with its own tree: median
splits down to small leaves, every node with a tight bounding box. A query
visits nodes best-first by the highest score its box allows and stops when no
box can beat the k-th best score so far. A first pass over the query's own
shard yields a k-th score that bounds the search of all other shards.

Vectors of integers have integer scores, exact to the last digit: only the boxes'
bounds are floating-point numbers, widened by their rounding error.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.tables import saved

LEAF = 64
SHARD = 2048
QUERY_BLOCK = 4096

#: Scores of integer vectors lie between these; what lies beyond takes the nearest.
LEAST, MOST = -2**63, 2**63 - 1


class KDTree:
    """A KD-tree over the rows of ``points`` with tight boxes.

    ``children[i]`` is the pair of nodes below node ``i``, or None for a leaf,
    whose rows are ``order[slice(*spans[i])]``.
    """

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(points))
        self.spans, self.children, low, high = [], [], [], []
        todo = [(0, len(points), None)]
        while todo:
            start, end, parent = todo.pop()
            node = len(self.spans)
            if parent is not None:
                self.children[parent].append(node)
            own = points[self.order[start:end]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            self.spans.append((start, end))
            self.children.append([])
            spread = high[-1] - low[-1]
            if end - start > leaf and spread.any():
                middle = (end - start) // 2
                split = np.argpartition(own[:, spread.argmax()], middle)
                self.order[start:end] = self.order[start:end][split]
                todo += [(start, start + middle, node), (start + middle, end, node)]
        self.low, self.high = np.array(low, float), np.array(high, float)
        self.points = points[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product each box allows, by query and node, or slightly more."""
        queries = queries.astype(float)
        highest = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        sizes = np.abs(queries) @ np.maximum(np.abs(self.low), np.abs(self.high)).T
        return highest + sizes * (queries.shape[1] + 4) * np.finfo(float).eps


def inner_products(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """The score of each point; of integers, exact within ``LEAST`` and ``MOST``."""
    if points.dtype != object:
        return points @ query
    return np.clip(points @ query, LEAST, MOST)


def _stacked(vectors: pd.Series, large: bool) -> np.ndarray:
    """The vectors as rows; ``large`` integers as Python's, which do not overflow."""
    rows = np.stack(vectors)
    return rows.astype(object) if large else rows


def _overflows(a: pd.Series, b: pd.Series) -> bool:
    """Whether inner products of these integer vectors may need more than 64 bits."""
    most = [max(np.abs(v.astype(float)).max() for v in vectors) for vectors in (a, b)]
    return most[0] * most[1] * len(a.iloc[0]) >= 2.0**62


def search(tree: KDTree, ids: np.ndarray, query: np.ndarray, bounds: np.ndarray, own_id: int,
           k: int, floor: float | None) -> list[tuple[float, int]]:
    """The best ``k`` (score, -id) of one query, scores below ``floor`` (if any) left out.

    ``ids`` are the vectors' ids in the tree's order. Equal scores go to the
    smaller id, so boxes that can tie with the k-th score are visited too. An
    id with several vectors takes one place, with its best score.
    """
    best: list[tuple[float, int]] = []
    held: dict[int, float] = {}
    queue = [(-bounds[0], 0)]
    while queue:
        bound, node = heapq.heappop(queue)
        if floor is not None and -bound < floor:
            break
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(queue, (-bounds[child], child))
            continue
        start, end = tree.spans[node]
        scores = inner_products(tree.points[start:end], query)
        for i in range(end - start) if floor is None else np.flatnonzero(scores >= floor):
            entry = (scores[i], -int(ids[start + i]))
            if -entry[1] == own_id:
                continue
            score, neg = entry
            if neg in held:
                if score <= held[neg]:
                    continue
                best.remove((held[neg], neg))
                heapq.heapify(best)
            held[neg] = score
            heapq.heappush(best, entry)
            if len(best) > k:
                del held[heapq.heappop(best)[1]]
            if len(best) == k:
                floor = best[0][0] if floor is None else max(floor, best[0][0])
    return best


def _search_cells(shards: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each shard with each block of queries dealt to it.

    ``floor`` has one score for each query, or none.
    """
    score_type = shards.schema["vector"].dataType.elementType.simpleString()
    whole = score_type == "bigint"

    def cell(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        hits = []
        if len(vectors) and len(asked):
            large = whole and _overflows(vectors["vector"], asked["vector"])
            tree = KDTree(_stacked(vectors["vector"], large))
            ids = vectors["vec_id"].to_numpy()[tree.order]
            points = _stacked(asked["vector"], large)
            bounds = tree.bounds(points)
            if whole:
                bounds = np.clip(bounds, LEAST, MOST)
            for query_id, query, floor, bound in zip(
                    asked["vec_id"], points, asked["floor"], bounds):
                hits += [(query_id, -neg, score) for score, neg in
                         search(tree, ids, query, bound, query_id, k, floor[0] if len(floor) else None)]
        return pd.DataFrame(hits, columns=["query_id", "vec_id", "score"])

    key = ["size", "shard", "block"]
    queries = queries.select(*[F.col(c).alias(c) for c in (*key, "vec_id", "vector", "floor")])
    return (shards.groupBy(*key).cogroup(queries.groupBy(*key))
            .applyInPandas(cell, f"query_id bigint, vec_id bigint, score {score_type}"))


def top_k(vectors: DataFrame, is_query, k: int = 5, shard: int = SHARD) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    ``vectors`` has ``vec_id`` and ``vector`` (an array of numbers);
    ``is_query`` is a condition on ``vec_id``. Candidates are all rows but
    those with the query's own id. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``; equal scores go to the smaller ``vec_id``. Scores of
    integer vectors are exact integers, those of others are doubles.

    Rows without an id, and vectors that are NULL, empty or hold NULL or
    non-finite components take no part. Vectors of different lengths are never
    compared. If an id repeats with several vectors, its best score counts;
    repeated rows count once.
    """
    integers = isinstance(vectors.schema["vector"].dataType.elementType, T.IntegralType)
    number = F.col("vector").cast("array<bigint>" if integers else "array<double>")
    whole = F.forall(F.col("vector").cast("array<double>"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = saved(
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), number.alias("vector"))
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & whole).distinct()
        .withColumn("size", F.size("vector")), "vectors")
    asked = usable.where(is_query)
    n_shards = max(1, -(-usable.count() // shard))
    n_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks))
    dealt = usable.withColumns({
        "shard": place, "block": F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))})
    asked = asked.withColumns({"home": place, "block": block})

    no_floor = F.array().cast(f"array<{usable.schema['vector'].dataType.elementType.simpleString()}>")
    at_home = _search_cells(dealt, asked.withColumn("floor", no_floor)
                            .withColumnRenamed("home", "shard"), k)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    floors = (at_home.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
              .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k)
              .select(F.col("query_id").alias("vec_id"), F.array("score").alias("floor")))
    elsewhere = (asked.join(floors, "vec_id", "left")
                 .withColumn("floor", F.coalesce("floor", no_floor))
                 .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
                 .where(F.col("shard") != F.col("home")))
    hits = at_home.unionByName(_search_cells(dealt, elsewhere, k))
    return (hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
