"""Skew-safe operators against their window or brute-force equivalents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowlens.operators import (
    Order, connected_components, dense_rank_desc, null_safe_join, sorted_repeat, top_one,
    top_with_ties,
)
from tests.oracle import normalise


def _random_rows(seed, n=400):
    rng = random.Random(seed)

    def pick(values):
        return rng.choice(values)

    return [(pick(["a", "b", "c", None]), pick([1, 2, 3, None]), pick([0.5, 1.0, 2.0, None]),
             pick(["k1", "k2", None]), i) for i in range(n)]


SCHEMA = "g string, h int, v double, k string, id int"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_top_one_equals_row_number(spark, seed):
    df = spark.createDataFrame(_random_rows(seed), SCHEMA)
    order = [Order("v", descending=True), Order("k"), Order("id")]
    got = top_one(df, ["g", "h"], order, ["g", "h", "v", "k", "id"])
    w = Window.partitionBy("g", "h").orderBy(F.col("v").desc_nulls_last(), F.col("k").asc_nulls_last(), "id")
    expected = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    assert normalise(got.collect()) == normalise(expected.collect())


@pytest.mark.parametrize("seed", [4, 5])
def test_top_with_ties_equals_dense_rank_one(spark, seed):
    df = spark.createDataFrame(_random_rows(seed), SCHEMA)
    got = top_with_ties(df, ["g"], "v", ["g", "v", "id"])
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = df.withColumn("r", F.dense_rank().over(w)).where("r = 1").select("g", "v", "id")
    assert normalise(got.collect()) == normalise(expected.collect())


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_dense_rank_equals_window(spark, buckets):
    rng = random.Random(buckets)
    rows = [(rng.choice(["x", "y", None]), rng.choice([None] + [float(i) for i in range(40)]), i)
            for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v double, id int")
    got = dense_rank_desc(df, ["g"], "v", rank="r", buckets=buckets)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = df.withColumn("r", F.dense_rank().over(w))
    assert normalise(got.collect()) == normalise(expected.collect())


def test_sorted_repeat_counts_and_order(spark):
    summary = spark.createDataFrame([("a", 3.0, 5), ("b", 1.0, 250), ("c", None, 2), ("d", 2.0, 0)],
                                    "name string, score double, n long")
    out = [r.name for r in sorted_repeat(summary, "n", [Order("score", nulls_last=False)],
                                         ["name"], chunk_rows=16).collect()]
    assert out == ["c"] * 2 + ["b"] * 250 + ["a"] * 5


def test_null_safe_join_matches_null_keys(spark):
    big = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, x int")
    small = spark.createDataFrame([(None, 10), ("a", 20)], "k string, y int")
    got = null_safe_join(big, small, ["k"])
    assert sorted((r.x, r.y) for r in got.collect()) == [(1, 10), (2, 20)]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


@pytest.mark.parametrize("shape", ["random", "chain", "star"])
def test_connected_components_match_union_find(spark, shape):
    rng = random.Random(7)
    if shape == "random":
        nodes = [f"10.0.{i // 10}.{i}" for i in range(120)]
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
        edges += [("solo", "solo"), (None, "x"), ("y", None)]
    elif shape == "chain":
        edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(150)]
        rng.shuffle(edges)
    else:
        edges = [("hub", f"leaf{i}") for i in range(200)] + [("leaf3", "other")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df, "src", "dst").collect()}
    assert got == _union_find(edges)


def test_group_stats_equal_unordered_windows(spark):
    from flowlens.operators import with_group_stats
    df = spark.createDataFrame(_random_rows(9), SCHEMA)
    got = with_group_stats(df, ["g"], n=F.count("v"), mean=F.avg("v"), low=F.min("v"),
                           total=F.sum("h"))
    w = Window.partitionBy("g")
    expected = df.select("*", F.count("v").over(w).alias("n"), F.avg("v").over(w).alias("mean"),
                         F.min("v").over(w).alias("low"), F.sum("h").over(w).alias("total"))
    assert normalise(got.collect()) == normalise(expected.collect())
