"""Connected components of an undirected graph held as an edge DataFrame.

The algorithm alternates the large-star and small-star steps of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014). Every step is a per-vertex minimum (an
aggregate combined on the map side) and a join back to the edges, so a hub
vertex with a large share of all edges is never gathered in one task as a
list; both join sides grow with the graph, so the joins are left to Spark,
which broadcasts a side found small at run time and otherwise splits the
hub's skewed partition. The edge set shrinks
towards one star per component, centred on the component's smallest vertex.
Each round's edges are written as a Parquet table below the session's
checkpoint folder and read back, which computes the round once, bounds the
lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import scratch_path


def _normalise(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (lo, hi) with lo < hi, each once."""
    return (pairs.where(F.col("x") != F.col("y"))
            .select(F.least("x", "y").alias("lo"), F.greatest("x", "y").alias("hi"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
    low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    linked = both.join(low, "u").where(F.col("v") > F.col("u"))
    return _normalise(linked.select(F.col("v").alias("x"), F.col("m").alias("y")))


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = edges.join(low, "hi")
    pairs = linked.select(F.col("lo").alias("x"), F.col("m").alias("y")).unionByName(
        low.select(F.col("hi").alias("x"), F.col("m").alias("y")))
    return _normalise(pairs)


def connected_components(edges: DataFrame, src: str, dst: str,
                         max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``edges`` holds one undirected edge per row between the non-NULL values
    of ``src`` and ``dst``; repeats add nothing and an edge from a vertex to
    itself links it to nothing else. Returns ``vertex, component``.
    Vertices compare in Spark's string or numeric order (byte-wise for
    text). Rounds continue until the edge set stops changing; ``max_rounds``
    only guards against a non-terminating input and raises when reached.
    """
    spark = edges.sparkSession
    run = scratch_path(spark, "components")
    present = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()) \
        .select(F.col(src).alias("x"), F.col(dst).alias("y"))
    vertices = present.select(F.col("x").alias("vertex")).unionByName(
        present.select(F.col("y").alias("vertex"))).distinct()

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    current = saved(_normalise(present), "edges")
    size = current.count()
    for step in range(1, max_rounds + 1):
        large = _large_star(current).persist(StorageLevel.MEMORY_AND_DISK)
        nxt = saved(_small_star(large), f"round-{step:04d}")
        large.unpersist()
        nxt_size = nxt.count()
        unchanged = (nxt_size == size
                     and nxt.join(current, ["lo", "hi"], "left_anti").isEmpty())
        current, size = nxt, nxt_size
        if unchanged:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    centre = current.groupBy(F.col("hi").alias("vertex")).agg(F.min("lo").alias("component"))
    labelled = vertices.join(centre, "vertex", "left")
    return labelled.select("vertex", F.coalesce("component", "vertex").alias("component"))
