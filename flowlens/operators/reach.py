"""Reachability in time order over an edge DataFrame.

A chain is a sequence of edges, each leaving where the one before arrived and
strictly later. The search spreads hop by hop: every round takes only the
vertices that the last one reached for the first time or earlier than before,
follows their later edges, and keeps the earliest arrival per vertex, an
aggregate that Spark combines on the map side. It ends when no arrival
improves. Arrivals are written as a table each round, so nothing is computed
twice and no edge or vertex passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import written_once


def earliest_arrivals(edges: DataFrame, source: str, target: str, at: str, first) -> DataFrame:
    """When each vertex is first reached from ``first``, and from which vertex.

    Returns ``vertex``, ``arrived_at`` (the smallest ``at`` among last edges of
    all chains that end there) and ``arrived_from`` (that edge's source; the
    smallest of several). Edges with a NULL are left out, repeated ones change
    nothing, and ``first`` itself is not returned.
    """
    steps = written_once(
        edges.select(F.col(source).alias("source"), F.col(target).alias("target"),
                     F.col(at).alias("at"))
        .where((F.col("target") != F.lit(first)) & (F.col("source") != F.col("target"))
               & F.col("at").isNotNull()), "reach-steps")
    arrival = F.struct("at", "source")
    found = steps.where(F.col("source") == F.lit(first))
    known = written_once(found.groupBy(F.col("target").alias("vertex"))
                         .agg(F.min(arrival).alias("arrival"))
                         .withColumn("improved", F.lit(True)), "reach-round")
    while not known.where("improved").isEmpty():
        front = known.where("improved").select("vertex", F.col("arrival.at").alias("since"))
        found = (steps.join(front, F.col("source") == F.col("vertex")).where("at > since")
                 .groupBy(F.col("target").alias("vertex")).agg(F.min(arrival).alias("arrival")))
        both = (known.select("vertex", "arrival", F.col("arrival.at").alias("before"))
                .unionByName(found, allowMissingColumns=True))
        known = written_once(
            both.groupBy("vertex").agg(F.min("arrival").alias("arrival"),
                                       F.min("before").alias("before"))
            .select("vertex", "arrival",
                    F.coalesce(F.col("arrival.at") < F.col("before"), F.lit(True))
                    .alias("improved")), "reach-round")
    return known.select("vertex", F.col("arrival.at").alias("arrived_at"),
                        F.col("arrival.source").alias("arrived_from"))
