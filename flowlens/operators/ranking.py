"""Top-1, ties, ranks and sorted expansion without whole-group tasks.

A window partitioned by a low-cardinality key sends every row of a key to
one task; with a hot key that task holds a large share of the table. These
operators express the same results as aggregations, which combine rows on
the map side before the shuffle, followed by joins or generators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.operators.joins import null_safe_join
from flowlens.session import written_once


@dataclass(frozen=True)
class Order:
    """One sort key: a column or expression, its direction and NULL place."""

    column: object
    descending: bool = False
    nulls_last: bool = True

    def expr(self) -> Column:
        return F.col(self.column) if isinstance(self.column, str) else self.column

    def sort(self) -> Column:
        c = self.expr()
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def _ascending_key(df: DataFrame, order: Order, i: int) -> list[Column]:
    """Struct fields whose ascending order equals ``order``."""
    c = order.expr()
    present = c.isNotNull()
    flag = F.when(present, 0 if order.nulls_last else 1).otherwise(1 if order.nulls_last else 0)
    value = c
    if order.descending:
        dtype = df.select(c).schema[0].dataType
        if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
            value = -c.cast("double")
        elif isinstance(dtype, T.IntegralType):
            value = -c.cast("long")
        else:
            raise TypeError(f"descending order needs a numeric column, got {dtype}")
    return [flag.alias(f"n{i}"), value.alias(f"v{i}")]


def top_one(df: DataFrame, keys, order, cols) -> DataFrame:
    """Exactly one row per group: the first row by ``order``.

    The winner is found with ``min`` over a struct of the sort keys and the
    output columns, an aggregate that Spark combines on the map side, so a
    hot group never gathers in one task. Rows still tied after ``order``
    resolve to the smallest output, which makes the result deterministic.
    """
    fields = []
    for i, o in enumerate(order):
        fields += _ascending_key(df, o, i)
    carried = [c for c in cols if c not in keys]
    payload = F.struct(*[F.col(c) for c in carried] or [F.lit(0).alias("_none")]).alias("payload")
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields, payload)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.payload.{c}").alias(c)
                         for c in cols])


def top_with_ties(df: DataFrame, keys, value, cols) -> DataFrame:
    """Every row whose ``value`` equals its group's largest non-NULL value.

    When every value of a group is NULL, all of its rows tie for first. This
    is ``dense_rank() == 1`` over a descending, NULLs-last order, computed as
    a per-group maximum joined back to the rows.
    """
    v = F.col(value) if isinstance(value, str) else value
    rows = df.withColumn("_value", v)
    best = rows.groupBy(*keys).agg(F.max("_value").alias("_best"))
    joined = null_safe_join(rows, best, keys)
    keep = (F.col("_value") == F.col("_best")) | F.col("_best").isNull()
    return joined.where(keep).select(*cols)


def with_group_stats(df: DataFrame, keys, **aggs: Column) -> DataFrame:
    """Attach per-group aggregates to every row, like an unordered window.

    ``aggs`` maps new column names to aggregate expressions. The aggregate is
    computed with map-side combining and joined back on the group key.
    """
    stats = df.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])
    return null_safe_join(df, stats, keys)


def top_n(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows by ``order``: a top-k, not a global sort."""
    return df.orderBy(*[o.sort() for o in order]).limit(n)


def sorted_repeat(summary: DataFrame, count: str, order, cols,
                  chunk_rows: int = 100_000) -> DataFrame:
    """Repeat each summary row ``count`` times, globally sorted by ``order``.

    Reports that return one identical row per flow of a group are built from
    their per-group summary. Each group is cut into chunks of at most
    ``chunk_rows`` copies; the chunks are range-sorted, which spreads a hot
    group over many tasks, and every task then expands its own chunks in
    place, keeping the global order.
    """
    n = F.col(count).cast("long")
    last_chunk = F.floor((n - 1) / F.lit(chunk_rows)).cast("long")
    chunks = (summary.where(n > 0)
              .select(*[o.expr().alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in cols], n.alias("_n"),
                      F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias("_chunk")))
    size = F.least(F.lit(chunk_rows).cast("long"), F.col("_n") - F.col("_chunk") * chunk_rows)
    place = [*[Order(f"_o{i}", o.descending, o.nulls_last).sort() for i, o in enumerate(order)],
             F.col("_chunk").asc()]
    # Chunk rows are tiny before they expand; an explicit partition count
    # keeps adaptive execution from merging them into one task.
    tasks = int(summary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = chunks.repartitionByRange(tasks, *place).sortWithinPartitions(*place)
    copies = F.explode(F.array_repeat(F.lit(True), size.cast("int")))
    return ordered.select(*[F.col(c) for c in cols], copies.alias("_copy")).select(*cols)


# Distinct values per rank bucket aimed for when the bucket count is derived.
RANK_BUCKET_VALUES = 1_000_000


def dense_rank_desc(df: DataFrame, keys, value: str, rank: str = "rank",
                    buckets: int | None = None) -> DataFrame:
    """Dense rank of ``value`` within each group, largest first, NULLs last.

    Equal values share a rank and NULL ranks after every number, so the rank
    of a value is one plus the number of distinct larger values in its
    group. The distinct values of each group are cut into ``buckets`` value
    ranges at approximate quantiles; values are numbered within their range
    and a small table of range sizes turns those numbers into ranks. Every
    step is a deterministic function of the values, and no step holds a
    whole group in one task. Without ``buckets``, the count is chosen so
    that a bucket of the largest group holds about ``RANK_BUCKET_VALUES``
    distinct values.
    """
    gk = [f"_g{i}" for i in range(len(keys))]
    distinct = written_once(
        df.where(F.col(value).isNotNull())
        .select(*[F.col(k).alias(g) for k, g in zip(keys, gk)], F.col(value).alias("_v"))
        .distinct(), "rank-values")
    if buckets is None:
        largest = distinct.groupBy(*gk).count().agg(F.max("count")).first()[0] or 0
        buckets = max(1, -(-largest // RANK_BUCKET_VALUES))
    fractions = [i / buckets for i in range(1, buckets)]
    # Approximate quantiles depend on the order partial summaries merge in,
    # so the bounds are written once and every later step reads that copy.
    bounds = written_once(distinct.groupBy(*gk).agg(
        F.percentile_approx("_v", fractions, 10 * buckets).alias("_bounds")), "rank-bounds")
    bucketed = null_safe_join(distinct, bounds, gk).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b > F.col("_v")))).drop("_bounds")
    local = bucketed.withColumn("_local", F.row_number().over(
        Window.partitionBy(*gk, "_bucket").orderBy(F.col("_v").desc())))
    counts = bucketed.groupBy(*gk, "_bucket").agg(F.count(F.lit(1)).alias("_count"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_count").over(
        Window.partitionBy(*gk).orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranks = null_safe_join(local, offsets.select(*gk, "_bucket", "_offset"), [*gk, "_bucket"]) \
        .select(*gk, "_v", (F.col("_offset") + F.col("_local")).alias("_rank"))
    totals = counts.groupBy(*gk).agg(F.sum("_count").alias("_distinct"))
    renamed = df.select("*", *[F.col(k).alias(g) for k, g in zip(keys, gk)],
                        F.col(value).alias("_v"))
    with_total = null_safe_join(renamed, totals, gk, how="left")
    out = null_safe_join(with_total, ranks, [*gk, "_v"], how="left")
    final_rank = F.when(F.col(value).isNull(), F.coalesce(F.col("_distinct"), F.lit(0)) + 1) \
        .otherwise(F.col("_rank"))
    return out.select(*df.columns, final_rank.cast("int").alias(rank))
