"""Removal of boilerplate lines that spread over many sites.

Each distinct line has a HyperLogLog sketch of the sites that show it;
sketches merge by aggregation, so a line on millions of pages costs as much
as any other. Lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import column, saved, unused_name

#: log2 of a sketch's buckets: a standard error of 1.6 %.
SKETCH_BITS = 12
#: Estimates within this share of the threshold are checked: six standard errors.
MARGIN = 0.1


def _line_hash(line: Column) -> Column:
    """The key of a line; blank lines have none. Outer white space is ignored."""
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """``line_hash`` of every line shown by at least ``min_sites`` sources."""
    lines = docs.select("source", F.explode(F.transform(F.split("text", "\n"), _line_hash))
                        .alias("line_hash")).where("line_hash is not null and source is not null")
    estimates = saved(
        lines.groupBy("line_hash").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN)), "line-spread")
    near = estimates.where(F.col("sites") <= min_sites * (1 + MARGIN)).select("line_hash")
    exact = (lines.join(near, "line_hash", "left_semi").distinct()
             .groupBy("line_hash").agg(F.count("*").alias("sites"))
             .where(F.col("sites") >= min_sites))
    return (estimates.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line_hash")
            .unionByName(exact.select("line_hash")))


def _shared_lines(docs: DataFrame, key: Column, common: DataFrame) -> DataFrame:
    """``key``, its text's boilerplate (``drops``), and whether another row has just the same."""
    shown = (docs.select(key.alias("key"), F.explode(F.array_distinct(
        F.transform(F.split("text", "\n"), _line_hash))).alias("line_hash"))
        .join(common, "line_hash"))
    drops = saved(shown.groupBy("key").agg(F.array_sort(F.collect_set("line_hash")).alias("drops"),
                                           F.count("*").alias("n"))
                  .withColumn("same", F.xxhash64("drops")), "shared-lines")
    repeated = (drops.groupBy("same").agg(F.sum(F.col("n") / F.size("drops")).alias("rows"))
                .where("rows > 1").select("same", F.lit(True).alias("repeated")))
    return drops.join(repeated, "same", "left").select("key", "drops", "repeated")


def dedup_lines(docs: DataFrame, min_sites: int = 10, own_share: float = 0.05) -> DataFrame:
    """Remove lines that at least ``min_sites`` distinct sources show.

    Copies of a widely copied text are no pages with boilerplate: they are left
    whole, for near-duplicate removal to judge. A row is such a copy if another
    row has the same shared lines, and its other lines, such as a site's name
    below an article, make up at most ``own_share`` of its lines and characters.

    Returns all columns of ``docs`` with the new ``text``, plus
    ``n_removed_lines`` (with ``_`` behind it if ``docs`` has that name);
    ``n_chars``, if present, is the new text's length. No row is dropped. NULL
    and empty texts stay as they are, blank lines are never boilerplate, and rows
    without a ``source`` count for no site but are cleaned like any other.
    Repeated rows are cleaned alike.
    """
    common = saved(boilerplate_lines(docs, min_sites), "boilerplate")
    key = F.xxhash64("doc_id", "text")
    drops = _shared_lines(docs, key, common)
    text = F.col("row.text")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(
        F.array_contains("drops", _line_hash(line)), F.lit(False)))
    own = (F.size("own") > F.size(lines) * own_share) | (
        F.length(F.array_join("own", "")) > F.length(text) * own_share)
    # One row per document with shared lines is too much to send to every task.
    judged = (docs.select(key.alias("key"), F.struct("*").alias("row"))
              .join(drops.hint("merge"), "key", "left")
              .withColumn("kept", F.when(F.col("drops").isNotNull(), kept))
              .withColumn("cleaned", F.array_join("kept", "\n"))
              .withColumn("own", F.filter("kept", lambda line: _line_hash(line).isNotNull()))
              .withColumn("page", F.coalesce(own | F.col("repeated").isNull(), F.lit(False))
                          & F.col("drops").isNotNull()))
    changes = {"text": F.when(F.col("page"), F.col("cleaned")).otherwise(text)}
    if "n_chars" in docs.columns:
        changes["n_chars"] = F.when(F.col("page"), F.length("cleaned").cast("bigint")).otherwise(
            F.col("row.n_chars"))
    removed = F.when(F.col("page"), F.size(lines) - F.size("kept")).otherwise(0)
    return judged.select(*[changes.get(c, column(c, "row")).alias(c) for c in docs.columns],
                         removed.alias(unused_name(docs, "n_removed_lines")))
