"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns the documents it keeps, with the columns of the input; the last one
returns the packed pieces. ``run`` chains them, each stage written as Parquet
and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import lines, packing, quality, simhash, substrings
from flowlens.llm.tables import same_columns, saved, unused_name


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects.

    The model learns from ``labels`` beside the documents. Every row is judged
    by its text alone, so NULL ids and repeated rows need no care.
    """
    model = quality.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.is_good(model, "text"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many sources share; keeps every document.

    NULL and empty texts and columns of other names pass unchanged.
    """
    return same_columns(lines.dedup_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest ``doc_id``.

    Rows are told apart by a key of their own, so repeated rows, rows without
    an id and different texts under one id are judged like any others. A row
    without an id is kept only if its whole group has none.
    """
    row = unused_name(docs, "_row")
    keyed = saved(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash.near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text"),
                                     shingle=3, max_bits=3)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = (groups.select(F.col("doc_id").alias(row), "component_id")
            .join(keyed.select(row, "doc_id"), row)
            .groupBy("component_id").agg(first.alias("first")).select(f"first.{row}"))
    return same_columns(keyed.join(kept, row, "left_semi"), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of 35 words or more that occur again; keeps every document.

    NULL and short texts and columns of other names pass unchanged.
    """
    return same_columns(substrings.dedup_substrings(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of 2048 tokens.

    A NULL or empty text is the end token alone. Other columns are not read.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
