"""Whole-table runs of the corpus operators over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import (alignment, fingerprints, lines, packing, pieces, quality, rules, scoring,
                          simhash, substrings, token_counts, topk)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(n: int) -> Column:
    """A document's fold of ``n``, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def phrase_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lempel-Ziv fingerprints of all documents, of edited copies and of neighbours."""
    return fingerprints.compare_edits(_table(spark, sf_dir, "documents"))


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learned on four of five folds."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = quality.train_quality(docs.where(~held_out), labels.where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token training sequences."""
    pieces_ = packing.pack_documents(_table(spark, sf_dir, "documents"))
    return pieces_.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                          "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", F.when(finite, steps)
                                                         .alias("vector"))
    return topk.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def cleaned_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return lines.dedup_lines(_table(spark, sf_dir, "documents"))


def encoded_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sentencepiece ids of every document, and the hash of the text decoded from them."""
    encoded = pieces.encode_pieces(_table(spark, sf_dir, "documents"))
    return encoded.select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned on six of seven folds."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    scores = scoring.score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def unrepeated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size and hash of what is left of each document without repeated passages."""
    cleaned = substrings.dedup_substrings(
        _table(spark, sf_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def token_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 4096."""
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    aligned = alignment.align_tokens(_table(spark, sf_dir, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         "groups_sha256")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics of all documents, and whether they are usual ones together."""
    docs = _table(spark, sf_dir, "documents")
    return rules.judge_documents(docs, rules.train_rules(docs, _table(spark, sf_dir, "labels")))
