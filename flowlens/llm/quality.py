"""Text quality by positive-unlabelled learning.

A logistic model of hashed character sequences and words is trained from
trusted good documents and unlabelled ones. The unlabelled risk counts good
documents as bad; subtracting the trusted documents' share, weighted by the
class prior, leaves an unbiased estimate of the risk on bad documents, which is
kept from turning negative (Kiryo, Niu, du Plessis and Sugiyama, "Positive-
Unlabeled Learning with Non-Negative Risk Estimator", NeurIPS 2017).

Bad texts of a kind that the training data lack have sequences without a learned
weight. They are caught by how rare their sequences are in trusted texts: what is
rarer than nearly all trusted texts loses score, whatever the weights say.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets of the weights, and of the corpus counts, of hashed sequences.
WEIGHT_BITS, COUNT_BITS = 10, 18
N_FEATURES = 2**WEIGHT_BITS
#: A typical difference between the shares of two texts.
SHARE_SCALE = 0.1
#: Log odds lost per standard deviation below the commonness of usual texts.
STRANGENESS = 3.0


def sequences(data: bytes) -> np.ndarray:
    """Hashes (32 bits) of all runs of four bytes, with a space before and after the text."""
    text = np.frombuffer(b" " + data + b"  ", np.uint8).astype(np.uint32)
    runs = text[:-3] | text[1:-2] << 8 | text[2:-1] << 16 | text[3:] << 24
    runs ^= runs >> 15
    return runs * np.uint32(0x9E3779B1)


def features(text: str, commonness: np.ndarray) -> np.ndarray:
    """What a text consists of, in ``N_FEATURES`` shares, and two traits.

    One half of the shares comes from byte sequences, the other from whole words;
    their square roots are taken. The traits are the mean ``commonness`` of the
    sequences' buckets and the share of words that repeat the word before. A
    text without words has zeros throughout.
    """
    data = text.encode()
    words = data.split()
    if not words:
        return np.zeros(N_FEATURES + 2, np.float32)
    hashes = sequences(data)
    hashed = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))
    shares = sum(np.bincount(h >> (32 - WEIGHT_BITS), minlength=N_FEATURES) / (2 * len(h))
                 for h in (hashes, hashed))
    traits = [commonness[hashes >> (32 - COUNT_BITS)].mean(),
              np.count_nonzero(hashed[1:] == hashed[:-1]) / len(words)]
    return np.concatenate([np.sqrt(shares), traits]).astype(np.float32)


def sequence_commonness(docs: DataFrame) -> np.ndarray:
    """Logarithm of how often each bucket of sequences occurs in all texts, from 0 up.

    Each task adds up its own texts; at most one number per bucket and task is
    shuffled, and one per bucket reaches the driver.
    """
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(2**COUNT_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(sequences(text.encode()) >> (32 - COUNT_BITS),
                                      minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": found, "n": counts[found]})

    rows = (docs.where("text is not null").select("text").mapInPandas(count, "bucket int, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    common = np.zeros(2**COUNT_BITS, np.float32)
    share = rows["n"].to_numpy() / max(rows["n"].sum(), 1)
    common[rows["bucket"].to_numpy(np.int64)] = np.log1p(share * 1e6)
    return common


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``features``, and the commonness that trusted texts have.

    Below ``usual``, each ``spread`` takes ``STRANGENESS`` from a text's log odds.
    """

    weights: np.ndarray
    bias: float
    commonness: np.ndarray
    usual: float = 0.0
    spread: float = 1.0

    def score(self, texts: Iterable[str]) -> np.ndarray:
        """Probability (0 to 1) that each text is good."""
        rows = [features(text, self.commonness) for text in texts]
        logits = np.array([row @ self.weights for row in rows], np.float64) + self.bias
        below = np.array([max(0.0, self.usual - row[N_FEATURES]) for row in rows])
        logits -= STRANGENESS * below / self.spread
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 1000, batch: int = 500, rate: float = 0.05,
                            decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Minimise the non-negative unbiased risk of a logistic model (Adam); weights and bias.

    Rows are feature vectors; ``prior`` is the share of good documents among the
    unlabelled ones. Commonness never speaks against a text. Only the rows of one
    step are scaled at a time, so half-precision rows take no more memory here.
    """
    centre, scale = np.zeros(good.shape[1]), np.full(good.shape[1], SHARE_SCALE)
    centre[N_FEATURES:] = unlabelled[:, N_FEATURES:].mean(axis=0, dtype=np.float64)
    scale[N_FEATURES:] = unlabelled[:, N_FEATURES:].std(axis=0, dtype=np.float64) + 1e-3
    rng = np.random.default_rng(0)

    def scaled(x: np.ndarray) -> np.ndarray:
        x = (x.astype(np.float32) - centre.astype(np.float32)) / scale.astype(np.float32)
        return np.hstack([np.clip(x, -20, 20), np.ones((len(x), 1), np.float32)])

    w = np.zeros(good.shape[1] + 1, np.float32)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        some_good, some = [scaled(x[rng.integers(0, len(x), batch)]) for x in (good, unlabelled)]
        # Products this small are slower when numpy spreads them over cores, as @ does.
        g, u = np.einsum("ij,j", some_good, w), np.einsum("ij,j", some, w)
        p_good, p_unlabelled = 1 / (1 + np.exp(-g)), 1 / (1 + np.exp(-u))
        as_good = prior * np.einsum("i,ij", p_good - 1, some_good) / batch
        as_bad = (np.einsum("i,ij", p_unlabelled, some)
                  - prior * np.einsum("i,ij", p_good, some_good)) / batch
        bad_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()
        slope = (as_good + as_bad if bad_risk >= 0 else -as_bad) + decay * w
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        w -= (rate * (1 - step / (steps + 1))
              * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8))
        w[N_FEATURES] = max(w[N_FEATURES], 0)
    plain = w[:-1] / scale
    return plain, float(w[-1] - centre @ plain)


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> QualityModel:
    """Learn quality from documents and the ``quality`` labels of some of them.

    Trusted good documents are those labelled 1; the unlabelled ones are drawn
    from all of ``docs``, whatever their label. The class prior is the share
    of 1 among the labels. Sequences are counted in all good documents. About
    ``sample`` documents of either kind reach the driver, as feature vectors of
    2 kB; the choice depends on ``doc_id`` only. Without
    a good document, or without a document, every text scores the prior
    (0.5 without labels).
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    n_known, n_good, n_docs = [int(n or 0) for n in (
        *known.agg(F.count("*"), F.sum("quality")).first(), docs.count())]
    prior = min(max(n_good / n_known, 0.01), 0.99) if n_known else 0.5

    # One row per labelled document is too much to send to every task.
    known_good = known.where("quality = 1").hint("merge")
    commonness = sequence_commonness(docs.join(known_good, "doc_id", "left_semi"))

    @F.pandas_udf("binary")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t or "", commonness).astype(np.float16).tobytes()
                          for t in texts])

    def drawn(n: int, seed: int, among: DataFrame | None = None) -> np.ndarray:
        share = min(1.0, sample / max(n, 1))
        place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**53))
        rows = docs.where(place < int(share * 2**53)).select(
            "doc_id", "text", F.monotonically_increasing_id().alias("row"))
        if among is not None:
            rows = rows.join(among, "doc_id", "left_semi")
        order, found = [], bytearray()
        for row in rows.select("row", described("text").alias("x")).toLocalIterator():
            order.append(row.row)
            found += row.x
        # In the order of the table, so that a shuffle does not change what is learned.
        return np.frombuffer(found, np.float16).reshape(-1, N_FEATURES + 2)[np.argsort(order)]

    good = drawn(n_good, 1, known_good)
    unlabelled = drawn(n_docs, 2)
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES + 2), float(np.log(prior / (1 - prior))), commonness)
    common = good[:, N_FEATURES].astype(np.float32)
    return QualityModel(*fit_positive_unlabelled(good, unlabelled, prior), commonness,
                        float(np.quantile(common, 0.01)), float(common.std()) + 0.1)


def quality_score(model: QualityModel, text: str) -> Column:
    """The model's score of column ``text``; NULL is scored as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(t or "" for t in texts))

    return score(text)


def is_good(model: QualityModel, text: str, threshold: float = 0.3) -> Column:
    """Whether a text's score reaches the threshold."""
    return quality_score(model, text) >= threshold


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every row.

    NULL and empty texts are scored as empty; repeated rows score alike; other
    columns are not read.
    """
    return (docs.select("doc_id", quality_score(model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
