"""Lempel-Ziv phrase fingerprints: compression-like similarity of texts.

A text is parsed left to right into dictionary phrases (LZ78): each phrase is
the shortest run of characters not yet in the dictionary. Texts that compress
well together share many phrases, so the Jaccard similarity of the phrase
sets behaves like a compression distance. A fingerprint keeps the ``SIZE``
smallest phrase hashes, from which that similarity is estimated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrase hashes kept in a fingerprint (32 bits each, written as 8 hex digits).
SIZE = 128

COMPARISON_SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double")
COMPARISON_COLUMNS = [field.split()[0] for field in COMPARISON_SCHEMA.split(", ")]


def parse_phrases(text: str, known: set[str], pending: str = "") -> tuple[list[str], str]:
    """Parse ``text`` with the dictionary ``known``, which grows.

    ``pending`` is an unfinished phrase left over from the text before.
    Returns the new phrases and the unfinished phrase at the end.
    """
    new = []
    phrase = pending
    for char in text:
        phrase += char
        if phrase not in known:
            known.add(phrase)
            new.append(phrase)
            phrase = ""
    return new, phrase


def _hashes(phrases: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, phrases), np.uint32, len(phrases))


def _smallest(hashes: np.ndarray) -> np.ndarray:
    if len(hashes) > 4 * SIZE:
        hashes = np.partition(hashes, 2 * SIZE)[:2 * SIZE]
    return np.unique(hashes)[:SIZE]


def _text_form(smallest: np.ndarray) -> str:
    return smallest.astype(">u4").tobytes().hex()


def fingerprint(text: str) -> np.ndarray:
    """The smallest phrase hashes of a text, ascending; none for an empty text."""
    return _smallest(_hashes(parse_phrases(text, set())[0]))


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Estimated Jaccard similarity (0 to 1) of two texts' phrase sets.

    Of the smallest hashes of the union, the share that both sides hold. Two
    empty fingerprints are alike (1.0), an empty and a filled one are not.
    """
    union = np.union1d(left, right)[:SIZE]
    if not len(union):
        return 1.0
    shared = np.intersect1d(left, right, assume_unique=True)
    return float(np.searchsorted(shared, union[-1], side="right") / len(union))


def fingerprint_with_edit(text: str, keep: int, tail: str) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``text`` and of ``text[:keep] + tail``.

    The common beginning is parsed once.
    """
    known: set[str] = set()
    head, pending = parse_phrases(text[:keep], known)
    head_hashes = _hashes(head)
    own = parse_phrases(text[keep:], known, pending)[0]
    known.difference_update(own)
    edited = parse_phrases(tail, known, pending)[0]
    return tuple(_smallest(np.concatenate([head_hashes, _hashes(new)])) for new in (own, edited))


def fingerprint_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (hex text) to every row; a NULL text counts as empty.

    A column of that name already in ``docs`` is replaced.
    """
    @F.pandas_udf("string")
    def phrase_fingerprint(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _text_form(fingerprint(t)))

    return docs.withColumn("fingerprint", phrase_fingerprint(F.coalesce(F.col(text), F.lit(""))))


def _count_below(cuts: list[int], value):
    """How many of the ascending ``cuts`` lie below ``value``, in two short scans."""
    width = max(1, round(len(cuts) ** 0.5))
    blocks = [cuts[i:i + width] for i in range(0, len(cuts), width)]
    full = F.size(F.filter(F.lit([b[-1] for b in blocks]), lambda c: c < value))
    block = F.get(F.array(*[F.lit(b) for b in blocks]), full)
    return F.when(full == len(blocks), len(cuts)).otherwise(
        full * width + F.size(F.filter(block, lambda c: c < value)))


def _compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each document with its edited text and with its follower.

    Rows come range by range in the order of documents; the last row of a
    range (``follower``) is the first document of the next one and yields no
    row. ``held`` waits for its follower's text, ``waiting`` for the
    fingerprint of its follower.
    """
    held = waiting = None
    for batch in batches:
        rows = []
        for doc_id, text, follower in zip(batch["doc_id"], batch["text"], batch["follower"]):
            if held is not None:
                held_id, held_text = held
                n = len(held_text)
                keep, tail = n - n // 3, text[:n // 3]
                own, edited = fingerprint_with_edit(held_text, keep, tail)
                if waiting is not None:
                    rows.append((*waiting[0], likeness(waiting[1], own)))
                digest = hashlib.sha256((held_text[:keep] + tail).encode()).hexdigest()
                waiting = (held_id, n, digest, _text_form(own), _text_form(edited),
                           likeness(own, edited)), own
            if follower:
                if held is not None:
                    rows.append((*waiting[0], likeness(waiting[1], fingerprint(text))))
                held = waiting = None
            else:
                held = doc_id, text
        frame = pd.DataFrame(rows, columns=COMPARISON_COLUMNS)
        frame["doc_id"] = frame["doc_id"].astype("Int64")
        yield frame
    if held is not None:
        raise RuntimeError(f"document {held[0]} has no follower")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare neighbours.

    Documents are ordered by descending ``doc_id`` (NULL last, ties by text);
    the first follows the last. The edited copy replaces the last third of a
    text by the beginning of the next document. Returns ``doc_id``,
    ``n_chars`` (code points), ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited copy and to the next document, 0 to 1). NULL texts count as empty;
    an empty table gives an empty result; other columns are not read.

    The ids are cut into ranges near quantiles, each up to its greatest id, so a task holds a bounded run of
    neighbours; the document at each cut is also sent to the range before it.
    Rows that repeat one id stay in one range.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    place = F.coalesce("doc_id", F.lit(-2**63))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [(i + 1) / ranges for i in range(ranges)]
    found = rows.select(place.alias("place")).agg(
        F.percentile_approx("place", shares, 10 * ranges).alias("cuts")).first()["cuts"]
    if not found:
        return spark.createDataFrame([], COMPARISON_SCHEMA)
    # The quantiles are computed in doubles, which do not hold every id.
    cuts = sorted(row.cut for row in rows.groupBy(_count_below(sorted(set(found)), place))
                  .agg(F.max(place).alias("cut")).collect())
    own = _count_below(cuts, place)
    ahead = F.when(own == len(cuts) - 1, 0).otherwise(own + 1)
    at_cut = F.get(F.lit(cuts), own) == place
    copies = F.when(at_cut, F.array(F.struct(own.alias("range"), F.lit(False).alias("follower")),
                                    F.struct(ahead.alias("range"), F.lit(True).alias("follower")))
                    ).otherwise(F.array(F.struct(own.alias("range"),
                                                 F.lit(False).alias("follower"))))
    dealt = rows.select("doc_id", "text", F.inline(copies))
    ordered = dealt.repartition("range").sortWithinPartitions(
        "range", "follower", F.desc_nulls_last("doc_id"), "text")
    return ordered.mapInPandas(_compare, COMPARISON_SCHEMA)
