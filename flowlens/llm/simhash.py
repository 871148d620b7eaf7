"""Near-duplicate documents by SimHash and multi-index hashing.

Each fingerprint is cut into two 32-bit segments. Fingerprints that differ in
at most ``max_bits`` bits differ in at most half as many in one of the
segments, so every fingerprint looks up the small Hamming ball around each of
its segments in the table of all segment values, and whole distances are
verified among the matches. Only fingerprints travel, never texts or pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import saved
from flowlens.operators.graph import connected_components

SEED = 42
SEGMENT_BITS = 32
#: Fingerprints of one lookup key compared in one task; larger keys are dealt
#: out as pairs of blocks.
BLOCK = 4096


def simhash(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased, words are runs between ASCII white space. A bit is
    set when over half of the shingle hashes have it. A text without words
    has fingerprint 0; one with fewer words than ``shingle`` is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    span = min(shingle, len(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts.tolist(), ends[span - 1:].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        octets = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as bigint) of every row."""
    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprints(F.coalesce("text", F.lit(""))).alias("fingerprint"))


def linked_to(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links each fingerprint of a connected group to the group's first one."""
    links = []
    left = np.unique(prints)
    while len(left) > 1:
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= max_bits
            found = left[near]
            links += [(int(f), int(first)) for f in found]
            reached += list(found)
            left = left[~near]
    return links


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct values of ``fingerprint``. Every two
    fingerprints that close end up connected, through few links: a group of
    matches yields a star, not all its pairs. A lookup key that very many
    fingerprints share is split into blocks whose pairs are compared in
    separate tasks.
    """
    masks = [sum(1 << bit for bit in bits) for n in range(max_bits // 2 + 1)
             for bits in combinations(range(SEGMENT_BITS), n)]
    low = F.col("fingerprint").bitwiseAND(F.lit(2**SEGMENT_BITS - 1))
    high = F.shiftrightunsigned("fingerprint", SEGMENT_BITS)
    segments = prints.select("fingerprint", F.inline(F.array(
        F.struct(F.lit(0).alias("segment"), low.alias("value")),
        F.struct(F.lit(1).alias("segment"), high.alias("value")))))
    # Of two values that differ, the smaller one looks up the larger.
    ball = F.filter(F.transform(F.lit(masks[1:]), lambda m: F.col("value").bitwiseXOR(m)),
                    lambda v: v > F.col("value"))
    probes = segments.select("fingerprint", "segment", F.explode(ball).alias("value"))
    matched = probes.join(segments.select("segment", "value").distinct(),
                          ["segment", "value"], "left_semi")
    present = segments.unionByName(matched)
    sizes = (present.groupBy("segment", "value").agg(F.count("*").alias("n")).where("n > 1")
             .withColumn("blocks", F.ceil(F.col("n") / BLOCK)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    cells = (present.join(sizes, ["segment", "value"])
             .select("fingerprint", "segment", "value", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("fingerprint", "segment", "value", F.least("own", "other").alias("a"),
                     F.greatest("own", "other").alias("b")))
    cell = ["segment", "value", "a", "b"]

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[cell].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            rest = rows.iloc[starts[-1]:]
            yield links_of(rows["fingerprint"].to_numpy(), starts)
        if rest is not None:
            yield links_of(rest["fingerprint"].to_numpy(), np.array([0, len(rest)]))

    def links_of(values: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
        links = [link for a, b in zip(starts[:-1], starts[1:]) if b - a > 1
                 for link in linked_to(values[a:b], max_bits)]
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    return (cells.repartition(*cell).sortWithinPartitions(*cell)
            .mapInPandas(compare, "src bigint, dst bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked within ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links,
    its own included. NULL, empty and blank texts share fingerprint 0 and are
    linked like any other. Repeated rows give repeated rows; a row without
    ``doc_id`` gets its group's id, which is NULL if no member has one. Other
    columns are not read.
    """
    marked = saved(fingerprint_documents(docs, shingle), "fingerprints")
    prints = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                   "distinct-fingerprints")
    links = link_fingerprints(prints.select("fingerprint"), max_bits)
    members = connected_components(links, "src", "dst").withColumnRenamed("vertex", "fingerprint")
    grouped = prints.join(members, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = grouped.join(named, "component").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
