"""Removal of long word sequences that occur more than once in the corpus.

Level-wise doubling: windows of half the length are counted first, and only
where such a window repeats is the text extended to windows of twice that
length. A long window can repeat only if the half-length window with the
smallest hash inside it repeats, so the first level needs to look at these
anchors alone, about one word in ten. Windows found once are struck off;
counting combines on the map side, so a passage that a third of all documents
share costs one row per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from flowlens.llm.tables import column, saved, unused_name

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
BASE = 0x9E3779B97F4A7C15
WINDOW_SCHEMA = "key bigint, position int, hash bigint"


class Windows:
    """Hashes of the word windows of one text, and the anchor of each window."""

    _powers = np.ones((2, 1), np.uint64)

    def __init__(self, data: bytes, length: int):
        words = data.split()
        self.n_words = len(words)
        self.n = max(0, len(words) - length + 1)
        self.length = length
        if self.n:
            self.half = -(-length // 2)
            self._grow(len(words))
            values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            self.sums = np.concatenate([np.zeros(1, np.uint64),
                                        np.cumsum(values * self._powers[0][:len(words)])])
            self.halves = self.hashes(self.half)
            runs = np.lib.stride_tricks.sliding_window_view(self.halves, length - self.half + 1)
            self.anchor = runs.argmin(axis=1) + np.arange(self.n)

    @classmethod
    def _grow(cls, n: int) -> None:
        if cls._powers.shape[1] < n:
            steps = np.full((2, 2 * n), BASE, np.uint64)
            steps[1] = pow(BASE, -1, 2**64)
            steps[:, 0] = 1
            cls._powers = np.cumprod(steps, axis=1)

    def hashes(self, length: int) -> np.ndarray:
        """Hash of every window of ``length`` words, by its first word."""
        n = len(self.sums) - length
        h = (self.sums[length:] - self.sums[:n]) * self._powers[1][:n]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(32))

    def candidates(self, struck_anchors) -> np.ndarray:
        """Windows (by first word) whose anchor was not struck off."""
        open_ = np.ones(self.n_words, bool)
        open_[np.asarray(struck_anchors, np.int64)] = False
        return np.flatnonzero(open_[self.anchor])


def _rows(keys: list[int], positions: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    lengths = [len(p) for p in positions]
    empty = np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(np.repeat(np.array(keys, np.int64), lengths)),
        pa.array(np.concatenate([empty, *positions]).astype(np.int32)),
        pa.array(np.concatenate([empty, *[h.view(np.int64) for h in hashes]]))],
        ["key", "position", "hash"])


def _once(windows: DataFrame, name: str) -> DataFrame:
    """The windows that occur once, as one array of positions per text."""
    return (windows.groupBy("hash").agg(F.count("*").alias("n"), F.min("key").alias("key"),
                                        F.min("position").alias("position"))
            .where("n = 1").groupBy("key").agg(F.collect_list("position").alias(name)))


def _cut(data: bytes, removed: np.ndarray) -> str:
    """The text without the marked words and the white space after them."""
    starts = [match.start() for match in WORD.finditer(data)]
    edges = np.flatnonzero(np.diff(np.r_[True, removed, True].astype(np.int8)))
    starts.append(len(data))
    kept = [data[starts[a]:starts[b]] for a, b in zip(edges[::2], edges[1::2])]
    return b"".join(kept).decode()


def dedup_substrings(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word that lies in a repeated window of ``length`` words.

    A window repeats if its word sequence also starts anywhere else, in the
    same document or another; all its occurrences go. Words are runs between
    ASCII white space and are compared as written. Windows are judged on the
    input, not on what is left.

    Returns all columns of ``docs`` with the new ``text``, and ``n_words`` and
    ``n_removed`` (with ``_`` behind a name that ``docs`` has); ``n_chars``, if
    present, is the new length of a changed text. Untouched texts keep their
    white space; NULL texts stay NULL and have no words. Repeated rows count as
    repeats of each other. No row is dropped.
    """
    # Numbered columns can't clash with the ones added here, whatever their names.
    columns = [f"c{i}" for i in range(len(docs.columns))]
    text_at = 1 + docs.columns.index("text")
    text = columns[text_at - 1]
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("_key"),
                        *[column(c).alias(name) for c, name in zip(docs.columns, columns)])

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                keys, positions, hashes = [], [], []
                for key, text in zip(part[0].to_pylist(), part[1].to_pylist()):
                    windows = Windows((text or "").encode(), length)
                    if windows.n:
                        keys.append(key)
                        positions.append(np.unique(windows.anchor))
                        hashes.append(windows.halves[positions[-1]])
                yield _rows(keys, positions, hashes)

    def extended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                keys, positions, hashes = [], [], []
                for key, text, struck in zip(part[0].to_pylist(), part[text_at].to_pylist(),
                                             part["struck_anchors"]):
                    windows = Windows((text or "").encode(), length)
                    if windows.n:
                        keys.append(key)
                        positions.append(windows.candidates(_values(struck)))
                        hashes.append(windows.hashes(length)[positions[-1]])
                yield _rows(keys, positions, hashes)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                texts, n_words, n_removed = [], [], []
                for text, struck, single in zip(part[text_at].to_pylist(), part["struck_anchors"],
                                                part["struck_windows"]):
                    data = (text or "").encode()
                    windows = Windows(data, length)
                    removed = np.zeros(windows.n_words, bool)
                    if windows.n:
                        repeated = np.setdiff1d(windows.candidates(_values(struck)),
                                                _values(single), assume_unique=True)
                        steps = np.zeros(windows.n_words + 1, np.int64)
                        np.add.at(steps, repeated, 1)
                        np.add.at(steps, repeated + length, -1)
                        removed = np.cumsum(steps[:-1]) > 0
                    texts.append(_cut(data, removed) if removed.any() else text)
                    n_words.append(len(removed))
                    n_removed.append(int(removed.sum()))
                arrays = part.columns[1:1 + len(columns)]
                arrays[text_at - 1] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                    [*columns, "n_words", "n_removed"])

    struck = saved(_once(keyed.select("_key", text).mapInArrow(anchors, WINDOW_SCHEMA),
                         "struck_anchors"), "struck-anchors").withColumnRenamed("key", "_key")
    # Both uses below read the same columns, so the texts are shuffled once.
    level = keyed.join(struck, "_key", "left")
    single = _once(level.mapInArrow(extended, WINDOW_SCHEMA), "struck_windows")
    fields = keyed.select(*columns).schema.add("n_words", LongType()).add(
        "n_removed", LongType())
    result = (level.join(single.withColumnRenamed("key", "_key"), "_key", "left")
              .mapInArrow(cut, fields))
    if "n_chars" in docs.columns:
        n_chars = columns[docs.columns.index("n_chars")]
        result = result.withColumn(n_chars, F.when(
            F.col("n_removed") > 0, F.length(text).cast("bigint")).otherwise(F.col(n_chars)))
    return result.toDF(*docs.columns, unused_name(docs, "n_words"), unused_name(docs, "n_removed"))


def _slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that bound what a task holds as Python objects."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _values(positions: pa.Scalar) -> np.ndarray:
    """The numbers of a list value; none for NULL."""
    return np.zeros(0, np.int64) if positions.values is None else positions.values.to_numpy()
