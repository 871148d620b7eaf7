"""Token counts of a sentencepiece BPE vocabulary by rank-synchronous merging.

The distinct words of a batch lie end to end in one array of symbols, cut
wherever no piece holds the two characters on either side: scripts without
spaces then give short parts too. Every round looks up all neighbouring pairs at
once and merges, in each part, the pair of lowest rank; parts without a pair left
are counted and leave.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.subwords import GAP, read_file

SPACE = "▁"
#: Words remembered by a worker between batches.
REMEMBERED = 1_000_000
#: Longer parts are left to the library: each round reads a whole part, so time
#: grows faster than its length. Only runs such as encoded data are that long.
LONGEST = 10_000
NO_RANK = np.iinfo(np.int64).max


class PieceCounter:
    """Counts the pieces of words under one BPE vocabulary.

    A word starts with its space mark. Characters without a piece count as
    many pieces as they have UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(sp.get_piece_size())
               if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.pieces = {sp.id_to_piece(i): i for i in ids}
        scores = {i: sp.get_score(i) for i in ids}
        self.size = sp.get_piece_size()
        self.counts: dict[str, int] = {}
        ranks = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        shared = pd.Series(scores).duplicated(keep=False)
        pairs, one_by_one = [], {i for i in ids if shared[i]}
        for piece, i in self.pieces.items():
            for cut in range(1, len(piece)):
                left, right = self.pieces.get(piece[:cut]), self.pieces.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left * self.size + right, ranks[scores[i]], i))
                # A part that ranks behind the whole must merge alone: the
                # whole then comes before the part's other occurrences.
                one_by_one.update(p for p in (left, right)
                                  if p is not None and scores[p] <= scores[i])
        self.keys, self.ranks, self.merged = np.array(sorted(pairs), np.int64).T
        neighbours = {ord(a) << 32 | ord(b) for piece in self.pieces for a, b in zip(piece, piece[1:])}
        self.neighbours = np.array(sorted(neighbours), np.int64)
        self.alone = np.zeros(self.size, bool)
        self.alone[list(one_by_one)] = True

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Symbols, starts of parts, pieces beyond one per symbol of each part, words' first parts."""
        text = "".join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        pairs = codes[:-1] << 32 | codes[1:]
        found = np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)
        cut = np.append(True, self.neighbours[found] != pairs)
        cut[first] = True
        starts = np.flatnonzero(cut)
        distinct, place = np.unique(codes, return_inverse=True)
        known = np.array([self.pieces.get(chr(c), -1) for c in distinct], np.int64)
        extra = np.array([len(chr(c).encode()) - 1 for c in distinct], np.int64) * (known < 0)
        return (known[place], starts, np.add.reduceat(extra[place], starts),
                np.searchsorted(starts, first))

    def _longest(self, word: str) -> int:
        """Characters in the longest part of a word."""
        return int(np.diff(self._symbols([word])[1], append=len(word)).max())

    def count(self, words: list[str]) -> np.ndarray:
        """Pieces of each (non-empty) word."""
        symbols, starts, counts, first_part = self._symbols(words)
        rows = np.arange(len(starts))
        while len(symbols):
            lengths = np.diff(np.append(starts, len(symbols)))
            keys = np.append(symbols[:-1] * self.size + symbols[1:], -1)
            keys[:-1][(symbols[:-1] < 0) | (symbols[1:] < 0)] = -1
            keys[starts[1:] - 1] = -1
            found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            ranks = np.where(self.keys[found] == keys, self.ranks[found], NO_RANK)
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_RANK
            counts[rows[done]] += lengths[done]
            merge = (ranks == np.repeat(lowest, lengths)) & (ranks != NO_RANK)
            at = np.flatnonzero(merge)
            word = np.repeat(np.arange(len(starts)), lengths)[at]
            first = np.r_[True, word[1:] != word[:-1]][:len(at)]
            # Within a run of overlapping pairs (aaa) every other one merges.
            fresh = first | np.r_[True, at[1:] != at[:-1] + 1][:len(at)]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            merged = self.merged[found[at]]
            at = at[first | (~self.alone[merged] & ((np.arange(len(at)) - run) % 2 == 0))]
            symbols = symbols.copy()
            symbols[at] = self.merged[found[at]]
            keep = np.repeat(~done, lengths)
            keep[at + 1] = False
            symbols = symbols[keep]
            left = np.add.reduceat(keep, starts, dtype=np.int64)[~done]
            rows = rows[~done]
            starts = np.concatenate([[0], np.cumsum(left)[:-1]]) if len(left) else left
        return np.add.reduceat(counts, first_part)

    def count_texts(self, texts: Iterable[str]) -> list[int]:
        """Pieces of each text; each distinct word is counted once."""
        split = [GAP.split(text.replace(SPACE, " ")) if text else [] for text in texts]
        new = list({word for words in split for word in words} - self.counts.keys())
        if len(self.counts) + len(new) > REMEMBERED:
            self.counts = {}
            new = list({word for words in split for word in words})
        marked = {word: SPACE + word.replace(" ", SPACE) for word in new}
        endless = {word for word in new if len(word) > LONGEST and self._longest(marked[word]) > LONGEST}
        self.counts.update((word, len(self.library.encode(word))) for word in endless)
        new = [word for word in new if word not in endless]
        if new:
            self.counts.update(zip(new, self.count([marked[word] for word in new]).tolist()))
        return [sum(map(self.counts.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Token count of every whole text, as sentencepiece gives it.

    ``model`` is the path of a BPE model with byte fallback, identity
    normalisation and a dummy prefix (default: ``piece_bpe_32k.model`` in
    ``TOKENIZER_DIR``). No begin or end token is counted. Returns ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens). A NULL text counts as empty: no tokens. Each row is counted by
    itself; other columns are not read.
    """
    spark = docs.sparkSession
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = spark.sparkContext.broadcast(read_file(spark, path))

    @F.pandas_udf("bigint")
    def n_tokens(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(vocabulary.value)
        for texts in series:
            parts = [counter.count_texts(texts.iloc[i:i + 500]) for i in range(0, len(texts), 500)]
            yield pd.Series([n for part in parts for n in part], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"),
                        n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
