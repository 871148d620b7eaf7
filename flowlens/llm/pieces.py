"""Sentencepiece encoding and decoding by best total piece score.

An Aho-Corasick automaton over all pieces reads a word once; at each position
its output links name every piece that ends there, and each relaxes the best
score of the word up to that position (Viterbi).
"""

from __future__ import annotations

import math
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from flowlens.llm.subwords import GAP, WordCache, read_file, text_portions

SPACE = "▁"
#: Log-probability of one byte of a character that no piece covers.
BYTE_SCORE = -20.0
#: Stands for a space mark that the text itself holds, which no piece may cover.
LITERAL = "\ue000"
#: Stands in a path for one character in bytes, where a piece has its id, length and score.
SPELT = (-1, 1, 0.0)
#: Words that a worker remembers between texts.
REMEMBERED = 400_000


class PieceCoder:
    """Encodes texts into piece ids and back, exactly.

    BPE models score a piece by its merge rank; ``log(1 / rank)`` turns that
    into a word-frequency-like log-probability. Models whose scores already
    are log-probabilities use them as they are. Equal totals go to the
    longer last piece.
    """

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(sp.get_piece_size())
        self.text = [sp.id_to_piece(i) for i in size]
        self.byte_ids = {int(self.text[i][1:-1], 16): i for i in size if sp.is_byte(i)}
        self.octets = [text.replace(SPACE, " ").encode() for text in self.text]
        for octet, i in self.byte_ids.items():
            self.octets[i] = bytes([octet])
        usable = [i for i in size if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)
                                          or sp.is_unused(i))]
        scores = {i: sp.get_score(i) for i in usable}
        ranked = all(score == int(score) for score in scores.values())
        self.automaton = ahocorasick.Automaton()
        for i in usable:
            score = -math.log(2 + min(-scores[i], len(size))) if ranked else scores[i]
            self.automaton.add_word(self.text[i], (i, len(self.text[i]), score))
        self.automaton.make_automaton()
        covered = "".join(sorted({c for i in usable for c in self.text[i]}))
        self.uncovered = re.compile(f"[^{re.escape(covered)}]")
        self.words = WordCache(self._packed, REMEMBERED)

    def _packed(self, word: str) -> bytes:
        ids = self.segment(word)
        return struct.pack(f"<{len(ids)}i", *ids)

    def segment(self, word: str) -> list[int]:
        """Best-scoring piece ids of a word, its leading space mark added.

        Characters fall back to bytes only in words that pieces cannot cover.
        """
        marked = SPACE + word.replace(SPACE, LITERAL).replace(" ", SPACE)
        # The best score up to each character; the last place stands before the first one.
        best = [-math.inf] * len(marked) + [0.0]
        steps: list[tuple] = [()] * len(marked)
        if self.uncovered.search(marked):
            self._relax_or_spell(marked, SPACE + word, best, steps)
        else:
            for last, step in self.automaton.iter(marked):
                total = best[last - step[1]] + step[2]
                if total > best[last]:
                    best[last] = total
                    steps[last] = step
            if not steps[-1]:
                self._relax_or_spell(marked, SPACE + word, best, steps)
        ids, at = [], len(marked) - 1
        while at >= 0:
            piece, length, _ = steps[at]
            if piece < 0:
                ids += [self.byte_ids[b] for b in reversed((SPACE + word)[at].encode())]
            else:
                ids.append(piece)
            at -= length
        ids.reverse()
        return ids

    def _relax_or_spell(self, marked: str, plain: str, best: list, steps: list) -> None:
        """Improve the best scores where characters of ``plain`` may also be spelt in bytes."""
        filled = 0

        def spell(end: int) -> None:
            for at in range(filled, end):
                total = best[at - 1] + BYTE_SCORE * len(plain[at].encode())
                if total > best[at]:
                    best[at] = total
                    steps[at] = SPELT

        for last, step in self.automaton.iter(marked):
            if last >= filled:
                spell(last + 1)
                filled = last + 1
            total = best[last - step[1]] + step[2]
            if total > best[last]:
                best[last] = total
                steps[last] = step
        spell(len(marked))

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text; words between single spaces are independent."""
        if not text:
            return np.zeros(0, "<i4")
        return np.frombuffer(b"".join(map(self.words.__getitem__, GAP.split(text))), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.octets.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=1)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def _vocabulary(df: DataFrame, model: str | None):
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return df.sparkSession.sparkContext.broadcast(read_file(df.sparkSession, path))


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (array of piece ids) and ``decoded`` of every whole text.

    ``model`` is the path of a sentencepiece model with byte fallback
    (default: ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``). Ids have the best
    total score under ``PieceCoder``'s scores; for a BPE model they differ from
    those that the library's own merging gives. ``decoded`` is the text read back
    from the ids. NULL and empty texts have no ids. Rows are encoded one by one,
    repeated ones alike; other columns are not read.
    """
    vocabulary = _vocabulary(docs, model)

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary.value)
        for batch in batches:
            for doc_ids, texts in text_portions(batch):
                ids = [coder.encode(text or "") for text in texts.to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                     pa.array(map(coder.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    schema = T.StructType([docs.schema["doc_id"],
                           T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(coded, schema)
