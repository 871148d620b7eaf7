"""Pack tokenised documents into fixed-length training sequences.

Minimum bin slack: each window takes the longest waiting remainder and then
the multiset of remainders whose lengths sum closest to the capacity. The sums
that can be reached are the set bits of one integer, built length by length;
walking the steps backwards gives the count of each length.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.subwords import GAP, WordCache, byte_level_encoding, read_file

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                "sequence_id bigint, offset bigint")
PIECE_COLUMNS = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]

@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str):
    """Encodes a text's first word, and any later word with the space before it."""
    encoding = byte_level_encoding(tokenizer_json)

    def encode(text: str) -> bytes:
        ids = (encoding.encode(text, allowed_special="all") if "<|" in text
               else encoding.encode_ordinary(text))
        return np.array(ids, "<u4").tobytes()

    return encode, WordCache(lambda word: encode(" " + word))


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` with the least slack.

    ``counts`` gives the available pieces by length (1 to ``capacity``). The
    longest length is always used. Bit ``s`` of ``reached`` is set when some
    choice sums to ``s``; counts enter in powers of two, so a length with many
    pieces needs few steps.
    """
    longest = max(counts)
    used = defaultdict(int, {longest: 1})
    room = capacity - longest
    within = (1 << room + 1) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        take = 1
        while left > 0 and not reached >> room & 1:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << length * take & within
            left -= take
            take *= 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            used[length] += take
    return dict(used)


class Packer:
    """Packs one partition's documents with a bounded pool of remainders.

    A document gives full windows and one remainder. Once ``pool`` remainders
    wait, windows are filled until half are left. Slack that no multiset
    closes is filled by cutting a waiting piece, so that only the partition's
    last window can be short; it is cut into sequences whose lengths are
    powers of two, which need no padding.
    """

    def __init__(self, first_sequence: int, capacity: int, pool: int):
        self.sequence = first_sequence
        self.capacity = capacity
        self.pool = pool
        self.waiting: dict[int, deque] = defaultdict(deque)
        self.counts: dict[int, int] = {}
        self.n_waiting = 0
        self.rows: list[tuple] = []

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2])
        self.waiting[length].append(piece)
        self.counts[length] = self.counts.get(length, 0) + 1
        self.n_waiting += 1

    def _take(self, length: int) -> tuple:
        self.n_waiting -= 1
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.counts[length]
        return self.waiting[length].popleft()

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id, ids: np.ndarray) -> None:
        full = len(ids) - len(ids) % self.capacity
        for start in range(0, full, self.capacity):
            self._emit([(doc_id, start, ids[start:start + self.capacity], len(ids))])
        if full < len(ids):
            self._wait((doc_id, full, ids[full:], len(ids)))
        if self.n_waiting >= self.pool:
            self.fill(self.pool // 2)

    def fill(self, leave: int = 0) -> None:
        """Fill windows until at most ``leave`` remainders wait."""
        while self.n_waiting > leave:
            chosen = closest_fill(self.counts, self.capacity)
            window = [self._take(length) for length, n in chosen.items() for _ in range(n)]
            slack = self.capacity - sum(len(piece[2]) for piece in window)
            if slack and self.n_waiting:
                doc_id, start, ids, total = self._take(max(self.counts))
                window.append((doc_id, start, ids[:slack], total))
                self._wait((doc_id, start + slack, ids[slack:], total))
                slack = 0
            if slack:
                self._emit_short(window)
            else:
                self._emit(window)

    def _emit_short(self, window: list[tuple]) -> None:
        left = sum(len(piece[2]) for piece in window)
        queue = deque(window)
        while left:
            room = 1 << left.bit_length() - 1
            left -= room
            part = []
            while room:
                doc_id, start, ids, total = queue.popleft()
                part.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    queue.appendleft((doc_id, start + room, ids[room:], total))
                room -= min(room, len(ids))
            self._emit(part)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048,
                   end_id: int = 1, pool: int = 4096) -> DataFrame:
    """Tokenise every document and pack it into sequences of ``capacity`` ids.

    A document is its byte-level BPE ids followed by ``end_id``; a NULL or
    empty text is the end id alone. ``tokenizer`` is the path of a
    ``tokenizer.json`` (default: ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``).
    Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Every
    id lies in exactly one piece. Repeated rows are packed as often as they
    occur, and only ``doc_id`` and ``text`` are read.

    Each input partition is packed by itself, in one pass and without a
    shuffle; a task holds at most ``pool`` remainders.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = spark.sparkContext.broadcast(read_file(spark, path).decode())

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, words = _encoder(vocabulary.value)
        end = np.array([end_id], "<u4").tobytes()
        packer = Packer(TaskContext.get().partitionId() << 40, capacity, pool)

        def packed() -> pd.DataFrame:
            frame = pd.DataFrame(packer.rows, columns=PIECE_COLUMNS)
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            packer.rows = []
            return frame

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                first, *rest = GAP.split(text)
                ids = b"".join([encode(first), *map(words.__getitem__, rest), end])
                packer.add(doc_id, np.frombuffer(ids, "<u4"))
                if len(packer.rows) >= 5_000:
                    yield packed()
        packer.fill()
        yield packed()

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(pack, PIECE_SCHEMA))
