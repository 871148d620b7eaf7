"""Alignment of two tokenizers over the same bytes.

A byte-level BPE vocabulary and a sentencepiece vocabulary cut a text at
different places. Where both end a token at the same byte, the text falls into
groups that correspond as a whole. Every token points to the farthest-right
token that it shares a byte with; following pointers from pointer to pointer,
all tokens at once and twice as far each time, soon leads each to the last
token of its group.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.subwords import GAP, byte_level_encoding, read_file, text_portions
from flowlens.llm.tables import saved, unused_name

SPACE = "▁"
#: Characters of words that a worker remembers between batches.
REMEMBERED = 1_000_000
LINKS = T.ArrayType(T.StructType([T.StructField("a", T.IntegerType()),
                                  T.StructField("b", T.IntegerType()),
                                  T.StructField("times", T.LongType())]))


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, for two ways to cut the same bytes into tokens.

    Tokens are given by the byte at which they end. A group is named by its
    last token of the second kind.
    """
    n = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    itself = n + np.arange(len(b_ends))
    to = np.concatenate([n + over_a, np.where(a_ends[over_b] > b_ends, over_b, itself)])
    while True:
        farther = to[to]
        if (farther == to).all():
            return to[:n] - n, to[n:] - n
        to = farther


class Aligner:
    """Aligns texts in batches.

    Neither tokenizer joins bytes across a single space between two words, so
    each distinct word is encoded once.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        self.bpe = byte_level_encoding(tokenizer_json)
        self.pieces = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.octets = [bytes([int(sp.id_to_piece(i)[1:-1], 16)]) if sp.is_byte(i)
                       else sp.id_to_piece(i).replace(SPACE, " ").encode()
                       for i in range(sp.get_piece_size())]
        n_a = self.bpe.n_vocab
        self.sizes_a = np.array([len(self.bpe.decode_single_token_bytes(i)) for i in range(n_a)])
        self.sizes_b = np.array([len(octets) for octets in self.octets])
        #: Ids as text, by what follows: another of the same kind, or the group's other half or end.
        self.written = [f"{i}{mark}" for n, end in ((n_a, "|"), (len(self.octets), ";"))
                        for mark in (",", end) for i in range(n)]
        self.words: dict[str, tuple[bytes, bytes] | None] = {}
        self.size = 0

    def _encode(self, words: list[str]) -> None:
        """Remember the ids of words that begin and end with a letter or mark."""
        text = " ".join(words)
        a = np.array(self.bpe.encode_ordinary(" " + text), "<i4")
        b = np.array(self.pieces.encode(text, num_threads=1), "<i4")
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        cuts_a, cuts_b = [(np.searchsorted(np.cumsum(sizes[ids]), ends, "right") * 4).tolist()
                          for sizes, ids in ((self.sizes_a, a), (self.sizes_b, b))]
        if b"".join(map(self.octets.__getitem__, b.tolist())) != f" {text}".encode():
            if len(words) == 1:
                self.words[words[0]] = None
            else:
                self._encode(words[:len(words) // 2])
                self._encode(words[len(words) // 2:])
            return
        a, b = a.tobytes(), b.tobytes()
        self.words.update(zip(words, zip(
            [a[i:j] for i, j in zip([0, *cuts_a], cuts_a)],
            [b[i:j] for i, j in zip([0, *cuts_b], cuts_b)])))

    def _learn(self, words: set[str]) -> None:
        self.words.update((word, None) for word in words if SPACE in word)
        inner, outer = [], []
        for word in words:
            if SPACE not in word:
                (outer if word[:1].isspace() or word[-1:].isspace() else inner).append(word)
        for start in range(0, len(inner), 1000):
            self._encode(inner[start:start + 1000])
        for word in outer:
            self._encode([word])

    def _ids(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Both tokenizers' ids of every text; none for one that B doesn't give back."""
        split = [GAP.split(text) if text else [] for text in texts]
        new = {word for words in split for word in words} - self.words.keys()
        self.size += sum(map(len, new))
        if self.size > REMEMBERED:
            self.words = {}
            new = {word for words in split for word in words}
            self.size = sum(map(len, new))
        self._learn(new)
        for words in split:
            found = [self.words[word] for word in words]
            yield (b"", b"") if None in found or not found else tuple(map(b"".join, zip(*found)))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Align texts: counts (A tokens, B tokens, groups), groups, and links by text.

        Links are distinct rows of text, A id, B id and the times they occur.
        """
        ids_a, ids_b = zip(*self._ids(texts))
        a, b = [np.frombuffer(b"".join(ids), "<i4").astype(np.int64) for ids in (ids_a, ids_b)]
        ends = [np.cumsum([0, *[len(i) // 4 for i in ids]]) for ids in (ids_a, ids_b)]
        of_a, of_b = group_ends(np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b]))
        last_a, last_b = [np.diff(of, append=-1) != 0 for of in (of_a, of_b)]
        group_a, group_b = [np.cumsum(last) - last for last in (last_a, last_b)]
        before_a, before_b = [np.append(0, np.flatnonzero(last) + 1) for last in (last_a, last_b)]
        groups = np.searchsorted(before_a, ends[0])
        counts = np.column_stack([np.diff(ends[0]), np.diff(ends[1]), np.diff(groups)])
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + before_b[group_a]] = a + last_a * len(self.sizes_a)
        written[np.arange(len(b)) + before_a[group_b + 1]] = (
            b + last_b * len(self.sizes_b) + 2 * len(self.sizes_a))
        both = (ends[0] + ends[1]).tolist()
        shown = ["".join(map(self.written.__getitem__, written[i:j].tolist()))[:-1]
                 for i, j in zip(both, both[1:])]
        links, times = _links(group_a, a, group_b, b)
        text = np.searchsorted(groups, links[0], "right") - 1
        keys, place = np.unique(text << 40 | links[1] << 20 | links[2], return_inverse=True)
        times = np.bincount(place, times, len(keys)).astype(np.int64)
        return counts, shown, np.column_stack(
            [keys >> 40, keys >> 20 & 0xFFFFF, keys & 0xFFFFF]), times


def _links(group_a, a, group_b, b) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Every pair of distinct ids in a group (group, A id, B id), and how often it occurs."""
    (keys_a, n_a), (keys_b, n_b) = [np.unique(group << 20 | ids, return_counts=True)
                                    for group, ids in ((group_a, a), (group_b, b))]
    starts = np.searchsorted(keys_b >> 20, np.arange(group_b[-1] + 2 if len(b) else 1))
    group = keys_a >> 20
    partners = np.diff(starts)[group]
    left = np.repeat(np.arange(len(keys_a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners - starts[group], partners)
    return (group[left], keys_a[left] & 0xFFFFF, keys_b[right] & 0xFFFFF), n_a[left] * n_b[right]


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    return Aligner(tokenizer_json, model)


def align_tokens(docs: DataFrame, tokenizer: str | None = None,
                 model: str | None = None) -> DataFrame:
    """Groups of corresponding tokens of every text, with a space before it.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` (A; default
    ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``), ``model`` that of a
    sentencepiece model that adds the space itself (B; default
    ``piece_bpe_32k.model``). Special tokens in texts are plain text.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``) and ``links``: every pair of an A and a B token of
    one group, as distinct id pairs with the ``times`` they occur. NULL and
    empty texts, and texts that a tokenizer doesn't give back byte by byte,
    have no tokens: zeros, an empty text, no links. Repeated rows are aligned
    alike; other columns are not read.
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = spark.sparkContext.broadcast((
        read_file(spark, tokenizer or os.path.join(folder, "byte_bpe_50k.json")).decode(),
        read_file(spark, model or os.path.join(folder, "piece_bpe_32k.model"))))

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for ids, texts in text_portions(batch):
                counts, groups, links, times = aligner.align(texts.to_pylist())
                offsets = np.searchsorted(links[:, 0], np.arange(len(ids) + 1)).astype(np.int32)
                pairs = pa.StructArray.from_arrays(
                    [*[pa.array(links[:, i].astype(np.int32)) for i in (1, 2)], pa.array(times)],
                    ["a", "b", "times"])
                yield pa.RecordBatch.from_arrays(
                    [ids, *[pa.array(n) for n in counts.T], pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(offsets, pairs)],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    schema = T.StructType([docs.schema["doc_id"], *[T.StructField(c, T.LongType())
                                                    for c in ("n_a", "n_b", "n_groups")],
                           T.StructField("groups", T.StringType()), T.StructField("links", LINKS)])
    return docs.select("doc_id", "text").mapInArrow(aligned, schema)


def link_counts(links: DataFrame) -> DataFrame:
    """In how many documents each id pair is linked, and whether no pair of its A id has more.

    ``links`` holds ``a`` and ``b`` once per document. The comparison is over
    the B ids of one A id, so the vocabulary bounds its size.
    """
    counts = links.groupBy("a", "b").agg(F.count("*").alias("documents"))
    most = F.max("documents").over(Window.partitionBy("a"))
    return counts.withColumn("best", F.col("documents") == most)


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how common each document's links are in the whole corpus.

    Adds ``n_links``, ``n_best`` (links whose pair no other pair of the same A
    id exceeds in documents) and ``count_sum`` (each link's number of
    documents, summed up) in place of columns so named. All others stay, and every row. The input is
    written once.
    """
    row = unused_name(aligned, "row")
    rows = saved(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned-tokens")
    links = rows.select(F.col(row), F.inline("links"))
    sums = (links.join(link_counts(links), ["a", "b"]).groupBy(row).agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
    added = ("links", "n_links", "n_best", "count_sum")
    kept = [rows[f"`{c}`"] for c in aligned.columns if c not in added]
    return rows.join(sums, row, "left").select(
        *kept, *[F.coalesce(sums[c], F.lit(0)).alias(c) for c in added[1:]])
