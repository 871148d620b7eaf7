"""Subword ids of whole texts, one distinct word at a time.

Byte-level BPE never joins text across a single space between two words, so a
text is cut there and each distinct word is encoded once per worker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: Single spaces with a non-space character on either side.
GAP = re.compile(r"(?<=\S) (?=\S)")

#: Characters of the longest words that are remembered; longer ones rarely come again.
LONGEST = 200

#: Split pattern of byte-level BPE vocabularies of the GPT-2 family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordCache(dict):
    """Encoded words by word, at most ``limit`` of them.

    When half of them are new, those not used since the last such time are forgotten,
    so frequent words stay. Words over ``LONGEST`` are encoded each time.
    """

    def __init__(self, encode, limit: int = 800_000):
        super().__init__()
        self.encode = encode
        self.limit = limit
        self.older = {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.encode(word)
            if len(word) > LONGEST:
                return value
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write bytes as printable characters.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level BPE ``tokenizer.json``.

    Ids of such a vocabulary are merge ranks. Its special tokens are found
    inside texts, as the file's own library does by default.
    """
    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = _byte_of_character()
    ranks = {bytes(to_byte[c] for c in piece): i
             for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def read_file(spark, path: str) -> bytes:
    """A vocabulary file's bytes, read by Spark so that any store will do."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def text_portions(batch: pa.RecordBatch, size: int = 500_000) -> Iterator[list[pa.Array]]:
    """The columns of parts of a batch (its second is text) with about ``size`` bytes, or one row."""
    filled = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(False) + 1000)
    start = 0
    while start < batch.num_rows:
        before = filled[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(filled, before + size, "right")))
        yield batch.slice(start, end - start).columns
        start = end
