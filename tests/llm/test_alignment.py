"""Token alignment against a plain walk along both tokenizations."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from flowlens.llm import alignment

# Made-up texts: copies, special strings, odd spaces, a text that B changes, long words.
TEXTS = ["The cat sat on the mat, unbelievably.", "The cat sat on the mat, unbelievably.", None, "",
         " ", "  two  spaces\n\nand lines \n", "<|endoftext|> <s> it's", "a ▁ mark", "ÄÖ ß 中文字 😀😀",
         "z" * 3000, "naïveté 東京都 " * 50, "x y z \u0085 q", "supercalifragilistic " * 20, "0x41 <0x41>"]


def _byte_of_character():
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@pytest.fixture(scope="module")
def walk():
    """Both libraries' ids of a text, and its groups found byte by byte."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    sp = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    to_byte = _byte_of_character()

    def groups(text):
        a = bpe.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = sp.encode(text) if text else []
        of_a = [bytes(to_byte[c] for c in bpe.id_to_token(i)) for i in a]
        of_b = [bytes([int(sp.id_to_piece(i)[1:-1], 16)]) if sp.is_byte(i)
                else sp.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(of_a) != f" {text}".encode() or b"".join(of_b) != f" {text}".encode():
            return []
        found, left, right, i, j, at_a, at_b = [], [], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                left.append(a[i])
                at_a, i = at_a + len(of_a[i]), i + 1
            else:
                right.append(b[j])
                at_b, j = at_b + len(of_b[j]), j + 1
            if at_a == at_b:
                found.append((left, right))
                left, right = [], []
        return found

    return groups


def test_groups_and_link_counts_equal_a_plain_walk(spark, walk):
    expected = {i: walk(text) for i, text in enumerate(TEXTS)}
    linked = {i: Counter((x, y) for a, b in groups for x in a for y in b)
              for i, groups in expected.items()}
    documents = Counter(pair for links in linked.values() for pair in links)
    best = Counter()
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)],
                                 "doc_id bigint, text string, row string").repartition(3)
    rows = alignment.score_links(alignment.align_tokens(docs)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        groups, links = expected[row.doc_id], linked[row.doc_id]
        assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert row.n_groups == len(groups)
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert row.n_links == links.total()
        assert row.n_best == sum(n for p, n in links.items() if documents[p] == best[p[0]])
        assert row.count_sum == sum(n * documents[p] for p, n in links.items())


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.score_links(alignment.align_tokens(empty)).isEmpty()


def test_score_links_keeps_columns_with_odd_names(spark):
    rows = alignment.align_tokens(spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"))
    named = rows.selectExpr("*", "1 as row", "2 as `a.b`", "3 as n_best")
    (found,) = alignment.score_links(named).collect()
    assert (found["row"], found["a.b"], found["n_best"]) == (1, 2, 2)


def test_pointers_reach_the_last_token_of_each_group():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = [np.append(np.flatnonzero(rng.random(200) < p) + 1, 201) for p in (0.3, 0.2)]
        shared = np.intersect1d(a, b)
        of_a, of_b = alignment.group_ends(a, b)
        assert (b[of_a] == shared[np.searchsorted(shared, a)]).all()
        assert (b[of_b] == shared[np.searchsorted(shared, b)]).all()
