"""Corpus operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import collections
import itertools
import os
import random
import tracemalloc

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flowlens.llm import (attention, fingerprints, lines, packing, pieces, quality, scoring, simhash,
                          substrings, subwords, token_counts, topk)
from flowlens.llm.tables import saved

FIELDS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _texts() -> list[str | None]:
    """Made-up prose with copies, near copies, a shared passage and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    passage = prose(60)
    base = [prose(rng.randint(1, 150)) for _ in range(30)]
    near = [base[0] + " " + prose(1) for _ in range(6)]
    shared = [f"{prose(20)}\n{passage}\n{prose(15)}" for _ in range(4)]
    odd = [None, "", "   ", "x", "a  b\t\tc\n", "▁ mark ▁", "<|endoftext|> in text", "ÄÖ ß 中文 😀",
           "z" * 3000, prose(6000)]
    return [*base, *base[:5], *near, *shared, *odd]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 12}", len(t or "")) for i, t in enumerate(_texts())]
    rows += [(None, "no id here", None, None, None), rows[3]]
    return spark.createDataFrame(rows, FIELDS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], FIELDS)


def test_fingerprints_compare_edits_and_neighbours(docs, empty):
    rows = fingerprints.compare_edits(docs).collect()
    assert len(rows) == docs.count()
    texts = dict(enumerate(_texts()))
    by_text = collections.defaultdict(set)
    for row in rows:
        text = texts.get(row.doc_id, "no id here") or ""
        assert row.n_chars == len(text)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        by_text[text].add(row.fingerprint)
    assert all(len(found) == 1 for found in by_text.values())
    long = [r for r in rows if r.n_chars > 300]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.2
    assert fingerprints.compare_edits(empty).count() == 0


def test_shared_beginning_is_parsed_once_with_the_same_result():
    text, tail = "abcabcabcdabcde" * 9, "xyzxyz"
    own, edited = fingerprints.fingerprint_with_edit(text, 50, tail)
    assert (own == fingerprints.fingerprint(text)).all()
    assert (edited == fingerprints.fingerprint(text[:50] + tail)).all()


def test_quality_learns_from_positive_and_unlabelled_texts(spark):
    # Made-up good prose, and junk that repeats one word.
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["tree", "river", "stone", "light", "moves"], k=40)) + "."
             if i % 4 else " ".join(["spam!!"] * 40) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    model = quality.train_quality(docs, labels.where("doc_id % 3 = 0"))
    scored = quality.score_quality(docs, model).collect()
    assert all(row.predicted == (row.doc_id % 4 != 0) for row in scored)
    unlearned = quality.train_quality(docs.limit(0), labels.limit(0))
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id bigint, text string")
    assert [r.score for r in quality.score_quality(odd, unlearned).collect()] == [0.5, 0.5]


def test_packing_holds_every_token_once_without_padding(docs, empty):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = collections.defaultdict(dict)
    sequences = collections.defaultdict(list)
    for row in packing.pack_documents(docs.dropDuplicates(["doc_id"]), capacity=256).collect():
        found[row.doc_id][row.start] = np.frombuffer(row.ids, "<u4").tolist()
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert list(itertools.chain(*[part for _, part in sorted(found[doc_id].items())])) == ids
    for parts in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] <= 256 and ends[-1].bit_count() == 1
    assert packing.pack_documents(empty).count() == 0


def test_closest_fill_matches_all_choices():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(1, 8))]
        chosen = packing.closest_fill(dict(collections.Counter(lengths)), 40)
        rest = sorted(lengths)[:-1]
        best = max(sum(c) for n in range(len(rest) + 1) for c in itertools.combinations(rest, n)
                   if sum(c) + max(lengths) <= 40) + max(lengths)
        assert sum(length * n for length, n in chosen.items()) == best
        assert not collections.Counter(chosen) - collections.Counter(lengths)


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows if r.doc_id is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    assert all(r.component_id == group[r.doc_id] for r in rows if r.doc_id is not None)
    assert simhash.near_duplicates(empty).count() == 0


def test_blocks_of_a_crowded_lookup_key_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    values = [1 << 40 | 1 << i for i in range(20)]
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values],
                                                            "fingerprint bigint")).collect()
    reached, todo = {values[0]}, [values[0]]
    while todo:
        at = todo.pop()
        new = {b for a, b in [*links, *[(b, a) for a, b in links]] if a == at} - reached
        reached |= new
        todo += new
    assert reached == set(values)


def test_top_k_matches_brute_force(spark, empty):
    rng = np.random.default_rng(3)
    points = rng.integers(-9, 9, size=(400, 6))
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(500, None), (550, [1.0, None]), (600, [float("nan")] * 6), (None, [9.0] * 6), rows[50]]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<double>")
    found = collections.defaultdict(list)
    for r in topk.top_k(vectors, F.col("vec_id") % 50 == 0, k=7, shard=90).orderBy("rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    for q in range(0, 400, 50):
        scores = sorted((-float(points[q] @ p), i) for i, p in enumerate(points) if i != q)
        assert found.pop(q) == scores[:7]
    assert not found
    assert topk.top_k(vectors.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("size", [10**9, 10**15])
def test_top_k_of_large_integers_is_exact(spark, size):
    rng = np.random.default_rng(5)
    # Made-up vectors whose scores differ in the last digits only; the larger ones exceed 64 bits.
    points = [[size + int(x) for x in p] for p in rng.integers(-3, 4, size=(120, 5))]
    vectors = spark.createDataFrame(list(enumerate(points)), "vec_id bigint, vector array<bigint>")
    found = topk.top_k(vectors, F.col("vec_id") % 50 == 0, k=5, shard=40).collect()
    expected = set()
    for q in range(0, 120, 50):
        scores = sorted((-min(sum(a * b for a, b in zip(points[q], p)), 2**63 - 1), i)
                        for i, p in enumerate(points) if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(row) for row in found} == expected


def test_lines_shown_by_many_sites_go(spark, empty):
    # Made-up pages that share a notice; one page is copied to every site.
    rows = [(i, f"page {i} " + "own words " * 9 + f"\nAll rights reserved.\n\nend {i}", "en",
             f"s{i % 12}", 0) for i in range(30)]
    rows += [(100 + i, "copied page\nwith two lines", "en", f"s{i}", 0) for i in range(12)]
    rows += [(None, None, None, None, None), (7, "", None, None, 0)]
    cleaned = lines.dedup_lines(spark.createDataFrame(rows, FIELDS)).collect()
    assert len(cleaned) == len(rows)
    for row in cleaned:
        if row.doc_id is not None and row.doc_id < 30 and row.text:
            assert row.text == f"page {row.doc_id} " + "own words " * 9 + f"\n\nend {row.doc_id}"
            assert row.n_removed_lines == 1 and row.n_chars == len(row.text)
        elif row.doc_id is not None and row.doc_id >= 100:
            assert row.text == "copied page\nwith two lines"
    assert lines.dedup_lines(empty).count() == 0


def test_pieces_round_trip(docs, empty):
    texts = _texts()
    for row in pieces.encode_pieces(docs).collect():
        if row.doc_id is not None:
            assert row.decoded == (texts[row.doc_id] or "")
    assert pieces.encode_pieces(empty).count() == 0


def test_pieces_have_the_best_score_of_all_segmentations():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        coder = pieces.PieceCoder(file.read())
    scores = {piece: score for piece, (_, _, score) in coder.automaton.items()}
    rng = random.Random(8)
    for _ in range(200):
        word = "".join(rng.choices("theingaor", k=rng.randint(1, 9)))
        marked = pieces.SPACE + word
        best = -np.inf
        for cuts in itertools.product([False, True], repeat=len(word)):
            at = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], len(marked)]
            best = max(best, sum(scores.get(marked[i:j], -np.inf) for i, j in zip(at, at[1:])))
        assert sum(scores[coder.text[i]] for i in coder.segment(word)) == pytest.approx(best)


def test_frequent_words_are_encoded_once():
    encoded = collections.Counter()
    cache = subwords.WordCache(lambda word: encoded.update([word]) or word.upper(), limit=20)
    for i in range(500):
        assert (cache["the"], cache[f"rare{i}"]) == ("THE", f"RARE{i}")
        assert len(cache) + len(cache.older) <= 20
    assert encoded["the"] == 1 and sum(encoded.values()) == 501


def test_long_texts_without_spaces_are_merged_like_any_other():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        counter = token_counts.PieceCounter(file.read())
    rng = random.Random(9)
    long = ["".join(rng.choices(letters, k=n)) for letters, n in (
        ("中文字的一是不了人我在有他这", 30_000), ("のはがをにでとアイウ", 30_000), ("a", 9_000), ("theingaorstl", 2_000),
        ("theingaorstl", 12_000))]
    expected = [len(library.encode(text)) for text in long]
    assert counter.count_texts(long) == expected
    marked = [token_counts.SPACE + text for text in long[:-1]]
    assert counter.count(marked).tolist() == expected[:-1]
    assert [counter._longest(text) > token_counts.LONGEST for text in marked] == [False] * 4


def test_token_counts_match_the_library(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = _texts()
    for row in token_counts.count_tokens(docs).collect():
        if row.doc_id is not None:
            text = texts[row.doc_id] or ""
            assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
    with open(path, "rb") as file:
        counter = token_counts.PieceCounter(file.read())
    rng = random.Random(4)
    parts = ["a", "ab", " ", "  ", "▁", "\n", "é", "①", "the", "aaaa", "==", "......", "0000", "ing",
             "中文", "<s>", "\0", "　"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    assert counter.count_texts(odd) == [len(ids) for ids in library.encode(odd)]
    assert token_counts.count_tokens(empty).count() == 0


def test_repeated_passages_match_brute_force(docs, empty):
    texts = [r.text for r in docs.select("text").collect()]
    windows = collections.Counter(
        tuple(w[i:i + 35]) for w in [(t or "").encode().split() for t in texts]
        for i in range(len(w) - 34))
    rows = substrings.dedup_substrings(docs).collect()
    assert len(rows) == len(texts)
    source = dict(enumerate(_texts())) | {None: "no id here"}
    for row in rows:
        words = (source[row.doc_id] or "").encode().split()
        gone = {j for i in range(len(words) - 34) if windows[tuple(words[i:i + 35])] > 1
                for j in range(i, i + 35)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert (row.text or "").encode().split() == [w for j, w in enumerate(words) if j not in gone]
    assert substrings.dedup_substrings(empty).count() == 0


def test_scores_count_all_words(docs, monkeypatch):
    monkeypatch.setattr(scoring, "COMMON_WORDS", 50)
    learned = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))
    texts = dict(enumerate(_texts())) | {None: "no id here"}
    ids = [r.doc_id for r in docs.select("doc_id").collect()]
    counts = collections.Counter(w for i in ids if i is None or i % 3 for w in
                                 [*(texts[i] or "").encode().lower().split(), b""])
    total = sum(counts.values())
    for row in scoring.score_documents(docs, learned).collect():
        words = [*(texts[row.doc_id] or "").encode().lower().split(), b""]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert row.train_tokens == total and row.score < 0


def test_model_learns_from_short_texts_and_their_ends(spark):
    # Made-up texts, each shorter than one window.
    docs = spark.createDataFrame([(i, "red green" if i % 2 else "blue") for i in range(60)],
                                 "doc_id bigint, text string")
    for row in scoring.score_documents(docs, F.lit(True)).collect():
        assert row.score > row.base_score


def test_training_windows_hold_every_subword_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path) as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    alphabet = scoring.subword_alphabet(scoring.count_words(docs), vocabulary)
    rows = scoring.training_windows(docs, alphabet, vocabulary).collect()
    targets = np.concatenate([np.frombuffer(r.rows, "<u2").reshape(-1, 32)[:, 16:].ravel()
                              for r in rows])
    encoding = scoring.byte_level_encoding(vocabulary.value)
    expected = collections.Counter()
    for row in docs.select("text").collect():
        ids = [i for w in scoring.words_of(row.text or "")
               for i in encoding.encode_ordinary(" " + w.decode())]
        expected.update(alphabet.symbol[[*ids, -1]].tolist())
    assert collections.Counter(targets[targets > 0].tolist()) == expected


def test_texts_read_together_keep_their_words_and_windows():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        encoding, cache = scoring._coder(file.read())
    texts = ["", *(text or "" for text in _texts())]
    hashes, n_words, ids, n_ids = scoring.read_texts(texts, cache)
    rows = attention.windows(ids, n_ids)
    for text in texts:
        words = scoring.words_of(text)
        own = [i for w in words for i in encoding.encode_ordinary(" " + w.decode())]
        own.append(encoding.n_vocab)
        assert hashes[:n_words[0]].tolist() == [scoring.word_hash(w) for w in [*words, b""]]
        assert ids[:n_ids[0]].tolist() == own
        n_rows = -(-len(own) // 16)
        filled = [0] * 16 + own + [1] * (n_rows * 16 - len(own))
        assert rows[:n_rows].tolist() == [filled[i * 16:i * 16 + 32] for i in range(n_rows)]
        hashes, ids, rows = hashes[n_words[0]:], ids[n_ids[0]:], rows[n_rows:]
        n_words, n_ids = n_words[1:], n_ids[1:]
    assert len(hashes) == len(ids) == len(rows) == 0


def test_training_reads_its_windows_without_a_shuffle(spark):
    rows = [(i % scoring.ROUNDS, bytearray([i])) for i in range(40)]
    batches = saved(spark.createDataFrame(rows, "round int, rows binary"), "windows", by="round")
    part = scoring.windows_of_round(batches, 3, 2)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PartitionFilters: [isnotnull(round" in plan
    assert sorted(r.rows[0] for r in part.collect()) == [3, 11, 19, 27, 35]
    assert part.rdd.getNumPartitions() <= 2


def test_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(5)
    rows = rng.integers(1, 1025, (40, 2 * attention.STRIDE))
    model = attention.AttentionModel()
    model.p["distance"][:] = rng.normal(size=2 * attention.STRIDE - 1)
    slope = model._gradient(rows)
    for name, part in model.p.items():
        direction = slope[name].reshape(part.shape) / np.linalg.norm(slope[name])
        part += np.float32(0.01) * direction
        after = -model.log_probabilities(rows).mean(dtype=np.float64)
        part -= np.float32(0.02) * direction
        before = -model.log_probabilities(rows).mean(dtype=np.float64)
        part += np.float32(0.01) * direction
        assert (after - before) / 0.02 == pytest.approx(np.linalg.norm(slope[name]), rel=0.03, abs=1e-4)


def test_short_pages_lose_boilerplate_that_outweighs_their_own_lines(spark):
    # Made-up pages of one short line between a long header and footer, and an
    # article of 40 lines to which every site adds its name.
    header, footer = "Home News Sports Weather " * 4 + "end", "All rights reserved. " * 5 + "end"
    article = "\n".join(f"line {i} of the article that many sites print" for i in range(40))
    rows = [(i, f"{header}\nown {i}\n{footer}", "en", f"s{i}", 0) for i in range(12)]
    rows += [(100 + i, f"{article}\nsite {i}", "en", f"s{i}", 0) for i in range(12)]
    for row in lines.dedup_lines(spark.createDataFrame(rows, FIELDS)).collect():
        if row.doc_id < 100:
            assert (row.text, row.n_removed_lines) == (f"own {row.doc_id}", 2)
        else:
            assert (row.text, row.n_removed_lines) == (f"{article}\nsite {row.doc_id - 100}", 0)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    # Made-up texts: one under a repeated id and without an id, one under the id of another text.
    rng = random.Random(6)
    first, second, third = (" ".join(str(rng.random()) for _ in range(50)) for _ in range(3))
    rows = [(1, first), (1, first), (None, first), (4, first), (None, second), (None, second),
            (4, third)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter(
        [(1, first), (None, second), (4, third)])
    left = corpus_pipeline.drop_repeated_passages(spark, kept, "")
    assert {row.text for row in left.collect()} == {first, second, third}


@pytest.mark.parametrize("shard", [2048, 40])
def test_top_k_counts_a_repeated_id_once(spark, shard):
    # Made-up vectors; the best ones occur several times, some with a worse vector too.
    rows = [(i, [float(i), 1.0]) for i in range(100)]
    rows += [rows[99]] * 6 + [(98, [97.5, 1.0]), (98, [98.5, 1.0]), (97, [96.5, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    found = topk.top_k(vectors, F.col("vec_id") == 1, k=5, shard=shard).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [
        (99, 100.0), (98, 99.5), (97, 98.0), (96, 97.0), (95, 96.0)]


def test_wide_ids_lose_no_document_and_no_neighbour(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["ab", "cd", "efg", "h"], k=30)) + str(i) for i in range(200)]
    ids = sorted(rng.sample(range(2**62, 2**63 - 1), 199)) + [2**63 - 1]
    found = []
    for keys in (range(200), ids):
        docs = spark.createDataFrame(list(zip(keys, texts)), "doc_id bigint, text string")
        rows = fingerprints.compare_edits(docs).collect()
        assert sorted(r.doc_id for r in rows) == list(keys)
        found.append([tuple(r)[1:] for r in sorted(rows, key=lambda r: r.doc_id)])
    assert found[0] == found[1]


def test_pipeline_stages_keep_the_columns_of_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf01)
        assert kept.columns == docs.columns
    assert 0.7 * docs.count() < kept.count() < docs.count()


def test_columns_of_any_name_pass_every_stage(spark, docs):
    clashing = ["_row", "_row_", "_key", "n_words", "n_removed", "n_removed_lines", "struck_anchors",
                "struck_windows", "key", "row", "drops", "same", "kept", "a.b", "tick`ed", "N_Removed_"]
    extra = docs.select("*", *[F.concat(F.lit(f"{c} "), "source").alias(c) for c in clashing])
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        result = stage(spark, extra, "")
        assert result.columns == extra.columns
        rows = result.collect()
        assert rows and all(r[5 + i] == (r.source and f"{c} {r.source}")
                            for r in rows for i, c in enumerate(clashing))


def test_page_of_shared_lines_alone_is_cleaned_unless_copied(spark):
    # Made-up pages: every site shows "A." and a rights line; one page is nothing else.
    rows = [(i, f"A.\nown text {i}", "en", f"s{i}", 0) for i in range(12)]
    rows += [(20 + i, f"other text {i}\nAll rights reserved.", "en", f"s{i}", 0) for i in range(12)]
    rows += [(40, "A.\nAll rights reserved.", "en", "s1", 0)]
    left = {r.doc_id: r.text for r in lines.dedup_lines(spark.createDataFrame(rows, FIELDS)).collect()}
    assert left[40] == "" and left[3] == "own text 3" and left[23] == "other text 3"


def test_quality_rejects_junk_that_it_never_saw(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeiou", k=1) + rng.choices("lmnrst", k=1) + rng.choices("aeiou", k=1)
                     + rng.choices("dgk", k=2)) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(300)]
    junk = [" ".join(f"{w}###" for w in t.split()) for t in texts[:60]]
    docs = spark.createDataFrame(enumerate(texts + junk), "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    model = quality.train_quality(docs, labels)
    fresh = [" ".join(rng.choices(words, k=80)) for _ in range(50)]
    swapped = [t.translate(str.maketrans("aeioulmnrstdgk", "kgdtsrnmluoiea")) for t in fresh]
    assert (model.score(fresh) >= 0.3).mean() > 0.95
    assert (model.score(junk) < 0.3).mean() > 0.9
    assert (model.score(swapped) < 0.3).mean() > 0.9


def _first_join(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return next(line for line in capsys.readouterr().out.splitlines() if "Join [" in line)


def test_labels_are_not_sent_to_every_task(docs, monkeypatch, capsys):
    trusted = []
    count = quality.sequence_commonness
    monkeypatch.setattr(quality, "sequence_commonness", lambda df: trusted.append(df) or count(df))
    quality.train_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert "SortMergeJoin" in _first_join(trusted[0], capsys)


def test_shared_lines_are_not_sent_to_every_task(docs, capsys):
    assert "SortMergeJoin" in _first_join(lines.dedup_lines(docs, min_sites=2), capsys)


def test_quality_training_needs_no_copy_of_its_rows():
    rows = np.random.default_rng(0).random((20_000, quality.N_FEATURES + 2)).astype(np.float16)
    tracemalloc.start()
    quality.fit_positive_unlabelled(rows, rows, 0.5, steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < rows.nbytes
