"""Rule statistics against plain counts, and the forest on texts it has not seen."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from flowlens.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = ["river", "stone", "of", "the", "light", "moves", "slowly", "under", "trees", "and", "it", "grows"]


def _counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def _good(rng, n=80):
    """Made-up prose in sentences."""
    return " ".join(" ".join(rng.choices(WORDS, k=9)).capitalize() + "." for _ in range(n // 9))


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "a b c a b c", "a a a a", "é ß ü\n\n| & \x0b#\n| & \x0b#", "x" * 5000,
             *["".join(rng.choices(["a ", "b ", "c\n", "$", "ü", "\t", "#\n"], k=200)) for _ in range(40)]]
    found = rules.judge_documents(_table(spark, texts), rules.RuleModel(None, 0.0)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row[1:6]) == _counts(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert row.kept == (not row.base_failed)


def test_forest_rejects_junk_and_keeps_good_texts_it_has_not_seen(spark):
    rng = random.Random(4)
    def junk():
        # Made-up junk: shouted words, and words between bars.
        return rng.choice([_good(rng).upper().replace(" ", "!! "), _good(rng).replace(" ", " | ")])

    texts = [junk() if i % 5 == 0 else _good(rng, rng.randint(80, 400)) for i in range(1200)]
    docs = _table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(800)], "doc_id bigint, quality int")
    rows = rules.judge_documents(docs, rules.train_rules(docs, labels)).where("doc_id >= 800 and not base_failed")
    kept = {bad: np.mean([r.kept for r in rows.collect() if (r.doc_id % 5 == 0) == bad]) for bad in (True, False)}
    assert kept[True] < 0.1 and kept[False] > 0.95


def test_without_labels_or_documents_nothing_is_an_anomaly(spark):
    docs = _table(spark, [_good(random.Random(5))])
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    model = rules.train_rules(docs, none)
    assert [r.kept for r in rules.judge_documents(docs, model).collect()] == [
        not r.base_failed for r in rules.judge_documents(docs, model).collect()]
    assert rules.judge_documents(docs.where("false"), model).isEmpty()


def test_every_labelled_document_teaches_however_many_labels_there_are(spark):
    rng = random.Random(6)
    # Made-up texts; the shouted ones are labelled as bad.
    texts = [_good(rng) if i % 4 else _good(rng).upper().replace(" ", "!! ") for i in range(60)]
    docs = _table(spark, texts)
    labels = spark.range(60).selectExpr("id AS doc_id", "int(id % 4 <> 0) AS quality")
    more = spark.range(60, 400_000).selectExpr("id AS doc_id", "1 AS quality")
    few, many = [rules.train_rules(docs, known) for known in (labels, labels.union(more))]
    assert few.forest is not None and many.forest is not None
    assert few.shortest == many.shortest and np.array_equal(few.forest.path, many.forest.path)
