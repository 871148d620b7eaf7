"""Quality rules whose limits an isolation forest finds.

Rules such as "not too many symbols" or "few repeated lines" need a limit each,
and a document may be odd without breaking any of them. Here the statistics
behind the rules are judged together: trees of random splits are grown from
trusted good documents, and a document that few splits set apart from them is an
anomaly (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008). Labelled documents
show which path length still is a good one's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import saved

#: What is counted in every text. The first five are also returned as columns.
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_capitals", "n_digits", "n_marks", "n_bare_words")

SYMBOLS, CAPITALS, DIGITS, MARKS, LETTERS, BLANKS, INNER = range(7)


def _byte_classes() -> np.ndarray:
    """The class of every byte; letters beyond ASCII count by their first byte."""
    classes = np.full(256, MARKS, np.uint8)
    for kind, members in ((SYMBOLS, b"#*$%&|<>"), (CAPITALS, range(65, 91)), (DIGITS, range(48, 58)),
                          (LETTERS, range(97, 123)), (BLANKS, b" \t\n\x0b\x0c\r"),
                          (INNER, range(128, 192)), (LETTERS, range(192, 256))):
        classes[list(members)] = kind
    return classes


CLASSES = _byte_classes()
HOLDS_TEXT = np.isin(np.arange(7), (CAPITALS, DIGITS, LETTERS))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of ``window`` words found twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(word, len(known)) for word in words])
    keys = ids[:n]
    for step in range(1, window):
        keys = np.unique(keys * len(known) + ids[step:n + step], return_inverse=True)[1]
    again = np.bincount(keys)[keys] > 1
    covered = np.zeros(len(words), bool)
    for step in range(window):
        covered[step:n + step] |= again
    return int(covered.sum())


def statistics(text: str) -> tuple[int, ...]:
    """The ``STATISTICS`` of a whole text. Words are runs between ASCII white space."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    kinds = CLASSES[np.frombuffer(data, np.uint8)]
    n = np.bincount(kinds, minlength=7)
    outside = np.concatenate([[True], kinds == BLANKS, [True]])
    starts = np.flatnonzero(outside[:-2] & ~outside[1:-1])
    bare = len(words) - np.count_nonzero(np.add.reduceat(HOLDS_TEXT[kinds], starts)) if words else 0
    return (len(words), int(n.sum() - n[BLANKS] - n[INNER]), int(n[SYMBOLS]),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), int(n[CAPITALS]),
            int(n[DIGITS]), int(n[MARKS]), int(bare))


def rates(counts: np.ndarray) -> np.ndarray:
    """What the rules compare: statistics per word, line or character."""
    (n_words, chars, symbols, dup_lines, repeats, lines, capitals, digits, marks,
     bare) = np.maximum(counts, 0).astype(float).T
    words, lines, letters = [np.maximum(n, 1) for n in (n_words, lines, chars)]
    return np.column_stack([chars / words, symbols / words, dup_lines / lines, repeats / words,
                            capitals / letters, digits / letters, marks / words, bare / words])


def _usual_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which random splits isolate one of ``n`` rows."""
    n = np.maximum(n, 1).astype(float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


def grow_tree(rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int,
              depth: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Column and cut of each inner node of one tree of random splits, and each leaf's path.

    ``low`` and ``high`` are the limits of all trees' rows. Cuts are drawn from a
    range half as wide again on both sides as the rows of a node, so that space
    where no row lies is cut off early.
    """
    rng = np.random.default_rng([1, seed])
    inner = 2**depth - 1
    column, cut = rng.integers(0, rows.shape[1], inner), np.zeros(inner)
    margin = (high - low) / 2 + 1e-9
    parts, boxes = [rows], [(low - margin, high + margin)]
    for node in range(inner):
        part, (least, most) = parts[node], boxes[node]
        c = column[node]
        a, b = least[c], most[c]
        if len(part):
            values = part[:, c]
            spread = (values.max() - values.min()) / 2 + 1e-9
            a, b = max(a, values.min() - spread), min(b, values.max() + spread)
        at = cut[node] = rng.uniform(a, b)
        below = part[:, c] < at
        parts += [part[below], part[~below]]
        upper, lower = most.copy(), least.copy()
        upper[c] = lower[c] = at
        boxes += [(least, upper), (lower, most)]
    sizes = np.array([len(p) for p in parts])
    # A node without rows, or with one, ends the path where it began.
    steps = np.zeros(len(sizes))
    for node in range(1, len(sizes)):
        parent = (node - 1) // 2
        steps[node] = steps[parent] + (sizes[parent] > 1)
    return column, cut, steps[inner:] + _usual_path(sizes[inner:])


@dataclass(frozen=True)
class IsolationForest:
    """Trees of random splits, stored as full binary trees in level order."""

    column: np.ndarray
    cut: np.ndarray
    path: np.ndarray

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean depth at which the trees set each row apart; short for anomalies."""
        total = np.zeros(len(rows))
        everyone = np.arange(len(rows))
        inner = self.column.shape[1]
        for column, cut, path in zip(self.column, self.cut, self.path):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[everyone, column[node]] >= cut[node])
            total += path[node - inner]
        return total / len(self.column)


@dataclass(frozen=True)
class RuleModel:
    """A forest grown from good documents, and the shortest path that still is good."""

    forest: IsolationForest | None
    shortest: float

    def path_length(self, counts: np.ndarray) -> np.ndarray:
        if self.forest is None:
            return np.zeros(len(counts))
        return self.forest.path_length(rates(counts))


def best_cut(paths: np.ndarray, good: np.ndarray, bad: np.ndarray, care: float = 3) -> float:
    """The path length from which on documents are kept.

    ``good`` and ``bad`` count the documents of each of the ascending ``paths``.
    The cut loses the least good documents and keeps the least bad ones, as shares
    of either; a good document's loss weighs ``care`` times as much.
    """
    lost = (np.cumsum(good) - good) / max(good.sum(), 1)
    kept = 1 - (np.cumsum(bad) - bad) / max(bad.sum(), 1)
    return float(paths[np.argmin(care * lost + kept)])


def base_failure(n_words, n_repeat_words):
    """Whether a text is too short, or repeats itself in more than half of its words."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def grow_forest(good: DataFrame, trees: int = 200, least: int = 256) -> IsolationForest | None:
    """Grow trees from all rows of ``doc_id`` and ``rates``; None without rows.

    The rows are dealt among the trees. Each goes to one tree at least, and to
    more while a tree would have fewer than about ``least`` rows.
    """
    n_rates = rates(np.zeros((1, len(STATISTICS)))).shape[1]
    n, *limits = good.agg(F.count("*"), *[f(F.col("rates")[i]) for f in (F.min, F.max)
                                          for i in range(n_rates)]).first()
    if not n:
        return None
    low, high = np.array(limits, float).reshape(2, -1)
    shares = F.sequence(F.lit(1), F.lit(min(trees, -(-trees * least // n))))
    dealt = good.select("rates", F.explode(F.array_distinct(F.transform(
        shares, lambda i: F.pmod(F.xxhash64("doc_id", i), F.lit(trees))))).alias("tree"))

    def grow(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        column, cut, path = grow_tree(np.stack(rows["rates"]), low, high, int(key[0]))
        return pd.DataFrame({"tree": key, "column": [column], "cut": [cut], "path": [path]})

    grown = sorted(dealt.groupBy("tree").applyInPandas(
        grow, "tree bigint, column array<bigint>, cut array<double>, path array<double>").collect())
    return IsolationForest(*[np.array([tree[i] for tree in grown]) for i in (1, 2, 3)])


def train_rules(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Learn from all documents that have a ``quality`` label (0 or 1).

    Half of the good ones grow the forest. The cut is calibrated on all the
    others, whose paths the forest has not seen; the driver gets the number of
    documents per step of 1/1024 in path length. Documents that fail the base
    rules teach nothing. Without two good documents and a bad one, nothing counts
    as an anomaly.
    """
    @F.pandas_udf("array<double>")
    def rated(texts: pd.Series) -> pd.Series:
        counts = np.array([statistics(text or "") for text in texts], np.int64)
        counts = counts.reshape(-1, len(STATISTICS))
        fit = ~base_failure(counts[:, 0], counts[:, 4])
        return pd.Series([row if ok else None for row, ok in zip(rates(counts), fit)], dtype=object)

    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    # Texts are rated where they are read, so that only their rates are shuffled.
    rows = saved(docs.select("doc_id", rated("text").alias("rates")).join(known, "doc_id")
                 .where("rates is not null")
                 .select("doc_id", "rates", (F.col("quality") == 1).alias("good"),
                         (F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(2)) == 0).alias("half")),
                 "rated-documents")
    forest = grow_forest(rows.where("good and half"))
    if forest is None:
        return RuleModel(None, 0.0)

    @F.pandas_udf("double")
    def path_length(rated_: pd.Series) -> pd.Series:
        return pd.Series(forest.path_length(np.stack(rated_)) if len(rated_) else [], dtype=float)

    found = (rows.where("not (good and half)")
             .groupBy(F.floor(path_length("rates") * 1024).alias("step"))
             .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
             .orderBy("step").collect())
    steps, good, bad = np.array(found, np.int64).reshape(-1, 3).T
    if not good.any() or not bad.any():
        return RuleModel(None, 0.0)
    return RuleModel(forest, best_cut(steps / 1024, good, bad))


def judged(model: RuleModel, text: str) -> Column:
    """A struct of the returned statistics and the ``path_length`` of column ``text``."""
    fields = [f"{name} bigint" for name in STATISTICS[:5]]

    @F.pandas_udf(", ".join([*fields, "path_length double"]))
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _judgements(model, texts)

    return judge(text)


def _judgements(model: RuleModel, texts: Iterable[str | None]) -> pd.DataFrame:
    counts = np.array([statistics(text or "") for text in texts], np.int64)
    counts = counts.reshape(-1, len(STATISTICS))
    frame = pd.DataFrame(counts[:, :5], columns=STATISTICS[:5])
    return frame.assign(path_length=model.path_length(counts))


def judge_documents(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Statistics and verdict of every whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words in three-word
    windows found twice or more), ``path_length``, ``base_failed`` (fewer than 50
    words, or more than half of them repeated) and ``kept``: neither failed nor an
    anomaly. A NULL text has no words and fails. Repeated rows are judged alike;
    other columns are not read.
    """
    return (docs.select("doc_id", judged(model, "text").alias("found")).select("doc_id", "found.*")
            .withColumn("base_failed", base_failure(F.col("n_words"), F.col("n_repeat_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= model.shortest)))
