"""Language-model scores of whole texts, beside a word-frequency baseline."""

from __future__ import annotations

import os
import struct
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.attention import START, STRIDE, Alphabet, AttentionModel, windows
from flowlens.llm.subwords import WordCache, byte_level_encoding, read_file
from flowlens.llm.tables import saved

#: Most frequent words whose counts every task holds (16 bytes each); the
#: counts of all other words are joined.
COMMON_WORDS = 100_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
#: Windows in one training step, and the steps that one task makes in all rounds.
BATCH, STEPS = 256, 800
#: Batches that a task mixes at a time.
MIXED = 1000
#: How often the tasks' models are averaged, and the learning rate of the first rounds.
ROUNDS, RATE = 8, 0.02
#: Stands for the end of a text among the words.
END = b""

PART_COLUMNS = ["row", "doc_id", "n_tokens", "n_common", "common_logs", "rare", "score"]
PART_SCHEMA = ("row bigint, doc_id bigint, n_tokens bigint, n_common bigint, common_logs double, "
               "rare array<bigint>, score double")


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return text.encode().lower().split()


def word_hash(word: bytes) -> int:
    """The value of Spark's ``xxhash64`` for the word."""
    return int.from_bytes(xxhash.xxh64_digest(word, 42), "big", signed=True)


@lru_cache(maxsize=1)
def _coder(tokenizer_json: str):
    """The encoding, and each word's hash and subword ids as a worker remembers them.

    A word's bytes are its 64-bit hash, then its 32-bit ids; ``END`` has the id after the last.
    """
    encoding = byte_level_encoding(tokenizer_json)

    def entry(word: bytes) -> bytes:
        ids = _ids(encoding, word) if word != END else [encoding.n_vocab]
        return struct.pack(f"<q{len(ids)}i", word_hash(word), *ids)

    return encoding, WordCache(entry)


def _ids(encoding, word: bytes) -> list[int]:
    return encoding.encode_ordinary(" " + word.decode())


def read_texts(texts: Iterable[str], cache: WordCache) -> tuple[np.ndarray, ...]:
    """Word hashes and subword ids of texts with their ends, and how many each text has.

    Returns the hashes of all texts end to end, their number by text, and the same for the ids.
    """
    found, n_words = [], []
    for text in texts:
        words = [*words_of(text), END]
        found += map(cache.__getitem__, words)
        n_words.append(len(words))
    n_words = np.array(n_words, np.int64)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    starts = np.cumsum(sizes) - sizes
    values = np.frombuffer(b"".join(found), "<i4")
    is_id = np.ones(len(values), bool)
    is_id[starts] = is_id[starts + 1] = False
    n_ids = np.add.reduceat(sizes - 2, np.cumsum(n_words) - n_words)
    return values[~is_id].view("<i8"), n_words, values[is_id], n_ids


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its count ``c`` over all texts; each text also ends in ``END``."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(words_of(text))
                found[END] += 1
                if len(found) > COUNTED:
                    yield pd.DataFrame(found.items(), columns=["word", "c"])
                    found = Counter()
        yield pd.DataFrame(found.items(), columns=["word", "c"])

    return (docs.select(F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(count, "word binary, c bigint").groupBy("word").agg(F.sum("c").alias("c")))


def subword_alphabet(counts: DataFrame, vocabulary) -> Alphabet:
    """The model's alphabet, from word counts; the id after the last ends a text."""
    def subwords(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _coder(vocabulary.value)[0]
        total = np.zeros(encoding.n_vocab)
        for batch in batches:
            ids = [_ids(encoding, word) for word in batch["word"]]
            times = np.repeat(batch["c"].to_numpy(np.float64), [len(i) for i in ids])
            total += np.bincount([i for part in ids for i in part], times, len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "c": total[used].astype(np.int64)})

    encoding = _coder(vocabulary.value)[0]
    found = (counts.where(F.length("word") > 0).mapInPandas(subwords, "id bigint, c bigint")
             .groupBy("id").agg(F.sum("c").alias("c")).toPandas())
    total = np.zeros(encoding.n_vocab + 1)
    total[found["id"].to_numpy(np.int64)] = found["c"]
    total[-1] = counts.where(F.length("word") == 0).agg(F.sum("c")).first()[0] or 0
    begins = np.array([piece[:1] == b" " for piece in encoding.token_byte_values()], np.int64)
    return Alphabet.from_counts(total, np.pad(begins, (0, len(total) - len(begins))))


def training_windows(docs: DataFrame, alphabet: Alphabet, vocabulary) -> DataFrame:
    """All windows of all texts, in mixed batches dealt over ``ROUNDS`` rounds.

    ``rows`` holds up to ``BATCH`` windows as 16-bit symbols. The last window
    of a text is filled up with ``START``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(alphabet.symbol.astype("<u2"))

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = _coder(vocabulary.value)[1]
        symbol = shared.value
        rng = np.random.default_rng(TaskContext.get().partitionId())
        rest = np.zeros((0, 2 * STRIDE), "<u2")
        turn = int(rng.integers(ROUNDS))

        def dealt(rows: np.ndarray) -> pd.DataFrame:
            nonlocal turn
            parts = [rows[i:i + BATCH].tobytes() for i in range(0, len(rows), BATCH)]
            turn += len(parts)
            return pd.DataFrame({"round": np.arange(turn - len(parts), turn) % ROUNDS,
                                 "rows": parts})

        for batch in batches:
            for at in range(0, len(batch), 200):
                _, _, ids, n_ids = read_texts(batch["text"].iloc[at:at + 200], cache)
                rest = np.vstack([rest, windows(symbol[ids], n_ids, START)])
                rest = rest[rng.permutation(len(rest))]
                full = len(rest) // BATCH * BATCH
                yield dealt(rest[:full])
                rest = rest[full:]
        yield dealt(rest)

    return (docs.select(F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(cut, "round int, rows binary"))


def windows_of_round(batches: DataFrame, turn: int, n_tasks: int) -> DataFrame:
    """The windows of one round in at most ``n_tasks`` parts, read from where they were written."""
    return batches.where(F.col("round") == turn).select("rows").coalesce(n_tasks)


def train_model(docs: DataFrame, alphabet: Alphabet, vocabulary) -> AttentionModel:
    """Train on every window of every text.

    In each round, tasks start from the same model, learn from their own share
    of the windows and have their results averaged. Tasks read the windows from
    where they were written, without a shuffle. Their number grows with the corpus,
    and a corpus too small for ``STEPS`` steps is read repeatedly.
    """
    context = docs.sparkSession.sparkContext
    batches = saved(training_windows(docs, alphabet, vocabulary), "training-windows", by="round")
    n_batches = batches.count()
    passes = -(-STEPS // max(1, n_batches))
    model, done = AttentionModel(), 0
    for turn in range(ROUNDS):
        start = context.broadcast((model.state, done))
        rate = RATE * min(1.0, 2 * (1 - turn / ROUNDS))

        def learn(parts: Iterable[pd.DataFrame], start=start, rate=rate) -> Iterator[pd.DataFrame]:
            own = AttentionModel()
            own.state[:], before = start.value
            steps = before
            rng = np.random.default_rng(before)
            for part in parts:
                for at in range(0, len(part), MIXED):
                    rows = np.frombuffer(b"".join(part["rows"].iloc[at:at + MIXED]), "<u2")
                    rows = rows.reshape(-1, 2 * STRIDE)
                    for _ in range(passes):
                        order = np.array_split(rng.permutation(len(rows)), -(-len(rows) // BATCH))
                        steps = own.train((rows[i].astype(np.int64) for i in order), steps, rate)
            if steps > before:
                yield pd.DataFrame({"steps": [steps - before], "state": [own.state.tobytes()]})

        learned = (windows_of_round(batches, turn, max(1, n_batches // STEPS))
                   .mapInPandas(learn, "steps bigint, state binary"))
        n_tasks, steps, total = learned.rdd.map(
            lambda r: (1, r.steps, np.float32(r.steps) * np.frombuffer(r.state, "<f4"))
        ).treeAggregate((0, 0, 0.0), _added, _added)
        if n_tasks:
            model.state[:] = (total / steps).reshape(model.state.shape)
            done += steps // n_tasks
    return model


def _added(left: tuple, right: tuple) -> tuple:
    return tuple(a + b for a, b in zip(left, right))


def score_documents(docs: DataFrame, in_training: Column,
                    tokenizer: str | None = None) -> DataFrame:
    """Score every whole text with a language model learned from some rows.

    ``in_training`` marks the rows to learn from. A text is its lower-cased
    words between ASCII white space and one end. Returns ``doc_id``,
    ``n_tokens`` (words and end), ``n_known`` (those that occur in training),
    ``train_tokens``, ``base_score`` and ``score``. ``base_score`` is the
    log10 probability under smoothed word frequencies, sum of
    log10((c + 1) / (N + V + 1)); ``score`` that under the attention model,
    over the subwords of the same words. NULL and empty texts hold the end
    alone; repeated rows score alike; other columns are not read.

    All counts and the attention model cover the whole training corpus. The most frequent words'
    counts go to every task, at a fixed size; those of rarer words are joined.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = spark.sparkContext.broadcast(read_file(spark, path).decode())
    training = docs.where(in_training)
    counts = saved(count_words(training), "word-counts")
    n_total, n_distinct = [int(n or 0) for n in
                           counts.agg(F.sum("c"), F.count("*")).first()]
    common = (counts.orderBy(F.desc("c"), "word").limit(COMMON_WORDS)
              .select(F.xxhash64("word").alias("hash"), "c").toArrow())
    hashes, common_counts = (common[name].to_numpy() for name in ("hash", "c"))
    order = np.argsort(hashes)
    alphabet = subword_alphabet(counts, vocabulary)
    model = train_model(training, alphabet, vocabulary)
    shared = spark.sparkContext.broadcast(
        (hashes[order], np.log10(common_counts[order] + 1.0), alphabet, model))

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = _coder(vocabulary.value)[1]
        known, logs, alphabet, model = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                hashes, n_words, ids, n_ids = read_texts(part["text"], cache)
                places = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hits = known[places] == hashes if len(known) else np.zeros(len(hashes), bool)
                out = []
                for doc_id, end, n in zip(part["doc_id"], np.cumsum(n_words), n_words):
                    own = slice(end - n, end)
                    hit = hits[own]
                    out.append((row, doc_id, n, int(hit.sum()),
                                float(logs[places[own][hit]].sum()), hashes[own][~hit]))
                    row += 1
                logs_of = model.log_probabilities(windows(alphabet.symbol[ids], n_ids))
                ids = np.split(ids, np.cumsum(n_ids)[:-1])
                frame = pd.DataFrame(out, columns=PART_COLUMNS[:-1])
                frame["doc_id"] = frame["doc_id"].astype("Int64")
                starts = np.cumsum([0] + [-(-len(i) // STRIDE) * STRIDE for i in ids])
                frame["score"] = [
                    float(logs_of[s:s + len(i)].sum(dtype=np.float64) + alphabet.within[i].sum())
                    / np.log(10) for s, i in zip(starts, ids)]
                yield frame

    parts = saved(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                              F.coalesce("text", F.lit("")).alias("text"))
                  .mapInPandas(score, PART_SCHEMA), "scores")
    rare = (parts.select("row", F.explode("rare").alias("hash"))
            .join(counts.select(F.xxhash64("word").alias("hash"), "c"), "hash").groupBy("row")
            .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("c") + 1)).alias("rare_logs")))
    smoothing = float(np.log10(n_total + n_distinct + 1))
    return parts.join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_total).cast("bigint").alias("train_tokens"),
        (F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
         - F.col("n_tokens") * smoothing).alias("base_score"), "score")
