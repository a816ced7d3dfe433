"""Score whole documents with a language model trained on the corpus.

Every word of the training documents is counted. The counts give the unigram
score and the subwords that the model knows. The texts are then written as
windows of model inputs, which hold every input and every pair of neighbours.
The pairs are counted, and the attention part is trained in parallel: in each
round, tasks train copies of the model on a share of the windows and the copies
are averaged. After the last round, every window has been used once.
"""

from __future__ import annotations

import base64
import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.llm.attention_lm import INPUTS, PADDING, TRAINED, WINDOW, Model, log_probabilities, new_model, text_windows, train, with_counts
from safetrace.llm.tables import documents, whole
from safetrace.session import stored

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHOLE_WORDS = 8192
FREQUENT_SHARE = 2 ** 19
LONGEST_FREQUENT = 64
ROUNDS = 4
CACHED_WORDS = 400_000


def ranks_text(folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


class Subwords:
    """Ids of words: the most frequent words have their own, others are spelled in subwords. Words are bytes in lower case."""

    def __init__(self, ranks: bytes, whole_words: list[bytes]) -> None:
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self.end = len(table)
        self.size = len(table) + 1 + len(whole_words)
        self.own = {w: np.array([self.end + 1 + k], "<i4").tobytes() for k, w in enumerate(whole_words)}
        self.known = dict(self.own)

    def ids(self, words: list[bytes]) -> bytes:
        """Little-endian 32-bit ids of the words in turn."""
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
                known.update(self.own)
            for w in set(words):
                if w not in known:
                    known[w] = np.array(self.encode(" " + w.decode("utf-8", "replace")), "<i4").tobytes()
            return b"".join([known[w] for w in words])


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; tasks count before anything is sent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
        for b in batches:
            for t in b.column(0).to_pylist():
                counts.update(words_of(t))
                if len(counts) > 500_000:
                    yield rows()
                    counts.clear()
        yield rows()
    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _numbered(frequent: list[tuple[bytes, int]], subwords: Subwords) -> np.ndarray:
    """The model's input for each id: by falling frequency for the end, the leading whole words and as many subwords; the rest share the last."""
    seen = np.zeros(subwords.size)
    for word, n in frequent:
        np.add.at(seen, np.frombuffer(subwords.ids([word]), np.int32), n)
    half, whole_words = INPUTS // 2 - 1, subwords.end + 1
    leading = np.r_[whole_words + np.argsort(-seen[whole_words:], kind="stable")[:half], np.argsort(-seen[:subwords.end], kind="stable")[:half]]
    out = np.full(subwords.size, INPUTS - 1)
    out[subwords.end] = 0
    out[leading[np.argsort(-seen[leading], kind="stable")]] = np.arange(1, len(leading) + 1)
    return out


def _count_subwords(words: DataFrame, ranks: bytes, whole_words: list[bytes]) -> DataFrame:
    """(id, n): how often each id occurs in the counted words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(ranks, whole_words)
        total = np.zeros(subwords.size, np.int64)
        for b in batches:
            parts = [np.frombuffer(subwords.ids([w]), np.int32) for w in b.column("word").to_pylist()]
            if parts:
                np.add.at(total, np.concatenate(parts), np.repeat(b.column("n").to_numpy(), [len(p) for p in parts]))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])
    return words.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _windows(docs: DataFrame, encode: dict) -> DataFrame:
    """(window): the rows of :func:`text_windows` for every text, as 16-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, inputs = Subwords(encode["ranks"], encode["whole_words"]), encode["inputs"]
        mark = inputs[subwords.end]
        for b in batches:
            for at in range(0, b.num_rows, 100):
                rows = [r.tobytes() for t in b.column(0)[at:at + 100].to_pylist()
                        for r in text_windows(inputs[np.frombuffer(subwords.ids(words_of(t)), np.int32)], mark)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["window"])
    return docs.select("text").mapInArrow(run, "window binary")


def _as_array(windows: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(windows.to_pylist()), np.int16).reshape(-1, WINDOW + 1).astype(np.int64)


def _count_pairs(windows: DataFrame) -> np.ndarray:
    """How often each input (row) is followed by each other (column); tasks sum before anything is sent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(INPUTS ** 2, np.int64)
        for b in batches:
            w = _as_array(b.column(0))
            first, second = w[:, :-1].ravel(), w[:, 1:].ravel()
            real = second != PADDING
            np.add.at(total, first[real] * INPUTS + second[real], 1)
        seen = np.flatnonzero(total)
        for at in range(0, len(seen), 100_000):
            part = seen[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], names=["cell", "n"])
    counted = windows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(INPUTS ** 2)
    pairs[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    return pairs.reshape(INPUTS, INPUTS)


def _train_round(windows: DataFrame, model: Model, round_: int, workers: int) -> Model:
    """Average the models that ``workers`` tasks train on this round's windows."""
    sent = {k: v for k, v in model.items() if k != "within"}  # by far the largest table, and not trained
    share = windows.filter(F.pmod(F.xxhash64("window"), F.lit(ROUNDS)) == round_).coalesce(workers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, n = np.random.default_rng(round_), 0

        def shuffled() -> Iterator[np.ndarray]:
            nonlocal n
            for b in batches:
                n += b.num_rows
                yield rng.permutation(_as_array(b.column(0)))
        trained = train(shuffled(), sent, 0.03 * 0.6 ** round_)
        if not n:
            return
        flat = np.concatenate([trained[k].ravel() for k in TRAINED]).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["i", "v"])
    means = share.mapInArrow(run, "i long, v double").groupBy("i").agg(F.avg("v").alias("v")).toPandas().sort_values("i").v.to_numpy(np.float32)
    if not len(means):
        return model
    out, at = dict(model), 0
    for k in TRAINED:
        out[k] = means[at:at + model[k].size].reshape(model[k].shape)
        at += model[k].size
    return out


def fit(docs: DataFrame, words: DataFrame, ranks: bytes | None = None, workers: int | None = None) -> dict:
    """Train on the texts of ``docs``, whose counted words are ``words``. The model's size does not grow with the corpus.

    Frequent words, at most 2**19, are gathered; all others are only counted.
    """
    ranks = ranks or ranks_text()
    n_docs = docs.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = total + n_docs, distinct + (n_docs > 0)
    frequent = [(bytes(r.word), r.n) for r in words.filter((F.col("n") * FREQUENT_SHARE >= total) & (F.octet_length("word") <= LONGEST_FREQUENT)).collect()]
    frequent.sort(key=lambda x: (-x[1], x[0]))
    whole_words = [w for w, _ in frequent[:WHOLE_WORDS]]
    subwords = Subwords(ranks, whole_words)
    inputs = _numbered(frequent, subwords)
    counted = _count_subwords(words, ranks, whole_words).toArrow()
    ids = np.zeros(subwords.size)
    ids[counted["id"].to_numpy()] = counted["n"].to_numpy()
    ids[subwords.end] = n_docs
    windows = stored(_windows(docs, {"ranks": ranks, "whole_words": whole_words, "inputs": inputs}), "windows")
    by_input = np.bincount(inputs, ids, INPUTS)
    model = with_counts(new_model(), _count_pairs(windows), by_input)
    emission = np.log((ids + 1) / np.bincount(inputs, ids + 1, INPUTS)[inputs])
    fitted = {"ranks": ranks, "whole_words": whole_words, "inputs": inputs, "emission": emission, "frequent": dict(frequent), "total": total,
              "distinct": distinct, "ends": n_docs}
    for k in range(ROUNDS):
        model = _train_round(windows, model, k, workers or docs.sparkSession.sparkContext.defaultParallelism)
    return {**fitted, "model": model}


def score(docs: DataFrame, words: DataFrame, fitted: dict) -> DataFrame:
    """Add n_tokens, n_known, base_score and score to ``docs``, whose column ``text`` goes.

    The base score of rare words needs the whole count table: they are joined to it.
    """
    below = math.log10(fitted["total"] + fitted["distinct"] + 1)
    shared = docs.sparkSession.sparkContext.broadcast(fitted)
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        from pyspark import TaskContext

        f = shared.value
        subwords, inputs, emission, model = Subwords(f["ranks"], f["whole_words"]), f["inputs"], f["emission"], f["model"]
        logs = {w: math.log10(n + 1) for w, n in f["frequent"].items()}
        end, row = np.array([subwords.end], "<i4").tobytes(), TaskContext.get().partitionId() << 40
        for b in batches:
            n, known, base, scores, rare = [], [], [], [], []
            for at in range(0, b.num_rows, 100):
                sequences = []
                for t in b.column("text")[at:at + 100].to_pylist():
                    words_ = words_of(t)
                    found = [logs.get(w) for w in words_]
                    others = [w for w, x in zip(words_, found) if x is None]
                    n.append(len(words_) + 1)
                    known.append(len(words_) - len(others) + (f["ends"] > 0))
                    base.append(sum(x for x in found if x is not None) + math.log10(f["ends"] + 1) - (len(words_) + 1) * below)
                    rare.append(np.frombuffer(b"".join([xxhash.xxh64_digest(w, 42) for w in others]), ">i8").astype(np.int64))
                    sequences.append(np.frombuffer(subwords.ids(words_) + end, np.int32))
                ids = np.concatenate(sequences)
                ends = np.cumsum([len(s) for s in sequences])
                natural = log_probabilities(inputs[ids], ends, model) + np.add.reduceat(emission[ids], np.r_[0, ends[:-1]])
                scores += (natural / math.log(10)).tolist()
            made = [pa.array(np.arange(row, row + b.num_rows)), pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
                    pa.array(scores, pa.float64()), pa.array(rare, pa.list_(pa.int64()))]
            row += b.num_rows
            yield pa.RecordBatch.from_arrays([b.column(c) for c in kept] + made, names=kept + ["row", "n_tokens", "known", "base", "score", "rare"])
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    scored = stored(docs.mapInArrow(run, f"{fields + ', ' if kept else ''}row long, n_tokens long, known long, base double, score double, rare array<long>"), "scores")
    counts = words.select(F.xxhash64("word").alias("rare_word"), F.col("n").alias("rare_n"))
    rare = (scored.select("row", F.explode("rare").alias("rare_word")).join(counts, "rare_word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("rare_n") + 1)).alias("rare_base")))
    return scored.join(rare, "row", "left").select(*[F.col(f"`{c}`") for c in kept], "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                                                   (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; those whose id's checksum leaves 2 when divided by 7 are held out from training.

    A null id counts as an empty one and is trained on. A null or empty text has its end as only token.
    """
    docs = documents(spark, tables_dir)
    held = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 7 == 2
    training = docs.filter(~held).select(whole("text").alias("text"))
    words = stored(count_words(training), "word_counts")
    fitted = fit(training, words)
    found = score(docs.withColumn("held_out", held), words, fitted)
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(fitted["total"]).cast("long").alias("train_tokens"), "base_score", "score")
