"""Secrets in texts: fixed patterns, and a character network for what they miss.

Patterns name assignments of passwords and tokens, cloud access keys and long
hexadecimal strings. Every other run of key-like characters with a digit in it
is a candidate, which the network judges together with the text around it. It
learns from all labelled findings: tasks train copies of it on their shares, and
the copies are averaged after each pass. Its probabilities are calibrated on all
findings held back from training, and the threshold is the highest that keeps
the wanted recall there.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.llm.char_cnn import as_codes, calibrate, logits, new_state, threshold, train, trained_model
from safetrace.llm.tables import documents, per_document
from safetrace.session import stored

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
KEYWORDS = ("passw", "secret", "token", "api")
BEFORE, PIECE, AFTER = 24, 48, 16
PASSES, FINDINGS_PER_COPY = 12, 30_000
_DIGITS = b"0123456789"
_HEX_RUN = bytes(120 if c in b"0123456789abcdef" else 32 for c in range(256))

Span = tuple[int, int, str]


def pattern_spans(text: str, plain: bytes) -> list[Span]:
    """(start, end, kind) of what the patterns find. ``plain`` has a byte for each character of ``text``."""
    out: list[Span] = []
    lower = plain.lower()
    if any(k.encode() in lower for k in KEYWORDS):
        out += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in plain:
        out += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"x" * 24 in plain.translate(_HEX_RUN):
        out += [(m.start(), m.end(), "hex") for m in HEX.finditer(text) if len(m[0]) >= 24]
    return out


def candidates(text: str, plain: bytes) -> list[tuple[int, int]]:
    """Runs of 12 or more key-like characters with a digit."""
    if len(plain.translate(None, _DIGITS)) == len(plain):
        return []
    return [m.span() for m in CANDIDATE.finditer(text) if any(c in "0123456789" for c in m[0])]


def windows(text: str, start: int, end: int) -> list[str]:
    """The candidate in pieces, each with what stands around it; most candidates are one piece."""
    return [text[max(0, at - BEFORE):at].rjust(BEFORE) + text[at:min(end, at + PIECE)].ljust(PIECE) + text[min(end, at + PIECE):][:AFTER]
            for at in range(start, end, PIECE)]


def one_byte_each(text: str) -> bytes:
    return text.encode("latin-1", "replace")


def labelled_findings(docs: DataFrame, text: str = "text") -> DataFrame:
    """(window, label) for each candidate: 1 where a pattern names it a secret, else 0. Use it where no reviewed findings exist."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for t in b.column(0).to_pylist():
                t = t or ""
                plain = one_byte_each(t)
                found = candidates(t, plain)
                named = pattern_spans(t, plain) if found else []
                for s, e in found:
                    label = int(any(a < e and s < z for a, z, _ in named))
                    rows += [(w, label) for w in windows(t, s, e)]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()), pa.array([x for _, x in rows], pa.int32())],
                                             names=["window", "label"])
    return docs.select(text).mapInArrow(run, "window string, label int")


def _train_pass(shares: DataFrame, state: np.ndarray, positive: float, nth: int) -> np.ndarray:
    """The mean of the copies that train on one partition each, weighted by their findings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, n = np.random.default_rng(nth), 0

        def shuffled() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal n
            for b in batches:
                n += b.num_rows
                order = rng.permutation(b.num_rows)
                yield as_codes(b.column("window").to_pylist(), BEFORE + PIECE + AFTER)[order], b.column("label").to_numpy()[order]
        own = train(shuffled(), state, positive)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own))), pa.array(own * n), pa.array(np.full(len(own), n))], names=["i", "v", "n"])
    sums = shares.mapInArrow(run, "i long, v double, n long").groupBy("i").agg((F.sum("v") / F.sum("n")).alias("v")).toArrow()
    out = np.empty_like(state)
    out[sums["i"].to_numpy()] = sums["v"].to_numpy()
    return out


def _held_scores(held: DataFrame, model: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The network's scores of ``held``, rounded down to hundredths, with labels and how often each occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            z = logits(as_codes(b.column("window").to_pylist(), BEFORE + PIECE + AFTER), model)
            yield pa.RecordBatch.from_arrays([pa.array(np.floor(np.clip(z, -100, 100) * 100).astype(np.int64)), b.column("label")], names=["score", "label"])
    found = held.mapInArrow(run, "score long, label int").groupBy("score", "label").agg(F.count(F.lit(1)).alias("n")).orderBy("score", "label").toArrow()
    return found["score"].to_numpy() / 100, found["label"].to_numpy(), found["n"].to_numpy()


def fit_detector(findings: DataFrame, recall: float = 0.995) -> dict:
    """Train, calibrate and set the threshold on all labelled findings.

    Every fifth finding is held back for calibration. Without findings of both
    labels the detector accepts nothing.
    """
    held = F.pmod(F.xxhash64("window"), F.lit(5)) == 0
    distinct = stored(findings.distinct(), "findings")
    n = {(r.held, r.label): r["count"] for r in distinct.groupBy(held.alias("held"), "label").count().collect()}
    if len(n) < 4:
        return {"threshold": 2.0}
    learned = n[False, 0] + n[False, 1]
    copies = min(distinct.sparkSession.sparkContext.defaultParallelism, math.ceil(learned / FINDINGS_PER_COPY))
    mixed = distinct.filter(~held).orderBy(F.xxhash64("window", F.lit(1)), "window", "label")
    shares = mixed.coalesce(copies).persist(StorageLevel.MEMORY_AND_DISK)
    state = new_state()
    try:
        for nth in range(PASSES):
            state = _train_pass(shares, state, n[False, 1] / learned, nth)
    finally:
        shares.unpersist()
    model = trained_model(state)
    scores, labels, counts = _held_scores(distinct.filter(held), model)
    slope, offset = calibrate(scores, labels, counts)
    sure = 1 / (1 + np.exp(-(slope * scores + offset)))
    return {**model, "slope": slope, "offset": offset, "threshold": max(0.5, threshold(sure, labels, counts, recall))}


def probabilities(texts: list[str], detector: dict) -> np.ndarray:
    z = detector["slope"] * logits(as_codes(texts, BEFORE + PIECE + AFTER), detector) + detector["offset"]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def find_secrets(docs: DataFrame, detector: dict, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (start, end, kind) in characters, by start and then kind.

    The network's spans have kind ``model`` and never touch a pattern's. Null and empty texts have none.
    """
    def spans(value: str | None) -> tuple:
        value = value or ""
        plain = one_byte_each(value)
        found = pattern_spans(value, plain)
        if detector["threshold"] <= 1:
            rest = [(s, e) for s, e in candidates(value, plain) if not any(a < e and s < z for a, z, _ in found)]
            pieces = [(k, w) for k, (s, e) in enumerate(rest) for w in windows(value, s, e)]
            if pieces:
                sure = probabilities([w for _, w in pieces], detector)
                found += [(*rest[k], "model") for k in {k for (k, _), p in zip(pieces, sure) if p >= detector["threshold"]}]
        found.sort(key=lambda x: (x[0], KINDS.index(x[2])))
        return [x[0] for x in found], [x[1] for x in found], [x[2] for x in found]
    made = per_document(docs, text, spans, "secret_starts array<int>, secret_ends array<int>, secret_kinds array<string>")
    zipped = F.transform(F.arrays_zip("secret_starts", "secret_ends", "secret_kinds"), lambda x: F.struct(
        x["secret_starts"].alias("start"), x["secret_ends"].alias("end"), x["secret_kinds"].alias("kind")))
    return made.withColumn("secrets", zipped).drop("secret_starts", "secret_ends", "secret_kinds")


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace each span of ``secrets`` by ``mark`` and drop that column; overlapping spans give one mark.

    The text is rebuilt from what lies between the spans. A null text stays null.
    """
    col = F.col(text)
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("done"))
    rebuilt = F.aggregate("secrets", start, lambda acc, s: F.when(s["end"] < acc["at"], acc).otherwise(F.struct(
        F.greatest(acc["at"], s["end"] + 1).alias("at"),
        F.concat(acc["done"], F.when(s["start"] + 1 >= acc["at"], F.concat(F.substring(col, acc["at"], s["start"] + 1 - acc["at"]), F.lit(mark)))
                 .otherwise(F.lit(""))).alias("done"))),
        lambda acc: F.concat(acc["done"], F.substring(col, acc["at"], F.length(col))))
    return docs.withColumn(text, F.when(F.size("secrets") > 0, rebuilt).otherwise(col)).drop("secrets")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document; the network learns from what the patterns name in the same documents."""
    docs = documents(spark, tables_dir)
    found = find_secrets(docs, fit_detector(labelled_findings(docs)))

    def spelled(kinds: tuple[str, ...]):
        named = F.filter("secrets", lambda x: x["kind"].isin(*kinds))
        return F.array_join(F.transform(named, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(F.encode(spelled(KINDS[:3]), "UTF-8"), 256).alias("base_sha256"), spelled(KINDS).alias("spans"), count("model"))
