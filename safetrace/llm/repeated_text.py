"""Remove long byte strings that occur elsewhere, by ranks of growing length.

As in prefix doubling, positions are ranked by ever longer strings that start
there, and only those that share a rank go on to the next length, until the
threshold is reached. A rank is a 64-bit hash of the string, so equal strings
have equal ranks wherever they lie, and Spark finds shared ranks by grouping.

* 32 bytes: each string of the threshold's length is represented by the least
  32-byte rank inside it. Neighbours mostly share that, so they form a run, and
  only runs are sent. A run whose rank occurs once holds nothing repeated.
* a whole run: where its text occurs again, all of its strings are repeated.
* the full length: only strings in runs that are still open are ranked one by
  one, against one copy of each other run with the same 32-byte rank. Up to
  GROUPED_RUNS runs meet in a task; the strings of larger classes are counted as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.llm.tables import documents, whole
from safetrace.session import stored

LENGTH = 200
SHORT = 32
GROUPED_RUNS = 2000
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xFF51AFD7ED558CCD)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def short_ranks(data: np.ndarray) -> np.ndarray:
    """Polynomial rank of the 32 bytes from each position."""
    rank = data.astype(np.uint64)
    rank += np.uint64(1)
    for step in (1, 2, 4, 8, 16):
        longer = rank[:-step] * _power(step)
        longer += rank[step:]
        rank = longer
    return rank


def full_ranks(rank: np.ndarray, length: int) -> np.ndarray:
    """Rank of the ``length`` bytes from each position: ranks double while they fit, then the rest is put in front of the last ones."""
    short, width = rank, SHORT
    while 2 * width <= length:
        rank = rank[:-width] * _power(width) + rank[width:]
        width *= 2
    while width < length:
        # The last 32 bytes may overlap what is there; both parts still fix the string.
        step = min(SHORT, length - width)
        rank = rank[:len(rank) - step] * _MIX + short[width + step - SHORT:][:len(rank) - step]
        width += step
    return rank


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def runs_of(data: bytes, length: int) -> tuple[list, list, list, list, list]:
    """First and last start, least short rank, rank of the run's text, and whether that short rank repeats inside the document."""
    import xxhash

    if len(data) < length:
        return [], [], [], [], []
    width = length - SHORT + 1
    rank = short_ranks(np.frombuffer(data, np.uint8))
    rank ^= rank >> np.uint64(32)
    rank *= _MIX
    rank ^= rank >> np.uint64(29)
    least = _sliding(rank, width, np.minimum)
    edge = np.flatnonzero(least[1:] != least[:-1])
    first, last = np.r_[0, edge + 1], np.r_[edge, len(least) - 1]
    value = least[first]
    # A position is a minimum somewhere if the largest of the minima over it is its own rank.
    padded = np.r_[np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]
    minima = np.sort(rank[_sliding(padded, width, np.maximum) == rank])
    twice = minima[1:][minima[1:] == minima[:-1]]
    repeats = np.isin(value, twice) if len(twice) else np.zeros(len(value), bool)
    digest = xxhash.xxh3_64_intdigest
    text = [digest(data[a:b + length]) for a, b in zip(first.tolist(), last.tolist())]
    return first, last, value.view(np.int64), np.array(text, np.uint64).view(np.int64), repeats


def _document_key() -> list:
    """Marks depend on a text alone, so rows that share this key may share them."""
    return [F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc"), F.xxhash64(whole("text")).alias("text_key")]


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            docs_, keys = b.column("doc").to_numpy(), b.column("text_key").to_numpy()
            texts = b.column("text")
            for at in range(0, b.num_rows, 500):
                found = [runs_of((t.as_py() or "").encode("utf-8", "surrogatepass"), length) for t in texts[at:at + 500]]
                n = [len(f[0]) for f in found]
                cols = [np.concatenate([np.asarray(f[k]) for f in found]) for k in range(5)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(docs_[at:at + 500], n)), pa.array(np.repeat(keys[at:at + 500], n)), pa.array(cols[0].astype(np.int32)),
                     pa.array(cols[1].astype(np.int32)), pa.array(cols[2].astype(np.int64)), pa.array(cols[3].astype(np.int64)),
                     pa.array(cols[4].astype(bool))], names=["doc", "text_key", "first", "last", "least", "whole_run", "repeats"])
    return docs.select(*_document_key(), "text").mapInArrow(
        find, "doc long, text_key long, first int, last int, least long, whole_run long, repeats boolean")


def _marked_runs(runs: DataFrame) -> DataFrame:
    """Runs that may hold repeated strings: ``covered`` where all are repeated, ``tested`` where strings must be ranked one by one."""
    classes = (runs.groupBy("least").agg(F.count(F.lit(1)).alias("n"), F.max("repeats").alias("inside"), F.min("whole_run").alias("low"),
                                         F.max("whole_run").alias("high")).filter("n > 1 OR inside")
               .select("least", ((F.col("n") > 1) & (F.col("low") == F.col("high"))).alias("alike"), (F.col("n") <= GROUPED_RUNS).alias("small")))
    shared = stored(runs.join(classes, "least").drop("repeats"), "repeated_runs")
    alike = shared.filter("alike").select("doc", "text_key", "first", "last", F.lit(True).alias("covered"), F.lit(False).alias("tested"), "small", "least")
    mixed = shared.filter("NOT alike")
    texts = mixed.groupBy("least", "whole_run").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "text_key", "first")).alias("one"))
    mixed = mixed.join(texts, ["least", "whole_run"]).select(
        "doc", "text_key", "first", "last", (F.col("n") > 1).alias("covered"),
        (F.struct("doc", "text_key", "first") == F.col("one")).alias("tested"), "small", "least")
    return stored(alike.union(mixed), "repeated_marks")


_PLACE = "doc long, text_key long, "


def _run_texts(texts: DataFrame, tested: DataFrame, length: int) -> DataFrame:
    """The bytes of each tested run, with its place and class."""
    runs = tested.groupBy("doc", "text_key").agg(F.collect_list(F.struct("first", "last", "covered", "small", "least")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, key, text, found in zip(*(b.column(c).to_pylist() for c in ("doc", "text_key", "text", "runs"))):
                data = (text or "").encode("utf-8", "surrogatepass")
                rows += [(doc, key, r["first"], r["covered"], r["small"], r["least"], data[r["first"]:r["last"] + length]) for r in found]
            names = ["doc", "text_key", "first", "covered", "small", "least", "run"]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.bool_(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, types)], names=names)
    return texts.join(runs, ["doc", "text_key"]).mapInArrow(cut, _PLACE + "first int, covered boolean, small boolean, least long, run binary")


def _ranks(run: bytes, length: int) -> np.ndarray:
    return full_ranks(short_ranks(np.frombuffer(run, np.uint8)), length).view(np.int64)


def _repeated_in_groups(runs: DataFrame, length: int) -> DataFrame:
    """Starts of repeated strings in runs whose class fits in memory. Equal strings are in one class, so each class is ranked by itself."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(group: list[tuple]) -> list[tuple]:
            ranks = [_ranks(r[-1], length) for r in group]
            sizes = [len(x) for x in ranks]
            _, at = np.unique(np.concatenate(ranks), return_inverse=True)
            weight = np.repeat([2 if r[3] else 1 for r in group], sizes)
            again = (np.bincount(at, weight) > 1)[at]
            out, start = [], 0
            for r, n in zip(group, sizes):
                if not r[3]:
                    step = np.flatnonzero(np.diff(np.r_[0, again[start:start + n].view(np.int8), 0]))
                    out += [(r[0], r[1], r[2] + a, r[2] + z - 1) for a, z in zip(step[::2].tolist(), step[1::2].tolist())]
                start += n
            return out

        group: list[tuple] = []
        for b in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in b.columns)):
                if group and group[0][4] != row[4]:
                    found += repeated(group)
                    group = []
                group.append(row)
            yield _starts(found)
        if group:
            yield _starts(repeated(group))

    def _starts(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, types)], names=["doc", "text_key", "first", "last"])
    dealt = runs.filter("small").select("doc", "text_key", "first", "covered", "least", "run")
    return dealt.repartition("least").sortWithinPartitions("least").mapInArrow(compare, _PLACE + "first int, last int")


def _repeated_in_table(runs: DataFrame, length: int) -> DataFrame:
    """The same for classes of any size: every string is a row, counted before it is sent."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, key, first, covered, run in zip(*(c.to_pylist() for c in b.columns)):
                ranks = _ranks(run, length)
                n = len(ranks)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, doc)), pa.array(np.full(n, key)), pa.array(np.arange(first, first + n, dtype=np.int32)),
                                                  pa.array(ranks), pa.array(np.full(n, covered))], names=["doc", "text_key", "first", "rank", "covered"])
    strings = runs.filter("NOT small").select("doc", "text_key", "first", "covered", "run").mapInArrow(
        rank, _PLACE + "first int, rank long, covered boolean")
    again = strings.groupBy("rank").agg(F.sum(F.when(F.col("covered"), 2).otherwise(1)).alias("n")).filter("n > 1").select("rank")
    return strings.filter("NOT covered").join(again, "rank", "left_semi").select("doc", "text_key", "first", F.col("first").alias("last"))


def removed_spans(starts: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Maximal spans covered by the strings that start in the given ranges (first, last)."""
    out: list[list[int]] = []
    for first, last in sorted(starts):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last + length)
        else:
            out.append([first, last + length])
    return [(a, b) for a, b in out]


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for each row of ``docs`` (doc_id, text).

    ``spans`` are the maximal removed ranges of UTF-8 bytes, each covered by
    strings of ``length`` bytes that also start elsewhere, in another document
    or the same one. ``kept`` is what remains. Null texts are empty; texts under
    ``length`` bytes stay whole; of repeated rows none is kept, as each is a copy.
    """
    if length < 2 * SHORT:
        raise ValueError(f"length must be at least {2 * SHORT}")
    texts = docs.select("doc_id", *_document_key(), "text")
    marks = _marked_runs(stored(_runs(docs, length), "text_runs"))
    runs = stored(_run_texts(texts.select("doc", "text_key", "text"), marks.filter("tested"), length), "run_texts")
    found = marks.filter("covered").select("doc", "text_key", "first", "last").union(_repeated_in_groups(runs, length)).union(_repeated_in_table(runs, length))
    spans = found.groupBy("doc", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n, cuts, rest = [], [], []
            for text, starts in zip(b.column("text"), b.column("starts")):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                gone = removed_spans([(r["first"], r["last"]) for r in starts.as_py() or []], length)
                ends = [0, *[x for s in gone for x in s], len(data)]
                n.append(len(data))
                cuts.append([{"start": s, "end": e} for s, e in gone])
                rest.append(b"".join(data[ends[i]:ends[i + 1]] for i in range(0, len(ends), 2)))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(n, pa.int64()), pa.array(cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(rest, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])
    return texts.join(spans, ["doc", "text_key"], "left").select("doc_id", "text", "starts").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    found = remove_repeated(documents(spark, tables_dir))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
