"""Collocations: phrases whose words keep together, from exact counts of all phrases.

Counts are kept as sorted streams, not in hash tables. Each place in a text gives
one window of up to four words. Windows are dealt to tasks by ranges and sorted,
so every shorter phrase is a prefix that a run of neighbours shares, and one
pass over a task's stream counts phrases of all lengths. A phrase that lies across
the border between two tasks is counted in both and summed.

The frequent phrases are then read in two orders, by their first words and by
their last: sort-merge joins with the counts give the left and the right part of every cut, and
what the phrase grows to by a word on either side.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.llm.tables import cut_lineage, partitions
from safetrace.operators.ranking import top_k
from safetrace.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
HELD_WINDOWS, HELD_PHRASES = 1 << 19, 1 << 14
SAMPLED_DOCUMENTS, SAMPLES_PER_TASK = 4096, 64
_PIECES = bytes.maketrans(b".,;:!?\r\x0b\x0c\t", b"\n" * 9 + b" ")
#: Words are joined by a zero byte, which sorts before all others; where a text holds one itself, it is spelled in two.
_ESCAPES = (b"\x01", b"\x01\x04"), (b"\x00", b"\x01\x03")


def _spelled(text: bytes) -> bytes:
    for a, b in _ESCAPES:
        if a in text:
            text = text.replace(a, b)
    return text


def windows_of(text: bytes, lang: bytes) -> list[bytes]:
    """The language and up to ``LONGEST`` words from every place in a text, joined by zero bytes; a window ends where its piece does."""
    out: list[bytes] = []
    for piece in _spelled(text).lower().translate(_PIECES).split(b"\n"):
        words = piece.split()
        if len(words) >= LONGEST:
            out += map(b"\0".join, zip(repeat(lang), *[words[k:] for k in range(LONGEST)]))
        out += [b"\0".join((lang, *words[-k:])) for k in range(1, min(LONGEST, len(words) + 1))]
    return out


def _windows(docs: DataFrame, borders: list[bytes]) -> DataFrame:
    """(task, phrase, n): windows, counted before they are sent; ``borders`` part the ranges of the tasks.

    They come in long sorted runs, which compress well and leave the receiving task little to sort.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(n: Counter) -> pa.RecordBatch:
            phrases = sorted(n)
            edges = [0, *(bisect_left(phrases, x) for x in borders), len(phrases)]
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(edges) - 1, dtype=np.int32), np.diff(edges))), pa.array(phrases, pa.binary()),
                                               pa.array([n[x] for x in phrases], pa.int64())], names=["task", "phrase", "n"])
        n: Counter = Counter()
        for b in batches:
            for text, lang in zip(b.column("text").cast(pa.binary()), b.column("lang").cast(pa.binary())):
                n.update(windows_of(text.as_py() or b"", _spelled(lang.as_py())))
                if len(n) >= HELD_WINDOWS:
                    yield rows(n)
                    n.clear()
        yield rows(n)
    return docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).mapInArrow(run, "task int, phrase binary, n long")


def _without_rare_pairs(windows: Iterator[tuple[bytes, int]], least: int) -> Iterator[tuple[bytes, int]]:
    """A task's sorted windows, those that start with a rare pair of words summed and cut to the first word.

    The first and the last pair may lie in other tasks too, so they stay.
    """
    pair, word, held, total, passing = None, b"", [], 0, False
    for phrase, n in windows:
        if pair is None or not phrase.startswith(pair):
            first = phrase.find(b"\0", phrase.find(b"\0") + 1)
            second = phrase.find(b"\0", first + 1)
            now = None if first < 0 else phrase[:second + 1] if second > 0 else phrase + b"\0"
            if now is None or now != pair:
                if held:
                    yield word, total
                passing = not word
                pair, word, held, total = now, phrase[:first] if now else phrase, [], 0
        if passing or pair is None:
            yield phrase, n
            continue
        held.append((phrase, n))
        total += n
        if total >= least:
            yield from held
            held, passing = [], True
    yield from held


def _count_prefixes(windows: DataFrame, least: int) -> DataFrame:
    """(phrase, words, n): counts of all prefixes of each task's sorted windows.

    Under ``least``, only those are kept that other tasks may hold too: the prefixes of a task's first and last window.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[bytes] = []  # the language and words of the last window
        counts: list[int] = []  # of its prefixes, without what longer ones will add
        shared = 0              # how many of them the task's first window has too
        out: list[tuple[bytes, int, int]] = []

        def close(depth: int, keep: int) -> None:
            while len(counts) > depth:
                n, words = counts.pop(), len(counts)
                if words:
                    counts[-1] += n
                if n >= least or words < keep:
                    out.append((b"\0".join(path[:words + 1]), words, n))

        def rows() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 3
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64()))], names=["phrase", "words", "n"])

        last = None
        # By way of NumPy, values become Python's many times faster.
        windows = (x for b in batches for x in zip(*(c.to_numpy(zero_copy_only=False).tolist() for c in b.columns)))
        for phrase, n in _without_rare_pairs(windows, least):
            if phrase != last:
                now, depth = phrase.split(b"\0"), 0
                for x, y in zip(path, now):
                    if x != y:
                        break
                    depth += 1
                close(depth, shared)
                shared = len(now) if last is None else min(shared, depth)
                counts += [0] * (len(now) - depth)
                path, last = now, phrase
                if len(out) >= HELD_PHRASES:
                    yield rows()
            counts[-1] += n
        close(0, len(path))
        yield rows()
    return windows.mapInArrow(run, "phrase string, words int, n long")


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(phrase, words, n) for each phrase of 1 to ``LONGEST`` words that occurs at least ``least`` times.

    A phrase is its language and words, joined by zero characters. A language without words counts all of its words.
    """
    tasks = partitions(docs.sparkSession)
    # A sample parts the ranges evenly; counts don't depend on it.
    seen = _windows(docs.sample(min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count())), seed=1), [])
    seen = sorted(bytes(r.phrase) for r in seen.select("phrase").orderBy(F.rand(1)).limit(SAMPLES_PER_TASK * tasks).collect())
    borders = [seen[k * len(seen) // tasks] for k in range(1, tasks)] if seen else []
    windows = _windows(docs, borders).repartitionById(tasks, "task").sortWithinPartitions("phrase")
    return (_count_prefixes(windows.select("phrase", "n"), least).groupBy("phrase", "words").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= least) | (F.col("words") == 0)))


def _words(phrase: Column | str, n: Column) -> Column:
    """The first ``n`` parts of a phrase, or the last where ``n`` is negative; its language is the first part."""
    return F.call_function("substring_index", F.col(phrase) if isinstance(phrase, str) else phrase, F.lit("\0"), n)


def _plain(text: Column) -> Column:
    """Undo the spelling of zero bytes, which left one space between words."""
    for a, b in reversed(_ESCAPES):
        text = F.replace(text, F.lit(b.decode()), F.lit(a.decode()))
    return text


def collocations(docs: DataFrame, k: int = 2000, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``k`` best phrases of 2 to ``LONGEST`` words in each language of ``docs`` (text, lang).

    Words lie between blanks, A-Z in lower case, and phrases don't cross punctuation or
    lines. A phrase found ``a`` times, at least ``least``, is scored by its weakest cut: 2,000,000 a / (l + r),
    rounded down, where ``l`` and ``r`` count its two parts; ``n`` counts all words of the
    language. Of equal cuts the earliest counts. A phrase that lies in a longer one with at
    least 80% of its count is dropped. Ties are ordered by count, then phrase.
    A null language is ``und``, a null text is empty, repeated rows count each
    time, and other columns don't matter. An empty table gives an empty one.
    """
    counts = cut_lineage(phrase_counts(docs, least))
    cuts = (counts.filter("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", _words("phrase", F.col("cut") + 1))
            .withColumn("right", F.concat(_words("phrase", F.lit(1)), F.lit("\0"), _words("phrase", F.col("cut") - F.col("words")))))
    by_first = counts.select(F.col("phrase").alias("left"), F.col("n").alias("l")).hint("merge")
    by_last = counts.select(F.col("phrase").alias("right"), F.col("n").alias("r")).hint("merge")
    score = F.expr("2000000 * CAST(n AS DECIMAL(20, 0)) DIV (l + r)").alias("score")
    weakest = (cuts.join(by_first, "left").join(by_last, "right").groupBy("phrase", F.col("n").alias("a"))
               .agg(F.min(F.struct(score, "cut", "l", "r")).alias("weakest")))
    without_first = F.concat(_words("phrase", F.lit(1)), F.lit("\0"), _words("phrase", 1 - F.col("words")))
    longer = (counts.filter("words > 2").select(F.explode(F.array(_words("phrase", F.col("words")), without_first)).alias("phrase"), "n")
              .groupBy("phrase").agg(F.max("n").alias("longer")))
    kept = weakest.join(longer.hint("merge"), "phrase", "left").filter("longer IS NULL OR 100 * longer < 80 * a")
    lang, n = _words("phrase", F.lit(1)), counts.filter("words = 0").select(F.col("phrase").alias("lang"), "n")
    text = F.replace(F.substr("phrase", F.length(lang) + 2), F.lit("\0"), F.lit(" "))
    found = kept.select(lang.alias("lang"), _plain(text).alias("phrase"), "a", "weakest.l", "weakest.r", "weakest.score")
    best = top_k(found, k, [F.desc("score"), F.desc("a"), F.asc("phrase")], ["lang"]).join(n, "lang")
    return best.select(_plain(F.col("lang")).alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations(read_table(spark, tables_dir, "documents", ["text", "lang"]))
