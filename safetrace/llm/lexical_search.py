"""Ranked lexical search for many queries at once, by reversed search.

The queries, not the documents, are indexed: an inverted index from terms to
items goes to every task, and documents stream through it. A document's term
counts raise the scores of the items that hold them, and each task keeps a heap
of the best documents for every item. The heaps are merged in the end. Items
are searched in blocks of bounded size, so the index fits in any task.

A first pass keeps of each document its length and the counts of the items'
terms, from which the weights of the terms follow; the second scores those.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.llm.tables import documents, partitions
from safetrace.session import stored
from safetrace.operators.ranking import top_k
from safetrace.sources.tables import read_table

BLOCK_TERMS = 1 << 20
SLICE_BYTES = 1 << 20
SLICE_SCORES = 1 << 21
#: Letters, digits and all that isn't ASCII belong to terms; A-Z become lower case, other bytes end a term.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, a slice of it at a time."""
    text = text.translate(_TERM_BYTES)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def item_terms(items: DataFrame) -> DataFrame:
    """(item, item_id, term, n): how often each term occurs in each row of ``items`` (item_id, text); ``item`` numbers the rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for item, item_id, text in zip(b.column("item"), b.column("item_id"), b.column("text").cast(pa.binary())):
                n: Counter = Counter()
                for terms in terms_of(text.as_py() or b""):
                    n.update(terms)
                yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(n), pa.int64()), pa.array([item_id.as_py()] * len(n), item_id.type),
                                                  pa.array(list(n), pa.binary()), pa.array(list(n.values()), pa.int64())], names=["item", "item_id", "term", "n"])
    rows = items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text")
    return rows.mapInArrow(run, f"item long, item_id {items.schema['item_id'].dataType.simpleString()}, term binary, n long")


def term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """(doc_id, n_terms, terms, counts): a document's length and how often each of ``terms``, by number, occurs in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: k for k, t in enumerate(terms)}.get
        for b in batches:
            length, ends, held, counts = [], [0], [], []
            for text in b.column("text").cast(pa.binary()):
                n, found = 0, Counter()
                for part in terms_of(text.as_py() or b""):
                    n += len(part)
                    found.update(map(number, part))
                found.pop(None, None)
                length.append(n)
                held += found
                counts += found.values()
                ends.append(len(held))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(length, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(held, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], names=["doc_id", "n_terms", "terms", "counts"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<long>")


class Index:
    """From each term's number to the items that hold it, with the term's weight times its count there."""

    def __init__(self, term: np.ndarray, item: np.ndarray, weight: np.ndarray, n_terms: int) -> None:
        order = np.argsort(term, kind="stable")
        self.item, self.weight = item[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.n_items = int(item.max()) + 1

    def scores(self, row: np.ndarray, term: np.ndarray, share: np.ndarray, n_rows: int) -> np.ndarray:
        """Score of each item for each document, from the terms in its rows and their saturated counts."""
        size = self.first[term + 1] - self.first[term]
        start = np.cumsum(size) - size
        posting = np.arange(size.sum()) + np.repeat(self.first[term] - start, size)
        out = np.zeros(n_rows * self.n_items, np.int64)
        np.add.at(out, np.repeat(row, size) * self.n_items + self.item[posting], np.repeat(share, size) * self.weight[posting])
        return out.reshape(n_rows, self.n_items)


def best_documents(counted: DataFrame, index: Index, k: int, n_docs: int, n_all: int) -> DataFrame:
    """(item, doc_id, score): for every item, the ``k`` best documents of each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple]] = [[] for _ in range(index.n_items)]
        least = np.ones(index.n_items, np.int64)
        step = max(1, SLICE_SCORES // index.n_items)
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                b = whole.slice(at, step)
                n, ids = b.column("n_terms").to_numpy(), b.column("doc_id").to_pylist()
                row = np.repeat(np.arange(len(n)), b.column("terms").value_lengths().to_numpy())
                term, tf = (b.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                m = 75 + 25 * n * n_docs // n_all
                scores = index.scores(row, term, 1_000_000_000 * tf // (1000 * tf + 12 * m[row]), len(n))
                for doc, item in zip(*(x.tolist() for x in np.nonzero(scores >= least))):
                    # Of equal scores, the smaller id is better, and any id is better than none.
                    found = int(scores[doc, item]), -math.inf if ids[doc] is None else -ids[doc]
                    heap = heaps[item]
                    if len(heap) < k:
                        heapq.heappush(heap, found)
                    else:
                        heapq.heappushpop(heap, found)
                        least[item] = heap[0][0]
        rows = [(item, None if d == -math.inf else -d, s) for item, heap in enumerate(heaps) for s, d in heap]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (list(zip(*rows)) or [[]] * 3)], names=["item", "doc_id", "score"])
    return counted.mapInArrow(run, "item long, doc_id long, score long")


def _search(docs: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """Results for one block of items: ``postings`` are collected."""
    spark = docs.sparkSession
    found = postings.select("item", "term", "n").toArrow()
    terms, term = np.unique(np.array(found["term"].to_pylist(), object), return_inverse=True)
    items, item = np.unique(found["item"].to_numpy(), return_inverse=True)
    counted = stored(term_counts(docs, terms.tolist()), "term_counts")
    n_docs, n_all = counted.filter("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    df = np.zeros(len(terms))
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df[held["term"].to_numpy()] = held["count"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
    index = Index(term, item, weight[term] * found["n"].to_numpy(), len(terms))
    best = best_documents(counted, index, k, n_docs, n_all)
    # Heaps are merged in two steps, so that no task gets those of all others for an item.
    best = best.withColumn("group", F.spark_partition_id() % max(1, math.isqrt(partitions(spark))))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    best = top_k(top_k(best, k, order, ["item", "group"]).drop("rank"), k, order, ["item"])
    names = spark.createDataFrame([(k, int(i)) for k, i in enumerate(items)], "item long, row long")
    return best.join(names, "item").select(F.col("row").alias("item"), "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of all ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Only documents that share a term of positive weight with the item are ranked. Equal scores
    are ordered by ascending doc_id, an integer; null ids come last. Documents with
    repeated ids are ranked one by one, and so are items. Null and empty texts
    hold no terms, so such an item has no results. Other columns don't matter.
    Items are dealt to blocks of about ``block_terms`` distinct terms, each searched by a
    pass over the documents.
    """
    postings = stored(item_terms(items), "item_terms")
    block = F.pmod(F.xxhash64("item"), F.lit(max(1, math.ceil(postings.count() / block_terms))))
    found = [_search(docs, postings.filter(block == r.block), k) for r in postings.select(block.alias("block")).distinct().collect()]
    result = found[0] if found else docs.sparkSession.createDataFrame([], "item long, rank int, doc_id long, score long")
    for more in found[1:]:
        result = result.union(more)
    return result.join(postings.select("item", "item_id").distinct(), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents nearest in wording to each benchmark item."""
    return search(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
