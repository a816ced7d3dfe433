"""SimHash near-duplicates by Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits. Three differing
bits fall on them in one of two ways, and each has its own exact keys:

* some segment is equal; then one of the others differs in at most one bit, so
  the equal segment and a Golay index of the other make a key;
* each segment differs in one bit; then indices of the first two make a key,
  with the parities of all three, which all change.

One side of the join has the plain index of each segment, the other all indices
within a bit of it, so no pair within three bits is missed. The distance of
each candidate is then counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.llm.components import connected_components
from safetrace.llm.golay import corrections, nearest, neighbour_indices
from safetrace.llm.tables import cut_lineage, documents, per_document

SHINGLE_WORDS = 3
MAX_BITS = 3
_WIDTHS, _STARTS = (23, 23, 18), (0, 23, 46)


def fingerprint_of(words_per_shingle: int):
    """A function from a text to its fingerprint as a signed 64-bit integer.

    A bit is set if it is set in over half the shingles' hashes. Words lie
    between ASCII white space, A-Z in lower case; a text of fewer words is one
    shingle; one without words has fingerprint 0.
    """
    import xxhash

    def fingerprint(text: str | None) -> tuple[int]:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return (0,)
        joined = words
        for k in range(1, min(words_per_shingle, len(words))):
            joined = map(b"%b %b".__mod__, zip(joined, words[k:]))
        digest = xxhash.xxh64_digest
        hashes = b"".join([digest(x, 42) for x in joined])
        n = len(hashes) // 8
        # 255 rows at a time, so that counts fit the bytes they are summed in.
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(n, 64)
        counts = np.add.reduceat(bits, np.arange(0, n, 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        return (int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True),)
    return fingerprint


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash`` (long) to each row."""
    return per_document(docs, text, None, "simhash long", lambda: fingerprint_of(words))


def _keys(values: np.ndarray, fix: np.ndarray) -> tuple[list[np.ndarray], list[list[np.ndarray]]]:
    """Per kind of key, the plain key of each fingerprint and the keys of all its neighbours."""
    v = values.view(np.uint64)
    seg = [((v >> np.uint64(s)) & np.uint64((1 << w) - 1)).astype(np.int64) for s, w in zip(_STARTS, _WIDTHS)]
    plain = [nearest(s, fix) for s in seg]
    near = [neighbour_indices(s, fix) for s in seg]
    kinds = [(i, j) for i in range(3) for j in range(3) if i != j]
    own, wide = [], []
    for k, (i, j) in enumerate(kinds):
        base = (seg[i] << 12) << 3 | k
        own.append(base | plain[j] << 3)
        wide.append([b | x << 3 for b, x in zip(base, near[j])])
    odd = [np.bitwise_count(s).astype(np.int64) & 1 for s in seg]
    parity = odd[0] << 2 | odd[1] << 1 | odd[2]
    own.append((plain[0] << 12 | plain[1]) << 6 | parity << 3 | 6)
    wide.append([((a[:, None] << 12 | b[None, :]) << 6).ravel() | (7 - p) << 3 | 6 for a, b, p in zip(near[0], near[1], parity)])
    return own, wide


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in column ``simhash`` that differ in 1 to ``max_bits`` bits (3 at most)."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")

    def spell(neighbours: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fix = corrections()
            for b in batches:
                everything = b.column("simhash").to_numpy()
                for at in range(0, len(everything), 2000):
                    values = everything[at:at + 2000]
                    own, wide = _keys(values, fix)
                    if neighbours:
                        rows = [x for kind in wide for x in kind]
                        fp = np.repeat(np.tile(values, len(wide)), [len(x) for x in rows])
                        key = np.concatenate(rows) if rows else np.zeros(0, np.int64)
                    else:
                        key, fp = np.concatenate(own), np.tile(values, len(own))
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(fp)], names=["key", "b" if neighbours else "a"])
        return run
    distinct = fingerprints.select("simhash")
    own = distinct.mapInArrow(spell(False), "key long, a long")
    wide = distinct.mapInArrow(spell(True), "key long, b long")
    # A pair meets from both sides, so one order of the two is enough.
    return (own.join(wide, "key").filter("a < b").filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row's columns but the text, with simhash, component and component_id.

    Documents are linked where their fingerprints differ in at most ``max_bits``
    bits; ``component`` is the least fingerprint that links reach and ``component_id``
    the least key, which unrelated documents share if their keys repeat. Copies share a
    fingerprint and take part once. Null and empty texts have fingerprint 0. A null
    key belongs to its component but never names it, unless all keys are null.
    """
    marked = cut_lineage(with_fingerprint(docs, text, words).drop(text))
    least = cut_lineage(marked.groupBy("simhash").agg(F.min(key).alias("least")))
    members = connected_components(near_fingerprints(least, max_bits))
    named = (least.join(members, F.col("simhash") == F.col("node"), "left")
             .select("simhash", "least", F.coalesce("component", "simhash").alias("component")))
    first = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(named.join(first, "component").select("simhash", "component", "component_id"), "simhash").select(*marked.columns, "component", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
