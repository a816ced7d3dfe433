"""Bounded-space best-fit packing of pieces into fixed-length sequences.

Each task packs the stream of pieces it gets and never looks back: a piece goes
to the open sequence that it fills best. Sequences are kept by free space, with
one bit per space in use, so the best fit is a shift and a lowest set bit. When
too many are open, the fullest one closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from safetrace.llm.tables import documents, partitions
from safetrace.llm.word_ids import cut_documents

OPEN_SEQUENCES = 4096
PIECES_PER_TASK = 16384


class OpenBins:
    """Best fit over at most ``most_open`` open bins of ``capacity``."""

    def __init__(self, capacity: int, most_open: int) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.spaces = 0
        self.by_space: dict[int, list[int]] = {}
        self.n_open = self.n_bins = 0

    def put(self, length: int) -> tuple[int, int]:
        """The bin and the offset at which an item of ``length`` lies."""
        fits = self.spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            bin_ = self.take(space)
        else:
            space, bin_ = self.capacity, self.n_bins
            self.n_bins += 1
            if self.n_open == self.most_open and length < self.capacity:
                self.take((self.spaces & -self.spaces).bit_length() - 1)
        if space > length:
            self.by_space.setdefault(space - length, []).append(bin_)
            self.spaces |= 1 << (space - length)
            self.n_open += 1
        return bin_, self.capacity - space

    def take(self, space: int) -> int:
        held = self.by_space[space]
        bin_ = held.pop()
        self.n_open -= 1
        if not held:
            self.spaces &= ~(1 << space)
        return bin_


def pack(pieces: DataFrame, capacity: int, key: list[str] | None = None, length: str = "length", most_open: int = OPEN_SEQUENCES,
         tasks: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece, of 1 to ``capacity`` tokens.

    With a ``key``, pieces are dealt to ``tasks`` by a hash of it and packed in the order of
    another hash, so a task that runs again packs the same way. Without one they are
    packed where and in the order in which they come. Memory holds the open
    sequences alone. Sequence ids are unique, not gapless. A longer piece
    raises an error; an empty table gives an empty one.
    """
    spark = pieces.sparkSession
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        bins, first = OpenBins(capacity, most_open), TaskContext.get().partitionId() << 40
        for b in batches:
            lengths = b.column(length).to_pylist()
            if lengths and not 0 < min(lengths) <= max(lengths) <= capacity:
                raise ValueError(f"pieces must hold 1 to {capacity} tokens")
            placed = [bins.put(n) for n in lengths]
            yield pa.RecordBatch.from_arrays(b.columns + [pa.array([first + i for i, _ in placed], pa.int64()),
                                                          pa.array([o for _, o in placed], pa.int64())],
                                             names=b.schema.names + ["sequence_id", "offset"])
    if key:
        pieces = pieces.repartition(tasks or partitions(spark), F.xxhash64(*key)).sortWithinPartitions(F.hash(*key), *key)
    return pieces.mapInArrow(run, schema)


def packed_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Cut and pack whole documents in the order in which they are stored; the pieces carry their token ids.

    Each task packs the stretch that it reads, so an order that mixes sources holds in the sequences too.
    """
    return pack(cut_documents(docs.select("doc_id", "text"), capacity).withColumn("ids_crc32", F.crc32("ids")), capacity)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies among sequences of 2048 tokens."""
    docs = documents(spark, tables_dir)
    tasks = max(1, min(partitions(spark), docs.count() // PIECES_PER_TASK))
    pieces = cut_documents(docs, 2048).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return (pack(pieces, 2048, ["doc_id", "piece", "ids_crc32", "length"], tasks=tasks)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
