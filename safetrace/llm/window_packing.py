"""Best-fit-decreasing packing of tokenized documents into training windows.

Each task cuts its documents' ids into full windows and packs what remains in
blocks of a bounded size: longest first, each piece goes to the open window that
it fills best, which a segment tree over the free space finds. The emptiest
windows of a block are then cut to fill the room left in the others, so at most
one window stays open. Its pieces join the next block, and the task's last one
ends in windows whose lengths are powers of two, which need no padding.
Nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from safetrace.llm.tables import documents

RANKS_FILE, RULES_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_TOKENS = 1 << 22
BATCH_TOKENS = 1 << 19
LONG_RUN = 2000


class Piece(NamedTuple):
    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


class OpenWindows:
    """Windows by free space, with a segment tree that counts them."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list] = [[] for _ in range(capacity + 1)]

    def _change(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += by
            node //= 2

    def put(self, space: int, window: list) -> None:
        self.windows[space].append(window)
        self._change(space, 1)

    def take_tightest(self, length: int) -> tuple[int, list] | None:
        """Remove and return the window with the least free space of at least ``length``."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node % 2 or not self.count[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        space = node - self.leaves
        self._change(space, -1)
        return space, self.windows[space].pop()


def best_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Windows of whole pieces, none longer than ``capacity``."""
    is_open, windows = OpenWindows(capacity), []
    for p in sorted(pieces, key=lambda p: -len(p.ids)):
        found = is_open.take_tightest(len(p.ids))
        if found is None:
            found = capacity, []
            windows.append(found[1])
        space, window = found
        window.append(p)
        if space > len(p.ids):
            is_open.put(space - len(p.ids), window)
    return windows


def _held(window: list[Piece]) -> int:
    return sum(len(p.ids) for p in window)


def fill_room(windows: list[list[Piece]], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, and the pieces of the one that stays open: the emptiest windows are cut to fill the others."""
    windows = sorted(windows, key=_held)
    emptiest, fullest = 0, len(windows) - 1
    while emptiest < fullest:
        room = capacity - _held(windows[fullest])
        while room and emptiest < fullest:
            piece = windows[emptiest].pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                windows[emptiest].append(rest)
            windows[fullest].append(piece)
            room -= len(piece.ids)
            emptiest += not windows[emptiest]
        fullest -= not room
    rest = windows[emptiest] if emptiest == fullest else []
    full = windows[fullest + 1:]
    return (full + [rest], []) if _held(rest) == capacity else (full, rest)


def in_powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """Windows whose lengths are falling powers of two, holding the pieces in turn."""
    left, windows = _held(pieces), []
    todo = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        windows.append([])
        while room:
            piece = todo.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                todo.append(rest)
            windows[-1].append(piece)
            room -= len(piece.ids)
    return windows


def tokenizer_files(folder: str | None = None) -> tuple[bytes, str]:
    """The vocabulary as ranks and as rules, read where the job is planned and sent to tasks."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as ranks, open(os.path.join(folder, RULES_FILE), encoding="utf-8") as rules:
        return ranks.read(), rules.read()


def text_encoder(files: tuple[bytes, str]) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids. Names of special tokens in a text are ordinary text."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, files[0].splitlines())}
    quick = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    blank, slow = re.compile(r"\s{%d}" % LONG_RUN), []

    def encode(text: str) -> np.ndarray:
        # The quick encoder's time grows with the square of a run without breaks, the other's doesn't.
        if len(text) > LONG_RUN and (max(map(len, text.split()), default=0) > LONG_RUN or blank.search(text)):
            if not slow:
                import tokenizers
                slow.append(tokenizers.Tokenizer.from_str(files[1]))
                slow[0].encode_special_tokens = True
            return np.array(slow[0].encode(text, add_special_tokens=False).ids, np.uint32)
        return quick.encode_to_numpy(text, disallowed_special=())
    return encode


def packed_windows(docs: DataFrame, capacity: int = 2048, end_id: int = 1, tokenizer_folder: str | None = None) -> DataFrame:
    """Pieces (doc_id, start, length, ids, doc_tokens, sequence_id, offset) of all ``docs`` (doc_id, text).

    A document is its ids and ``end_id``; a null or empty text is the end alone. Each
    id lies in one piece: ``length`` ids (little-endian, unsigned, 32 bits) from ``start`` of
    the document, at ``offset`` of the sequence. Sequences hold ``capacity`` ids, but for
    up to log2(capacity) shorter ones a task, whose lengths are powers of two.
    Rows with equal or null ids are packed as documents of their own; other columns
    don't matter. An empty table gives an empty one.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    files = tokenizer_files(tokenizer_folder)
    made = docs.sparkSession.createDataFrame([], "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encode, end = text_encoder(files), np.array([end_id], np.uint32)
        n_sequences = TaskContext.get().partitionId() << 40
        kind = None

        def rows(windows: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal n_sequences
            step = max(1, BATCH_TOKENS // capacity)
            for at in range(0, len(windows), step):
                part = windows[at:at + step]
                pieces = [p for w in part for p in w]
                lengths = np.array([len(p.ids) for p in pieces], np.int64)
                before = np.concatenate([np.cumsum([0, *[len(p.ids) for p in w[:-1]]]) for w in part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p.doc_id for p in pieces], kind), pa.array([p.start for p in pieces], pa.int64()), pa.array(lengths),
                     pa.array([p.ids.astype("<u4").tobytes() for p in pieces], pa.binary()), pa.array([p.doc_tokens for p in pieces], pa.int64()),
                     pa.array(np.repeat(np.arange(n_sequences, n_sequences + len(part)), [len(w) for w in part])), pa.array(before, pa.int64())],
                    names=["doc_id", *made.names])
                n_sequences += len(part)

        full, held, tokens = [], [], 0
        for b in batches:
            kind = b.schema.field("doc_id").type
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                ids = np.concatenate([encode(text.as_py() or ""), end])
                whole = Piece(doc_id, len(ids), 0, ids)
                while len(whole.ids) >= capacity:
                    window, whole = whole.cut(capacity)
                    full.append([window])
                if len(whole.ids):
                    held.append(whole)
                tokens += len(ids)
                if tokens >= BLOCK_TOKENS:
                    windows, held = fill_room(best_fit_decreasing(held, capacity), capacity)
                    yield from rows(full + windows)
                    full, tokens = [], 0
        windows, held = fill_room(best_fit_decreasing(held, capacity), capacity)
        yield from rows(full + windows + in_powers_of_two(held))
    return docs.select("doc_id", "text").mapInArrow(run, StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *made]))


def document_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies among windows of 2048 tokens."""
    found = packed_windows(documents(spark, tables_dir))
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
