"""Vector shards: raw matrices beside metadata tables, read as one table.

A shard is a headerless little-endian matrix ``<prefix>_SSSS.f32`` or ``.f16``
(row-major) and a Parquet table ``<prefix>_meta_SSSS.parquet`` whose row order is
the matrix's. The number of columns follows from the matrix's size. Tasks read
ranges of rows from both files, a batch at a time, so vectors are neither
shuffled nor sent through the driver, which only lists the files. The folder may
be on any storage that PyArrow reads.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

NUMBER_TYPES = {"f32": "<f4", "f16": "<f2"}
PART_BYTES = 64 << 20
BATCH_ROWS = 4096
OWN_FIELDS = "shard_idx int, row_in_shard long, embedding array<float>"
REPORT_FIELDS = "shard_idx int, rows long, bytes long, dim int, status string"


def file_system(path: str):
    """The PyArrow file system of a path or URI, and the path within it."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(re.sub("^file:/*", "/", path))


@dataclass
class ShardPart(InputPartition):
    """One of ``parts`` equal ranges of a shard's rows."""
    shard: int
    matrix: str | None
    bytes: int
    metadata: str | None
    part: int
    parts: int


class ShardReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict) -> None:
        self.names = schema.names
        self.path, self.prefix, self.report = options["path"], options.get("prefix", "emb"), options.get("report") == "true"
        self.dim, self.part_bytes = int(options.get("dim", 0)), int(options.get("partbytes", PART_BYTES))

    def partitions(self) -> list[ShardPart]:
        from pyarrow import fs
        files, root = file_system(self.path)
        name = re.compile(re.escape(self.prefix) + r"_(?:(\d+)\.(?:f32|f16)|meta_(\d+)\.parquet)")
        matrices, tables = {}, {}
        for f in files.get_file_info(fs.FileSelector(root)):
            found = name.fullmatch(f.base_name)
            if found and found[1]:
                matrices[int(found[1])] = f.path, f.size
            elif found:
                tables[int(found[2])] = f.path
        out = []
        for shard in sorted(matrices.keys() | tables.keys()):
            matrix, size = matrices.get(shard, (None, 0))
            parts = 1 if self.report else max(1, -(-size // self.part_bytes))
            out += [ShardPart(shard, matrix, size, tables.get(shard), k, parts) for k in range(parts)]
        return out

    def read(self, partition: ShardPart) -> Iterator[tuple] | Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq
        p, (files, _) = partition, file_system(self.path)
        table = pq.ParquetFile(files.open_input_file(p.metadata)) if p.metadata else None
        rows = table.metadata.num_rows if table else 0
        kind = np.dtype(NUMBER_TYPES[p.matrix[-3:]]) if p.matrix else None
        width, rest = divmod(p.bytes, rows * kind.itemsize) if rows and kind else (0, 0)
        status = ("no matrix" if kind is None else "no metadata" if table is None else "empty" if not rows or not p.bytes
                  else "size mismatch" if rest else "other dimension" if self.dim not in (0, width) else "ok")
        if self.report:
            yield p.shard, rows, p.bytes, None if rest or not width else width, status
        elif status == "ok":
            yield from self._rows(p, table, files, rows, kind, width)

    def _rows(self, p: ShardPart, table, files, rows: int, kind: np.dtype, width: int) -> Iterator[pa.RecordBatch]:
        first, end = rows * p.part // p.parts, rows * (p.part + 1) // p.parts
        columns = [c for c in self.names if c not in ("shard_idx", "row_in_shard", "embedding")]
        starts = np.cumsum([0, *[table.metadata.row_group(g).num_rows for g in range(table.num_row_groups)]])
        groups = [g for g in range(table.num_row_groups) if starts[g] < end and starts[g + 1] > first]
        row = int(starts[groups[0]]) if groups else end
        with files.open_input_file(p.matrix) as matrix:
            for b in table.iter_batches(BATCH_ROWS, row_groups=groups, columns=columns):
                skip, stop = max(0, first - row), min(b.num_rows, end - row)
                if skip < stop:
                    n = stop - skip
                    matrix.seek((row + skip) * width * kind.itemsize)
                    values = np.frombuffer(matrix.read(n * width * kind.itemsize), kind).astype(np.float32)
                    own = {"shard_idx": pa.array(np.full(n, p.shard, np.int32)), "row_in_shard": pa.array(np.arange(row + skip, row + stop)),
                           "embedding": pa.ListArray.from_arrays(pa.array(np.arange(0, n * width + 1, width, dtype=np.int32)), pa.array(values))}
                    held = b.slice(skip, n)
                    yield pa.RecordBatch.from_arrays([own[c] if c in own else held.column(c) for c in self.names], names=self.names)
                row += b.num_rows


class VectorShards(DataSource):
    """Format ``vector_shards``. Options: prefix, dim (shards of another width are skipped), partBytes, report."""

    @classmethod
    def name(cls) -> str:
        return "vector_shards"

    def schema(self) -> str:
        return REPORT_FIELDS if self.options.get("report") == "true" else OWN_FIELDS

    def reader(self, schema: StructType) -> ShardReader:
        return ShardReader(schema, self.options)


def import_shards(spark: SparkSession, shard_dir: str, prefix: str = "emb", dim: int = 0,
                  part_bytes: int = PART_BYTES) -> tuple[DataFrame, DataFrame]:
    """The vectors of all sound shards with their metadata columns, and one report row for every shard.

    Empty shards, those without a partner, those whose size doesn't fit their number of
    rows and, with ``dim``, those of another width are reported and skipped whole. The locator
    columns are the shard's own, whatever the metadata say.
    """
    spark.dataSource.register(VectorShards)
    source = spark.read.format("vector_shards").option("prefix", prefix).option("dim", dim).option("partBytes", part_bytes)
    own = StructType.fromDDL(OWN_FIELDS)
    metadata = spark.read.parquet(f"{shard_dir}/{prefix}_meta_*.parquet").schema
    schema = StructType([f for f in metadata if f.name not in own.names] + own.fields)
    return source.schema(schema).load(shard_dir), spark.read.format("vector_shards").option("prefix", prefix).option("dim", dim).option("report", "true").load(shard_dir)
