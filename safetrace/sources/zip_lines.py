"""Lines of the members of ZIP archives, each member streamed by a task of its own."""

from __future__ import annotations

import fnmatch
import io
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from safetrace.sources.vector_shards import file_system

BATCH_CHARS = 1 << 22


@dataclass
class Member(InputPartition):
    path: str
    name: str


class ZipReader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.path, self.pattern, self.encoding = options["path"], options.get("pattern", "*.zip"), options.get("encoding", "latin-1")

    def partitions(self) -> list[Member]:
        from pyarrow import fs
        files, root = file_system(self.path)
        found = files.get_file_info(fs.FileSelector(root)) if files.get_file_info(root).type == fs.FileType.Directory else files.get_file_info([root])
        out = []
        for f in sorted(found, key=lambda f: f.path):
            if f.is_file and fnmatch.fnmatch(f.base_name.lower(), self.pattern.lower()):
                with files.open_input_file(f.path) as file, zipfile.ZipFile(file) as archive:
                    out += [Member(f.path, m.filename) for m in archive.infolist() if not m.is_dir()]
        return out

    def read(self, partition: Member | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        archive = partition.path.rsplit("/", 1)[-1]

        def rows(first: int, lines: list[str]) -> pa.RecordBatch:
            n = len(lines)
            return pa.RecordBatch.from_arrays([pa.array([archive] * n), pa.array([partition.name] * n), pa.array(range(first, first + n), pa.int64()),
                                               pa.array(lines)], names=["archive", "member", "line_no", "line"])
        files, _ = file_system(self.path)
        with files.open_input_file(partition.path) as file, zipfile.ZipFile(file) as members, members.open(partition.name) as member:
            first, lines, held = 1, [], 0
            for line in io.TextIOWrapper(member, self.encoding, newline="\n"):
                lines.append(line.removesuffix("\n"))
                held += len(line)
                if held >= BATCH_CHARS:
                    yield rows(first, lines)
                    first, lines, held = first + len(lines), [], 0
            if lines:
                yield rows(first, lines)


class ZipLines(DataSource):
    """Format ``zip_lines``. Options: pattern of archive names in the folder, encoding of the members."""

    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> str:
        return "archive string, member string, line_no long, line string"

    def reader(self, schema: StructType) -> ZipReader:
        return ZipReader(self.options)


def read_zip_lines(spark: SparkSession, path: str, pattern: str = "*.zip", encoding: str = "latin-1") -> DataFrame:
    """(archive, member, line_no, line) for every line in the ZIP archives of a folder, or in one archive.

    Only the archives' directories are read where the job is planned. A member is
    decompressed as a stream, so archives of any size need little memory.
    """
    spark.dataSource.register(ZipLines)
    return spark.read.format("zip_lines").option("pattern", pattern).option("encoding", encoding).load(path)
