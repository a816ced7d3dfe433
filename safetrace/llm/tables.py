"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from safetrace.session import ensure_checkpoint_dir
from safetrace.sources.tables import read_table

SLICE_ROWS = 500
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns that identify and hold a document."""
    return read_table(spark, tables_dir, "documents", ["doc_id", "text"])


def whole(text: Column | str) -> Column:
    """The text, or an empty one where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def per_document(df: DataFrame, text: str, fn: Callable[[str | None], tuple], fields: str,
                 setup: Callable[[], Callable[[str | None], tuple]] | None = None) -> DataFrame:
    """Add to each row the values that ``fn`` finds in its text.

    Rows keep their partition, order and every column, and go on in small batches. ``setup`` builds the function
    once per task, for functions that hold a model or a cache.
    """
    added = df.sparkSession.createDataFrame([], fields).schema
    schema = StructType([*df.schema, *added])
    names = [f.name for f in added]
    types = [_arrow(f.dataType.simpleString()) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = setup() if setup else fn
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, SLICE_ROWS):
                b = whole_batch.slice(at, SLICE_ROWS)
                cols = zip(*[call(x.as_py()) for x in b.column(text)])
                yield pa.RecordBatch.from_arrays(b.columns + [pa.array(c, t) for c, t in zip(cols, types)],
                                                 names=b.schema.names + names)
    return df.mapInArrow(run, schema)


def _arrow(kind: str) -> pa.DataType:
    if kind.startswith("array<"):
        return pa.list_(_arrow(kind[6:-1]))
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(), "string": pa.string(),
            "boolean": pa.bool_(), "binary": pa.binary()}[kind]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions that the deployment has sized for its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
