"""Streaming upkeep of the current complaint table and of complaint narrative vectors.

Deliveries are Parquet files in a folder read with ``readStream``; each
micro-batch is bounded by ``maxFilesPerTrigger``. A restart from the checkpoint may
replay the last batch. The current table doesn't change by it, and a batch of
vectors is skipped if the folder named by its batch id is already committed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from safetrace.functions.ids import md5_text
from safetrace.operators.embedding import HashingEncoder, embed_texts
from safetrace.plans.complaints import current_table, type_complaints
from safetrace.sources.versioned import committed_children

CURRENT_STREAM_COLUMNS = ["CMPLID", "ODINO", "MAKETXT", "MODELTXT", "YEARTXT", "MILES", "INJURED", "CDESCR",
                          "ingested_at"]
_PART = re.compile(r"^batch_\d{9,}$")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _source(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


def run_current_stream(spark: SparkSession, source_dir: str, schema: StructType, store_root: str,
                       checkpoint: str, files_per_batch: int = 10) -> None:
    """Keep the table in ``store_root`` equal to the current version of every delivered complaint.

    A batch rewrites only the buckets of the table that it touches; merging it again after a restart changes nothing.
    """
    typed = type_complaints(_source(spark, source_dir, schema, files_per_batch))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current_table(spark, store_root).merge(batch)

    q = (typed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_current(spark: SparkSession, store_root: str) -> DataFrame | None:
    return current_table(spark, store_root).read()


def _committed(spark: SparkSession, sink_root: str) -> DataFrame | None:
    parts = committed_children(spark, sink_root, _PART)
    return spark.read.parquet(*[f"{sink_root}/{p}" for p in parts]) if parts else None


def run_passage_stream(spark: SparkSession, source_dir: str, schema: StructType, sink_root: str, checkpoint: str,
                       encoder=None, dedup: bool = False, files_per_batch: int = 10) -> None:
    """Embed every non-empty cleaned narrative as it arrives ('passage: ' prefix, 256 tokens).

    With ``dedup`` only the first arrival of each text hash is kept: the
    earliest (ingested_at, id) within a batch, and none whose hash is already
    stored by an earlier batch.
    """
    encoder = encoder or HashingEncoder(256)
    typed = type_complaints(_source(spark, source_dir, schema, files_per_batch))
    rows = (typed.filter(F.col("CDESCR").isNotNull())
            .select(F.col("CMPLID").alias("id"), "ingested_at", F.col("CDESCR").alias("text"))
            .withColumn("text_hash", md5_text("text")))

    def commit(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink_root}/batch_{batch_id:09d}"
        if _exists(spark, f"{target}/_SUCCESS"):
            return
        b = batch
        if dedup:
            first = b.groupBy("text_hash").agg(F.min(F.struct("ingested_at", "id", "text")).alias("f"))
            b = first.select("f.id", "f.ingested_at", "f.text", "text_hash")
            stored = _committed(spark, sink_root)
            if stored is not None:
                b = b.join(stored.select("text_hash").distinct(), "text_hash", "left_anti")
        out = embed_texts(b.select("id", "ingested_at", "text", "text_hash"), "text", encoder, "passage: ", 256)
        out.write.mode("overwrite").parquet(target)

    q = (rows.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_passages(spark: SparkSession, sink_root: str) -> DataFrame | None:
    return _committed(spark, sink_root)
