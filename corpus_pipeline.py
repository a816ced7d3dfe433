"""A training corpus from raw documents, in five stages.

Each stage takes all that the one before it kept, is written as Parquet and read
back, so a failed run loses one stage at most. Run it with
``corpus_pipeline.run(spark, tables_dir)``; the result is the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.llm.line_quality import clean_documents
from safetrace.llm.mixing import mix_sources
from safetrace.llm.packing import packed_documents
from safetrace.llm.secrets import find_secrets, fit_detector, labelled_findings, redact
from safetrace.llm.simhash import near_duplicates
from safetrace.llm.tables import partitions
from safetrace.session import new_work_dir, stored
from safetrace.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without words, those that mostly repeat themselves and those that lose too many lines.

    Short documents stay if their lines are sound. What stays is the text of the lines that pass.
    """
    clean = clean_documents(docs, min_words=1).filter("kept").withColumn("text", F.col("kept_text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the least id, then the least hash of the text.

    Ids may repeat or be null; a null id is chosen only where the group has no other.
    """
    rows = stored(docs.withColumn("stored_row", F.monotonically_increasing_id()), "numbered")
    found = near_duplicates(rows.select("doc_id", "text", "stored_row", F.xxhash64("text").alias("text_hash")))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "stored_row")
    first = found.groupBy("component").agg(F.min(order).alias("first")).select("first.stored_row")
    return rows.join(first, "stored_row", "left_semi").select(docs.columns)


def secret_scan(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark and correct the length."""
    clean = redact(find_secrets(docs, fit_detector(labelled_findings(docs))))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put documents in an order in which every stretch follows the target weights; the files hold that order."""
    mixed = mix_sources(docs)
    return mixed.repartitionByRange(partitions(spark), "slot", "source_byte").sortWithinPartitions("slot", "source_byte").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return packed_documents(docs)


STAGES = [("quality rules", quality_rules), ("near duplicates", one_of_each_group), ("secret scans", secret_scan),
          ("source mixing", mixed_sources), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``tables_dir``."""
    docs, root = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
