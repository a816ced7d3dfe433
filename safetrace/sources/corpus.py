"""Corpus records ``(id, text, metadata map<string,string>)``: export and import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampType

from safetrace.functions.text import strip_ws


def as_text(df: DataFrame, c: str):
    t = df.schema[c].dataType
    if isinstance(t, DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    if isinstance(t, TimestampType):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
    if isinstance(t, IntegralType):
        return F.col(c).cast("long").cast("string")
    return F.col(c).cast("string")


def corpus_records(df: DataFrame, id_col: str, text_col: str, meta_cols: list[str]) -> DataFrame:
    """One record per non-blank text; metadata values as text, null entries kept."""
    meta = F.create_map(*[x for c in meta_cols for x in (F.lit(c), as_text(df, c))])
    return (df.filter(F.col(text_col).isNotNull() & (strip_ws(text_col) != ""))
            .select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), meta.alias("metadata")))


def write_corpus(corpus: DataFrame, out_dir: str) -> None:
    """JSON lines with explicit nulls, and Parquet."""
    corpus.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{out_dir}/jsonl")
    corpus.write.mode("overwrite").parquet(f"{out_dir}/parquet")


CORPUS_SCHEMA = "id string, text string, metadata map<string,string>"


def read_corpus(spark: SparkSession, parquet_path: str | None = None, jsonl_path: str | None = None) -> DataFrame:
    """Prefer Parquet, else JSON lines; malformed lines, empty text and empty ids are skipped."""
    if parquet_path:
        df = spark.read.parquet(parquet_path)
    elif jsonl_path:
        df = spark.read.schema(CORPUS_SCHEMA).option("mode", "DROPMALFORMED").json(jsonl_path)
    else:
        raise ValueError("give a Parquet or JSON-lines path")
    return df.filter(F.col("text").isNotNull() & (strip_ws("text") != "") & F.col("id").isNotNull()
                     & (strip_ws("id") != ""))
