"""Chunking and embedding of recall, complaint and investigation narratives.

Chunk rows come from ``posexplode`` over computed windows, so chunking is a
map-only step. Encoders run in Arrow-batched pandas UDFs; each distinct chunk
text is encoded once where the job asks for it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.functions import sql_text as S
from safetrace.functions.ids import md5_text
from safetrace.functions.text import NON_WS_RUN, squish, strip_ws
from safetrace.operators.embedding import HashingEncoder, embed_texts, embed_unique, unique_share
from safetrace.operators.positions import dense_positions, shard_locator
from safetrace.plans import complaints as cp
from safetrace.plans import investigations as inv
from safetrace.plans import recalls as rc
from safetrace.session import new_work_dir
from safetrace.sources.reports import save_report
from safetrace.sources.tables import read_table
from safetrace.sources.versioned import committed_children


def chunk_id(idc: Column | str, j: Column | str) -> Column:
    idc = F.col(idc) if isinstance(idc, str) else idc
    j = F.col(j) if isinstance(j, str) else j
    return F.concat(idc, F.lit("::ch"), j.cast("string"))


def word_windows(df: DataFrame, text: str, size: int = 250, overlap: int = 40) -> DataFrame:
    """Word windows of ``size`` with ``overlap``, stopping at the first window that reaches the end."""
    step = size - overlap
    words = F.regexp_extract_all(F.col(text), F.lit(f"({NON_WS_RUN})"), 1)
    d = df.withColumn("__w", words).withColumn("__n", F.size("__w")).filter(F.col("__n") > 0)
    n_chunks = 1 + F.ceil(F.greatest(F.col("__n") - size, F.lit(0)) / step).cast("int")
    d = d.select("*", F.posexplode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_idx", "__j"))
    piece = F.slice("__w", F.col("chunk_idx") * step + 1, size)
    return d.withColumn("__piece", piece).withColumn("n_words", F.size("__piece").cast("int")) \
        .withColumn("chunk_text", F.array_join("__piece", " ")).drop("__w", "__n", "__j", "__piece")


def char_windows(df: DataFrame, text: str, size: int = 900, step: int = 780) -> DataFrame:
    """One chunk up to ``size`` characters, else ceil(L/step) windows of ``size`` (no early stop)."""
    L = F.length(text)
    n_chunks = F.when(L <= size, F.lit(1)).otherwise(F.ceil(L / step).cast("int"))
    d = df.filter(L > 0).select("*", F.posexplode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_idx", "__j"))
    return d.withColumn("chunk_text", F.substring(F.col(text), F.col("chunk_idx") * step + 1, size)).drop("__j")


def adaptive_windows(df: DataFrame, text: str, short: int = 1200, width: int = 1600, overlap: int = 300) -> DataFrame:
    """Short text whole; else 1 + ceil(max(L-width,0)/(width-overlap)) trimmed windows."""
    step = width - overlap
    L = F.length(text)
    n_chunks = F.when(L <= short, F.lit(1)).otherwise(
        1 + F.ceil(F.greatest(L - width, F.lit(0)) / step).cast("int"))
    d = df.filter(L > 0).select("*", F.posexplode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_idx", "__j"))
    piece = F.when(L <= short, F.col(text)).otherwise(strip_ws(F.substring(F.col(text), F.col("chunk_idx") * step + 1, width)))
    return d.withColumn("chunk_text", piece).drop("__j")


def wrapped_pieces(df: DataFrame, text: str, width: int = 1200) -> DataFrame:
    """Greedy wrap at single spaces; words longer than ``width`` stay whole."""
    pattern = f"\\S.{{0,{width - 1}}}(?= |$)|\\S+"
    pieces = F.regexp_extract_all(squish(F.col(text)), F.lit(pattern), 0)
    return df.select("*", F.posexplode(pieces).alias("chunk_idx", "chunk_text"))


# Reference SQL: 250-word windows with a 40-word overlap over recall documents.
CHUNK_WORDS_SQL = f"""
WITH d AS ({rc.RECALL_DOCUMENTS_SQL}),
n AS (SELECT campaign_no, regexp_extract_all(text, '[^{S.WS[1:]}+') AS words FROM d),
j AS (SELECT campaign_no, words,
             unnest(range(0, 1 + CAST(ceil(greatest(len(words) - 250, 0) / 210.0) AS INTEGER))) AS j
      FROM n WHERE len(words) > 0)
SELECT campaign_no || '::ch' || CAST(j AS VARCHAR) AS chunk_id, campaign_no AS id, CAST(j AS INTEGER) AS chunk_idx,
       array_to_string(words[j * 210 + 1:j * 210 + 250], ' ') AS text,
       CAST(len(words[j * 210 + 1:j * 210 + 250]) AS INTEGER) AS n_words
FROM j"""


def chunk_words(spark: SparkSession, tables_dir: str, size: int = 250, overlap: int = 40) -> DataFrame:
    docs = rc.recall_documents(spark, tables_dir)
    w = word_windows(docs, "text", size, overlap)
    return w.select(chunk_id("campaign_no", "chunk_idx").alias("chunk_id"), F.col("campaign_no").alias("id"),
                    F.col("chunk_idx").cast("int"), F.col("chunk_text").alias("text"), "n_words")


def recall_chunks(docs: DataFrame) -> DataFrame:
    d = docs.withColumn("text", squish("text"))
    w = char_windows(d, "text", 900, 780)
    text_len = F.length("chunk_text").cast("int")
    return w.select(chunk_id("campaign_no", "chunk_idx").alias("chunk_id"), F.col("campaign_no").alias("id"),
                    F.col("chunk_idx").cast("int"), F.col("chunk_text").alias("text"), text_len.alias("text_len"),
                    "make", "model", "year", "component")


def recall_passages(spark: SparkSession, tables_dir: str, encoder=None, out_path: str | None = None) -> DataFrame:
    """Character windows of recall documents, each embedded, with lineage columns."""
    encoder = encoder or HashingEncoder(256)
    ch = recall_chunks(rc.recall_documents(spark, tables_dir))
    ch = ch.withColumn("encoder_name", F.lit(encoder.name)).withColumn("dim", F.lit(int(encoder.dim))) \
        .withColumn("row_hash", F.md5(F.concat_ws("|", "id", F.col("chunk_idx").cast("string"),
                                                  F.col("text_len").cast("string"))))
    out = embed_texts(ch, "text", encoder)
    if out_path:
        out.write.mode("overwrite").parquet(out_path)
    return out


def complaint_chunks(corpus: DataFrame, width: int = 1200) -> DataFrame:
    w = wrapped_pieces(corpus.filter(F.col("text").isNotNull()), "text", width)
    return w.select(chunk_id("id", "chunk_idx").alias("chunk_id"), "id", F.col("chunk_idx").cast("int"),
                    F.col("chunk_text").alias("text"))


def chunk_wrapped(spark: SparkSession, tables_dir: str, width: int = 1200) -> DataFrame:
    return complaint_chunks(cp.complaint_corpus(spark, tables_dir), width)


def investigation_chunks(docs: DataFrame) -> DataFrame:
    w = adaptive_windows(docs, "text")
    return w.select(chunk_id("id", "chunk_idx").alias("chunk_id"), "id", F.col("chunk_idx").cast("int"),
                    F.col("chunk_text").alias("text"), md5_text("chunk_text").alias("text_hash"),
                    "make", "model", "year", "component", "campaign_no")


def investigation_passages(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    """Adaptive chunks of investigation documents; each distinct chunk text encoded once.

    The share of distinct texts is saved as the report ``investigation_passages``.
    """
    encoder = encoder or HashingEncoder(256, max_tokens=480)
    ch = investigation_chunks(inv.investigation_corpus(spark, tables_dir))
    save_report(unique_share(ch, "text"), "investigation_passages")
    return embed_unique(ch, "text", encoder, "", 480).select(
        "chunk_id", "id", "chunk_idx", "text", "text_hash", "make", "model", "year", "component", "campaign_no",
        "embedding")


def dedup_exact(corpus: DataFrame) -> DataFrame:
    """One record per exact text hash: the smallest id, with the number of copies."""
    h = corpus.withColumn("_h", md5_text("text"))
    best = h.groupBy("_h").agg(F.min_by(F.struct("id", "text", "metadata"), F.col("id")).alias("r"),
                               F.count(F.lit(1)).alias("copies"))
    return best.select("_h", "r.id", "r.text", "r.metadata", "copies")


def dedup_exact_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_exact(cp.complaint_corpus(spark, tables_dir))


def assign_positions(spark: SparkSession, tables_dir: str, shard_rows: int = 25000) -> DataFrame:
    corpus = cp.complaint_corpus(spark, tables_dir).select("id")
    pos = dense_positions(corpus, ["id"])
    return pos.select("id", "position", *shard_locator("position", shard_rows))


def embed_questions(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    """Question texts (trimmed) encoded with the 'query: ' prefix and a 256-token limit."""
    encoder = encoder or HashingEncoder(256)
    q = read_table(spark, tables_dir, "questions", ["query_id", "text"]).withColumn("text", squish("text"))
    return embed_texts(q, "text", encoder, "query: ", 256)


def embed_texts_job(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    """Recall passages ('' prefix) and questions ('query: ' prefix) as unit vectors of one encoder."""
    encoder = encoder or HashingEncoder(256)
    rp = recall_chunks(rc.recall_documents(spark, tables_dir)).select(
        F.lit("passage").alias("role"), F.col("chunk_id").alias("key"), "text")
    rp = embed_texts(rp, "text", encoder, "", 256)
    qs = embed_questions(spark, tables_dir, encoder).select(F.lit("query").alias("role"),
                                                             F.col("query_id").alias("key"), "text", "embedding")
    return rp.unionByName(qs)


def _committed_parts(spark: SparkSession, root: str) -> DataFrame | None:
    parts = committed_children(spark, root, re.compile(r"^part_"))
    return spark.read.parquet(*[f"{root}/{p}" for p in parts]) if parts else None


def embed_incremental(spark: SparkSession, chunks: DataFrame, store_root: str, encoder, prefix: str = "passage: ",
                      max_tokens: int = 256, parts_per_commit: int | None = None) -> int:
    """Encode chunks whose chunk_id is not yet stored and return their number.

    The missing chunks are computed once and dealt to as many parts as the session has shuffle
    partitions. Each job encodes ``parts_per_commit`` of them, by default one for every core, and commits
    them together. A stop leaves what was committed; the next run goes on with the ids that are missing.
    """
    stored = _committed_parts(spark, store_root)
    missing = chunks if stored is None else chunks.join(stored.select("chunk_id"), "chunk_id", "left_anti")
    staged = new_work_dir(spark, "missing_chunks")
    missing.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "chunk_id").write.parquet(staged)
    missing = spark.read.schema(missing.schema).parquet(staged)
    n, parts = missing.count(), sorted(missing.inputFiles())
    step, run = parts_per_commit or spark.sparkContext.defaultParallelism, uuid.uuid4().hex[:12]
    for k in range(0, len(parts) if n else 0, step):
        part = spark.read.schema(missing.schema).parquet(*parts[k:k + step])
        out = embed_texts(part.withColumn("text_hash", md5_text("text")), "text", encoder, prefix, max_tokens)
        out.write.mode("errorifexists").parquet(f"{store_root}/part_{run}_{k // step:05d}")
    return n


def stored_passages(spark: SparkSession, store_root: str, shard_rows: int = 25000) -> DataFrame | None:
    """The whole store with shard locators from each chunk's position in (id, chunk_idx) order."""
    stored = _committed_parts(spark, store_root)
    if stored is None:
        return None
    pos = dense_positions(stored, ["id", "chunk_idx"])
    return pos.select("*", *shard_locator("position", shard_rows))


def complaint_passages_incremental(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                                   encoder=None) -> DataFrame:
    root = store_root or new_work_dir(spark, "complaint_passages")
    encoder = encoder or HashingEncoder(256)
    chunks = chunk_wrapped(spark, tables_dir, 1200)
    embed_incremental(spark, chunks, root, encoder, "passage: ", 256)
    store = stored_passages(spark, root)
    if store is None:
        return spark.createDataFrame([], "chunk_id string, id string, chunk_idx int, text string, text_hash string, "
                                         "embedding array<float>")
    return store.select("chunk_id", "id", "chunk_idx", "text", "text_hash", "embedding")
