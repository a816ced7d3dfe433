"""Retrieval evaluation and encoder comparison.

Relevance is derived from vehicle keys: campaigns sharing a group key are
relevant to each other. Metrics join hits with group keys instead of
expanding relevant pairs, so no per-group pair table is ever built.
"""

from __future__ import annotations

import math
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safetrace.operators.ranking import top_k
from safetrace.plans import recalls as rc
from safetrace.plans import search as sx
from safetrace.sources.tables import read_table

KEY_SETS = [["make", "model", "year", "component"], ["make", "model", "component"], ["make", "model"],
            ["make", "component"]]
RUN_COLUMNS = ["model", "task", "device", "hit_rate_at_10", "mrr_at_10", "ndcg_at_10", "embed_time_s",
               "index_build_s", "load_time_s", "lat_p50_ms", "lat_p95_ms", "est_store_mb", "n_queries", "n_docs", "dim"]


def _group_key(keys: list[str]):
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def qrels(docs: DataFrame, key_sets: list[list[str]] = KEY_SETS, min_coverage: float = 0.2) -> DataFrame:
    """Campaigns with at least one peer under the first key set covering more than ``min_coverage``."""
    total = docs.count()
    chosen = None
    if total:
        cover = []
        for i, keys in enumerate(key_sets):
            g = docs.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            cover.append(g.filter(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("peers"))
                         .withColumn("i", F.lit(i)))
        shares = {r["i"]: r["peers"] / total for r in reduce(DataFrame.unionByName, cover).collect()}
        chosen = next((i for i in range(len(key_sets)) if shares.get(i, 0) > min_coverage), None)
    if chosen is None:
        return docs.sparkSession.createDataFrame([], "id string, key_set string, group_key string, n_relevant bigint")
    keys = key_sets[chosen]
    sized = docs.dropna(subset=keys).withColumn("group_key", _group_key(keys))
    n = sized.groupBy("group_key").agg(F.count(F.lit(1)).alias("n"))
    return (sized.join(n, "group_key").filter(F.col("n") > 1)
            .select(F.col("campaign_no").alias("id"), F.lit("+".join(keys)).alias("key_set"), "group_key",
                    (F.col("n") - 1).alias("n_relevant")))


def _key_set_sql(i: int, keys: list[str]) -> str:
    complete = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    value = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"SELECT {i} AS i, '{'+'.join(keys)}' AS key_set, campaign_no, CASE WHEN {complete} THEN {value} END AS g FROM d"


# Reference SQL: relevance groups under the first key set giving more than 20% of campaigns a peer.
BUILD_QRELS_SQL = f"""
WITH d AS ({rc.RECALL_DOCUMENTS_SQL}),
k AS ({" UNION ALL ".join(_key_set_sql(i, keys) for i, keys in enumerate(KEY_SETS))}),
n AS (SELECT i, g, count(*) AS c FROM k WHERE g IS NOT NULL GROUP BY i, g),
peers AS (SELECT k.i, k.key_set, k.campaign_no, k.g, n.c FROM k JOIN n ON k.i = n.i AND k.g = n.g WHERE n.c > 1),
share AS (SELECT i, count(*) * 1.0 / (SELECT count(*) FROM d) AS s FROM peers GROUP BY i),
chosen AS (SELECT min(i) AS i FROM share WHERE s > 0.2)
SELECT campaign_no AS id, key_set, g AS group_key, c - 1 AS n_relevant FROM peers WHERE i = (SELECT i FROM chosen)"""


def build_qrels(spark: SparkSession, tables_dir: str, min_coverage: float = 0.2) -> DataFrame:
    return qrels(rc.recall_documents(spark, tables_dir), KEY_SETS, min_coverage)


def metrics(hits: DataFrame, rel: DataFrame) -> DataFrame:
    """Hit rate, MRR and binary nDCG over queries whose campaign has relevant peers.

    ``hits(query_id, query_doc, doc_id, rank)`` with the self row already removed.
    """
    w = Window.partitionBy("query_id").orderBy("rank")
    h = hits.withColumn("pos", F.row_number().over(w))
    g = rel.select(F.col("id"), "group_key", "n_relevant")
    h = (h.join(g.select(F.col("id").alias("query_doc"), F.col("group_key").alias("qg"), "n_relevant"), "query_doc")
         .join(g.select(F.col("id").alias("doc_id"), F.col("group_key").alias("dg")), "doc_id", "left"))
    h = h.withColumn("relevant", (F.col("doc_id") != F.col("query_doc")) & (F.col("qg") == F.col("dg")))
    h = h.withColumn("relevant", F.coalesce("relevant", F.lit(False)))
    per = h.groupBy("query_id").agg(
        F.max(F.col("relevant").cast("int")).alias("hit"),
        F.coalesce(F.max(F.when(F.col("relevant"), 1.0 / F.col("pos"))), F.lit(0.0)).alias("rr"),
        F.sum(F.when(F.col("relevant"), 1.0 / F.log2(F.col("pos") + 1)).otherwise(0.0)).alias("dcg"),
        F.count(F.lit(1)).alias("retrieved"), F.first("n_relevant").alias("n_relevant"))
    ideal = F.aggregate(F.sequence(F.lit(1), F.least("n_relevant", "retrieved").cast("int")), F.lit(0.0),
                        lambda acc, p: acc + 1.0 / F.log2(p + 1))
    per = per.withColumn("ndcg", F.try_divide(F.col("dcg"), ideal))
    return per.agg(F.count(F.lit(1)).alias("queries"), F.avg("hit").alias("hit_rate"), F.avg("rr").alias("mrr"),
                   F.avg("ndcg").alias("ndcg"))


def retrieval_metrics(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    pairs = sx.knn_self_join(spark, tables_dir, k)
    from safetrace.plans import vectors as pvx
    doc = pvx.passages(spark, tables_dir, "recall").select("vec_id", "doc_id")
    hits = (pairs.join(doc.select(F.col("vec_id").alias("query_vec_id"), F.col("doc_id").alias("query_doc")), "query_vec_id")
            .join(doc, "vec_id")
            .select(F.col("query_vec_id").cast("string").alias("query_id"), "query_doc", "doc_id", "rank"))
    return metrics(hits, build_qrels(spark, tables_dir))


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "encoder_runs")


# Reference SQL: best run per encoder with the storage estimate filled.
BEST_RUN_PER_MODEL_SQL = """
WITH r AS (SELECT * REPLACE (coalesce(est_store_mb, n_docs * dim * 4 / 1048576.0) AS est_store_mb) FROM encoder_runs)
SELECT model, task, device, hit_rate_at_10, mrr_at_10, ndcg_at_10, embed_time_s, index_build_s, load_time_s,
       lat_p50_ms, lat_p95_ms, est_store_mb, n_queries, n_docs, dim
FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY ndcg_at_10 DESC NULLS LAST, mrr_at_10 DESC NULLS LAST,
                                   hit_rate_at_10 DESC NULLS LAST, embed_time_s ASC NULLS LAST) AS rn FROM r)
WHERE rn = 1"""


def best_runs(r: DataFrame) -> DataFrame:
    """Best run per model by nDCG, MRR, hit rate (nulls lowest), then fastest embedding."""
    store = F.coalesce(F.col("est_store_mb"), F.col("n_docs") * F.col("dim") * 4 / F.lit(1048576.0))
    r = r.withColumn("est_store_mb", store.cast("double"))
    order = F.struct(F.coalesce(F.col("ndcg_at_10").isNotNull(), F.lit(False)), F.col("ndcg_at_10"),
                     F.col("mrr_at_10").isNotNull(), F.col("mrr_at_10"),
                     F.col("hit_rate_at_10").isNotNull(), F.col("hit_rate_at_10"),
                     F.col("embed_time_s").isNotNull(), (-F.col("embed_time_s")))
    rest = [c for c in RUN_COLUMNS if c != "model"]
    best = r.groupBy("model").agg(F.max(F.struct(order.alias("o"), F.struct(*rest).alias("p"))).alias("b"))
    return best.select("model", *[F.col(f"b.p.{c}").alias(c) for c in rest])


def best_run_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_runs(runs(spark, tables_dir))


def _scaled(df: DataFrame, col: str, out: str) -> DataFrame:
    """Min-max scaling with nulls at the median; constant or all-null columns give 0.5.

    Best runs hold one row per encoder, so whole-table windows are tiny.
    """
    w = Window.partitionBy(F.lit(1))
    x = F.coalesce(F.col(col), F.median(col).over(w))
    d = df.withColumn("__x", x)
    mn, mx = F.min("__x").over(w), F.max("__x").over(w)
    s = F.when(mx.isNull() | (mx == mn), F.lit(0.5)).otherwise((F.col("__x") - mn) / (mx - mn))
    return d.withColumn(out, s).drop("__x")


def _recip(c: str):
    return F.when(F.col(c) > 0, 1.0 / F.col(c)).otherwise(0.0)


def composite(best: DataFrame) -> DataFrame:
    d = best.withColumn("r_time", _recip("embed_time_s")).withColumn("r_size", _recip("est_store_mb")) \
        .withColumn("r_lat", _recip("lat_p50_ms"))
    for col in ["ndcg_at_10", "mrr_at_10", "hit_rate_at_10", "r_time", "r_size", "r_lat"]:
        d = _scaled(d, col, f"s_{col}")
    d = d.withColumn("quality", 0.7 * F.col("s_ndcg_at_10") + 0.2 * F.col("s_mrr_at_10") + 0.1 * F.col("s_hit_rate_at_10"))
    d = d.withColumn("efficiency", 0.5 * F.col("s_r_time") + 0.3 * F.col("s_r_size") + 0.2 * F.col("s_r_lat"))
    wq = Window.partitionBy(F.lit(1)).orderBy(F.col("quality").desc())
    we = Window.partitionBy(F.lit(1)).orderBy(F.col("efficiency").desc())
    return d.select("model", "quality", "efficiency", F.rank().over(wq).cast("int").alias("quality_rank"),
                    F.rank().over(we).cast("int").alias("efficiency_rank"))


def _scaled_sql(c: str) -> str:
    lo, hi = f"min({c}) OVER ()", f"max({c}) OVER ()"
    return f"CASE WHEN {hi} IS NULL OR {hi} = {lo} THEN 0.5 ELSE ({c} - {lo}) / ({hi} - {lo}) END AS s_{c}"


_RECIP_SQL = "CASE WHEN {0} > 0 THEN 1.0::DOUBLE / {0} ELSE 0.0 END"
_SCORE_COLUMNS = ["ndcg_at_10", "mrr_at_10", "hit_rate_at_10", "r_time", "r_size", "r_lat"]

# Reference SQL: weighted scaled quality and efficiency scores of the best runs, with their ranks.
COMPOSITE_RANKING_SQL = f"""
WITH b AS ({BEST_RUN_PER_MODEL_SQL}),
r AS (SELECT model, ndcg_at_10, mrr_at_10, hit_rate_at_10, {_RECIP_SQL.format('embed_time_s')} AS r_time,
             {_RECIP_SQL.format('est_store_mb')} AS r_size, {_RECIP_SQL.format('lat_p50_ms')} AS r_lat FROM b),
f AS (SELECT model, {", ".join(f"coalesce({c}, median({c}) OVER ()) AS {c}" for c in _SCORE_COLUMNS)} FROM r),
s AS (SELECT model, {", ".join(_scaled_sql(c) for c in _SCORE_COLUMNS)} FROM f),
q AS (SELECT model, 0.7 * s_ndcg_at_10 + 0.2 * s_mrr_at_10 + 0.1 * s_hit_rate_at_10 AS quality,
             0.5 * s_r_time + 0.3 * s_r_size + 0.2 * s_r_lat AS efficiency FROM s)
SELECT model, quality, efficiency, CAST(rank() OVER (ORDER BY quality DESC) AS INTEGER) AS quality_rank,
       CAST(rank() OVER (ORDER BY efficiency DESC) AS INTEGER) AS efficiency_rank FROM q"""


def composite_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return composite(best_run_per_model(spark, tables_dir))


def _skyline(pdf_iter):
    import numpy as np
    import pandas as pd
    for pdf in pdf_iter:
        if pdf.empty:
            continue
        x = pdf[["o1", "o2", "o3"]].to_numpy(dtype=float)
        keep = np.ones(len(x), dtype=bool)
        for i in range(len(x)):
            ge = np.all(x >= x[i], axis=1)
            gt = np.any(x > x[i], axis=1)
            if np.any(ge & gt):
                keep[i] = False
        yield pd.DataFrame({"model": pdf["model"][keep].to_numpy(), "o1": x[keep, 0], "o2": x[keep, 1],
                            "o3": x[keep, 2]})


def pareto(best: DataFrame) -> DataFrame:
    """Rows not dominated on (nDCG, 1/time, 1/size): skylines of batches, then a comparison of all survivors."""
    obj = best.select("model", F.coalesce(F.when(F.col("ndcg_at_10") > 0, F.col("ndcg_at_10")), F.lit(0.0)).alias("o1"),
                      _recip("embed_time_s").alias("o2"), _recip("est_store_mb").alias("o3"))
    schema = "model string, o1 double, o2 double, o3 double"
    local = obj.mapInPandas(_skyline, schema)
    pairs = [(F.col(f"x.{o}"), F.col(f"y.{o}")) for o in ("o1", "o2", "o3")]
    dominated = reduce(lambda a, b: a & b, [y >= x for x, y in pairs]) & reduce(lambda a, b: a | b, [y > x for x, y in pairs])
    final = local.alias("x").join(local.alias("y"), dominated, "left_anti").select("model", F.lit(True).alias("f"))
    return obj.join(final, "model", "left").select("model", F.coalesce("f", F.lit(False)).alias("on_front"))


# Reference SQL: best runs not dominated on (nDCG, 1/embedding time, 1/storage).
PARETO_FRONT_SQL = f"""
WITH b AS ({BEST_RUN_PER_MODEL_SQL}),
o AS (SELECT model, CASE WHEN ndcg_at_10 > 0 THEN ndcg_at_10 ELSE 0 END AS q,
             CASE WHEN embed_time_s > 0 THEN 1.0 / embed_time_s ELSE 0 END AS t,
             CASE WHEN est_store_mb > 0 THEN 1.0 / est_store_mb ELSE 0 END AS m FROM b)
SELECT x.model, NOT EXISTS (SELECT 1 FROM o y WHERE y.q >= x.q AND y.t >= x.t AND y.m >= x.m
                                                AND (y.q > x.q OR y.t > x.t OR y.m > x.m)) AS on_front
FROM o x"""


def pareto_front(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pareto(best_run_per_model(spark, tables_dir))


def default_encoders() -> list:
    from safetrace.operators.embedding import HashingEncoder
    return [HashingEncoder(256, name="hashing-256"), HashingEncoder(128, name="hashing-128"),
            HashingEncoder(64, name="hashing-64")]


def evaluate_encoder(spark: SparkSession, tables_dir: str, encoder, n_queries: int = 1500, k: int = 10,
                     seed: int = 42) -> dict:
    """Embed recall passages with ``encoder`` and score recall-to-recall retrieval on a seeded sample."""
    from safetrace.operators import vectors as V
    from safetrace.operators.embedding import embed_texts
    from safetrace.plans.passages import recall_chunks
    docs = rc.recall_documents(spark, tables_dir)
    chunks = recall_chunks(docs).select("chunk_id", "id", "text")
    t0 = time.time()
    emb = embed_texts(chunks, "text", encoder).select("chunk_id", "id", "embedding")
    emb = emb.checkpoint()
    embed_time = time.time() - t0
    n_docs = emb.count()
    sample = emb.orderBy(F.xxhash64(F.lit(seed), F.col("chunk_id")), "chunk_id").limit(n_queries)
    qs = sample.select(F.col("chunk_id").alias("query_id"), "embedding")
    t1 = time.time()
    hits = V.knn_topk(qs, emb, k=k, dim=int(encoder.dim), query_id="query_id", query_vec="embedding",
                      corpus_vec="embedding", corpus_id="chunk_id", payload=["id"], metric="dot")
    hits = hits.filter(F.col("query_id") != F.col("chunk_id")).select(
        "query_id", F.split("query_id", "::")[0].alias("query_doc"), F.col("id").alias("doc_id"), "rank")
    m = metrics(hits, qrels(docs)).first()
    search_time = time.time() - t1
    n_q = m["queries"] or 0
    lat = 1000.0 * search_time / max(min(n_queries, n_docs), 1)
    return {"model": encoder.name, "task": "recall_to_recall", "device": "cpu", "hit_rate_at_10": m["hit_rate"],
            "mrr_at_10": m["mrr"], "ndcg_at_10": m["ndcg"], "embed_time_s": embed_time, "index_build_s": 0.0,
            "load_time_s": 0.0, "lat_p50_ms": lat, "lat_p95_ms": lat,
            "est_store_mb": n_docs * int(encoder.dim) * 4 / 1048576.0, "n_queries": n_q, "n_docs": n_docs,
            "dim": int(encoder.dim)}


def compare_encoders(spark: SparkSession, tables_dir: str, encoders: list | None = None) -> DataFrame:
    """Evaluation runs for encoders not yet in encoder_runs; a failing encoder yields a row of nulls."""
    from safetrace.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    done = {r["model"] for r in runs(spark, tables_dir).select("model").distinct().collect()}
    rows = []
    for enc in encoders or default_encoders():
        if enc.name in done:
            continue
        try:
            rows.append(evaluate_encoder(spark, tables_dir, enc))
        except Exception:  # one encoder failing must not stop the others
            rows.append({"model": enc.name, "task": "recall_to_recall", "device": "cpu",
                         "dim": int(getattr(enc, "dim", 0))})
    schema = ("model string, task string, device string, hit_rate_at_10 double, mrr_at_10 double, ndcg_at_10 double, "
              "embed_time_s double, index_build_s double, load_time_s double, lat_p50_ms double, lat_p95_ms double, "
              "est_store_mb double, n_queries bigint, n_docs bigint, dim bigint")
    return spark.createDataFrame([tuple(r.get(c) for c in RUN_COLUMNS) for r in rows], schema)
