"""Vector-store jobs over embedded passages: audits, normalization, reduction, clustering, ids."""

from __future__ import annotations

import hashlib
from dataclasses import asdict
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.functions.ids import locator_name, namespace_for_url, uuid5
from safetrace.operators import vectors as V
from safetrace.session import checkpoint_root, new_work_dir
from safetrace.sources.collection import upsert_collection
from safetrace.sources.reports import save_report
from safetrace.sources.tables import read_table, table_files
from safetrace.sources.versioned import read_latest, write_next

DIM = 256
# URL whose version-5 UUID (under the URL namespace) names complaint points.
POINT_NAMESPACE_URL = "https://nhtsa.example/complaints"
PAYLOAD = ["doc_id", "chunk_idx", "make", "model", "year", "component"]


def passages(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "passage_vectors")
    return df.filter(F.col("source") == source) if source else df


def valid_passages(spark: SparkSession, tables_dir: str, source: str | None = None,
                   nonzero: bool = True) -> DataFrame:
    return passages(spark, tables_dir, source).filter(V.is_valid_vector("embedding", DIM, nonzero))


# Reference SQL: per-shard audit plus the totals row.
SHARD_AUDIT_SQL = """
WITH p AS (SELECT shard_idx, row_in_shard, embedding,
                  CASE WHEN embedding IS NOT NULL THEN len(embedding) END AS d,
                  CASE WHEN embedding IS NOT NULL THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) END AS nrm
           FROM passage_vectors),
s AS (SELECT shard_idx, count(*) AS rows, min(d) AS min_dim, max(d) AS max_dim,
             count(*) FILTER (WHERE embedding IS NULL) AS null_vectors,
             count(*) FILTER (WHERE embedding IS NOT NULL AND abs(nrm - 1) > 0.001) AS bad_norm,
             count(DISTINCT row_in_shard) = count(*) AND min(row_in_shard) = 0 AND max(row_in_shard) = count(*) - 1
               AND count(row_in_shard) = count(*) AS locators_ok
      FROM p GROUP BY shard_idx),
t AS (SELECT *, locators_ok AND null_vectors = 0 AND min_dim = 256 AND max_dim = 256 AS complete FROM s)
SELECT CAST(shard_idx AS INTEGER) AS shard_idx, rows, CAST(min_dim AS INTEGER) AS min_dim, CAST(max_dim AS INTEGER) AS max_dim,
       null_vectors, bad_norm, locators_ok, complete, CAST(NULL AS INTEGER) AS next_shard FROM t
UNION ALL
SELECT NULL, sum(rows), min(min_dim), max(max_dim), sum(null_vectors), sum(bad_norm), bool_and(locators_ok),
       bool_and(complete), CAST(max(shard_idx) + 1 AS INTEGER) FROM t"""


def shard_audit(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    """Per shard: rows, dimensions, missing and off-norm vectors, locator agreement; then totals."""
    pv = passages(spark, tables_dir).select("shard_idx", "row_in_shard", "embedding")
    size = F.when(F.col("embedding").isNotNull(), F.size("embedding"))
    norm = V.vector_norm("embedding")
    per = pv.groupBy("shard_idx").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(size).alias("min_dim"), F.max(size).alias("max_dim"),
        F.count_if(F.col("embedding").isNull()).alias("null_vectors"),
        F.count_if(F.col("embedding").isNotNull() & (F.abs(norm - 1.0) > 0.001)).alias("bad_norm"),
        F.count_distinct("row_in_shard").alias("n_loc"), F.min("row_in_shard").alias("lo"),
        F.max("row_in_shard").alias("hi"), F.count("row_in_shard").alias("n_nonnull_loc"))
    ok = ((F.col("n_loc") == F.col("rows")) & (F.col("n_nonnull_loc") == F.col("rows")) & (F.col("lo") == 0)
          & (F.col("hi") == F.col("rows") - 1))
    complete = ok & (F.col("null_vectors") == 0) & (F.col("min_dim") == dim) & (F.col("max_dim") == dim)
    shards = per.select(F.col("shard_idx").cast("int"), F.col("rows").cast("long"), F.col("min_dim").cast("int"),
                        F.col("max_dim").cast("int"), F.col("null_vectors").cast("long"),
                        F.col("bad_norm").cast("long"), F.coalesce(ok, F.lit(False)).alias("locators_ok"),
                        F.coalesce(complete, F.lit(False)).alias("complete"),
                        F.lit(None).cast("int").alias("next_shard"))
    totals = shards.agg(
        F.lit(None).cast("int").alias("shard_idx"), F.sum("rows").cast("long").alias("rows"),
        F.min("min_dim").cast("int").alias("min_dim"), F.max("max_dim").cast("int").alias("max_dim"),
        F.sum("null_vectors").cast("long").alias("null_vectors"), F.sum("bad_norm").cast("long").alias("bad_norm"),
        F.coalesce(F.bool_and("locators_ok"), F.lit(True)).alias("locators_ok"),
        F.coalesce(F.bool_and("complete"), F.lit(True)).alias("complete"),
        (F.max("shard_idx") + 1).cast("int").alias("next_shard"))
    return shards.unionByName(totals)


def normalize_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    pv = passages(spark, tables_dir).select("vec_id", "embedding")
    return pv.select("vec_id", V.vector_norm("embedding").alias("norm_before"),
                     V.l2_normalize("embedding").alias("embedding"))


def fit_complaint_pca(spark: SparkSession, tables_dir: str, k: int = 64) -> dict:
    return V.pca_fit(valid_passages(spark, tables_dir, "complaint"), "embedding", DIM, k)


def pca_model_frame(spark: SparkSession, model: dict) -> DataFrame:
    rows = [(i, float(model["explained_variance"][i]), float(model["explained_ratio"][i]),
             [float(x) for x in model["components"][i]], [float(x) for x in model["mean"]], int(model["n"]))
            for i in range(model["components"].shape[0])]
    return spark.createDataFrame(rows, "component_idx int, explained_variance double, explained_ratio double, "
                                       "loading array<double>, mean array<double>, n_vectors bigint")


def pca_fit(spark: SparkSession, tables_dir: str, k: int = 64) -> DataFrame:
    """Principal components of valid complaint vectors: one row per component."""
    return pca_model_frame(spark, fit_complaint_pca(spark, tables_dir, k))


def pca_project(spark: SparkSession, tables_dir: str, k: int = 64) -> DataFrame:
    """All valid passage vectors projected with the complaint model, not rescaled."""
    model = fit_complaint_pca(spark, tables_dir, k)
    pv = valid_passages(spark, tables_dir)
    return V.project(pv, "embedding", model["mean"], model["components"], "reduced", ["vec_id"]) \
        .withColumnRenamed("reduced_norm", "reduced_norm")


def stored_centers(spark: SparkSession, root: str, vectors: DataFrame, k: int, seed: int = 42) -> np.ndarray:
    """The centers kept in ``root``; where there are none yet, k-means is fitted to ``vectors`` and stored."""
    stored = read_latest(spark, root)
    if stored is None:
        centers = V.kmeans_fit(vectors, "embedding", DIM, k, seed)
        write_next(spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centers)], "cluster int, center array<double>").coalesce(1), root)
        stored = read_latest(spark, root)
    return np.array([r.center for r in stored.orderBy("cluster").collect()])


def complaint_centers(spark: SparkSession, tables_dir: str, k: int, seed: int = 42) -> np.ndarray:
    """Centers of all valid complaint vectors, fitted once for each state of the table's files and shared by all applications."""
    state = "\n".join([*sorted(table_files(spark, tables_dir, "passage_vectors")), f"{k} {seed}"])
    root = f"{checkpoint_root(spark)}/safetrace/complaint_centers/{hashlib.md5(state.encode()).hexdigest()}"
    return stored_centers(spark, root, valid_passages(spark, tables_dir, "complaint"), k, seed)


def _kmeans(spark: SparkSession, tables_dir: str, k: int, seed: int) -> DataFrame:
    return V.assign_nearest(valid_passages(spark, tables_dir, "complaint"), "embedding", complaint_centers(spark, tables_dir, k, seed),
                            ["vec_id", "doc_id", "shard_idx", "row_in_shard"])


def assign_new_complaints(spark: SparkSession, tables_dir: str, k: int = 20, root: str | None = None) -> DataFrame:
    """Clusters of complaint vectors that arrive in two deliveries, even ids first, by the model of the first.

    The model is kept in ``root``, or in a new folder of the shared work folder. A delivery without
    vectors leaves the fit to the next.
    """
    root = root or new_work_dir(spark, "centers")
    vectors = valid_passages(spark, tables_dir, "complaint").withColumn("delivery", F.when(F.col("vec_id") % 2 == 0, 1).otherwise(2))
    runs = []
    for delivery in (1, 2):
        arrived = vectors.filter(F.col("delivery") == delivery)
        if not arrived.isEmpty():
            runs.append(V.assign_nearest(arrived, "embedding", stored_centers(spark, root, arrived, k), ["vec_id", "delivery"]))
    return reduce(DataFrame.unionByName, runs) if runs else vectors.selectExpr("vec_id", "delivery", "0 AS cluster", "0D AS dist2")


def kmeans_fit(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    """Cluster and squared distance of every valid complaint vector; inertia on every row."""
    assigned = _kmeans(spark, tables_dir, k, seed)
    inertia = assigned.agg(F.sum("dist2").alias("inertia")).withColumn("__k", F.lit(1))
    return (assigned.withColumn("__k", F.lit(1)).join(inertia, "__k")
            .select("vec_id", "cluster", "dist2", "inertia"))


def representatives(assigned: DataFrame) -> DataFrame:
    """Per non-empty cluster the member nearest its center (ties: smallest vec_id) and the size."""
    best = assigned.groupBy("cluster").agg(
        F.min(F.struct("dist2", "vec_id", "doc_id", "shard_idx", "row_in_shard")).alias("b"),
        F.count(F.lit(1)).alias("size"))
    return best.select("cluster", "b.vec_id", "b.doc_id", "b.shard_idx", "b.row_in_shard", "b.dist2", "size")


def kmeans_representatives(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    assigned = _kmeans(spark, tables_dir, k, seed)
    return representatives(assigned)


def lsh_buckets(spark: SparkSession, tables_dir: str, bands: int = 20, rows: int = 12, seed: int = 42) -> DataFrame:
    """20 band buckets of 12 random-hyperplane sign bits per valid complaint vector."""
    pv = valid_passages(spark, tables_dir, "complaint")
    return V.lsh_bucket_arrays(pv, "embedding", DIM, ["vec_id", "doc_id", "shard_idx", "row_in_shard"],
                               bands, rows, seed)


def lsh_representatives(spark: SparkSession, tables_dir: str, group_shards: int = 5, bands: int = 20,
                        rows: int = 12, seed: int = 42) -> DataFrame:
    """Per group of shards, the first row (by locator) of each band-0 bucket.

    Once a row is taken for band 0 every row of the group is marked seen, so
    the later bands never add a representative; band 0 alone decides.
    """
    b = lsh_buckets(spark, tables_dir, bands, rows, seed)
    keyed = b.select(F.floor(F.col("shard_idx") / group_shards).cast("int").alias("shard_group"),
                     F.col("buckets")[0].alias("bucket"), "vec_id", "doc_id", "shard_idx", "row_in_shard")
    first = keyed.groupBy("shard_group", "bucket").agg(
        F.min(F.struct("shard_idx", "row_in_shard", "vec_id", "doc_id")).alias("f"),
        F.count(F.lit(1)).alias("members"))
    return first.select("shard_group", "bucket", "f.vec_id", "f.doc_id", "f.shard_idx", "f.row_in_shard", "members")


def point_ids(df: DataFrame, namespace: str | None = None, url: str = POINT_NAMESPACE_URL) -> DataFrame:
    ns = namespace or namespace_for_url(url)
    return df.withColumn("name", locator_name("shard_idx", "row_in_shard")) \
        .withColumn("point_id", uuid5(F.col("name"), ns))


def stable_point_ids(spark: SparkSession, tables_dir: str, namespace: str | None = None,
                     url: str = POINT_NAMESPACE_URL) -> DataFrame:
    pv = passages(spark, tables_dir, "complaint").select("vec_id", "shard_idx", "row_in_shard")
    return point_ids(pv, namespace, url).select("vec_id", "name", "point_id")


def gather(reps: DataFrame, pv: DataFrame) -> DataFrame:
    """Locate representatives by vec_id, else (doc_id, text_hash), else the 'rep_SSSS_RRRRRR' name."""
    cols = set(reps.columns)
    r = reps.select(*[(F.col(c) if c in cols else F.lit(None).cast(t)).alias(c)
                      for c, t in [("vec_id", "long"), ("doc_id", "string"), ("text_hash", "string"),
                                   ("name", "string")]])
    by_hash = (pv.groupBy("doc_id", "text_hash").agg(F.min("vec_id").alias("__vh")))
    by_loc = pv.select(F.col("shard_idx").alias("__s"), F.col("row_in_shard").alias("__r"),
                       F.col("vec_id").alias("__vl"))
    parsed = r.withColumn("__s", F.regexp_extract("name", "^rep_([0-9]+)_([0-9]+)$", 1).try_cast("int")) \
              .withColumn("__r", F.regexp_extract("name", "^rep_([0-9]+)_([0-9]+)$", 2).try_cast("long"))
    located = (parsed.join(by_hash, ["doc_id", "text_hash"], "left")
               .join(by_loc, ["__s", "__r"], "left")
               .select(F.coalesce("vec_id", "__vh", "__vl").alias("vec_id")))
    found = located.filter(F.col("vec_id").isNotNull()).distinct()
    return (pv.join(found, "vec_id", "left_semi").filter(F.col("embedding").isNotNull())
            .select("vec_id", "doc_id", "shard_idx", "row_in_shard", "embedding"))


def gather_representatives(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """k-means representatives (by vec_id) and LSH representatives (by locator name), located."""
    km = kmeans_representatives(spark, tables_dir, k).select("vec_id")
    lsh = lsh_representatives(spark, tables_dir).select(locator_name("shard_idx", "row_in_shard").alias("name"))
    reps = km.unionByName(lsh, allowMissingColumns=True)
    return gather(reps, passages(spark, tables_dir, "complaint"))


def collection_points(pv: DataFrame) -> DataFrame:
    return pv.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), *PAYLOAD)


def upsert_vector_collection(spark: SparkSession, tables_dir: str, source: str = "recall", mode: str = "upsert",
                             collection_root: str | None = None, dim: int | None = DIM) -> DataFrame:
    """Load one source's passages into a versioned collection and return the collection after the load.

    Without ``collection_root`` a fresh collection is created in the shared work folder. The
    exact number of points, and of those loaded and rejected, is saved as the report ``upsert_vector_collection``.
    """
    root = collection_root or new_work_dir(spark, "collection")
    result, report = upsert_collection(spark, root, collection_points(passages(spark, tables_dir, source)), mode, dim)
    save_report(spark.createDataFrame([asdict(report)]), "upsert_vector_collection")
    return result
