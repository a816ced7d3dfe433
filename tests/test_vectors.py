import time
import tracemalloc
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from safetrace.functions.ids import locator_name, namespace_for_url, uuid5
from safetrace.operators import vectors as V
from safetrace.operators.knn_join import NeighbourJoin, Scorer
from safetrace.operators.nearest_center import NearestCenter
from safetrace.plans import vectors


def vec_df(spark, mat, extra=None):
    rows = [(i, f"d{i % 7}", [float(x) for x in v], (extra[i] if extra else None)) for i, v in enumerate(mat)]
    return spark.createDataFrame(rows, "vec_id long, doc_id string, embedding array<float>, make string")


def test_uuid5_matches_python(spark):
    ns = namespace_for_url("https://example.org/points")
    df = spark.createDataFrame([(s, r) for s, r in [(0, 0), (12, 345678), (12345, 7)]], "s int, r long")
    got = df.select(locator_name("s", "r").alias("n")).select("n", uuid5(F.col("n"), ns).alias("u")).collect()
    for row in got:
        assert row["u"] == str(uuid.uuid5(uuid.UUID(ns), row["n"]))
    assert got[2]["n"] == "rep_12345_000007"


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    corpus = rng.normal(size=(120, 8)).astype(np.float32)
    queries = rng.normal(size=(5, 8)).astype(np.float32)
    makes = ["A" if i % 3 else "B" for i in range(120)]
    cdf = vec_df(spark, corpus, makes)
    qdf = spark.createDataFrame([(f"q{i}", [float(x) for x in v], "A" if i % 2 else None) for i, v in enumerate(queries)],
                                "query_id string, embedding array<float>, make string")
    hits = V.knn_topk(qdf, cdf, k=4, dim=8, query_id="query_id", query_vec="embedding", corpus_vec="embedding",
                      corpus_id="vec_id", payload=["doc_id"], filters=[("make", "make")], block_size=2)
    got = {}
    for r in hits.collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    c64 = corpus.astype(np.float64)
    cn = c64 / np.linalg.norm(c64, axis=1)[:, None]
    for i, q in enumerate(queries.astype(np.float64)):
        s = cn @ (q / np.linalg.norm(q))
        allowed = [j for j in range(120) if i % 2 == 0 or makes[j] == "A"]
        expect = sorted(allowed, key=lambda j: (-s[j], j))[:4]
        assert [v for _, v, _ in sorted(got[f"q{i}"])] == expect
        assert [sc for _, _, sc in sorted(got[f"q{i}"])] == pytest.approx([s[j] for j in expect])


@pytest.mark.parametrize("block_rows", [1000, 17])
def test_self_join_matches_brute_force_with_ties(spark, block_rows):
    x = np.random.default_rng(8).integers(-2, 3, size=(90, 4)).astype(float)  # small whole numbers, so many scores tie
    x[5] = 0
    got = NeighbourJoin(vec_df(spark, x), k=4, dim=4, vec="embedding", vec_id="vec_id", block_rows=block_rows).neighbours()
    want = {(q, rank, int(i), float(x[i] @ x[q])) for q in range(90) for rank, i in enumerate(np.lexsort((np.arange(90), -(x @ x[q])))[:4], 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got.collect()} == want
    assert NeighbourJoin(vec_df(spark, x).limit(0), k=4, dim=4, vec="embedding", vec_id="vec_id").neighbours().count() == 0


def test_self_join_leaves_out_far_groups(spark):
    rng = np.random.default_rng(3)
    x = np.repeat(np.eye(16)[:12], 40, axis=0) + 0.05 * rng.normal(size=(480, 16))
    x = (x / np.linalg.norm(x, axis=1)[:, None]).astype(np.float32).astype(float)
    join = NeighbourJoin(vec_df(spark, x), k=5, dim=16, vec="embedding", vec_id="vec_id", block_rows=60)
    blocks = join.vectors.select("block").distinct().count()
    assert join.block_pairs(join.within_blocks()).count() < blocks * (blocks - 1) / 6
    want = {(q, int(i)) for q in range(480) for i in np.lexsort((np.arange(480), -(x @ x[q])))[:5]}
    assert {(r.query_id, r.vec_id) for r in join.neighbours().collect()} == want


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 6)) * np.array([5, 3, 2, 1, 0.5, 0.1])
    df = vec_df(spark, x)
    m = V.pca_fit(df, "embedding", 6, 3)
    x32 = x.astype(np.float32).astype(np.float64)
    cov = np.cov(x32, rowvar=False)
    w, v = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1][:3]
    assert m["explained_variance"] == pytest.approx(w[order], rel=1e-6)
    for i, j in enumerate(order):
        assert abs(float(m["components"][i] @ v[:, j])) == pytest.approx(1.0, abs=1e-6)
    proj = V.project(df, "embedding", m["mean"], m["components"], "r", ["vec_id"]).orderBy("vec_id").collect()
    expect = (x32 - x32.mean(axis=0)) @ m["components"].T
    assert np.asarray(proj[5]["r"]) == pytest.approx(expect[5], abs=1e-4)


def test_kmeans_laws(spark):
    rng = np.random.default_rng(3)
    pts = np.concatenate([rng.normal(loc=c, scale=0.1, size=(40, 4)) for c in (0.0, 3.0, -3.0)])
    df = vec_df(spark, pts)
    centers = V.kmeans_fit(df, "embedding", 4, 3, seed=42)
    a = V.assign_nearest(df, "embedding", centers, ["vec_id"]).orderBy("vec_id").collect()
    labels = np.array([r["cluster"] for r in a])
    x = pts.astype(np.float32).astype(np.float64)
    for c in range(3):
        assert centers[c] == pytest.approx(x[labels == c].mean(axis=0), abs=1e-4)
    d2 = ((x[:, None, :] - centers[None]) ** 2).sum(axis=2)
    assert np.all(d2[np.arange(len(x)), labels] <= d2.min(axis=1) + 1e-6)
    assert sorted(np.bincount(labels).tolist()) == [40, 40, 40]


def test_kmeans_reports_centers_that_still_move(spark):
    with pytest.raises(RuntimeError, match="still move"):
        V.kmeans_fit(vec_df(spark, np.random.default_rng(5).normal(size=(50, 4))), "embedding", 4, 3, most_passes=0)


def test_lsh_buckets_follow_the_angle(spark):
    """Equal vectors share every bucket, near ones more than far ones; bands may hold any number of bits."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=16)
    near, far = x + 0.05 * rng.normal(size=16), rng.normal(size=16)
    df = vec_df(spark, np.array([x, x, near, far, -x], dtype=np.float32))
    got = [r["buckets"] for r in V.lsh_bucket_arrays(df, "embedding", 16, ["vec_id"], bands=40, rows=4).orderBy("vec_id").collect()]
    shared = [sum(p == q for p, q in zip(got[0], other)) for other in got]
    assert all(len(b) == 40 and all(0 <= v < 16 for v in b) for b in got)
    assert shared[1] == 40 and shared[2] > shared[3] + 10 and shared[4] == 0


def test_normalize_keeps_zero_and_null(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],), (None,)], "e array<float>")
    got = [r[0] for r in df.select(V.l2_normalize("e")).collect()]
    assert got[0] == pytest.approx([0.6, 0.8]) and got[1] == [0.0, 0.0] and got[2] is None


def test_nearest_of_many_centers_matches_all_distances():
    rng = np.random.default_rng(4)
    for n in (1, 200, 3000):
        centers = rng.normal(size=(n, 8)) + 5 * rng.integers(0, 3, size=(n, 1))
        centers[n // 2] = centers[0]
        x = np.concatenate([centers[:50], rng.normal(size=(500, 8)) * 4])
        found = NearestCenter(centers).find(x)
        d = ((x[:, None] - centers) ** 2).sum(axis=2)
        assert np.allclose(d[np.arange(len(x)), found], d.min(axis=1)) and n // 2 not in found[:1] or n == 1


def test_kmeans_with_many_clusters(spark):
    x = np.random.default_rng(5).normal(size=(3000, 4))
    df = vec_df(spark, x)
    centers = V.kmeans_fit(df, "embedding", 4, 1200)
    got = V.assign_nearest(df, "embedding", centers, ["vec_id"]).toPandas().sort_values("vec_id")
    x32 = x.astype(np.float32).astype(float)
    for c, g in got.groupby("cluster"):
        assert np.abs(x32[g.vec_id].mean(axis=0) - centers[c]).max() < 1e-4
    assert len(centers) == 1200


def test_new_vectors_join_the_clusters_of_the_stored_model(spark, sf001, scratch):
    got = vectors.assign_new_complaints(spark, sf001, root=f"{scratch}/centers").toPandas()
    centers = vectors.stored_centers(spark, f"{scratch}/centers", None, 20)
    rows = vectors.valid_passages(spark, sf001, "complaint").select("vec_id", "embedding").toPandas().set_index("vec_id")
    assert sorted(got.vec_id) == sorted(rows.index) and set(got.delivery) == {1, 2}
    x = np.stack(rows.embedding[got.vec_id]).astype(float)
    d = ((x[:, None] - centers) ** 2).sum(axis=2)
    assert np.allclose(d[np.arange(len(got)), got.cluster], got.dist2) and np.allclose(got.dist2, d.min(axis=1))
    for c, members in got[got.delivery == 1].groupby("cluster"):
        assert np.abs(np.stack(rows.embedding[members.vec_id]).mean(axis=0) - centers[c]).max() < 1e-4


def test_long_vectors_are_normalized_in_one_pass(spark):
    began = time.monotonic()
    long = spark.range(3).select(F.array_repeat(F.lit(2.0).cast("float"), 160_000).alias("v")).select(V.l2_normalize("v").alias("v"))
    assert long.select(F.size("v"), F.array_min("v"), F.array_max("v")).distinct().collect() == [(160_000, pytest.approx(0.0025), pytest.approx(0.0025))]
    assert time.monotonic() - began < 60


def test_scores_of_a_block_are_not_held_at_once():
    x = np.random.default_rng(3).standard_normal((8192, 16))
    rows = pa.table({"id": np.arange(len(x)), "v": V.matrix_to_arrow(x)})
    tracemalloc.start()
    try:
        best = Scorer(2, 16, "v", "id").best(rows, [(np.ones(len(x), bool),) * 2])
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
    assert best.num_rows == 2 * len(x)


def test_clustered_vectors_of_one_file_are_dealt_to_several_tasks(spark):
    one_part = spark.range(40_000).coalesce(1).select(F.array("id").alias("v"))
    parts = [r["count"] for r in V.dealt_evenly(one_part).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 40_000 and max(parts) < 1.1 * V.CLUSTERED_ROWS
