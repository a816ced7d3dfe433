"""Dense vector operators: validity, normalization, exact top-k search, PCA, k-means, LSH.

Vectors are ``array<float>`` columns. Matrix work runs in Arrow batches with
NumPy inside ``mapInArrow`` tasks; only small fitted models (means,
components, centers, hyperplanes) and bounded blocks of query vectors are
shipped to the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, LongType, StructField, StructType

from safetrace.operators.nearest_center import NearestCenter
from safetrace.operators.ranking import top_k

#: Up to so many centers, k-means starts from MLlib's fit.
MOST_FITTED = 1000
#: Rows that a task turns into matrices at once.
SLICE_ROWS = 2048
#: Vectors that k-means keeps together in one task.
CLUSTERED_ROWS = 16384


def is_valid_vector(c: Column | str, dim: int, nonzero: bool = True) -> Column:
    """Non-null, exactly ``dim`` non-null values, and (optionally) not all zero."""
    c = F.col(c) if isinstance(c, str) else c
    ok = c.isNotNull() & (F.size(c) == dim) & ~F.exists(c, lambda x: x.isNull())
    if nonzero:
        ok = ok & F.exists(c, lambda x: x != 0)
    return F.coalesce(ok, F.lit(False))


def vector_norm(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sqrt(F.aggregate(c, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def l2_normalize(c: Column | str, eps: float = 1e-12) -> Column:
    """x / (||x|| + eps); a zero vector stays zero and null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    # As an element of an array, the norm is found once for each vector, not again for each value.
    scaled = F.transform(F.array(vector_norm(c)), lambda n: F.transform(c, lambda x: (x.cast("double") / (n + F.lit(eps))).cast("float")))
    return F.get(scaled, F.lit(0))


def arrow_matrix(arr: pa.Array | pa.ChunkedArray, dim: int, dtype: type | None = np.float64) -> np.ndarray:
    """The vectors as rows; without a ``dtype`` in the type that they are stored in."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=dtype).reshape(-1, dim)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most SLICE_ROWS."""
    for b in batches:
        yield from (b.slice(at, SLICE_ROWS) for at in range(0, b.num_rows, SLICE_ROWS))


def matrix_to_arrow(m: np.ndarray) -> pa.Array:
    m = np.ascontiguousarray(m, dtype=np.float32)
    n, d = m.shape
    offsets = pa.array(np.arange(0, (n + 1) * d, d, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(m.reshape(-1)))


# ----------------------------------------------------------------------------- top-k search

def local_topk(scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, np.ndarray]]:
    """Per query column: indices of the k best rows by (-score, id); -inf rows excluded."""
    out = []
    for j in range(scores.shape[1]):
        s = scores[:, j]
        finite = np.flatnonzero(np.isfinite(s))
        if finite.size == 0:
            continue
        if finite.size > k:
            kth = np.partition(s[finite], finite.size - k)[finite.size - k]
            finite = finite[s[finite] >= kth]
        order = np.lexsort((ids[finite], -s[finite]))[:k]
        out.append((j, finite[order]))
    return out


def knn_topk(queries: DataFrame, corpus: DataFrame, *, k: int, dim: int, query_id: str, query_vec: str,
             corpus_vec: str, corpus_id: str, payload: list[str], metric: str = "cosine",
             filters: list[tuple[str, str]] | None = None, block_size: int = 1024) -> DataFrame:
    """Exact top-k corpus rows per query.

    Queries are processed in blocks of at most ``block_size``; each block is
    shipped to every corpus task, which scores its Arrow batches with one
    matrix product and keeps a local top-k per query. The global cut is a
    ``row_number`` per query, which Spark limits per task before the shuffle.
    ``filters`` pairs a query column with a corpus column: a non-null query
    value admits only corpus rows with an equal value. Ties go to the smaller
    corpus id.
    """
    filters = filters or []
    spark = queries.sparkSession
    qcols = [query_id, query_vec] + [q for q, _ in filters]
    qdf = queries.select(*qcols)
    n_q = qdf.count()
    if n_q == 0:
        return spark.createDataFrame([], _result_schema(corpus, query_id, corpus_id, payload))
    n_blocks = max(1, math.ceil(n_q / block_size))
    ccols = list(dict.fromkeys([corpus_id, *payload, corpus_vec, *[c for _, c in filters]]))
    cdf = corpus.select(*ccols)
    schema = _result_schema(corpus, query_id, corpus_id, payload)
    parts = []
    for b in range(n_blocks):
        block = qdf if n_blocks == 1 else qdf.filter(F.pmod(F.xxhash64(query_id), F.lit(n_blocks)) == b)
        rows = block.collect()  # bounded by block_size
        if not rows:
            continue
        qids = [r[query_id] for r in rows]
        qmat = np.asarray([r[query_vec] for r in rows], dtype=np.float64).reshape(len(rows), dim)
        if metric == "cosine":
            qn = np.linalg.norm(qmat, axis=1)
            qmat = qmat / np.where(qn == 0, 1.0, qn)[:, None]
        qfilt = [[r[q] for r in rows] for q, _ in filters]
        parts.append(cdf.mapInArrow(_scorer(qids, qmat, qfilt, filters, k, dim, metric, query_id, corpus_id,
                                            payload, corpus_vec, schema), schema))
    hits = parts[0]
    for p in parts[1:]:
        hits = hits.unionByName(p)
    return top_k(hits, k, [F.col("score").desc(), F.col(corpus_id)], partition=[query_id])


def _result_schema(corpus: DataFrame, query_id: str, corpus_id: str, payload: list[str]) -> StructType:
    fields = {f.name: f for f in corpus.schema.fields}
    s = StructType().add(query_id, "string")
    for c in dict.fromkeys([corpus_id, *payload]):
        s = s.add(fields[c])
    return s.add("score", "double")


def _scorer(qids, qmat, qfilt, filters, k, dim, metric, query_id, corpus_id, payload, corpus_vec, schema):
    """A task's scoring: rows below a question's k best so far are left out, so few more than k a question leave the task."""
    asked = [sorted({v for v in values if v is not None}) for values in qfilt]
    wanted = [np.array([-1 if v is None else known.index(v) for v in values]) for values, known in zip(qfilt, asked)]
    out_cols = list(dict.fromkeys([corpus_id, *payload]))

    def run(batches):
        best = np.full((len(qids), k), -np.inf)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            c = arrow_matrix(batch.column(corpus_vec), dim)
            scores = c @ qmat.T
            if metric == "cosine":
                cn = np.linalg.norm(c, axis=1)
                scores = scores / np.where(cn == 0, 1.0, cn)[:, None]
            for (_, ccol), known, want in zip(filters, asked, wanted):
                column = batch.column(ccol)
                held = pc.fill_null(pc.index_in(column, pa.array(known, column.type)), -2).to_numpy()
                scores[(want >= 0) & (held[:, None] != want)] = -np.inf
            scores[scores < best.min(axis=1)] = -np.inf
            ids = np.asarray(batch.column(corpus_id).to_numpy(zero_copy_only=False))
            sel = local_topk(scores, ids, k)
            if not sel:
                continue
            for j, ix in sel:
                best[j] = np.sort(np.concatenate([best[j], scores[ix, j]]))[-k:]
            qi = np.concatenate([np.full(len(ix), j) for j, ix in sel])
            ri = np.concatenate([ix for _, ix in sel])
            cols = {query_id: pa.array([qids[j] for j in qi], pa.string())}
            taken = batch.select(out_cols).take(pa.array(ri))
            for name in out_cols:
                cols[name] = taken.column(name)
            cols["score"] = pa.array(scores[ri, qi], pa.float64())
            yield pa.RecordBatch.from_arrays([cols[f.name] for f in schema.fields], schema=pa.schema(
                [pa.field(f.name, cols[f.name].type) for f in schema.fields]))
    return run


# ----------------------------------------------------------------------------- PCA

def pca_fit(df: DataFrame, vec: str, dim: int, k: int) -> dict:
    """Mean, k leading unit eigenvectors of the sample covariance, eigenvalues and ratios.

    The covariance is accumulated by MLlib's RowMatrix (tree aggregation on the
    executors); only the dim x dim matrix reaches the driver for the eigen solve.
    """
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    vdf = df.select(array_to_vector(F.col(vec)).alias("v"))
    stats = vdf.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("v")).alias("s")).first()["s"]
    mean = np.asarray(stats["mean"].toArray(), dtype=np.float64)
    total_var = float(np.sum(stats["variance"].toArray()))
    n = int(stats["count"])
    model = PCA(k=k, inputCol="v", outputCol="p").fit(vdf)
    comps = np.asarray(model.pc.toArray(), dtype=np.float64).T  # k x dim
    ratio = np.asarray(model.explainedVariance.toArray(), dtype=np.float64)
    return {"mean": mean, "components": comps, "explained_ratio": ratio,
            "explained_variance": ratio * total_var, "n": n, "dim": dim}


def project(df: DataFrame, vec: str, mean: np.ndarray, components: np.ndarray, out: str,
            keep: list[str]) -> DataFrame:
    """(x - mean) @ components.T in Arrow batches; also the norm of the result."""
    dim = mean.shape[0]
    fields = {f.name: f for f in df.schema.fields}
    schema = StructType([fields[c] for c in keep]).add(out, ArrayType(FloatType())).add(f"{out}_norm", DoubleType())
    sel = df.select(*keep, vec)

    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            x = arrow_matrix(b.column(vec), dim)
            r = (x - mean) @ components.T
            arrays = [b.column(c) for c in keep] + [matrix_to_arrow(r), pa.array(np.linalg.norm(r, axis=1))]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [out, f"{out}_norm"])
    return sel.mapInArrow(run, schema)


# ----------------------------------------------------------------------------- k-means

def assign_nearest(df: DataFrame, vec: str, centers: np.ndarray, keep: list[str]) -> DataFrame:
    """Nearest center (lowest index on ties) and squared distance per row."""
    dim = centers.shape[1]
    schema = StructType([df.schema[c] for c in keep]).add("cluster", IntegerType()).add("dist2", DoubleType())

    def run(batches):
        nearest = NearestCenter(centers)
        for b in slices(batches):
            x = arrow_matrix(b.column(vec), dim)
            idx = nearest.find(x)
            exact = np.sum((x - centers[idx]) ** 2, axis=1)
            yield pa.RecordBatch.from_arrays([b.column(c) for c in keep] + [pa.array(idx.astype(np.int32)), pa.array(exact)],
                                             names=keep + ["cluster", "dist2"])
    return df.select(*dict.fromkeys([*keep, vec])).mapInArrow(run, schema)


def dealt_evenly(vectors: DataFrame) -> DataFrame:
    """Many vectors in parts of at most about CLUSTERED_ROWS, however large their files are: every pass reads a task's part again."""
    n = vectors.count()
    return vectors.repartition(max(math.ceil(n / CLUSTERED_ROWS), vectors.sparkSession.sparkContext.defaultParallelism)) if n > CLUSTERED_ROWS else vectors


def kmeans_fit(df: DataFrame, vec: str, dim: int, k: int, seed: int = 42, init: str = "k-means||", tolerance: float = 1e-5,
               most_passes: int = 1000) -> np.ndarray:
    """Euclidean k-means centers: a first guess, then Lloyd steps until each center is the mean of its members.

    The guess is MLlib's fit, or above MOST_FITTED centers a random choice of rows.
    An error is raised if some center still moves by more than ``tolerance`` after ``most_passes``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    base = dealt_evenly(df.select(vec)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if k <= MOST_FITTED:
            model = KMeans(k=k, seed=seed, initMode=init, maxIter=50, tol=1e-9).fit(base.select(array_to_vector(F.col(vec)).alias("features")))
            centers = np.asarray(model.clusterCenters(), dtype=np.float64)
        else:
            centers = np.unique(arrow_matrix(base.orderBy(F.rand(seed)).limit(k).toArrow().column(vec), dim), axis=0)
        for _ in range(most_passes):
            means = _cluster_means(base, vec, centers, dim)
            if np.max(np.abs(means - centers), initial=0.0) <= tolerance:
                return centers
            centers = means
    finally:
        base.unpersist()
    raise RuntimeError(f"k-means centers still move after {most_passes} passes")


def _cluster_means(base: DataFrame, vec: str, centers: np.ndarray, dim: int) -> np.ndarray:
    """Member means per cluster (empty clusters keep their center), one distributed pass."""
    schema, k = "cluster int, n long, s array<double>", len(centers)

    def totals(sums: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        held = np.flatnonzero(counts)
        offsets = pa.array(np.arange(0, len(held) * dim + 1, dim, dtype=np.int32))
        return pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(counts[held]), pa.ListArray.from_arrays(offsets, pa.array(sums[held].ravel()))],
                                          names=["cluster", "n", "s"])

    def partial(batches):
        nearest, sums, counts = NearestCenter(centers), np.zeros((k, dim)), np.zeros(k, np.int64)
        for b in batches:
            x = arrow_matrix(b.column(vec), dim)
            idx = nearest.find(x)
            np.add.at(sums, idx, x)
            counts += np.bincount(idx, minlength=k)
        yield totals(sums, counts)

    def merged(batches):
        sums, counts = np.zeros((k, dim)), np.zeros(k, np.int64)
        for b in batches:
            idx = b.column("cluster").to_numpy()
            np.add.at(sums, idx, arrow_matrix(b.column("s"), dim))
            np.add.at(counts, idx, b.column("n").to_numpy())
        yield totals(sums, counts)
    # As large as the model itself.
    summed = base.select(vec).mapInArrow(partial, schema).repartition("cluster").mapInArrow(merged, schema).toArrow()
    means, idx = centers.copy(), summed.column("cluster").to_numpy()
    means[idx] = arrow_matrix(summed.column("s"), dim) / summed.column("n").to_numpy()[:, None]
    return means


# ----------------------------------------------------------------------------- LSH

def hyperplanes(dim: int, bands: int, rows: int, seed: int = 42) -> np.ndarray:
    """The normals of ``rows`` random hyperplanes for each band, as columns."""
    return np.random.default_rng(seed).standard_normal((dim, bands * rows), dtype=np.float32)


def lsh_bucket_arrays(df: DataFrame, vec: str, dim: int, keep: list[str], bands: int = 20, rows: int = 12,
                      seed: int = 42) -> DataFrame:
    """``buckets``: for each band, which side of its hyperplanes the vector lies on, one bit per plane.

    Two vectors share a band's bucket with probability (1 - angle / pi) ** rows.
    """
    planes = hyperplanes(dim, bands, rows, seed)
    schema = StructType([df.schema[c] for c in keep] + [StructField("buckets", ArrayType(LongType()))])

    def run(batches):
        for b in batches:
            side = arrow_matrix(b.column(vec), dim).astype(np.float32) @ planes > 0
            bits = side.reshape(b.num_rows, bands, rows).astype(np.int64) << np.arange(rows)
            buckets = pa.array(np.bitwise_or.reduce(bits, axis=2).tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), buckets], names=[*keep, "buckets"])
    return df.select(*keep, vec).mapInArrow(run, schema)
