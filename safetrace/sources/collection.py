"""Vector collections: points ``(id, vector, payload...)`` in a versioned table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.sources.versioned import read_latest, version_path, write_next


@dataclass
class UpsertReport:
    version: int
    points: int
    loaded: int
    rejected_dimension: int
    dim: int


def upsert_collection(spark: SparkSession, root: str, points: DataFrame, mode: str = "upsert",
                      dim: int | None = None) -> tuple[DataFrame, UpsertReport]:
    """Upsert points by id into a new collection version.

    The collection's dimension is fixed by its first load (``dim``, else the
    most common vector length of that load). Points without a vector or of
    another length are not loaded and are counted. A different ``dim`` than the
    stored one is an error unless ``mode='replace'``, which starts over.
    """
    if mode not in ("upsert", "replace"):
        raise ValueError("mode must be 'upsert' or 'replace'")
    current = None if mode == "replace" else read_latest(spark, root)
    stored_dim = None
    if current is not None:
        first = current.select(F.size("vector").alias("d")).filter(F.col("d") >= 0).first()
        stored_dim = first["d"] if first else None
    if stored_dim is not None and dim is not None and dim != stored_dim:
        raise ValueError(f"collection dimension is {stored_dim}; use mode='replace' to load {dim}")
    target = stored_dim or dim
    if target is None:
        top = (points.filter(F.col("vector").isNotNull()).groupBy(F.size("vector").alias("d")).count()
               .orderBy(F.col("count").desc(), F.col("d")).first())
        target = top["d"] if top else 0
    ok = F.col("vector").isNotNull() & (F.size("vector") == target)
    good = points.filter(ok)
    rejected = points.filter(~F.coalesce(ok, F.lit(False))).count()
    merged = good if current is None else good.unionByName(current.join(good.select("id"), "id", "left_anti"))
    version = write_next(merged, root)
    result = spark.read.parquet(version_path(root, version))
    report = UpsertReport(version=version, points=result.count(), loaded=good.count(),
                          rejected_dimension=rejected, dim=target)
    return result, report
