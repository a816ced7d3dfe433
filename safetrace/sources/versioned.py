"""Versioned Parquet tables on any Hadoop-compatible file system.

A table is a folder of ``v_<n>`` versions. A version is visible only once
Spark's commit protocol has written its ``_SUCCESS`` marker, so readers never
see a partial write, and a new version never overwrites the one being read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v_(\d{6,})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_children(spark: SparkSession, root: str, pattern: re.Pattern | None = None) -> list[str]:
    """Names of sub-folders of ``root`` that carry a ``_SUCCESS`` marker (sorted)."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        if not st.isDirectory():
            continue
        name = st.getPath().getName()
        if pattern is not None and not pattern.match(name):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = [int(_VERSION.match(n).group(1)) for n in committed_children(spark, root, _VERSION)]
    return max(versions) if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v_{version:06d}"


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(version_path(root, v))


def write_next(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version and return its number."""
    v = (latest_version(df.sparkSession, root) or 0) + 1
    df.write.mode("errorifexists").parquet(version_path(root, v))
    return v
