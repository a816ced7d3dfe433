"""Tables with one row per key that deliveries are merged into, a few buckets at a time.

Rows are dealt to buckets by a hash of their key. A merge reads and rewrites only
the buckets that its keys fall in and then commits a manifest, which names each
bucket's folder and the deliveries merged so far. Readers take the latest
manifest, so they never see half a merge, and every application that knows the
folder shares the table. Folders that no manifest names any more are left for the storage's owner to clear.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.sources.versioned import read_latest, write_next

BUCKET = "key_bucket"


class KeyedTable:
    """``choose(df, by)`` leaves one row for each value of the columns ``by``; merging a row twice must change nothing."""

    def __init__(self, spark: SparkSession, root: str, key: str, choose: Callable[[DataFrame, list[str]], DataFrame]) -> None:
        self.spark, self.root, self.key, self.choose = spark, root.rstrip("/"), key, choose

    def _manifest(self) -> tuple[list[str | None], set[str]]:
        """Each bucket's folder, and the merged deliveries."""
        rows = read_latest(self.spark, f"{self.root}/manifest")
        rows = [] if rows is None else rows.collect()
        return [r.folder for r in sorted((r for r in rows if r.bucket is not None), key=lambda r: r.bucket)], {r.delivery for r in rows if r.delivery is not None}

    def deliveries(self) -> set[str]:
        return self._manifest()[1]

    def _read(self, folders: dict[int, str | None]) -> DataFrame | None:
        paths = [f"{self.root}/{folder}/{BUCKET}={b}" for b, folder in folders.items() if folder]
        return self.spark.read.option("mergeSchema", len({f for f in folders.values() if f}) > 1).parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """All rows, or None before the first merge of any."""
        return self._read(dict(enumerate(self._manifest()[0])))

    def merge(self, rows: DataFrame, deliveries: set[str] = frozenset(), buckets: int = 16, replace: bool = False) -> list[int]:
        """Merge ``rows`` and return the buckets rewritten. ``buckets`` counts for a new table, or with ``replace``, which starts over.

        If another application commits first, the merge is repeated upon its table.
        """
        while True:
            folders, merged = self._manifest()
            if replace or not folders:
                folders, merged = [None] * buckets, set()
            dealt = rows.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(len(folders))).cast("int"))
            touched = sorted(r[0] for r in dealt.select(BUCKET).distinct().collect())
            stored = self._read({b: folders[b] for b in touched})
            if stored is not None:
                dealt = dealt.unionByName(stored.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(len(folders))).cast("int")), allowMissingColumns=True)
            folder = f"data/{uuid.uuid4().hex}"
            if touched:
                self.choose(dealt.repartition(BUCKET), [BUCKET, self.key]).write.partitionBy(BUCKET).parquet(f"{self.root}/{folder}")
            for b in touched:
                folders[b] = folder
            rows_ = [(b, f, None) for b, f in enumerate(folders)] + [(None, None, d) for d in sorted(merged | set(deliveries))]
            manifest = self.spark.createDataFrame(rows_, "bucket int, folder string, delivery string").coalesce(1)
            try:
                write_next(manifest, f"{self.root}/manifest")
                return touched
            except AnalysisException as e:
                if e.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
