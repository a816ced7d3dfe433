"""Dense 0-based positions over a total order without a single-partition window.

Rows are range-partitioned on the order, each partition numbers its rows
locally, and a per-partition offset (a prefix sum over at most one number per
partition) turns local numbers into global positions. The range-partitioned
frame is checkpointed so both passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safetrace.session import ensure_checkpoint_dir


def dense_positions(df: DataFrame, order: list[str], out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id()).checkpoint())
    counts = {r["__pid"]: r["n"] for r in ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, run = {}, 0
    for pid in sorted(counts):
        offsets[pid] = run
        run += counts[pid]
    off = F.create_map(*[x for pid, o in offsets.items() for x in (F.lit(pid), F.lit(o))]) if offsets else None
    local = F.row_number().over(Window.partitionBy("__pid").orderBy(*order)) - 1
    if off is None:
        return ranged.drop("__pid").withColumn(out, F.lit(None).cast("long"))
    return ranged.withColumn(out, (off[F.col("__pid")] + local).cast("long")).drop("__pid")


def shard_locator(position: str = "position", shard_rows: int = 25000) -> list:
    return [F.floor(F.col(position) / shard_rows).cast("int").alias("shard_idx"),
            F.pmod(F.col(position), F.lit(shard_rows)).cast("long").alias("row_in_shard")]
