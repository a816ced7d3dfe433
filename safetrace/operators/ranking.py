"""Top-k helpers that keep ranking distributed.

Without a partition, ``orderBy().limit(k)`` plans as TakeOrderedAndProject
(each task keeps its own k, the driver merges at most k per task). With a
partition, ``row_number() <= k`` lets Spark insert a WindowGroupLimit before
the shuffle, so only k rows per group and task move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], partition: list[str] | None = None,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (overall or per ``partition``) with a 1-based rank."""
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
    head = df.orderBy(*order).limit(k)
    tag = "__one"
    w = Window.partitionBy(tag).orderBy(*order)
    return (head.withColumn(tag, F.lit(1)).withColumn(rank_col, F.row_number().over(w)).drop(tag))

