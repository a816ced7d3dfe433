"""Joins of rows with equal keys and years at most some years apart."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetrace.session import ensure_checkpoint_dir


class YearBandJoin:
    """Pairs of ``left`` and ``right`` rows whose ``keys`` are equal and whose years differ by at most ``tolerance``.

    Both sides have the columns ``keys``, without nulls, and ``year``. The left year is
    spelled out into the years it admits, so rows meet by equality. Where one key
    and year holds more right rows than a task's even share, they are dealt to
    several tasks and the left rows copied to each; there are fewer such keys than
    tasks, so their list is small. Counts need no pairs. ``right_id`` spreads the right rows.
    """

    def __init__(self, left: DataFrame, right: DataFrame, keys: list[str], tolerance: int, right_id: str, tasks: int | None = None) -> None:
        spark = left.sparkSession
        ensure_checkpoint_dir(spark)
        self.on, self.right_id = [*keys, "met"], right_id
        near = F.sequence(F.col("year") - tolerance, F.col("year") + tolerance)
        self.left = left.filter("year IS NOT NULL").withColumn("met", F.explode(near))
        self.right = right.filter("year IS NOT NULL").withColumnRenamed("year", "met")
        self.held = self.right.groupBy(*self.on).agg(F.count(F.lit(1)).alias("held")).checkpoint()
        self.tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def counts(self, by: list[str]) -> DataFrame:
        """(``by``, n_pairs): the number of pairs for each value of some left columns."""
        return self.left.join(self.held, self.on).groupBy(*by).agg(F.sum("held").alias("n_pairs"))

    def pairs(self) -> DataFrame:
        """The columns of both sides; the right year is called ``met``."""
        total = self.held.agg(F.sum("held")).first()[0] or 0
        share = max(1, math.ceil(total / self.tasks))
        hot = F.broadcast(self.held.filter(F.col("held") > share).select(*self.on, F.ceil(F.col("held") / share).cast("int").alias("parts")))
        left = self.left.join(hot, self.on, "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
        part = F.pmod(F.xxhash64(self.right_id), F.coalesce("parts", F.lit(1))).cast("int")
        right = self.right.join(hot, self.on, "left").withColumn("part", part).drop("parts")
        return left.join(right, [*self.on, "part"]).drop("part")
