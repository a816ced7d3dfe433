"""Exact quantiles of groups that may hold any number of distinct values.

Equal values are counted before they move, and the counts are dealt to value
ranges. The size of each range tells which one holds a wanted rank, so only
those ranges are looked through, each by a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safetrace.session import ensure_checkpoint_dir


def exact_quantiles(values: DataFrame, group: str, value: str, wanted: dict[str, float]) -> DataFrame:
    """One row per group with a non-null value: ``group`` and a column for each name in ``wanted``, interpolated between neighbours.

    ``wanted`` maps names to probabilities from 0 to 1. A null group is a group of its own.
    """
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    counted = (values.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).filter("v IS NOT NULL")
               .groupBy("g", "v").agg(F.count(F.lit(1)).alias("n")))
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counted.repartitionByRange(n_ranges, "g", "v").withColumn("part", F.spark_partition_id()).checkpoint()
    # Ranges are cut from groups laid end to end, so there are at most as many of these rows as ranges and groups together.
    held = ranged.groupBy("g", "part").agg(F.sum("n").alias("held"))
    up_to = Window.partitionBy("g").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = held.withColumn("before", F.sum("held").over(up_to) - F.col("held")).withColumn("total", F.sum("held").over(Window.partitionBy("g")))
    ends = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), (F.lit(float(p)) * (F.col("total") - 1)).alias("at")) for name, p in wanted.items()]))
    ranks = held.withColumn("end", ends).select(F.col("g").alias("rank_g"), F.col("part").alias("rank_part"), "before", "held", "end.*")
    ranks = (ranks.withColumn("rank", F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at")))))
             .filter((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("held"))))
    reach = F.sum("n").over(Window.partitionBy("g", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.col("g").eqNullSafe(F.col("rank_g")) & (F.col("part") == F.col("rank_part"))
    searched = ranged.join(ranks.select("rank_g", "rank_part").distinct(), same, "left_semi").withColumn("reach", reach)
    place = F.col("rank") - F.col("before")
    found = searched.join(ranks, same & (F.col("reach") > place) & (F.col("reach") - F.col("n") <= place))
    ends_of = found.groupBy("g", "name", "at").agg(F.min("v").alias("low"), F.max("v").alias("high"))
    between = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(
        (F.ceil("at") - F.col("at")) * F.col("low") + (F.col("at") - F.floor("at")) * F.col("high"))
    return ends_of.groupBy(F.col("g").alias(group)).agg(*[F.max(F.when(F.col("name") == name, between)).alias(name) for name in wanted])


def column_quantiles(df: DataFrame, cols: list[str], wanted: dict[str, float]) -> DataFrame:
    """(column, one column for each name in ``wanted``) for each numeric column; all null where a column has no value."""
    quoted = [F.col("`" + c.replace("`", "``") + "`").cast("double") for c in cols]
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), q.alias("v")) for c, q in zip(cols, quoted)])))
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column"))
    return names.join(exact_quantiles(values, "column", "v", wanted), "column", "left")
