"""Data-quality and distribution profiles as long-form DataFrames.

Each profile computes all requested columns in one aggregate (or one
unpivot followed by grouped aggregates), so the number of scans does not grow
with the number of columns. Quartiles of columns come from ``quantiles``, which
holds no column whole; those of text lengths use Spark's ``percentile``, as there
are no more distinct lengths than characters in the longest text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from safetrace.operators.quantiles import column_quantiles
from safetrace.operators.ranking import top_k


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def missing_profile(df: DataFrame) -> DataFrame:
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows"),
            F.count_if(F.lit(True) if not cols else
                       F.greatest(*[_q(c).isNull() for c in cols]) == F.lit(False)).alias("__complete")]
    aggs += [F.count_if(_q(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    a = df.agg(*aggs)
    long = a.select("__rows", "__complete", _rows([
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n_null")) for i, c in enumerate(cols)]))
    full = F.sum(F.when(F.col("n_null") == 0, 1).otherwise(0)).over(_all())
    empty = F.sum(F.when(F.col("n_null") == F.col("__rows"), 1).otherwise(0)).over(_all())
    return long.select(
        "column", F.col("n_null").cast("long"),
        (F.try_divide(F.lit(100.0) * F.col("n_null"), F.col("__rows"))).alias("pct_null"),
        F.col("__complete").cast("long").alias("complete_rows"),
        full.cast("long").alias("full_columns"), empty.cast("long").alias("empty_columns"))


def _all():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(0))


def quantile_fences(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    quartiles = column_quantiles(df, cols, {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select("column", "q1", "q3", iqr.alias("iqr"), (F.col("q1") - k * iqr).alias("lower"),
                            (F.col("q3") + k * iqr).alias("upper"))


def iqr_outliers(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles, fences and strict outlier counts; pct over all rows, nulls included."""
    fences = quantile_fences(df, cols, k)
    rows = df.agg(F.count(F.lit(1)).alias("__rows")).withColumn("__k", F.lit(1))
    vals = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _q(c).cast("double").alias("v"))
                                          for c in cols])).alias("x")).select("x.*")
            .filter(F.col("v").isNotNull()))
    # fences hold one row per profiled column, so broadcasting them is bounded
    outl = (vals.join(F.broadcast(fences.select("column", "lower", "upper")), "column")
            .groupBy("column")
            .agg(F.count_if((F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper"))).alias("n_outliers")))
    return (fences.join(outl, "column", "left").withColumn("__k", F.lit(1)).join(rows, "__k")
            .select("column", "q1", "q3", "iqr", "lower", "upper",
                    F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
                    (F.try_divide(F.lit(100.0) * F.coalesce("n_outliers", F.lit(0)), F.col("__rows"))).alias("pct")))


def _typed_value_columns(df: DataFrame, cols: list[str]) -> Column:
    fields = {f.name: f.dataType for f in df.schema.fields}
    items = []
    for c in cols:
        num = _q(c).cast("double") if isinstance(fields[c], NumericType) else F.lit(None).cast("double")
        items.append(F.struct(F.lit(c).alias("column"), _q(c).cast("string").alias("value"), num.alias("num")))
    return F.explode(F.array(*items))


def cardinality_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct count, ratio to rows, mode (ties to the smallest value) and cardinality level."""
    cols = cols or df.columns
    rows = df.agg(F.count(F.lit(1)).alias("__rows")).withColumn("__k", F.lit(1))
    vals = df.select(_typed_value_columns(df, cols).alias("v")).select("v.*").filter(F.col("value").isNotNull())
    counts = vals.groupBy("column", "value", "num").agg(F.count(F.lit(1)).alias("cnt"))
    per = counts.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.min(F.struct((-F.col("cnt")).alias("neg"), "num", "value")).alias("m"))
    allcols = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, pos int")
    out = (allcols.join(per, "column", "left").withColumn("__k", F.lit(1)).join(rows, "__k")
           .select("column", "pos", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                   "__rows", F.col("m.value").alias("mode"), (-F.col("m.neg")).cast("long").alias("mode_count")))
    ratio = F.try_divide(F.col("n_distinct"), F.col("__rows"))
    level = F.when(ratio > 0.5, "high").when(ratio > 0.1, "medium").otherwise("low")
    return out.select("column", "n_distinct", ratio.alias("ratio"), "mode", "mode_count", level.alias("level"))


def top_values(df: DataFrame, cols: list[str], k: int = 10) -> DataFrame:
    vals = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _q(c).cast("string").alias("value"))
                                          for c in cols])).alias("v")).select("v.*")
            .filter(F.col("value").isNotNull()))
    counts = vals.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("value")], partition=["column"]) \
        .select("column", "value", "n", F.col("rank").cast("int"))


def distribution_shape(df: DataFrame, cols: list[str]) -> DataFrame:
    """Adjusted Fisher-Pearson skewness and bias-corrected excess kurtosis."""
    aggs = []
    for i, c in enumerate(cols):
        x = _q(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.var_pop(x).alias(f"m2_{i}"),
                 F.skewness(x).alias(f"g1_{i}"), F.kurtosis(x).alias(f"g2_{i}")]
    a = df.agg(*aggs)
    long = a.select(_rows([F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n"),
                                    F.col(f"m2_{i}").alias("m2"), F.col(f"g1_{i}").alias("g1"),
                                    F.col(f"g2_{i}").alias("g2")) for i, c in enumerate(cols)]))
    n = F.col("n").cast("double")
    ok2 = F.col("m2") > 0
    skew = F.when((n >= 3) & ok2, F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when((n >= 4) & ok2, ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    level = F.when(F.abs(skew) < 0.5, "normal").when(F.abs(skew) < 1, "moderate").when(skew.isNotNull(), "high")
    return long.select("column", F.col("n").cast("long"), skew.alias("skewness"), kurt.alias("kurtosis"),
                       level.alias("skew_level"), F.coalesce(F.abs(skew) > 1, F.lit(False)).alias("needs_transform"))


def histogram(df: DataFrame, cols: list[str], bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max (the last bin closed); empty bins appear with count 0."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(_q(c).cast("double")).alias(f"lo{i}"), F.max(_q(c).cast("double")).alias(f"hi{i}")]
    stats = df.agg(*aggs).select(_rows([F.struct(F.lit(c).alias("column"), F.col(f"lo{i}").alias("mn"),
                                                 F.col(f"hi{i}").alias("mx")) for i, c in enumerate(cols)]))
    stats = stats.filter(F.col("mn").isNotNull()).select(
        "column",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    vals = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _q(c).cast("double").alias("v"))
                                         for c in cols])).alias("x")).select("x.*").filter(F.col("v").isNotNull())
    near = F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int")
    # Division may round to the wrong side of an edge, so the published edges decide.
    bin_ = (near + F.when(F.col("v") >= F.col("lo") + (near + 1) * F.col("width"), 1)
            .when(F.col("v") < F.col("lo") + near * F.col("width"), -1).otherwise(0))
    binned = (vals.join(F.broadcast(stats), "column")
              .select("column", F.least(bin_, F.lit(bins - 1)).alias("bin"))
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.select("column", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(binned, ["column", "bin"], "left")
            .select("column", "bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def pearson_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson r and n for every pair (a before b), in one aggregate."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for j, (a, b) in enumerate(pairs):
        y, x = _q(a).cast("double"), _q(b).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n{j}"), F.regr_sxy(y, x).alias(f"sxy{j}"),
                 F.regr_sxx(y, x).alias(f"sxx{j}"), F.regr_syy(y, x).alias(f"syy{j}")]
    if not pairs:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, r double, n bigint")
    a = df.agg(*aggs)
    long = a.select(_rows([F.struct(F.lit(p[0]).alias("col_a"), F.lit(p[1]).alias("col_b"),
                                    F.col(f"n{j}").alias("n"), F.col(f"sxy{j}").alias("sxy"),
                                    F.col(f"sxx{j}").alias("sxx"), F.col(f"syy{j}").alias("syy"))
                           for j, p in enumerate(pairs)]))
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return long.select("col_a", "col_b", r.alias("r"), F.col("n").cast("long"))


def correlation_pairs(df: DataFrame, cols: list[str], min_abs: float = 0.7) -> DataFrame:
    return pearson_pairs(df, cols).filter(F.abs("r") > min_abs)


def text_lengths(df: DataFrame, text: Column) -> DataFrame:
    from safetrace.functions.text import strip_ws, word_count
    filled = text.isNotNull() & (strip_ws(text) != "")
    return df.select(F.when(filled, F.length(text)).alias("chars"), F.when(filled, word_count(text)).alias("words"))


def text_stats_row(df: DataFrame, text: Column) -> DataFrame:
    t = text_lengths(df, text)
    return t.agg(
        (F.try_divide(F.count("chars"), F.count(F.lit(1)))).alias("completeness"),
        F.avg("chars").alias("mean_chars"), F.median("chars").cast("double").alias("median_chars"),
        F.min("chars").cast("long").alias("min_chars"), F.max("chars").cast("long").alias("max_chars"),
        F.stddev_samp("chars").alias("std_chars"),
        F.avg("words").alias("mean_words"), F.median("words").cast("double").alias("median_words"),
        F.min("words").cast("long").alias("min_words"), F.max("words").cast("long").alias("max_words"))


def box_stats(values: DataFrame, value: str, grp: str) -> DataFrame:
    """n, quartiles and Tukey whiskers per group (values already tagged with their group).

    Groups must be few, as their fences are sent to every task.
    """
    v = F.col(value).cast("double")
    q = values.groupBy(grp).agg(
        F.count(value).alias("n"),
        F.percentile(v, F.lit(0.25)).alias("q1"),
        F.percentile(v, F.lit(0.5)).alias("median"),
        F.percentile(v, F.lit(0.75)).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(F.col(grp).alias("__g"), (F.col("q1") - 1.5 * iqr).alias("lf"),
                      (F.col("q3") + 1.5 * iqr).alias("uf"))
    wh = (values.join(F.broadcast(fences), values[grp].eqNullSafe(fences["__g"]))
          .groupBy("__g")
          .agg(F.min(F.when(v >= F.col("lf"), v)).alias("lower_whisker"),
               F.max(F.when(v <= F.col("uf"), v)).alias("upper_whisker")))
    return (q.join(wh, q[grp].eqNullSafe(wh["__g"]))
            .select(F.col(grp), F.col("n").cast("long"), "q1", "median", "q3", "lower_whisker",
                    "upper_whisker"))
