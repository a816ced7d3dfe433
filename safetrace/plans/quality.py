"""Data-quality and profiling jobs over the three cleaned datasets."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.functions.names import canonical_company, canonical_model, clean_vin, main_standard
from safetrace.functions.text import norm_key, strip_ws
from safetrace.operators import profile as P
from safetrace.operators.quantiles import column_quantiles
from safetrace.operators.ranking import top_k
from safetrace.plans import complaints as cp
from safetrace.plans import investigations as inv
from safetrace.plans import recalls as rc
from safetrace.plans.schemas import COMPLAINT_DATES, COMPLAINT_NUMBERS
from safetrace.sources.tables import read_table

CATEGORICAL = ["MAKETXT", "COMPDESC", "STATE", "CMPL_TYPE", "DRIVE_TRAIN", "FUEL_SYS", "FUEL_TYPE",
               "TRANS_TYPE"]
TOP_VALUE_COLUMNS = ["MAKETXT", "MODELTXT", "COMPDESC", "STATE", "CMPL_TYPE", "FUEL_TYPE"]
# Cut-off for "dates in the future" audits.
DEFAULT_AS_OF = dt.date(2025, 10, 4)
# Stop words removed before counting narrative words.
STOP_WORDS = ["the", "a", "an", "and", "or", "but", "in", "on", "at", "to", "for", "of", "with", "by",
              "is", "are", "was", "were", "be", "been", "have", "has", "had", "do", "does", "did",
              "will", "would", "could", "should", "may", "might", "can", "this", "that", "these",
              "those", "i", "you", "he", "she", "it", "we", "they", "me", "him", "her", "us", "them"]


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.complaint_current(spark, tables_dir)


def _datasets(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, list[str], list[str], str]]:
    return {
        "recalls": (rc.valid_recalls(spark, tables_dir), ["recall_date"], ["subject", "consequence"], "year"),
        "complaints": (_current(spark, tables_dir), ["FAILDATE", "DATEA", "LDATE"], ["CDESCR"], "YEARTXT"),
        "investigations": (inv.valid_investigations(spark, tables_dir), ["open_date", "close_date"],
                           ["subject", "summary"], "year"),
    }


def _measure(ds: str, col: str | None, measure: str, value: Column) -> Column:
    return F.struct(F.lit(ds).alias("dataset"), F.lit(col).cast("string").alias("column"),
                    F.lit(measure).alias("measure"), value.cast("double").alias("value"))


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts, date and text coverage, text median length and year range."""
    parts = []
    for ds, (df, dates, texts, year) in _datasets(spark, tables_dir).items():
        n = F.count(F.lit(1))
        aggs = [n.alias("rows")]
        aggs += [F.count(d).alias(f"d_{d}") for d in dates]
        for t in texts:
            filled = F.col(t).isNotNull() & (strip_ws(t) != "")
            aggs += [F.count_if(filled).alias(f"f_{t}"), F.median(F.when(filled, F.length(t))).alias(f"m_{t}")]
        aggs += [F.min(year).alias("ymin"), F.max(year).alias("ymax")]
        a = df.agg(*aggs)
        rows = F.col("rows")
        items = [_measure(ds, None, "rows", rows), _measure(ds, None, "columns", F.lit(len(df.columns)))]
        items += [_measure(ds, d, "non_null_share", F.try_divide(F.col(f"d_{d}"), rows)) for d in dates]
        for t in texts:
            items += [_measure(ds, t, "filled_share", F.try_divide(F.col(f"f_{t}"), rows)),
                      _measure(ds, t, "median_length", F.col(f"m_{t}"))]
        items += [_measure(ds, year, "min", F.col("ymin")), _measure(ds, year, "max", F.col("ymax"))]
        parts.append(a.select(F.inline(F.array(*items))))
    return reduce(DataFrame.unionByName, parts)


KEY_CHECKS = {
    "recall_records": (["CAMPNO", "MAKETXT", "MODELTXT", "COMPNAME"], ["RECORD_ID"]),
    "complaint_records": (["CMPLID", "ODINO"], ["CMPLID"]),
    "investigation_records": (["ACTION_NUMBER", "MAKE", "MODEL"], ["ACTION_NUMBER"]),
}


def _key_audit_sql() -> str:
    from safetrace.functions import sql_text as S
    parts = []
    for table, (required, unique) in KEY_CHECKS.items():
        for c in dict.fromkeys(required + unique):
            shared = (f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {c} IS NOT NULL "
                      f"GROUP BY {S.strip(c)} HAVING count(*) > 1))" if c in unique else "CAST(NULL AS BIGINT)")
            parts.append(f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
                         f"count(*) FILTER (WHERE {c} IS NOT NULL AND {S.strip(c)} = '') AS n_blank, "
                         f"{shared} AS n_shared FROM {table}")
    return "\nUNION ALL\n".join(parts)


# Reference SQL: key null/blank counts and rows sharing unique keys.
KEY_AUDIT_SQL = _key_audit_sql()


def shared_key_rows(raw: DataFrame, column: str) -> DataFrame:
    """All rows whose trimmed ``column`` value occurs on more than one row."""
    key = strip_ws(column)
    shared = (raw.select(key.alias("__key")).filter(F.col("__key").isNotNull())
              .groupBy("__key").count().filter(F.col("count") > 1).select("__key"))
    return raw.withColumn("__key", key).join(shared, "__key", "left_semi").drop("__key")


def key_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Null and blank key counts per raw table and the rows that share a unique key."""
    parts = []
    for table, (required, unique) in KEY_CHECKS.items():
        raw = read_table(spark, tables_dir, table)
        cols = list(dict.fromkeys(required + unique))
        a = raw.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols],
                    *[F.count_if(F.col(c).isNotNull() & (strip_ws(c) == "")).alias(f"b_{c}") for c in cols])
        shared = {}
        for u in unique:
            key = strip_ws(u)
            shared[u] = (raw.select(key.alias("k")).filter(F.col("k").isNotNull()).groupBy("k").count()
                         .filter(F.col("count") > 1).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("s")))
            if out_dir:
                shared_key_rows(raw, u).write.mode("overwrite").parquet(f"{out_dir}/shared_{table}_{u}")
        out = a.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"),
                     F.col(f"n_{c}").cast("long").alias("n_null"), F.col(f"b_{c}").cast("long").alias("n_blank"))
            for c in cols])))
        for u, s in shared.items():
            out = (out.join(s.withColumn("column", F.lit(u)), "column", "left")
                   .withColumn("n_shared", F.coalesce(F.col("n_shared"), F.col("s").cast("long"))
                               if "n_shared" in out.columns else F.col("s").cast("long")).drop("s"))
        if "n_shared" not in out.columns:
            out = out.withColumn("n_shared", F.lit(None).cast("long"))
        parts.append(out.select("table", "column", "n_null", "n_blank", "n_shared"))
    return reduce(DataFrame.unionByName, parts)


def range_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Extremes, medians, values of 0 or less and dates after ``as_of`` in the current complaints."""
    return audit_ranges(_current(spark, tables_dir), COMPLAINT_NUMBERS, COMPLAINT_DATES, as_of)


def audit_ranges(df: DataFrame, numbers: list[str], dates: list[str], as_of: dt.date) -> DataFrame:
    """One row per column: numbers have extremes, a median and a count of values of 0 or less, dates extremes and a count after ``as_of``."""
    aggs = []
    for c in numbers:
        aggs += [F.min(c).alias(f"mn_{c}"), F.max(c).alias(f"mx_{c}"), F.count_if(F.col(c) <= 0).alias(f"np_{c}")]
    for c in dates:
        aggs += [F.min(c).alias(f"mn_{c}"), F.max(c).alias(f"mx_{c}"),
                 F.count_if(F.col(c) > F.lit(as_of)).alias(f"na_{c}")]
    a = df.agg(*aggs)
    nd, nl = F.lit(None).cast("date"), F.lit(None).cast("long")
    nv = F.lit(None).cast("double")
    items = [F.struct(F.lit(c).alias("column"), F.col(f"mn_{c}").cast("double").alias("min_value"),
                      F.col(f"mx_{c}").cast("double").alias("max_value"),
                      F.col(f"np_{c}").cast("long").alias("n_non_positive"), nd.alias("min_date"),
                      nd.alias("max_date"), nl.alias("n_after")) for c in numbers]
    items += [F.struct(F.lit(c).alias("column"), nv.alias("min_value"), nv.alias("max_value"),
                       nl.alias("n_non_positive"), F.col(f"mn_{c}").alias("min_date"),
                       F.col(f"mx_{c}").alias("max_date"), F.col(f"na_{c}").cast("long").alias("n_after"))
              for c in dates]
    medians = column_quantiles(df, numbers, {"median": 0.5})
    return a.select(F.inline(F.array(*items))).join(medians, "column", "left").select(
        "column", "min_value", "max_value", "median", "n_non_positive", "min_date", "max_date", "n_after")


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.missing_profile(_current(spark, tables_dir))


def iqr_outliers(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    return P.iqr_outliers(_current(spark, tables_dir), COMPLAINT_NUMBERS, k)


def cardinality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cardinality_profile(_current(spark, tables_dir))


def top_values(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return P.top_values(_current(spark, tables_dir), TOP_VALUE_COLUMNS, k)


def distribution_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.distribution_shape(_current(spark, tables_dir), COMPLAINT_NUMBERS)


def histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    return P.histogram(_current(spark, tables_dir), COMPLAINT_NUMBERS, bins)


def correlation_pairs(spark: SparkSession, tables_dir: str, min_abs: float = 0.7) -> DataFrame:
    return P.correlation_pairs(_current(spark, tables_dir), COMPLAINT_NUMBERS, min_abs)


def time_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _current(spark, tables_dir).select("FAILDATE", "YEARTXT")
    nd = F.lit(None).cast("date")
    month = (cur.filter(F.col("FAILDATE").isNotNull())
             .groupBy(F.date_format("FAILDATE", "yyyy-MM").alias("period")).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit("month").alias("kind"), "period", "n", nd.alias("day")))
    year = (cur.filter(F.col("YEARTXT").isNotNull())
            .groupBy(F.lpad(F.col("YEARTXT").cast("string"), 4, "0").alias("period"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit("year").alias("kind"), "period", "n", nd.alias("day")))
    span = cur.agg(F.min("FAILDATE").alias("first"), F.max("FAILDATE").alias("last")).select(F.inline(F.array(
        F.struct(F.lit("span").alias("kind"), F.lit("first").alias("period"), F.lit(None).cast("long").alias("n"),
                 F.col("first").alias("day")),
        F.struct(F.lit("span").alias("kind"), F.lit("last").alias("period"), F.lit(None).cast("long").alias("n"),
                 F.col("last").alias("day")))))
    return month.unionByName(year).unionByName(span)


def category_codes(df: DataFrame, cols: list[str] = CATEGORICAL) -> DataFrame:
    """Code table per categorical column chosen by its number of distinct values."""
    vals = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                          for c in cols])).alias("v")).select("v.*"))
    counts = vals.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    d = (counts.filter(F.col("value").isNotNull()).groupBy("column").agg(F.count(F.lit(1)).alias("d")))
    c = counts.join(d, "column", "left").withColumn("d", F.coalesce("d", F.lit(0)))
    any_kept = c.select("column", "d").distinct().agg(F.count_if(F.col("d") <= 500).alias("kept")).withColumn("__k", F.lit(1))
    c = c.withColumn("__k", F.lit(1)).join(any_kept, "__k").drop("__k")
    mode = (F.when(F.col("kept") == 0, "top10").when(F.col("d") <= 100, "sorted")
            .when(F.col("d") <= 500, "top20"))
    c = c.withColumn("mode", mode).filter(F.col("mode").isNotNull())
    sorted_part = (c.filter(F.col("mode") == "sorted")
                   .select("column", F.coalesce("value", F.lit("nan")).alias("value"), "mode").distinct())
    from pyspark.sql import Window
    w_sorted = Window.partitionBy("column").orderBy("value")
    sorted_codes = sorted_part.select("column", "value", (F.row_number().over(w_sorted) - 1).alias("code"), "mode")
    ranked = c.filter(F.col("mode") != "sorted")
    nonnull = ranked.filter(F.col("value").isNotNull())
    # only the 20 (or 10) most frequent values per column get a rank; a per-task group
    # limit keeps the ranking window small even for columns with many distinct values
    limit = F.when(F.col("mode") == "top20", 20).otherwise(10)
    top = (top_k(nonnull, 20, [F.col("cnt").desc(), F.col("value")], partition=["column"])
           .filter(F.col("rank") <= limit).select("column", "value", (F.col("rank") - 1).alias("r")))
    freq_codes = (nonnull.join(top, ["column", "value"], "left")
                  .select("column", "value", F.coalesce(F.col("r"), F.lit(-1)).alias("code"), "mode"))
    null_codes = ranked.filter(F.col("value").isNull()).select("column", "value", F.lit(-1).alias("code"), "mode")
    return (sorted_codes.unionByName(freq_codes).unionByName(null_codes)
            .select("column", "value", F.col("code").cast("int"), "mode"))


def encode_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_codes(_current(spark, tables_dir))


def mixed_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r among numeric columns and category codes; skipped categories drop out.

    The code table is a fitted dictionary of at most 8 x 501 entries (columns
    with more than 500 values are skipped by rule), so it is collected once like
    a model and applied as map lookups, without joins.
    """
    cur = _current(spark, tables_dir).select(*COMPLAINT_NUMBERS, *CATEGORICAL)
    table: dict[str, dict[str, int]] = {}
    for r in category_codes(cur).collect():
        table.setdefault(r["column"], {})[r["value"]] = r["code"]
    cat_cols = [c for c in CATEGORICAL if c in table]
    exprs = []
    for c in cat_cols:
        entries = table[c]
        null_code = entries.get("nan", entries.get(None, -1))
        m = F.create_map(*[x for k, v in entries.items() if k is not None for x in (F.lit(k), F.lit(v))])
        code = F.when(F.col(c).isNull(), F.lit(null_code)).otherwise(F.coalesce(m[F.col(c)], F.lit(-1)))
        exprs.append(code.alias(f"{c}_code"))
    coded = cur.select(*COMPLAINT_NUMBERS, *exprs)
    pairs = P.pearson_pairs(coded, COMPLAINT_NUMBERS + [f"{c}_code" for c in cat_cols]).filter(F.col("r").isNotNull())
    is_num = lambda c: F.col(c).isin(COMPLAINT_NUMBERS)
    numcat = (pairs.filter((is_num("col_a") != is_num("col_b")) & (F.abs("r") > 0.3))
              .withColumn("kind", F.lit("numeric_category")))
    strong = pairs.filter(F.abs("r") > 0.5).withColumn("kind", F.lit("strong"))
    return numcat.unionByName(strong).select("kind", "col_a", "col_b", "r", "n")


def text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = []
    for ds, (df, _, texts, _) in _datasets(spark, tables_dir).items():
        for t in texts:
            parts.append(P.text_stats_row(df, F.col(t)).select(F.lit(ds).alias("dataset"), F.lit(t).alias("column"), "*"))
    return reduce(DataFrame.unionByName, parts)


def top_words(spark: SparkSession, tables_dir: str, stop_words: list[str] = STOP_WORDS, k: int = 20) -> DataFrame:
    from safetrace.functions.text import WS_RUN
    cur = _current(spark, tables_dir).select("CDESCR").filter(F.col("CDESCR").isNotNull())
    toks = cur.select(F.explode(F.split(F.lower("CDESCR"), WS_RUN)).alias("token"))
    toks = toks.filter((F.length("token") > 2) & ~F.col("token").isin(stop_words))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("token")]).select("token", "n", F.col("rank").cast("int"))


def box_stats_by_group(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    cur = _current(spark, tables_dir).select("COMPDESC", "cdescr_len")
    freq = (cur.filter(F.col("COMPDESC").isNotNull()).groupBy("COMPDESC").agg(F.count(F.lit(1)).alias("n")))
    tops = top_k(freq, top, [F.col("n").desc(), F.col("COMPDESC")]).select("COMPDESC")
    grouped = cur.join(F.broadcast(tops), "COMPDESC", "left_semi").select(F.col("COMPDESC").alias("grp"), "cdescr_len")
    overall = cur.select(F.lit(None).cast("string").alias("grp"), "cdescr_len")
    return P.box_stats(overall.unionByName(grouped), "cdescr_len", "grp")


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of ``n`` current complaints: the rows with the smallest seeded hash."""
    cols = ["CMPLID", "ODINO", "MAKETXT", "MODELTXT", "YEARTXT", "COMPDESC", "CDESCR"]
    cur = _current(spark, tables_dir).select(*cols)
    h = F.xxhash64(F.lit(seed), F.col("CMPLID"))
    return cur.orderBy(h, F.col("CMPLID")).limit(n)


def canonical_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = (read_table(spark, tables_dir, "recall_records", ["MFGNAME"]).select(F.col("MFGNAME").alias("raw_name"))
             .unionByName(read_table(spark, tables_dir, "complaint_records", ["MFR_NAME"]).select(F.col("MFR_NAME").alias("raw_name")))
             .unionByName(read_table(spark, tables_dir, "investigation_records", ["MFR_NAME"]).select(F.col("MFR_NAME").alias("raw_name"))))
    counts = names.filter(F.col("raw_name").isNotNull()).groupBy("raw_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("raw_name", canonical_company("raw_name").alias("canonical"), "n_rows")


def apply_model_aliases(pairs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Whole-value aliases by (make, normalized model); targets are normalized the same way."""
    al = (aliases.select(norm_key("make").alias("__make"), canonical_model("alias").alias("__alias"),
                         canonical_model("canonical").alias("__canon"))
          .dropna().groupBy("__make", "__alias").agg(F.min("__canon").alias("__canon")))
    base = pairs.withColumn("__norm", canonical_model("raw_model"))
    j = base.join(al, (base["make"] == al["__make"]) & (base["__norm"] == al["__alias"]), "left")
    return j.select("make", "raw_model", F.coalesce("__canon", "__norm").alias("canonical"))


def canonical_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = (read_table(spark, tables_dir, "recall_records", ["MAKETXT", "MODELTXT"]).toDF("mk", "md")
             .unionByName(read_table(spark, tables_dir, "complaint_records", ["MAKETXT", "MODELTXT"]).toDF("mk", "md"))
             .unionByName(read_table(spark, tables_dir, "investigation_records", ["MAKE", "MODEL"]).toDF("mk", "md")))
    pairs = (pairs.filter(F.col("md").isNotNull())
             .select(norm_key("mk").alias("make"), F.col("md").alias("raw_model")).distinct())
    return apply_model_aliases(pairs, read_table(spark, tables_dir, "model_aliases"))


def clean_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    vins = (read_table(spark, tables_dir, "complaint_records", ["VIN"]).filter(F.col("VIN").isNotNull())
            .distinct().select(F.lit("vin").alias("kind"), F.col("VIN").alias("raw"), clean_vin("VIN").alias("clean")))
    stds = rc.fmvss_standards(read_table(spark, tables_dir, "recall_records", ["FMVSS"]))
    return vins.unionByName(stds)
