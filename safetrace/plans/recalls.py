"""Recall jobs: campaign choice, validation, rollup, documents and dimensions.

Raw recall records repeat per vehicle; every per-campaign step is a hash
aggregate (partial aggregation map-side), never a window over raw rows, so a
campaign holding a large share of rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.functions import sql_text as S
from safetrace.functions.hierarchy import compact_levels, deepest_level, level_columns
from safetrace.functions.names import component_group, main_standard
from safetrace.functions.parse import parse_number, parse_year, parse_ymd
from safetrace.functions.text import (blank_null, clean_document_text, clean_str, norm_key,
                                      squish, strip_ws)
from safetrace.plans.schemas import RECALL_FIELDS
from safetrace.sources.tables import read_table

LEVELS = [f"comp_l{i}" for i in range(1, 6)]
RECALL_COLUMNS = ["campaign_no", "make", "model", "year", "component", "recall_date", "subject",
                  "consequence"] + LEVELS
REQUIRED = ["campaign_no", "make", "model", "comp_l1"]
RECALL_YEAR_FLOOR = 1950

_N = S.norm_key
# Normalized recall rows as a DuckDB relation (shared by the reference SQL below).
_RECALL_ROWS_SQL = f"""
SELECT {_N('CAMPNO')} AS campaign_no, {_N('MAKETXT')} AS make, {_N('MODELTXT')} AS model,
       {S.year('YEARTXT', 1950)} AS year, {_N('COMPNAME')} AS component, {S.ymd('RCDATE')} AS recall_date,
       {_N('DESC_DEFECT', True)} AS subject, {_N('CONEQUENCE_DEFECT', True)} AS consequence,
       {S.compact_levels('COMPNAME')} AS lv, TRY_CAST({S.strip('RECORD_ID')} AS BIGINT) AS record_no
FROM recall_records"""

# Reference SQL: one validated row per campaign.
INGEST_RECALLS_SQL = f"""
WITH n AS ({_RECALL_ROWS_SQL}),
c AS (SELECT *, row_number() OVER (PARTITION BY campaign_no ORDER BY recall_date IS NULL DESC, recall_date DESC,
                                   record_no DESC, subject DESC, lv DESC) AS rn FROM n)
SELECT campaign_no, make, model, year, coalesce(component, lv[1]) AS component, recall_date, subject, consequence,
       lv[1] AS comp_l1, lv[2] AS comp_l2, lv[3] AS comp_l3, lv[4] AS comp_l4, lv[5] AS comp_l5
FROM c WHERE rn = 1 AND campaign_no IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL AND lv[1] IS NOT NULL"""

def _doc_part(e: str) -> str:
    untagged = f"regexp_replace({e}, '<[^>]+>', ' ', 'g')"
    return f"nullif({S.squish(untagged)}, '')"


# Reference SQL: one narrative per valid campaign from its chosen row.
RECALL_DOCUMENTS_SQL = f"""
WITH n AS ({_RECALL_ROWS_SQL.replace("FROM recall_records", ", DESC_DEFECT, CONEQUENCE_DEFECT, CORRECTIVE_ACTION FROM recall_records")}),
c AS (SELECT *, row_number() OVER (PARTITION BY campaign_no ORDER BY recall_date IS NULL DESC, recall_date DESC,
                                   record_no DESC, subject DESC, lv DESC) AS rn FROM n),
v AS (SELECT campaign_no, make, model, year, coalesce(component, lv[1]) AS component,
             {S.squish(f"concat_ws('. ', {_doc_part('DESC_DEFECT')}, {_doc_part('CONEQUENCE_DEFECT')}, {_doc_part('CORRECTIVE_ACTION')})")} AS text
      FROM c WHERE rn = 1 AND campaign_no IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL AND lv[1] IS NOT NULL)
SELECT campaign_no, text, make, model, year, component FROM v WHERE text <> ''"""

# Reference SQL: distinct complete vehicles.
VEHICLE_DIMENSION_SQL = f"""
SELECT DISTINCT make || '|' || model || '|' || CAST(year AS VARCHAR) AS mmy_id, make, model, year
FROM ({_RECALL_ROWS_SQL}) WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL"""

# Reference SQL: distinct identifier tuples.
ID_CROSSWALK_SQL = f"""
SELECT DISTINCT {S.blank_null(S.upper(S.strip('CAMPNO')))} AS campaign_no,
       {S.blank_null(S.upper(S.strip('MFGCAMPNO')))} AS mfg_campaign_no,
       {S.blank_null(S.upper(S.strip('RCL_CMPT_ID')))} AS component_record_id
FROM recall_records
WHERE coalesce({S.blank_null(S.strip('CAMPNO'))}, {S.blank_null(S.strip('MFGCAMPNO'))},
               {S.blank_null(S.strip('RCL_CMPT_ID'))}) IS NOT NULL"""


# Reference SQL: campaign rollup over all raw rows.
RECALL_CAMPAIGN_ROLLUP_SQL = f"""
WITH r AS (
  SELECT {S.strip('CAMPNO')} AS campaign_no, TRY_CAST({S.strip('RECORD_ID')} AS BIGINT) AS record_no,
         CASE WHEN regexp_matches({S.strip('POTAFF')}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
              THEN TRY_CAST({S.strip('POTAFF')} AS DOUBLE) END AS units,
         {S.ymd('BGMAN')} AS bgman, {S.ymd('ENDMAN')} AS endman, {S.year('YEARTXT', 1950)} AS year,
         {S.ymd('RCDATE')} AS rcdate, {S.ymd('ODATE')} AS odate, {S.ymd('DATEA')} AS datea,
         {S.blank_null(S.strip('MAKETXT'))} AS make, {S.blank_null(S.strip('MODELTXT'))} AS model,
         {S.blank_null(S.strip('COMPNAME'))} AS component, {S.blank_null(S.strip('MFGNAME'))} AS mfgname,
         {S.blank_null(S.strip('RCLTYPECD'))} AS type, {S.blank_null(S.strip('FMVSS'))} AS fmvss
  FROM recall_records)
SELECT campaign_no, max(units) AS units, count(DISTINCT units) AS units_values, count(*) AS rows,
       min(bgman) AS begin_mfg, max(endman) AS end_mfg, max(year) AS year, min(rcdate) AS recall_date,
       min(odate) AS open_date, min(datea) AS received_date,
       arg_min(make, (record_no, make)) FILTER (WHERE make IS NOT NULL) AS make,
       arg_min(model, (record_no, model)) FILTER (WHERE model IS NOT NULL) AS model,
       arg_min(component, (record_no, component)) FILTER (WHERE component IS NOT NULL) AS component,
       arg_min(mfgname, (record_no, mfgname)) FILTER (WHERE mfgname IS NOT NULL) AS mfgname,
       arg_min(type, (record_no, type)) FILTER (WHERE type IS NOT NULL) AS type,
       arg_min(fmvss, (record_no, fmvss)) FILTER (WHERE fmvss IS NOT NULL) AS fmvss
FROM r GROUP BY campaign_no"""

_CONSISTENCY_VALUES = " UNION ALL ".join(
    f"SELECT k, '{f}' AS field, {S.blank_null(S.squish(S.upper(f)))} AS value FROM base" for f in
    ["MAKETXT", "MODELTXT", "YEARTXT", "COMPNAME", "MFGNAME", "RCDATE", "ODATE", "POTAFF", "DESC_DEFECT",
     "CONEQUENCE_DEFECT"])

# Reference SQL: campaigns whose rows disagree on a campaign-level field.
GROUP_CONSISTENCY_SQL = f"""
WITH base AS (SELECT *, {S.blank_null(S.upper(S.strip('CAMPNO')))} AS k FROM recall_records),
v AS ({_CONSISTENCY_VALUES}),
m AS (SELECT field, k, count(DISTINCT value) AS n_values FROM v WHERE value IS NOT NULL GROUP BY field, k
      HAVING count(DISTINCT value) > 1),
n AS (SELECT k, count(*) AS n_rows FROM base GROUP BY k)
SELECT field, m.k AS campaign_no, n_values, n_rows FROM m JOIN n ON m.k IS NOT DISTINCT FROM n.k"""


def apply_positional_schema(df: DataFrame, names: list[str] = RECALL_FIELDS,
                            keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Name the first ``len(names)`` columns by position; later ones become EXTRA_<n>."""
    cols = [c for c in df.columns if c not in keep]
    out = [F.col(f"`{c}`").alias(names[i]) if i < len(names) else F.col(f"`{c}`").alias(f"EXTRA_{i + 1}")
           for i, c in enumerate(cols)]
    return df.select(*out, *[F.col(k) for k in keep if k in df.columns])


def normalized_recalls(raw: DataFrame) -> DataFrame:
    """Per raw row: normalized keys, typed year and date, compact component levels."""
    levels = compact_levels("COMPNAME")
    return raw.select(
        norm_key("CAMPNO").alias("campaign_no"),
        norm_key("MAKETXT").alias("make"),
        norm_key("MODELTXT").alias("model"),
        parse_year("YEARTXT", RECALL_YEAR_FLOOR).alias("year"),
        norm_key("COMPNAME").alias("component"),
        parse_ymd("RCDATE").alias("recall_date"),
        norm_key("DESC_DEFECT", strip_tags=True).alias("subject"),
        norm_key("CONEQUENCE_DEFECT", strip_tags=True).alias("consequence"),
        *level_columns(levels),
        strip_ws("RECORD_ID").try_cast("long").alias("record_no"),
        F.col("DESC_DEFECT"), F.col("CONEQUENCE_DEFECT"), F.col("CORRECTIVE_ACTION"),
        F.col("MAKETXT").alias("raw_make"), F.col("MODELTXT").alias("raw_model"),
    )


def choose_campaign_rows(norm: DataFrame) -> DataFrame:
    """One row per campaign: latest recall date, an undated row outranking all, then highest record id."""
    payload = [c for c in norm.columns if c != "campaign_no"]
    order = F.struct(F.col("recall_date").isNull(), F.col("recall_date"), F.col("record_no"),
                     *[F.col(c) for c in payload])
    best = (norm.groupBy("campaign_no")
            .agg(F.max(F.struct(order.alias("o"), F.struct(*payload).alias("p"))).alias("best")))
    return best.select("campaign_no", "best.p.*")


def finish_campaigns(chosen: DataFrame) -> DataFrame:
    return chosen.withColumn("component", F.coalesce("component", "comp_l1"))


def split_valid_rejected(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Valid rows have every required column non-null; rejected rows carry the failing names."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                       lambda x: x.isNotNull())
    tagged = df.withColumn("missing", missing)
    valid = tagged.filter(F.size("missing") == 0).drop("missing")
    rejected = tagged.filter(F.size("missing") > 0)
    return valid, rejected


def prepare_recalls(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw recall rows to (valid campaigns, rejected campaigns), both one row per campaign."""
    chosen = finish_campaigns(choose_campaign_rows(normalized_recalls(raw)))
    valid, rejected = split_valid_rejected(chosen, REQUIRED)
    return valid.select(*RECALL_COLUMNS), rejected.select(*RECALL_COLUMNS, "missing")


def load_raw_recalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recall_records")


def valid_recalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_recalls(load_raw_recalls(spark, tables_dir))[0]


def ingest_recalls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Graph-ready recall campaigns; with ``out_dir`` also writes valid and rejected tables."""
    valid, rejected = prepare_recalls(apply_positional_schema(load_raw_recalls(spark, tables_dir)))
    if out_dir:
        valid.write.mode("overwrite").parquet(f"{out_dir}/recalls_valid")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/recalls_rejected")
    return valid


def recall_campaign_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: extreme dates, max units and year, first non-blank descriptive values."""
    raw = load_raw_recalls(spark, tables_dir)
    recno = strip_ws("RECORD_ID").try_cast("long")
    desc = {"make": "MAKETXT", "model": "MODELTXT", "component": "COMPNAME", "mfgname": "MFGNAME",
            "type": "RCLTYPECD", "fmvss": "FMVSS"}
    rows = raw.select(
        strip_ws("CAMPNO").alias("campaign_no"), recno.alias("record_no"),
        parse_number("POTAFF").alias("units"),
        parse_ymd("BGMAN").alias("bgman"), parse_ymd("ENDMAN").alias("endman"),
        parse_year("YEARTXT", RECALL_YEAR_FLOOR).alias("year"),
        parse_ymd("RCDATE").alias("rcdate"), parse_ymd("ODATE").alias("odate"),
        parse_ymd("DATEA").alias("datea"),
        *[clean_str(src).alias(name) for name, src in desc.items()],
    )
    firsts = [F.min_by(F.col(n), F.when(F.col(n).isNotNull(), F.struct(F.col("record_no").isNull().alias("unnumbered"), "record_no", n))).alias(n)
              for n in desc]
    return rows.groupBy("campaign_no").agg(
        F.max("units").alias("units"),
        F.count_distinct("units").alias("units_values"),
        F.count(F.lit(1)).alias("rows"),
        F.min("bgman").alias("begin_mfg"),
        F.max("endman").alias("end_mfg"),
        F.max("year").alias("year"),
        F.min("rcdate").alias("recall_date"),
        F.min("odate").alias("open_date"),
        F.min("datea").alias("received_date"),
        *firsts,
    )


CONSISTENCY_FIELDS = ["MAKETXT", "MODELTXT", "YEARTXT", "COMPNAME", "MFGNAME", "RCDATE", "ODATE",
                      "POTAFF", "DESC_DEFECT", "CONEQUENCE_DEFECT"]


def group_consistency(spark: SparkSession, tables_dir: str,
                      fields: list[str] = CONSISTENCY_FIELDS) -> DataFrame:
    """Campaigns whose raw rows carry more than one distinct value of a campaign-level field."""
    raw = load_raw_recalls(spark, tables_dir)
    key = blank_null(F.upper(strip_ws("CAMPNO")))
    values = raw.select(
        key.alias("campaign_no"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"),
                                     blank_null(squish(F.upper(F.col(f)))).alias("value"))
                            for f in fields])).alias("fv"))
    distinct_values = (values.select("campaign_no", "fv.field", "fv.value")
                       .filter(F.col("value").isNotNull()).distinct())
    multi = (distinct_values.groupBy("field", "campaign_no").agg(F.count(F.lit(1)).alias("n_values"))
             .filter(F.col("n_values") > 1))
    n_rows = raw.groupBy(key.alias("campaign_no")).agg(F.count(F.lit(1)).alias("n_rows"))
    return multi.join(n_rows, "campaign_no").select("field", "campaign_no", "n_values", "n_rows")


def recall_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One narrative per valid campaign: defect, consequence and remedy joined with '. '."""
    chosen = finish_campaigns(choose_campaign_rows(normalized_recalls(load_raw_recalls(spark, tables_dir))))
    valid, _ = split_valid_rejected(chosen, REQUIRED)
    parts = [F.when(clean_document_text(c) != "", clean_document_text(c))
             for c in ["DESC_DEFECT", "CONEQUENCE_DEFECT", "CORRECTIVE_ACTION"]]
    text = squish(F.concat_ws(". ", *parts))
    return (valid.select("campaign_no", text.alias("text"), "make", "model", "year", "component")
            .filter(F.col("text") != ""))


def vehicle_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct complete (make, model, year) over all raw recall rows."""
    norm = normalized_recalls(load_raw_recalls(spark, tables_dir))
    return (norm.select("make", "model", "year").dropna().distinct()
            .select(F.concat_ws("|", "make", "model", F.col("year").cast("string")).alias("mmy_id"),
                    "make", "model", "year"))


# Reference SQL: distinct first three component levels of all raw rows.
COMPONENT_DIMENSION_SQL = f"""
SELECT DISTINCT lv[1] AS comp_l1, lv[2] AS comp_l2, lv[3] AS comp_l3 FROM ({_RECALL_ROWS_SQL})
WHERE coalesce(lv[1], lv[2], lv[3]) IS NOT NULL"""


def component_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct first three component levels with at least one non-null."""
    norm = normalized_recalls(load_raw_recalls(spark, tables_dir))
    return norm.select("comp_l1", "comp_l2", "comp_l3").dropna(how="all").distinct()


def id_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (campaign, manufacturer campaign, component record id), dropping all-null tuples."""
    raw = load_raw_recalls(spark, tables_dir)
    ids = {"campaign_no": "CAMPNO", "mfg_campaign_no": "MFGCAMPNO", "component_record_id": "RCL_CMPT_ID"}
    return (raw.select(*[blank_null(F.upper(strip_ws(src))).alias(n) for n, src in ids.items()])
            .dropna(how="all").distinct())


# Reference SQL: component groups by ordered prefix tests on the whole path, else its first segment.
CLASSIFY_COMPONENTS_SQL = f"""
WITH v AS ({INGEST_RECALLS_SQL})
SELECT component,
       CASE WHEN starts_with(component, 'EQUIPMENT') THEN 'EQUIPMENT'
            WHEN starts_with(component, 'AIR BAGS') THEN 'AIR BAGS'
            WHEN starts_with(component, 'ELECTRICAL SYSTEM') THEN 'ELECTRICAL SYSTEM'
            WHEN starts_with(component, 'SEAT BELTS') THEN 'SEAT BELTS'
            WHEN starts_with(component, 'SEATS') THEN 'SEATS'
            WHEN starts_with(component, 'STEERING') THEN 'STEERING'
            WHEN starts_with(component, 'STRUCTURE') THEN 'STRUCTURE'
            WHEN starts_with(component, 'EXTERIOR LIGHTING') THEN 'EXTERIOR LIGHTING'
            WHEN starts_with(component, 'TIRES') OR starts_with(component, 'TIRE') THEN 'TIRES'
            WHEN starts_with(component, 'POWER TRAIN') THEN 'POWER TRAIN'
            WHEN starts_with(component, 'SUSPENSION') THEN 'SUSPENSION'
            WHEN starts_with(component, 'COMMUNICATION') THEN 'COMMUNICATION'
            WHEN starts_with(component, 'FUEL SYSTEM') THEN 'FUEL SYSTEM'
            WHEN starts_with(component, 'SERVICE BRAKES') OR starts_with(component, 'BRAKES') THEN 'SERVICE BRAKES'
            ELSE split_part(component, ':', 1) END AS grp,
       count(*) AS n_campaigns
FROM v WHERE component IS NOT NULL GROUP BY component"""


def classify_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component group of each distinct valid recall component, with its campaign count."""
    valid = valid_recalls(spark, tables_dir)
    return (valid.filter(F.col("component").isNotNull()).groupBy("component")
            .agg(F.count(F.lit(1)).alias("n_campaigns"))
            .select("component", component_group("component").alias("grp"), "n_campaigns"))


def fmvss_standards(raw: DataFrame) -> DataFrame:
    return (raw.select(F.col("FMVSS").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
            .select(F.lit("standard").alias("kind"), "raw", main_standard("raw").alias("clean")))
