"""Investigation jobs: graph-ready rows, quarantine and one document per action."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.functions import sql_text as S
from safetrace.functions.hierarchy import level_columns, remainder_levels
from safetrace.functions.parse import parse_date_lenient, parse_year
from safetrace.functions.text import clean_document_text, norm_plain
from safetrace.sources.tables import read_table

INVESTIGATION_YEAR_FLOOR = 1949
LEVELS = [f"comp_l{i}" for i in range(1, 6)]
INVESTIGATION_COLUMNS = ["action_no", "make", "model", "year", "component", "mfr_name", "open_date",
                         "close_date", "subject", "summary", "campaign_no"] + LEVELS
REQUIRED = ["action_no", "component"]

_P = S.norm_plain
# Reference SQL: typed investigation rows with five remainder levels, valid rows only.
INGEST_INVESTIGATIONS_SQL = f"""
WITH n AS (
  SELECT {_P('ACTION_NUMBER')} AS action_no, {_P('MAKE')} AS make, {_P('MODEL')} AS model, {S.year('YEAR', 1949)} AS year,
         {_P('COMPNAME')} AS component, {_P('MFR_NAME')} AS mfr_name, {S.lenient_date('ODATE')} AS open_date,
         {S.lenient_date('CDATE')} AS close_date, {_P('SUBJECT')} AS subject, {_P('SUMMARY')} AS summary,
         {_P('CAMPNO')} AS campaign_no FROM investigation_records),
l AS (SELECT *, list_transform(CASE WHEN len(string_split(component, ':')) <= 5 THEN string_split(component, ':')
              ELSE list_append(string_split(component, ':')[1:4],
                               array_to_string(string_split(component, ':')[5:], ':')) END,
              lambda p: nullif({S.strip('p')}, '')) AS lv FROM n)
SELECT action_no, make, model, year, component, mfr_name, open_date, close_date, subject, summary, campaign_no,
       lv[1] AS comp_l1, lv[2] AS comp_l2, lv[3] AS comp_l3, lv[4] AS comp_l4, lv[5] AS comp_l5
FROM l WHERE action_no IS NOT NULL AND component IS NOT NULL"""


def normalized_investigations(raw: DataFrame, keep_raw_text: bool = False) -> DataFrame:
    typed = raw.select(
        norm_plain("ACTION_NUMBER").alias("action_no"),
        norm_plain("MAKE").alias("make"),
        norm_plain("MODEL").alias("model"),
        parse_year("YEAR", INVESTIGATION_YEAR_FLOOR).alias("year"),
        norm_plain("COMPNAME").alias("component"),
        norm_plain("MFR_NAME").alias("mfr_name"),
        parse_date_lenient("ODATE").alias("open_date"),
        parse_date_lenient("CDATE").alias("close_date"),
        norm_plain("SUBJECT").alias("subject"),
        norm_plain("SUMMARY").alias("summary"),
        norm_plain("CAMPNO").alias("campaign_no"),
        *([F.col("SUBJECT").alias("raw_subject"), F.col("SUMMARY").alias("raw_summary")]
          if keep_raw_text else []),
    )
    return typed.select("*", *level_columns(remainder_levels("component")))


def prepare_investigations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw rows to (valid, rejected-with-reason); valid plus rejected equals the input."""
    norm = normalized_investigations(raw)
    reason = F.concat_ws(",", F.when(F.col("action_no").isNull(), F.lit("action_no")),
                         F.when(F.col("component").isNull(), F.lit("component")))
    valid = norm.filter(F.col("action_no").isNotNull() & F.col("component").isNotNull())
    rejected = norm.filter(F.col("action_no").isNull() | F.col("component").isNull()) \
        .withColumn("reason", reason)
    return valid.select(*INVESTIGATION_COLUMNS), rejected.select(*INVESTIGATION_COLUMNS, "reason")


def valid_investigations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_investigations(read_table(spark, tables_dir, "investigation_records"))[0]


def ingest_investigations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    valid, rejected = prepare_investigations(read_table(spark, tables_dir, "investigation_records"))
    if out_dir:
        valid.write.mode("overwrite").parquet(f"{out_dir}/investigations_valid")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/investigations_rejected")
    return valid


def investigation_documents(raw: DataFrame) -> DataFrame:
    """One document per action: the longest non-empty subject+summary text among its valid rows."""
    norm = normalized_investigations(raw, keep_raw_text=True).filter(
        F.col("action_no").isNotNull() & F.col("component").isNotNull())
    parts = [F.when(clean_document_text(c) != "", clean_document_text(c)) for c in ["raw_subject", "raw_summary"]]
    rows = norm.select("action_no", F.concat_ws(" ", *parts).alias("text"), "make", "model", "year",
                       "component", "campaign_no").filter(F.col("text") != "")
    order = F.struct((-F.length("text")).alias("neg_len"), "text", "make", "model", "year", "component",
                     "campaign_no")
    best = rows.groupBy("action_no").agg(F.min(order).alias("b"))
    return best.select(F.col("action_no").alias("id"), "b.text", "b.make", "b.model", "b.year",
                       "b.component", "b.campaign_no")


# Reference SQL: per action the longest cleaned subject+summary text of its valid rows.
INVESTIGATION_CORPUS_SQL = f"""
WITH n AS (
  SELECT {_P('ACTION_NUMBER')} AS action_no, {_P('MAKE')} AS make, {_P('MODEL')} AS model, {S.year('YEAR', 1949)} AS year,
         {_P('COMPNAME')} AS component, {_P('CAMPNO')} AS campaign_no,
         nullif({S.squish("regexp_replace(SUBJECT, '<[^>]+>', ' ', 'g')")}, '') AS s,
         nullif({S.squish("regexp_replace(SUMMARY, '<[^>]+>', ' ', 'g')")}, '') AS m
  FROM investigation_records),
t AS (SELECT action_no, concat_ws(' ', s, m) AS text, make, model, year, component, campaign_no FROM n
      WHERE action_no IS NOT NULL AND component IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY action_no ORDER BY length(text) DESC, text, make NULLS FIRST,
                                   model NULLS FIRST, year NULLS FIRST, component NULLS FIRST,
                                   campaign_no NULLS FIRST) AS rn
      FROM t WHERE text <> '')
SELECT action_no AS id, text, make, model, year, component, campaign_no FROM r WHERE rn = 1"""


def investigation_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigation_documents(read_table(spark, tables_dir, "investigation_records"))


def export_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Investigation documents as corpus records; ``out_dir`` gets JSON lines and Parquet."""
    from safetrace.sources.corpus import corpus_records, write_corpus
    docs = investigation_corpus(spark, tables_dir)
    corpus = corpus_records(docs, "id", "text", ["make", "model", "year", "component", "campaign_no"])
    if out_dir:
        write_corpus(corpus, out_dir)
    return corpus
