"""Complaint jobs: typing, current versions, corpus export and scope report.

Typing is a single shuffle-free projection. The current version of each
complaint is kept in a table of hash buckets: a new delivery is typed by itself and
merged into the buckets that it touches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.functions import sql_text as S
from safetrace.functions.names import clean_vin
from safetrace.functions.parse import parse_flag, parse_number, parse_year, parse_ymd
from safetrace.functions.text import char_len, clean_str, strip_ws, with_clean_narrative
from safetrace.plans.schemas import (COMPLAINT_DATES, COMPLAINT_FIELDS, COMPLAINT_FLAGS,
                                     COMPLAINT_NUMBERS)
from safetrace.session import checkpoint_root, new_work_dir
from safetrace.sources.keyed_table import KeyedTable
from safetrace.sources.tables import read_table, table_files

COMPLAINT_YEAR_FLOOR = 1949
META_COLUMNS = ["source_file", "ingested_at"]
OUT_OF_SCOPE = ["PROD_TYPE", "SEAT_TYPE", "RESTRAINT_TYPE", "MANUF_DT", "DEALER_TEL", "DEALER_ZIP", "FUEL_TYPE"]
# The stored current table: raised when its typing changes; buckets by the size of the first delivery.
TABLE_FORMAT, MIN_BUCKETS, BUCKET_BYTES = 1, 8, 64 << 20


def typed_field(name: str) -> Column:
    if name == "YEARTXT":
        return parse_year(name, COMPLAINT_YEAR_FLOOR)
    if name in COMPLAINT_DATES:
        return parse_ymd(name)
    if name in COMPLAINT_NUMBERS:
        return parse_number(name)
    if name in COMPLAINT_FLAGS:
        return parse_flag(name)
    if name == "VIN":
        return clean_vin(name)
    if name == "CDESCR":
        return F.col(name)
    return clean_str(name)


def type_complaints(raw: DataFrame) -> DataFrame:
    """49 typed fields, source file, arrival time and narrative length; unknown columns kept after."""
    present = set(raw.columns)
    fields = [typed_field(f).alias(f) if f in present else F.lit(None).alias(f) for f in COMPLAINT_FIELDS]
    extras = [F.col(c) for c in raw.columns if c not in COMPLAINT_FIELDS and c not in META_COLUMNS]
    typed = raw.select(*fields, *[F.col(c) for c in META_COLUMNS if c in present], *extras)
    typed = with_clean_narrative(typed, "CDESCR")
    cols = typed.columns
    at = cols.index("ingested_at") + 1 if "ingested_at" in cols else len(cols)
    return typed.select(*cols[:at], char_len("CDESCR").alias("cdescr_len"), *cols[at:])


def load_typed_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_complaints(read_table(spark, tables_dir, "complaint_records"))


def ingest_complaints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw complaint row typed and cleaned; no row is dropped."""
    typed = load_typed_complaints(spark, tables_dir)
    if out_dir:
        typed.write.mode("overwrite").parquet(f"{out_dir}/complaints_typed")
    return typed


def current_versions(typed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per CMPLID: latest ingested_at, then greatest narrative, then greatest source file.

    ``by`` may name columns that follow from the CMPLID besides it.
    """
    by = by or ["CMPLID"]
    rest = [c for c in typed.columns if c not in (*by, "ingested_at", "CDESCR", "source_file")]
    order = F.struct("ingested_at", "CDESCR", "source_file", *rest)
    best = typed.groupBy(*by).agg(F.max(order).alias("v"))
    return best.select(*[F.col(c) if c in by else F.col(f"v.{c}") for c in typed.columns])


def current_table(spark: SparkSession, root: str) -> KeyedTable:
    """The table of current complaints kept in ``root``; replaying a delivery changes nothing."""
    return KeyedTable(spark, root, "CMPLID", current_versions)


def complaint_current(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The current version of every delivered complaint, from a stored table that all applications share.

    Delivered files that the table doesn't hold yet are typed and merged into it; the others
    aren't read again. If a merged file was changed or removed, the table is built anew. It is kept in
    ``root``, or in the shared work folder.
    """
    name = hashlib.md5(tables_dir.rstrip("/").encode()).hexdigest()
    table = current_table(spark, root or f"{checkpoint_root(spark)}/safetrace/current_complaints/{TABLE_FORMAT}/{name}")
    files, merged = table_files(spark, tables_dir, "complaint_records"), table.deliveries()
    replace = not merged <= files.keys()
    new = [f for f in files if replace or f not in merged]
    if new:
        typed = type_complaints(spark.read.parquet(*[files[f] for f in new]))
        table.merge(typed, set(files), max(MIN_BUCKETS, sum(int(f.split(" ")[-3]) for f in new) // BUCKET_BYTES), replace)
    current = table.read()
    return current_versions(load_typed_complaints(spark, tables_dir)) if current is None else current


def corpus_records(current: DataFrame) -> DataFrame:
    """id, text and string metadata for every complaint with a narrative."""
    meta = F.create_map(
        F.lit("odino"), F.col("ODINO"),
        F.lit("make"), F.col("MAKETXT"),
        F.lit("model"), F.col("MODELTXT"),
        F.lit("year"), F.col("YEARTXT").cast("string"),
        F.lit("component"), F.col("COMPDESC"),
        F.lit("state"), F.col("STATE"),
        F.lit("ldate"), F.date_format("LDATE", "yyyy-MM-dd"),
    )
    return (current.filter(F.col("CDESCR").isNotNull())
            .select(F.col("CMPLID").alias("id"), F.col("CDESCR").alias("text"), meta.alias("metadata")))


def complaint_corpus(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Complaint narratives as corpus records; ``out_path`` writes JSON lines with explicit nulls."""
    corpus = corpus_records(complaint_current(spark, tables_dir))
    if out_path:
        corpus.write.mode("overwrite").option("ignoreNullFields", "false").json(out_path)
    return corpus


def _scope_rules(fail_year: int | None) -> list[tuple[str, Column]]:
    year = strip_ws("YEARTXT")
    prod = F.upper(strip_ws("PROD_TYPE"))
    rules = [
        ("year_9999", F.coalesce(year == "9999", F.lit(False))),
        ("product_type", F.coalesce(prod.isin("E", ""), F.lit(True))),
    ]
    if fail_year is None:
        rules.append(("fail_year", F.lit(False)))
    else:
        fy = F.year(parse_ymd("FAILDATE"))
        rules.append(("fail_year", F.coalesce(fy != F.lit(fail_year), F.lit(True))))
    return rules


# Reference SQL: scope rules in order (no failure-year filter).
COMPLAINT_SCOPE_REPORT_SQL = f"""
WITH f AS (SELECT coalesce({S.strip('YEARTXT')} = '9999', false) AS r1,
                  coalesce({S.upper(S.strip('PROD_TYPE'))} IN ('E', ''), true) AS r2 FROM complaint_records),
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE r1) AS y, count(*) FILTER (WHERE NOT r1 AND r2) AS p FROM f)
SELECT 'year_9999' AS rule, total AS rows_before, y AS rows_removed FROM a
UNION ALL SELECT 'product_type', total - y, p FROM a
UNION ALL SELECT 'fail_year', total - y - p, 0 FROM a
UNION ALL SELECT 'kept', total - y - p, 0 FROM a"""


def complaint_scope_report(spark: SparkSession, tables_dir: str,
                           fail_year: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Rows removed by each scope rule in order, then the kept count.

    The rows left are typed and written to ``out_dir``, or to a new folder of the shared work folder.
    """
    raw = read_table(spark, tables_dir, "complaint_records")
    write_scoped(scoped_rows(raw, fail_year), out_dir)
    rules = _scope_rules(fail_year)
    aggs, survived = [F.count(F.lit(1)).alias("total")], F.lit(True)
    for name, removes in rules:
        aggs.append(F.count_if(survived & removes).alias(name))
        survived = survived & ~removes
    counts = raw.agg(*aggs)
    rows, before = [], F.col("total")
    for name, _ in rules:
        rows.append(F.struct(F.lit(name).alias("rule"), before.alias("rows_before"),
                             F.col(name).alias("rows_removed")))
        before = before - F.col(name)
    rows.append(F.struct(F.lit("kept").alias("rule"), before.alias("rows_before"),
                         F.lit(0).cast("long").alias("rows_removed")))
    return counts.select(F.inline(F.array(*rows)))


def scoped_rows(raw: DataFrame, fail_year: int | None = None) -> DataFrame:
    """Typed rows left by the scope rules, without the columns that profiling has no use for."""
    keep = F.lit(True)
    for _, removes in _scope_rules(fail_year):
        keep = keep & ~removes
    return type_complaints(raw.filter(keep)).drop(*OUT_OF_SCOPE)


def write_scoped(scoped: DataFrame, out_dir: str | None = None) -> None:
    """Write the scoped table without the columns that hold no value in any row."""
    filled = scoped.agg(*[F.count(c).alias(c) for c in scoped.columns]).first()
    scoped.select(*[c for c in scoped.columns if filled[c]] or ["CMPLID"]).write.parquet(out_dir or new_work_dir(scoped.sparkSession, "scoped_complaints"))


def scoped_complaints(spark: SparkSession, tables_dir: str, fail_year: int | None = None, out_dir: str | None = None) -> DataFrame:
    """The complaints that profiling works on; the written table leaves out columns without any value, the returned rows keep them."""
    scoped = scoped_rows(read_table(spark, tables_dir, "complaint_records"), fail_year)
    write_scoped(scoped, out_dir)
    return scoped
