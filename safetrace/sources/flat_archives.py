"""Tolerant parsing of tab-separated archive members that arrive as lines.

Each member is parsed in quoted mode unless one of its fields holds a double
quote other than a single pair wrapping the whole field; then the whole
member is read literally. The decision is one aggregate per member, joined
back to its lines, so a member is never collected into one task. The lines come
from a table or, by ``zip_lines``, from the archives themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetrace.plans.schemas import COMPLAINT_FIELDS, INVESTIGATION_FIELDS, RECALL_FIELDS

DATASETS = {
    "recall": ("RCL", len(RECALL_FIELDS), False, ["TXT", "TSV"]),
    "complaint": ("CMPL", len(COMPLAINT_FIELDS), True, ["TXT", "TSV"]),
    "investigation": ("INV", len(INVESTIGATION_FIELDS), True, ["TXT", "TSV", "CSV"]),
}
FIELD_NAMES = {"recall": RECALL_FIELDS, "complaint": COMPLAINT_FIELDS, "investigation": INVESTIGATION_FIELDS}


def member_dataset(member):
    up = F.upper(member)
    ext = F.regexp_extract(up, "\\.([A-Z0-9]+)$", 1)
    expr = None
    for name, (token, _, _, exts) in DATASETS.items():
        cond = up.contains(token) & ext.isin(exts)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _bad_quote(f):
    wrapped = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2) & \
        ~F.substring(f, 2, F.greatest(F.length(f) - 2, F.lit(0))).contains('"')
    return f.contains('"') & ~wrapped


def parse_members(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(parsed rows, rejected lines, parse mode per member)."""
    d = lines.withColumn("dataset", member_dataset(F.col("member"))).filter(F.col("dataset").isNotNull())
    d = d.withColumn("line", F.regexp_replace("line", "\r$", "")).filter(F.col("line") != "")
    d = d.withColumn("raw", F.split("line", "\t", -1))
    modes = (d.groupBy("archive", "member", "dataset")
             .agg(F.max(F.exists("raw", _bad_quote).cast("int")).alias("literal"), F.count(F.lit(1)).alias("lines"))
             .select("archive", "member", "dataset", (F.col("literal") == 0).alias("quoted"), "lines"))
    d = d.join(modes.select("archive", "member", "quoted"), ["archive", "member"])
    unq = F.transform("raw", lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                                             F.substring(f, 2, F.length(f) - 2)).otherwise(f))
    d = d.withColumn("fields", F.when(F.col("quoted"), unq).otherwise(F.col("raw")))
    width = F.when(F.col("dataset") == "recall", len(RECALL_FIELDS)) \
        .when(F.col("dataset") == "complaint", len(COMPLAINT_FIELDS)).otherwise(len(INVESTIGATION_FIELDS))
    strict = F.col("dataset") != "recall"
    too_long = strict & (F.size("fields") > width)
    rejected = d.filter(too_long).select("archive", "member", "line_no", "dataset",
                                         F.format_string("%d fields, expected %d", F.size("fields"), width).alias("reason"))
    pad = F.array_repeat(F.lit(None).cast("string"), F.greatest(width - F.size("fields"), F.lit(0)))
    rows = d.filter(~too_long).select("archive", "member", F.col("line_no").cast("long"), "dataset", "quoted",
                                      F.concat("fields", pad).alias("fields"))
    return rows, rejected, modes


def parse_flat_lines(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Parsed records of every recall, complaint and investigation member; errors if none match."""
    rows, rejected, modes = parse_members(lines)
    if modes.limit(1).count() == 0:
        raise ValueError("no archive member matches a recall, complaint or investigation file name")
    if out_dir:
        rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected_lines")
        modes.write.mode("overwrite").parquet(f"{out_dir}/member_modes")
    return rows


def records(rows: DataFrame, dataset: str) -> DataFrame:
    """Named string columns for one dataset; all that follows a recall's named fields is in ``extra_fields``."""
    names = FIELD_NAMES[dataset]
    d = rows.filter(F.col("dataset") == dataset)
    cols = [F.get("fields", i).alias(n) for i, n in enumerate(names)]
    if dataset == "recall":
        cols.append(F.slice("fields", len(names) + 1, F.greatest(F.size("fields") - len(names), F.lit(0))).alias("extra_fields"))
    return d.select(*cols, F.col("member").alias("source_file"))
