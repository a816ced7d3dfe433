"""Named Parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, selecting ``columns`` so the scan prunes."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def table_files(spark: SparkSession, tables_dir: str, name: str) -> dict[str, str]:
    """The table's files, keyed by path, size and modification time; their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return {f"{r.path} {r.length} {r.modificationTime}": r.path for r in files.select("path", "length", "modificationTime").collect()}


#: Quotes are doubled inside fields, so backslashes need no care, and outer blanks belong to a field.
CSV_FORM = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_header_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header each: ISO dates and times, nulls as empty fields."""
    df.write.options(**CSV_FORM, dateFormat="yyyy-MM-dd", timestampFormat="yyyy-MM-dd'T'HH:mm:ss").csv(path)


def read_header_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", infer: bool = False, null_tokens: list[str] | None = None,
                    line_breaks: bool = False) -> DataFrame:
    """Headered CSV as text, in which empty fields are '' and ``null_tokens`` null, or with inferred types.

    Fields may hold line breaks only with ``line_breaks``, which keeps Spark from splitting files.
    """
    reader = spark.read.options(**CSV_FORM, encoding=encoding, inferSchema=infer, multiLine=line_breaks)
    df = reader.csv(path)
    if infer:
        return df
    text = {c: F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in df.columns}
    return df.select(*[(F.when(~t.isin(null_tokens), t) if null_tokens else t).alias(c) for c, t in text.items()])
