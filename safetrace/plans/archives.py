"""Parsing newly arrived flat-file archives into positional records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from safetrace.sources.flat_archives import parse_flat_lines
from safetrace.sources.tables import read_table


def parse_flat_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return parse_flat_lines(read_table(spark, tables_dir, "flat_lines"), out_dir)
