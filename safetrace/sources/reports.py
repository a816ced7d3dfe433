"""Small tables in which jobs report on their work, beside the rows that they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from safetrace.session import checkpoint_root
from safetrace.sources.versioned import read_latest, write_next


def save_report(report: DataFrame, job: str) -> None:
    """Keep ``report`` as the latest one of ``job`` in the shared work folder."""
    write_next(report.coalesce(1), f"{checkpoint_root(report.sparkSession)}/safetrace/reports/{job}")


def read_report(spark: SparkSession, job: str) -> DataFrame | None:
    """The latest report of ``job``, or None if it never ran."""
    return read_latest(spark, f"{checkpoint_root(spark)}/safetrace/reports/{job}")
