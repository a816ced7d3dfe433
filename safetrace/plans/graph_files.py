"""Files from which a graph store can load recalls and investigations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.plans.investigations import valid_investigations
from safetrace.plans.recalls import valid_recalls
from safetrace.session import new_work_dir
from safetrace.sources.tables import read_header_csv, write_header_csv


def graph_load_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(dataset, id, fields): the CSV files of valid recalls and investigations as a loader reads them, every field as text.

    They are written below ``out_dir``, or a new folder of the shared work folder.
    """
    out_dir = out_dir or new_work_dir(spark, "graph_files")
    rows = []
    for dataset, df, key in (("recalls", valid_recalls(spark, tables_dir), "campaign_no"),
                             ("investigations", valid_investigations(spark, tables_dir).drop("mfr_name"), "action_no")):
        write_header_csv(df, f"{out_dir}/{dataset}")
        read = read_header_csv(spark, f"{out_dir}/{dataset}")
        fields = F.create_map(*[x for c in read.columns for x in (F.lit(c), F.col(c))])
        rows.append(read.select(F.lit(dataset).alias("dataset"), F.col(key).alias("id"), fields.alias("fields")))
    return rows[0].unionByName(rows[1])
