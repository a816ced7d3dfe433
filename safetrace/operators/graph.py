"""Property graphs as element tables.

A graph is one DataFrame of elements ``(kind, id, label, src, dst, name)``:
nodes carry ``id``, ``label`` and ``name``; edges carry the edge type in
``label`` and their endpoints in ``src`` and ``dst``. Set semantics come from
``distinct``, which Spark runs as a partial hash aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ELEMENT_COLUMNS = ["kind", "id", "label", "src", "dst", "name"]


def _null() -> Column:
    return F.lit(None).cast("string")


def nodes(df: DataFrame, id_: Column, label: str, name: Column) -> DataFrame:
    return df.select(F.lit("node").alias("kind"), id_.alias("id"), F.lit(label).alias("label"),
                     _null().alias("src"), _null().alias("dst"), name.alias("name"))


def edges(df: DataFrame, src: Column, etype: str, dst: Column) -> DataFrame:
    return df.select(F.lit("edge").alias("kind"), _null().alias("id"), F.lit(etype).alias("label"),
                     src.alias("src"), dst.alias("dst"), _null().alias("name"))


def union_elements(parts: list[DataFrame]) -> DataFrame:
    """Distinct union of element tables, dropping nodes and edges with a null key."""
    allp = reduce(lambda a, b: a.unionByName(b), parts)
    ok = ((F.col("kind") == "node") & F.col("id").isNotNull()) | \
         ((F.col("kind") == "edge") & F.col("src").isNotNull() & F.col("dst").isNotNull())
    return allp.filter(ok).distinct()


def node_table(g: DataFrame) -> DataFrame:
    return g.filter(F.col("kind") == "node").select("id", "label", "name")


def edge_table(g: DataFrame) -> DataFrame:
    return g.filter(F.col("kind") == "edge").select("src", F.col("label").alias("type"), "dst")


def recall_id(c: Column) -> Column:
    return F.concat(F.lit("R:"), c)


def investigation_id(c: Column) -> Column:
    return F.concat(F.lit("I:"), c)


def make_id(c: Column) -> Column:
    return F.concat(F.lit("M:"), c)


def model_id(make: Column, model: Column) -> Column:
    return F.concat(F.lit("D:"), make, F.lit("|"), model)


def component_id(c: Column) -> Column:
    return F.concat(F.lit("X:"), c)


def undirected(e: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Edges as distinct unordered pairs (a < b), self loops dropped."""
    return (e.filter(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
