"""Graph maintenance: idempotent upserts and duplicate-node merging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.functions.text import norm_plain, strip_ws
from safetrace.operators import graph as G
from safetrace.operators.ranking import top_k
from safetrace.plans import graphs as gb
from safetrace.plans import recalls as rc
from safetrace.plans import vectors as pvx
from safetrace.sources.tables import read_table
from safetrace.sources.versioned import write_next

NODE_PROPS = ["recall_date", "subject"]
POLICIES = ("overwrite", "prefer_new", "keep_old")


def recall_property_graph(valid: DataFrame) -> DataFrame:
    """recall_graph elements with recall_date and subject on Recall nodes."""
    g = gb.recall_elements(valid).drop("name")
    props = valid.select(G.recall_id(F.col("campaign_no")).alias("id"), *NODE_PROPS)
    return g.join(props, "id", "left").select("kind", "id", "label", "src", "dst", *NODE_PROPS)


def merge_graphs(base: DataFrame, delta: DataFrame, policy: str = "overwrite", props: list[str] = NODE_PROPS) -> DataFrame:
    """Nodes merged by id under a property policy; edges as a distinct union. Applying twice is a no-op."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    bn = base.filter(F.col("kind") == "node").select("id", F.col("label").alias("bl"), *[F.col(p).alias(f"b_{p}") for p in props])
    dn = delta.filter(F.col("kind") == "node").select("id", F.col("label").alias("dl"), *[F.col(p).alias(f"d_{p}") for p in props])
    j = bn.join(dn, "id", "full_outer")
    in_delta = F.col("dl").isNotNull()
    cols = []
    for p in props:
        b, d = F.col(f"b_{p}"), F.col(f"d_{p}")
        if policy == "overwrite":
            v = F.when(in_delta, d).otherwise(b)
        elif policy == "prefer_new":
            v = F.coalesce(d, b)
        else:
            v = F.coalesce(b, d)
        cols.append(v.alias(p))
    nodes = j.select(F.lit("node").alias("kind"), "id", F.coalesce("dl", "bl").alias("label"),
                     F.lit(None).cast("string").alias("src"), F.lit(None).cast("string").alias("dst"), *cols)
    edges = base.filter(F.col("kind") == "edge").unionByName(delta.filter(F.col("kind") == "edge")).distinct()
    return nodes.unionByName(edges)


def upsert_graph(spark: SparkSession, tables_dir: str, policy: str = "overwrite",
                 held_back_file: str = "FLAT_RCL_2025.txt", store_root: str | None = None) -> DataFrame:
    """Recall graph of all rows but one delivery file, then the full graph applied as a delta."""
    raw = rc.load_raw_recalls(spark, tables_dir)
    base = recall_property_graph(rc.prepare_recalls(raw.filter(F.col("source_file") != held_back_file))[0])
    delta = recall_property_graph(rc.prepare_recalls(raw)[0])
    merged = merge_graphs(base, delta, policy)
    if store_root:
        write_next(merged, store_root)
    return merged


# ----------------------------------------------------------------------------- duplicates

def named_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(owner, make, model): the vehicles of recalls, investigations and complaint passages under the names delivered.

    A blank make or model is null, and so is an investigation's if its cleaned form is.
    """
    chosen = rc.finish_campaigns(rc.choose_campaign_rows(rc.normalized_recalls(rc.load_raw_recalls(spark, tables_dir))))
    recalls = chosen.join(rc.valid_recalls(spark, tables_dir).select("campaign_no"), "campaign_no", "left_semi").select(
        G.recall_id(F.col("campaign_no")).alias("owner"), F.col("raw_make").alias("make"), F.col("raw_model").alias("model"))
    known = lambda c: F.when(norm_plain(c).isNotNull(), F.col(c))
    investigations = (read_table(spark, tables_dir, "investigation_records", ["ACTION_NUMBER", "COMPNAME", "MAKE", "MODEL"])
                      .filter(norm_plain("ACTION_NUMBER").isNotNull() & norm_plain("COMPNAME").isNotNull())
                      .select(G.investigation_id(norm_plain("ACTION_NUMBER")).alias("owner"), known("MAKE").alias("make"), known("MODEL").alias("model")))
    complaints = pvx.point_ids(pvx.passages(spark, tables_dir, "complaint").select("shard_idx", "row_in_shard", "make", "model")).select(
        F.concat(F.lit("C:"), "point_id").alias("owner"), "make", "model")
    rows = reduce(DataFrame.unionByName, [recalls, investigations, complaints])
    filled = lambda c: F.when(strip_ws(c) != "", F.col(c)).alias(c)
    return rows.select("owner", filled("make"), filled("model")).filter("make IS NOT NULL")


def duplicate_groups(vehicles: DataFrame) -> DataFrame:
    """(label, norm_name, nodes, node_ids): makes and models whose names agree once trimmed and upper-cased."""
    norm = lambda c: F.upper(strip_ws(c))
    names = vehicles.select("make", "model").distinct()
    makes = names.select(F.lit("Make").alias("label"), norm("make").alias("norm_name"), G.make_id(F.col("make")).alias("id"))
    models = names.filter("model IS NOT NULL").select(F.lit("Model").alias("label"), F.concat_ws("|", norm("make"), norm("model")).alias("norm_name"),
                                                      G.model_id(F.col("make"), F.col("model")).alias("id"))
    return (makes.union(models).distinct().groupBy("label", "norm_name")
            .agg(F.count(F.lit(1)).alias("nodes"), F.array_sort(F.collect_list("id")).alias("node_ids")).filter("nodes > 1"))


def duplicate_nodes(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` largest groups of make and model nodes that differ only in case or outer white space."""
    groups = duplicate_groups(named_vehicles(spark, tables_dir))
    return top_k(groups, k, [F.col("nodes").desc(), F.col("label"), F.col("norm_name")]).select("label", "norm_name", "nodes", "node_ids")


def merged_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct edges (src, type, dst) in which the least id of each group stands for all of it."""
    kept = groups.select(F.explode("node_ids").alias("id"), F.col("node_ids")[0].alias("kept"))
    for end in ("src", "dst"):
        edges = edges.join(kept.withColumnRenamed("id", end), end, "left").withColumn(end, F.coalesce("kept", end)).drop("kept")
    return edges.select("src", "type", "dst").distinct()


def merge_duplicate_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edges of recalls, investigations and complaint passages after duplicate makes and models are merged."""
    vehicles = named_vehicles(spark, tables_dir)
    passages = pvx.point_ids(pvx.passages(spark, tables_dir, "complaint"))
    mentions = [G.edge_table(g).filter("type = 'MENTIONS'") for g in (gb.recall_graph(spark, tables_dir), gb.investigation_graph(spark, tables_dir),
                                                                      gb.complaint_elements(passages))]
    edges = [vehicles.select(F.col("owner").alias("src"), F.lit("OF_MAKE").alias("type"), G.make_id(F.col("make")).alias("dst")),
             vehicles.filter("model IS NOT NULL").select(F.col("owner").alias("src"), F.lit("OF_MODEL").alias("type"),
                                                           G.model_id(F.col("make"), F.col("model")).alias("dst"))]
    return merged_edges(reduce(DataFrame.unionByName, [e.select("src", "type", "dst") for e in mentions + edges]), duplicate_groups(vehicles))
