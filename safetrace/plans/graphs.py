"""Graph construction jobs over the cleaned datasets.

Every builder returns an element table (see ``safetrace.operators.graph``).
Node and edge sets are produced with ``distinct``; no builder collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.functions.hierarchy import compact_levels, deepest_level, level_columns
from safetrace.functions.parse import parse_year
from safetrace.functions.text import norm_key
from safetrace.operators import graph as G
from safetrace.plans import investigations as inv
from safetrace.plans import recalls as rc
from safetrace.sources.reports import save_report
from safetrace.sources.tables import read_table

LEVELS = [f"comp_l{i}" for i in range(1, 6)]


def recall_elements(valid: DataFrame) -> DataFrame:
    """Recall, Make, Model and mentioned Component nodes with OF_MAKE, OF_MODEL and MENTIONS."""
    r = G.recall_id(F.col("campaign_no"))
    leaf = deepest_level(LEVELS)
    return G.union_elements([
        G.nodes(valid, r, "Recall", F.col("campaign_no")),
        G.nodes(valid, G.make_id(F.col("make")), "Make", F.col("make")),
        G.nodes(valid, G.model_id(F.col("make"), F.col("model")), "Model", F.col("model")),
        G.nodes(valid.filter(leaf.isNotNull()), G.component_id(leaf), "Component", leaf),
        G.edges(valid, r, "OF_MAKE", G.make_id(F.col("make"))),
        G.edges(valid, r, "OF_MODEL", G.model_id(F.col("make"), F.col("model"))),
        G.edges(valid.filter(leaf.isNotNull()), r, "MENTIONS", G.component_id(leaf)),
    ])


# Reference SQL: recall graph elements from valid campaigns.
RECALL_GRAPH_SQL = f"""
WITH v AS (SELECT *, coalesce(comp_l5, comp_l4, comp_l3, comp_l2, comp_l1) AS leaf FROM ({rc.INGEST_RECALLS_SQL}))
SELECT DISTINCT * FROM (
  SELECT 'node' AS kind, 'R:' || campaign_no AS id, 'Recall' AS label, NULL::VARCHAR AS src, NULL::VARCHAR AS dst,
         campaign_no AS name FROM v
  UNION ALL SELECT 'node', 'M:' || make, 'Make', NULL, NULL, make FROM v
  UNION ALL SELECT 'node', 'D:' || make || '|' || model, 'Model', NULL, NULL, model FROM v
  UNION ALL SELECT 'node', 'X:' || leaf, 'Component', NULL, NULL, leaf FROM v WHERE leaf IS NOT NULL
  UNION ALL SELECT 'edge', NULL, 'OF_MAKE', 'R:' || campaign_no, 'M:' || make, NULL FROM v
  UNION ALL SELECT 'edge', NULL, 'OF_MODEL', 'R:' || campaign_no, 'D:' || make || '|' || model, NULL FROM v
  UNION ALL SELECT 'edge', NULL, 'MENTIONS', 'R:' || campaign_no, 'X:' || leaf, NULL FROM v WHERE leaf IS NOT NULL)"""


def recall_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    g = recall_elements(rc.valid_recalls(spark, tables_dir))
    if out_dir:
        write_graph(g, out_dir)
    return g


def write_graph(g: DataFrame, out_dir: str) -> None:
    """Write node and edge tables of an element table."""
    G.node_table(g).write.mode("overwrite").parquet(f"{out_dir}/nodes")
    G.edge_table(g).write.mode("overwrite").parquet(f"{out_dir}/edges")


def hierarchy_elements(levels: DataFrame) -> DataFrame:
    """Component nodes per distinct segment and SUB_OF from each level to the nearest one above."""
    cols = [F.col(c) for c in LEVELS]
    pairs = []
    for i in range(1, len(LEVELS)):
        parent = F.coalesce(*reversed(cols[:i]))
        pairs.append(F.struct(cols[i].alias("child"), parent.alias("parent")))
    segs = levels.select(F.explode(F.array(*cols)).alias("seg")).filter(F.col("seg").isNotNull())
    subs = (levels.select(F.inline(F.array(*pairs)))
            .filter(F.col("child").isNotNull() & F.col("parent").isNotNull()))
    return G.union_elements([
        G.nodes(segs, G.component_id(F.col("seg")), "Component", F.col("seg")),
        G.edges(subs, G.component_id(F.col("child")), "SUB_OF", G.component_id(F.col("parent"))),
    ])


def component_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (rc.valid_recalls(spark, tables_dir).select(*LEVELS)
            .unionByName(inv.valid_investigations(spark, tables_dir).select(*LEVELS)))


# Reference SQL: component segment nodes and SUB_OF edges to the nearest non-null level above.
COMPONENT_HIERARCHY_SQL = f"""
WITH l AS (SELECT comp_l1 AS l1, comp_l2 AS l2, comp_l3 AS l3, comp_l4 AS l4, comp_l5 AS l5
           FROM ({rc.INGEST_RECALLS_SQL})
           UNION ALL
           SELECT comp_l1, comp_l2, comp_l3, comp_l4, comp_l5 FROM ({inv.INGEST_INVESTIGATIONS_SQL})),
s AS (SELECT unnest([l1, l2, l3, l4, l5]) AS seg FROM l),
e AS (SELECT l2 AS child, l1 AS parent FROM l
      UNION ALL SELECT l3, coalesce(l2, l1) FROM l
      UNION ALL SELECT l4, coalesce(l3, l2, l1) FROM l
      UNION ALL SELECT l5, coalesce(l4, l3, l2, l1) FROM l)
SELECT DISTINCT * FROM (
  SELECT 'node' AS kind, 'X:' || seg AS id, 'Component' AS label, NULL::VARCHAR AS src, NULL::VARCHAR AS dst,
         seg AS name FROM s WHERE seg IS NOT NULL
  UNION ALL SELECT 'edge', NULL, 'SUB_OF', 'X:' || child, 'X:' || parent, NULL FROM e
  WHERE child IS NOT NULL AND parent IS NOT NULL)"""


def component_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy_elements(component_levels(spark, tables_dir))


INVESTIGATION_PROPS = ["open_date", "close_date", "subject", "summary", "year", "component"]


def investigation_nodes(valid_inv: DataFrame) -> DataFrame:
    """One row per action with the properties of its greatest row."""
    order = F.struct("open_date", "close_date", "year", "component", "summary", "subject")
    best = valid_inv.groupBy("action_no").agg(F.max(F.struct(order.alias("o"),
                                                             F.struct(*INVESTIGATION_PROPS).alias("p"))).alias("b"))
    return best.select("action_no", "b.p.*")


def investigation_elements(valid_inv: DataFrame) -> DataFrame:
    i = G.investigation_id(F.col("action_no"))
    leaf = deepest_level(LEVELS)
    mk = valid_inv.filter(F.col("make").isNotNull())
    md = mk.filter(F.col("model").isNotNull())
    lf = valid_inv.filter(leaf.isNotNull())
    return G.union_elements([
        G.nodes(valid_inv, i, "Investigation", F.col("action_no")),
        G.nodes(mk, G.make_id(F.col("make")), "Make", F.col("make")),
        G.nodes(md, G.model_id(F.col("make"), F.col("model")), "Model", F.col("model")),
        G.nodes(lf, G.component_id(leaf), "Component", leaf),
        G.edges(mk, i, "OF_MAKE", G.make_id(F.col("make"))),
        G.edges(md, i, "OF_MODEL", G.model_id(F.col("make"), F.col("model"))),
        G.edges(lf, i, "MENTIONS", G.component_id(leaf)),
    ])


# Reference SQL: investigation graph elements accumulated over all valid rows.
INVESTIGATION_GRAPH_SQL = f"""
WITH v AS (SELECT *, coalesce(comp_l5, comp_l4, comp_l3, comp_l2, comp_l1) AS leaf FROM ({inv.INGEST_INVESTIGATIONS_SQL}))
SELECT DISTINCT * FROM (
  SELECT 'node' AS kind, 'I:' || action_no AS id, 'Investigation' AS label, NULL::VARCHAR AS src, NULL::VARCHAR AS dst,
         action_no AS name FROM v
  UNION ALL SELECT 'node', 'M:' || make, 'Make', NULL, NULL, make FROM v WHERE make IS NOT NULL
  UNION ALL SELECT 'node', 'D:' || make || '|' || model, 'Model', NULL, NULL, model FROM v WHERE make IS NOT NULL AND model IS NOT NULL
  UNION ALL SELECT 'node', 'X:' || leaf, 'Component', NULL, NULL, leaf FROM v WHERE leaf IS NOT NULL
  UNION ALL SELECT 'edge', NULL, 'OF_MAKE', 'I:' || action_no, 'M:' || make, NULL FROM v WHERE make IS NOT NULL
  UNION ALL SELECT 'edge', NULL, 'OF_MODEL', 'I:' || action_no, 'D:' || make || '|' || model, NULL FROM v WHERE make IS NOT NULL AND model IS NOT NULL
  UNION ALL SELECT 'edge', NULL, 'MENTIONS', 'I:' || action_no, 'X:' || leaf, NULL FROM v WHERE leaf IS NOT NULL)"""


def investigation_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigation_elements(inv.valid_investigations(spark, tables_dir))


def relates_to(valid_inv: DataFrame, valid_rec: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(RELATES_TO edges to existing campaigns, distinct dangling references)."""
    refs = (valid_inv.filter(F.col("campaign_no").isNotNull())
            .select("action_no", "campaign_no").distinct())
    known = valid_rec.select("campaign_no")
    linked = refs.join(known, "campaign_no", "left_semi")
    dangling = refs.join(known, "campaign_no", "left_anti")
    edges = linked.select(G.investigation_id(F.col("action_no")).alias("src"),
                          G.recall_id(F.col("campaign_no")).alias("dst"),
                          F.lit("RELATES_TO").alias("type"))
    return edges, dangling


# Reference SQL: RELATES_TO edges from valid investigation rows to existing valid campaigns.
LINK_INVESTIGATIONS_SQL = f"""
WITH i AS ({inv.INGEST_INVESTIGATIONS_SQL}), r AS ({rc.INGEST_RECALLS_SQL})
SELECT DISTINCT 'I:' || i.action_no AS src, 'R:' || i.campaign_no AS dst, 'RELATES_TO' AS type
FROM i JOIN r ON i.campaign_no = r.campaign_no"""


def link_investigations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RELATES_TO edges; the number of references to unknown campaigns is saved as the report ``link_investigations``."""
    edges, dangling = relates_to(inv.valid_investigations(spark, tables_dir), rc.valid_recalls(spark, tables_dir))
    save_report(dangling.agg(F.count(F.lit(1)).alias("dangling_references")), "link_investigations")
    return edges


def cohort_rows(raw: DataFrame, full_path: bool = False) -> DataFrame:
    """Normalized (campaign, make, model, year, concerned component) per raw recall row."""
    levels = compact_levels("COMPNAME")
    rows = raw.select(
        norm_key("CAMPNO").alias("campaign_no"), norm_key("MAKETXT").alias("make"),
        norm_key("MODELTXT").alias("model"), parse_year("YEARTXT", rc.RECALL_YEAR_FLOOR).alias("year"),
        (norm_key("COMPNAME") if full_path else F.get(levels, 0)).alias("comp"))
    return rows.dropna(subset=["campaign_no", "make", "model", "year"])


def vehicle_id(make, model, year):
    return F.concat(F.lit("V:"), F.concat_ws("|", make, model, year.cast("string")))


def cohort_elements(rows: DataFrame) -> DataFrame:
    v = vehicle_id(F.col("make"), F.col("model"), F.col("year"))
    vname = F.concat_ws("|", "make", "model", F.col("year").cast("string"))
    r = G.recall_id(F.col("campaign_no"))
    withc = rows.filter(F.col("comp").isNotNull())
    return G.union_elements([
        G.nodes(rows, v, "Vehicle", vname),
        G.nodes(rows, r, "Recall", F.col("campaign_no")),
        G.nodes(withc, G.component_id(F.col("comp")), "Component", F.col("comp")),
        G.edges(rows, v, "AFFECTED_BY", r),
        G.edges(withc, r, "CONCERNS", G.component_id(F.col("comp"))),
    ])


# Reference SQL: vehicle cohort graph elements (first component level) over all raw rows.
COHORT_GRAPH_SQL = f"""
WITH r AS (SELECT campaign_no, make || '|' || model || '|' || CAST(year AS VARCHAR) AS v, lv[1] AS comp
           FROM ({rc._RECALL_ROWS_SQL})
           WHERE campaign_no IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL)
SELECT DISTINCT * FROM (
  SELECT 'node' AS kind, 'V:' || v AS id, 'Vehicle' AS label, NULL::VARCHAR AS src, NULL::VARCHAR AS dst, v AS name FROM r
  UNION ALL SELECT 'node', 'R:' || campaign_no, 'Recall', NULL, NULL, campaign_no FROM r
  UNION ALL SELECT 'node', 'X:' || comp, 'Component', NULL, NULL, comp FROM r WHERE comp IS NOT NULL
  UNION ALL SELECT 'edge', NULL, 'AFFECTED_BY', 'V:' || v, 'R:' || campaign_no, NULL FROM r
  UNION ALL SELECT 'edge', NULL, 'CONCERNS', 'R:' || campaign_no, 'X:' || comp, NULL FROM r WHERE comp IS NOT NULL)"""


def cohort_graph(spark: SparkSession, tables_dir: str, full_path: bool = False) -> DataFrame:
    """Vehicle -AFFECTED_BY-> Recall -CONCERNS-> Component over all raw recall rows."""
    return cohort_elements(cohort_rows(rc.load_raw_recalls(spark, tables_dir), full_path))


# Reference SQL: undirected SIMILAR_TO pairs at tolerance 1.
SIMILAR_RECALLS_SQL = f"""
WITH v AS ({rc.INGEST_RECALLS_SQL}),
p AS (SELECT a.campaign_no AS a, b.campaign_no AS b,
             CASE WHEN a.make IS NOT NULL AND a.model IS NOT NULL AND a.make = b.make AND a.model = b.model
                  THEN 0 ELSE 1 END AS pri
      FROM v a JOIN v b ON a.campaign_no < b.campaign_no AND abs(a.year - b.year) <= 1
       AND ((a.make = b.make AND a.model = b.model) OR a.component = b.component))
SELECT a, b, CASE WHEN min(pri) = 0 THEN 'make_model' ELSE 'component' END AS reason FROM p GROUP BY a, b"""


def similar_pairs(valid: DataFrame, tolerance: int = 1) -> DataFrame:
    """Unordered campaign pairs within ``tolerance`` model years sharing make+model or component.

    Each side is an equi-join on the key and a shifted year, so no pair
    enumeration beyond the matching keys (and no nested loop) is planned.
    """
    base = valid.filter(F.col("year").isNotNull()).select("campaign_no", "make", "model", "year", "component")

    def band(keys: list[str], priority: int) -> DataFrame:
        left = base.dropna(subset=keys).select(F.col("campaign_no").alias("a"), *keys, "year")
        right = (base.dropna(subset=keys)
                 .select(F.col("campaign_no").alias("b"), *keys,
                         F.explode(F.sequence(F.col("year") - tolerance, F.col("year") + tolerance)).alias("year")))
        return (left.join(right, keys + ["year"]).filter(F.col("a") < F.col("b"))
                .select("a", "b", F.lit(priority).alias("p")))

    both = band(["make", "model"], 0).unionByName(band(["component"], 1))
    return (both.groupBy("a", "b").agg(F.min("p").alias("p"))
            .select("a", "b", F.when(F.col("p") == 0, "make_model").otherwise("component").alias("reason")))


def similar_recalls(spark: SparkSession, tables_dir: str, tolerance: int = 1,
                    out_path: str | None = None) -> DataFrame:
    pairs = similar_pairs(rc.valid_recalls(spark, tables_dir), tolerance)
    if out_path:
        pairs.write.mode("overwrite").parquet(out_path)
    return pairs


def similar_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(G.recall_id(F.col("a")).alias("src"), F.lit("SIMILAR_TO").alias("type"),
                        G.recall_id(F.col("b")).alias("dst"))


def complaint_elements(reps: DataFrame, split_path: bool = False) -> DataFrame:
    """Complaint representative nodes ('C:' point id) with make, model and component edges."""
    from safetrace.functions.text import clean_str
    up = lambda c: clean_str(F.upper(F.col(c)))
    r = reps.select(F.concat(F.lit("C:"), F.col("point_id")).alias("cid"), F.col("doc_id"),
                    up("make").alias("make"), up("model").alias("model"), up("component").alias("component"))
    comp = F.substring_index(F.col("component"), ":", -1) if split_path else F.col("component")
    r = r.withColumn("xname", comp)
    mk = r.filter(F.col("make").isNotNull())
    md = mk.filter(F.col("model").isNotNull())
    cx = r.filter(F.col("xname").isNotNull())
    c = F.col("cid")
    return G.union_elements([
        G.nodes(r, c, "Complaint", F.col("doc_id")),
        G.nodes(mk, G.make_id(F.col("make")), "Make", F.col("make")),
        G.nodes(md, G.model_id(F.col("make"), F.col("model")), "Model", F.col("model")),
        G.nodes(cx, G.component_id(F.col("xname")), "Component", F.col("xname")),
        G.edges(mk, c, "OF_MAKE", G.make_id(F.col("make"))),
        G.edges(md, c, "OF_MODEL", G.model_id(F.col("make"), F.col("model"))),
        G.edges(cx, c, "MENTIONS", G.component_id(F.col("xname"))),
    ])


def complaint_representative_rows(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """k-means representatives with their passage payload and stable point id."""
    from safetrace.plans import vectors as pvx
    reps = pvx.kmeans_representatives(spark, tables_dir, k).select("vec_id")
    pv = pvx.passages(spark, tables_dir, "complaint").select("vec_id", "doc_id", "make", "model", "component",
                                                             "shard_idx", "row_in_shard")
    return pvx.point_ids(pv.join(reps, "vec_id", "left_semi"))


def complaint_graph(spark: SparkSession, tables_dir: str, k: int = 20, split_path: bool = False) -> DataFrame:
    return complaint_elements(complaint_representative_rows(spark, tables_dir, k), split_path)
