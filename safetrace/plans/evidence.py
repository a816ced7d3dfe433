"""Per-question evidence graphs combining similarity hits with stored graph structure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.operators import graph as G
from safetrace.plans import complaints as cp
from safetrace.plans import graphs as gb
from safetrace.plans import investigations as inv
from safetrace.plans import recalls as rc
from safetrace.plans import search as sx
from safetrace.plans import vectors as pvx
from safetrace.session import ensure_checkpoint_dir

EVIDENCE_COLUMNS = ["query_id", "kind", "id", "label", "src", "dst"]


def _hits(spark: SparkSession, tables_dir: str, source: str, k: int) -> DataFrame:
    qs = sx.questions(spark, tables_dir).withColumn("source_type", F.lit(source))
    corpus = pvx.valid_passages(spark, tables_dir, source)
    hits = sx.search(qs, corpus, k, [("source_type", "source"), ("make", "make"), ("year", "year")])
    return sx.collapse_hits(hits)


def _node(df: DataFrame, id_col, label: str) -> DataFrame:
    return df.select("query_id", F.lit("node").alias("kind"), id_col.alias("id"), F.lit(label).alias("label"),
                     F.lit(None).cast("string").alias("src"), F.lit(None).cast("string").alias("dst"))


def _edge(df: DataFrame, src, etype: str, dst) -> DataFrame:
    return df.select("query_id", F.lit("edge").alias("kind"), F.lit(None).cast("string").alias("id"),
                     F.lit(etype).alias("label"), src.alias("src"), dst.alias("dst"))


def matched_recalls(hits: DataFrame, valid_rec: DataFrame, current: DataFrame, tolerance: int) -> DataFrame:
    """(query_id, campaign_no, cmplid): recalls of the hit complaints' families with the complaints among the hits that they match."""
    among_hits = current.join(hits.select("CMPLID").distinct(), "CMPLID", "left_semi")
    pairs = sx.family_matches(sx.hit_families(hits, current), valid_rec, among_hits, tolerance).pairs()
    own = hits.withColumnRenamed("CMPLID", "cmplid")
    return pairs.join(own, ["query_id", "cmplid"], "left_semi").select("query_id", "campaign_no", "cmplid")


def evidence_subgraph(spark: SparkSession, tables_dir: str, k: int = 200, tolerance: int = 2) -> DataFrame:
    """Nodes and edges per question: hits of all three collections, their stored edges, matched
    complaints (MATCH_CR), widened recalls and candidate investigations (INV_CAND). Edges whose ends
    are not nodes of the question's graph are dropped, then isolated nodes."""
    # Each shared input feeds many branches of the graph; written once to the shared checkpoint
    # folder, it is computed once and every branch reads it back with a short lineage.
    ensure_checkpoint_dir(spark)
    valid_rec = rc.valid_recalls(spark, tables_dir).checkpoint()
    valid_inv = inv.valid_investigations(spark, tables_dir).checkpoint()
    current = cp.complaint_current(spark, tables_dir).select("CMPLID", "MAKETXT", "MODELTXT", "YEARTXT", "COMPDESC")
    rh = (_hits(spark, tables_dir, "recall", k)
          .join(valid_rec.select(F.col("campaign_no").alias("doc_id")), "doc_id", "left_semi").checkpoint())
    ih = (_hits(spark, tables_dir, "investigation", k)
          .join(valid_inv.select(F.col("action_no").alias("doc_id")).distinct(), "doc_id", "left_semi").checkpoint())
    ch = (_hits(spark, tables_dir, "complaint", k)
          .join(current.select(F.col("CMPLID").alias("doc_id")), "doc_id", "left_semi").checkpoint())
    matches = matched_recalls(ch.select("query_id", F.col("doc_id").alias("CMPLID")), valid_rec, current, tolerance).checkpoint()
    links, _ = gb.relates_to(valid_inv, valid_rec)
    rel = (links.join(ih.select("query_id", G.investigation_id(F.col("doc_id")).alias("src")), "src"))
    recalls = (rh.select("query_id", F.col("doc_id").alias("campaign_no"))
               .unionByName(rel.select("query_id", F.substr("dst", F.lit(3)).alias("campaign_no")))
               .unionByName(matches.select("query_id", "campaign_no")).distinct().checkpoint())
    # Pairs are formed within each question's graph only.
    asked_inv = valid_inv.join(ih.select("query_id", F.col("doc_id").alias("action_no")), "action_no")
    inv_cand = sx.candidate_pairs(asked_inv, valid_rec.join(recalls, "campaign_no"), ["query_id"])
    rg = G.edge_table(gb.recall_elements(valid_rec))
    ig = G.edge_table(gb.investigation_elements(valid_inv))
    rec_edges = rg.join(recalls.select("query_id", G.recall_id(F.col("campaign_no")).alias("src")), "src")
    inv_edges = ig.join(ih.select("query_id", G.investigation_id(F.col("doc_id")).alias("src")), "src")
    # Complaint nodes are keyed by record id here, as matched complaints need not have a vector.
    hit_complaints = current.join(ch.select(F.col("doc_id").alias("CMPLID")).distinct(), "CMPLID", "left_semi").select(
        F.col("CMPLID").alias("point_id"), F.col("CMPLID").alias("doc_id"), F.col("MAKETXT").alias("make"),
        F.col("MODELTXT").alias("model"), F.col("COMPDESC").alias("component"))
    com_edges = (G.edge_table(gb.complaint_elements(hit_complaints))
                 .join(ch.select("query_id", F.concat(F.lit("C:"), F.col("doc_id")).alias("src")), "src"))
    stored = reduce(DataFrame.unionByName, [e.select("query_id", "src", "type", "dst") for e in (rec_edges, inv_edges, com_edges)])
    nodes = [
        _node(recalls, G.recall_id(F.col("campaign_no")), "Recall"),
        _node(ih, G.investigation_id(F.col("doc_id")), "Investigation"),
        _node(ch, F.concat(F.lit("C:"), F.col("doc_id")), "Complaint"),
    ]
    label = F.when(F.col("type") == "OF_MAKE", "Make").when(F.col("type") == "OF_MODEL", "Model").otherwise("Component")
    nodes.append(stored.select("query_id", F.lit("node").alias("kind"), F.col("dst").alias("id"), label.alias("label"),
                                F.lit(None).cast("string").alias("src"), F.lit(None).cast("string").alias("dst")))
    edges = [
        stored.select("query_id", F.lit("edge").alias("kind"), F.lit(None).cast("string").alias("id"),
                      F.col("type").alias("label"), "src", "dst"),
        _edge(rel, F.col("src"), "RELATES_TO", F.col("dst")),
        _edge(matches, G.recall_id(F.col("campaign_no")), "MATCH_CR", F.concat(F.lit("C:"), F.col("cmplid"))),
        _edge(inv_cand, G.investigation_id(F.col("action_no")), "INV_CAND", G.recall_id(F.col("campaign_no"))),
    ]
    n = reduce(DataFrame.unionByName, nodes).distinct()
    # Every edge comes once: the parts have none in common, and each joins distinct rows.
    e = reduce(DataFrame.unionByName, edges)
    ids = n.select("query_id", "id")
    e = (e.join(ids.withColumnRenamed("id", "src"), ["query_id", "src"], "left_semi")
         .join(ids.withColumnRenamed("id", "dst"), ["query_id", "dst"], "left_semi"))
    ends = e.select("query_id", F.explode(F.array("src", "dst")).alias("id")).distinct()
    n = n.join(ends, ["query_id", "id"], "left_semi")
    return n.select(*EVIDENCE_COLUMNS).unionByName(e.select(*EVIDENCE_COLUMNS))
