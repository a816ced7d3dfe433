"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from safetrace.plans import (complaints, evaluation, graph_queries, graphs, investigations, passages, quality,
                             recalls, search, vectors)

CASES = {
    "ingest_recalls": (recalls.INGEST_RECALLS_SQL, recalls.ingest_recalls),
    "vehicle_dimension": (recalls.VEHICLE_DIMENSION_SQL, recalls.vehicle_dimension),
    "id_crosswalk": (recalls.ID_CROSSWALK_SQL, recalls.id_crosswalk),
    "recall_counts": (graph_queries.RECALL_COUNTS_SQL, graph_queries.recall_counts),
    "complaint_scope_report": (complaints.COMPLAINT_SCOPE_REPORT_SQL, complaints.complaint_scope_report),
    "best_run_per_model": (evaluation.BEST_RUN_PER_MODEL_SQL, evaluation.best_run_per_model),
    "shard_audit": (vectors.SHARD_AUDIT_SQL, vectors.shard_audit),
    "knn_search": (search.KNN_SEARCH_SQL, search.knn_search),
    "recall_campaign_rollup": (recalls.RECALL_CAMPAIGN_ROLLUP_SQL, recalls.recall_campaign_rollup),
    "group_consistency": (recalls.GROUP_CONSISTENCY_SQL, recalls.group_consistency),
    "similar_recalls": (graphs.SIMILAR_RECALLS_SQL, graphs.similar_recalls),
    "key_audit": (quality.KEY_AUDIT_SQL, quality.key_audit),
    "ingest_investigations": (investigations.INGEST_INVESTIGATIONS_SQL, investigations.ingest_investigations),
    "recall_documents": (recalls.RECALL_DOCUMENTS_SQL, recalls.recall_documents),
    "investigation_candidates": (search.INVESTIGATION_CANDIDATES_SQL, search.investigation_candidates),
    "component_dimension": (recalls.COMPONENT_DIMENSION_SQL, recalls.component_dimension),
    "link_investigations": (graphs.LINK_INVESTIGATIONS_SQL, graphs.link_investigations),
    "classify_components": (recalls.CLASSIFY_COMPONENTS_SQL, recalls.classify_components),
    "cohort_graph": (graphs.COHORT_GRAPH_SQL, graphs.cohort_graph),
    "recall_graph": (graphs.RECALL_GRAPH_SQL, graphs.recall_graph),
    "investigation_graph": (graphs.INVESTIGATION_GRAPH_SQL, graphs.investigation_graph),
    "component_hierarchy": (graphs.COMPONENT_HIERARCHY_SQL, graphs.component_hierarchy),
    "component_children": (graph_queries.COMPONENT_CHILDREN_SQL, graph_queries.component_children),
    "investigation_corpus": (investigations.INVESTIGATION_CORPUS_SQL, investigations.investigation_corpus),
    "latest_recall_paths": (graph_queries.LATEST_RECALL_PATHS_SQL, graph_queries.latest_recall_paths),
    "filtered_neighborhood": (graph_queries.FILTERED_NEIGHBORHOOD_SQL, graph_queries.filtered_neighborhood),
    "ego_network": (graph_queries.EGO_NETWORK_SQL, graph_queries.ego_network),
    "degree_centrality": (graph_queries.DEGREE_CENTRALITY_SQL, graph_queries.degree_centrality),
    "pareto_front": (evaluation.PARETO_FRONT_SQL, evaluation.pareto_front),
    "composite_ranking": (evaluation.COMPOSITE_RANKING_SQL, evaluation.composite_ranking),
    "prune_by_degree": (graph_queries.PRUNE_BY_DEGREE_SQL, graph_queries.prune_by_degree),
    "build_qrels": (evaluation.BUILD_QRELS_SQL, evaluation.build_qrels),
    "chunk_words": (passages.CHUNK_WORDS_SQL, passages.chunk_words),
    "component_ancestry": (graph_queries.COMPONENT_ANCESTRY_SQL, graph_queries.component_ancestry),
    "ask_recalls": (search.ASK_RECALLS_SQL, search.ask_recalls),
    "hit_facets": (search.HIT_FACETS_SQL, search.hit_facets),
    "hit_timeline": (search.HIT_TIMELINE_SQL, search.hit_timeline),
    "ask_investigations": (search.ASK_INVESTIGATIONS_SQL, search.ask_investigations),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


FOLDERS = ["sf0.01", "odd"]


def duck_for(folder):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables not present")
    sql, job = CASES[name]
    expect = canon(duck_for(path).execute(sql).fetchall())
    df = job(spark, path)
    got = canon(df.collect())
    assert len(got) == len(expect)
    assert got == expect
