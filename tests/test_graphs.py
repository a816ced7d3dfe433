import re

import pytest
from pyspark.sql import functions as F

from safetrace.operators import graph as G
from safetrace.operators import louvain as louvain_module
from safetrace.operators.louvain import louvain, partition_modularity
from safetrace.plans import graph_queries
from safetrace.plans.graph_maint import merge_graphs
from safetrace.plans.graphs import hierarchy_elements, relates_to, similar_pairs
from safetrace.session import stored

LEVELS = "comp_l1 string, comp_l2 string, comp_l3 string, comp_l4 string, comp_l5 string"


def test_hierarchy_cycle_gives_two_edges(spark):
    lv = spark.createDataFrame([("A", "B", None, None, None), ("B", "A", None, None, None),
                                ("A", None, "C", None, None)], LEVELS)
    e = {(r["src"], r["dst"]) for r in G.edge_table(hierarchy_elements(lv)).collect()}
    assert e == {("X:B", "X:A"), ("X:A", "X:B"), ("X:C", "X:A")}


def test_unknown_campaign_makes_no_edge(spark):
    inv = spark.createDataFrame([("I1", "C1"), ("I2", "C9"), ("I3", None)], "action_no string, campaign_no string")
    rec = spark.createDataFrame([("C1",)], "campaign_no string")
    edges, dangling = relates_to(inv, rec)
    assert [(r["src"], r["dst"]) for r in edges.collect()] == [("I:I1", "R:C1")]
    assert dangling.count() == 1


def test_similar_pairs_year_band(spark):
    rows = [("C1", "M", "X", 2019, "P1"), ("C2", "M", "X", 2020, "P2"), ("C3", "M", "X", 2021, "P3"),
            ("C4", "M", "X", None, "P4"), ("C5", "N", "Y", 2020, "P2")]
    valid = spark.createDataFrame(rows, "campaign_no string, make string, model string, year int, component string")
    got = {(r["a"], r["b"]): r["reason"] for r in similar_pairs(valid, 1).collect()}
    assert got == {("C1", "C2"): "make_model", ("C2", "C3"): "make_model", ("C2", "C5"): "component"}


def test_louvain_two_triangles(spark):
    e = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c"), ("d", "e"), ("e", "f"), ("d", "f"), ("c", "d")],
                              "src string, dst string")
    comm = louvain(e)
    groups = {}
    for r in comm.collect():
        groups.setdefault(r["community"], set()).add(r["node_id"])
    assert sorted(map(sorted, groups.values())) == [["a", "b", "c"], ["d", "e", "f"]]
    assert partition_modularity(e, comm) == pytest.approx(5 / 14)


def test_louvain_rounds_keep_true_table_sizes(spark, capsys):
    e = spark.createDataFrame([(f"n{i}", f"n{i + 1}") for i in range(6)], "src string, dst string")
    comm = louvain(e)
    capsys.readouterr()
    comm.explain("cost")
    sizes = re.findall(r"sizeInBytes=(\S+) (\w+)", capsys.readouterr().out)
    assert sizes and all(float(n) < 10_000 and unit in ("B", "KiB") for n, unit in sizes)


def test_louvain_rounds_take_few_jobs(spark, monkeypatch):
    """Each job leaves its plan and metrics in the memory of Spark's driver."""
    tables = []
    monkeypatch.setattr(louvain_module, "stored", lambda df, purpose: tables.append(purpose) or stored(df, purpose))
    e = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c"), ("d", "e"), ("e", "f"), ("d", "f"), ("c", "d")],
                              "src string, dst string")
    spark.sparkContext.setJobGroup("rounds", "rounds of community detection")
    louvain(e)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("rounds")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) <= 9 * len(tables)


def test_communities_and_their_edges_come_from_one_graph(spark, monkeypatch):
    """Building the graph again for each use leaves large plans in the memory of Spark's driver."""
    edges = [("a", "b"), ("b", "c"), ("a", "c"), ("a", "g"), ("b", "g"), ("d", "e"), ("e", "f"), ("d", "f"), ("c", "d")]
    rows = [("node", n, "Vehicle", None, None, None) for n in "abcdefg"] + [("edge", None, "CONCERNS", a, b, None) for a, b in edges]
    built = []

    def build(spark, tables_dir):
        built.append(tables_dir)
        return spark.createDataFrame(rows, "kind string, id string, label string, src string, dst string, name string")
    monkeypatch.setattr(graph_queries.gb, "cohort_graph", build)
    got = graph_queries.community_subgraph(spark, "made up").collect()
    assert sorted((r.src, r.dst) for r in got) == sorted(edges[:5]) and {r.n_edges for r in got} == {5}
    assert len(built) == 1


def _g(spark, rows):
    return spark.createDataFrame(rows, "kind string, id string, label string, src string, dst string, "
                                       "recall_date date, subject string")


def test_upsert_policies_and_idempotence(spark):
    base = _g(spark, [("node", "R:1", "Recall", None, None, None, "old"), ("node", "R:2", "Recall", None, None, None, "b"),
                      ("edge", None, "OF_MAKE", "R:1", "M:A", None, None)])
    delta = _g(spark, [("node", "R:1", "Recall", None, None, None, None), ("edge", None, "OF_MAKE", "R:1", "M:A", None, None),
                       ("edge", None, "OF_MAKE", "R:3", "M:A", None, None)])
    sub = lambda g: {r["id"]: r["subject"] for r in g.filter(F.col("kind") == "node").collect()}
    assert sub(merge_graphs(base, delta, "overwrite"))["R:1"] is None
    assert sub(merge_graphs(base, delta, "prefer_new"))["R:1"] == "old"
    assert sub(merge_graphs(base, delta, "keep_old"))["R:1"] == "old"
    once = merge_graphs(base, delta)
    twice = merge_graphs(once, delta)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.filter(F.col("kind") == "edge").count() == 2
