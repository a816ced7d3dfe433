"""Queries and analytics over the built graphs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.operators import graph as G
from safetrace.operators.ranking import top_k
from safetrace.plans import graphs as gb
from safetrace.plans import recalls as rc
from safetrace.plans.similar import SimilarRecalls
from safetrace.session import stored


# Reference SQL: top 20 components and vehicle cohorts by distinct recalls.
RECALL_COUNTS_SQL = f"""
WITH n AS ({rc._RECALL_ROWS_SQL}),
v AS (SELECT * FROM n WHERE campaign_no IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL),
c AS (SELECT 'component' AS "by", 'X:' || lv[1] AS node_id, count(DISTINCT campaign_no) AS n_recalls
      FROM v WHERE lv[1] IS NOT NULL GROUP BY 2
      UNION ALL
      SELECT 'vehicle', 'V:' || make || '|' || model || '|' || CAST(year AS VARCHAR), count(DISTINCT campaign_no)
      FROM v GROUP BY 2)
SELECT "by", node_id, n_recalls, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY "by" ORDER BY n_recalls DESC, node_id) AS rank FROM c) WHERE rank <= 20"""


def _cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gb.cohort_graph(spark, tables_dir)


def recall_count_table(cohort: DataFrame) -> DataFrame:
    """(by, node_id, n_recalls) for every Component and Vehicle node of a cohort graph."""
    e = G.edge_table(cohort)
    by_comp = (e.filter(F.col("type") == "CONCERNS")
               .groupBy(F.col("dst").alias("node_id"))
               .agg(F.count_distinct("src").alias("n_recalls"))
               .withColumn("by", F.lit("component")))
    by_veh = (e.filter(F.col("type") == "AFFECTED_BY")
              .groupBy(F.col("src").alias("node_id"))
              .agg(F.count_distinct("dst").alias("n_recalls"))
              .withColumn("by", F.lit("vehicle")))
    return by_comp.unionByName(by_veh)


def nodes_with_recall_counts(cohort: DataFrame) -> DataFrame:
    """Cohort nodes with a ``recall_count`` property on every counted node."""
    counts = recall_count_table(cohort).select(F.col("node_id").alias("id"),
                                               F.col("n_recalls").alias("recall_count"))
    return G.node_table(cohort).join(counts, "id", "left")


def recall_counts(spark: SparkSession, tables_dir: str, k: int = 20,
                  out_dir: str | None = None) -> DataFrame:
    """Top-k components and vehicle cohorts by number of distinct recalls."""
    cohort = _cohort(spark, tables_dir)
    if out_dir:
        nodes_with_recall_counts(cohort).write.mode("overwrite").parquet(f"{out_dir}/cohort_nodes")
    counts = recall_count_table(cohort)
    parts = [top_k(counts.filter(F.col("by") == by), k, [F.col("n_recalls").desc(), F.col("node_id")])
             for by in ("component", "vehicle")]
    return reduce(DataFrame.unionByName, parts).select("by", "node_id", "n_recalls",
                                                       F.col("rank").cast("int"))


def _cohort_parts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    cohort = _cohort(spark, tables_dir)
    e = G.edge_table(cohort)
    return (G.node_table(cohort), e.filter(F.col("type") == "AFFECTED_BY").select(F.col("src").alias("v"), F.col("dst").alias("r")),
            e.filter(F.col("type") == "CONCERNS").select(F.col("src").alias("r"), F.col("dst").alias("x")))


def listed_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct union of every built graph and the RELATES_TO links, all but the SIMILAR_TO pairs."""
    links = gb.link_investigations(spark, tables_dir).select(F.lit("edge").alias("kind"), F.lit(None).cast("string").alias("id"), F.col("type").alias("label"),
                                                             "src", "dst", F.lit(None).cast("string").alias("name"))
    return G.union_elements([build(spark, tables_dir) for build in (gb.recall_graph, gb.component_hierarchy, gb.investigation_graph, gb.complaint_graph,
                                                                    gb.cohort_graph)] + [links])


def graph_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes per label, and edges with their distinct targets per type; similar recalls are counted without listing their pairs."""
    target = F.when(F.col("kind") == "node", F.col("id")).otherwise(F.col("dst"))
    counts = listed_graph(spark, tables_dir).groupBy("kind", "label").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(target).alias("targets"))
    is_edge = F.col("kind") == "edge"
    counts = counts.select("kind", "label", F.when(is_edge, F.col("rows")).otherwise(F.col("targets")).alias("n"), F.when(is_edge, F.col("targets")).alias("n_targets"))
    similar = SimilarRecalls(rc.valid_recalls(spark, tables_dir)).reach().agg(
        (F.sum(F.col("similar") - 1) / 2).cast("long").alias("n"), F.count_if(F.col("least") < F.col("campaign_no")).alias("n_targets"))
    return counts.union(similar.filter("n > 0").select(F.lit("edge"), F.lit("SIMILAR_TO"), "n", "n_targets"))


def match_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, aff, con = _cohort_parts(spark, tables_dir)
    names = nodes.select("id", "name")
    rec = rc.valid_recalls(spark, tables_dir).select(G.recall_id(F.col("campaign_no")).alias("r"), "recall_date", "subject")
    vrx = (aff.join(con, "r").distinct()
           .join(names.select(F.col("id").alias("v"), F.col("name").alias("start_name")), "v")
           .join(names.select(F.col("id").alias("x"), F.col("name").alias("end_name")), "x")
           .join(rec, "r", "left")
           .select(F.lit("vehicle_recall_component").alias("kind"), F.col("v").alias("start_id"),
                   F.col("r").alias("mid_id"), F.col("x").alias("end_id"), "start_name", "end_name",
                   "recall_date", "subject"))
    cg = gb.complaint_graph(spark, tables_dir)
    cn = G.node_table(cg).select("id", "name")
    ment = G.edge_table(cg).filter(F.col("type") == "MENTIONS").select("src", "dst").distinct()
    cx = (ment.join(cn.select(F.col("id").alias("src"), F.col("name").alias("start_name")), "src")
          .join(cn.select(F.col("id").alias("dst"), F.col("name").alias("end_name")), "dst")
          .select(F.lit("complaint_component").alias("kind"), F.col("src").alias("start_id"),
                  F.lit(None).cast("string").alias("mid_id"), F.col("dst").alias("end_id"), "start_name", "end_name",
                  F.lit(None).cast("date").alias("recall_date"), F.lit(None).cast("string").alias("subject")))
    return vrx.unionByName(cx)


# Reference SQL (default make: the one with the most AFFECTED_BY edges): the k = 15 newest matches expanded.
LATEST_RECALL_PATHS_SQL = f"""
WITH c AS ({gb.COHORT_GRAPH_SQL}),
aff AS (SELECT src AS v, dst AS r, split_part(substr(src, 3), '|', 1) AS vmake FROM c
        WHERE kind = 'edge' AND label = 'AFFECTED_BY'),
con AS (SELECT src AS r, dst AS x FROM c WHERE kind = 'edge' AND label = 'CONCERNS'),
top AS (SELECT vmake FROM aff GROUP BY vmake ORDER BY count(*) DESC, vmake LIMIT 1),
rec AS (SELECT 'R:' || campaign_no AS r, recall_date FROM ({rc.INGEST_RECALLS_SQL})),
m AS (SELECT aff.r, aff.v, rec.recall_date FROM aff LEFT JOIN rec ON aff.r = rec.r
      WHERE aff.vmake IN (SELECT vmake FROM top)),
head AS (SELECT DISTINCT r FROM (SELECT r FROM m ORDER BY recall_date DESC NULLS LAST, r, v LIMIT 15))
SELECT DISTINCT substr(aff.r, 3) AS campaign_no, rec.recall_date, aff.v AS vehicle_id, con.x AS component_id
FROM aff JOIN head ON aff.r = head.r LEFT JOIN con ON aff.r = con.r LEFT JOIN rec ON aff.r = rec.r"""


def latest_recall_paths(spark: SparkSession, tables_dir: str, makes: list[str] | None = None, k: int = 15) -> DataFrame:
    """The k newest (vehicle, recall) matches of the given makes, expanded to all vehicles and components.

    Without ``makes`` the most frequent vehicle make of the cohort graph is used.
    """
    nodes, aff, con = _cohort_parts(spark, tables_dir)
    vmake = F.substring_index(F.substr(F.col("v"), F.lit(3)), "|", 1)
    aff_m = aff.withColumn("vmake", vmake)
    if not makes:
        top = aff_m.groupBy("vmake").count().orderBy(F.col("count").desc(), F.col("vmake")).first()
        makes = [top["vmake"]] if top else []
    wanted = [m.strip().upper() for m in makes]
    rec = rc.valid_recalls(spark, tables_dir).select(G.recall_id(F.col("campaign_no")).alias("r"), "recall_date")
    matches = aff_m.filter(F.col("vmake").isin(wanted)).join(rec, "r", "left")
    head = matches.orderBy(F.col("recall_date").desc_nulls_last(), F.col("r"), F.col("v")).limit(k).select("r").distinct()
    # at most k recalls, so the semi-join side is bounded
    out = (aff.join(F.broadcast(head), "r", "left_semi").join(con, "r", "left").join(rec, "r", "left")
           .select(F.substr(F.col("r"), F.lit(3)).alias("campaign_no"), "recall_date",
                   F.col("v").alias("vehicle_id"), F.col("x").alias("component_id")))
    return out.distinct()


# Reference SQL: the first k = 10 children (by id) of every parent, with the parent's child count.
COMPONENT_CHILDREN_SQL = f"""
WITH h AS ({gb.COMPONENT_HIERARCHY_SQL}),
p AS (SELECT DISTINCT dst AS parent, src AS child FROM h WHERE kind = 'edge' AND label = 'SUB_OF'),
r AS (SELECT *, row_number() OVER (PARTITION BY parent ORDER BY child) AS rn,
             count(*) OVER (PARTITION BY parent) AS n_children FROM p)
SELECT parent, child, n_children FROM r WHERE rn <= 10"""


def component_children(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    e = G.edge_table(gb.component_hierarchy(spark, tables_dir)).filter(F.col("type") == "SUB_OF")
    pairs = e.select(F.col("dst").alias("parent"), F.col("src").alias("child")).distinct()
    n = pairs.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    kept = top_k(pairs, k, [F.col("child")], partition=["parent"]).drop("rank")
    return kept.join(n, "parent").select("parent", "child", "n_children")


# Reference SQL: upward SUB_OF paths of 0..4 steps from mentioned components, no edge twice per path.
COMPONENT_ANCESTRY_SQL = f"""
WITH RECURSIVE
r AS ({gb.RECALL_GRAPH_SQL}), i AS ({gb.INVESTIGATION_GRAPH_SQL}), h AS ({gb.COMPONENT_HIERARCHY_SQL}),
leaves AS (SELECT dst AS leaf FROM r WHERE kind = 'edge' AND label = 'MENTIONS'
           UNION SELECT dst FROM i WHERE kind = 'edge' AND label = 'MENTIONS'),
sub AS (SELECT DISTINCT src AS cur, dst AS parent FROM h WHERE kind = 'edge' AND label = 'SUB_OF'),
p(leaf, cur, path, used, depth) AS (
  SELECT leaf, leaf, [substr(leaf, 3)], []::VARCHAR[], 0 FROM leaves
  UNION ALL
  SELECT p.leaf, sub.parent, list_append(p.path, substr(sub.parent, 3)), list_append(p.used, p.cur || '->' || sub.parent),
         p.depth + 1
  FROM p JOIN sub ON p.cur = sub.cur
  WHERE p.depth < 4 AND NOT list_contains(p.used, p.cur || '->' || sub.parent))
SELECT DISTINCT substr(leaf, 3) AS leaf, path, CAST(len(path) - 1 AS INTEGER) AS length FROM p"""


def component_ancestry(spark: SparkSession, tables_dir: str, max_depth: int = 4) -> DataFrame:
    """Upward SUB_OF paths of 0..max_depth steps from every mentioned component; no edge twice per path."""
    leaves = (G.edge_table(gb.recall_graph(spark, tables_dir))
              .unionByName(G.edge_table(gb.investigation_graph(spark, tables_dir)))
              .filter(F.col("type") == "MENTIONS").select(F.col("dst").alias("leaf")).distinct())
    sub = (G.edge_table(gb.component_hierarchy(spark, tables_dir)).filter(F.col("type") == "SUB_OF")
           .select(F.col("src").alias("cur"), F.col("dst").alias("parent")).distinct())
    name = lambda c: F.substr(c, F.lit(3))
    frontier = leaves.select("leaf", F.col("leaf").alias("cur"), F.array(name(F.col("leaf"))).alias("path"),
                             F.array().cast("array<string>").alias("used"))
    out = [frontier]
    for _ in range(max_depth):
        step = frontier.join(sub, "cur").withColumn("edge", F.concat_ws("->", "cur", "parent"))
        step = step.filter(~F.array_contains("used", F.col("edge")))
        frontier = step.select("leaf", F.col("parent").alias("cur"), F.concat("path", F.array(name(F.col("parent")))).alias("path"),
                               F.concat("used", F.array("edge")).alias("used"))
        out.append(frontier)
    paths = reduce(DataFrame.unionByName, out)
    return paths.select(name(F.col("leaf")).alias("leaf"), "path",
                        (F.size("path") - 1).cast("int").alias("length")).distinct()


# Reference SQL: top 20 Component nodes of the cohort graph by incident AFFECTED_BY/CONCERNS edges.
DEGREE_CENTRALITY_SQL = f"""
WITH c AS ({gb.COHORT_GRAPH_SQL}),
nodes AS (SELECT id, label FROM c WHERE kind = 'node' AND label IN ('Vehicle', 'Recall', 'Component')),
e AS (SELECT src, dst FROM c WHERE kind = 'edge' AND label IN ('AFFECTED_BY', 'CONCERNS')
      AND src IN (SELECT id FROM nodes) AND dst IN (SELECT id FROM nodes)),
ends AS (SELECT src AS node_id FROM e UNION ALL SELECT dst FROM e),
d AS (SELECT node_id, count(*) AS degree FROM ends
      WHERE node_id IN (SELECT id FROM nodes WHERE label = 'Component') GROUP BY node_id)
SELECT node_id, degree, CAST(row_number() OVER (ORDER BY degree DESC, node_id) AS INTEGER) AS rank
FROM d ORDER BY degree DESC, node_id LIMIT 20"""


def degree_centrality(spark: SparkSession, tables_dir: str, labels: list[str] | None = None,
                      types: list[str] | None = None, k: int = 20) -> DataFrame:
    labels = labels or ["Vehicle", "Recall", "Component"]
    types = types or ["AFFECTED_BY", "CONCERNS"]
    cohort = _cohort(spark, tables_dir)
    nodes = G.node_table(cohort).filter(F.col("label").isin(labels)).select("id", "label")
    e = G.edge_table(cohort).filter(F.col("type").isin(types))
    e = (e.join(nodes.select(F.col("id").alias("src")), "src", "left_semi")
         .join(nodes.select(F.col("id").alias("dst")), "dst", "left_semi"))
    ends = e.select(F.explode(F.array("src", "dst")).alias("node_id"))
    deg = ends.groupBy("node_id").agg(F.count(F.lit(1)).alias("degree"))
    comps = nodes.filter(F.col("label") == "Component").select(F.col("id").alias("node_id"))
    deg = deg.join(comps, "node_id", "left_semi")
    return top_k(deg, k, [F.col("degree").desc(), F.col("node_id")]).select("node_id", "degree", F.col("rank").cast("int"))


def louvain_table(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Communities of the cohort graph, and the graph itself, which is built once and kept in the shared folder."""
    from safetrace.operators.louvain import louvain
    cohort = stored(_cohort(spark, tables_dir), "cohort_graph")
    e = G.edge_table(cohort).select("src", "dst")
    return louvain(e), cohort


def _communities(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`louvain_communities`, and the graph that they are about."""
    from safetrace.operators.louvain import partition_modularity
    comm, cohort = louvain_table(spark, tables_dir)
    # isolated nodes (none in a cohort graph built from edges) would form singletons
    nodes = G.node_table(cohort).select(F.col("id").alias("node_id")).distinct()
    comm = stored(nodes.join(comm, "node_id", "left").withColumn(
        "community", F.coalesce(F.col("community"), F.xxhash64("node_id"))), "communities")
    q = partition_modularity(G.edge_table(cohort), comm)
    n = comm.select("community").distinct().count()
    return comm.select("node_id", "community", F.lit(n).cast("long").alias("n_communities"),
                       F.lit(q).cast("double").alias("modularity")), cohort


def louvain_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Community of every cohort-graph node with the community count and the partition's modularity."""
    return _communities(spark, tables_dir)[0]


def community_sizes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    comm, cohort = _communities(spark, tables_dir)
    labels = G.node_table(cohort).select(F.col("id").alias("node_id"), "label")
    sizes = (comm.join(labels, "node_id").groupBy("community")
             .agg(F.count(F.lit(1)).alias("n_nodes"), F.count_if(F.col("label") == "Component").alias("n_components")))
    parts = [top_k(sizes, k, [F.col(col).desc(), F.col("community")]).withColumn("by", F.lit(by))
             for by, col in (("nodes", "n_nodes"), ("components", "n_components"))]
    return parts[0].unionByName(parts[1]).select("by", "community", "n_nodes", F.col("n_components").cast("long"),
                                                 F.col("rank").cast("int"))


def community_subgraph(spark: SparkSession, tables_dir: str, community: int | None = None, limit: int = 500) -> DataFrame:
    comm, cohort = _communities(spark, tables_dir)
    if community is None:
        sizes = comm.groupBy("community").count().orderBy(F.col("count").desc(), F.col("community")).first()
        community = sizes["community"]
    members = comm.filter(F.col("community") == community).select("node_id")
    e = G.edge_table(cohort).distinct()
    inside = (e.join(members.select(F.col("node_id").alias("src")), "src", "left_semi")
              .join(members.select(F.col("node_id").alias("dst")), "dst", "left_semi"))
    n = inside.agg(F.count(F.lit(1)).alias("n_edges")).withColumn("__k", F.lit(1))
    head = inside.orderBy("src", "dst", "type").limit(limit).withColumn("__k", F.lit(1))
    return head.join(n, "__k").select(F.lit(community).cast("long").alias("community"), "src", "dst", "type", "n_edges")


# Reference SQL (default seed: most SIMILAR_TO edges, ties to the smallest): first 100 edges by (a, b).
EGO_NETWORK_SQL = f"""
WITH p AS ({gb.SIMILAR_RECALLS_SQL}),
sym AS (SELECT a, b FROM p UNION ALL SELECT b, a FROM p),
seed AS (SELECT a AS s FROM sym GROUP BY a ORDER BY count(*) DESC, a LIMIT 1),
n AS (SELECT b AS node FROM sym WHERE a IN (SELECT s FROM seed) UNION SELECT s FROM seed),
touch AS (SELECT DISTINCT a, b FROM p WHERE a IN (SELECT node FROM n) OR b IN (SELECT node FROM n))
SELECT a, b, (SELECT count(*) FROM touch) AS n_edges FROM touch ORDER BY a, b LIMIT 100"""


def ego_network(spark: SparkSession, tables_dir: str, seed: str | None = None, years: tuple[int, int] | None = None,
                limit: int = 100) -> DataFrame:
    """SIMILAR_TO edges touching the seed or its in-range neighbours (two hops).

    Without ``seed`` the campaign with the most SIMILAR_TO edges is used.
    """
    similar = SimilarRecalls(rc.valid_recalls(spark, tables_dir))
    if seed is None:
        top = similar.degrees().orderBy(F.col("degree").desc(), "campaign_no").first()
        if top is None:
            return spark.createDataFrame([], "a string, b string, n_edges bigint")
        seed = top.campaign_no
    near = similar.neighbours(seed)
    if years is not None:
        near = near.join(similar.rows.filter(F.col("year").between(*years)), "campaign_no", "left_semi")
    return similar.first_pairs_touching(near.union(spark.createDataFrame([(seed,)], "campaign_no string")), limit)


# Reference SQL (no filters): SIMILAR_TO pairs touching the 250 smallest valid campaign numbers.
FILTERED_NEIGHBORHOOD_SQL = f"""
WITH s AS ({gb.SIMILAR_RECALLS_SQL}),
seeds AS (SELECT campaign_no FROM ({rc.INGEST_RECALLS_SQL}) ORDER BY campaign_no LIMIT 250)
SELECT a, b, CASE WHEN a IN (SELECT campaign_no FROM seeds) THEN a ELSE b END AS seed_end
FROM s WHERE a IN (SELECT campaign_no FROM seeds) OR b IN (SELECT campaign_no FROM seeds)"""


def filtered_neighborhood(spark: SparkSession, tables_dir: str, make: str | None = None, component: str | None = None,
                          years: tuple[int, int] | None = None, limit: int = 250) -> DataFrame:
    rec = rc.valid_recalls(spark, tables_dir)
    if make is not None:
        rec = rec.filter(F.col("make") == make)
    if component is not None:
        rec = rec.filter(F.lower("component").contains(component.lower()))
    if years is not None:
        rec = rec.filter(F.col("year").between(years[0], years[1]))
    seeds = rec.select("campaign_no").orderBy("campaign_no").limit(limit)
    # At most ``limit`` rows.
    first = F.broadcast(seeds.select(F.col("campaign_no").alias("a"), F.lit(True).alias("is_seed")))
    pairs = SimilarRecalls(rc.valid_recalls(spark, tables_dir)).pairs_of(F.broadcast(seeds))
    return pairs.join(first, "a", "left").select("a", "b", F.when(F.col("is_seed"), F.col("a")).otherwise(F.col("b")).alias("seed_end"))


def neighbour_counts(edges: DataFrame) -> DataFrame:
    """(n, degree): distinct neighbours of each node of undirected edges (a, b)."""
    ends = edges.select(F.col("a").alias("n"), F.col("b").alias("m")).unionByName(edges.select(F.col("b").alias("n"), F.col("a").alias("m")))
    return ends.groupBy("n").agg(F.count_distinct("m").alias("degree"))


def among_top(edges: DataFrame, kept: DataFrame) -> DataFrame:
    """The edges whose ends are both in ``kept`` (n, degree), a bounded table, with their degrees."""
    ends = [F.broadcast(kept.select(F.col("n").alias(end), F.col("degree").alias(f"degree_{end}"))) for end in ("a", "b")]
    return edges.join(ends[0], "a").join(ends[1], "b").select("a", "b", "degree_a", "degree_b")


def prune_edges(edges: DataFrame, max_nodes: int = 220) -> DataFrame:
    """An edge list (src, dst) without loops and reverse duplicates, cut to the nodes with the most neighbours."""
    und = G.undirected(edges)
    return among_top(und, top_k(neighbour_counts(und), max_nodes, [F.col("degree").desc(), F.col("n")]))


# Reference SQL: undirected display edges between the 220 nodes of highest distinct-neighbour degree.
PRUNE_BY_DEGREE_SQL = f"""
WITH s AS ({gb.SIMILAR_RECALLS_SQL}), l AS ({gb.LINK_INVESTIGATIONS_SQL}), c AS ({gb.COHORT_GRAPH_SQL}),
e AS (SELECT 'R:' || a AS src, 'R:' || b AS dst FROM s
      UNION ALL SELECT src, dst FROM l
      UNION ALL SELECT src, dst FROM c WHERE kind = 'edge' AND label = 'AFFECTED_BY'),
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
ends AS (SELECT a AS n, b AS m FROM u UNION ALL SELECT b, a FROM u),
deg AS (SELECT n, count(DISTINCT m) AS degree FROM ends GROUP BY n),
keep AS (SELECT n, degree FROM deg ORDER BY degree DESC, n LIMIT 220)
SELECT u.a, u.b, ka.degree AS degree_a, kb.degree AS degree_b
FROM u JOIN keep ka ON u.a = ka.n JOIN keep kb ON u.b = kb.n"""


def prune_by_degree(spark: SparkSession, tables_dir: str, max_nodes: int = 220) -> DataFrame:
    """SIMILAR_TO, RELATES_TO and AFFECTED_BY edges among the nodes with the most neighbours.

    The three link different kinds of nodes, so degrees add up and similar pairs are formed among the kept recalls only.
    """
    valid = rc.valid_recalls(spark, tables_dir)
    listed = G.undirected(gb.link_investigations(spark, tables_dir).select("src", "dst").unionByName(
        G.edge_table(_cohort(spark, tables_dir)).filter(F.col("type") == "AFFECTED_BY").select("src", "dst")))
    similar = SimilarRecalls(valid).degrees().select(G.recall_id(F.col("campaign_no")).alias("n"), "degree")
    degrees = neighbour_counts(listed).unionByName(similar).groupBy("n").agg(F.sum("degree").alias("degree"))
    kept = top_k(degrees, max_nodes, [F.col("degree").desc(), F.col("n")]).select("n", "degree")
    recalls = valid.withColumn("n", G.recall_id(F.col("campaign_no"))).join(F.broadcast(kept), "n", "left_semi")
    pairs = gb.similar_pairs(recalls).select(G.recall_id(F.col("a")).alias("a"), G.recall_id(F.col("b")).alias("b"))
    return among_top(listed.select("a", "b").unionByName(pairs), kept)
