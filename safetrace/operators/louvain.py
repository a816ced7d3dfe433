"""Louvain community detection as iterated DataFrame joins and aggregates.

Follows Blondel et al. (2008): local moving of nodes to the neighbouring
community with the best modularity gain, then coarsening communities into
nodes and repeating. Synchronous moves can oscillate (the cohort graph is
bipartite), so each round allows only some of them, and a level returns the
best partition it passed through. Every round's community table is written to
the shared checkpoint folder and read back, so plans stay short, table sizes
are known and a lost executor recomputes one round at most. A round also adds
up the modularity of the partition it starts from: few jobs a round keep
the plans and metrics in the memory of Spark's driver few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetrace.session import stored


def _arcs(edges: DataFrame) -> DataFrame:
    """Undirected weighted edges (u, v, w) as arcs both ways; a self loop is one arc of weight 2w."""
    both = edges.select(F.col("u").alias("src"), F.col("v").alias("dst"), "w").unionByName(
        edges.filter(F.col("u") != F.col("v")).select(F.col("v").alias("src"), F.col("u").alias("dst"), "w"))
    return both.withColumn("w", F.when(F.col("src") == F.col("dst"), F.col("w") * 2).otherwise(F.col("w"))) \
        .groupBy("src", "dst").agg(F.sum("w").alias("w"))


def modularity(arcs: DataFrame, comm: DataFrame, two_m: float | None = None) -> float:
    """Newman modularity of ``comm(node, c)`` on weighted arcs, in one aggregate."""
    if two_m is None:
        two_m = arcs.agg(F.sum("w")).first()[0] or 0.0
    if two_m == 0:
        return 0.0
    a = (arcs.join(comm.select(F.col("node").alias("src"), F.col("c").alias("cs")), "src")
         .join(comm.select(F.col("node").alias("dst"), F.col("c").alias("cd")), "dst"))
    per = a.groupBy("cs").agg(F.sum("w").alias("tot"),
                              F.sum(F.when(F.col("cs") == F.col("cd"), F.col("w")).otherwise(0.0)).alias("ins"))
    r = per.agg(F.sum("ins").alias("ins"), F.sum(F.col("tot") * F.col("tot")).alias("sq")).first()
    return (r["ins"] or 0.0) / two_m - (r["sq"] or 0.0) / (two_m * two_m)


# Move rules cycled through the rounds of one level. "down" and "up" only move a
# node to a community with a smaller (larger) id, so two nodes can never swap
# into each other's community; "half" moves a hash-chosen half of the nodes.
MOVE_RULES = ["down", "up", "half"]
LEAST_GAIN = 0.003  # modularity that a level's rounds must add for the level to go on


def _with_degree(arcs: DataFrame) -> DataFrame:
    """Arcs with the degree ``k`` of their source, which holds for a whole level."""
    return stored(arcs.join(arcs.groupBy("src").agg(F.sum("w").alias("k")), "src").select("src", "dst", "w", "k"), "communities")


def _moves(arcs: DataFrame, comm: DataFrame, two_m: float, rule: str, seed: int) -> DataFrame:
    """One round: for each node its community ``c`` and the one it goes to, ``to``, with what the modularity of ``c`` adds up from."""
    at = comm.join(comm.groupBy("c").agg(F.sum("k").alias("tot")), "c")
    own, k = F.col("cj") == F.col("c"), F.col("k")
    links = (arcs.join(at.select(F.col("node").alias("src"), "c", "tot"), "src")
             .join(at.select(F.col("node").alias("dst"), F.col("c").alias("cj"), F.col("tot").alias("tot_j")), "dst")
             .groupBy("src", "k", "c", "tot", "cj", "tot_j")
             .agg(F.sum("w").alias("w"), F.sum(F.when(F.col("src") != F.col("dst"), F.col("w")).otherwise(0.0)).alias("kin"))
             .withColumn("gain", F.col("kin") - (F.col("tot_j") - F.when(own, k).otherwise(0.0)) * k / F.lit(two_m)))
    allowed = {"down": F.col("cj") <= F.col("c"), "up": F.col("cj") >= F.col("c")}.get(rule, F.lit(True))
    best = links.groupBy(F.col("src").alias("node"), "k", "c", "tot").agg(
        F.max(F.when(allowed, F.struct("gain", (-F.col("cj")).alias("neg")))).alias("b"),
        F.max(F.when(own, F.col("gain"))).alias("stay"), F.sum(F.when(own, F.col("w")).otherwise(0.0)).alias("inside"))
    move = F.col("b.gain") > F.coalesce("stay", (k - F.col("tot")) * k / F.lit(two_m)) + 1e-12
    if rule == "half":
        move = move & (F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(2)) == 0)
    return best.select("node", "k", "c", F.when(move, -F.col("b.neg")).otherwise(F.col("c")).alias("to"), "inside", "tot")


def _local_moving(arcs: DataFrame, comm: DataFrame, two_m: float, max_rounds: int, patience: int, level: int) -> tuple[DataFrame, float]:
    """The best partition ``(node, c)`` that the rounds pass through, and how much modularity it adds to ``comm(node, c, k)``."""
    first = best = mark = found = None
    idle = 0
    for rnd in range(max_rounds + 1):
        moved = stored(_moves(arcs, comm, two_m, MOVE_RULES[rnd % len(MOVE_RULES)], level * (max_rounds + 1) + rnd), "communities")
        r = moved.agg(F.sum("inside").alias("ins"), F.sum(F.col("k") * F.col("tot")).alias("sq")).first()
        q = r["ins"] / two_m - r["sq"] / (two_m * two_m)
        if first is None:
            first = mark = q
        elif q > mark + LEAST_GAIN:
            mark, idle = q, 0
        else:
            idle += 1
        if best is None or q > best + 1e-12:
            best, found = q, moved.select("node", "c")
        if idle >= patience:
            break
        comm = moved.select("node", F.col("to").alias("c"), "k")
    return found, best - first


def louvain(edges: DataFrame, max_levels: int = 10, max_rounds: int = 30, patience: int = 2) -> DataFrame:
    """Community per node of an undirected graph ``edges(src, dst)``; parallel edges merged.

    A level ends after ``patience`` rounds that add little. Returns ``(node_id, community)``; community ids are bigint.
    """
    und = (edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
           .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    und = stored(und.select("a", "b", F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v"), F.lit(1.0).alias("w")), "communities")
    ids = und.select(F.explode(F.array(F.struct(F.col("a").alias("node_id"), F.col("u").alias("node")),
                                       F.struct(F.col("b").alias("node_id"), F.col("v").alias("node")))).alias("n")).select("n.*").distinct()
    arcs = _with_degree(_arcs(und))
    two_m = arcs.agg(F.sum("w")).first()[0] or 0.0
    if two_m == 0:
        return ids.select("node_id", F.col("node").alias("community"))
    member = None
    for level in range(max_levels):
        comm = arcs.select(F.col("src").alias("node"), "k").distinct().withColumn("c", F.col("node"))
        found, gain = _local_moving(arcs, comm, two_m, max_rounds, patience, level)
        if level and gain <= 1e-12:
            break
        member = found if not level else stored(member.join(found.select(F.col("node").alias("c"), F.col("c").alias("c2")), "c")
                                                .select("node", F.col("c2").alias("c")), "communities")
        arcs = _with_degree(arcs.join(found.select(F.col("node").alias("src"), F.col("c").alias("cs")), "src")
                            .join(found.select(F.col("node").alias("dst"), F.col("c").alias("cd")), "dst")
                            .groupBy(F.col("cs").alias("src"), F.col("cd").alias("dst")).agg(F.sum("w").alias("w")))
    return stored(ids.join(member, "node").select("node_id", F.col("c").alias("community")), "communities")


def partition_modularity(edges: DataFrame, communities: DataFrame) -> float:
    """Modularity of ``communities(node_id, community)`` on the unweighted undirected ``edges(src, dst)``."""
    und = (edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()
           .withColumn("w", F.lit(1.0)))
    return modularity(_arcs(und), communities.select(F.col("node_id").alias("node"), F.col("community").alias("c")))
