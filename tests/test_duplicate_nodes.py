"""Makes and models that differ in case or outer blanks only."""

from pyspark.sql import functions as F

from safetrace.plans import graph_maint


def test_groups_and_merged_edges(spark):
    rows = [("R:1", "Ford", "F-150"), ("R:2", " FORD", "f-150 "), ("R:3", "FORD", None), ("C:4", "Ford", "F 150"), ("C:5", "NONE", "none"), ("C:6", "None", "NONE")]
    groups = graph_maint.duplicate_groups(spark.createDataFrame(rows, "owner string, make string, model string"))
    assert {(r.label, r.norm_name): r.node_ids for r in groups.collect()} == {
        ("Make", "FORD"): ["M: FORD", "M:FORD", "M:Ford"], ("Make", "NONE"): ["M:NONE", "M:None"],
        ("Model", "FORD|F-150"): ["D: FORD|f-150 ", "D:Ford|F-150"], ("Model", "NONE|NONE"): ["D:NONE|none", "D:None|NONE"]}
    edges = [("R:1", "OF_MAKE", "M:Ford"), ("R:1", "OF_MAKE", "M:FORD"), ("R:1", "OF_MODEL", "D:Ford|F-150"), ("M:None", "NEAR", "X:A"), ("R:9", "MENTIONS", "X:A")]
    merged = graph_maint.merged_edges(spark.createDataFrame(edges, "src string, type string, dst string"), groups)
    assert sorted(map(tuple, merged.collect())) == [("M:NONE", "NEAR", "X:A"), ("R:1", "OF_MAKE", "M: FORD"), ("R:1", "OF_MODEL", "D: FORD|f-150 "), ("R:9", "MENTIONS", "X:A")]


def test_every_complaint_passage_gives_names(spark, sf001):
    passages = spark.read.parquet(f"{sf001}/passage_vectors.parquet").filter("source = 'complaint' AND trim(make) <> ''")
    named = graph_maint.named_vehicles(spark, sf001).filter("owner LIKE 'C:%'")
    assert named.count() == passages.count() and named.select("make").exceptAll(passages.select("make")).isEmpty()
    nodes = graph_maint.duplicate_nodes(spark, sf001)
    assert 0 < nodes.count() <= 50 and nodes.filter((F.col("nodes") != F.size("node_ids")) | (F.col("nodes") < 2)).isEmpty()
    removed = graph_maint.duplicate_groups(graph_maint.named_vehicles(spark, sf001)).selectExpr("explode(slice(node_ids, 2, size(node_ids))) AS dst")
    assert graph_maint.merge_duplicate_nodes(spark, sf001).join(removed, "dst", "left_semi").isEmpty()
