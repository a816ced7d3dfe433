"""Stored and scoped complaint tables, and questions over complaints."""

from pyspark.sql import functions as F

from safetrace.plans import complaints, evidence, search


def test_stored_table_holds_the_current_versions(spark, sf001):
    stored = complaints.complaint_current(spark, sf001)
    want = complaints.current_versions(complaints.load_typed_complaints(spark, sf001))
    assert stored.columns == want.columns and stored.count() == want.count() and stored.exceptAll(want).isEmpty()


def test_scoped_table_keeps_rows_in_scope_and_filled_columns(spark, scratch):
    # Complaint rows made up for the test.
    rows = [("1", "2010", "V", "20100105", " ", "FORD"), ("2", "9999", "V", "20100105", "x", "FORD"), ("3", "2011", "E", "20100105", "x", "FORD"),
            ("4", None, "v", "20110105", None, None), ("5", "2012", None, "20100105", "x", "FORD")]
    raw = spark.createDataFrame(rows, "CMPLID string, YEARTXT string, PROD_TYPE string, FAILDATE string, SEAT_TYPE string, MAKETXT string") \
        .withColumn("CDESCR", F.lit("text"))
    got = complaints.scoped_rows(raw)
    assert {r.CMPLID for r in got.collect()} == {"1", "4"}
    assert not {"PROD_TYPE", "SEAT_TYPE"} & set(got.columns) and {"MAKETXT", "STATE"} <= set(got.columns)
    assert [r.CMPLID for r in complaints.scoped_rows(raw, 2011).collect()] == ["4"]
    complaints.write_scoped(got, f"{scratch}/scoped")
    assert set(spark.read.parquet(f"{scratch}/scoped").columns) == {"CMPLID", "YEARTXT", "FAILDATE", "MAKETXT", "CDESCR", "cdescr_len"}


def test_filtered_search_takes_the_questions_filters_or_given_ones(spark, sf001):
    asked = {r.query_id: r for r in search.questions(spark, sf001).collect()}
    rows = lambda df: sorted((r.query_id, r.rank, r.vec_id, r.score) for r in df.collect())
    own = rows(search.knn_filtered(spark, sf001))
    of_complaints = [r for r in own if asked[r[0]].source_type == "complaint"]
    assert of_complaints and of_complaints == rows(search.knn_hits(spark, sf001, source_types=["complaint"]))
    payload = {r.vec_id: r for r in spark.read.parquet(f"{sf001}/passage_vectors.parquet").collect()}
    assert all(q.make in (None, payload[v].make) and q.year in (None, payload[v].year) for q, v in ((asked[r[0]], r[2]) for r in own))
    everywhere = rows(search.knn_filtered(spark, sf001, {}))
    assert len(everywhere) == 15 * len(asked) and {payload[r[2]].source for r in everywhere} == {"complaint"}
    one = payload[own[0][2]]
    given = rows(search.knn_filtered(spark, sf001, {"make": f" {one.make} ", "component": one.component}))
    assert {r[0] for r in given} == set(asked) and {(payload[r[2]].make, payload[r[2]].component) for r in given} == {(one.make, one.component)}


def test_reduced_collection_answers_like_the_full_one(spark, sf001):
    full = {(r.query_id, r.cmplid) for r in search.ask_complaints(spark, sf001).collect()}
    near = {(r.query_id, r.cmplid) for r in search.ask_complaints(spark, sf001, n_components=128).collect()}
    assert full and len(full & near) > len(full) / 2


def test_evidence_holds_the_stored_edges_of_complaints(spark, sf001):
    edges = evidence.evidence_subgraph(spark, sf001, k=20).filter("kind = 'edge' AND src LIKE 'C:%'")
    assert {r.label for r in edges.select("label").distinct().collect()} == {"OF_MAKE", "OF_MODEL", "MENTIONS"}
