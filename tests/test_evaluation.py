import pytest

from safetrace.plans.evaluation import best_runs, composite, metrics, pareto, qrels


def test_metrics_single_relevant_at_rank_two(spark):
    hits = spark.createDataFrame([("q", "A", "X", 1), ("q", "A", "B", 2), ("q", "A", "Y", 3)],
                                 "query_id string, query_doc string, doc_id string, rank int")
    rel = spark.createDataFrame([("A", "g", 1), ("B", "g", 1)], "id string, group_key string, n_relevant bigint")
    r = metrics(hits, rel).first()
    assert r["queries"] == 1 and r["hit_rate"] == 1 and r["mrr"] == 0.5
    assert r["ndcg"] == pytest.approx(0.6309, abs=1e-4)


def test_qrels_first_covering_key_set(spark):
    docs = spark.createDataFrame([("1", "M", "X", 2020, "C1"), ("2", "M", "X", 2021, "C2"), ("3", "N", "Y", 2020, "C3")],
                                 "campaign_no string, make string, model string, year int, component string")
    rows = {r["id"]: r for r in qrels(docs).collect()}
    assert set(rows) == {"1", "2"} and rows["1"]["key_set"] == "make+model" and rows["1"]["n_relevant"] == 1


RUN_SCHEMA = ("model string, task string, device string, hit_rate_at_10 double, mrr_at_10 double, ndcg_at_10 double, "
              "embed_time_s double, index_build_s double, load_time_s double, lat_p50_ms double, lat_p95_ms double, "
              "est_store_mb double, n_queries bigint, n_docs bigint, dim bigint")


def run(model, ndcg, mrr, time_s, store):
    return (model, "t", "cpu", 0.5, mrr, ndcg, time_s, 1.0, 1.0, 2.0, 2.0, store, 10, 1024, 256)


def test_best_run_fills_store(spark):
    df = spark.createDataFrame([run("a", 0.5, None, 10.0, None), run("a", 0.5, 0.4, 20.0, 3.0)], RUN_SCHEMA)
    r = best_runs(df).first()
    assert r["mrr_at_10"] == 0.4 and r["est_store_mb"] == 3.0
    r2 = best_runs(spark.createDataFrame([run("b", 0.1, 0.1, 1.0, None)], RUN_SCHEMA)).first()
    assert r2["est_store_mb"] == pytest.approx(1024 * 256 * 4 / 1048576)


def test_pareto_keeps_equal_rows(spark):
    df = spark.createDataFrame([run("a", 0.6, 0.5, 10.0, 2.0), run("b", 0.6, 0.5, 10.0, 2.0),
                                run("c", 0.5, 0.5, 20.0, 4.0)], RUN_SCHEMA)
    front = {r["model"]: r["on_front"] for r in pareto(best_runs(df)).collect()}
    assert front == {"a": True, "b": True, "c": False}


def test_composite_ranks(spark):
    df = spark.createDataFrame([run("a", 0.6, 0.5, 10.0, 2.0), run("b", 0.4, 0.3, 5.0, 1.0)], RUN_SCHEMA)
    rows = {r["model"]: r for r in composite(best_runs(df)).collect()}
    assert rows["a"]["quality_rank"] == 1 and rows["b"]["efficiency_rank"] == 1
    assert rows["a"]["quality"] == pytest.approx(0.7 + 0.2 + 0.05)


def test_pareto_front_over_many_batches(spark):
    """Each row in an Arrow batch of its own: only the encoder that is best in every way stays on the front."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        best = spark.createDataFrame([("a", 0.5, 10.0, 5.0), ("b", 0.6, 9.0, 4.0), ("c", 0.4, 11.0, 6.0)],
                                     "model string, ndcg_at_10 double, embed_time_s double, est_store_mb double")
        assert {r.model: r.on_front for r in pareto(best).collect()} == {"a": False, "b": True, "c": False}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
