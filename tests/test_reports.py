"""What jobs report beside their rows, against the raw tables."""

from pyspark.sql import functions as F

from safetrace.plans import graphs, passages, vectors
from safetrace.plans.investigations import valid_investigations
from safetrace.plans.recalls import valid_recalls
from safetrace.sources.reports import read_report


def test_a_collection_load_reports_points_and_rejections(spark, sf001):
    loaded = vectors.upsert_vector_collection(spark, sf001, "complaint")
    report = read_report(spark, "upsert_vector_collection").first()
    given = vectors.passages(spark, sf001, "complaint")
    assert report.points == report.loaded == loaded.count() == given.filter(F.size("embedding") == 256).count()
    assert report.rejected_dimension == given.count() - report.points > 0


def test_links_report_unknown_campaigns(spark, data_root):
    tables = f"{data_root}/sf0.1"
    assert graphs.link_investigations(spark, tables).count() > 0
    named = {(r.action_no, r.campaign_no) for r in valid_investigations(spark, tables).filter("campaign_no IS NOT NULL").collect()}
    known = {r.campaign_no for r in valid_recalls(spark, tables).collect()}
    assert read_report(spark, "link_investigations").first().dangling_references == sum(c not in known for _, c in named) > 0


def test_passages_report_their_unique_share(spark, sf001):
    texts = [r.text for r in passages.investigation_passages(spark, sf001).collect()]
    report = read_report(spark, "investigation_passages").first()
    assert (report.rows, report.unique_texts, report.unique_share) == (len(texts), len(set(texts)), len(set(texts)) / len(texts))
