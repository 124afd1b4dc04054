import pytest
from pyspark.sql import functions as F

from quarry.llm.site_quality import document_quality, page_sites, site_quality, site_quality_job

TEXTS = "doc_id bigint, host string, section string, evidence double"


def test_sparse_sites_lean_on_the_level_above(spark):
    rows = [(i, "good", "a", 0.95) for i in range(200)] + [(200 + i, "bad", "a", 0.05) for i in range(200)]
    rows += [(400, "good", "new", 0.4), (401, "bad", "new", 0.6), (402, "unknown", None, 0.6), (403, None, None, 0.6), (404, None, "a", 0.4)]
    result = {r.doc_id: r for r in site_quality(spark.createDataFrame(rows, TEXTS)).collect()}
    assert len(result) == len(rows)
    assert result[0].host_quality > 0.9 > 0.1 > result[200].host_quality
    assert result[400].kept and not result[401].kept
    assert result[400].section_quality == pytest.approx(result[400].host_quality)  # no other document in the section
    assert result[402].score == pytest.approx(0.6) and result[403].score == pytest.approx(0.6) and not result[404].kept


def test_pages_name_their_documents(spark):
    urls = ["http://A.example/en/12?x=1", "https://b.example/7.html#top", "http://a.example/fr/12", "not a url", None, "http://c.example/about"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id bigint, url string, html string")
    assert sorted(tuple(r) for r in page_sites(pages).collect()) == [(7, "b.example", None), (12, "a.example", "en")]


def test_no_rows_no_labels_and_repeated_rows(spark):
    docs = "doc_id bigint, text string, lang string, source string, host string"
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    sites = spark.createDataFrame([(1, "h", "s")], "doc_id bigint, host string, section string")
    assert document_quality(spark.createDataFrame([], docs), labels, sites).collect() == []
    rows = [(1, "a b c", None, None, "x"), (1, "a b c", None, None, "x"), (None, None, None, None, None)]
    result = document_quality(spark.createDataFrame(rows, docs), labels, sites).collect()
    assert len(result) == 3 and len({r.score for r in result if r.doc_id == 1}) == 1


def test_labelled_documents_are_told_apart(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    judged = site_quality_job(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    shares = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.97 and shares[0] < 0.3
