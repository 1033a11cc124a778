"""Held-out accuracy of the text model, and pages that need other evidence."""

import pytest
from pyspark.sql import functions as F

from marketlake.llm.language import fit_languages, identify_languages, text_scores
from marketlake.llm.jobs import read


@pytest.fixture(scope="module")
def documents(spark, mid_root):
    return read(spark, mid_root, "documents")


def test_held_out_accuracy(spark, documents):
    even, odd = documents.where("doc_id % 2 = 0"), documents.where("doc_id % 2 = 1 and length(text) > 100")
    languages, table = fit_languages(even)
    scored = odd.select("lang", text_scores(table)("text").alias("scores"))
    best = F.element_at(F.array(*map(F.lit, languages)), F.array_position("scores", F.array_max("scores")).cast("int"))
    right = scored.agg(F.avg((best == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.97


def test_pages_without_text_follow_their_host_and_markup(spark, documents):
    german = documents.where("lang = 'de'").first().text
    rows = [(i, f"http://www.seite.example/{i}", f'<html lang="de"><p>{german}</p></html>') for i in range(30)]
    rows += [(100, "http://www.seite.example/x", "<html></html>"), (101, None, None), (102, "http://neu.seite.example/", "")]
    rows += [(103, "no address", "<p>12345</p>"), (100, "http://www.seite.example/x", "<html></html>")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, scores int")
    found = identify_languages(pages, documents)
    assert found.count() == len(rows)
    langs = {r.page_id: r.lang for r in found.collect()}
    assert langs[0] == langs[100] == langs[102] == "de" and langs[101] is not None


def test_no_pages_or_labels(spark, documents):
    pages = spark.createDataFrame([(1, "u", "<p>text</p>")], "page_id long, url string, html string")
    assert identify_languages(pages.limit(0), documents).count() == 0
    assert identify_languages(pages, documents.limit(0)).first().lang is None
