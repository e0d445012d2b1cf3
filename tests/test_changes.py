"""Year-to-year changes, against plain Python over a small corpus that is made up for these tests."""

import datetime as dt

import numpy as np
import pytest

from wordshift.plans import analysis, corpus
from tests.conftest import rows

YEARS = {"2010": "tea leaf tea pot\n", "2011": "tea leaf cup\ntea cup\n", "2013": "pot pot sun\n", "12": "odd year\n"}


@pytest.fixture()
def folder(spark, scratch):
    texts = [(f"corpus/batch_000001/article_Tea-Lexipedia_{y}_1_2.txt", t, dt.datetime(2026, 1, 1)) for y, t in YEARS.items()]
    spark.createDataFrame(texts, "path STRING, text STRING, uploaded_at TIMESTAMP_NTZ").write.parquet(f"{scratch}/article_texts.parquet")
    spark.createDataFrame([("default", 1, "the")], "list_name STRING, line_no INT, line STRING").write.parquet(f"{scratch}/stoplist_lines.parquet")
    return scratch


def test_distinct_pairs_are_sketched_from_counted_pairs(spark, folder):
    found = analysis.approx_distinct_pairs_by_year(spark, folder)
    exact = corpus.yearly_pair_counts(spark, folder).groupBy("year").agg({"word_1": "count", "count": "sum"})
    assert rows(found) == sorted(map(tuple, exact.select("year", "count(word_1)", "sum(count)").collect()))
    assert "MapInArrow" in found._jdf.queryExecution().toString()
