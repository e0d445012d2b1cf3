"""Yearly and corpus-wide counts and rankings on a three-file corpus."""

import random

import pytest

from wordshift.operators import tokens
from wordshift.operators.lines import split_lines, with_year
from tests.conftest import rows

STOP = ["and", "of", "the", "learning"]
ARTICLES = [
    ("article_Topic A-Site_2019_3_5.txt", "Decision trees and decision rules.\nSupport vector machine\n"),
    ("article_Topic A-Site_2019_11_20.txt", "Decision trees\n"),
    ("article_Topic_B_2020_1_7.txt", "Support vector\n\ndecision trees, category\n"),
]


@pytest.fixture(scope="module")
def lines(spark):
    arts = spark.createDataFrame(ARTICLES, "path STRING, text STRING")
    return split_lines(with_year(arts)).cache()


def test_years_and_lines(lines):
    assert rows(lines, "path", "year", "line_no")[-2:] == [
        ("article_Topic_B_2020_1_7.txt", "2020", 1), ("article_Topic_B_2020_1_7.txt", "2020", 3)]
