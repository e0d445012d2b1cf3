"""Cases at the edges: window starts, empty years, long stoplists, reused stores. All rows are made up for these tests."""

import datetime as dt
import os

import pytest

from wordshift.operators import generate, revisions as R, tokens
from wordshift.plans import corpus
from tests.conftest import rows


def test_a_revision_just_before_the_start_is_in_no_window(spark):
    log = spark.createDataFrame([(1, 1, dt.datetime(2009, 12, 31, 23, 59, 59, 500000)), (2, 1, dt.datetime(2010, 1, 1))],
                                "rev_id BIGINT, page_id BIGINT, ts TIMESTAMP_NTZ")
    assert [r.rev_id for r in R.sample_revisions(log).collect()] == [2]


def test_joined_stoplists_give_the_same_tokens_as_inline_ones(spark):
    texts = ["one two the three four\rfive six the seven eight", "the", "", "one two the three four"]
    lines = spark.createDataFrame([("p", 1, part) for text in texts for part in text.split("\r")], "path STRING, line_no INT, line STRING")
    listed = spark.createDataFrame([("the",), ("six",)], "word STRING")
    for profile in (tokens.ngram_tokens, tokens.pairs_tokens, tokens.bigram_tokens, tokens.cased_tokens):
        inline, joined = profile(lines, ["the", "six"]), profile(lines, listed)
        assert joined.columns == inline.columns and rows(joined, "line", "tokens") == rows(inline, "line", "tokens")
    grams = generate.ngrams(tokens.ngram_tokens(lines, listed).select("tokens"), 3, keep=[])
    assert grams.count() == 5


def test_cased_export_counts_equal_keys_together(spark, sf001, scratch):
    got = corpus.cased_pair_export(spark, sf001, f"{scratch}/cased")
    counts = corpus.cased_pair_counts(spark, sf001).selectExpr("concat_ws(',', word_1, word_2) AS key", "count").groupBy("key").sum("count")
    assert got.select("key", "count").exceptAll(counts).isEmpty() and got.count() == counts.count()


def test_export_merges_equal_keys_without_shuffling_them(spark):
    # comma words made up for the test: (aa,bb  cc) and (aa  bb,cc) give one key
    df = spark.createDataFrame([(["aa,bb", "cc"],), (["aa", "bb,cc"],), (["x", "y", "z", "x"],)], "tokens ARRAY<STRING>")
    keyed = corpus.joined_pair_counts(df, share_pairs=2)
    assert {r.key: r["count"] for r in keyed.collect()} == {
        "aa,bb,cc": 2, "x,y": 1, "x,z": 1, "x,x": 1, "y,z": 1, "y,x": 1, "z,x": 1}
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "key" in line]
