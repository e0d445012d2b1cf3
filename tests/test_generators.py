"""Row generators against brute-force enumeration."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordshift.operators import generate, tokens
from tests.conftest import rows


def line_df(spark, token_lists):
    return spark.createDataFrame([("y", i, t) for i, t in enumerate(token_lists)],
                                 "year STRING, line_no INT, tokens ARRAY<STRING>")


def test_ngrams_bridge_removed_words(spark):
    lines = spark.createDataFrame([("f", 1, "alpha and beta")], "path STRING, line_no INT, line STRING")
    toks = tokens.ngram_tokens(lines, ["and"])
    assert rows(generate.ngrams(toks, 1, keep=[]), "word_0") == [("alpha",), ("beta",)]
    assert rows(generate.ngrams(toks, 2, keep=[]), "word_0", "word_1") == [("alpha", "beta")]
    assert generate.ngrams(toks, 3, keep=[]).count() == 0
    slots = tokens.bigram_tokens(lines, ["and"])
    assert generate.adjacent_bigrams(slots, keep=[]).count() == 0


def test_pairs_of_repeated_words(spark):
    df = line_df(spark, [["red", "blue", "red", "blue"]])
    distinct = Counter((r.word_1, r.word_2) for r in generate.line_pairs(df, ["year"]).collect())
    assert distinct == {("red", "blue"): 3, ("blue", "red"): 1}
    cased = Counter((r.word_1, r.word_2) for r in generate.line_pairs(df, ["year"], keep_equal=True).collect())
    assert cased == {("red", "blue"): 3, ("blue", "red"): 1, ("red", "red"): 1, ("blue", "blue"): 1}


def brute_pairs(token_lists, keep_equal):
    out = Counter()
    for t in token_lists:
        for i in range(len(t)):
            for j in range(i + 1, len(t)):
                if keep_equal or t[i] != t[j]:
                    out[(t[i], t[j])] += 1
    return out


def test_pair_law(spark):
    t = ["x", "y", "x", "z", "x", "y"]
    m = len(t)
    same = sum(c * (c - 1) // 2 for c in Counter(t).values())
    got = generate.line_pairs(line_df(spark, [t]), ["year"]).agg(F.sum("_w")).first()[0]
    assert got == m * (m - 1) // 2 - same


def test_adjacent_bigrams_skip_null_slots(spark):
    df = spark.createDataFrame([(["red", "blue", None, "red", "blue"],)], "tokens ARRAY<STRING>")
    assert rows(generate.adjacent_bigrams(df, keep=[]), "word_1", "word_2") == [("red", "blue"), ("red", "blue")]


def test_counter_in_small_steps(monkeypatch):
    import numpy as np

    from wordshift.operators import tally

    monkeypatch.setattr(tally, "CHUNK", 5)  # one word's pairs span several steps
    lines, weights = [[0, 1, 0, 2, 0, 1], [2], [1, 1, 0], [0, 2, 2, 1]], [1, 4, 3, 1]
    for keep_equal in (False, True):
        expected = Counter()
        for line, weight in zip(lines, weights):
            for i, a in enumerate(line):
                for b in line[i + 1:]:
                    if keep_equal or a != b:
                        expected[3 * a + b] += weight
        codes = np.array([w for line in lines for w in line], np.int32)
        parts = tally.counted(codes, np.array([len(x) for x in lines]), np.array(weights), np.ones(len(codes), bool), 3, keep_equal)
        got = [(int(k), int(n)) for keys, sums in parts for k, n in zip(keys, sums)]
        assert got == sorted(expected.items())


def test_shares_grow_with_the_corpus(spark):
    df = line_df(spark, [[f"w{i}" for i in range(n, n + 40)] for n in range(50)])
    shares = lambda **bounds: generate.shared_lines(df, ["year"], share_pairs=100, **bounds).agg(F.max("_shares")).first()[0]
    assert shares() == 512 and shares(most_pairs=1 << 20) <= 16
