"""Token profiles: each rule set applied to the same lines."""

import pytest

from wordshift.operators import tokens

STOP_TOKENS = ["and", "of", "the", "learning"]
STOP_PHRASES = ["and", "of", "the", "learning"]

CASES = [
    ("state-of-the-art don't stop", ["state", "art", "stop"], ["state", "art", "stop"],
     ["stateoftheart", "don't", "stop"], ["don't", "stop"]),
    ("alpha - beta", ["alpha", "beta"], ["alpha", "beta"], ["alpha", None, "beta"], ["alpha", "beta"]),
    ("www.site.com word2vec x²y", ["www", "site", "com"], ["www", "site", "com"], ["wwwsitecom", None, None], []),
    ("Wikitext cats specialist cite div", ["wikitext", "cats", "specialist", "cite"], [],
     ["wikitext", "cats", "specialist", "cite", "div"], ["Wikitext", "cats", "specialist", "cite", "div"]),
    ("café ééééab (U.S.) AI", [], [], ["café", "ééééab", "us", "ai"],
     ["café", "U.S", "AI"]),
    ("machine learning rocks", ["machine", "rocks"], ["machine", "rocks"], ["machine", None, "rocks"], ["machine", "rocks"]),
    ("aa,bb cc", [], [], ["aabb", "cc"], ["aa,bb", "cc"]),
    ("echo\u00a0echo", ["echo", "echo"], ["echo", "echo"], ["echo", "echo"], ["echo", "echo"]),
    ("z" * 26 + " ok", ["z" * 26], ["z" * 26], ["z" * 26, "ok"], ["ok"]),
    ("", [], [], [], []),
    ("Category checklist catalog", ["category", "checklist", "catalog"], [], ["category", "checklist", "catalog"], ["Category", "checklist", "catalog"]),
    # U+200B (zero-width space) is not whitespace, so it stays inside its token.
    ("tab\tsep em\u200bzero", ["tab", "sep"], ["tab", "sep"], ["tab", "sep", "em\u200bzero"],
     ["tab", "sep", "em\u200bzero"]),
]


@pytest.fixture(scope="module")
def lines(spark):
    data = [("f", i, c[0]) for i, c in enumerate(CASES)]
    return spark.createDataFrame(data, "path STRING, line_no INT, line STRING")


def by_line(df):
    return {r.line_no: r.tokens for r in df.select("line_no", "tokens").collect()}


@pytest.mark.parametrize("profile,col,stop", [
    (tokens.ngram_tokens, 1, STOP_TOKENS),
    (tokens.pairs_tokens, 2, STOP_TOKENS),
    (tokens.bigram_tokens, 3, STOP_PHRASES),
    (tokens.cased_tokens, 4, STOP_PHRASES),
])
def test_profiles(lines, profile, col, stop):
    got = by_line(profile(lines, stop))
    for i, case in enumerate(CASES):
        assert got[i] == case[col], (case[0], got[i])


def test_long_stoplists_join_instead_of_inlining(spark, lines):
    stop = spark.createDataFrame([(w,) for w in STOP_TOKENS], "word STRING")
    for profile, col in ((tokens.ngram_tokens, 1), (tokens.pairs_tokens, 2), (tokens.bigram_tokens, 3),
                         (tokens.cased_tokens, 4)):
        inline = by_line(profile(lines, STOP_TOKENS))
        joined = by_line(profile(lines, stop))
        assert inline == joined, profile.__name__


def test_token_mode_keeps_case(spark):
    lines = spark.createDataFrame([("f", 1, "The the THE")], "path STRING, line_no INT, line STRING")
    assert by_line(tokens.ngram_tokens(lines, ["The"]))[1] == ["the", "the", "the"]
    assert by_line(tokens.ngram_tokens(lines, ["the"]))[1] == []


def test_filter_steps_compose_to_the_profiles(lines):
    from pyspark.sql import functions as F

    from wordshift.functions.text import MARKUP_PAIRS, PUNCT, split_ws
    from wordshift.operators import filters

    spaced = lines.withColumn("tokens", split_ws(F.translate(F.lower("line"), PUNCT, " " * len(PUNCT))))
    steps = filters.drop_affixes(filters.drop_markup_words(filters.remove_stopwords(
        filters.keep_ascii_words(spaced), STOP_TOKENS), MARKUP_PAIRS))
    assert by_line(steps) == by_line(tokens.pairs_tokens(lines, STOP_TOKENS))
    stripped = lines.withColumn("tokens", F.transform(split_ws(F.col("line")), lambda w: F.btrim(w, F.lit(PUNCT))))
    cased = filters.keep_letter_ratio(filters.drop_symbol_words(filters.keep_length(filters.drop_url_words(
        filters.drop_digit_words(filters.remove_stopwords(stripped.withColumn(
            "tokens", F.filter("tokens", lambda w: F.length(w) > 0)), STOP_PHRASES, lowercase=True))))))
    assert by_line(cased) == by_line(tokens.cased_tokens(lines, STOP_PHRASES))


def test_tail_of_sorted_counts(spark):
    from wordshift.operators import rank

    df = spark.createDataFrame([("a,b", 5), ("e,f", 1), ("c,d", 3)], "key STRING, count BIGINT")
    assert [(r.position, r.key) for r in rank.sort_by_count(df, last=2).orderBy("position").collect()] == [
        (2, "c,d"), (3, "a,b")]
    assert [(r.position, r.key) for r in rank.sort_by_key(df, last=1).collect()] == [(3, "e,f")]
    assert [(r.position, r.key) for r in rank.sort_by_key(df).orderBy("position").collect()] == [
        (1, "a,b"), (2, "c,d"), (3, "e,f")]
