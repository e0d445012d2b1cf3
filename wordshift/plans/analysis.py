"""Vocabulary analyses over the yearly corpus: growth, emerging words, word association,
co-occurrence graphs, cheap sketches for sizing, and learned word vectors.

Inputs: ``article_texts`` and ``stoplist_lines``; years come from the file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordshift.operators import graph, pairs, rank, sketches, text_rank, tokens
from wordshift.plans import corpus
from wordshift.session import ensure_checkpoint_dir

FOUR_DIGITS = r"\A[0-9]{4}\z"
TOP_K = 10


def dated_ngram_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, year, line_no, tokens) of dated files under the n-gram rules."""
    lines = corpus.lines_of(corpus.articles(spark, data_dir).where(F.col("year").isNotNull()))
    return tokens.ngram_tokens(lines, corpus.token_stoplist(spark, data_dir))


def yearly_corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: files, lines, filtered tokens, distinct words and words first seen that year."""
    arts = corpus.articles(spark, data_dir).where(F.col("year").isNotNull())
    files = arts.groupBy("year").agg(F.count(F.lit(1)).alias("files"))
    toks = tokens.ngram_tokens(corpus.lines_of(arts), corpus.token_stoplist(spark, data_dir))
    toks = toks.select("year", "tokens").checkpoint(eager=True)
    per_year = toks.groupBy("year").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.size("tokens")).alias("tokens"))
    words = toks.select("year", F.explode("tokens").alias("word")).distinct()
    distinct_words = words.groupBy("year").agg(F.count(F.lit(1)).alias("distinct_words"))
    first = words.where(F.col("year").rlike(FOUR_DIGITS)).groupBy("word").agg(F.min("year").alias("year"))
    new = first.groupBy("year").agg(F.count(F.lit(1)).alias("_new"))
    out = files.join(per_year, "year", "left").join(distinct_words, "year", "left").join(new, "year", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "year", F.col("files").cast("bigint"), F.coalesce("lines", zero).alias("lines"),
        F.coalesce("tokens", zero).cast("bigint").alias("tokens"),
        F.coalesce("distinct_words", zero).alias("distinct_words"),
        F.when(F.col("year").rlike(FOUR_DIGITS), F.coalesce("_new", zero)).alias("new_words"))


def emerging_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k words per year whose share of the year's tokens rose most from the year before."""
    toks = dated_ngram_tokens(spark, data_dir).where(F.col("year").rlike(FOUR_DIGITS))
    counts = toks.select("year", F.explode("tokens").alias("word")).groupBy("year", "word").agg(
        F.count(F.lit(1)).alias("count")).checkpoint(eager=True)
    totals = counts.groupBy("year").agg(F.sum("count").alias("_n"))
    prev_year = F.lpad((F.col("year").cast("int") - 1).cast("string"), 4, "0")
    cur = counts.join(totals, "year").withColumn("_prev_year", prev_year)
    prev_tot = totals.select(F.col("year").alias("_prev_year"), F.col("_n").alias("_pn")).where(F.col("_pn") > 0)
    prev_cnt = counts.select(F.col("year").alias("_prev_year"), "word", F.col("count").alias("prev_count"))
    joined = cur.join(prev_tot, "_prev_year").join(prev_cnt, ["_prev_year", "word"], "left")
    prev = F.coalesce("prev_count", F.lit(0))
    rise = F.col("count") / F.col("_n") - prev / F.col("_pn")
    scored = joined.select("year", "word", "count", prev.cast("bigint").alias("prev_count"), rise.alias("rise"))
    top = rank.top_k(scored, ["year"], [F.desc("rise"), F.asc("word")], k)
    return top.select("year", F.col("rank").cast("int"), "word", "count", "prev_count", "rise")


def pair_margins(token_lines: DataFrame) -> DataFrame:
    """(year, word, as_first, as_second): pairs of different words that a word begins or ends.

    Needs no pairs: a word at 0-based position i of m has m - 1 - i words after it and i before
    it; c equal words in a line make c(c-1)/2 pairs that do not count.
    """
    places = token_lines.select("year", F.monotonically_increasing_id().alias("_line"), "tokens").select(
        "year", "_line", F.size("tokens").alias("_m"), F.posexplode("tokens").alias("_i", "word"))
    in_line = places.groupBy("year", "_line", "word").agg(
        F.count(F.lit(1)).alias("_c"), F.sum(F.col("_m") - 1 - F.col("_i")).alias("_after"), F.sum("_i").alias("_before"))
    equal = F.expr("_c * (_c - 1) div 2")
    return in_line.groupBy("year", "word").agg(F.sum(F.col("_after") - equal).alias("as_first"),
                                               F.sum(F.col("_before") - equal).alias("as_second"))


def pair_association_by_year(spark: SparkSession, data_dir: str, min_count: int = 5, k: int = TOP_K) -> DataFrame:
    """Per year, the k ordered pairs with the highest pointwise mutual information among
    pairs seen at least ``min_count`` times; margins come from all pairs of the year."""
    ensure_checkpoint_dir(spark)
    toks = corpus.dated_pair_tokens(spark, data_dir).select("year", "tokens").checkpoint(eager=True)
    margins = pair_margins(toks).checkpoint(eager=True)
    n = margins.groupBy("year").agg(F.sum("as_first").alias("_N"))
    rows = margins.select("year", F.col("word").alias("word_1"), F.col("as_first").alias("_row"))
    cols = margins.select("year", F.col("word").alias("word_2"), F.col("as_second").alias("_col"))
    strong = pairs.pair_counts(toks, ["year"]).where(F.col("count") >= min_count)
    strong = strong.join(n, "year").join(rows, ["year", "word_1"]).join(cols, ["year", "word_2"])
    pmi = F.log(F.col("count").cast("double") * F.col("_N") / (F.col("_row").cast("double") * F.col("_col")))
    scored = strong.select("year", "word_1", "word_2", "count", pmi.alias("pmi"))
    top = rank.top_k(scored, ["year"], [F.desc("pmi"), F.desc("count"), F.asc("word_1"), F.asc("word_2")], k)
    return top.select("year", F.col("rank").cast("int"), "word_1", "word_2", "count", "pmi")


def undirected_weights(token_lines: DataFrame, least: int = 1) -> DataFrame:
    """(year, src, dst, weight): c(a, b) + c(b, a) per unordered pair, src < dst, from ``least`` on.

    In a line whose words are sorted, both orders of a pair are the same one.
    """
    counts = pairs.pair_counts(token_lines.select("year", F.array_sort("tokens").alias("tokens")), ["year"], least=least)
    return counts.select("year", F.col("word_1").alias("src"), F.col("word_2").alias("dst"), F.col("count").alias("weight"))


def word_graph_components(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Connected components of each year's graph joining words whose two-way pair count
    reaches ``min_count``; each component is labelled by its smallest word."""
    edges = undirected_weights(corpus.dated_pair_tokens(spark, data_dir), min_count)
    return graph.connected_components(edges, ["year"])


def word_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of each word in its year's pair graph, edges a->b weighted by c(a, b)."""
    return text_rank.word_rank(corpus.dated_pair_tokens(spark, data_dir), ["year"])


def approx_distinct_words_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct n-gram-profile words per year (HyperLogLog++, 1% deviation)."""
    words = dated_ngram_tokens(spark, data_dir).select("year", F.explode("tokens").alias("word"))
    return sketches.approx_distinct(words, ["year"], F.col("word"), "distinct_words")


def approx_distinct_pairs_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pairs per year and the exact number of pair occurrences.

    Occurrences need no pair generation: a line of m tokens has m(m-1)/2 position
    pairs, less c(c-1)/2 for each word seen c times. Distinct pairs are counted with a
    HyperLogLog++ sketch over the id pairs of each task, which come once each, so only
    lines and sketches are shuffled.
    """
    toks = corpus.dated_pair_tokens(spark, data_dir).select(
        "year", "tokens", F.monotonically_increasing_id().alias("_line")).checkpoint(eager=True)
    m = F.size("tokens").cast("bigint")
    all_pairs = toks.groupBy("year").agg(F.sum(m * (m - 1) / 2).cast("bigint").alias("_all"))
    per_word = toks.select("year", "_line", F.explode("tokens").alias("w")).groupBy("year", "_line", "w").agg(
        F.count(F.lit(1)).alias("c"))
    same = per_word.groupBy("year").agg(F.sum(F.col("c") * (F.col("c") - 1) / 2).cast("bigint").alias("_same"))
    occ = all_pairs.join(same, "year").select("year", (F.col("_all") - F.col("_same")).alias("occurrences"))
    encoded = toks.select("year", F.transform("tokens", lambda w: F.xxhash64(w)).alias("tokens"))
    gen = pairs.pair_counts(encoded, ["year"])
    distinct = sketches.approx_distinct(gen, ["year"], F.struct("word_1", "word_2"), "distinct_pairs")
    return distinct.join(occ, "year").where(F.col("occurrences") > 0).select("year", "distinct_pairs", "occurrences")


def approx_top_pairs_by_year(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Yearly top pairs with bounded error, computed by exact pruning: words that cannot
    reach the top are dropped before pairs are generated, so the estimate is exact."""
    top = pairs.top_pairs(corpus.dated_pair_tokens(spark, data_dir), ("year",), k)
    return top.select("year", "rank", "word_1", "word_2", F.col("count").alias("est_count"))


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: lines, median, 90th and 99th percentile and maximum of pair-profile tokens per line."""
    toks = corpus.dated_pair_tokens(spark, data_dir).select("year", F.size("tokens").alias("n"))
    q = sketches.quantiles(toks, ["year"], "n", [0.5, 0.9, 0.99])
    return q.select("year", "lines", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99"), F.col("max_tokens").cast("bigint"))
