"""Jobs over the article corpus: lines, token profiles, n-gram and pair counts, rankings.

Inputs are the ``article_texts`` table (one row per uploaded article file) and the
``stoplist_lines`` table (stopword files, one row per line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordshift.functions.names import base_name, parse_article_name, year_from_name
from wordshift.operators import generate, pairs, rank, tokens
from wordshift.operators.counts import count_by
from wordshift.operators.layout import spread
from wordshift.operators.lines import split_lines
from wordshift.session import run_folder
from wordshift.sources import stoplists
from wordshift.sources.files import write_counts_tsv, write_yearly_csv
from wordshift.sources.tables import read_table

DEFAULT_LIST = "default"
TOP_K = 10


# ---------------------------------------------------------------- inputs

def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """article_texts with the year label of each file name."""
    df = read_table(spark, data_dir, "article_texts").select("path", "text")
    return df.withColumn("year", year_from_name(F.col("path")))


def lines_of(articles_df: DataFrame) -> DataFrame:
    """(path, year, line_no, line), spread over the cluster before tokenizing."""
    return split_lines(spread(articles_df.select("path", "year", "text")))


def token_stoplist(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST):
    listing = stoplists.stoplist_tokens(read_table(spark, data_dir, "stoplist_lines"))
    return stoplists.words_of(listing, list_name, "word")


def phrase_stoplist(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST, required: bool = True):
    listing = stoplists.stoplist_phrases(read_table(spark, data_dir, "stoplist_lines"))
    return stoplists.words_of(listing, list_name, "phrase", required=required)


# ---------------------------------------------------------------- simple projections

def article_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year label of each article file: third '_' field from the end of its base name."""
    df = read_table(spark, data_dir, "article_texts").select("path")
    return df.select("path", base_name(F.col("path")).alias("base_name"), year_from_name(F.col("path")).alias("year"))


def article_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line of every article file, with its 1-based position."""
    return lines_of(articles(spark, data_dir)).select("path", "year", "line_no", "line")


def stoplist_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-mode stopword sets: whitespace-split words, case kept."""
    return stoplists.stoplist_tokens(read_table(spark, data_dir, "stoplist_lines"))


def stoplist_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-mode stopword sets: one stripped, lowercased phrase per line."""
    return stoplists.stoplist_phrases(read_table(spark, data_dir, "stoplist_lines"))


def _profile(spark, data_dir, fn, stop) -> DataFrame:
    lines = lines_of(articles(spark, data_dir))
    return fn(lines, stop).select("path", "line_no", "tokens")


def ngram_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token sequence of each line under the n-gram rules."""
    return _profile(spark, data_dir, tokens.ngram_tokens, token_stoplist(spark, data_dir))


def pairs_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token sequence of each line under the yearly pair rules."""
    return _profile(spark, data_dir, tokens.pairs_tokens, token_stoplist(spark, data_dir))


def bigram_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot sequence of each line under the corpus bigram rules (NULL = rejected slot)."""
    return _profile(spark, data_dir, tokens.bigram_tokens, phrase_stoplist(spark, data_dir))


def cased_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token sequence of each line under the cased co-occurrence rules."""
    return _profile(spark, data_dir, tokens.cased_tokens, phrase_stoplist(spark, data_dir))


# ---------------------------------------------------------------- pair counts

def dated_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, year, line_no, tokens) of dated files under the pair rules."""
    lines = lines_of(articles(spark, data_dir).where(F.col("year").isNotNull()))
    return tokens.pairs_tokens(lines, token_stoplist(spark, data_dir))


def pair_counts(token_lines: DataFrame, group_cols=("year",), keep_equal: bool = False) -> DataFrame:
    """(group..., word_1, word_2, count) over every position pair i < j of every line."""
    return pairs.pair_counts(token_lines, list(group_cols), keep_equal)


def yearly_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered co-occurring pairs of different words per year, summed over all files."""
    return pair_counts(dated_pair_tokens(spark, data_dir))


def yearly_top_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = TOP_K) -> DataFrame:
    """The k most frequent pairs of each year (ties by word_1, word_2); also written as
    one CSV file per year. Ranked exactly without counting pairs that cannot place."""
    top = pairs.top_pairs(dated_pair_tokens(spark, data_dir), ("year",), k).checkpoint(eager=True)
    write_yearly_csv(top, out_dir or run_folder(spark, "yearly_top_pairs"))
    return top


def corpus_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years with at least one line holding two different pair-profile words."""
    toks = dated_pair_tokens(spark, data_dir)
    has_pair = F.size(F.array_distinct("tokens")) >= 2
    return toks.where(has_pair).select("year").distinct()


def true_pair_totals(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The n pairs with the largest totals over all years, from the whole corpus."""
    top = pairs.top_pairs(dated_pair_tokens(spark, data_dir).select("tokens"), (), n)
    return top.select(
        F.col("rank").cast("int"), "word_1", "word_2",
        F.concat_ws(" + ", "word_1", "word_2").alias("pair"), F.col("count").cast("bigint").alias("total"))


def yearly_top_pairs_by_page(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Top k pairs per (article title, year), titles taken from the file names."""
    arts = articles(spark, data_dir).withColumn("title", parse_article_name(F.col("path"))["title"])
    arts = arts.where(F.col("title").isNotNull() & F.col("year").isNotNull())
    lines = split_lines(spread(arts.select("path", "title", "year", "text")))
    toks = tokens.pairs_tokens(lines, token_stoplist(spark, data_dir))
    return pairs.top_pairs(toks, ("title", "year"), k)


# ---------------------------------------------------------------- n-grams

def ngram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated lines, also broken at a lone carriage return, under the n-gram rules."""
    lines = lines_of(articles(spark, data_dir).where(F.col("year").isNotNull()))
    sub = lines.select("path", "year", "line_no", F.explode(F.split("line", "\r", -1)).alias("line"))
    return tokens.ngram_tokens(sub, token_stoplist(spark, data_dir))


def yearly_ngram_counts(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Occurrences of each n-gram per year; columns word_0 .. word_{n-1}."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    grams = generate.ngrams(ngram_lines(spark, data_dir).select("year", "tokens"), n, keep=["year"])
    return count_by(grams, ["year", *[f"word_{i}" for i in range(n)]])


def yearly_top_ngrams(spark: SparkSession, data_dir: str, n: int = 3, k: int = TOP_K) -> DataFrame:
    """The k most frequent n-grams of each year."""
    words = [f"word_{i}" for i in range(n)]
    counts = yearly_ngram_counts(spark, data_dir, n)
    top = rank.top_k(counts, ["year"], [F.desc("count"), *[F.asc(w) for w in words]], k)
    return top.select("year", F.col("rank").cast("int"), *words, "count")


def yearly_top_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent filtered words of each year (the unigram case)."""
    counts = yearly_ngram_counts(spark, data_dir, 1).withColumnRenamed("word_0", "word")
    top = rank.top_k(counts, ["year"], [F.desc("count"), F.asc("word")], k)
    return top.select("year", F.col("rank").cast("int"), "word", "count")


# ---------------------------------------------------------------- corpus-wide exports

def bigram_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = lines_of(articles(spark, data_dir))
    return tokens.bigram_tokens(lines, phrase_stoplist(spark, data_dir, required=True)).select("tokens")


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word_1, word_2, count): adjacent non-rejected slots over the whole corpus."""
    return count_by(generate.adjacent_bigrams(bigram_slots(spark, data_dir), keep=[]), ["word_1", "word_2"])


def bigram_count_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corpus bigram counts keyed 'w1,w2', ordered by key and written as key<TAB>count.

    Counting goes straight to the joined key (one aggregation), and the rows come out
    of the position step already range-partitioned and sorted, so the export writes
    them without another shuffle.
    """
    pairs_ = generate.adjacent_bigrams(bigram_slots(spark, data_dir), keep=[])
    keyed = count_by(pairs_.select(F.concat_ws(",", "word_1", "word_2").alias("key")), ["key"])
    ordered = rank.with_position(keyed, [F.asc("key")])
    write_counts_tsv(ordered, out_dir or run_folder(spark, "bigram_count_export"), "key", "count", "position",
                     ordered_already=True)
    return ordered.select("key", "count", "position")


def cased_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-wide position pairs in original case, equal words included."""
    lines = lines_of(articles(spark, data_dir))
    toks = tokens.cased_tokens(lines, phrase_stoplist(spark, data_dir, required=True))
    return pairs.pair_counts(toks.select("tokens"), [], keep_equal=True)


def joined_pair_counts(token_lines: DataFrame, share_pairs: int = generate.SHARE_PAIRS) -> DataFrame:
    """(key, count) of position pairs under the key 'w1,w2'; equal words make pairs too."""
    made = generate.shared_pairs(generate.shared_lines(token_lines, [], share_pairs=share_pairs), [], keep_equal=True)
    # equal keys lie in one share, even if made of different words
    keyed = made.select("_share", F.concat_ws(",", "word_1", "word_2").alias("key"), "_w")
    return count_by(keyed, ["_share", "key"], weight="_w").drop("_share")


def cased_pair_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cased pair counts under comma-joined keys (equal keys merged), by ascending count."""
    lines = lines_of(articles(spark, data_dir))
    toks = tokens.cased_tokens(lines, phrase_stoplist(spark, data_dir, required=True)).select("tokens")
    keyed = joined_pair_counts(toks).checkpoint(eager=True)  # sorting reads it twice
    ordered = rank.with_position(keyed, [F.asc("count"), F.asc("key")])
    write_counts_tsv(ordered, out_dir or run_folder(spark, "cased_pair_export"), "key", "count", "position",
                     ordered_already=True)
    return ordered.select("key", "count", "position")
