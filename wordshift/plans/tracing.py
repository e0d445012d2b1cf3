"""Checks of reported figures: the lines behind each yearly top pair, and how evenly pages and
years are covered from the revision sample to the article files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordshift.operators import pairs
from wordshift.plans.articles import latest_of, name_checks
from wordshift.plans.corpus import TOP_K, dated_pair_tokens
from wordshift.plans.pages import page_extraction_checks
from wordshift.plans.revisions import latest_successful_fetch, manifest
from wordshift.plans.snapshots import article_titles
from wordshift.sources.tables import read_table

#: Years whose top pairs are sent to every task; more are joined by a shuffle.
SHARED_YEARS = 10_000


def occurrences(tokens: Column, first: Column, second: Column) -> Column:
    """Pairs of positions i < j with ``first`` at i and ``second`` at j, in one pass over the tokens."""
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(0).cast("bigint").alias("pairs"))
    step = lambda so_far, token: F.struct(
        (so_far["seen"] + (token == first).cast("bigint")).alias("seen"),
        (so_far["pairs"] + F.when(token == second, so_far["seen"]).otherwise(0)).alias("pairs"))
    return F.aggregate(tokens, start, step, lambda so_far: so_far["pairs"])


def top_pair_sources(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Every line that a yearly top pair was counted in, with how often: the occurrences of a
    pair sum to its reported count."""
    lines = dated_pair_tokens(spark, data_dir)
    top = pairs.top_pairs(lines, ("year",), k)
    wanted = top.groupBy("year").agg(F.collect_list(F.struct("rank", "word_1", "word_2")).alias("_top")).checkpoint(eager=True)  # k pairs a year
    if wanted.count() <= SHARED_YEARS:
        wanted = F.broadcast(wanted)
    held = lambda pair: F.array_contains("tokens", pair["word_1"]) & F.array_contains("tokens", pair["word_2"])
    found = lines.join(wanted, "year").select("year", "path", "line_no", "line", "tokens", F.explode(F.filter("_top", held)).alias("_p"))
    counted = found.select("year", F.col("_p.rank").cast("int").alias("rank"), F.col("_p.word_1").alias("word_1"), F.col("_p.word_2").alias("word_2"),
                           "path", "line_no", "line", occurrences(F.col("tokens"), F.col("_p.word_1"), F.col("_p.word_2")).alias("occurrences"))
    return counted.where(F.col("occurrences") > 0)


def corpus_coverage_by_page_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page and year: sampled revisions, those downloaded, those whose page is usable, and
    the article files of the page's title in that year."""
    sampled = manifest(spark, data_dir).select("page_id", "rev_id", F.year("ts").alias("year"))
    usable = page_extraction_checks(spark, data_dir).select("fetch_id", "usable")
    fetched = latest_successful_fetch(spark, data_dir).select("rev_id", "fetch_id").join(usable, "fetch_id", "left")
    steps = sampled.join(fetched, "rev_id", "left").groupBy("page_id", "year").agg(
        F.count(F.lit(1)).alias("sampled"), F.count("fetch_id").alias("fetched"), F.count(F.when(F.col("usable"), 1)).alias("usable"))
    files = name_checks(latest_of(read_table(spark, data_dir, "article_texts").select("path")).select("path"))
    files = files.where(F.col("year").rlike(r"\A[0-9]{4}\z")).groupBy(F.col("title").alias("_title"), F.col("year").cast("int").alias("year"))
    pages = read_table(spark, data_dir, "wiki_pages")
    named = pages.select("page_id", "title").join(article_titles(pages).withColumnRenamed("title", "_title"), "page_id")
    out = steps.join(named, "page_id", "left").join(files.agg(F.count(F.lit(1)).alias("articles")), ["_title", "year"], "left")
    return out.select("page_id", "year", "title", "sampled", "fetched", "usable", F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"))
