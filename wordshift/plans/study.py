"""The whole study as one job: from the revision log to both reports.

revision log -> earliest revision per page and 30-day window -> download work list ->
latest successful downloads of those revisions -> extracted, dated, de-duplicated
articles -> yearly pair counts -> yearly top ten -> heatmap data (largest totals of
the top tens) and trend data (yearly series of the two largest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordshift.operators import pairs, rank, revisions as R
from wordshift.operators.lines import split_lines
from wordshift.operators.tokens import pairs_tokens
from wordshift.plans.corpus import token_stoplist
from wordshift.plans.pages import build_articles
from wordshift.plans.reports import HEATMAP_PAIRS, TREND_PAIRS, label, zero_filled
from wordshift.plans.revisions import worklist
from wordshift.session import run_folder
from wordshift.sources.files import write_corpus, write_yearly_csv
from wordshift.sources.tables import read_table


def vocabulary_report(spark: SparkSession, revisions: DataFrame, pages: DataFrame, fetches: DataFrame,
                      stopwords, out_dir: str, k: int = 10) -> DataFrame:
    """Run the study; writes the corpus and yearly CSV files under ``out_dir`` and returns
    (report, year, rank, pair, value): heatmap rows carry totals, trend rows yearly counts."""
    sample = R.sample_revisions(revisions)
    work = worklist(sample, pages).checkpoint(eager=True)
    work.write.mode("overwrite").parquet(f"{out_dir}/worklist")
    wanted = fetches.join(work.select("rev_id"), "rev_id", "left_semi")
    articles = build_articles(wanted)
    write_corpus(articles.select("name", "title", "month", "day", "edit_date", "text", "file_name", "rev_id", "year"),
                 f"{out_dir}/corpus")
    corpus = spark.read.parquet(f"{out_dir}/corpus").drop("year_dir").where(F.col("year").isNotNull())
    lines = split_lines(corpus.select(F.col("name").alias("path"), "year", "text"))
    top = pairs.top_pairs(pairs_tokens(lines, stopwords), ("year",), k).checkpoint(eager=True)
    write_yearly_csv(top, f"{out_dir}/reports")
    rows = label(top.withColumn("report_dir", F.lit(out_dir)))
    totals = rows.groupBy("report_dir", "pair").agg(F.sum("count").cast("bigint").alias("total"))
    heat = rank.top_k(totals, ["report_dir"], [F.desc("total"), F.asc("pair")], HEATMAP_PAIRS)
    trend_pairs = rank.top_k(totals, ["report_dir"], [F.desc("total"), F.asc("pair")], TREND_PAIRS)
    trend = zero_filled(rows.select("report_dir", "year", "word_1", "word_2", "count"), trend_pairs)
    trend = trend.join(trend_pairs.select("pair", "rank"), "pair")
    return heat.select(F.lit("heatmap").alias("report"), F.lit(None).cast("string").alias("year"),
                       F.col("rank").cast("int"), "pair", F.col("total").alias("value")).unionByName(
        trend.select(F.lit("trend").alias("report"), "year", F.col("rank").cast("int"), "pair",
                     F.col("count").alias("value")))


def end_to_end_vocabulary_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole study from the revision log, page titles, downloads and the stoplist."""
    return vocabulary_report(
        spark, read_table(spark, data_dir, "revision_log"), read_table(spark, data_dir, "wiki_pages"),
        read_table(spark, data_dir, "page_fetches"), token_stoplist(spark, data_dir),
        out_dir or run_folder(spark, "vocabulary_report"))
