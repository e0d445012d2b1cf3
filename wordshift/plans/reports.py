"""Jobs over yearly report folders: the CSV files of yearly top pairs, read back and
rolled up into the data of the heatmap (largest totals) and trend (yearly series) reports.

Input: ``report_csv_lines``, one row per line of a file in a report folder. A file's
year comes from its name, never from its year column. Totals see only the yearly
top tens, so a pair missing from a year's file adds nothing for that year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordshift.operators import rank
from wordshift.sources.files import REPORT_SCHEMA
from wordshift.sources.tables import read_table

HEATMAP_PAIRS = 30
TREND_PAIRS = 2


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Data records of the .csv files: (file_name, line_no, report_dir, year, word_1, word_2, count)."""
    base = F.substring_index("file_name", "/", -1)
    csv = lines.where(F.col("file_name").endswith(".csv") & (F.col("line_no") > 1) & (F.col("line") != ""))
    rec = F.from_csv(F.col("line"), REPORT_SCHEMA, {"mode": "PERMISSIVE"})
    year = F.regexp_extract(base, r"_([^_]*)\z", 1)
    year = F.substring_index(year, ".", 1)
    return csv.select(
        "file_name", "line_no",
        F.regexp_extract("file_name", r"\A(.*)/[^/]*\z", 1).alias("report_dir"),
        year.alias("year"),
        rec["word_1"].alias("word_1"), rec["word_2"].alias("word_2"),
        rec["count"].try_cast("bigint").alias("count"),
    )


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yearly report CSV folders back, each file's year taken from its name."""
    return parse_report_lines(read_table(spark, data_dir, "report_csv_lines"))


def label(df: DataFrame) -> DataFrame:
    return df.withColumn("pair", F.concat(F.col("word_1"), F.lit(" + "), F.col("word_2")))


def totals_of(rows: DataFrame) -> DataFrame:
    return label(rows).groupBy("report_dir", "pair").agg(F.sum("count").cast("bigint").alias("total"))


def pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each reported pair over the years of its report folder."""
    return totals_of(report_rows(spark, data_dir))


def pair_heatmap_data(spark: SparkSession, data_dir: str, n: int = HEATMAP_PAIRS) -> DataFrame:
    """The n pairs with the largest totals in each report folder."""
    top = rank.top_k(pair_totals(spark, data_dir), ["report_dir"], [F.desc("total"), F.asc("pair")], n)
    return top.select("report_dir", F.col("rank").cast("int"), "pair", "total")


def yearly_sums(rows: DataFrame) -> DataFrame:
    return label(rows).groupBy("report_dir", "year", "pair").agg(F.sum("count").cast("bigint").alias("count"))


def zero_filled(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per folder year and chosen pair; count 0 where the pair is absent.

    The years-by-pairs grid is joined on the folder key, so it is built per folder
    and its size is exactly the requested output.
    """
    years = rows.select("report_dir", "year").distinct()
    grid = years.join(pairs.select("report_dir", "pair"), "report_dir")
    sums = yearly_sums(rows)
    out = grid.join(sums, ["report_dir", "year", "pair"], "left")
    return out.select("report_dir", "year", "pair", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def pair_trend_data(spark: SparkSession, data_dir: str, n: int = TREND_PAIRS) -> DataFrame:
    """Zero-filled yearly series of the n pairs with the largest totals per folder."""
    rows = report_rows(spark, data_dir)
    top = rank.top_k(totals_of(rows), ["report_dir"], [F.desc("total"), F.asc("pair")], n)
    return zero_filled(rows, top)


def trend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full year-by-pair matrix of each report folder in long form, holes set to 0."""
    rows = report_rows(spark, data_dir)
    pairs = label(rows).select("report_dir", "pair").distinct()
    return zero_filled(rows, pairs)


def trend_matrix_wide(long: DataFrame) -> DataFrame:
    """The long matrix pivoted to one column per pair, years ascending as text."""
    return long.groupBy("report_dir", "year").pivot("pair").agg(F.first("count")).na.fill(0).orderBy(
        "report_dir", "year")


def distinct_years(counts: DataFrame) -> DataFrame:
    """Years that have at least one counted pair."""
    return counts.select("year").distinct()
