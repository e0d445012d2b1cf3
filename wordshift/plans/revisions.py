"""Jobs over the revision log, page titles and page downloads: landing the raw log,
sampling one revision per page per 30-day window, and planning the downloads.

Inputs: ``revision_log`` (one row per delivered revision record; repeated deliveries
are exact copies and late records are common), ``wiki_pages`` and ``page_fetches``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordshift.operators import revisions as R
from wordshift.session import run_folder
from wordshift.sources.files import write_manifest
from wordshift.sources.tables import read_table

# Permalink of a revision: the page title with spaces as '_' and the revision id.
PERMALINK_BASE = "https://lexipedia.example.org/w/index.php"


def revision_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw log as one row per revision, partitioned by year; conflicting
    rev_ids (deliveries that differ) go to a quarantine table instead. A large year is
    split over several tasks and files."""
    out = out_dir or run_folder(spark, "revision_log")
    clean, conflicts = R.split_conflicts(read_table(spark, data_dir, "revision_log"))
    clean = clean.withColumn("year", F.year("ts"))
    clean.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(f"{out}/revisions")
    conflicts.write.mode("overwrite").parquet(f"{out}/quarantine")
    landed = spark.read.schema(
        "rev_id BIGINT, page_id BIGINT, parent_id BIGINT, ts TIMESTAMP_NTZ, editor STRING, minor BOOLEAN, "
        "size_bytes BIGINT, comment STRING, seen_at TIMESTAMP_NTZ, year INT").parquet(f"{out}/revisions")
    return landed


def manifest(spark: SparkSession, data_dir: str, start: datetime = R.SAMPLE_START,
             end: datetime = R.SAMPLE_END, step_days: int = R.SAMPLE_STEP_DAYS) -> DataFrame:
    return R.sample_revisions(read_table(spark, data_dir, "revision_log"), start, end, step_days)


def revision_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      end: datetime = R.SAMPLE_END) -> DataFrame:
    """Earliest revision of every page in every 30-day window from 2010-01-01; the
    ids are also written per page, one per line in window order."""
    sample = manifest(spark, data_dir, end=end).checkpoint(eager=True)
    write_manifest(sample, out_dir or run_folder(spark, "revision_manifest"))
    return sample


def activity(revs: DataFrame, start: datetime = R.SAMPLE_START, end: datetime = R.SAMPLE_END,
             step_days: int = R.SAMPLE_STEP_DAYS) -> DataFrame:
    windowed = R.with_window(R.one_per_revision(revs), start, end, step_days)
    return windowed.groupBy("page_id", "window_start").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_distinct("editor").alias("editors"),
        F.sum(F.col("minor").cast("bigint")).alias("minor_edits"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def revision_activity_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions, distinct editors and minor edits per page and sampling window."""
    return activity(read_table(spark, data_dir, "revision_log"))


def page_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page of the log: title, distinct revisions, first and last edit, sampled windows."""
    revs = read_table(spark, data_dir, "revision_log")
    per_page = R.one_per_revision(revs).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("revisions"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    sampled = R.sample_revisions(revs).groupBy("page_id").agg(F.count(F.lit(1)).alias("sampled_windows"))
    titles = read_table(spark, data_dir, "wiki_pages").select("page_id", "title")
    out = per_page.join(titles, "page_id", "left").join(sampled, "page_id", "left")
    return out.select("page_id", "title", "revisions", "first_ts", "last_ts",
                      F.coalesce("sampled_windows", F.lit(0)).cast("bigint").alias("sampled_windows"))


def worklist(sample: DataFrame, pages: DataFrame, base: str = PERMALINK_BASE) -> DataFrame:
    """Permalink and raw file name of each sampled revision (url NULL for an unknown page)."""
    titles = pages.select("page_id", "title")
    out = sample.select("page_id", "rev_id").join(titles, "page_id", "left")
    url = F.concat(F.lit(f"{base}?title="), F.replace(F.col("title"), F.lit(" "), F.lit("_")),
                   F.lit("&oldid="), F.col("rev_id").cast("string"))
    return out.select("page_id", "rev_id", url.alias("url"),
                      F.concat(F.lit("raw/page-"), F.col("rev_id").cast("string"), F.lit(".html")).alias("file_name"))


def fetch_worklist(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Download work list of the sampled revisions, written as a table."""
    work = worklist(manifest(spark, data_dir), read_table(spark, data_dir, "wiki_pages"))
    out = out_dir or run_folder(spark, "fetch_worklist")
    work.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fetch_summary(fetches: DataFrame) -> DataFrame:
    """Per rev_id: attempts, whether one succeeded, last status, and the latest success."""
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    return fetches.groupBy("rev_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(ok).alias("has_success"),
        F.max(F.struct("fetched_at", "fetch_id", "status")).alias("_last"),
        F.max(F.when(ok, F.struct("fetched_at", "fetch_id", "page_id"))).alias("_best"),
    )


def missing_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled revisions with no successful download yet, with attempts and last status."""
    work = worklist(manifest(spark, data_dir), read_table(spark, data_dir, "wiki_pages"))
    fetches = read_table(spark, data_dir, "page_fetches").select("rev_id", "fetch_id", "page_id", "fetched_at",
                                                                  "status", "html")
    summary = fetch_summary(fetches)
    out = work.join(summary, "rev_id", "left").where(~F.coalesce("has_success", F.lit(False)))
    return out.select("rev_id", "url", "file_name", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                      F.col("_last.status").alias("last_status"))


def latest_successful_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per revision, the latest successful download (ties to the larger fetch_id)."""
    summary = fetch_summary(read_table(spark, data_dir, "page_fetches"))
    return summary.where(F.col("_best").isNotNull()).select(
        "rev_id", F.col("_best.fetch_id").alias("fetch_id"), F.col("_best.page_id").alias("page_id"),
        F.col("_best.fetched_at").alias("fetched_at"), "attempts")


def revision_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain root, depth and root page of every revision, following parent links."""
    return R.chain_roots(read_table(spark, data_dir, "revision_log"))
