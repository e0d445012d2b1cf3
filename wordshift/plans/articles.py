"""Jobs over uploaded article files as files: re-uploads, file-name validation, exact
duplicates and how each snapshot changed from the previous one of its title.

Input: ``article_texts``, one row per uploaded article file (path, text, upload time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordshift.functions.names import base_name, parse_article_name, strict_name_date, year_from_name
from wordshift.operators.lines import split_lines
from wordshift.operators.rank import previous_in_group
from wordshift.session import run_folder
from wordshift.sources import store
from wordshift.sources.files import year_folder
from wordshift.sources.tables import read_table


def latest_of(files: DataFrame) -> DataFrame:
    """Per base name, the file with the bytewise greatest path, and how many copies exist."""
    named = files.withColumn("base_name", base_name(F.col("path")))
    return named.groupBy("base_name").agg(F.max("path").alias("path"), F.count(F.lit(1)).alias("copies"))


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve re-uploads: the bytewise last path per base name, as overwriting would."""
    return latest_of(read_table(spark, data_dir, "article_texts").select("path"))


def name_checks(files: DataFrame) -> DataFrame:
    parsed = files.select("path", parse_article_name(F.col("path")).alias("_n"))
    parsed = parsed.select("path", "_n.title", "_n.year", "_n.month", "_n.day")
    date = strict_name_date(F.col("year"), F.col("month"), F.col("day"))
    reason = (F.when(date.isNotNull(), F.lit(None).cast("string"))
              .when(F.col("title").isNull(), F.lit("unparsed"))
              .when(F.col("month") == "0", F.lit("month_zero"))
              .otherwise(F.lit("bad_date")))
    return parsed.withColumn("edit_date", date).withColumn("reason", reason)


def article_name_checks(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Title and date fields of every file name, with the reason a name gives no real
    date; such files are written to a quarantine table."""
    checks = name_checks(read_table(spark, data_dir, "article_texts").select("path")).checkpoint(eager=True)
    checks.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        quarantine_dir or run_folder(spark, "article_name_quarantine"))
    return checks


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose non-empty text is byte-identical to another file's.

    Files are grouped by a SHA-256 digest and length of their text, so only digests
    travel through the shuffle. Each candidate is then compared in full with its
    group's first file; if a digest ever joined different texts, those groups are
    regrouped on the text itself, so the answer is exact.
    """
    files = read_table(spark, data_dir, "article_texts").select("path", "text").where(F.length("text") > 0)
    keyed = files.select("path", F.sha2("text", 256).alias("_h"), F.length("text").alias("_len"))
    groups = keyed.groupBy("_h", "_len").agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies"))
    cands = keyed.join(groups.where(F.col("copies") > 1), ["_h", "_len"]).select("path", "first_path", "copies", "_h")
    texts = files.select(F.col("path").alias("_p"), F.col("text").alias("_t"))
    check = (cands.join(texts, cands.path == texts._p).drop("_p").withColumnRenamed("_t", "_mine")
             .join(texts, F.col("first_path") == F.col("_p")).drop("_p"))
    clashes = check.where(F.col("_mine") != F.col("_t")).select("_h").distinct()
    if clashes.isEmpty():
        return cands.select("path", "first_path", "copies")
    exact = files.join(keyed.join(clashes, "_h").select("path"), "path")
    regrouped = exact.groupBy("text").agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies"))
    fixed = exact.join(regrouped.where(F.col("copies") > 1), "text").select("path", "first_path", "copies")
    return cands.join(clashes, "_h", "left_anti").select("path", "first_path", "copies").unionByName(fixed)


def snapshot_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines added, removed and kept by each dated snapshot versus the previous
    snapshot of the same title (ordered by edit date, then path)."""
    files = read_table(spark, data_dir, "article_texts")
    dated = name_checks(files.select("path")).where(F.col("edit_date").isNotNull()).select("path", "title", "edit_date")
    chain = previous_in_group(dated, ["title"], [F.col("edit_date"), F.col("path")], "path", "prev_path")
    lines = split_lines(files.join(dated.select("path"), "path", "left_semi").select("path", "text"))
    distinct_lines = lines.select("path", "line").distinct()
    sizes = distinct_lines.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    mine = distinct_lines.join(chain.select("path", "prev_path").where(F.col("prev_path").isNotNull()), "path")
    theirs = distinct_lines.select(F.col("path").alias("prev_path"), "line")
    kept = mine.join(theirs, ["prev_path", "line"]).groupBy("path").agg(F.count(F.lit(1)).alias("kept"))
    prev_sizes = sizes.select(F.col("path").alias("prev_path"), F.col("_n").alias("_pn"))
    out = (chain.join(sizes, "path", "left").join(prev_sizes, "prev_path", "left").join(kept, "path", "left"))
    n, pn, k = (F.coalesce(F.col(c), F.lit(0)) for c in ("_n", "_pn", "kept"))
    return out.select("path", "title", "edit_date", "prev_path", (n - k).cast("bigint").alias("added"),
                      (pn - k).cast("bigint").alias("removed"), k.cast("bigint").alias("kept"))


def upsert_snapshots(spark: SparkSession, batch: DataFrame, store_dir: str) -> DataFrame:
    """Fold a batch of uploaded files into the stored corpus keyed by base name, where
    the bytewise greatest path wins. Each call commits a new version partitioned by the
    name's year; repeating a batch or an interrupted call changes nothing."""
    current = store.latest(spark, store_dir)
    rows = batch.select(base_name(F.col("path")).alias("base_name"), "path", "text")
    if current:
        rows = current["corpus"].select("base_name", "path", "text").unionByName(rows)
    best = rows.groupBy("base_name").agg(F.max_by(F.struct("path", "text"), F.col("path")).alias("_b"))
    corpus = best.select("base_name", "_b.path", "_b.text").withColumn("year", year_from_name(F.col("path")))
    corpus = corpus.withColumn("year_dir", year_folder(F.col("year")))
    written = store.commit(spark, store_dir, {"corpus": corpus}, {"corpus": ["year_dir"]})
    return written["corpus"].select("base_name", "path", "text")


def corpus_snapshot_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert all uploaded article files into a stored corpus keyed by base name."""
    files = read_table(spark, data_dir, "article_texts")
    return upsert_snapshots(spark, files, store_dir or run_folder(spark, "corpus_store"))
