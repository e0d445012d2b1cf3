"""How the texts of an article follow each other: life spans of paragraphs, restored texts,
and the edits between two snapshots.

A snapshot is an article file whose name gives a real date. The snapshots of a title are
ordered by that date, then by path. A title may have any share of all files, so no step
puts all of its snapshots into one task: positions and neighbours come from range
partitioning, and long runs are found by sums that cancel.

Inputs: ``article_texts``, ``revision_log`` and ``wiki_pages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordshift.functions.pages import normalize_title
from wordshift.functions.text import NON_BLANK
from wordshift.operators.lines import split_lines
from wordshift.operators.rank import previous_in_group, with_position
from wordshift.operators.revisions import one_per_revision
from wordshift.plans.articles import name_checks, snapshot_line_changes
from wordshift.session import ensure_checkpoint_dir
from wordshift.sources.tables import read_table


def ordered_snapshots(files: DataFrame) -> DataFrame:
    """(path, title, edit_date, position) of the dated files; positions count from 1 in each title."""
    dated = name_checks(files.select("path")).where(F.col("edit_date").isNotNull())
    return with_position(dated.select("path", "title", "edit_date"), [F.asc("edit_date"), F.asc("path")], ["title"])


def _without_line_ends(line: Column) -> Column:
    return F.regexp_replace(line, "\r+\\z", "")


def runs(held: DataFrame, keys: list[str], at: str, first: list[str], last: list[str]) -> DataFrame:
    """Longest runs of consecutive values of ``at`` among the rows of each key.

    Returns keys, start, end (exclusive), the columns ``first`` of each run's first row and
    ``last`` of its last row; rows must be distinct. Every row adds 1 at its own place and
    takes 1 away at the next, so that only the two ends of a run remain after summing: a
    key with millions of consecutive rows leaves two.
    """
    edge = lambda place, change, columns: F.struct(
        place.alias("_at"), F.lit(change).alias("_change"), *[(F.col(c) if c in columns else F.lit(None).cast(held.schema[c].dataType)).alias(c) for c in first + last])
    edges = held.select(*keys, F.explode(F.array(edge(F.col(at), 1, first), edge(F.col(at) + 1, -1, last))).alias("_e")).select(*keys, "_e.*")
    left = edges.groupBy(*keys, "_at").agg(F.sum("_change").alias("_change"), *[F.max(c).alias(c) for c in first + last]).where(F.col("_change") != 0)
    following = Window.partitionBy(*keys).orderBy("_at")
    paired = left.withColumns({"_end": F.lead("_at").over(following)} | {c: F.lead(c).over(following) for c in last})
    return paired.where(F.col("_change") > 0).select(*keys, F.col("_at").alias("start"), F.col("_end").alias("end"), *first, *last)


def paragraph_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each paragraph of an article survives: one row for each unbroken run of
    snapshots that hold the line, with its first and last date, and the date of the snapshot
    that no longer holds it (NULL if the run reaches the last one). Lines compare as exact
    text without carriage returns at the end."""
    ensure_checkpoint_dir(spark)
    texts = read_table(spark, data_dir, "article_texts").select("path", "text")
    snapshots = ordered_snapshots(texts).checkpoint(eager=True)
    following = snapshots.select("title", (F.col("position") - 1).alias("position"), F.col("edit_date").alias("removed_date"))
    dated = snapshots.join(following, ["title", "position"], "left").withColumn("last_date", F.col("edit_date"))
    lines = split_lines(texts).select("path", _without_line_ends(F.col("line")).alias("line"))
    # runs are found on digests, so a line's text is shuffled once and not for every snapshot that holds it
    placed = lines.select("path", F.sha2("line", 256).alias("digest")).distinct().join(dated, "path")
    found = runs(placed.withColumnRenamed("edit_date", "first_date"), ["title", "digest"], "position", ["first_date"], ["last_date", "removed_date"])
    wording = lines.join(snapshots.select("path", "title"), "path").groupBy("title", F.sha2("line", 256).alias("digest")).agg(F.min("line").alias("line"))
    number = F.row_number().over(Window.partitionBy("title", "digest").orderBy("start")).cast("bigint")
    return found.withColumn("span", number).join(wording, ["title", "digest"]).select(
        "title", "line", "span", "first_date", "last_date", (F.col("end") - F.col("start")).alias("files"), "removed_date")


def restored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots that return to an earlier state of their title, with the latest snapshot in
    that state and how many snapshots between the two are undone. A state is the sequence of
    non-blank lines, without carriage returns at the end of a line."""
    texts = read_table(spark, data_dir, "article_texts").select("path", "text")
    kept = F.transform(F.filter(F.split("text", "\n", -1), lambda line: line.rlike(NON_BLANK)), _without_line_ends)
    states = texts.select("path", F.sha2(F.array_join(kept, "\n"), 256).alias("state"), F.size(kept).cast("bigint").alias("lines"))
    placed = ordered_snapshots(texts).join(states, "path")
    this = F.struct("position", "path", "edit_date")
    found = previous_in_group(placed.withColumn("_this", this), ["title", "state"], [F.asc("position")], "_this", "_earlier")
    undone = F.col("position") - F.col("_earlier.position") - 1
    return found.where(undone > 0).select("path", "title", "edit_date", F.col("_earlier.path").alias("restored_path"),
                                          F.col("_earlier.edit_date").alias("restored_date"), undone.alias("undone"), "lines")


def article_titles(pages: DataFrame) -> DataFrame:
    """(page_id, title): the title that the article files of each page carry."""
    return pages.select("page_id", normalize_title(F.concat("title", F.lit(" - "), "site")).alias("title"))


def edits_between(snapshot_dates: DataFrame, edits: DataFrame) -> DataFrame:
    """(title, edit_date, revisions, editors) of the edits that each snapshot date is the first to follow.

    ``edits`` holds (title, date, editor, revisions). A title has at most one row for each
    calendar day once its dates are distinct, so finding the next snapshot of every day is a
    small window, however busy the title; the edits then join by title and day.
    """
    days = edits.select("title", "date").distinct().withColumn("snapshot", F.lit(None).cast("date"))
    marked = days.unionByName(snapshot_dates.select("title", F.col("edit_date").alias("date"), F.col("edit_date").alias("snapshot")).distinct())
    days = marked.groupBy("title", "date").agg(F.max("snapshot").alias("snapshot"))
    onwards = Window.partitionBy("title").orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = days.select("title", "date", F.first("snapshot", ignorenulls=True).over(onwards).alias("edit_date")).where(F.col("edit_date").isNotNull())
    by_editor = edits.join(days, ["title", "date"]).groupBy("title", "edit_date", "editor").agg(F.sum("revisions").alias("revisions"))
    return by_editor.groupBy("title", "edit_date").agg(F.sum("revisions").alias("revisions"), F.count("editor").alias("editors"))


def edits_between_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: revisions and different editors since the title's snapshot before it,
    beside the lines added and removed. A revision counts for the first snapshot of its own
    or a later day; a second snapshot of the same day has none."""
    changes = snapshot_line_changes(spark, data_dir).checkpoint(eager=True)
    before = changes.select(F.col("path").alias("prev_path"), F.col("edit_date").alias("prev_date"))
    changes = changes.join(before, "prev_path", "left")
    revisions = one_per_revision(read_table(spark, data_dir, "revision_log").select("rev_id", "page_id", "ts", "editor"))
    daily = revisions.groupBy("page_id", F.col("ts").cast("date").alias("date"), "editor").agg(F.count(F.lit(1)).alias("revisions"))
    titles = article_titles(read_table(spark, data_dir, "wiki_pages")).join(changes.select("title").distinct(), "title", "left_semi")
    edits = daily.join(titles, "page_id").groupBy("title", "date", "editor").agg(F.sum("revisions").alias("revisions"))
    counts = edits_between(changes, edits.checkpoint(eager=True))
    first = F.col("prev_date").isNull() | (F.col("prev_date") < F.col("edit_date"))
    out = changes.join(counts, ["title", "edit_date"], "left")
    of_first = lambda c: F.when(first, F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint").alias(c)
    return out.select("path", "title", "edit_date", "prev_date", of_first("revisions"), of_first("editors"), "added", "removed")
