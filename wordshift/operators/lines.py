"""Articles to lines: the line is the unit of context for every n-gram and pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordshift.functions.names import year_from_name
from wordshift.functions.text import NON_BLANK


def with_year(articles: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``year``: the date label carried by the article's file name."""
    return articles.withColumn("year", year_from_name(F.col(path_col)))


def split_lines(articles: DataFrame, text_col: str = "text", sep: str = "\n") -> DataFrame:
    """One row per non-blank piece of ``text`` split on ``sep``.

    ``line_no`` is the 1-based piece position counting blank pieces; the piece is kept
    unchanged (a trailing '\\r', tabs and leading spaces stay).
    """
    keep = [c for c in articles.columns if c != text_col]
    pieces = articles.select(*keep, F.posexplode(F.split(F.col(text_col), sep, -1)).alias("_pos", "line"))
    return (
        pieces.where(F.col("line").rlike(NON_BLANK))
        .select(*keep, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")
    )
