"""Stopword lists in the two loading modes the counting jobs use.

token mode  every whitespace-separated token of every line, case kept; heading
            lines contribute their tokens ('# Domain Words' gives three words)
line mode   each line stripped and lowercased as one phrase; headings stay phrases
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordshift.functions.text import split_ws, strip_ws

# Largest list that is shipped to tasks as a literal set; longer lists are joined instead.
MAX_INLINE_WORDS = 100_000


class StoplistMissing(RuntimeError):
    """A required stoplist has no entries."""


def stoplist_tokens(stoplist_lines: DataFrame) -> DataFrame:
    """(list_name, word): distinct whitespace tokens per list, case kept."""
    return (
        stoplist_lines.select("list_name", F.explode(split_ws(F.col("line"))).alias("word"))
        .distinct()
    )


def stoplist_phrases(stoplist_lines: DataFrame) -> DataFrame:
    """(list_name, phrase): distinct stripped, lowercased non-empty lines per list."""
    return (
        stoplist_lines.select("list_name", F.lower(strip_ws(F.col("line"))).alias("phrase"))
        .where(F.length("phrase") > 0)
        .distinct()
    )


def words_of(listing: DataFrame, list_name: str, column: str, required: bool = False,
             limit: int = MAX_INLINE_WORDS) -> list[str] | DataFrame:
    """Words of one list, as a Python list when at most ``limit`` long (a proven bound
    for shipping them inside the plan), else as a one-column DataFrame to join against.

    ``required`` raises when the list has no entries, as the line-mode jobs demand.
    """
    words = listing.where(F.col("list_name") == list_name).select(F.col(column).alias("word"))
    head = [r.word for r in words.limit(limit + 1).collect()]
    if required and not head:
        raise StoplistMissing(f"stoplist {list_name!r} is missing or empty")
    if len(head) <= limit:
        return sorted(head)
    return words
