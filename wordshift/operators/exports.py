"""Parsing of key<TAB>count export lines from earlier counting runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordshift.functions.text import WS_CLASS, strip_ws

# An optional sign and ASCII digits, possibly padded with whitespace.
COUNT_PATTERN = f"\\A[{WS_CLASS}]*([+-]?[0-9]+)[{WS_CLASS}]*\\z"


def parse_count_line(line: Column) -> Column:
    """Struct describing one export line.

    The line is stripped and split on tab. ``fields_ok`` says it has exactly two fields;
    ``ok`` adds that the second is an optional sign and ASCII digits, possibly padded
    with whitespace. ``key`` is the first field unchanged, ``count`` the integer.
    """
    fields = F.split(strip_ws(line), "\t", -1)
    two = F.size(fields) == 2
    raw_count = F.try_element_at(fields, F.lit(2))
    digits = F.regexp_extract(raw_count, COUNT_PATTERN, 1)
    numeric = two & raw_count.rlike(COUNT_PATTERN)
    value = digits.try_cast("bigint")
    return F.struct(
        line.alias("raw"),
        two.alias("fields_ok"),
        (numeric & value.isNotNull()).alias("ok"),
        F.when(two, F.try_element_at(fields, F.lit(1))).alias("key"),
        F.when(numeric, value).alias("count"),
    )


def export_kind(run_id: Column) -> Column:
    """Text of a run id between its first and second '_' (``run_bigram_7`` gives ``bigram``)."""
    return F.regexp_extract(run_id, r"\A[^_]*_([^_]*)", 1)
