"""Article file names: base name, year label and the title/date fields they carry.

Names look like ``article_<title>_<year>_<month>_<day>.txt``. Titles may contain
``_``, so fields are counted from the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """The text after the last '/'."""
    return F.substring_index(path, "/", -1)


def name_fields(path: Column) -> Column:
    """Base name without one trailing '.txt', split on '_' (empty fields kept)."""
    stem = F.regexp_replace(base_name(path), r"\.txt\z", "")
    return F.split(stem, "_", -1)


def year_from_name(path: Column) -> Column:
    """Third field from the end of the name, as text; NULL with fewer than three fields."""
    fields = name_fields(path)
    return F.when(F.size(fields) >= 3, F.try_element_at(fields, F.lit(-3)))


def parse_article_name(path: Column) -> Column:
    """Struct of title, year, month, day text fields; all NULL unless the name has
    at least four fields and starts with 'article'."""
    fields = name_fields(path)
    n = F.size(fields)
    ok = (n >= 4) & (F.try_element_at(fields, F.lit(1)) == "article")
    title = F.array_join(F.slice(fields, 2, n - 4), "_")
    return F.struct(
        F.when(ok, title).alias("title"),
        F.when(ok, F.try_element_at(fields, F.lit(-3))).alias("year"),
        F.when(ok, F.try_element_at(fields, F.lit(-2))).alias("month"),
        F.when(ok, F.try_element_at(fields, F.lit(-1))).alias("day"),
    )


def strict_name_date(year: Column, month: Column, day: Column) -> Column:
    """A real date from a four-digit year, month 1-12 without leading zero and a 1-2 digit day."""
    valid = (
        year.rlike(r"\A[0-9]{4}\z")
        & month.rlike(r"\A([1-9]|1[0-2])\z")
        & day.rlike(r"\A[0-9]{1,2}\z")
    )
    return F.when(
        valid,
        F.try_to_date(F.format_string("%s-%s-%s", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd"),
    )
