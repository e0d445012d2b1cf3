"""Token profiles applied to a table of lines.

Stoplists up to a proven size travel inside the plan as literal sets (``InSet``),
so the filter runs inside the array expression with no join. Longer lists arrive
as DataFrames and are applied with a shuffle anti-join on exploded tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordshift.functions import text as T

Stop = Sequence[str] | DataFrame | None


def _inline(stop: Stop) -> list[str] | None:
    return None if isinstance(stop, DataFrame) else list(stop or ())


def drop_listed(df: DataFrame, stop: DataFrame, tokens_col: str = "tokens", keep_slots: bool = False,
                match=lambda w: w) -> DataFrame:
    """Remove (or, with ``keep_slots``, NULL out) tokens whose ``match`` form is in ``stop``.

    Used for stoplists too long to inline. What stays of a line depends on its tokens
    alone, so every distinct token sequence is exploded with positions, joined on the
    word and regrouped once, then joined back to the lines that have it. Lines that lose
    every token keep an empty array.
    """
    words = stop.select(F.col(stop.columns[0]).alias("_key")).distinct()
    ex = df.select(F.col(tokens_col).alias("_all")).distinct().select("_all", F.posexplode("_all").alias("_pos", "_w"))
    ex = ex.withColumn("_key", match(F.col("_w")))
    if keep_slots:
        hits = words.withColumn("_hit", F.lit(True))
        ex = ex.join(hits, "_key", "left").withColumn(
            "_w", F.when(F.col("_hit"), F.lit(None).cast("string")).otherwise(F.col("_w")))
    else:
        ex = ex.join(words, "_key", "left_anti")
    regrouped = ex.groupBy("_all").agg(F.array_sort(F.collect_list(F.struct("_pos", "_w"))).alias("_s"))
    regrouped = regrouped.select("_all", F.transform("_s", lambda s: s["_w"]).alias("_t"))
    out = df.join(regrouped, F.col(tokens_col) == F.col("_all"), "left")
    return out.withColumn(tokens_col, F.coalesce(F.col("_t"), F.array().cast("array<string>"))).drop("_t", "_all")


def ngram_tokens(lines: DataFrame, stop: Stop, line_col: str = "line") -> DataFrame:
    inline = _inline(stop)
    out = lines.withColumn("tokens", T.ngram_tokens_expr(F.col(line_col), inline))
    if inline is None:
        out = drop_listed(out, stop)
    return out


def pairs_tokens(lines: DataFrame, stop: Stop, line_col: str = "line") -> DataFrame:
    inline = _inline(stop)
    out = lines.withColumn("tokens", T.pairs_tokens_expr(F.col(line_col), inline))
    if inline is None:
        out = drop_listed(out, stop)
    return out


def bigram_tokens(lines: DataFrame, phrases: Stop, line_col: str = "line") -> DataFrame:
    inline = _inline(phrases)
    out = lines.withColumn("tokens", T.bigram_slots_expr(F.col(line_col), inline))
    if inline is None:
        out = drop_listed(out, phrases, keep_slots=True)
    return out


def cased_tokens(lines: DataFrame, phrases: Stop, line_col: str = "line") -> DataFrame:
    inline = _inline(phrases)
    out = lines.withColumn("tokens", T.cased_tokens_expr(F.col(line_col), inline))
    if inline is None:
        out = drop_listed(out, phrases, match=F.lower)
    return out

