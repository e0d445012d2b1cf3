"""Token filters as composable DataFrame steps over a ``tokens`` array column.

Each step keeps the row and filters the array in place (``filter(tokens, predicate)``),
so steps chain in any order without shuffles. The token profiles in
``wordshift.operators.tokens`` fuse the same predicates into one expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordshift.functions import text as T


def _keep(df: DataFrame, predicate, col: str = "tokens") -> DataFrame:
    return df.withColumn(col, F.filter(col, predicate))


def keep_ascii_words(df: DataFrame, min_len: int = 3, col: str = "tokens") -> DataFrame:
    """Keep tokens made only of ``min_len`` or more letters a-z."""
    return _keep(df, lambda w: w.rlike(rf"\A[a-z]{{{min_len},}}\z"), col)


def drop_markup_words(df: DataFrame, words: Sequence[str] = T.MARKUP_NGRAM, col: str = "tokens") -> DataFrame:
    """Drop HTML residue words."""
    return _keep(df, lambda w: ~w.isin(list(words)), col)


def drop_affixes(df: DataFrame, prefixes: Sequence[str] = T.PAIR_PREFIXES, suffixes: Sequence[str] = T.PAIR_SUFFIXES,
                 col: str = "tokens") -> DataFrame:
    """Drop tokens starting with any prefix or ending with any suffix."""
    def hit(w: Column) -> Column:
        out = F.lit(False)
        for p in prefixes:
            out = out | w.startswith(p)
        for s in suffixes:
            out = out | w.endswith(s)
        return out
    return _keep(df, lambda w: ~hit(w), col)


def drop_digit_words(df: DataFrame, col: str = "tokens") -> DataFrame:
    """Drop tokens holding any Unicode decimal or digit character."""
    return _keep(df, lambda w: ~T.has_digit(w), col)


def drop_url_words(df: DataFrame, col: str = "tokens") -> DataFrame:
    """Drop tokens starting with 'www.' or containing '.com', '.org' or '.edu' (lowercase form)."""
    return _keep(df, lambda w: ~F.lower(w).rlike(T.URL_LIKE), col)


def keep_length(df: DataFrame, lo: int = 2, hi: int = 25, col: str = "tokens") -> DataFrame:
    """Keep tokens of ``lo`` to ``hi`` code points (lowercase form), inclusive."""
    return _keep(df, lambda w: F.length(F.lower(w)).between(lo, hi), col)


def drop_symbol_words(df: DataFrame, col: str = "tokens") -> DataFrame:
    """Drop tokens holding a maths or markup symbol, the hyphen included."""
    return _keep(df, lambda w: ~F.lower(w).rlike(T.SYMBOL), col)


def keep_letter_ratio(df: DataFrame, col: str = "tokens") -> DataFrame:
    """Keep tokens with at least max(2, floor(length / 2)) letters a-z (lowercase form)."""
    def ok(w: Column) -> Column:
        lw = F.lower(w)
        return F.regexp_count(lw, F.lit("[a-z]")) >= F.greatest(F.lit(2), F.floor(F.length(lw) / 2))
    return _keep(df, ok, col)


def remove_stopwords(df: DataFrame, stopwords: Sequence[str], keep_slots: bool = False, lowercase: bool = False,
                     col: str = "tokens") -> DataFrame:
    """Remove listed tokens, or with ``keep_slots`` replace them by NULL so they still
    break adjacency. ``lowercase`` compares the lowercase form of each token."""
    words = list(stopwords)

    def listed(w: Column) -> Column:
        return (F.lower(w) if lowercase else w).isin(words) if words else F.lit(False)

    if keep_slots:
        return df.withColumn(col, F.transform(col, lambda w: F.when(listed(w), F.lit(None)).otherwise(w)))
    return _keep(df, lambda w: ~listed(w), col)
