"""Row generators: n-grams, adjacent bigrams and position pairs of a token array.

Pair generation is quadratic in line length, so identical lines are merged with a weight
before any pair is produced. To count pairs, ``shared_lines`` deals the lines out by first
word, so that pairs are counted where they arise; ``line_pairs`` cuts lines into blocks of
anchor positions, for uses that need no counts. No line's pairs are ever built in one
array, and no line is truncated.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordshift.operators.layout import default_parallelism
from wordshift.session import ensure_checkpoint_dir

# Anchor positions per block: bounds the pairs one block row can produce to
# ANCHOR_BLOCK * (line length), so long lines split into many balanced tasks.
ANCHOR_BLOCK = 64


def ngrams(df: DataFrame, n: int = 3, tokens_col: str = "tokens", prefix: str = "word_",
           keep: Sequence[str] | None = None) -> DataFrame:
    """One row per window of ``n`` consecutive tokens; columns ``word_0 .. word_{n-1}``.

    A line with m < n tokens gives nothing, otherwise m - n + 1 rows.
    """
    if n < 1:
        raise ValueError(f"n-gram length must be at least 1, got {n}")
    keep = [c for c in (keep if keep is not None else df.columns) if c != tokens_col]
    t = F.col(tokens_col)
    starts = F.when(F.size(t) >= n, F.sequence(F.lit(1), F.size(t) - n + 1))
    grams = df.select(*keep, F.explode(F.transform(starts, lambda i: F.slice(t, i, n))).alias("_g"))
    return grams.select(*keep, *[F.col("_g")[k].alias(f"{prefix}{k}") for k in range(n)])


def adjacent_bigrams(df: DataFrame, tokens_col: str = "tokens", keep: Sequence[str] | None = None) -> DataFrame:
    """Neighbouring slots (i, i+1) where both are non-NULL; NULL slots break adjacency."""
    keep = [c for c in (keep if keep is not None else df.columns) if c != tokens_col]
    t = F.col(tokens_col)
    m = F.size(t)
    zipped = F.zip_with(
        F.slice(t, 1, m - 1), F.slice(t, 2, m - 1),
        lambda a, b: F.struct(a.alias("word_1"), b.alias("word_2")),
    )
    both = F.filter(zipped, lambda p: p["word_1"].isNotNull() & p["word_2"].isNotNull())
    out = df.select(*keep, F.explode(F.when(m >= 2, both)).alias("_p"))
    return out.select(*keep, "_p.word_1", "_p.word_2")


def fanout_partitions(df: DataFrame) -> int:
    """Tasks for a fan-out stage: a few per core, so uneven blocks still balance."""
    return 4 * default_parallelism(df)


def pair_blocks(df: DataFrame, group_cols: Sequence[str], tokens_col: str = "tokens",
                block: int = ANCHOR_BLOCK) -> DataFrame:
    """Cut each line into anchor blocks and merge identical (group, tokens, block) rows.

    Returns ``group_cols + [tokens, _b, _w]``: ``_b`` is the first anchor (0-based) and
    ``_w`` how many lines share the row. The aggregation has a map-side partial step,
    so a line repeated in a third of all files costs one row per task before the shuffle.
    """
    t = F.col(tokens_col)
    m = F.size(t)
    # The size guard sits inside the generator: a separate filter would be pushed below
    # the projection and make the plan evaluate the tokenizer twice.
    starts = F.when(m >= 2, F.sequence(F.lit(0), m - 2, F.lit(block)))
    blocks = df.select(*group_cols, t.alias("tokens"), F.explode(starts).alias("_b"))
    merged = blocks.groupBy(*group_cols, "tokens", "_b").agg(F.count(F.lit(1)).alias("_w"))
    # The merged blocks are few bytes but fan out quadratically: spread them round-robin
    # over a fixed number of tasks, which adaptive execution will not coalesce.
    return merged.repartition(fanout_partitions(df))


def block_pairs(blocks: DataFrame, group_cols: Sequence[str], keep_equal: bool = False,
                block: int = ANCHOR_BLOCK) -> DataFrame:
    """Position pairs i < j whose anchor i lies in the row's block, weighted by ``_w``.

    With ``keep_equal`` False, pairs of equal words are skipped.
    """
    t = F.col("tokens")
    m = F.size(t)
    anchors = blocks.select(
        *group_cols, "tokens", "_b", "_w",
        F.posexplode(F.slice(t, F.col("_b") + 1, F.lit(block))).alias("_i", "word_1"))
    partners = F.slice(t, F.col("_b") + F.col("_i") + 2, m)
    pairs = anchors.select(*group_cols, "_w", "word_1", F.explode(partners).alias("word_2"))
    if not keep_equal:
        pairs = pairs.where(F.col("word_1") != F.col("word_2"))
    return pairs


def line_pairs(df: DataFrame, group_cols: Sequence[str], tokens_col: str = "tokens",
               keep_equal: bool = False, block: int = ANCHOR_BLOCK) -> DataFrame:
    """Weighted position pairs ``group_cols + [_w, word_1, word_2]`` of every line."""
    return block_pairs(pair_blocks(df, group_cols, tokens_col, block), group_cols, keep_equal, block)


# Position pairs that are counted together in one task at most: bounds its time.
MOST_PAIRS = 1 << 27
# Fewer pairs than this are not divided further.
SHARE_PAIRS = 1 << 23
# Words come from lines split at whitespace, so none holds a line feed.
_JOINT = "\n"


def shared_lines(df: DataFrame, group_cols: Sequence[str], tokens_col: str = "tokens",
                 share_pairs: int = SHARE_PAIRS, most_pairs: int | None = None) -> DataFrame:
    """Lines dealt out so that all pairs with one first word in one group meet in one partition.

    Identical lines are merged with a weight ``_w``. A group with more than ``share_pairs``
    position pairs is divided into ``_shares`` by the hash of the first word; each share
    gets a line from its earliest such word on. Shuffling lines instead of their pairs
    moves each word once per share at most, not once per pair. With ``most_pairs``, shares
    grow up to that many pairs while every core still gets some. The lines of a partition
    are sorted by group and share.
    """
    ensure_checkpoint_dir(df.sparkSession)
    t = F.col(tokens_col)
    # The size guard sits inside the generator: a separate filter would be pushed below
    # the projection and make the plan evaluate the tokenizer twice.
    texts = df.select(*group_cols, F.explode(F.when(F.size(t) >= 2, F.array(F.array_join(t, _JOINT)))).alias("_text"))
    lines = texts.groupBy(*group_cols, "_text").agg(F.count(F.lit(1)).alias("_w")).checkpoint(eager=True)
    words = F.split("_text", _JOINT, -1)
    m = F.size(words).cast("bigint")
    group = F.xxhash64(F.lit(0), *group_cols)
    sizes = lines.groupBy(group.alias("group")).agg(F.sum(m * (m - 1) / 2).alias("n"))
    if most_pairs:
        total = sizes.agg(F.sum("n")).first()[0] or 0
        share_pairs = max(share_pairs, min(most_pairs, total / (2 * default_parallelism(df))))
    by_shares = defaultdict(list)
    # Groups above the bound are at most as many as the corpus has bounds' worth of pairs.
    for r in sizes.where(F.col("n") > share_pairs).collect():
        by_shares[1 << math.ceil(math.log2(r.n / share_pairs))].append(r.group)
    shares = F.lit(1)
    for n, groups in by_shares.items():
        shares = F.when(group.isin(groups), n).otherwise(shares)
    parts = max(fanout_partitions(df), 2 * sum(n * len(groups) for n, groups in by_shares.items()))
    marked = lines.select(*group_cols, "_w", shares.alias("_shares"), words.alias("_words")).withColumn(
        "_marks", F.transform(F.slice("_words", 1, F.size("_words") - 1), lambda w: _share(w, F.col("_shares"))))
    dealt = marked.select("*", F.explode(F.array_distinct("_marks")).alias("_share"))
    rest = F.slice("_words", F.array_position("_marks", F.col("_share")).cast("int"), F.size("_words"))
    dealt = dealt.select(*group_cols, "_w", F.array_join(rest, _JOINT).alias("_text"), "_shares", "_share")
    dealt = dealt.repartition(parts, *group_cols, "_share").sortWithinPartitions(*group_cols, "_share")
    return dealt.select(*group_cols, "_share", "_shares", "_w", words.cast(df.schema[tokens_col].dataType).alias("tokens"))


def _share(word: Column, shares: Column) -> Column:
    """By the part before a comma, so that pairs whose comma-joined keys are equal share it too."""
    return F.pmod(F.xxhash64(F.substring_index(word.cast("string"), ",", 1)), shares).cast("int")


def own_firsts() -> Column:
    """For each token of ``shared_lines``, whether its pairs with later ones belong to the row's share."""
    return F.transform("tokens", lambda w: (F.col("_shares") == 1) | (_share(w, F.col("_shares")) == F.col("_share")))


def shared_pairs(lines: DataFrame, group_cols: Sequence[str], keep_equal: bool = False) -> DataFrame:
    """Position pairs ``group_cols + [_share, _w, word_1, word_2]`` of ``shared_lines``, each in its share."""
    m = F.size("tokens")
    first = lines.select("*", F.posexplode(F.slice("tokens", 1, m - 1)).alias("_i", "word_1"))
    first = first.where((F.col("_shares") == 1) | (_share(F.col("word_1"), F.col("_shares")) == F.col("_share")))
    pairs = first.select(*group_cols, "_share", "_w", "word_1", F.explode(F.slice("tokens", F.col("_i") + 2, m)).alias("word_2"))
    return pairs if keep_equal else pairs.where(F.col("word_1") != F.col("word_2"))


def encode_words(df: DataFrame, tokens_col: str = "tokens") -> tuple[DataFrame, DataFrame]:
    """Replace each token by its 64-bit xxhash; return (encoded lines, dictionary).

    The dictionary is ``(word_id, word)`` for every distinct word. Callers must check
    ``has_collisions`` before trusting ids, because two words could share a hash.
    """
    encoded = df.withColumn(tokens_col, F.transform(tokens_col, lambda w: F.xxhash64(w)))
    words = df.select(F.explode(tokens_col).alias("word")).distinct()
    dictionary = words.select(F.xxhash64("word").alias("word_id"), "word")
    return encoded, dictionary


def has_collisions(dictionary: DataFrame) -> bool:
    """True when two distinct words of the dictionary share an id."""
    clash = dictionary.groupBy("word_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return bool(clash.limit(1).count())


def cased_line_pairs(df: DataFrame, group_cols: Sequence[str] = (), tokens_col: str = "tokens") -> DataFrame:
    """Every position pair i < j, equal words included (the cased profile's generator)."""
    return line_pairs(df, group_cols, tokens_col, keep_equal=True)
