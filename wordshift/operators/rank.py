"""Sorts, per-group top-k and distributed row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordshift.session import ensure_checkpoint_dir


def top_k(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank.

    ``row_number() <= k`` plans as a partial ``WindowGroupLimit`` before the exchange,
    so each task ships at most k rows per group.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order) if partition_cols else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_global(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall (``TakeOrderedAndProject``), with their rank."""
    return top_k(df, [], order, k, rank_col)


def with_position(df: DataFrame, order: Sequence[Column], partition_cols: Sequence[str] = (),
                  name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based rank of each row in ``order`` (within ``partition_cols`` if given).

    Rows are range-partitioned on the sort key and checkpointed, so every row is
    shuffled once and no group ends up in one task. The per-partition row counts
    (one number per partition) give each partition's offset. Positions within a group
    are the global position minus the group's first position.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c) for c in partition_cols] + list(order)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    # One row per partition: a bounded table, so the running sum and the broadcast are cheap.
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(running), F.lit(0)).cast("bigint"))
    glob = ranged.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
    glob = glob.withColumn("_g", F.col("_off") + (F.col("_local") - F.col("_first")) + 1).drop("_off", "_first")
    if partition_cols:
        starts = glob.groupBy(*partition_cols).agg(F.min("_g").alias("_g0"))
        glob = glob.join(starts, list(partition_cols)).withColumn("_g", F.col("_g") - F.col("_g0") + 1).drop("_g0")
    return glob.withColumnRenamed("_g", name).drop("_pid", "_local")


def sort_by_count(counts: DataFrame, key: str = "key", count: str = "count", last: int | None = None) -> DataFrame:
    """Rows by ascending count, ties by key, with ``position``; ``last`` keeps only the
    final rows (the end of the sorted file) without sorting everything into one task."""
    order = [F.asc(count), F.asc(key)]
    if last is not None:
        tail = top_k_global(counts, [F.desc(count), F.desc(key)], last, "_from_end")
        total = counts.count()
        return tail.withColumn("position", F.lit(total) - F.col("_from_end") + 1).drop("_from_end")
    return with_position(counts, order)


def sort_by_key(counts: DataFrame, key: str = "key", last: int | None = None) -> DataFrame:
    """Rows by key (byte order), with ``position``; ``last`` keeps only the final rows."""
    if last is not None:
        tail = top_k_global(counts, [F.desc(key)], last, "_from_end")
        total = counts.count()
        return tail.withColumn("position", F.lit(total) - F.col("_from_end") + 1).drop("_from_end")
    return with_position(counts, [F.asc(key)])


def previous_in_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], value: str,
                      name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same group in ``order`` (NULL first).

    A lag without one task per group: rows are range-partitioned on (group, order), so
    a large group spreads over many partitions. Within a partition the lag is a window
    over that partition; the first row of a group in a partition takes the last row of
    the nearest earlier non-empty partition when it belongs to the same group. Only one
    row per partition is shipped for that step.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(c) for c in group_cols] + list(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id())).checkpoint(eager=True)
    within = Window.partitionBy("_pid", *group_cols).orderBy("_local")
    lagged = ranged.withColumn(name, F.lag(value).over(within)).withColumn("_first", F.row_number().over(within) == 1)
    tails = ranged.groupBy("_pid").agg(F.max_by(F.struct(*[F.col(c) for c in group_cols], F.col(value)),
                                                F.col("_local")).alias("_tail"))
    # One row per partition: the last row of the nearest earlier partition.
    before = Window.orderBy("_pid")
    tails = tails.withColumn("_prev_tail", F.lag("_tail").over(before)).select("_pid", "_prev_tail")
    out = lagged.join(F.broadcast(tails), "_pid", "left")
    same = F.lit(True)
    for c in group_cols:
        same = same & F.col(f"_prev_tail.{c}").eqNullSafe(F.col(c))
    fill = F.when(F.col("_first") & F.col("_prev_tail").isNotNull() & same, F.col(f"_prev_tail.{value}"))
    return out.withColumn(name, F.coalesce(F.col(name), fill)).drop("_pid", "_local", "_first", "_prev_tail")
