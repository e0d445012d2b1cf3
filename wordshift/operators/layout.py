"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def default_parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition only when the scan yields fewer partitions than the cluster
    can run at once (a few large files, or one row group). Large inputs already split
    into many scan tasks and are left as they are, so they pay no extra shuffle."""
    want = min_partitions or default_parallelism(df)
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
