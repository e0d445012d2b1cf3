"""A small versioned table store for jobs that are called repeatedly.

Each call writes its tables into a new ``v=<n>`` folder and then writes a commit
marker; readers see only the newest committed version. A call stopped midway leaves
an uncommitted folder that is never read, so repeating the call is safe. Earlier
versions are left in place and remain readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_committed"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, store_dir: str) -> list[tuple[int, bool]]:
    fs, root = _fs(spark, store_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), f"{MARKER}/_SUCCESS")
            out.append((int(name[2:]), bool(fs.exists(marker))))
    return sorted(out)


def latest(spark: SparkSession, store_dir: str) -> dict[str, DataFrame] | None:
    """Tables of the newest committed version, or None for an empty store."""
    committed = [v for v, ok in _versions(spark, store_dir) if ok]
    if not committed:
        return None
    folder = f"{store_dir}/v={committed[-1]}"
    names = [r.table for r in spark.read.parquet(f"{folder}/{MARKER}").collect()]
    return {name: spark.read.parquet(f"{folder}/{name}") for name in names}


def commit(spark: SparkSession, store_dir: str, tables: dict[str, DataFrame],
           partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Write ``tables`` as a new version, then mark it committed; return the written tables."""
    taken = [v for v, _ in _versions(spark, store_dir)]
    folder = f"{store_dir}/v={(max(taken) + 1) if taken else 0}"
    partition_by = partition_by or {}
    for name, df in tables.items():
        writer = df.write.mode("overwrite")
        if name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{folder}/{name}")
    spark.createDataFrame([(n,) for n in tables], "table STRING").coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{MARKER}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
