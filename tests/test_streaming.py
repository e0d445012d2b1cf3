"""Streams stopped and resumed from their checkpoints end with the batch results."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wordshift.operators import tokens
from wordshift.sources.tables import SCHEMAS
from tests.conftest import rows


def land(df, folder, order_col, parts):
    """Write ``df`` into ``parts`` files named in ``order_col`` order (arrival order)."""
    ordered = df.withColumn("_bucket", F.ntile(parts).over(Window.orderBy(order_col))).cache()
    for b in range(1, parts + 1):
        ordered.where(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.parquet(
            os.path.join(folder, f"arrival={b:03d}"))


def stream_of(spark, folder, table):
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_count_totals_upsert_counts_a_run_once(spark, sf001, scratch):
    from wordshift.plans import exports

    store_dir = f"{scratch}/totals"
    runs = [r.run_id for r in spark.read.parquet(f"{sf001}/count_export_lines.parquet").select("run_id").distinct()
            .collect()]
    exports.count_totals_upsert(spark, sf001, store_dir, runs[:1])
    exports.count_totals_upsert(spark, sf001, store_dir, runs[:1])
    got = exports.count_totals_upsert(spark, sf001, store_dir, runs)
    assert rows(got) == rows(exports.count_totals(spark, sf001))
