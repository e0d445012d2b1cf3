"""Declared schemas of the input tables, and a reader that applies them.

Reading with a declared schema keeps types stable across files and lets Parquet
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "wiki_pages": "page_id BIGINT, title STRING, namespace INT, site STRING, "
    "created_at TIMESTAMP_NTZ, is_redirect BOOLEAN",
    "revision_log": "rev_id BIGINT, page_id BIGINT, parent_id BIGINT, ts TIMESTAMP_NTZ, editor STRING, "
    "minor BOOLEAN, size_bytes BIGINT, comment STRING, seen_at TIMESTAMP_NTZ",
    "page_fetches": "fetch_id BIGINT, rev_id BIGINT, page_id BIGINT, url STRING, file_name STRING, "
    "fetched_at TIMESTAMP_NTZ, status INT, html BINARY",
    "article_texts": "path STRING, text STRING, uploaded_at TIMESTAMP_NTZ",
    "stoplist_lines": "list_name STRING, line_no INT, line STRING",
    "count_export_lines": "run_id STRING, part_file STRING, line_no BIGINT, line STRING",
    "report_csv_lines": "file_name STRING, line_no INT, line STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Read one input table as a file stream with its declared schema.

    A micro-batch takes files up to ``max_bytes_per_trigger``, and one file at least: every
    batch has a fixed cost, so their number follows the amount of data, not of files.

    A table stored as a folder is watched as such; a table stored as a single file is
    watched through its folder with a file-name filter, so new files of the same name
    pattern (and only those) join the stream.
    """
    path = table_path(data_dir, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
