"""Jobs over exported key<TAB>count files of earlier counting runs.

Input: ``count_export_lines``, one row per line of a ``part-NNNNN`` file of a run.
Well-formed lines are merged into totals per kind (``bigram`` or ``cooccur``) and key;
the strict check reproduces the bigram reducer's refusal of malformed runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordshift.operators import rank
from wordshift.operators.exports import export_kind, parse_count_line
from wordshift.session import run_folder
from wordshift.sources import store
from wordshift.sources.tables import read_table


class MalformedRun(RuntimeError):
    """A run checked strictly holds a line with the wrong number of fields."""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Export lines with their parse: run_id, part_file, line_no, kind, p (struct)."""
    return lines.select("run_id", "part_file", "line_no", export_kind(F.col("run_id")).alias("kind"),
                        parse_count_line(F.col("line")).alias("p"))


def lenient_rows(lines: DataFrame) -> DataFrame:
    """Well-formed export rows: (run_id, part_file, line_no, kind, key, count)."""
    parsed = parse_lines(lines)
    return parsed.where(F.col("p.ok")).select(
        "run_id", "part_file", "line_no", "kind", F.col("p.key").alias("key"), F.col("p.count").alias("count"))


def count_lines_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep well-formed key<TAB>count lines, skip the rest without failing."""
    return lenient_rows(read_table(spark, data_dir, "count_export_lines"))


def run_checks(lines: DataFrame) -> DataFrame:
    """Per run: kept, bad_count and bad_field line counts, ok flag and first bad line."""
    p = parse_lines(lines)
    bad_field = ~F.col("p.fields_ok")
    bad_count = F.col("p.fields_ok") & ~F.col("p.ok")
    first = F.min(F.when(bad_field, F.struct("part_file", "line_no")))
    agg = p.groupBy("run_id").agg(
        F.sum(F.col("p.ok").cast("bigint")).alias("kept"),
        F.sum(bad_count.cast("bigint")).alias("bad_count"),
        F.sum(bad_field.cast("bigint")).alias("bad_field"),
        first.alias("_first"),
    )
    return agg.select(
        "run_id", (F.col("bad_field") == 0).alias("ok"), "kept", "bad_count", "bad_field",
        F.when(F.col("_first").isNotNull(),
               F.concat_ws(":", F.col("_first.part_file"), F.col("_first.line_no").cast("string"))).alias("first_bad"),
    )


def enforce_strict(checks: DataFrame, strict_runs: Iterable[str]) -> None:
    """Fail when any of ``strict_runs`` has a line with the wrong field count."""
    wanted = list(strict_runs)
    if not wanted:
        return
    bad = checks.where(F.col("run_id").isin(wanted) & ~F.col("ok")).select("run_id", "first_bad").limit(1).collect()
    if bad:
        raise MalformedRun(f"run {bad[0].run_id} has a malformed line at {bad[0].first_bad}")


def count_run_checks(spark: SparkSession, data_dir: str, strict_runs: Iterable[str] = ()) -> DataFrame:
    """Strict validation of export runs; raises for a malformed run listed in ``strict_runs``."""
    checks = run_checks(read_table(spark, data_dir, "count_export_lines"))
    enforce_strict(checks, strict_runs)
    return checks


def totals(rows: DataFrame) -> DataFrame:
    """(kind, key, total): sum of counts over all runs and part files."""
    return rows.groupBy("kind", "key").agg(F.sum("count").cast("bigint").alias("total"))


def count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every well-formed export row into one total per kind and key."""
    return totals(count_lines_lenient(spark, data_dir))


def _write_per_kind(ordered: DataFrame, out_dir: str) -> None:
    n = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        ordered.repartitionByRange(n, "kind", "position")
        .sortWithinPartitions("kind", "position")
        .select("kind", F.concat_ws("\t", "key", F.col("total").cast("string")).alias("value"))
        .write.mode("overwrite")
        .partitionBy("kind")
        .text(out_dir)
    )


def count_totals_by_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Totals per kind ordered by ascending total, then key; written as key<TAB>total."""
    ordered = rank.with_position(count_totals(spark, data_dir), [F.asc("total"), F.asc("key")], ["kind"])
    _write_per_kind(ordered, out_dir or run_folder(spark, "count_totals_by_count"))
    return ordered.select("kind", "key", "total", "position")


def count_totals_by_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Totals per kind ordered by key; written as key<TAB>total."""
    ordered = rank.with_position(count_totals(spark, data_dir), [F.asc("key")], ["kind"])
    _write_per_kind(ordered, out_dir or run_folder(spark, "count_totals_by_key"))
    return ordered.select("kind", "key", "total", "position")


def upsert_totals(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Fold the runs in ``lines`` into the totals stored at ``store_dir``, once per run_id.

    Each call writes a new version (totals plus the list of merged run_ids) and commits
    it last; an interrupted call leaves an uncommitted version that the next call
    ignores, and a run already merged contributes nothing, so repeats change nothing.
    """
    current = store.latest(spark, store_dir)
    seen = current["runs"] if current else spark.createDataFrame([], "run_id STRING")
    old = current["totals"] if current else spark.createDataFrame([], "kind STRING, key STRING, total BIGINT")
    fresh = lines.join(seen, "run_id", "left_anti")
    new_runs = fresh.select("run_id").distinct()
    merged = old.unionByName(totals(lenient_rows(fresh))).groupBy("kind", "key").agg(
        F.sum("total").cast("bigint").alias("total"))
    runs = seen.unionByName(new_runs).distinct()
    written = store.commit(spark, store_dir, {"totals": merged, "runs": runs})
    return written["totals"]


def count_totals_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                        run_ids: Iterable[str] | None = None) -> DataFrame:
    """Fold the given runs (default: all) into a stored totals table, idempotently."""
    lines = read_table(spark, data_dir, "count_export_lines")
    if run_ids is not None:
        lines = lines.where(F.col("run_id").isin(list(run_ids)))
    return upsert_totals(spark, lines, store_dir or run_folder(spark, "count_totals_store"))
