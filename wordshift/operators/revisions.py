"""Revision-log operators: window sampling, repeated-delivery handling, chain roots."""

from __future__ import annotations

import math
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordshift.session import ensure_checkpoint_dir

SAMPLE_START = datetime(2010, 1, 1)
SAMPLE_END = datetime(2027, 1, 1)
SAMPLE_STEP_DAYS = 30


def _ntz(value: datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def window_index(ts: Column, start: datetime, step_days: int) -> Column:
    """0-based index of the fixed window holding ``ts`` (negative before ``start``)."""
    seconds = F.timestamp_diff("SECOND", _ntz(start), ts)
    return F.floor(seconds / F.lit(step_days * 86400)).cast("bigint")


def window_start_of(index: Column, start: datetime, step_days: int) -> Column:
    return F.timestamp_add("SECOND", index * F.lit(step_days * 86400), _ntz(start))


def with_window(revs: DataFrame, start: datetime = SAMPLE_START, end: datetime = SAMPLE_END,
                step_days: int = SAMPLE_STEP_DAYS) -> DataFrame:
    """Revisions inside a sampling window, with ``window_start``.

    Windows are [start + k*step, start + (k+1)*step) for k >= 0 whose start is before
    ``end``; each is a full step long, and revisions outside every window are dropped.
    """
    k = window_index(F.col("ts"), start, step_days)
    last = math.ceil((end - start).total_seconds() / (step_days * 86400)) - 1
    # the index rounds a fraction of a second before the start up to it
    inside = revs.withColumn("_k", k).where((F.col("ts") >= _ntz(start)) & (F.col("_k") >= 0) & (F.col("_k") <= last))
    return inside.withColumn("window_start", window_start_of(F.col("_k"), start, step_days)).drop("_k")


def sample_revisions(revs: DataFrame, start: datetime = SAMPLE_START, end: datetime = SAMPLE_END,
                     step_days: int = SAMPLE_STEP_DAYS) -> DataFrame:
    """Earliest revision of each page in each window, ties to the lower rev_id.

    A repeated delivery gives the same minimum, so no de-duplication is needed; the
    aggregate combines map-side, so a busy page does not load one task.
    """
    windowed = with_window(revs.select("page_id", "rev_id", "ts"), start, end, step_days)
    best = windowed.groupBy("page_id", "window_start").agg(F.min(F.struct("ts", "rev_id")).alias("_m"))
    return best.select("page_id", "window_start", F.col("_m.rev_id").alias("rev_id"), F.col("_m.ts").alias("ts"))


def one_per_revision(revs: DataFrame) -> DataFrame:
    """One row per rev_id; repeated deliveries of a revision are exact copies."""
    return revs.dropDuplicates(["rev_id"])


def split_conflicts(revs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, conflicts): identical deliveries collapse; a rev_id whose rows still
    differ in any column is a conflict and has no clean row.

    One aggregate per rev_id keeps the smallest and largest whole row; they are equal
    (null-safely) exactly when every delivery is the same.
    """
    cols = revs.columns
    row = F.struct(*cols)
    agg = revs.groupBy("rev_id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                                     F.count(F.lit(1)).alias("_n"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    clean = agg.where(same).select(*[F.col(f"_lo.{c}").alias(c) for c in cols])
    conflicts = agg.where(~same).select("rev_id", F.col("_n").alias("deliveries"))
    return clean, conflicts


def chain_roots(revs: DataFrame) -> DataFrame:
    """Root, depth and root page of every revision's parent chain, by pointer jumping.

    A link leads from a revision to the revision whose rev_id is its parent_id; a chain
    stops at a parent_id that is NULL, 0, the revision itself or absent from the log.
    Each round joins unresolved rows to the pointer table and doubles the distance they
    cover, so a chain of L links resolves in about log2(L) rounds. Rounds are
    checkpointed to keep lineage short. Rows still unresolved after enough rounds to
    cover every chain lie on or lead into a cycle and get NULLs.
    """
    ensure_checkpoint_dir(revs.sparkSession)
    nodes = revs.select("rev_id", "page_id", "parent_id").dropDuplicates(["rev_id"])
    known = nodes.select(F.col("rev_id").alias("parent_id"), F.lit(True).alias("_known"))
    linked = nodes.join(known, "parent_id", "left")
    has_next = (F.col("parent_id").isNotNull() & (F.col("parent_id") != 0)
                & (F.col("parent_id") != F.col("rev_id")) & F.col("_known").isNotNull())
    state = linked.select(
        "rev_id",
        F.when(has_next, F.col("parent_id")).otherwise(F.col("rev_id")).alias("ptr"),
        F.when(has_next, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("depth"),
        (~has_next).alias("done"),
        F.when(~has_next, F.col("page_id")).alias("root_page"),
    ).checkpoint(eager=True)
    n = state.count()
    # Resolved rows stay in the checkpoint of the round that resolved them; each round
    # writes only the rows still unresolved, so writes shrink as chains resolve.
    resolved = [state.where(F.col("done"))]
    pending = state.where(~F.col("done"))
    for _ in range(max(1, math.ceil(math.log2(max(n, 2)))) + 1):
        if pending.isEmpty():
            break
        everyone = reduce(DataFrame.unionByName, resolved + [pending])
        target = everyone.select(F.col("rev_id").alias("ptr"), F.col("ptr").alias("_p"), F.col("depth").alias("_d"),
                                 F.col("done").alias("_done"), F.col("root_page").alias("_rp"))
        stepped = pending.join(target, "ptr").select(
            "rev_id", F.col("_p").alias("ptr"), (F.col("depth") + F.col("_d")).alias("depth"),
            F.col("_done").alias("done"), F.col("_rp").alias("root_page")).checkpoint(eager=True)
        resolved.append(stepped.where(F.col("done")))
        pending = stepped.where(~F.col("done"))
    state = reduce(DataFrame.unionByName, resolved + [pending])
    done = F.col("done")
    return state.select(
        "rev_id", F.when(done, F.col("ptr")).alias("root_id"), F.when(done, F.col("depth")).alias("depth"),
        F.when(done, F.col("root_page")).alias("root_page_id"))
