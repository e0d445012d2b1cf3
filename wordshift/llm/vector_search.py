"""Exact largest inner products by branch and bound over columns of vectors.

Vectors become integers and are packed into blocks that hold one dimension after the
other. A task adds up products a few dimensions at a time. What the dimensions left can
still add is at most the product of the two remaining lengths, so candidates that
can't reach a query's k-th best score are dropped, and the next dimensions are read
for the survivors only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

#: Vectors in one block of candidates, and in one block of queries.
CANDIDATES = 4096
QUERIES = 512
#: Blocks of queries whose best candidates a task holds at once.
HELD = 64
#: Dimensions added up between two rounds of dropping candidates.
STEP = 16


def _pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors: ids, and 64-bit integers by dimension, then vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), rows):
                part = batch.slice(first, rows)
                lists = part.column(1)
                lengths = np.diff(lists.offsets.to_numpy())
                values = lists.flatten().to_numpy()
                table = np.zeros((len(part), lengths.max(initial=0)), np.int64)  # shorter vectors end in zeros
                table[np.repeat(np.arange(len(part)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
                yield pa.record_batch(
                    [pa.array([part.column(0).to_numpy().astype("<i8").tobytes()]), pa.array([np.ascontiguousarray(table.T).tobytes()]), pa.array([table.shape[1]])], names=["ids", "vectors", "dimensions"]
                )

    return vectors.mapInArrow(run, "ids binary, vectors binary, dimensions long")


def _unpack(ids: pa.Scalar, vectors: pa.Scalar, dimensions: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids.as_buffer(), "<i8")
    return ids, np.frombuffer(vectors.as_buffer(), "<i8").reshape(dimensions.as_py(), len(ids))


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of a vector and columns; floats carry them while they stay below 2**53."""
    if np.abs(a).max(initial=0) * float(np.abs(b).max(initial=0)) * max(1, len(a)) < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, best: list, k: int) -> None:
    """Fold one block of candidates into ``best``: a pair of scores and ids for each query."""
    shared = min(len(queries), len(vectors))
    queries, vectors = queries[:shared], vectors[:shared]
    cuts = [*range(0, shared, STEP), shared]
    # lengths of what is left at each cut, rounded up so that no bound is too low
    left = [np.sqrt((vectors[c:].astype(float) ** 2).sum(0)) * (1 + 1e-9) for c in cuts]
    query_left = [np.sqrt((queries[c:].astype(float) ** 2).sum(0)) * (1 + 1e-9) for c in cuts]
    opening = _dot(queries[: cuts[1]].T, vectors[: cuts[1]]) if shared else np.zeros((len(query_ids), len(ids)), np.int64)
    for q, own in enumerate(query_ids):
        alive, sums = np.flatnonzero(ids != own), opening[q]
        sums = sums[alive]
        for n, start in enumerate(cuts[1:], 1):
            rest = query_left[n][q] * left[n][alive]
            reached = best[q][0][-1] if len(best[q][0]) == k else -np.inf
            if len(alive) > k:
                reached = max(reached, np.partition(sums - rest, len(sums) - k)[len(sums) - k])
            stay = sums + rest + 1e-6 * np.abs(sums) >= reached
            alive, sums = alive[stay], sums[stay]
            if start < shared and len(alive):
                sums = sums + _dot(queries[start : cuts[n + 1], q], vectors[start : cuts[n + 1], alive])
        best[q] = _best(np.concatenate((best[q][0], sums)), np.concatenate((best[q][1], ids[alive])), k)


def top_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    Components count as floor(scale * x). Returns query_id, rank (from 1), vec_id, score;
    ties go to the smaller id, and a query never finds its own id. Vectors that are null or
    hold a null or a non-finite component take no part; of two lengths, the shorter counts
    as ending in zeros. A row given twice is found twice, but asks once; if an id has several
    vectors, the largest by component asks. Scores must fit in 64 bits.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    real = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.when(real, whole).alias("v"), is_query.alias("asks")).where("v IS NOT NULL")
    blocks = _pack(rows.select("id", "v"), CANDIDATES)
    asked = _pack(rows.where("asks").groupBy("id").agg(F.max("v").alias("v")), QUERIES)
    # every block of queries meets every block of candidates: both sides are blocks, and the work is what an exact search needs
    pairs = asked.toDF("query_ids", "queries", "query_dimensions").join(blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bytes, list] = {}

        def results() -> Iterator[pa.RecordBatch]:
            for ids, best in kept.items():
                ids = np.frombuffer(ids, "<i8")
                counts = [len(scores) for scores, _ in best]
                yield pa.record_batch([pa.array(np.repeat(ids, counts)), pa.array(np.concatenate([i for _, i in best])), pa.array(np.concatenate([s for s, _ in best]))], names=["query_id", "vec_id", "score"])
            kept.clear()

        for batch in batches:
            for row in zip(*batch.columns):
                (query_ids, queries), (ids, table) = _unpack(*row[:3]), _unpack(*row[3:])
                none = np.zeros(0, np.int64)
                key = query_ids.tobytes()
                if key not in kept and len(kept) >= HELD:
                    yield from results()  # a query's lists from several times are merged by rank below
                best = kept.setdefault(key, [(none, none)] * len(query_ids))
                search_block(query_ids, queries, ids, table, best, k)
        yield from results()

    found = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
