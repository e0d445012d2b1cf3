"""Blocks of numeric records that Spark shuffles as single rows.

Tasks that work on arrays hand over records by the million. A row for each would cost
far more than the work itself, so a task cuts its records by target partition and
sends each cut as one binary value, column after column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def cut(targets: np.ndarray, columns: Sequence[np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """(target, block) for each target partition that gets records."""
    order = np.argsort(targets, kind="stable")
    targets = targets[order]
    columns = [column[order] for column in columns]
    edges = np.flatnonzero(np.r_[True, targets[1:] != targets[:-1], True]) if len(targets) else [0]
    for a, b in zip(edges, edges[1:]):
        yield int(targets[a]), b"".join(column[a:b].tobytes() for column in columns)


def join(blocks: Sequence[bytes], kinds: Sequence[str]) -> list[np.ndarray]:
    """The columns of all blocks, one after the other; ``kinds`` are their numpy types."""
    sizes = [np.dtype(kind).itemsize for kind in kinds]
    columns: list[list[np.ndarray]] = [[] for _ in kinds]
    for block in blocks:
        n, at = len(block) // sum(sizes), 0
        for column, kind, size in zip(columns, kinds, sizes):
            column.append(np.frombuffer(block, kind, n, at))
            at += n * size
    return [np.concatenate(column) if column else np.zeros(0, kind) for column, kind in zip(columns, kinds)]


def rows(blocks: Iterator[tuple], kinds: dict[str, pa.DataType], size: int = 1 << 26) -> Iterator[pa.RecordBatch]:
    """Record batches of rows whose last value is a block, of about ``size`` bytes each."""
    held, weight = [], 0
    for row in blocks:
        held.append(row)
        weight += len(row[-1])
        if weight >= size:
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*held), kinds.values())], names=list(kinds))
            held, weight = [], 0
    if held:
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*held), kinds.values())], names=list(kinds))
