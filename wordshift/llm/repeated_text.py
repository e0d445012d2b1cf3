"""Removal of repeated strings across a corpus by distributed prefix doubling.

A string of ``length`` bytes is removed wherever it also starts earlier. Positions get
ranks (64-bit names of the string that starts there), and Spark brings together equal
rank pairs at growing lengths; a position leaves once its string is unique, or past
the threshold.

Most positions need no rank of their own. The 32-byte strings at a few positions stand
for all: in every string of ``length`` bytes the one with the smallest hash is its
anchor, and neighbouring strings with one anchor form a stretch.

1. Stretches meet by the rank pair (anchor, whole stretch). Of equal stretches all but
   the first are removed. An anchor with one kind of stretch is done.
2. In the others, mostly at the ends of copied passages, every position gets the rank
   pair of its string's two halves; again all but the first are removed. A stretch is
   sent as text to where its anchor's others are, or, if these are very many, position
   by position to where equal rank pairs are.

Each task removes repeats among its own texts first and sends one of each kind, so a
string that fills the corpus reaches a partition once from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from wordshift.llm import exchange, hashing
from wordshift.session import run_folder

#: Bytes of an anchor.
ANCHOR = 32
#: Records that a task holds before it sends them.
HELD = 4_000_000
#: Anchors with more kinds of stretches than this are compared position by position.
MANY = 1_000

#: Ranks, document id, document key, byte position in the document, further positions.
_RECORD = ("<u8", "<u8", "<i8", "<i8", "<u4", "<u1")
#: Anchor, document id, document key, byte position, further positions, whether the anchor has many stretches.
_OPEN = ("<u8", "<i8", "<i8", "<u4", "<u1", "<u1")
#: Document id, document key, first and last byte (exclusive) of a span.
_SPAN = ("<i8", "<i8", "<u4", "<u4")
_BLOCKS = {"part": pa.int32(), "kind": pa.int32(), "block": pa.binary()}
_SCHEMA = "part int, kind int, block binary"
RANKS, SPANS, OPEN, STRETCHES = range(4)


def stretches(block: hashing.Block, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the strings that share an anchor, and the anchor, by position in the block."""
    data, seed = block.data, min(ANCHOR, length)
    windows = len(data) - length + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 3
    values = (sums[seed:] - sums[:-seed]) * hashing.powers(len(sums))[1][: len(sums) - seed]
    low = values & np.uint64(0xFFFFFFFF00000000) | np.arange(len(values), dtype=np.uint64)
    width, done = length - seed + 1, 1
    while 2 * done <= width:
        low = np.minimum(low[:-done], low[done:])
        done *= 2
    if done < width:
        low = np.minimum(low[: done - width], low[width - done :])
    anchors = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    across = np.zeros(windows + 1, np.int32)  # strings that cross from one text to the next
    np.add.at(across, np.clip(block.offsets[1:-1] - length + 1, 0, windows), 1)
    np.add.at(across, np.minimum(block.offsets[1:-1], windows), -1)
    whole = np.cumsum(across[:-1]) == 0
    change = np.ones(windows + 1, bool)
    change[1:-1] = (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(change)
    first, last = edges[:-1], edges[1:] - 1
    return first[whole[first]], last[whole[first]], anchors[first[whole[first]]]


def merge(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Spans that overlap or touch become one; sorted by document, then start."""
    if not len(ids):
        return [ids, keys, starts, ends]
    order = np.lexsort((starts, keys, ids))
    ids, keys, starts, ends = ids[order], keys[order], starts[order], ends[order]
    owner = np.cumsum(np.r_[False, (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])]).astype(np.int64) << 32
    reach = np.maximum.accumulate(owner + ends)
    first = np.flatnonzero(np.r_[True, (owner + starts)[1:] > reach[:-1]])
    return [ids[first], keys[first], starts[first], (reach[np.r_[first[1:], len(ids)] - 1] - owner[first]).astype(np.uint32)]


def rerank(records: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Sort records by rank pair, then place: with the first of each pair, and those that repeat an earlier place."""
    one, two, ids, keys, at, _ = records
    order = np.lexsort((at, keys, ids, two, one))
    records = [column[order] for column in records]
    one, two, ids, keys, at, _ = records
    fresh = np.ones(len(one), bool)
    fresh[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    first = np.flatnonzero(fresh)
    leader = np.repeat(first, np.diff(np.r_[first, len(one)]))
    # a row that was given twice is one place
    later = (ids != ids[leader]) | (keys != keys[leader]) | (at != at[leader])
    return records, fresh, later


def _send(held: list[list[np.ndarray]], parts: int, length: int) -> Iterator[tuple[int, int, bytes]]:
    """Blocks of a task's records: the first of each rank pair by rank, and the spans of the others by document."""
    if not held:
        return
    records, fresh, later = rerank([np.concatenate(x) for x in zip(*held)])
    targets = (hashing.mix(records[0]) % np.uint64(parts)).astype(np.int32)
    for part, block in exchange.cut(targets[fresh], [x[fresh] for x in records]):
        yield part, RANKS, block
    yield from _removed(records, later, parts, length)


def _removed(records: list[np.ndarray], later: np.ndarray, parts: int, length: int) -> Iterator[tuple[int, int, bytes]]:
    _, _, ids, keys, at, more = (x[later] for x in records)
    spans = merge(ids, keys, at, at + more.astype(np.uint32) + np.uint32(length))
    for part, block in exchange.cut(spans[1] % parts, spans):
        yield part, SPANS, block


def _positions(stretches: list[np.ndarray], length: int) -> list[np.ndarray]:
    """Records of all positions of stretches that come with their text; ranks are those of the strings' halves."""
    ids, keys, at, more, text = stretches
    width, half, out = text.dtype.itemsize, length // 2, []
    for first in range(0, max(1, len(ids)), hashing.BLOCK_BYTES // width):
        part = slice(first, first + hashing.BLOCK_BYTES // width)
        data = np.ascontiguousarray(text[part]).view(np.uint8)
        times = more[part].astype(np.int64) + 1
        own = np.repeat(np.arange(len(times)), times)
        step = np.arange(len(own)) - np.repeat(np.cumsum(times) - times, times)
        sums, start = hashing.prefix_sums(data), own * width + step
        one, two = hashing.substring_hashes(sums, start, start + half), hashing.substring_hashes(sums, start + half, start + length)
        out.append([one, two, ids[part][own], keys[part][own], (at[part][own] + step).astype(np.uint32), np.zeros(len(own), np.uint8)])
    return [np.concatenate(x) for x in zip(*out)]


def _with_blocks(texts: DataFrame, blocks: DataFrame, parts: int) -> DataFrame:
    """Each partition's blocks, followed by its texts."""
    none = lambda kind: F.lit(None).cast(kind)
    rows = texts.select(F.pmod("key", F.lit(parts)).cast("int").alias("part"), none("binary").alias("block"), "id", "key", "text")
    notes = blocks.select("part", "block", none("long").alias("id"), none("long").alias("key"), none("string").alias("text"))
    return notes.unionAll(rows).repartitionById(parts, F.col("part")).sortWithinPartitions(F.col("block").isNull()).drop("part")


def _blocks_then_texts(batches: Iterator[pa.RecordBatch], kinds: tuple[str, ...]) -> Iterator[list[np.ndarray] | pa.RecordBatch]:
    """The columns of all blocks, then batches of texts."""
    blocks: list[bytes] | None = []
    for batch in batches:
        notes = len(batch) - batch.column(0).null_count
        if blocks is not None:
            blocks += batch.column(0).slice(0, notes).to_pylist()
        if notes < len(batch):
            if blocks is not None:
                yield exchange.join(blocks, kinds)
                blocks = None
            yield batch.slice(notes)


class _ByDocument:
    """Where each document's records lie, in arrays that are sorted by document."""

    def __init__(self, ids: np.ndarray, keys: np.ndarray):
        edges = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]), True]) if len(ids) else np.zeros(1, int)
        self.at = {(i, k): (a, b) for i, k, a, b in zip(ids[edges[:-1]].tolist(), keys[edges[:-1]].tolist(), edges[:-1].tolist(), edges[1:].tolist())}

    def find(self, batch: pa.RecordBatch) -> list[tuple[int, int]]:
        return [self.at.get(x, (0, 0)) for x in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_bytes, removed_spans (start, end) and kept_bytes.

    Every byte inside a string of ``length`` bytes that also starts earlier is removed:
    earlier in the document, or in one with a smaller id. Strings are judged on the whole
    input and may overlap; none crosses from one document to the next. A null id comes
    first, and texts that share an id are ordered by a hash; rows that repeat both id and
    text are one document and get the same result. A null text counts as empty. Ids are
    integers; other columns are ignored.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    longest = 2 * length - min(ANCHOR, length)  # bytes of the longest stretch
    stretch = ("<i8", "<i8", "<u4", "<u1", f"V{longest}")
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-(2**63))).alias("id"), text.alias("text"), F.col(f"`{id_col}`").isNull().alias("no_id"))
    texts = texts.withColumn("key", F.xxhash64("id", "no_id", "text"))

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send() -> Iterator[tuple[int, int, bytes]]:
            held, count = [], 0
            for batch in batches:
                ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                for block in hashing.blocks(batch.column(2)):
                    sums = hashing.prefix_sums(block.data)
                    first, last, anchors = stretches(block, sums, length)
                    text = np.searchsorted(block.offsets, first, "right") - 1
                    one = hashing.substring_hashes(sums, anchors, anchors + min(ANCHOR, length))
                    two = hashing.substring_hashes(sums, first, last + length)
                    at = (first - block.offsets[text]).astype(np.uint32)
                    held.append([one, two, ids[block.first + text], keys[block.first + text], at, (last - first).astype(np.uint8)])
                    count += len(first)
                    if count >= HELD:
                        yield from _send(held, parts, length)
                        held, count = [], 0
            yield from _send(held, parts, length)

        return exchange.rows(send(), _BLOCKS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle() -> Iterator[tuple[int, int, bytes]]:
            blocks: dict[int, list[bytes]] = {RANKS: [], STRETCHES: []}
            for batch in batches:
                for part, kind, block in zip(*(x.to_pylist() for x in batch.columns)):
                    if kind == SPANS:
                        yield part, kind, block
                    else:
                        blocks[kind].append(block)
            by_position = _positions(exchange.join(blocks[STRETCHES], stretch), length)
            records, fresh, later = rerank([np.concatenate(x) for x in zip(exchange.join(blocks[RANKS], _RECORD), by_position)])
            yield from _removed(records, later, parts, length)
            # anchors with several kinds of stretches stay open
            one = records[0][fresh]
            edges = np.flatnonzero(np.r_[True, one[1:] != one[:-1], True]) if len(one) else np.zeros(1, int)
            kinds = np.repeat(np.diff(edges), np.diff(edges))
            left = [one[kinds > 1], *(x[fresh][kinds > 1] for x in records[2:]), (kinds[kinds > 1] > MANY).astype(np.uint8)]
            for part, block in exchange.cut(left[2] % parts, left):
                yield part, OPEN, block

        return exchange.rows(settle(), _BLOCKS)

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send() -> Iterator[tuple[int, int, bytes]]:
            held, count = [], 0
            found = _blocks_then_texts(batches, _OPEN)
            columns = next(found, [np.zeros(0, np.int64)] * 6)
            order = np.lexsort((columns[2], columns[1]))
            columns = [x[order] for x in columns]
            where = _ByDocument(*columns[1:3])
            for batch in found:
                places = where.find(batch)
                rows = np.flatnonzero([b > a for a, b in places])
                bounds = [places[row] for row in rows]
                for block in hashing.blocks(batch.column(3).take(pa.array(rows))):
                    own = bounds[block.first : block.first + len(block.offsets) - 1]
                    record = np.concatenate([np.arange(a, b) for a, b in own])
                    anchor, ids, keys, at, more, many = (x[record] for x in columns)
                    first = np.repeat(block.offsets[:-1], [b - a for a, b in own]) + at
                    data = np.concatenate((block.data, np.zeros(longest, np.uint8)))
                    text = data[first[:, None] + np.arange(longest)]
                    text[np.arange(longest) >= more[:, None].astype(int) + length] = 0
                    records = [ids, keys, at, more, text.view(f"V{longest}").ravel()]
                    few = many == 0
                    for part, piece in exchange.cut((anchor[few] % np.uint64(parts)).astype(np.int32), [x[few] for x in records]):
                        yield part, STRETCHES, piece
                    held.append(_positions([x[~few] for x in records], length))
                    count += len(held[-1][0])
                    if count >= HELD:
                        yield from _send(held, parts, length)
                        held, count = [], 0
            yield from _send(held, parts, length)

        return exchange.rows(send(), _BLOCKS)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _blocks_then_texts(batches, _SPAN)
        columns = next(found, [np.zeros(0, np.int64)] * 4)
        ids, keys, starts, ends = merge(*columns)
        where, starts, ends = _ByDocument(ids, keys), starts.tolist(), ends.tolist()
        for batch in found:
            spans, kept, sizes = [], [], []
            for text, (a, b) in zip(batch.column(3).cast(pa.binary()), where.find(batch)):
                data = text.as_py()
                sizes.append(len(data))
                spans.append([{"start": s, "end": e} for s, e in zip(starts[a:b], ends[a:b])])
                kept.append(b"".join(data[x:y] for x, y in zip([0, *ends[a:b]], [*starts[a:b], len(data)])) if a < b else data)
            yield pa.record_batch(
                [batch.column(1), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed_spans", "kept_bytes"],
            )

    path = run_folder(spark, "repeated-stretches")
    sent = texts.select("id", "key", "text").mapInArrow(anchor, _SCHEMA)
    sent.repartitionById(parts, F.col("part")).mapInArrow(compare, _SCHEMA).write.parquet(path)
    settled = spark.read.schema(_SCHEMA).parquet(path)
    opened = _with_blocks(texts, settled.where(F.col("kind") == OPEN), parts).mapInArrow(widen, _SCHEMA)
    closed = opened.repartitionById(parts, F.col("part")).mapInArrow(compare, _SCHEMA)
    spans = settled.where(F.col("kind") == SPANS).unionAll(closed.where(F.col("kind") == SPANS))
    kept = _with_blocks(texts, spans, parts).mapInArrow(keep, "doc_id long, n_bytes long, removed_spans array<struct<start:long,end:long>>, kept_bytes binary")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))
