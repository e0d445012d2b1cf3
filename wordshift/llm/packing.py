"""Concatenate-and-cut packing: token streams cut into training sequences of one length.

All documents form one stream of token ids, each closed by an end id, and every
``length`` ids of it make one sequence. Only the last sequence is not full.

1. Tasks tokenize their rows once and write the ids with each document's place in
   its partition.
2. Prefix sums over the partition totals (one row for each task) give every
   partition its place in the whole stream.
3. Each document is cut where its stream crosses a sequence boundary; the piece at
   either side of a boundary records its sequence and the offset there.

Nothing is sorted or shuffled but the partition totals.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window

from wordshift.session import run_folder

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words whose ids a task remembers at once; more words only cost time.
REMEMBERED_WORDS = 400_000


class _WordIds(dict):
    """Little-endian 32-bit ids of a word with the space before it, made when first asked for."""

    def __init__(self, encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(" " + word), "<u4").tobytes()
        if len(self) < REMEMBERED_WORDS and len(word) < 50:
            self[word] = ids
        return ids


def markers(vocabulary_path: str) -> dict[str, int]:
    """Ids of the strings that a tokenizer file names as tokens of their own, such as ``<|endoftext|>``."""
    with open(vocabulary_path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class Tokenizer:
    """Byte-level BPE ids of texts, in which ``marks`` have ids of their own."""

    def __init__(self, ranks_path: str, marks: dict[str, int] | None = None):
        import regex
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=marks or {})
        self.marks = tuple(marks or ())
        self.word_ids = _WordIds(self.encoding)
        self.wide_space = regex.compile(r"\s\s|^\s|\s$")

    def ids(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers.

        The vocabulary never joins a word with what follows the next space, so a text
        is the sum of its space-led words, as long as white space stands alone.
        """
        if not text:
            return b""
        if any(mark in text for mark in self.marks):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        if self.wide_space.search(text):
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        start = np.array(self.encoding.encode_ordinary(first), "<u4").tobytes()
        return start + b"".join(map(self.word_ids.__getitem__, rest))


def tokenize(docs: DataFrame, ranks_path: str, marks: dict[str, int], end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Ids of each document (a null text is empty) and where they start in their partition's stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, place = Tokenizer(ranks_path, marks), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                piece = batch.slice(at, 1000)
                # ids below 2**16 take half the space in the file
                ids = [tokenizer.ids(text or "") + end for text in piece.column(1).to_pylist()]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                starts = place + np.cumsum(lengths) - lengths
                place += int(lengths.sum())
                small = end_id < 65536 and tokenizer.encoding.max_token_value < 65536
                stored = [np.frombuffer(x, "<u4").astype("<u2").tobytes() for x in ids] if small else ids
                yield pa.record_batch(
                    [piece.column(0), pa.array(stored, pa.binary()), pa.array(lengths), pa.array(starts), pa.array(np.full(len(ids), part, np.int32))],
                    names=["doc_id", "ids", "doc_tokens", "start_in_part", "part"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, ids binary, doc_tokens long, start_in_part long, part int"
    )


def pack(
    docs: DataFrame,
    length: int = 1024,
    ranks_path: str | None = None,
    marks: dict[str, int] | None = None,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of ``length`` ids; returns one row for each piece.

    Columns: doc_id, start (ids of its document before it), length, ids (little-endian
    unsigned 32-bit), ids_crc32, doc_tokens (with the end id), sequence_id, offset (in the
    sequence, without gaps). A null or empty text gives its end id alone; rows that repeat
    are packed as often as they occur; an empty table gives no rows; other columns are
    ignored. The order of documents is that of the input's partitions.

    ``ranks_path`` names the rank file of the vocabulary; by default that of 50k ids in
    the folder TOKENIZER_DIR. ``marks`` maps strings to ids of their own; others are plain text.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    spark = docs.sparkSession
    path = run_folder(spark, "token-streams")
    tokenize(docs, ranks_path, marks or {}, end_id, id_col, text_col).write.parquet(path)
    streams = spark.read.parquet(path)

    totals = streams.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_place"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes = batch.column(0), batch.column(2).to_numpy()
            places = batch.column(3).to_numpy()
            rows, pieces, starts, sequences, offsets = [], [], [], [], []
            for row, (ids, n, place) in enumerate(zip(batch.column(1), sizes, places)):
                stored = ids.as_buffer()
                values = np.frombuffer(stored, "<u2" if len(stored) == 2 * n else "<u4").astype("<u4")
                at = 0
                while at < n:
                    sequence, offset = divmod(int(place) + at, length)
                    end = min(int(n), at + length - offset)
                    rows.append(row)
                    pieces.append(values[at:end].tobytes())
                    starts.append(at)
                    sequences.append(sequence)
                    offsets.append(offset)
                    at = end
            yield pa.record_batch(
                [
                    names.take(pa.array(rows, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array([len(x) // 4 for x in pieces], pa.int64()),
                    pa.array(pieces, pa.binary()),
                    pa.array([zlib.crc32(x) for x in pieces], pa.int64()),
                    pa.array(sizes[rows] if rows else [], pa.int64()),
                    pa.array(sequences, pa.int64()),
                    pa.array(offsets, pa.int64()),
                ],
                names=["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    kind = streams.schema["doc_id"].dataType.simpleString()
    placed = streams.join(F.broadcast(places), "part")  # one row for each task of the first pass
    return placed.select("doc_id", "ids", "doc_tokens", (F.col("part_place") + F.col("start_in_part")).alias("place")).mapInArrow(
        cut,
        f"doc_id {kind}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
