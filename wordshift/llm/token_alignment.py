"""Alignment of two tokenizers over the same texts: which tokens of one cover which tokens of the other.

All documents of a batch are merged in lockstep: one state vector holds for each document
the next token of either side. Every step links the two, marks a cut where both end at the
same byte, moves whichever side ends first (or both), and drops documents that are done. A
long document takes several places of the vector, each from a byte where both sides start.

How many documents link a pair of ids is counted over the whole corpus. Each batch keeps
its links as numbers in its own list of pairs. These lists are summed by pair in Spark and
come back in shares of a fixed size, so that no task holds more than one share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from wordshift.llm import exchange
from wordshift.llm.packing import SPLIT
from wordshift.session import run_folder

#: Characters of text that are merged together; a longer text is merged alone.
BATCH_CHARS = 1 << 21
#: Tokens after which a document takes another place of the state vector.
PLACE_TOKENS = 1024
#: Id pairs whose counts are sent to all tasks at once, at 9 bytes each.
SHARED_PAIRS = 1 << 22

_NO_LINK = np.uint32(0xFFFFFFFF)
_COUNTED = ("<u4", "<u4")  # id pair, documents


class Tokens(NamedTuple):
    """Tokens of one side for a batch of texts, laid end to end."""

    ids: np.ndarray
    ends: np.ndarray  # byte where each token ends, counted through the batch
    bounds: np.ndarray  # number of the first token of each text, and the number of tokens


class Links(NamedTuple):
    pairs: np.ndarray  # id of the first side times 2**16 plus id of the second, in text order
    bounds: np.ndarray  # number of the first link of each text, and the number of links
    first_cuts: np.ndarray  # for each token of the first side, whether a group ends with it
    second_cuts: np.ndarray


class TokenizerPair:
    """A byte-level rank file and a sentence-piece model, both of fewer than 2**16 ids."""

    def __init__(self, ranks_path: str, piece_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_sizes[list(ranks.values())] = [len(token) for token in ranks]
        held = range(self.second.get_piece_size())
        self.second_bytes = [
            bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i) else self.second.id_to_piece(i).replace("▁", " ").encode() for i in held
        ]
        self.second_sizes = np.array([len(x) for x in self.second_bytes])

    def encode(self, texts: list[str | None]) -> tuple[Tokens, Tokens]:
        """Tokens of a space and each text; none for a text that the pieces don't spell out in full."""
        first, second = [], []
        for text, pieces in zip(texts, self.second.encode([text or "" for text in texts], num_threads=1)):
            same = bool(text) and b"".join(map(self.second_bytes.__getitem__, pieces)) == b" " + text.encode()
            first.append(self.first.encode_ordinary(" " + text) if same else [])
            second.append(pieces if same else [])
        return _laid_out(first, self.first_sizes), _laid_out(second, self.second_sizes)


def _laid_out(lists: list[list[int]], sizes: np.ndarray) -> Tokens:
    ids = np.concatenate([np.array(x, np.uint16) for x in lists]) if lists else np.zeros(0, np.uint16)
    return Tokens(ids, np.cumsum(sizes[ids]), np.cumsum([0, *map(len, lists)]))


def _places(a: Tokens, b: Tokens, every: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First token of either side for each place of the state vector, and where the first side stops."""
    own = np.flatnonzero(np.diff(a.bounds))
    starts, others = a.bounds[:-1][own], b.bounds[:-1][own]
    further = np.flatnonzero(np.diff(a.bounds) > every)
    # a long text goes on anew from the next byte where both sides start
    at = [np.arange(a.bounds[i] + every, a.bounds[i + 1], every) for i in further]
    last = np.repeat(a.bounds[1:][further], [len(x) for x in at])
    at = np.concatenate(at) if at else np.zeros(0, np.int64)
    found, met = [starts], [others]
    while len(at):
        other = np.searchsorted(b.ends, a.ends[at - 1])
        shared = b.ends[other] == a.ends[at - 1]
        found.append(at[shared])
        met.append(other[shared] + 1)
        at, last = at[~shared] + 1, last[~shared]
        at, last = at[at < last], last[at < last]
    starts, others = np.concatenate(found), np.concatenate(met)
    starts, first = np.unique(starts, return_index=True)
    return starts, others[first], np.r_[starts[1:], a.bounds[-1]]


def align(a: Tokens, b: Tokens, every: int = PLACE_TOKENS) -> Links:
    """Link all tokens of the two sides whose bytes overlap; both sides cover the same bytes."""
    # a step moves one side or both, so the sum of the two token numbers is a place of its own for each link
    pairs = np.full(len(a.ids) + len(b.ids), _NO_LINK)
    a_cuts, b_cuts = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
    i, j, stop = _places(a, b, every)
    while len(i):
        pairs[i + j] = a.ids[i].astype(np.uint32) << np.uint32(16) | b.ids[j]
        a_end, b_end = a.ends[i], b.ends[j]
        cut = a_end == b_end
        a_cuts[i[cut]] = True
        b_cuts[j[cut]] = True
        i, j = i + (a_end <= b_end), j + (b_end <= a_end)
        done = cut & (i == stop)
        if done.any():
            i, j, stop = i[~done], j[~done], stop[~done]
    linked = pairs != _NO_LINK
    return Links(pairs[linked], np.r_[0, np.cumsum(linked)][a.bounds + b.bounds], a_cuts, b_cuts)


class GroupTexts:
    """Writes groups of ids as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size: int):
        self.named = np.array([b"%d%c" % (i, mark) for mark in b",|;" for i in range(size)], object)
        self.size = size

    def write(self, a: Tokens, b: Tokens, links: Links) -> Iterator[bytes]:
        """The groups of each text; nothing for a text without tokens."""
        a_ends, b_ends = np.flatnonzero(links.first_cuts) + 1, np.flatnonzero(links.second_cuts) + 1
        a_group, b_group = np.cumsum(links.first_cuts) - links.first_cuts, np.cumsum(links.second_cuts) - links.second_cuts
        names = np.empty(len(a.ids) + len(b.ids), np.int64)
        names[np.arange(len(a.ids)) + np.r_[0, b_ends][a_group]] = a.ids + self.size * links.first_cuts.astype(np.int64)
        names[np.arange(len(b.ids)) + np.r_[a_ends, 0][b_group]] = b.ids + 2 * self.size * links.second_cuts.astype(np.int64)
        bounds = a.bounds + b.bounds
        for start, end in zip(bounds, bounds[1:]):
            yield b"".join(self.named[names[start:end]].tolist())[:-1]


def _numbered(pairs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs, how many texts hold each, and the number of each link's pair."""
    place = np.sort(pairs.astype(np.uint64) << np.uint64(32) | np.arange(len(pairs), dtype=np.uint64))
    at, pairs = (place & np.uint64(0xFFFFFFFF)).astype(np.int64), (place >> np.uint64(32)).astype(np.uint32)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[at]
    new = np.ones(len(pairs), bool)
    new[1:] = pairs[1:] != pairs[:-1]
    new_text = new.copy()
    new_text[1:] |= text[1:] != text[:-1]
    starts = np.flatnonzero(new)
    numbers = np.empty(len(pairs), np.uint32)
    numbers[at] = np.cumsum(new) - 1
    texts = np.add.reduceat(new_text, starts, dtype=np.uint32) if len(starts) else np.zeros(0, np.uint32)
    return pairs[starts], texts, numbers.astype(np.uint16) if len(starts) <= 1 << 16 else numbers


def _batches(texts: pa.Array, size: int = BATCH_CHARS) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts of about ``size`` characters together, with the number of the first."""
    held, first, chars = [], 0, 0
    for row, text in enumerate(texts):
        held.append(text.as_py())
        chars += len(held[-1] or "")
        if chars >= size:
            yield first, held
            held, first, chars = [], row + 1, 0
    if held:
        yield first, held


def _merged(docs: DataFrame, id_col: str, text_col: str, ranks_path: str, piece_path: str) -> DataFrame:
    """One row for each batch of documents: their ids and figures, the batch's pairs, and the links as numbers of pairs."""
    kind = docs.schema[id_col].dataType
    figures = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(ranks_path, piece_path)
        texts = GroupTexts(1 << 16)
        for batch in batches:
            for first, held in _batches(batch.column(1)):
                a, b = tokenizers.encode(held)
                links = align(a, b)
                pairs, documents, numbers = _numbered(links.pairs, links.bounds)
                groups = np.diff(np.r_[0, np.cumsum(links.first_cuts)][a.bounds])
                hashes = [hashlib.sha256(x).hexdigest() if x else "" for x in texts.write(a, b, links)]
                whole = lambda column: pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), column)
                columns = [batch.column(0).slice(first, len(held)), *map(pa.array, (np.diff(a.bounds), np.diff(b.bounds), groups, np.diff(links.bounds), hashes))]
                blocks = [np.concatenate((pairs, documents)).tobytes(), numbers.tobytes()]
                yield pa.record_batch([*map(whole, columns), *(pa.array([x], pa.binary()) for x in blocks)], names=["ids", *figures, "groups_sha256", "pairs", "links"])

    schema = f"ids array<{kind.simpleString()}>, {', '.join(f'{x} array<long>' for x in figures)}, groups_sha256 array<string>, pairs binary, links binary"
    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string")).mapInArrow(run, schema)


def _counted(merged: DataFrame) -> DataFrame:
    """(part, block): every pair of ids of the corpus with the number of documents that link it."""
    parts = int(merged.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents = exchange.join([], _COUNTED)
        for batch in batches:
            for block in batch.column(0):
                pairs, documents = _summed(*(np.concatenate(x) for x in zip((pairs, documents), np.frombuffer(block.as_buffer(), "<u4").reshape(2, -1))))
        target = (pairs * np.uint32(0x9E3779B1) >> np.uint32(8)) % np.uint32(parts)
        yield from exchange.rows(exchange.cut(target.astype(np.int32), [pairs, documents]), {"part": pa.int32(), "block": pa.binary()})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for part, block in zip(*(c.to_pylist() for c in batch.columns)):
                held.setdefault(part, []).append(block)
        sums = ((part, b"".join(x.tobytes() for x in _summed(*exchange.join(blocks, _COUNTED)))) for part, blocks in held.items())
        yield from exchange.rows(sums, {"part": pa.int32(), "block": pa.binary()})

    sent = merged.select("pairs").mapInArrow(spread, "part int, block binary")
    return sent.repartitionById(parts, F.col("part")).mapInArrow(total, "part int, block binary")


def _summed(pairs: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs, documents = pairs[order], documents[order]
    starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else np.zeros(0, np.int64)
    return pairs[starts], np.add.reduceat(documents, starts, dtype=np.uint32) if len(starts) else documents


def _most(counted: DataFrame) -> np.ndarray:
    """For each id of the first side, the count of its commonest pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.zeros(1 << 16, np.uint32)
        for batch in batches:
            for block in batch.column(0):
                pairs, documents = exchange.join([block.as_py()], _COUNTED)
                np.maximum.at(most, pairs >> np.uint32(16), documents)
        own = np.flatnonzero(most)
        yield pa.record_batch([pa.array(own), pa.array(most[own].astype(np.int64))], names=["id", "most"])

    out = np.zeros(1 << 16, np.uint32)
    for row in counted.select("block").mapInArrow(run, "id long, most long").groupBy("id").agg(F.max("most").alias("most")).collect():  # 2**16 rows at most
        out[row.id] = row.most
    return out


def _weighed(merged: DataFrame, counted: DataFrame, most: np.ndarray, parts: list[int]) -> DataFrame:
    """Add the counts of the pairs in ``parts`` to each document's sums."""
    blocks = [row.block for row in counted.where(F.col("part").isin(parts)).select("block").collect()]
    pairs, documents = exchange.join(blocks, _COUNTED)
    order = np.argsort(pairs)
    pairs, documents = pairs[order], documents[order]
    shared = merged.sparkSession.sparkContext.broadcast((pairs, documents, documents == most[pairs >> np.uint32(16)]))
    names = merged.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = shared.value
        for batch in batches:
            for row in range(len(batch)):
                columns = {name: batch.column(n).slice(row, 1) for n, name in enumerate(names)}
                own = np.frombuffer(columns["pairs"][0].as_buffer(), "<u4").reshape(2, -1)[0]
                links = columns["links"][0].as_buffer()
                sizes = columns["n_links"].flatten().to_numpy()
                links = np.frombuffer(links, "<u2" if links.size == 2 * sizes.sum() else "<u4")
                at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
                there = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                bounds = np.r_[0, np.cumsum(sizes)]
                for name, values in (("n_best", best), ("count_sum", documents)):
                    weights = np.zeros(len(own), np.int64)
                    weights[there] = values[at[there]]
                    sums = np.r_[0, np.cumsum(weights[links])]
                    before = columns[name].flatten().to_numpy()
                    columns[name] = pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), pa.array(before + sums[bounds[1:]] - sums[bounds[:-1]]))
                yield pa.record_batch(list(columns.values()), names=names)

    return merged.mapInArrow(run, merged.schema)


def compare(docs: DataFrame, ranks_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align every text under two tokenizers; one row for each row of ``docs``.

    Columns: doc_id; n_a and n_b tokens; n_groups, the parts between bytes where both sides
    end a token; n_links, pairs of tokens that share bytes; n_best, links whose pair of ids
    is the commonest one of its first id (ties included), by the number of documents that
    hold it; count_sum, the sum of these numbers over the links; groups_sha256, the hash of
    the groups as ``a1,a2|b1;a3|b2,b3`` in decimal ids.

    Both sides read a space and the text; markers such as ``<|endoftext|>`` are ordinary
    text. A text that is null or empty, or that the pieces don't spell out byte by byte, has
    no tokens: zeros and an empty hash. Rows that repeat count as documents of their own; an
    empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "token-links")
    _merged(docs, id_col, text_col, ranks_path, piece_path).write.option("compression", "zstd").parquet(f"{path}/links")
    merged = spark.read.parquet(f"{path}/links")
    _counted(merged).write.parquet(f"{path}/pairs")
    counted = spark.read.schema("part int, block binary").parquet(f"{path}/pairs")
    most = _most(counted)

    shares, room = [[]], SHARED_PAIRS
    for row in counted.select("part", (F.octet_length("block") / 8).cast("long").alias("size")).orderBy("part").collect():  # one row for each partition
        if shares[-1] and row.size > room:
            shares.append([])
            room = SHARED_PAIRS
        shares[-1].append(row.part)
        room -= row.size

    zeros = F.transform("n_links", lambda _: F.lit(0).cast("long"))
    merged = merged.withColumns({"n_best": zeros, "count_sum": zeros})
    for number, parts in enumerate(shares):
        merged = _weighed(merged, counted, most, parts)
        if number + 1 < len(shares):
            merged.write.option("compression", "zstd").parquet(f"{path}/weighed-{number}")
            merged = spark.read.parquet(f"{path}/weighed-{number}")

    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    row = F.explode(F.arrays_zip("ids", *names)).alias("row")
    return merged.select(row).select(F.col("row.ids").alias("doc_id"), *[F.col(f"row.{name}") for name in names])


def align_texts(docs: DataFrame, ranks_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The alignment itself: doc_id, a_ids, b_ids, and a_ends and b_ends, the token counts at which each group ends.

    Rows and texts without tokens are those of ``compare``; these have empty arrays.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(ranks_path, piece_path)
        for batch in batches:
            for first, held in _batches(batch.column(1)):
                a, b = tokenizers.encode(held)
                links = align(a, b)
                columns = [batch.column(0).slice(first, len(held))]
                for side in (a, b):
                    columns.append(pa.ListArray.from_arrays(pa.array(side.bounds, pa.int32()), pa.array(side.ids.astype(np.int32))))
                for side, cuts in ((a, links.first_cuts), (b, links.second_cuts)):
                    ends = np.flatnonzero(cuts)
                    bounds = np.searchsorted(ends, side.bounds)
                    ends = ends + 1 - np.repeat(side.bounds[:-1], np.diff(bounds))
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ends.astype(np.int32))))
                yield pa.record_batch(columns, names=["doc_id", "a_ids", "b_ids", "a_ends", "b_ends"])

    schema = f"doc_id {kind}, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>"
    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string")).mapInArrow(run, schema)
