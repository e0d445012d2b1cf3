"""Benchmark items in training texts: BM25 search with score bounds, then an overlap check.

The benchmark items form the index and every text is a query. The sum of its words'
largest possible scores bounds what any item can reach, so texts with few telling words
are passed over after one table lookup per word. For the others the same bound is taken
item by item, rarest words first (WAND). An item is a candidate from the lowest score
that a text with enough of its five-word shingles can have, so the search loses no item,
however long it is and however its parts are spread over the text. What is found counts
once the text also holds most shingles of the item's question and of its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wordshift.llm import hashing

#: Benchmark words in one index; a larger benchmark is searched part by part.
INDEX_WORDS = 2_000_000
SHINGLE = 5
#: BM25's saturation of repeated words.
K1 = 1.2

_SLOTS = 1 << 20


class Index(NamedTuple):
    items: np.ndarray  # item ids
    words: np.ndarray  # sorted hashes of all words
    slots: np.ndarray  # by the low bits of a hash: the largest weight of such words, else 0
    tops: np.ndarray  # largest weight of each word over all items
    lists: np.ndarray  # where each word's postings start, and their number
    posting_items: np.ndarray
    posting_weights: np.ndarray
    needed: np.ndarray  # score from which each item is a candidate
    shingles: np.ndarray  # sorted distinct (shingle, item, part) keys: the hashes ...
    shingle_items: np.ndarray
    shingle_parts: np.ndarray  # 0 question, 1 answer
    sizes: np.ndarray  # [item, part] distinct shingles


def _parts(text: str) -> tuple[str, str]:
    """Question and answer: the last line is the answer, or else the last sentence; a short item has no answer."""
    text = text.strip()
    for mark in ("\n", ". ", "? "):
        question, found, answer = text.rpartition(mark)
        if found and len(question.split()) >= SHINGLE and len(answer.split()) >= SHINGLE:
            return question + mark, answer
    return text, ""


def _spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``first``, ``first`` + 1 and so on, ``sizes`` of them for each."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def build(items: list[tuple[int, str]], overlap: float) -> Index:
    """Index items of (id, text) for finds of at least ``overlap``; an item without words is never found."""
    items = [(i, t) for i, t in items if t and t.split()]
    halves = [_parts(text) for _, text in items]
    block = next(hashing.blocks(pa.array([t for _, t in items], pa.string()), 1 << 40), None)
    if block is None:
        none = np.zeros(0, np.int64)
        return Index(none, none.astype(np.uint64), np.zeros(_SLOTS, np.float32), none, np.zeros(1, np.int64), none, none, none, none.astype(np.uint64), none, none, np.zeros((0, 2)))
    found = hashing.words(block)
    owner = np.repeat(np.arange(len(items)), np.diff(found.bounds))
    vocabulary, word = np.unique(found.hashes, return_inverse=True)
    pairs, times = np.unique(word * len(items) + owner, return_counts=True)
    word, owner = np.divmod(pairs, len(items))
    held = np.bincount(word, minlength=len(vocabulary))
    rarity = np.log(1 + (len(items) - held + 0.5) / (held + 0.5))
    lengths = np.diff(found.bounds)
    weights = rarity[word] * times * (K1 + 1) / (times + K1 * (0.25 + 0.75 * lengths / lengths.mean())[owner])
    tops = np.maximum.reduceat(weights, np.searchsorted(word, np.arange(len(vocabulary))))
    slots = np.zeros(_SLOTS, np.float32)
    np.maximum.at(slots, (vocabulary % np.uint64(_SLOTS)).astype(np.int64), tops)

    keys = []
    for part in (0, 1):
        block = next(hashing.blocks(pa.array([h[part] for h in halves], pa.string()), 1 << 40))
        hashes, bounds = hashing.shingles(hashing.words(block), SHINGLE)
        keys.append(np.rec.fromarrays([hashes, np.repeat(np.arange(len(items)), np.diff(bounds)), np.full(len(hashes), part)], names="hash,item,part"))
    keys = np.unique(np.concatenate(keys))
    sizes = np.bincount(keys["item"] * 2 + keys["part"], minlength=2 * len(items)).reshape(-1, 2)
    # Where a text holds some shingle of a part, each distinct word that it lacks costs the part a shingle of its own:
    # the one that starts with the word or, behind the held one, ends with it. So a find lacks at most so many words.
    lacking = np.floor((1 - overlap) * sizes.sum(1) + 1e-6)
    order = np.lexsort((-weights, owner))
    place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    needed = np.bincount(owner[order], weights[order] * (place >= lacking[owner[order]]), len(items)) * (1 - 1e-9)  # sums are rounded
    return Index(
        np.array([i for i, _ in items]), vocabulary, slots, tops, np.searchsorted(word, np.arange(len(vocabulary) + 1)),
        owner, weights, needed, keys["hash"].copy(), keys["item"].copy(), keys["part"].copy(), sizes,
    )


def _scores(index: Index, words: np.ndarray) -> np.ndarray:
    """What each item gets for these words."""
    at = _spread(index.lists[words], index.lists[words + 1] - index.lists[words])
    return np.bincount(index.posting_items[at], index.posting_weights[at], len(index.items))


def _wand(index: Index, words: np.ndarray) -> np.ndarray:
    """Items whose BM25 score for these distinct words (numbers in the index) reaches what they need.

    Rare words with high weights come first. Once the words left can't lift an unseen item
    to the lowest threshold, they are only read for items that can still reach theirs.
    """
    words = words[np.argsort(-index.tops[words])]
    left = np.cumsum(index.tops[words][::-1])[::-1]
    opening = int(np.count_nonzero(left >= index.needed.min()))
    scores = _scores(index, words[:opening])
    if opening < len(words) and (scores + left[opening] >= index.needed).any():
        scores += _scores(index, words[opening:])
    return np.flatnonzero(scores >= index.needed)


def search(block: hashing.Block, index: Index, overlap: float) -> Iterator[tuple[int, int, float, float]]:
    """(text number, item number, question overlap, answer overlap) of every item found in each text."""
    found = hashing.words(block)
    if not len(found.hashes) or not len(index.items):
        return
    top = index.slots[(found.hashes & np.uint64(_SLOTS - 1)).astype(np.int64)]
    telling = np.flatnonzero(top)
    at = np.searchsorted(index.words, found.hashes[telling])
    real = index.words[np.minimum(at, len(index.words) - 1)] == found.hashes[telling]
    telling, at = telling[real], at[real]
    edges = np.searchsorted(telling, found.bounds)
    known = np.diff(edges)
    bound = np.bincount(np.repeat(np.arange(len(known)), known), index.tops[at], len(known))
    hashes, bounds = hashing.shingles(found, SHINGLE)
    for text in np.flatnonzero((known > 0) & (bound >= index.needed.min())):
        words = np.unique(at[edges[text] : edges[text + 1]])
        items = _wand(index, words)
        if not len(items):
            continue
        own = np.unique(hashes[bounds[text] : bounds[text + 1]])
        first = np.searchsorted(index.shingles, own)
        there = _spread(first, np.searchsorted(index.shingles, own, "right") - first)
        hit = np.bincount(index.shingle_items[there] * 2 + index.shingle_parts[there], minlength=2 * len(index.items)).reshape(-1, 2)[items]
        size = index.sizes[items]
        question, answer = (hit / np.maximum(size, 1)).T
        held = (hit.sum(1) >= overlap * size.sum(1)) & (question >= overlap / 2) & ((answer >= overlap / 2) | (size[:, 1] == 0))
        for k in np.flatnonzero(held):
            yield int(text), int(items[k]), float(question[k]), float(answer[k] if size[k, 1] else question[k])


def _indexes(benchmark: DataFrame, overlap: float) -> list[Broadcast]:
    """Indexes over all items; each holds a bounded number of words, so that a task can hold it."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string").alias("text")).where("item_id IS NOT NULL AND text IS NOT NULL")
    shared, part, size = [], [], 0
    for row in items.toLocalIterator():
        part.append((row.item_id, row.text))
        size += len(row.text) // 5 + 1
        if size >= INDEX_WORDS:
            shared.append(benchmark.sparkSession.sparkContext.broadcast(build(part, overlap)))
            part, size = [], 0
    return [*shared, benchmark.sparkSession.sparkContext.broadcast(build(part, overlap))]


def find(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each benchmark item in each document: doc_id, item_id, question_overlap, answer_overlap.

    ``benchmark`` has item_id and text. An item is found where a document holds at least
    ``overlap`` of its five-word shingles, and half that share of both its question and its
    answer. Letters match in either case. Null and empty texts hold and match nothing; other
    columns are ignored; rows that repeat are reported as often as they occur.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    shared = _indexes(benchmark, overlap)
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, question_overlap double, answer_overlap double"

    def against(one) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = one.value
            for batch in batches:
                rows = [(block.first + text, item, q, a) for block in hashing.blocks(batch.column(1)) for text, item, q, a in search(block, index, overlap)]
                text, item, question, answer = zip(*rows) if rows else [()] * 4
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(text, pa.int64())), pa.array(index.items[list(item)], pa.int64()), pa.array(question, pa.float64()), pa.array(answer, pa.float64())],
                    names=["doc_id", "item_id", "question_overlap", "answer_overlap"],
                )

        return texts.mapInArrow(run, schema)

    found = against(shared[0])
    for one in shared[1:]:
        found = found.unionAll(against(one))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.8, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which ``find`` finds no benchmark item, with all their columns."""
    names = docs.columns
    where = names.index(text_col)

    def without(rows: DataFrame, one: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for block in hashing.blocks(batch.column(where)):
                    clean[[block.first + text for text, *_ in search(block, one.value, overlap)]] = False
                yield batch.filter(pa.array(clean))

        return rows.mapInArrow(run, docs.schema)

    for one in _indexes(benchmark, overlap):
        docs = without(docs, one)
    return docs
