"""Counts the position pairs of lines inside tasks, in memory that does not grow with the pairs.

Rows must come sorted by their group. Words become numbers in word order, and the pairs are
made and summed up first word by first word, about ``CHUNK`` pairs at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Ship the counter to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pairs that are held at once.
CHUNK = 1 << 21
#: Counted pairs that are handed over at once.
SENT = 1 << 17


def runs(columns: Sequence[pa.Array]) -> np.ndarray:
    """Where runs of rows with equal values begin, and the number of rows."""
    new = np.ones(len(columns[0]) + 1, bool)
    new[1:-1] = False
    for column in columns:
        codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
        new[1:-1] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sum of their weights."""
    single = weights == 1
    ones = np.sort(keys[single])  # without weights to carry along, sorting is many times as fast
    first = np.flatnonzero(np.diff(ones, prepend=-1))
    found, sums = ones[first], np.diff(first, append=len(ones))
    if len(ones) == len(keys):
        return found, sums
    keys, weights = keys[~single], weights[~single]
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, weights = keys[first], np.add.reduceat(weights[order], first)
    at = np.searchsorted(found, keys)
    known = np.append(found, -1)[at] == keys
    sums[at[known]] += weights[known]
    return np.insert(found, at[~known], keys[~known]), np.insert(sums, at[~known], weights[~known])


def counted(codes: np.ndarray, lengths: np.ndarray, weights: np.ndarray, firsts: np.ndarray, words: int,
            keep_equal: bool, reach: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first word * ``words`` + second word, count) of all pairs that begin at a place in ``firsts``, by ascending key.

    The second word is any later one of the line or, with ``reach``, any at most so many places before or after.
    """
    here = np.arange(len(codes))
    from_, to_ = here + 1, np.repeat(np.cumsum(lengths), lengths)
    if reach is not None:
        from_, to_ = np.maximum(here - reach, to_ - np.repeat(lengths, lengths)), np.minimum(here + reach + 1, to_)
    partners = to_ - from_
    weights = np.repeat(weights, lengths)
    places = np.flatnonzero(firsts & (partners > 0))
    places = places[np.argsort(codes[places], kind="stable")]
    ends = np.cumsum(partners[places])
    open_keys, open_sums = np.zeros((2, 0), np.int64)
    at = 0
    while at < len(places):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + CHUNK, "right")))
        own = places[at:to]
        n = partners[own]
        first = np.repeat(codes[own].astype(np.int64), n)
        second = codes[np.arange(n.sum()) + np.repeat(from_[own] - np.cumsum(n) + n, n)]
        keys, sums = first * words + second, np.repeat(weights[own], n)
        if not keep_equal:
            different = first != second
            keys, sums = keys[different], sums[different]
        keys, sums = summed(np.concatenate((open_keys, keys)), np.concatenate((open_sums, sums)))
        # the last first word may go on in the next chunk
        cut = len(keys) if to == len(places) else np.searchsorted(keys, int(codes[own[-1]]) * words)
        yield keys[:cut], sums[:cut]
        open_keys, open_sums = keys[cut:], sums[cut:]
        at = to


def numbered(tokens: list[pa.DictionaryArray]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in order, and the number of each token's word."""
    tokens = pa.chunked_array(tokens).unify_dictionaries()
    words = tokens.chunk(0).dictionary
    order = pc.sort_indices(words)
    place = np.empty(len(words), np.int32)
    place[order.to_numpy()] = np.arange(len(words), dtype=np.int32)
    return words.take(order), place[np.concatenate([c.indices.to_numpy() for c in tokens.chunks])]


def leading(parts: Iterator[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``k`` largest counts of all parts; of equal ones, those with the smallest keys."""
    keys, sums = np.zeros((2, 0), np.int64)
    for more_keys, more_sums in parts:
        keys, sums = np.concatenate((keys, more_keys)), np.concatenate((sums, more_sums))
        if len(keys) > k:
            near = np.flatnonzero(sums >= np.partition(sums, -k)[-k])
            best = near[np.lexsort((keys[near], -sums[near]))[:k]]
            keys, sums = keys[best], sums[best]
    yield keys, sums


def with_sizes(parts: Iterator[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """All pairs whose count is at least the ``k``-th largest, and how many pairs have each count."""
    keys, sums, counts, pairs = np.zeros((4, 0), np.int64)
    for more_keys, more_sums in parts:
        found, times = np.unique(more_sums, return_counts=True)
        counts, place = np.unique(np.concatenate((counts, found)), return_inverse=True)
        pairs = np.bincount(place, np.concatenate((pairs, times)), len(counts)).astype(np.int64)
        keys, sums = np.concatenate((keys, more_keys)), np.concatenate((sums, more_sums))
        if len(keys) > k:
            near = sums >= np.partition(sums, -k)[-k]
            keys, sums = keys[near], sums[near]
    return (keys, sums), (counts, pairs)


def pair_counter(names: Sequence[str], keep_equal: bool, least: int, top: int | None, sizes: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over (group..., share, weight, tokens, firsts): (group..., word_1, word_2, count) of each group and share.

    With ``sizes``, these are the pairs that may be among the ``top`` counts, ties included, and
    rows without words say in a last column, ``pairs``, how many pairs have each count.
    """

    def counts(key: list[pa.Scalar], held: list[tuple]) -> Iterator[pa.RecordBatch]:
        words, codes = numbered([h[0] for h in held])
        lengths, weights, firsts = (np.concatenate(x) for x in list(zip(*held))[1:])
        found = counted(codes, lengths, weights, firsts, len(words), keep_equal)
        if sizes:
            best, (times, pairs) = with_sizes(found, top)
            found = iter([best])
            yield pa.record_batch([*(pa.repeat(value, len(times)) for value in key), *[pa.nulls(len(times), pa.string())] * 2, pa.array(times), pa.array(pairs)], names=list(names))
        for keys, sums in found if top is None or sizes else leading(found, top):
            if least > 1:
                keys, sums = keys[sums >= least], sums[sums >= least]
            for a in range(0, len(keys), SENT):
                first, second = np.divmod(keys[a : a + SENT], len(words))
                group = [pa.repeat(value, len(first)) for value in key]
                more = [pa.nulls(len(first), pa.int64())] if sizes else []
                yield pa.record_batch([*group, words.take(pa.array(first)), words.take(pa.array(second)), pa.array(sums[a : a + SENT]), *more], names=list(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, held = None, []
        for batch in batches:
            if not len(batch):
                continue
            *keys, weights, tokens, firsts = batch.columns
            edges = runs(keys)
            for a, b in zip(edges, edges[1:]):
                key = [column[int(a)] for column in keys]
                if held and [x.as_py() for x in key] != [x.as_py() for x in open_key]:
                    yield from counts(open_key[:-1], held)
                    held = []
                open_key, lines = key, tokens.slice(a, b - a)
                flat = lines.flatten()
                held.append((flat.dictionary_encode(), pc.list_value_length(lines).to_numpy().astype(np.int64), weights.slice(a, b - a).to_numpy(),
                             firsts.slice(a, b - a).flatten().to_numpy(zero_copy_only=False)))
        if held:
            yield from counts(open_key[:-1], held)

    return run


def neighbour_counter(reach: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over (year, tokens): (year, word, n), how many different words stand near a
    word. A word comes once for each year of a batch, so these are to be summed up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            years, tokens = batch.column(0).dictionary_encode(), batch.column(1).flatten().dictionary_encode()
            line = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column(1)).to_numpy())
            codes, n = tokens.indices.to_numpy().astype(np.int64), np.zeros(len(tokens), np.int64)
            for d in range(1, min(reach, len(codes) - 1) + 1):
                met = (line[d:] == line[:-d]) & (codes[d:] != codes[:-d])
                n[d:] += met
                n[:-d] += met
            keys, place = np.unique(years.indices.to_numpy()[line] * len(tokens.dictionary) + codes, return_inverse=True)
            year, word = np.divmod(keys, max(1, len(tokens.dictionary)))
            sums = np.bincount(place, n, len(keys)).astype(np.int64)
            yield pa.record_batch([years.dictionary.take(pa.array(year)), tokens.dictionary.take(pa.array(word)), pa.array(sums)], names=["year", "word", "n"])

    return run


def context_counter(reach: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over (year, share, n, own, tokens): (year, word, context, count, n, share) word by word.

    Rows with ``n`` hold one word of the year each, with how many different words stand near
    it and whether its contexts are counted here. The others are lines.
    """

    def counts(year: pa.Scalar, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        words, codes = numbered([h[0] for h in held])
        lengths, listed, sizes, own = (np.concatenate(x) for x in list(zip(*held))[1:])
        first = (np.cumsum(lengths) - lengths)[listed]
        near, mine = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        near[codes[first]], mine[codes[first]] = sizes[listed], own[listed]
        total = near.sum()
        for keys, sums in counted(codes, lengths, np.ones(len(lengths), np.int64), mine[codes], len(words), False, reach):
            for a in range(0, len(keys), SENT):
                word, context = np.divmod(keys[a : a + SENT], len(words))
                known = near[context] > 0  # others stand for words out of reach
                word, context, times = word[known], context[known], sums[a : a + SENT][known]
                yield pa.record_batch([pa.repeat(year, len(word)), words.take(pa.array(word)), words.take(pa.array(context)), pa.array(times),
                                       pa.array(near[word]), pa.array(near[context] / total)], names=["year", "word", "context", "count", "n", "share"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, held = None, []
        for batch in batches:
            if not len(batch):
                continue
            years, shares, sizes, own, tokens = batch.columns
            edges = runs([years, shares])
            for a, b in zip(edges, edges[1:]):
                key = (years[int(a)].as_py(), shares[int(a)].as_py())
                if held and key != open_key:
                    yield from counts(pa.scalar(open_key[0]), held)
                    held = []
                open_key, lines = key, tokens.slice(a, b - a)
                n = sizes.slice(a, b - a)
                held.append((lines.flatten().dictionary_encode(), pc.list_value_length(lines).to_numpy().astype(np.int64), n.is_valid().to_numpy(zero_copy_only=False),
                             n.fill_null(0).to_numpy(), own.slice(a, b - a).fill_null(False).to_numpy(zero_copy_only=False)))
        if held:
            yield from counts(pa.scalar(open_key[0]), held)

    return run
