"""Vectorised hashing of words and substrings of Arrow text columns, for use inside Spark tasks.

A block is some whole texts laid end to end as UTF-8 bytes. Hashes come from prefix
sums, so the hash of any substring costs the same, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; a longer text forms a block of its own. The arrays made on the way are many times as large.
BLOCK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: One 64-bit value for each byte.
CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 64, 256, dtype=np.uint64)
#: The same, but capital ASCII letters count as small ones.
FOLDED_CODES = CODES.copy()
FOLDED_CODES[65:91] = CODES[97:123]

#: Byte classes: white space 0, everything else 1.
SPACED = np.ones(256, np.uint8)
SPACED[[32, *range(9, 14)]] = 0
#: Byte classes: white space 0, letters (ASCII letters and all of non-ASCII) 1, other marks 2.
LETTERS = SPACED * 2
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Block(NamedTuple):
    first: int  # row number of the first text in its column
    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text starts, and where the last ends


class Words(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray  # byte positions in the block
    ends: np.ndarray
    bounds: np.ndarray  # number of the first word of each text, and the number of words


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length() if n <= BLOCK_BYTES else n
        made = []
        for base in (_BASE, _UNBASE):
            column = np.full(size, base)
            column[0] = 1
            made.append(np.multiply.accumulate(column))
        if size > BLOCK_BYTES:  # not kept: it would hold the memory of the longest text
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value; different values stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``size`` bytes; a null text counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def prefix_sums(data: np.ndarray, codes: np.ndarray = CODES) -> np.ndarray:
    """Hash sums of ``data[:i]`` for every i, to be read by ``substring_hashes``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data))[0], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``; equal substrings have equal hashes in every block."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def words(block: Block, classes: np.ndarray = SPACED, codes: np.ndarray = FOLDED_CODES) -> Words:
    """Hash the longest runs of bytes of one class other than 0; no run crosses texts."""
    data, offsets = block.data, block.offsets
    kind = classes[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    full = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][full], edges[1:][full]
    return Words(substring_hashes(prefix_sums(data, codes), starts, ends), starts, ends, np.searchsorted(starts, offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, and the bounds of each text's hashes.

    A text with fewer words gives one hash of its whole word sequence; a text without words gives none.
    """
    counts = np.diff(found.bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], made)
    left = np.repeat(found.bounds[1:], made) - at
    out = np.minimum(left, size).astype(np.uint64)
    padded = np.concatenate((found.hashes, np.zeros(size, np.uint64)))
    for k in range(size):
        out = mix(out * _BASE + np.where(left > k, padded[at + k], np.uint64(0)))
    return out, bounds
