"""Words, lines and shingles of many texts at once, as 64-bit hashes in numpy.

A batch of texts is one array of UTF-8 bytes with the offset of each text.
Every function works on all texts of the batch, so no Python string is built
and memory stays a small multiple of ``BLOCK_BYTES`` (or of the longest text).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # a block also holds fewer than 2**16 texts, so that a text's number fits 16 bits
IS_WORD = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into (first row, bytes, offsets) blocks of whole texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, min(row + 2**16, int(np.searchsorted(offsets, offsets[row] + size, "right"))) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``flags`` between consecutive offsets; an empty range gives 0."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets]
    return np.diff(total)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               members: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each text.

    A word is a run of bytes that ``members`` flags, by default of all but ASCII white space.
    """
    inside = members[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


class SpanHasher:
    """Hash any span of a block in constant time, from one running sum over its bytes."""

    def __init__(self, data: np.ndarray):
        if len(data) >= len(_powers["up"]):
            length = max(BLOCK_BYTES, len(data)) + 1
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(length, base, np.uint64)
                steps[0] = 1
                _powers[name] = np.cumprod(steps, dtype=np.uint64)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _powers["up"][:len(data)], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * _powers["down"][starts])


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive word hashes."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for step in range(length):
        out *= np.uint64(_BASE)
        out += words[step:step + count]
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text as sorted 48-bit hashes, and their offsets by text.

    A text with fewer words than ``length`` has its whole word sequence as its
    only shingle; a text without words has none.
    """
    starts, ends, word_offsets = word_spans(data, offsets)
    words = SpanHasher(data)(starts, ends)
    counts = np.diff(word_offsets)
    hashes = windows(words, length)
    owner = np.repeat(np.arange(len(counts)), counts)
    own = owner[:len(hashes)] == owner[length - 1:] if len(hashes) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < length))
    whole = np.array([windows(words[word_offsets[i]:word_offsets[i + 1]], int(counts[i]))[0] for i in short], np.uint64)
    owner = np.concatenate([owner[:len(hashes)][own], short]).astype(np.uint64)
    keys = np.sort(owner << np.uint64(48) | np.concatenate([hashes[own], whole]) >> np.uint64(16))
    keys = keys[np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0]
    return keys & np.uint64(2**48 - 1), np.searchsorted(keys >> np.uint64(48), np.arange(len(counts) + 1))


def runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start:start + size]`` for every start and size."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column from bytes and offsets; bytes that are no UTF-8 become replacement characters."""
    binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1,
                                              [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
    try:
        return binary.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([value.decode("utf-8", "replace") for value in binary.to_pylist()], pa.large_string())
