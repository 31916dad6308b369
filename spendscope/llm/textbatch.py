"""Vectorised word splitting and hashing over Arrow batches of texts.

A task gets its texts as one contiguous UTF-8 buffer with offsets.  Splitting,
lower-casing and hashing work on that buffer with NumPy, so no Python object
is made per word, and a batch is handled in slices so that memory stays
bounded however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
HASH_BLOCK = 1 << 16

_BYTES = np.arange(256)
# Lower-cases A-Z and leaves every other byte alone.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Words between white space (space and the controls 9 to 13).
BETWEEN_SPACES = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
# Words of ASCII letters, digits and any non-ASCII character.
LETTERS_AND_DIGITS = (
    (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 65) & (_BYTES <= 90))
)

MULTIPLIER = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_POWERS: dict[tuple[int, int], np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 to the 64; kept for the next call."""
    if (base, n) not in _POWERS:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        _POWERS[base, n] = np.multiply.accumulate(out)
    return _POWERS[base, n]


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def slices(batch: pa.RecordBatch, text_column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``; a longer text stands alone."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array and the offsets of each text; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a run of texts.

    ``data`` holds the lower-cased bytes, ``starts`` and ``ends`` the words'
    places in it, and ``bounds[i]:bounds[i + 1]`` the words of text ``i``.
    """

    def __init__(self, column: pa.Array, word_bytes: np.ndarray):
        raw, self.offsets = text_bytes(column)
        self.data = LOWER[raw]
        inside = word_bytes[raw]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(raw))]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        i = 0
        while i < len(out):
            origin = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, origin + HASH_BLOCK, side="right")))
            block = self.data[origin : self.ends[j - 1]]
            sums = np.zeros(len(block) + 1, dtype=np.uint64)
            size = max(HASH_BLOCK, 1 << len(block).bit_length())
            np.cumsum(_BYTE_CODES[block] * powers(MULTIPLIER, size)[: len(block)], out=sums[1:])
            at = self.starts[i:j] - origin
            out[i:j] = (sums[self.ends[i:j] - origin] - sums[at]) * powers(INVERSE, size)[at]
            i = j
        return mix(out)

    def strings(self) -> pa.Array:
        """The lower-cased words as an Arrow array."""
        sizes = self.ends - self.starts
        offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
        np.cumsum(sizes, out=offsets[1:])
        keep = np.zeros(len(self.data) + 1, dtype=np.int8)
        keep[self.starts] += 1
        keep[self.ends] -= 1
        data = self.data[np.cumsum(keep[:-1], dtype=np.int8).astype(bool)]
        return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and the bounds of each text's hashes.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    hashes = words.hashes()
    counts = np.diff(words.bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.zeros(len(n) + 1, dtype=np.int64)
    np.cumsum(n, out=bounds[1:])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.bounds[:-1], n)
    left = np.repeat(words.bounds[1:], n) - at
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        here = left > k
        term = np.zeros(len(at), dtype=np.uint64)
        term[here] = hashes[at[here] + k]
        out = out * np.uint64(MULTIPLIER) + term
    return mix(out), bounds
