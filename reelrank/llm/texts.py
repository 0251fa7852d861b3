"""Texts as NumPy arrays inside Spark tasks: chunks, words and span hashes.

A task sees its rows as Arrow batches.  The helpers here lay the texts of
a batch end to end as bytes, in chunks of bounded size, and work on all of
them at once.  Words are runs of bytes other than the six ASCII white-space
characters, so every other character, of any script, belongs to a word.

Span hashes are polynomial hashes over a prefix sum: after one pass, the
64-bit hash of any span costs one multiplication.  They are the same in
every task and run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: Bytes of text handled at once; one longer text is handled alone.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: For words made of letters and digits only.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, U64), np.ones(1, U64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


class SpanHash:
    """Hashes of any spans ``[start, end)`` of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, U64)
        np.cumsum(codes * up[:len(codes)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` codes, by its start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, U64)
        return mix((self._sums[width:] - self._sums[:-width]) * self._down[:n])


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODE[data]


def text_chunks(column: pa.Array):
    """Yield ``(first row, end row, bytes, offsets)`` over a column of texts.

    A null text counts as empty.  A chunk holds about CHUNK_BYTES, or one
    longer text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES, "right")) - 1
        hi = min(n, lo + CHUNK_ROWS, max(lo + 1, hi))
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


class Words:
    """The words of a chunk: byte bounds, and each text's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE):
        inside = ~separators[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        self.data = data
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    def codes(self, lower: bool = False, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit code per word, or of its first bytes; ``lower`` makes A-Z equal to a-z."""
        data = _LOWER[self.data] if lower else self.data
        end = self.end if first_bytes is None else np.minimum(self.end, self.start + first_bytes)
        return SpanHash(byte_codes(data)).of(self.start, end)


def owner(first: np.ndarray) -> np.ndarray:
    """For items numbered from ``first[k]`` to ``first[k + 1]``, each one's k."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window of ``width`` values, in linear time."""
    n = len(values)
    if n < width:
        return np.zeros(0, values.dtype)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def signed(h: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's bigint."""
    return h.view(np.int64)
