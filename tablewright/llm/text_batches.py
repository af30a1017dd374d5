"""Text columns of Arrow batches as flat byte arrays, and word hashes computed over them.

The numpy-backed operators read a text column's own buffers instead of building one Python string
per row. Long batches are cut into slices of a few megabytes, so temporary arrays stay small
whatever the batch size; one text is never split over two slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_PRIME = 0x9E3779B97F4A7C15
_STEP = 0xD1B54A32D192ED03

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int64)[values.offset:
                                                        values.offset + len(values) + 1]


def _large(batch: pa.RecordBatch, column: str) -> pa.Array:
    return batch.column(column).cast(pa.large_string()).fill_null("")


def text_ranges(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int]]:
    """Split a batch into (first row, end row) ranges of about ``limit`` bytes of text each."""
    values = _large(batch, column)
    if not len(values):
        return
    offsets = _offsets(values)
    start = 0
    while start < len(values):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), len(values))
        yield start, stop
        start = stop


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``limit`` bytes; null is empty."""
    values = _large(batch, column)
    for start, stop in text_ranges(batch, column, limit):
        offsets = _offsets(values)
        buffer = values.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
        yield start, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijective finaliser)."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 .. count - 1, modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """64-bit hashes of byte ranges, from one running polynomial sum per slice."""

    def __init__(self) -> None:
        self._up = self._down = np.zeros(0, np.uint64)

    def ranges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash ``data[start:end]`` for every pair; equal bytes give equal hashes."""
        if len(self._up) < len(data) + 1:
            self._up = powers(_PRIME, len(data) + 1)
            self._down = powers(pow(_PRIME, -1, 1 << 64), len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts])


def word_bounds(inside: np.ndarray, offsets: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of ``inside`` bytes, cut at row borders, and the words before each
    row (one entry more than rows)."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words inside a row.

    ``first`` is the number of words before each row. A row with fewer words gives one hash of its
    whole sequence; a row without words gives none.
    """
    counts = np.diff(first)
    rows = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(words)) - first[:-1][rows]
    hashes = np.zeros(len(words), np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    for step in range(size):
        there = position + step < counts[rows]
        hashes = hashes * np.uint64(_STEP) + np.where(there, padded[step:step + len(words)], 0
                                                      ).astype(np.uint64)
    keep = np.where(counts[rows] >= size, position + size <= counts[rows], position == 0)
    return rows[keep], mix(hashes[keep] + np.minimum(counts[rows[keep]], size).astype(np.uint64))
