"""One-permutation minhash signatures with optimal densification, over rows of hashed sets."""

from __future__ import annotations

import numpy as np

from tablewright.llm.text_batches import mix

_BAND_STEP = np.uint64(0x2545F4914F6CDD1D)


def distinct_per_row(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by row and hash and drop repeats."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    keep = np.ones(len(rows), bool)
    keep[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[keep], hashes[keep]


def one_permutation_signatures(rows: np.ndarray, hashes: np.ndarray, n_rows: int, bins: int
                               ) -> np.ndarray:
    """Minimum hash per bin for each row's set, as an ``n_rows`` x ``bins`` array.

    A hash's top bits pick its bin, so one hash per element serves all bins. An empty bin copies
    the bin that a shared sequence of random probes first finds filled in that row; two sets then
    agree in a bin with probability equal to their Jaccard similarity, filled or not. ``rows`` and
    ``hashes`` must be sorted and distinct. Rows with an empty set stay zero.
    """
    out = np.zeros((n_rows, bins), np.uint64)
    filled = np.zeros((n_rows, bins), bool)
    slot = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (slot[1:] != slot[:-1])
    out[rows[first], slot[first]] = hashes[first]
    filled[rows[first], slot[first]] = True
    row, bin_ = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        probe = mix(np.arange(bins, dtype=np.uint64) + np.uint64(attempt * bins)) % np.uint64(bins)
        source = probe.astype(np.int64)[bin_]
        found = filled[row, source]
        out[row[found], bin_[found]] = out[row[found], source[found]]
        row, bin_ = row[~found], bin_[~found]
    return out


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of consecutive bins; the band's number is part of its key."""
    rows, bins = signatures.shape
    parts = signatures.reshape(rows, bands, bins // bands)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (rows, bands)).copy()
    for step in range(bins // bands):
        keys = mix(keys * _BAND_STEP + parts[:, :, step])
    return keys
