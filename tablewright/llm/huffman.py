"""Canonical, length-limited Huffman codes over integer ids, packed and unpacked with numpy."""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
LANE = 256  # ids between two checkpoints


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code length per id under ``limit`` bits, 0 for ids that do not occur.

    Package-merge: each level merges the ids' counts with pairs of the level below. Choosing the
    cheapest entries at the top fixes how many ids and pairs are chosen at every level, and an id's
    code length is the number of levels that choose it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    single_before = []  # per level: how many of its first entries are ids
    pairs = np.zeros(0)
    for _ in range(limit):
        merged = np.concatenate((weights, pairs))
        by_weight = np.argsort(merged, kind="stable")
        single_before.append(np.concatenate(([0], np.cumsum(by_weight < len(weights)))))
        merged = merged[by_weight]
        merged = merged[:len(merged) // 2 * 2]
        pairs = merged[::2] + merged[1::2]
    chosen = 2 * len(order) - 2
    for singles in reversed(single_before):
        taken = int(singles[chosen])
        lengths[order[:taken]] += 1
        chosen = 2 * (chosen - taken)
    return lengths


class Codebook:
    """Codes in order of length and id, with a lookup table over the longest code's bits."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        self.width = max(int(lengths.max(initial=0)), 1)
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        spans = np.int64(1) << (self.width - self.lengths[order])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = starts >> (self.width - self.lengths[order])
        self._symbol = np.zeros(1 << self.width, np.int32)
        filled = np.repeat(order, spans)
        self._symbol[:len(filled)] = filled

    def pack(self, ids: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Packed bytes of several documents, their byte borders, and each one's checkpoints.

        ``borders`` cuts ``ids`` into documents; each starts on a byte of its own. Checkpoints are
        bit offsets inside the document, one for every ``LANE`` ids.
        """
        lengths = self.lengths[ids]
        before = np.concatenate(([0], np.cumsum(lengths)))
        sizes = (before[borders[1:]] - before[borders[:-1]] + 7) // 8
        byte_borders = np.concatenate(([0], np.cumsum(sizes)))
        shift = np.repeat(byte_borders[:-1] * 8 - before[borders[:-1]], np.diff(borders))
        position = before[:-1] + shift
        out = np.zeros(byte_borders[-1] + 4, np.uint8)
        if len(ids):
            byte = position >> 3
            window = self.codes[ids] << (32 - lengths - (position & 7))
            first = np.flatnonzero(np.concatenate(([True], byte[1:] != byte[:-1])))
            window, byte = np.bitwise_or.reduceat(window, first), byte[first]
            for step in range(4):
                out[byte + step] |= (window >> (24 - 8 * step) & 255).astype(np.uint8)
        checkpoints = [position[a:b:LANE] - 8 * start
                       for a, b, start in zip(borders, borders[1:], byte_borders)]
        return out[:byte_borders[-1]], byte_borders, checkpoints

    def unpack(self, payload: np.ndarray, checkpoints: np.ndarray, counts: np.ndarray
               ) -> np.ndarray:
        """All ids of a block; lane i starts at bit ``checkpoints[i]`` and has ``counts[i]`` ids."""
        padded = np.concatenate((payload, np.zeros(4, np.uint8))).astype(np.int64)
        windows = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        order = np.argsort(-counts, kind="stable")
        position = checkpoints[order].astype(np.int64)
        target = (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), "right")
        out = np.zeros(int(counts.sum()), np.int32)
        mask = (1 << self.width) - 1
        for step, lanes in enumerate(active):
            here = position[:lanes]
            code = windows[here >> 3] >> (32 - self.width - (here & 7)) & mask
            symbols = self._symbol[code]
            out[target[:lanes] + step] = symbols
            here += self.lengths[symbols]
        return out
