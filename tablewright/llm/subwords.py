"""Averaged subword embeddings with a linear softmax, trained and applied in numpy.

A word's subwords are the runs of 4 to 6 bytes of its lower-cased letters with a blank on both
sides, hashed to a fixed number of vectors. A text is the average of all its subwords' vectors, so a
misspelt or inflected word still shares most of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablewright.llm.text_batches import LOWER

BUCKETS = 1 << 18
SIZES = (4, 5, 6)
MIN_TEXTS = 30  # a subword of fewer training texts keeps a zero vector
SMOOTHING = 100  # zero vectors in every average, so that a few subwords don't decide
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def subword_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every subword of the texts that ``offsets`` cuts out of ``data``."""
    # One blank before, between and after the texts; everything but letters is a blank.
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)
    line = np.full(len(data) + len(lengths) + 1, 0x20, np.uint8)
    line[np.arange(len(data)) + np.repeat(np.arange(len(lengths)) + 1, lengths)] = LOWER[data]
    letter = _LETTER[line]
    line = np.where(letter, line, 0x20).astype(np.uint32)
    found_rows, found = [], []
    hashes, inside = line.copy(), np.ones(len(line), bool)
    for size in range(2, max(SIZES) + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) + line[size - 1:]
        # All bytes between the first and the last are letters.
        inside = inside[:-1] & letter[size - 2:-1] if size > 2 else inside[:-1]
        if size in SIZES:
            at = np.flatnonzero(inside)
            mixed = (hashes[at] ^ (hashes[at] >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            found.append((mixed >> np.uint32(14)).astype(np.int32))
            found_rows.append(rows[np.minimum(at, len(rows) - 1)])
    return np.concatenate(found_rows), np.concatenate(found)


@dataclass
class SubwordModel:
    """What remains of a trained model for scoring: one number per bucket and an offset.

    A linear softmax over an average of vectors equals the average of the vectors' own margins.
    """

    margins: np.ndarray
    offset: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 per text; texts without subwords get the offset's."""
        rows, buckets = subword_buckets(data, offsets)
        n = len(offsets) - 1
        total = np.bincount(rows, weights=self.margins[buckets], minlength=n)
        mean = total / (np.bincount(rows, minlength=n) + SMOOTHING)
        return 1 / (1 + np.exp(-np.clip(mean + self.offset, -30, 30)))


def train_subwords(texts: list[tuple[np.ndarray, np.ndarray, int]], labels: np.ndarray,
                   seed: int = 7, dimensions: int = 8, epochs: int = 6, rate: float = 10.0,
                   batch: int = 64) -> SubwordModel:
    """Fit vectors and softmax together by adaptive gradient steps.

    ``texts`` has (distinct buckets, counts, number of all subwords) per text. Buckets of fewer than
    ``MIN_TEXTS`` texts may be left out: they keep a zero vector, so that a label is not learnt from
    words that only one text has. Without texts of both labels the model gives every text 0.5.
    """
    if len(set(labels.tolist())) < 2:
        return SubwordModel(np.zeros(BUCKETS, np.float32), 0.0)
    random = np.random.default_rng(seed)
    seen = np.bincount(np.concatenate([b for b, _, _ in texts]), minlength=BUCKETS)
    known = np.cumsum(seen >= MIN_TEXTS) * (seen >= MIN_TEXTS)  # 0: no vector
    vectors = random.normal(0, 0.1, (int(known.max()) + 1, dimensions)).astype(np.float32)
    vectors[0] = 0
    output = random.normal(0, 0.1, dimensions).astype(np.float32)
    # Both classes weigh the same.
    weight = len(labels) / (2 * np.maximum(np.bincount(labels.astype(int), minlength=2), 1))
    offset, past, past_output, past_offset = 0.0, np.full(len(vectors), 1e-8, np.float32), 1e-8, 1e-8
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            sizes = [len(texts[i][0]) for i in chosen]
            ids = known[np.concatenate([texts[i][0] for i in chosen])]
            share = np.concatenate([texts[i][1] / (texts[i][2] + SMOOTHING) for i in chosen]
                                   ).astype(np.float32)
            rows = np.repeat(np.arange(len(chosen)), sizes)
            mean = np.stack([np.bincount(rows, share * vectors[ids, d], minlength=len(chosen))
                             for d in range(dimensions)], axis=1)
            error = 1 / (1 + np.exp(-np.clip(mean @ output + offset, -30, 30))) - labels[chosen]
            error *= weight[labels[chosen].astype(int)]
            # All vectors of a text move along the softmax weights; one number per bucket suffices.
            step = np.bincount(ids, share * error[rows], minlength=len(vectors))
            touched = np.flatnonzero(step)
            touched = touched[touched > 0]
            past[touched] += step[touched] ** 2
            to_output = error @ mean / len(chosen)
            vectors[touched] -= rate * np.outer(step[touched] / np.sqrt(past[touched]), output)
            past_output += float(to_output @ to_output)
            output -= (0.1 * rate * to_output / np.sqrt(past_output)).astype(np.float32)
            past_offset += float(error.mean() ** 2)
            offset -= 0.1 * rate * float(error.mean()) / np.sqrt(past_offset)
    margins = np.where(known > 0, (vectors @ output)[known], 0).astype(np.float32)
    return SubwordModel(margins, offset)
