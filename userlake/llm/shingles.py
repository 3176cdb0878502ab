"""Sets of word shingles and their minhashes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from userlake.llm.words import hash_words, mix, slices

_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> list[np.ndarray]:
    """For each text the sorted, distinct 64-bit hashes of its runs of ``width``
    words. A text of fewer words has one hash, of all its words; a text without
    words has none."""
    return [s for first, last in slices(texts) for s in _sets(texts[first:last], width)]


def _sets(texts: Sequence[str | None], width: int) -> list[np.ndarray]:
    words = hash_words(texts)
    hashes, ends = words.hashes, words.ends
    n = max(len(hashes) - width + 1, 0)
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs = mix(runs * _STEP + hashes[k : k + n])
    out = []
    for start, end in zip(ends[:-1], ends[1:]):
        if end - start >= width:
            out.append(np.unique(runs[start : end - width + 1]))
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for k in range(start, end):
                whole = mix(whole * _STEP + hashes[k : k + 1])
            out.append(whole)
        else:
            out.append(hashes[:0])
    return out


class HalfKeys:
    """Two collections of minhash keys whose pairs serve as table keys.

    Each collection has ``tables`` keys of ``rows`` minhashes. A table of the
    tensor product is named by one key of either side, so ``tables ** 2`` tables
    of ``2 * rows`` minhashes each cost only ``2 * tables * rows`` minhashes."""

    def __init__(self, tables: int = 8, rows: int = 3):
        n = 2 * tables * rows
        self.shape = (2, tables, rows)
        numbers = mix(np.arange(1, 2 * n + 1, dtype=np.uint64))
        self.flips, self.factors = numbers[:n], numbers[n:] | np.uint64(1)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """The keys of a non-empty set, an array of two rows."""
        least = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(shingles), 4096):
            part = shingles[at : at + 4096, None]
            np.minimum(least, ((part ^ self.flips) * self.factors).min(axis=0), out=least)
        least = least.reshape(self.shape)
        keys = np.arange(2 * self.shape[1], dtype=np.uint64).reshape(self.shape[:2])
        for r in range(self.shape[2]):
            keys = mix(keys * _STEP + least[:, :, r])
        return keys
