"""Hashes of the words of many texts at once, without a Python step per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. The letters A-Z count as a-z; nothing else is folded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_BLOCK = 1 << 20
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers after which each bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_ODD, _BLOCK)
_DOWN = _powers(pow(_ODD, -1, 1 << 64), _BLOCK)
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_CODES = mix(_FOLDED.astype(np.uint64) + np.uint64(1))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Words(NamedTuple):
    """``hashes`` of all words in order; text ``i`` has those from ``ends[i]``
    to ``ends[i + 1]``. ``prefixes`` has a row of hashes for each asked length."""

    hashes: np.ndarray
    ends: np.ndarray
    prefixes: np.ndarray


def _hash_block(data: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts and hashes (the whole word, then each prefix) of a block."""
    n = len(data)
    up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_ODD, n), _powers(pow(_ODD, -1, 1 << 64), n))
    inside = np.zeros(n + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:n], out=sums[1:])
    # The sum over a word, divided by the power at its start, is the same at any offset.
    first, scale = sums[starts], down[starts] if len(starts) else np.zeros(0, np.uint64)
    cuts = [ends, *(np.minimum(starts + k, ends) for k in lengths)]
    return starts, np.stack([mix((sums[c] - first) * scale) for c in cuts]), ends


def _blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, bytes]]:
    """Pieces of at most about a megabyte that end between words, each with
    the number of the text it belongs to."""
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        while len(data) > _BLOCK - 1:
            cut = max(data.rfind(s, 0, _BLOCK - 1) for s in (b" ", b"\n", b"\t", b"\r"))
            if cut <= 0:
                cuts = [c for s in (b" ", b"\n", b"\t", b"\r") if (c := data.find(s, 1)) > 0]
                cut = min(cuts, default=len(data))
            yield i, data[:cut]
            data = data[cut:]
        yield i, data


def slices(texts: Sequence[str | None], size: int = _BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``size`` characters or one long text
    each, so that what is made of a batch's words at a time stays small."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text or "") > size:
            yield first, i
            first, held = i, 0
        held += len(text or "")
    if first < len(texts):
        yield first, len(texts)


def hash_words(texts: Sequence[str | None], prefix_lengths: Sequence[int] = ()) -> Words:
    """Hashes every word of ``texts``; null counts as empty. ``prefix_lengths``
    also asks for hashes of each word's first so many bytes. Equal words have
    equal hashes wherever they stand."""
    counts = np.zeros(len(texts) + 1, np.int64)
    parts: list[np.ndarray] = []

    def flush(held: list[tuple[int, bytes]]) -> None:
        data = np.frombuffer(b"\n".join(d for _, d in held), np.uint8)
        if not len(data):
            return
        starts, hashes, _ = _hash_block(data, prefix_lengths)
        parts.append(hashes)
        edges = np.cumsum([0] + [len(d) + 1 for _, d in held])
        per = np.diff(np.searchsorted(starts, edges))
        np.add.at(counts, [i + 1 for i, _ in held], per)

    held, size = [], 0
    for i, data in _blocks(texts):
        if held and size + len(data) + 1 > _BLOCK:
            flush(held)
            held, size = [], 0
        held.append((i, data))
        size += len(data) + 1
    if held:
        flush(held)
    hashes = np.concatenate(parts, axis=1) if parts else np.zeros((1 + len(prefix_lengths), 0), np.uint64)
    return Words(hashes[0], np.cumsum(counts), hashes[1:])
