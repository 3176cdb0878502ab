"""Fingerprints of texts by locally consistent parsing.

Runs of one symbol become one symbol. Deterministic coin tossing then relabels each
symbol by the lowest bit in which it differs from its left neighbour, until few
labels are left; phrases begin where labels peak. As that depends on a few symbols
to the left only, equal passages fall into equal phrases but for their edges, at any
offset. A phrase's name is a hash of its symbols, and names are the symbols of the
next level.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from userlake.llm.words import mix

#: Phrases of the third level span some thirty characters.
LEVELS = 3
SIZE = 64
_BLOCK = 1 << 16
_WEIGHTS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _collapse(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of equal symbols as one symbol each."""
    new = first.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    at = np.flatnonzero(new)
    lengths = np.diff(at, append=len(symbols)).astype(np.uint64)
    out = symbols[at]
    long = lengths > 1
    out[long] = mix(out[long] * np.uint64(3) + lengths[long])
    return out, first[at]


def _name_phrases(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: names of the phrases, and which of them begin a text."""
    symbols, first = _collapse(symbols, first)
    labels = symbols
    for _ in range(4):
        before = np.empty_like(labels)
        before[1:] = labels[:-1]
        before[first] = ~labels[first]
        differ = labels ^ before
        one = labels.dtype.type(1)
        bit = np.bitwise_count((differ & (~differ + one)) - one)
        labels = (bit << np.uint8(1)) | ((labels >> bit) & one).astype(np.uint8)
    peak = first.copy()
    peak[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:]) & ~first[2:]
    at = np.flatnonzero(peak)
    place = np.arange(len(symbols)) - np.repeat(at, np.diff(at, append=len(symbols)))
    return mix(np.add.reduceat(mix(symbols) * _WEIGHTS[place & 63], at)), first[at]


def phrase_names(texts: Sequence[str | None], levels: int = LEVELS) -> list[np.ndarray]:
    """The distinct phrase names of each text at the last level. Null and empty
    texts have none."""
    out: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(texts)
    held: list[int] = []
    codes: list[np.ndarray] = []

    def flush() -> None:
        if not held:
            return
        symbols = mix(np.concatenate(codes).astype(np.uint64) + np.uint64(1))
        first = np.zeros(len(symbols), bool)
        first[np.cumsum([0] + [len(c) for c in codes[:-1]])] = True
        for _ in range(levels):
            symbols, first = _name_phrases(symbols, first)
        for i, own in zip(held, np.split(symbols, np.flatnonzero(first)[1:])):
            out[i] = np.unique(own)
        held.clear()
        codes.clear()

    for i, text in enumerate(texts):
        if text:
            held.append(i)
            codes.append(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32))
            if sum(map(len, codes)) > _BLOCK:
                flush()
    flush()
    return out


def fingerprints(texts: Sequence[str | None]) -> list[str]:
    """The 64 least phrase names of each text as 16 hex digits each, in order; an empty
    string for null and empty texts. Equal texts have equal fingerprints."""
    return [names[:SIZE].astype(">u8").tobytes().hex() for names in phrase_names(texts)]


def alikeness(left: Sequence[str | None], right: Sequence[str | None]) -> list[float]:
    """An estimate from two fingerprints each of the share of common phrases, from 0 to
    1. Two empty fingerprints are alike, an empty one and another aren't."""
    out = []
    for pair in zip(left, right):
        a, b = (np.frombuffer(bytes.fromhex(f or ""), ">u8") for f in pair)
        least = np.union1d(a, b)[:SIZE]
        out.append(float(np.isin(least, np.intersect1d(a, b)).mean()) if len(least) else 1.0)
    return out


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """``fingerprints`` of a column."""
    return pd.Series(fingerprints(text.tolist()), dtype="object")


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """``alikeness`` of two columns of fingerprints."""
    return pd.Series(alikeness(left.tolist(), right.tolist()), dtype="float64")
