"""Fill-in-middle texts: a span moves to the end, so that a model learns to fill gaps.

A text is cut into prefix, middle and suffix. Marked by ``<P>``, ``<S>`` and ``<M>``, they
follow each other as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).

All texts of a batch are moved at once. Each part is shifted by a number of bytes; written
where the parts begin, as differences to the part before, these numbers add up to the shift
of every byte. One scatter then writes the bytes to their new places. To restore the texts,
shifts are found the same way from the marks, and the bytes are gathered from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_SLICE = 1 << 22


def _spread(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places, itself plus the shift of the part it lies in. Parts
    are given in order; empty ones have no effect."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.cumsum(steps[:size]) + np.arange(size)


def _parts(ends: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix of each text begin, a row for each text."""
    return np.stack([ends[:-1], first, second], axis=1)


def _places(lengths: np.ndarray, begin: np.ndarray, marked: np.ndarray, suffix_first: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix begin in the output, each after its mark."""
    prefix, middle, suffix = lengths.T
    mark = np.where(marked, 3, 0)
    p = begin + mark + np.where(suffix_first, suffix + mark, 0)
    s = np.where(suffix_first, begin + mark, p + prefix + mark)
    m = begin + prefix + suffix + 3 * mark
    return np.where(marked[:, None], np.stack([p, m, s], axis=1), np.stack([begin, begin + prefix, begin + prefix + middle], axis=1))


def move_middles(
    data: np.ndarray, ends: np.ndarray, first: np.ndarray, second: np.ndarray, forms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Outputs of the UTF-8 texts in ``data``, text ``i`` from ``ends[i]`` to ``ends[i + 1]``.
    ``first`` and ``second`` count the characters before either cut."""
    points = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    before = np.searchsorted(points, ends[:-1])
    starts = _parts(ends, points[before + first], points[before + second])
    lengths = np.diff(np.append(starts, ends[1:, None], axis=1), axis=1)
    marked = forms != "plain"
    new_ends = ends + np.append(0, np.cumsum(np.where(marked, 9, 0)))
    places = _places(lengths, new_ends[:-1], marked, forms == "spm")
    out = np.empty(new_ends[-1], np.uint8)
    out[_spread(starts.ravel(), (places - starts).ravel(), len(data))] = data
    for k, mark in enumerate((PREFIX, MIDDLE, SUFFIX)):
        out[places[marked, k, None] - 3 + np.arange(3)] = np.frombuffer(mark.encode(), np.uint8)
    return out, new_ends


def move_back(data: np.ndarray, ends: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts from which ``move_middles`` made ``data``, found by the marks alone."""
    marked = forms != "plain"
    at = np.flatnonzero((data[:-2] == 60) & (data[2:] == 62) & np.isin(data[1:-1], np.frombuffer(b"PSM", np.uint8)))
    text = np.searchsorted(ends, at, "right") - 1
    at = at[marked[text] & (at + 3 <= ends[text + 1])]
    if len(at) != 3 * marked.sum():
        raise ValueError("a text that isn't plain must have three marks")
    marks = np.repeat(ends[:-1, None], 3, axis=1)
    marks[marked] = at.reshape(-1, 3)
    closes = np.append(marks[:, 1:], ends[1:, None], axis=1)
    begins = marks + np.where(marked, 3, 0)[:, None]
    begins[~marked, 1:] = closes[~marked, 1:] = ends[1:][~marked, None]
    closes[~marked, 0] = ends[1:][~marked]
    order = np.where((forms == "spm")[:, None], [1, 2, 0], [0, 2, 1])
    sources = np.take_along_axis(begins, order, axis=1)
    lengths = np.take_along_axis(closes - begins, order, axis=1)
    new_ends = ends - np.append(0, np.cumsum(np.where(marked, 9, 0)))
    starts = new_ends[:-1, None] + np.cumsum(lengths, axis=1) - lengths
    return data[_spread(starts.ravel(), (sources - starts).ravel(), new_ends[-1])], new_ends


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of strings and where each ends, without a copy."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[ends[0] : ends[-1]], ends - ends[0]


def _replace_text(df: DataFrame, name: str, step: Callable[..., tuple[np.ndarray, np.ndarray]], *using: str) -> DataFrame:
    """``df`` without the columns ``text`` and ``using`` but for ``form``, and with ``step`` of
    them as ``name``. Long batches are worked off in slices of a few megabytes."""
    kept = [f for f in df.schema.fields if f.name not in ("text", *using) or f.name == "form"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            while begin < len(batch):
                ends = _bytes(batch.column("text").slice(begin))[1]
                rows = batch.slice(begin, max(1, int(np.searchsorted(ends, _SLICE))))
                begin += len(rows)
                values = [rows.column(c).to_numpy(zero_copy_only=False) for c in using]
                data, ends = step(*_bytes(rows.column("text")), *values)
                new = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(ends), pa.py_buffer(data)).cast(rows.column("text").type)
                yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in kept), new], [*(f.name for f in kept), name])

    return df.mapInArrow(run, StructType([*kept, StructField(name, StringType())]))


def _cuts(doc_id: Column, size: Column, seed: str) -> list[Column]:
    """Both cuts, the draw for leaving a text plain and that for its order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    first, second = h[0] % (size + 1), h[1] % (size + 1)
    return [F.least(first, second), F.greatest(first, second), h[2] % 100, h[3] % 100]


def fill_in_middle(docs: DataFrame, *, seed: str = "1", percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Texts of ``docs`` (``doc_id``, ``text``; other columns are ignored) for training a model
    to fill gaps: ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``percent`` of the texts are cut, and ``suffix_first`` per cent of these are in the form
    ``spm``, the others ``psm``. Cuts and form depend on ``seed`` and ``doc_id`` alone, so rows
    that repeat a ``doc_id`` are cut by the same draws. A text that is null, empty or holds a
    mark stays ``plain``; so do those not chosen. They have no lengths of parts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.length(text).cast("long")
    first, second, left, order = _cuts(F.col("doc_id"), size, seed)
    has_mark = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = F.when((F.col("n") == 0) | has_mark | (F.col("left") >= percent), "plain").when(F.col("order") < suffix_first, "spm").otherwise("psm")
    is_cut = F.col("form") != "plain"
    cut = (
        docs.select("doc_id", text.alias("text"), size.alias("n"), first.alias("first"), second.alias("second"), left.alias("left"), order.alias("order"))
        .withColumn("form", form)
        .withColumn("prefix_chars", F.when(is_cut, F.col("first")))
        .withColumn("middle_chars", F.when(is_cut, F.col("second") - F.col("first")))
        .select("doc_id", "n", "form", "prefix_chars", "middle_chars", "text", "first", "second")
    )
    return _replace_text(cut, "output", move_middles, "first", "second", "form")


def restore(filled: DataFrame) -> DataFrame:
    """``filled`` with the original ``text`` in place of ``output``, from ``output`` and ``form``."""
    return _replace_text(filled.withColumnRenamed("output", "text"), "text", move_back, "form")
