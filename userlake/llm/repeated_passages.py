"""Removal of passages of fifty words or more that repeat across documents.

A passage may start and end anywhere, also inside a line. Among the runs of 16 words,
those with the least hash of 35 neighbours are anchors. Each 50 words hold one, chosen
by these words alone, so equal passages have equal anchors wherever they stand.

An anchor's surroundings are all runs of 50 words around it. Where they occur again as a
whole, they go at once. Where only the anchor does, each of their runs of 50 words is
looked up on its own, which gives the true edges of a passage.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.llm.words import Words, hash_words, mix, slices
from userlake.settle import settle

PASSAGE = 50
_ANCHOR = 16
_NEIGHBOURS = PASSAGE - _ANCHOR + 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_WORD = re.compile("[^\t-\r ]+")
#: Characters that are hashed at a time; what is made of them takes many times their size.
_HELD = 1 << 18


def chunks(text: str | None) -> list[str]:
    """The lines of a text; joined by line feeds they are the text again."""
    return (text or "").split("\n")


def _bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``data`` start and end."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def _over(pick: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """The least or largest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of several texts: the number of their text, their place among all
    ``words``, and their hashes. Texts of fewer than ``PASSAGE`` words have none."""
    text = np.repeat(np.arange(len(words.ends) - 1), np.diff(words.ends))
    if len(text) < PASSAGE:
        return text[:0], text[:0], text[:0]
    runs, length = words.hashes, 1
    while length < _ANCHOR:
        runs = mix(runs[:-length] * _STEP + runs[length:])
        length *= 2
    least = _over(np.minimum, runs, _NEIGHBOURS)
    least[text[: len(least)] != text[PASSAGE - 1 :]] = 0
    at = np.flatnonzero(_over(np.maximum, np.pad(least, _NEIGHBOURS - 1), _NEIGHBOURS) == runs)
    return text[at], at, runs[at].view(np.int64)


def _digests(data: bytes, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hashes of parts of ``data``, ``size`` integers each."""
    held = [blake2b(data[a:b], digest_size=8 * size).digest() for a, b in zip(starts.tolist(), ends.tolist())]
    return np.frombuffer(b"".join(held), np.int64).reshape(-1, size)


def _surroundings(texts: list[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
    """For the anchors of ``texts``, some texts at a time: the number of their text, the words
    where their surroundings start and stop, and the hashes of both."""
    for first, last in slices(texts, _HELD):
        words = hash_words(texts[first:last])
        text, at, names = _anchors(words)
        data = "\n".join(t or "" for t in texts[first:last]).encode("utf-8", "surrogatepass")
        starts, ends = _bounds(data)
        begin = np.maximum(at - _NEIGHBOURS + 1, words.ends[text])
        stop = np.minimum(at + PASSAGE, words.ends[text + 1])
        around = _digests(data, starts[begin], ends[stop - 1], 1)[:, 0]
        yield first + text, begin - words.ends[text], stop - words.ends[text], names, around


def _without(text: str, places: list) -> tuple[str, int]:
    """``text`` without the words in ``places``, and the number of gaps. Lines that lose
    all their words go too."""
    gone = np.zeros(len(text) // 2 + 2, bool)
    for place in places:
        gone[place["start"] : place["stop"]] = True
    lines, at = [], 0
    for line in chunks(text):
        words = list(_WORD.finditer(line))
        lost = gone[at : at + len(words)]
        at += len(words)
        if not lost.any():
            lines.append(line)
        elif not lost.all():
            ends = [0, *(w.end() for w in words)]
            kept = "".join(line[ends[k] : ends[k + 1]] for k in np.flatnonzero(~lost))
            lines.append((kept.lstrip() if lost[0] else kept) + line[ends[-1] :])
    return "\n".join(lines), int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))


def _united(start: Column, stop: Column) -> Column:
    """The ranges of a group in order, with those that meet or overlap as one. A copied text has
    one range instead of one for each anchor."""

    def add(done: Column, one: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], one["stop"]).alias("stop"))
        others = F.slice(done, 1, F.size(done) - 1)
        return F.when(one["start"] <= last["stop"], F.concat(others, F.array(longer))).otherwise(F.concat(done, F.array(one)))

    ranges = F.array_sort(F.collect_set(F.struct(start.alias("start"), stop.alias("stop"))))
    return F.aggregate(ranges, F.array().cast("array<struct<start:int,stop:int>>"), add)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``; other columns are ignored) without repeated passages:
    ``doc_id``, ``text`` and ``n_removed``, the number of places where words were taken out.

    A run of ``PASSAGE`` words, with the white space between them, stays where ``doc_id`` is
    least, and there at its first place; a run that overlaps its own first place loses only
    what goes beyond. Rows that repeat ``doc_id`` and text count as one document. Rows
    without ``doc_id`` neither lose nor claim passages. Null and empty texts stay as they
    are."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    place = f"doc_id {kind}, version long, start int, stop int"

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, start, stop, names, around in _surroundings(batch.pop("text").tolist()):
                yield batch.iloc[text].assign(start=start, stop=stop, anchor=names, around=around)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, spans = batch.pop("text").tolist(), batch.pop("spans").tolist()
            for first, last in slices(texts, _HELD):
                places, names = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
                for i in range(first, last):
                    data = texts[i].encode("utf-8", "surrogatepass")
                    starts, ends = _bounds(data)
                    asked = np.zeros(len(starts), bool)
                    for span in spans[i]:
                        asked[span["start"] : span["stop"]] = True
                    places.append(np.flatnonzero(asked))
                    names.append(_digests(data, starts[places[-1]], ends[places[-1] + PASSAGE - 1], 2))
                at, name = np.concatenate(places), np.concatenate(names)
                text = np.repeat(np.arange(first, last), [len(p) for p in places[1:]])
                yield batch.iloc[text].assign(start=at, stop=at + PASSAGE, anchor=name[:, 0], around=name[:, 1])

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(t, 0) if p is None else _without(t, p) for t, p in zip(batch["text"], batch["places"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [t for t, _ in found], "n_removed": [n for _, n in found]})

    def firsts(found: DataFrame, name: str, at_least: int) -> DataFrame:
        """The first place of all hashes that occur ``at_least`` so often."""
        first = F.min(F.struct("doc_id", "version", "start", "stop")).alias("first")
        grouped = found.groupBy("anchor", "around").agg(first, F.count("*").alias("times"))
        return settle(grouped.where(F.col("times") >= at_least).drop("times"), name)

    def repeats(found: DataFrame, first: DataFrame) -> DataFrame:
        """What goes of the places ``found``."""
        same = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
        start = F.when(same, F.greatest("start", "first.stop")).otherwise(F.col("start"))
        later = found.join(first, ["anchor", "around"]).where(~same | (F.col("start") != F.col("first.start")))
        return later.select("doc_id", "version", start.alias("start"), "stop")

    marked = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    anchors = settle(marked.where("doc_id IS NOT NULL").mapInPandas(surroundings, f"{place}, anchor long, around long"), "anchors")
    several = settle(anchors.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"), "shared-anchors")
    shared = settle(anchors.join(several, "anchor"), "shared")
    first_around = firsts(shared, "first-surroundings", 1)
    differ = settle(first_around.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"), "edges")
    spans = settle(
        first_around.join(differ, "anchor")
        .groupBy("first.doc_id", "first.version")
        .agg(_united(F.col("first.start"), F.col("first.stop") - (PASSAGE - 1)).alias("spans")),
        "spans",
    )
    single = settle(marked.join(spans, ["doc_id", "version"]).mapInPandas(runs, f"{place}, anchor long, around long"), "runs")
    places = settle(
        repeats(shared, first_around)
        .unionByName(repeats(single, firsts(single, "first-runs", 2)))
        .groupBy("doc_id", "version")
        .agg(_united(F.col("start"), F.col("stop")).alias("places")),
        "places",
    )
    return marked.join(places, ["doc_id", "version"], "left").select("doc_id", "text", "places").mapInPandas(
        remove, f"doc_id {kind}, text string, n_removed int"
    )
