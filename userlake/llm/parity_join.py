"""Similarity join of documents by parity sketches of their word shingles.

Each shingle belongs to one word of a sketch. A bit of the word tells whether an odd number of
its shingles have that bit in their hash, so two words are equal only if their shingles are.
Two sets of ``a`` and ``b`` shingles with a similarity of ``percent`` per cent differ in at most
``(a + b) * (100 - percent) / (100 + percent)`` of them, and in no more words than that. All other
words of their sketches are equal. Put in any fixed order, the first words of either, one more
than may differ, then have one in common: the join looks up sketches by these, and misses
nothing. Words of many shingles come first, as few other sets have the same.

The number of words depends on the size of the sets, so sets are joined in bands of similar
size; one near the upper end of its band is also sketched for the next.

Sets that only share a passage may have a word in common, too. So before any text is read,
those that meet are compared by a plain sketch of about a bit for each shingle. It is enough
to tell nearly all pairs that can't be similar. What is left are families of candidates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlake.llm.linked_sets import distinct_sets, group_linked, with_sizes
from userlake.llm.shingles import shingle_sets
from userlake.llm.words import mix
from userlake.settle import settle

#: Larger groups aren't split by their sketches.
_MOST_COMPARED = 4096
_WORDS_HELD = 1 << 20
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def size_bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """Least and largest set size of each band in which a set of ``size`` may have partners
    as large as itself or larger."""
    least = 1
    while least <= 100 * size // percent:
        largest = 2 * least - 1
        if largest >= size:
            yield least, largest
        least = largest + 1


def sketch(hashes: np.ndarray, words: int) -> np.ndarray:
    """``words`` 64-bit words in which each hash has flipped one bit."""
    out = np.zeros(words, np.uint64)
    np.bitwise_xor.at(out, ((hashes >> np.uint64(32)) * np.uint64(words) >> np.uint64(32)).astype(np.int64), _BITS[hashes & np.uint64(63)])
    return out


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two different sets with ``percent`` per cent similarity share one."""
    keys = [np.zeros(0, np.uint64)]
    size, room = len(shingles), (100 - percent, 100 + percent)
    for _, largest in size_bands(size, percent):
        differ = (size + min(largest, 100 * size // percent)) * room[0] // room[1]
        if not differ:
            continue
        # Some words to spare, so that hardly any set must be looked up by an empty one.
        words = 2 * largest * room[0] // room[1] + 4
        hashes = mix(shingles + np.uint64(largest))
        place = ((hashes >> np.uint64(32)) * np.uint64(words) >> np.uint64(32)).astype(np.int64)
        found = np.arange(words, dtype=np.uint64) + np.uint64(largest << 24)
        np.bitwise_xor.at(found, place, hashes)
        few = np.uint64(63) - np.minimum(np.bincount(place, minlength=words), 63).astype(np.uint64)
        keys.append(np.sort(few << np.uint64(58) | mix(found) >> np.uint64(6))[: differ + 1])
    return np.concatenate(keys)


def plain_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch of at least a bit for each shingle, a power of two in all."""
    return sketch(mix(shingles), 1 << max(0, int(len(shingles) - 1).bit_length() - 6))


def candidate_families(sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of its family. Two sets whose plain sketches don't rule
    out a similarity of ``percent`` per cent are in one family.

    The halves of a sketch, one upon the other, are the sketch of half the size, so sets
    of different sizes can be compared."""
    family = np.arange(len(sizes))
    lengths = np.array([len(s) for s in sketches])
    for length in np.unique(lengths):
        own, wider = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        members = np.append(own, wider)
        bits = np.stack([sketches[i] if lengths[i] == length else sketches[i][::2] ^ sketches[i][1::2] for i in members])
        room = 100 - percent, 100 + percent
        at_once = max(1, _WORDS_HELD // bits.size)
        for at in range(0, len(own), at_once):
            rows = slice(at, min(at + at_once, len(own)))
            differ = np.bitwise_count(bits[rows, None] ^ bits).sum(axis=2, dtype=np.int64)
            both = sizes[members[rows], None] + sizes[members]
            apart = np.abs(sizes[members[rows], None] - sizes[members])
            a, b = np.nonzero(np.maximum(differ, apart) * room[1] <= room[0] * both)
            for one, other in zip(members[a[a + at < b] + at], members[b[a + at < b]]):
                if family[one] != family[other]:
                    first, second = sorted((family[one], family[other]))
                    family[family == second] = first
    return family


def _families(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``groups`` split into families, each under its first member."""

    def families(rows: list[tuple]) -> list[tuple]:
        sketches = [np.frombuffer(r[4], np.uint64) for r in rows]
        family = candidate_families(np.array([r[2] for r in rows]), sketches, percent)
        sizes = np.bincount(family)
        return [(rows[first][1], *row[1:4]) for first, row in zip(family, rows) if sizes[first] > 1]

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, held = ["pivot", "set_id", "n_shingles", "lead"], []
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False, name=None):
                if held and held[0][0] != row[0]:
                    found += families(held)
                    held = []
                held.append(row)
            yield pd.DataFrame(found, columns=columns)
        if held:
            yield pd.DataFrame(families(held), columns=columns)

    members = groups.select("pivot", "set_id", "n_shingles", "lead")
    split_up = (
        groups.where(F.col("members") <= _MOST_COMPARED)
        .select(members.columns)
        .join(sets.select("set_id", "parity"), "set_id")
        .repartition("pivot")
        .sortWithinPartitions("pivot", "set_id")
        .select(*members.columns, "parity")
        .mapInPandas(split, "pivot binary, set_id binary, n_shingles long, lead long")
    )
    large = groups.where(F.col("members") > _MOST_COMPARED).select(members.columns)
    return with_sizes(settle(split_up.unionByName(large).distinct(), "families"))


def _sketched(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document the size and a 128-bit name of its shingle set, its plain sketch and the
    keys of the others. Without words, the last three are null."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(batch.pop("text").tolist(), words)
            yield batch.assign(
                n_shingles=[len(s) for s in sets],
                set_id=[hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets],
                parity=[plain_sketch(s).tobytes() if len(s) else None for s in sets],
                keys=[sketch_keys(s, percent).view(np.int64) if len(s) else None for s in sets],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_md5 string, n_shingles long, set_id binary, parity binary, keys array<long>"
    return docs.select("doc_id", F.md5("text").alias("text_md5"), "text").mapInPandas(run, schema)


def _meetings(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """Groups of the sets that share a key, each under its ``pivot``. That is the set with the
    most company, which comes first in ``lead``: usually the origin of a family of copies."""
    keys = signed.join(sets.select("number"), "number", "left_semi").select("number", F.explode("keys").alias("key"))
    same_key = Window.partitionBy("key")
    shared = settle(keys.withColumn("times", F.count("*").over(same_key)).where("times > 1"), "shared-keys")
    lead = settle(shared.groupBy("number").agg((-F.sum("times")).alias("lead")), "leads")
    first = F.min(F.struct("lead", "number")).over(same_key)
    met = shared.join(lead, "number").select("number", "lead", first["number"].alias("first")).distinct()
    pivots = sets.select(F.col("number").alias("first"), F.col("set_id").alias("pivot"))
    members = settle(met, "met").join(sets.select("number", "set_id", "n_shingles"), "number").join(pivots, "first")
    return with_sizes(settle(members.select("pivot", "set_id", "n_shingles", "lead"), "members"))


def similar_documents(docs: DataFrame, *, percent: int = 80, words: int = 5, in_task: int = 1 << 16) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` per cent Jaccard similarity
    of their sets of ``words``-word shingles. No link is missed.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row for each
    row of ``docs``: ``doc_id``, ``text_md5``, ``n_shingles`` and ``component_id``, the least ``doc_id`` of
    the group.

    A text of fewer words has one shingle, of all its words. Null, empty and blank texts have
    none and stand alone, each under its own ``doc_id``. Rows repeated whole, or with equal
    words, are in one group. A null ``doc_id`` never names a group that has another."""
    signed = settle(_sketched(docs, words, percent).withColumn("number", F.monotonically_increasing_id()), "sketches")
    sets = distinct_sets(signed, "parity", "number")
    groups = _families(_meetings(signed, sets), sets, percent)
    return group_linked(docs, signed.drop("parity", "keys", "number"), sets, groups, percent=percent, words=words, in_task=in_task)
