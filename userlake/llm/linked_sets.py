"""Links between similar sets of word shingles that share a bucket.

Any search for candidates may name the buckets. Buckets are grouped by their leading
member, the pivot. A group whose sets are small in total is compared whole inside one
task. A larger one, which may hold a third of all documents, is compared with its pivot
only, and then split. Say that ``x`` isn't linked to the pivot ``p`` but to another member
``y``. If ``x`` and ``y`` shared nothing outside ``p``, then

    (100 + percent) * |x - p| + percent * |y| <= 100 * |x|

which only a ``y`` smaller than ``p`` can meet. All other pairs share a shingle that
``p`` lacks. At most ``100 - percent`` per cent of ``x`` is missing from ``y``, so they
meet in one of the first so many shingles of ``x - p`` and one more, in the order of
the hashes. Such shingles, and a mark for the small ``y``, name the next buckets. Where no
member stands in the middle of a family, a group may lose little more than its pivot in a
pass. So after ``PIVOT_PASSES`` passes, what is left is cut into blocks, and each pair of
blocks is compared in one task.

The links found connect all that are linked, directly or through others. Those that add
nothing to this are left out, so a family of copies has one link less than members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.llm.shingles import shingle_sets
from userlake.operators.components import connected_components
from userlake.settle import settle

PIVOT_PASSES = 2
_FEW = 32


def connecting_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of ``sets`` (distinct hashes each) with at least ``percent`` per cent similarity,
    so many that they connect all sets which such pairs connect.

    With the hashes in any fixed order, two linked sets share one of the first
    ``100 - percent`` per cent and one more of either. The rarest come first here, so few
    sets are compared. Each comparison counts one set's shared hashes with many others.
    A few sets are compared without this search."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    if len(sets) <= _FEW:
        member, met = place, [np.arange(len(sets))]
    else:
        rank = np.empty(len(times), np.int64)
        rank[np.argsort(times, kind="stable")] = np.arange(len(times))
        member = rank[place][np.lexsort((rank[place], owner))]
        early = np.arange(len(member)) - starts[owner] <= (100 - percent) * sizes[owner] // 100
        by_rank = np.lexsort((owner[early], member[early]))
        met = np.split(owner[early][by_rank], np.flatnonzero(np.diff(member[early][by_rank])) + 1)
    group, found, marked = np.arange(len(sets)), [], np.zeros(len(times), bool)
    for left in met:
        while len(left) > 1 and (group[left] != group[left[0]]).any():
            one, left = left[0], left[1:]
            others = left[group[left] != group[one]]
            if not len(others):
                continue
            marked[member[starts[one] : starts[one] + sizes[one]]] = True
            ends = np.cumsum(sizes[others])
            at = np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])
            shared = np.add.reduceat(marked[member[at]], ends - sizes[others], dtype=np.int64)
            marked[member[starts[one] : starts[one] + sizes[one]]] = False
            for other in others[100 * shared >= percent * (sizes[one] + sizes[others] - shared)]:
                if group[other] != group[one]:
                    found.append((int(one), int(other)))
                    group[group == group[other]] = group[one]
    return found


def with_sizes(members: DataFrame) -> DataFrame:
    """``members`` (``pivot``, ``set_id``, ``n_shingles``, ``lead``) with the size of each pivot's
    group: ``members``, their shingles in ``total`` and ``least``, those of the smallest."""
    size = [F.count("*").alias("members"), F.sum("n_shingles").alias("total"), F.min("n_shingles").alias("least")]
    return settle(members.join(settle(members.groupBy("pivot").agg(*size), "sizes"), "pivot"), "groups")


def bucket_groups(buckets: DataFrame) -> DataFrame:
    """Members of the ``buckets`` (``bucket``, ``set_id``, ``n_shingles``, ``lead``) with the same
    pivot, that with the least ``lead``. The pivot is a member, too."""
    pivots = settle(
        buckets.groupBy("bucket")
        .agg(F.min(F.struct("lead", "set_id")).alias("first"), F.count("*").alias("size"))
        .where("size > 1")
        .select("bucket", F.col("first.set_id").alias("pivot")),
        "pivots",
    )
    return with_sizes(settle(buckets.join(pivots, "bucket").select("pivot", "set_id", "n_shingles", "lead").distinct(), "members"))


def _in_blocks(groups: DataFrame, in_task: int) -> DataFrame:
    """``groups`` in parts of about ``in_task`` shingles, such that every two members
    of a group meet in one of its parts."""
    blocks = F.ceil(2 * F.col("total") / in_task).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    part = F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other"))
    return (
        groups.withColumn("blocks", F.when(F.col("total") <= in_task, 1).otherwise(blocks))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.concat("pivot", F.encode(part, "utf-8")).alias("pivot"), "set_id")
    )


def _linked_inside(groups: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Connecting links within each group, every group in one task."""

    def links(ids: list[bytes], sets: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
        return [(ids[a], ids[b]) for a, b in connecting_links(sets, percent)]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, ids, sets = None, [], []
        for batch in batches:
            found: list[tuple[bytes, bytes]] = []
            for pivot, set_id, own in zip(batch["pivot"], batch["set_id"], shingle_sets(batch["text"].tolist(), words)):
                if pivot != group:
                    found += links(ids, sets) if ids else ()
                    group, ids, sets = pivot, [], []
                ids.append(set_id)
                sets.append(own)
            yield pd.DataFrame(found, columns=["a", "b"])
        if ids:
            yield pd.DataFrame(links(ids, sets), columns=["a", "b"])

    return (
        groups.select("pivot", "set_id")
        .join(texts, "set_id")
        .repartition("pivot")
        .sortWithinPartitions("pivot")
        .select("pivot", "set_id", "text")
        .mapInPandas(compare, "a binary, b binary")
    )


def _compared(groups: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Whether each member is linked to its pivot, and the shingles (0: the mark
    for small sets) that name its next buckets."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, p = None, np.zeros(0, np.uint64)
        for batch in batches:
            rows = []
            sets = shingle_sets(batch["text"].tolist(), words)
            for x, pivot, text, least in zip(sets, batch["pivot"], batch["pivot_text"], batch["least"]):
                if pivot != name:
                    name, p = pivot, shingle_sets([text], words)[0]
                outside = x[p[np.minimum(np.searchsorted(p, x), len(p) - 1)] != x]
                shared = len(x) - len(outside)
                linked = 100 * shared >= percent * (len(x) + len(p) - shared)
                names = outside[: (100 - percent) * len(x) // 100 + 1].view(np.int64)
                meets_small = not linked and (100 + percent) * len(outside) + percent * least <= 100 * len(x)
                rows.append((linked, np.append(names, 0) if meets_small or len(x) < len(p) else names))
            yield batch[["pivot", "set_id", "n_shingles", "lead"]].assign(
                linked=[r[0] for r in rows], names=[r[1] for r in rows]
            )

    return (
        groups.where("set_id <> pivot")
        .join(texts, "set_id")
        .join(texts.select(F.col("set_id").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
        .select("pivot", "set_id", "n_shingles", "lead", "least", "text", "pivot_text")
        .mapInPandas(compare, "pivot binary, set_id binary, n_shingles long, lead long, linked boolean, names array<long>")
    )


def _next_buckets(compared: DataFrame) -> DataFrame:
    """The buckets left to look at: those with several members, one of which
    isn't linked to the pivot."""
    parts = compared.withColumn("name", F.explode("names")).select(
        F.xxhash64("pivot", "name").alias("bucket"), "set_id", "n_shingles", "lead", "linked"
    )
    unsettled = settle(
        parts.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("linked").alias("all_linked"))
        .where("size > 1 AND NOT all_linked")
        .select("bucket"),
        "open-buckets",
    )
    return settle(parts.join(unsettled, "bucket").select("bucket", "set_id", "n_shingles", "lead"), "buckets")


def distinct_sets(signed: DataFrame, *carried: str) -> DataFrame:
    """The distinct shingle sets of ``signed`` (``doc_id``, ``text_md5``, ``set_id``, ``n_shingles``) with
    the first document that has each, how many ``copies`` do, and the columns ``carried``."""
    return settle(
        signed.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_md5")).alias("first"),
            F.count("*").alias("copies"),
            *[F.first(c).alias(c) for c in ("n_shingles", *carried)],
        ),
        "sets",
    )


def group_linked(docs: DataFrame, signed: DataFrame, sets: DataFrame, groups: DataFrame, *, percent: int, words: int, in_task: int) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` per cent similarity:
    ``doc_id``, ``text_md5``, ``n_shingles`` and ``component_id``, the least ``doc_id`` of the group.

    ``signed`` names the set of ``words``-word shingles of each row of ``docs``, ``sets`` are its
    distinct sets (see ``distinct_sets``), and every two that are to be linked must be in one
    of ``groups`` (see ``bucket_groups``).
    Groups of at most ``in_task`` shingles in total are compared whole in one task."""
    named = groups.select("set_id").distinct()
    wanted = sets.join(named, "set_id").select("set_id", F.col("first.doc_id").alias("id"), F.col("first.text_md5").alias("md5"))
    texts = settle(
        docs.select("doc_id", "text")
        .join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.md5("text") == F.col("md5")))
        .select("set_id", "text")
        .dropDuplicates(["set_id"]),
        "texts",
    )
    links = []
    for _ in range(PIVOT_PASSES):
        if groups.isEmpty():
            break
        links.append(settle(_linked_inside(groups.where(F.col("total") <= in_task), texts, percent, words), "links"))
        compared = settle(_compared(groups.where(F.col("total") > in_task), texts, percent, words), "compared")
        links.append(compared.where("linked").select(F.col("set_id").alias("a"), F.col("pivot").alias("b")))
        groups = bucket_groups(_next_buckets(compared))
    if not groups.isEmpty():
        links.append(settle(_linked_inside(_in_blocks(groups, in_task), texts, percent, words), "links"))
    named_sets = sets.select("set_id", F.col("first.doc_id").alias("id"))
    if not links:
        members = named_sets.withColumnRenamed("id", "component_id")
    else:
        roots = settle(connected_components(reduce(DataFrame.unionByName, links)), "roots")
        rooted = settle(
            named_sets.join(roots, F.col("set_id") == F.col("node"), "left").select(
                "set_id", "id", F.coalesce("root", "set_id").alias("root")
            ),
            "rooted",
        )
        least = settle(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "least-ids")
        members = rooted.join(least, "root").select("set_id", "component_id")
    return signed.join(settle(members, "set-groups"), "set_id", "left").select(
        "doc_id",
        "text_md5",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
