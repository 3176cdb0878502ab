"""How far the sources of each language differ in the terms they use.

Counts of terms by source form a matrix that is mostly zeros: each source (row) has few
of all terms (columns). Its columns are dealt to tiles. Each tile is held as a K2 tree:
a quadrant without counts ends a branch, any other has up to four smaller ones. All pairs
of rows walk down together. Where neither has counts, both shares are those of an absent
term, so the whole quadrant costs one multiplication; only cells that one of them has are
compared one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlake.settle import settle

SCALE = 1_000_000_000
SMOOTHING = 5
#: Letters A-Z in lower case; all other bytes below 128 separate terms.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_TERMS_HELD = 1 << 19
_TILE_CELLS = 1 << 17
_WALK = 1 << 20
#: Pairs of up to 512 rows by as many are summed at a time.
_LEVELS = 9


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each term and documents that hold it, by language and source,
    added up until some half a million terms are held."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def frames() -> Iterator[pd.DataFrame]:
        for (lang, source), (times, docs) in held.items():
            terms = [t.decode("utf-8", "replace") for t in times]
            if terms:
                yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "n": list(times.values()), "docs": [docs[t] for t in times]})
        held.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            terms = text.encode("utf-8", "surrogatepass").translate(_FOLDED).split()
            times, docs = held.setdefault((lang, source), (Counter(), Counter()))
            before = len(times)
            times.update(terms)
            docs.update(set(terms))
            size += len(times) - before
            if size > _TERMS_HELD:
                yield from frames()
                size = 0
    yield from frames()


class _Tree:
    """A K2 tree over the cells of a sparse matrix: for each level the numbers of the
    quadrants that hold any, in order, and for the last one the cells' values."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int, levels: int):
        self.widths = [(width >> k) + 1 for k in range(levels + 1)]
        self.nodes = [np.unique((rows >> k) * w + (columns >> k)) for k, w in enumerate(self.widths)]
        self.values = values[np.argsort(rows * self.widths[0] + columns)]

    def find(self, level: int, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each quadrant holds cells, and its place among those that do."""
        nodes, wanted = self.nodes[level], rows * self.widths[level] + columns
        at = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
        return nodes[at] == wanted, at


def pair_distances(
    rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, absent: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sums over ``width`` columns of the difference between the shares of each two rows:
    arrays of the first rows, the second ones and the sums. Row ``r`` has ``shares`` in its
    cells (``rows``, ``columns``), each given once, and ``absent[r]`` in all other columns."""
    count = len(absent)
    levels = min(_LEVELS, int(count - 1).bit_length())
    tree = _Tree(rows, columns, shares, width, levels)
    tops = np.arange((width - 1 >> levels) + 1)
    for top_a, top_b in combinations_with_replacement(range((count - 1 >> levels) + 1), 2):
        first, second = (np.arange(top << levels, min((top + 1) << levels, count)) for top in (top_a, top_b))
        bare = [np.zeros((1 << levels - k,) * 2, np.int64) for k in range(levels + 1)]
        total = np.zeros_like(bare[0])
        open_quadrants = [(levels, np.full_like(tops, top_a), np.full_like(tops, top_b), tops)]
        while open_quadrants:
            level, a, b, c = open_quadrants.pop()
            (in_a, at_a), (in_b, at_b) = tree.find(level, a, c), tree.find(level, b, c)
            some = in_a | in_b
            inside = a - (top_a << levels - level), b - (top_b << levels - level)
            if not level:
                left, right = (np.where(i, tree.values[at], absent[r]) for i, at, r in ((in_a, at_a, a), (in_b, at_b, b)))
                np.add.at(total, inside, np.abs(left - right))
                continue
            wide = np.minimum((c + 1) << level, width) - (c << level)
            np.add.at(bare[level], tuple(r[~some] for r in inside), wide[~some])
            for i, j, k in np.ndindex(2, 2, 2):
                below = np.stack([2 * a[some] + i, 2 * b[some] + j, 2 * c[some] + k])
                real = (below[0] <= below[1]) & (below[1] << level - 1 < count) & (below[2] << level - 1 < width)
                below = below[:, real]
                open_quadrants += [(level - 1, *below[:, at : at + _WALK]) for at in range(0, below.shape[1], _WALK)]
        apart = np.abs(absent[first][:, None] - absent[second])
        for level, widths in enumerate(bare):
            whole = np.repeat(np.repeat(widths, 1 << level, 0), 1 << level, 1)
            total[: len(first), : len(second)] += whole[: len(first), : len(second)] * apart
        a, b = np.nonzero(first[:, None] < second)
        yield first[a], second[b], total[a, b]


def _tile_distances(tile: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources of a language over the terms of a tile. Rows without
    a term give the sources and their share of an absent one."""
    groups = tile[tile["term"].isna()].sort_values("source")
    cells = tile[tile["term"].notna()]
    names = groups["source"].to_numpy()
    columns, terms = pd.factorize(cells["term"])
    rows = pd.Index(names).get_indexer(cells["source"])
    if not len(terms):
        a, b = np.triu_indices(len(names), 1)
        found = [(a, b, np.zeros(len(a), np.int64))]
    else:
        found = list(pair_distances(rows, columns, cells["share"].to_numpy(), groups["share"].to_numpy(), len(terms)))
    a, b, sums = (np.concatenate(parts) for parts in zip(*found))
    return pd.DataFrame({"lang": tile["lang"].iloc[0], "a": names[a], "b": names[b], "value": sums})


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, in billionths and rounded down, plus one. Decimals keep
    it exact for counts of any size; without terms there is none."""
    part = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return F.when(terms > 0, F.call_function("div", part, whole) + 1)


def source_divergence(docs: DataFrame, *, min_docs: int = 30, top: int = 50) -> DataFrame:
    """How the sources of each language differ, and by which terms.

    ``docs`` needs ``text``, ``lang`` and ``source``, null counts as an empty string; other
    columns are ignored. Terms are runs of letters A-Z, lower-cased, and characters beyond
    ASCII; each language keeps those in at least ``min_docs`` of its documents. A source's share
    of a term is smoothed and in billionths, see ``_share``. All sums are exact.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``, item is
    each other source of the language and value the sum of all differences of shares, 0
    without kept terms. In part ``term``, item is one of the ``top`` terms whose share exceeds
    that in the whole language the most, and value the excess. Equal values are ranked by
    item. Repeated rows count each time; a source without terms is compared like any other."""
    read = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = read.mapInPandas(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = settle(partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_all")).where(F.col("docs") >= min_docs)
    kept = settle(kept.drop("docs"), "kept-terms")
    cells = settle(counts.drop("docs").join(kept, ["lang", "term"]), "cells")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_all").alias("lang_total"))
    tiles = cells.groupBy("lang").agg((F.floor(F.count("*") / _TILE_CELLS) + 1).cast("int").alias("tiles"))
    groups = settle(
        read.select("lang", "source")
        .distinct()
        .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .join(tiles, "lang", "left")
        .na.fill({"total": 0, "terms": 0, "lang_total": 0, "tiles": 1}),
        "groups",
    )
    shared = settle(
        cells.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", F.pmod(F.xxhash64("term"), "tiles").cast("int").alias("tile"),
            _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
            _share(F.col("in_all"), F.col("lang_total"), F.col("terms")).alias("usual"),
        ),
        "shares",
    )
    absent = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        F.coalesce(_share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0)).alias("share"),
    )
    pairs = (
        shared.drop("usual")
        .unionByName(absent)
        .groupBy("lang", "tile")
        .applyInPandas(_tile_distances, "lang string, a string, b string, value long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"))
    )
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "value", both.alias("p")).select("lang", "p.*", "value").withColumn("rank", F.row_number().over(by_value))
    terms = (
        shared.where("share > usual")
        .select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
        .where(F.col("rank") <= top)
    )
    order = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(order).unionByName(terms.withColumn("part", F.lit("term")).select(order))
