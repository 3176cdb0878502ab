"""The divergence of sources against sums over every cell."""

import numpy as np

from userlake.llm import divergence


def test_quadtree_equals_all_cells(monkeypatch):
    """Also with several blocks of rows and with walks cut into small steps."""
    rng = np.random.default_rng(4)
    for levels, walk in ((9, 1 << 20), (2, 7)):
        monkeypatch.setattr(divergence, "_LEVELS", levels)
        monkeypatch.setattr(divergence, "_WALK", walk)
        for count, width in ((1, 5), (2, 1), (5, 3), (11, 70), (8, 16)):
            absent = rng.integers(1, 50, count)
            matrix = np.repeat(absent[:, None], width, 1)
            rows, columns = np.nonzero((rng.random((count, width)) < 0.1) | (np.arange(width) == 0))
            shares = rng.integers(50, 10**9, len(rows))
            matrix[rows, columns] = shares
            found = {(a, b): v for part in divergence.pair_distances(rows, columns, shares, absent, width) for a, b, v in zip(*part)}
            assert found == {(a, b): np.abs(matrix[a] - matrix[b]).sum() for a in range(count) for b in range(a + 1, count)}


def test_groups_without_terms_and_empty_tables(spark):
    """A source without terms is compared by its even shares; a language without kept terms
    has distances of 0; clashing column names are ignored."""
    rows = [(i, "Tea tea! x" if i % 2 else "x y2", "en", "s1", 1) for i in range(60)]
    rows += [(60, None, "en", "s2", 1), (61, "12 34", "en", None, 1), (62, "rare", None, "s1", 1), (63, "rare", None, "s2", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, value int")
    got = {(r.lang, r.source, r.part, r.item): (r.value, r.rank) for r in divergence.source_divergence(docs).collect()}
    # Kept are x (60 times), tea (60) and y (30): shares in billionths of (n + 5) / (150 + 15).
    x, y = 1 + 65 * 10**9 // 165, 1 + 35 * 10**9 // 165
    even = 1 + 10**9 // 3
    far = 2 * (x - even) + even - y
    assert got == {
        ("en", "s1", "pair", ""): (far, 1), ("en", "s1", "pair", "s2"): (far, 2),
        ("en", "s2", "pair", "s1"): (far, 1), ("en", "s2", "pair", ""): (0, 2),
        ("en", "", "pair", "s1"): (far, 1), ("en", "", "pair", "s2"): (0, 2),
        ("", "s1", "pair", "s2"): (0, 1), ("", "s2", "pair", "s1"): (0, 1),
    }
    assert divergence.source_divergence(docs.limit(0)).collect() == []
