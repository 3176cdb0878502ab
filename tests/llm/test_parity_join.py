"""The parity sketch join against all pairs compared in Python."""

import random
import re

import numpy as np
import pytest

from userlake.llm.linked_sets import connecting_links
from userlake.llm.parity_join import candidate_families, plain_sketch, similar_documents, size_bands, sketch_keys


def shingles(text, width):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def groups_of(sets, percent):
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    return [root(i) for i in range(len(sets))]


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_key(percent):
    """Pairs right at the threshold, at all sizes and in both directions."""
    rng = np.random.default_rng(1)
    for size in [*range(1, 60), 100, 257, 1000, 4000]:
        for _ in range(6):
            other = int(rng.integers(size, 100 * size // percent + 1))
            both = -(-percent * (size + other) // (100 + percent))
            if both > size:
                continue
            values = rng.integers(0, 1 << 63, size + other - both).astype(np.uint64)
            a, b = np.sort(values[:size]), np.sort(values[size - both :])
            if len(values) > both:
                assert np.intersect1d(sketch_keys(a, percent), sketch_keys(b, percent)).size, (size, other)
            assert len({band for band in size_bands(size, percent)} & {band for band in size_bands(other, percent)})


def test_unrelated_sets_share_no_key():
    """Otherwise more sets meet by chance, the more there are."""
    rng = np.random.default_rng(7)
    for size in (12, 40, 100, 300):
        keys = np.concatenate([np.unique(sketch_keys(rng.integers(0, 1 << 63, size).astype(np.uint64), 85)) for _ in range(1500)])
        assert len(np.unique(keys)) == len(keys)


def test_families_hold_all_similar_sets():
    rng = np.random.default_rng(6)
    sets = []
    for size in (3, 20, 60, 63, 66, 130, 500):
        base = rng.integers(0, 1 << 62, size).astype(np.uint64)
        for _ in range(12):
            kept = base[rng.random(size) > 0.04]
            sets.append(np.unique(np.append(kept, rng.integers(0, 1 << 62, size // 25).astype(np.uint64))))
    family = candidate_families(np.array([len(s) for s in sets]), [plain_sketch(s) for s in sets], 85)
    links = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))}
    assert len(links) > 200 and all(family[i] == family[j] for i, j in links)
    assert len(set(family)) >= 7


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(2)
    for percent in (80, 85):
        sets = []
        for _ in range(25):
            base = rng.choice(300, rng.integers(1, 60), replace=False)
            sets += [np.unique(np.append(base[rng.random(len(base)) > 0.06], rng.choice(300, rng.integers(0, 4)))) for _ in range(rng.integers(1, 9))]
        sets = [s.astype(np.uint64) for s in sets if len(s)]
        links = connecting_links(sets, percent)
        want = groups_of([set(s.tolist()) for s in sets], percent)
        got = list(range(len(sets)))
        for a, b in links:
            got = [got[a] if g == got[b] else g for g in got]
        assert len(links) == len(sets) - len(set(want))
        assert len(set(zip(got, want))) == len(set(want)) == len(set(got))


def test_a_large_group_of_short_texts_fits_in_a_task():
    """20,000 near equal texts, and as many that only share common words."""
    rng = np.random.default_rng(3)
    family = [np.unique(np.append(np.arange(40), 1000 + i)).astype(np.uint64) for i in range(20_000)]
    assert len(connecting_links(family, 85)) == 19_999
    orders = [np.array([1, 2, 1000 + i], np.uint64) for i in rng.permutation(20_000)]
    assert connecting_links(orders, 85) == []


@pytest.mark.parametrize("in_task", [1 << 16, 2000])
def test_groups_equal_all_pairs(spark, in_task):
    """Families of edited copies, short texts and odd rows; the small limit splits groups."""
    rng = random.Random(5)
    texts = []
    for size, copies, edits in ((150, 90, 5), (40, 20, 2), (12, 15, 1), (8, 10, 1)):
        base = [f"w{rng.randrange(900)}" for _ in range(size)]
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.randrange(edits + 1)):
                own[rng.randrange(size)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(own))
    texts += [f"thank you for your order number {i}" for i in range(40)]
    texts += ["", None, " \n\t", "one two", "ONE  two\n", "one two three", texts[3], texts[3].upper()]
    ids = rng.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, b"clash") for i, t in zip(ids, texts)], "doc_id long, text string, set_id binary")
    sets = [shingles(t, 4) for t in texts]
    group = groups_of(sets, 85)
    least = {g: min(i for i, own in zip(ids, group) if own == g) for g in group}
    got = similar_documents(docs, percent=85, words=4, in_task=in_task).drop("text_md5").collect()
    assert sorted(map(tuple, got)) == sorted((i, len(s), least[g]) for i, s, g in zip(ids, sets, group))


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
