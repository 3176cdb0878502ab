"""Repeated passages in made-up texts."""

import random
import re
import tracemalloc

import pytest

from userlake.llm.repeated_passages import _surroundings, chunks, drop_repeated_passages


def test_long_passages_stay_in_the_first_document_only(spark):
    rng = random.Random(1)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared, block = line(60), "\n".join(line(5) for _ in range(60))
    rows = [(i, f"{line(7)}\n{shared}\n{line(60)}", "x") for i in (5, 3, 9)] + [(20 + i, f"{line(4)}\n{block}\n{line(4)}", "x") for i in range(2)]
    rows += [(30, None, "x"), (31, "", "x"), (None, shared, "x"), (40, f"{shared}\n{shared}", "x"), (50, line(80), "x"), (50, line(80), "x")]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, places string")).collect()
    by = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    assert [i for i, r in by.items() if r.text and shared in r.text and i] == [3]
    assert by[None].text == shared and by[30].text is None and by[31].text == "" and by[40].text == ""
    assert by[20].n_removed == 0 and len(by[21].text) < 0.4 * len(by[20].text)
    assert by[50].n_removed == 0 and by[5].n_removed == 1
    assert "\n".join(chunks(rows[3][1])) == rows[3][1]
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_that_begin_inside_a_line(spark):
    """Also where the first document with a part of a passage lacks the rest, where
    lines are short, and where a text repeats itself without end."""
    rng = random.Random(2)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    long, exact, short, lines = line(130), line(50), line(49), "\n".join(line(20) for _ in range(3))
    part = " ".join(exact.split()[10:45])
    own = [line(12) for _ in range(16)]
    texts = [
        f"{own[0]} {part} {own[1]}", f"{own[2]} {exact} {own[3]}", f"{own[4]} {exact} {own[5]}\nend",
        f"{own[6]} {long}\n{own[7]}", f"{own[8]} {long} {own[9]}", f"{own[10]} {short} {own[11]}", f"{own[12]} {short} {own[13]}",
        f"{own[14]}\n{lines}\n{own[15]}", f"{own[0]}\n{lines}\n{own[3]}", "la " * 500,
    ]
    got = drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    want = list(texts)
    want[2], want[4], want[8] = f"{own[4]} {own[5]}\nend", f"{own[8]} {own[9]}", f"{own[0]}\n{own[3]}"
    want[9] = " ".join(["la"] * 50) + " "
    assert [r.text for r in sorted(got)] == want
    assert [r.n_removed for r in sorted(got)] == [0, 0, 1, 0, 1, 0, 0, 0, 1, 1]


@pytest.mark.parametrize("seed", [3, 4])
def test_equals_a_lookup_of_all_runs(spark, seed):
    """Texts put together from parts of common passages, against each run of fifty words
    looked up in Python."""
    rng = random.Random(seed)
    passages = [[f"W{rng.randrange(10**6)}" for _ in range(200)] for _ in range(6)]
    texts = []
    for _ in range(60):
        words = []
        for passage in rng.sample(passages, rng.randrange(4)):
            start = rng.randrange(150)
            words += passage[start : start + rng.randrange(30, 150)] + [f"o{rng.randrange(10**6)}" for _ in range(rng.randrange(3))]
        texts.append("".join(w + ("\n" if int(w[1:]) % 9 == 0 else " ") for w in words))
    texts[7] = texts[5].lower()
    first, want = {}, []
    for text in texts:
        words = list(re.finditer(r"\S+", text))
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(text[words[k].start() : words[k + 49].end()], text) is not text:
                gone.update(range(k, k + 50))
        want.append([w[0] for k, w in enumerate(words) if k not in gone])
    got = drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.text.split() for r in sorted(got)] == want


def test_memory_does_not_grow_with_the_batch():
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(300)) for _ in range(2_000)]
    tracemalloc.start()
    try:
        found = sum(len(part[0]) for part in _surroundings(texts))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 10_000 and most < 16 << 20
