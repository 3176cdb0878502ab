"""The language model follows its formula and tells made-up junk from made-up prose."""

import math
import random
from collections import Counter

import pytest

from userlake.llm.perplexity import add_perplexity, score_quality, train


def brute_force(trusted, text):
    """Perplexity by the textbook formula, from dictionaries."""
    lines = [["<", *t.lower().split(), ">"] for t in trusted]
    pairs = Counter(p for line in lines for p in zip(line, line[1:]))
    words = Counter(w for _, w in pairs)

    def discount(counts):
        t = [max(1, sum(n == k for n in counts.values())) for k in range(1, 5)]
        y = t[0] / (t[0] + 2 * t[1])
        cuts = [min(k - 0.1, max(0.1, k - (k + 1) * y * t[k] / t[k - 1])) for k in (1, 2, 3)]
        return lambda n: cuts[min(n, 3) - 1] if n else 0

    d1, d2 = discount(words), discount(pairs)
    total = sum(words.values())
    unknown = sum(map(d1, words.values())) / total / (len(words) + 1)
    single = lambda w: (words[w] - d1(words[w])) / total + unknown

    def p(v, w):
        after = [n for (x, _), n in pairs.items() if x == v]
        if not after:
            return single(w)
        return (pairs[v, w] - d2(pairs[v, w]) + sum(map(d2, after)) * single(w)) / sum(after)

    assert abs(sum(p("the", w) for w in words) + p("the", "never seen") - 1) < 1e-9
    line = ["<", *text.lower().split(), ">"]
    return math.exp(-sum(math.log(p(v, w)) for v, w in zip(line, line[1:])) / (len(line) - 1))


@pytest.mark.parametrize("common_terms", [0, 8, 1000])
def test_joined_and_common_terms_give_the_textbook_perplexity(spark, common_terms):
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice("the The river runs runs past old mills , .".split()) for _ in range(n))
    trusted = [prose(rng.randrange(1, 12)) for _ in range(12)]
    texts = [*trusted[:3], prose(9), "the unseen river", "xyz", "the", trusted[0]]
    terms, unknown = train(spark.createDataFrame([(t,) for t in [*trusted, None, " "]], "text string"))
    rows = spark.createDataFrame([*enumerate(texts), (90, " "), (91, None)], "at int, text string")
    got = {r["at"]: r.perplexity for r in add_perplexity(rows, terms, unknown, common_terms=common_terms).collect()}
    assert len(got) == len(texts) + 2 and got[90] is None and got[91] is None
    for at, t in enumerate(texts):
        assert math.isclose(got[at], brute_force(trusted, t), rel_tol=1e-6)


def test_nothing_trusted_keeps_all_texts_with_words(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (2, " ", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in score_quality(docs, docs.limit(0)).collect()}
    assert got == {1: True, 2: False}


def test_junk_is_less_likely_than_prose(spark):
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choice(["the", "river", "runs", "past", "old", "mills"]) for _ in range(60))
    junk = lambda: "".join(rng.choice("#$%XQZ!|9") for _ in range(200))
    trusted = spark.createDataFrame([(prose(), "en") for _ in range(300)], "text string, lang string")
    rows = [(i, prose() if i % 2 else junk(), "en" if i % 3 else None) for i in range(60)] + [(90, None, "en"), (91, "", None)]
    got = {r.doc_id: r for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), trusted).collect()}
    assert not any(got[i].kept for i in range(0, 60, 2)) and sum(got[i].kept for i in range(1, 60, 2)) >= 28
    assert got[90].perplexity is None and not got[91].kept


def test_ten_trusted_texts_give_a_language_its_own_threshold(spark):
    rng = random.Random(4)
    text = lambda words: " ".join(rng.choice(words) for _ in range(30))
    en, de = "the river runs past old mills".split(), "der fluss fließt an alten mühlen vorbei".split()
    trusted = [(text(en), "en") for _ in range(400)] + [(text(de), "de") for _ in range(10)]
    docs = spark.createDataFrame([(1, text(en), "en"), (2, text(de), "de"), (3, text(de), "fr"), (4, text(de), None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.threshold for r in score_quality(docs, spark.createDataFrame(trusted, "text string, lang string")).collect()}
    assert got[2] > got[1] and got[3] == got[4] and None not in got.values()
