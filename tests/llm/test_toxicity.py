"""Toxicity on made-up texts: accuracy on texts that the model hasn't seen."""

import random

import numpy as np
from pyspark.sql import functions as F

from userlake.llm.toxicity import LEAST_THRESHOLD, _learned, fit, score_toxicity, train, untrained

BAD = ["grumpfle", "snarkwit", "blorghead"]


def made_up(rng, toxic):
    words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(5, 120))]
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(BAD) + rng.choice(["", "s", "ish"]))
    return " ".join(words)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 5 == 0), "en" if i % 2 else None, int(i % 5 == 0)) for i in range(900)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = fit(labelled, labelled)
    tests = [(i, made_up(rng, i % 2), "en", "clash") for i in range(200)]
    tests += [(200, None, None, ""), (201, "", "en", ""), (202, "w1 " * 200_000, "en", ""), (203, "w1 " * 200_000 + " ".join(BAD), "en", "")]
    got = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(tests, "doc_id long, text string, lang string, score string"), model).collect()}
    assert sum(got[i].rejected == bool(i % 2) for i in range(200)) >= 190
    assert got[200].score == got[201].score and not got[200].rejected and not got[202].rejected and got[203].rejected


def test_every_labelled_text_is_learned_from(spark):
    """One made-up insult occurs only in texts that come late in the order of training."""
    rng = random.Random(3)
    rows = [(i, made_up(rng, i % 5 == 0), "en", int(i % 5 == 0)) for i in range(1600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    late = {r.doc_id for r in df.where("toxic = 1").orderBy(F.xxhash64("doc_id").desc()).limit(120).collect()}
    swap = lambda text: " ".join("zounderkite" if w.startswith(tuple(BAD)) else w for w in text.split())
    df = spark.createDataFrame([(i, swap(t) if i in late else t, l, x) for i, t, l, x in rows], df.schema)
    model = fit(df, df, first=400)
    clean = [made_up(rng, False) for _ in range(50)]
    assert np.mean(model.score([t + " zounderkite" for t in clean]) >= LEAST_THRESHOLD) > 0.9 > 0.1 > np.mean(model.score(clean) >= LEAST_THRESHOLD)


def test_learners_pass_on_only_what_they_change(spark):
    """A few texts leave nearly all weights of a model as they are."""
    rng, start = random.Random(4), untrained(buckets=1 << 14)
    rows = [(i % 2, i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(64)]
    parts = _learned(spark.createDataFrame(rows, "learner int, at long, text string, toxic int"), start).collect()
    moved = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in parts])
    assert len(moved) == 2 * len(start.weights())
    assert 0 < np.count_nonzero(moved) < len(moved) / 2


def test_without_labels_nothing_is_rejected(spark):
    empty = spark.createDataFrame([(1, "a", "en", None)], "doc_id long, text string, lang string, toxic int")
    assert fit(empty, empty) is None
    row = score_toxicity(empty, None).first()
    assert row.score == 0 and not row.rejected


def test_a_score_does_not_depend_on_neighbours():
    rng = random.Random(4)
    texts = [made_up(rng, i % 2) for i in range(60)]
    model = train(texts, [i % 2 for i in range(60)], steps=5)
    assert np.allclose(model.score(texts), [model.score([t])[0] for t in texts], atol=1e-5)
