"""Raked weights against the same fitting in numpy, and the sample's shares."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from userlake.llm.mixing import mix_documents, rake


def test_weights_meet_both_margins(spark):
    tokens = {("a", "x"): 100, ("a", None): 50, ("b", "x"): 10, ("b", None): 40, ("c", "x"): 7}
    cells = spark.createDataFrame([((s, t), n) for (s, t), n in tokens.items()], "cell struct<source: string, lang: string>, tokens long")
    source = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("unused", 5.0)], "value string, share double")
    lang = spark.createDataFrame([("x", 0.5), (None, 0.5)], "value string, share double")
    got = {tuple(r.cell): r.weight for r in rake(cells, {"source": source, "lang": lang}).collect()}
    table = np.array([[100.0, 50], [10, 40]])
    fitted = table.copy()
    for _ in range(200):
        fitted *= (np.array([0.25, 0.75]) / fitted.sum(1))[:, None]
        fitted *= np.array([0.5, 0.5]) / fitted.sum(0)
    want = fitted * table.sum() / fitted.sum() / table
    assert [got[k] for k in [("a", "x"), ("a", None), ("b", "x"), ("b", None)]] == pytest.approx(want.ravel().tolist(), rel=1e-4)
    assert got[("c", "x")] == 0


def test_sample_has_the_target_shares(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.lit("clash").alias("weight"),
        F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"),
    )
    targets = {"source": spark.createDataFrame([("big", 1.0), ("small", 1.0)], "value string, share double")}
    got = mix_documents(docs, {"source": F.col("source")}, targets).where("sampled")
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert counts["small"] == 4000 and abs(counts["big"] - 4000) < 250


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "", "s"), (1, "", "s"), (2, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_documents(docs, {"source": F.col("source")})
    assert got.count() == 4 and got.where("probability IS NULL OR sampled IS NULL").count() == 0
    assert mix_documents(docs.limit(0), {"source": F.col("source")}).count() == 0


def test_a_rare_cell_leaves_the_others_their_documents(spark):
    docs = spark.range(20_001).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
        F.when(F.col("id") == 20_000, "rare").when(F.col("id") % 10 < 8, "big").otherwise("small").alias("lang"),
    )
    got = mix_documents(docs, {"lang": F.col("lang")}, size=1.0)
    assert got.where("sampled AND lang <> 'rare'").count() > 18_000
    drawn = got.where("sampled").groupBy("lang").agg(F.sum(F.col("tokens") * F.col("repeats")).alias("n"))
    counts = {r.lang: r.n for r in drawn.collect()}
    wanted = {"big": 16_000**0.8, "small": 4_000**0.8, "rare": 1.0}
    for lang, share in wanted.items():
        assert counts[lang] == pytest.approx(60_003 * share / sum(wanted.values()), rel=0.02)
