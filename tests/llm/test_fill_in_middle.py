"""Fill-in-middle texts against string slices in Python, and back."""

import hashlib

from pyspark.sql import functions as F

from userlake.llm.fill_in_middle import fill_in_middle, restore


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return (doc_id, len(text), "plain", None, None, text)
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return (doc_id, len(text), "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}")
    return (doc_id, len(text), "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}")


def test_equals_slices_and_restores(spark):
    texts = ["", None, "a", "é", "𝄞x𝄞", "<", "<<P", "S><M", "has a <P> mark", "<M>", "ends with <", "P> begins", "two\nlines\r\n", "日本語" * 50]
    rows = [(i, texts[i % len(texts)], "extra") for i in range(300)] + [(7, "same id", "x"), (7, "same id", "x"), (None, "no id", None)]
    rows.append((1000, "long ümlaut " * 500_000, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    filled = fill_in_middle(docs)
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(map(tuple, filled.collect()), key=key) == sorted((expected(i, t) for i, t, _ in rows), key=key)
    back = sorted(map(tuple, restore(filled).select("doc_id", "text").collect()), key=key)
    assert back == sorted(((i, t or "") for i, t, _ in rows), key=key)


def test_empty_table_and_other_rates(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(docs).columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert restore(fill_in_middle(docs)).collect() == []
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    assert {r.form for r in fill_in_middle(docs, percent=100, suffix_first=0).collect()} == {"psm"}
    assert {r.form for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}
