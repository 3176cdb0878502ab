"""Exact duplicates against groups formed in Python."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from userlake.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups

SCHEMA = "doc_id long, text string, row string, folded string"
ROWS = [
    (5, "Some Text", "a", "x"), (9, "some text", "b", "x"), (7, "SOME TEXT", "c", "x"),
    (1, "Éa", "a", "x"), (2, "éa", "a", "x"), (3, "", "a", None), (4, None, None, None),
    (None, "", "a", "x"), (None, "alone", "a", "x"), (6, "twice", "a", "x"), (6, "twice", "a", "x"),
    (8, "long " * 100_000, "a", "x"), (10, "long " * 100_000, "a", "x"), (11, "some text ", "a", "x"),
]


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("digits", [32, 1])
def test_groups_equal_python(spark, keep, digits):
    """With one hex digit as the hash most texts collide, and still stay apart."""
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    got = exact_duplicate_groups(docs, keep=keep, content_hash=lambda c: F.substring(F.md5(c), 1, digits)).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[fold(text)].append(doc_id)
    want = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        best = (min if keep == "smallest" else max)(known, default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        kept = set()
        for i in ids:
            want.append((i, best, len(ids), i == best and i not in kept, sha))
            kept.add(i)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_one_row_of_each_text_stays(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = drop_exact_duplicates(docs, keep="largest")
    assert got.schema == docs.schema
    assert sorted((r.doc_id or 0) for r in got.collect()) == [0, 1, 2, 4, 6, 9, 10, 11]
    assert drop_exact_duplicates(docs.limit(0)).count() == 0
    assert exact_duplicate_groups(docs.limit(0)).count() == 0
