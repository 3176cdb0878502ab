"""Near-duplicate documents by minhash with tensored banding.

Documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold, checked on the full sets. Candidates come from
tables keyed by pairs of half keys (see ``shingles.HalfKeys``); ``linked_sets`` compares
what meets in their buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.llm.linked_sets import bucket_groups, distinct_sets, group_linked
from userlake.llm.shingles import HalfKeys, shingle_sets
from userlake.settle import settle

SHINGLE_WORDS = 5


def _signatures(docs: DataFrame, keys: HalfKeys) -> DataFrame:
    """Per document the size of its shingle set, a 128-bit name of the set and
    the two collections of half keys. Without words, the last three are null."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.pop("text").tolist(), SHINGLE_WORDS):
                left, right = keys.of(s).view(np.int64) if len(s) else (None, None)
                name = hashlib.md5(s.tobytes()).digest() if len(s) else None
                rows.append((len(s), name, left, right))
            yield batch.assign(**dict(zip(("n_shingles", "set_id", "left_keys", "right_keys"), map(list, zip(*rows)))))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.md5("text").alias("text_md5"), "text").mapInPandas(
        sign,
        f"doc_id {kind}, text_md5 string, n_shingles long, set_id binary, left_keys array<long>, right_keys array<long>",
    )


def _buckets(sets: DataFrame) -> DataFrame:
    """Members of the tables' buckets. Half keys of one set alone are dropped
    first, as their tables hold nothing else. ``lead`` orders the sets: first those
    whose half keys are the most common, usually the origin of a family of copies,
    then those with the most exact copies."""
    half = sets.select("set_id", F.explode("left_keys").alias("half"), F.lit(True).alias("is_left")).unionByName(
        sets.select("set_id", F.explode("right_keys").alias("half"), F.lit(False).alias("is_left"))
    )
    common = settle(half.groupBy("half").agg(F.count("*").alias("times")).where("times > 1"), "half-keys")
    met = (
        half.join(common, "half")
        .groupBy("set_id")
        .agg(
            F.sum("times").alias("times"),
            F.expr("collect_list(half) FILTER (WHERE is_left)").alias("left_keys"),
            F.expr("collect_list(half) FILTER (WHERE NOT is_left)").alias("right_keys"),
        )
        .join(sets.select("set_id", "n_shingles", "copies"), "set_id")
        .withColumn("lead", -(F.col("times") * (1 << 20) + F.least("copies", F.lit((1 << 20) - 1))))
    )
    return (
        met.select("set_id", "n_shingles", "lead", "right_keys", F.explode("left_keys").alias("l"))
        .select("set_id", "n_shingles", "lead", "l", F.explode("right_keys").alias("r"))
        .select(F.xxhash64("l", "r").alias("bucket"), "set_id", "n_shingles", "lead")
    )


def near_duplicate_groups(docs: DataFrame, *, percent: int = 85, tables: int = 8, rows: int = 3, in_task: int = 1 << 16) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` per cent
    similarity. Groups of at most ``in_task`` shingles in total are compared whole
    in one task.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each row of ``docs``: ``doc_id``, ``text_md5``, ``n_shingles`` and
    ``component_id``, the least ``doc_id`` of the group.

    Null, empty and blank texts have no shingles and stand alone, each under its
    own ``doc_id``. Rows repeated whole, or with equal words, are in one group. A
    null ``doc_id`` never names a group that has another. With the default
    tables, two documents at exactly 85 per cent meet with probability 0.999, and
    more similar ones more surely."""
    signed = settle(_signatures(docs, HalfKeys(tables, rows)), "signatures")
    sets = distinct_sets(signed, "left_keys", "right_keys")
    return group_linked(docs, signed, sets, bucket_groups(_buckets(sets)), percent=percent, words=SHINGLE_WORDS, in_task=in_task)


def drop_near_duplicates(docs: DataFrame, *, percent: int = 85, tables: int = 8) -> DataFrame:
    """``docs`` with one document of each group, that with the least ``doc_id``,
    and every document without words. Of several rows under the kept ``doc_id``
    that with the least MD5 of its text stays; rows repeated whole all stay, as
    they are one document to this function (see ``exact_duplicates``)."""
    groups = settle(near_duplicate_groups(docs, percent=percent, tables=tables), "membership")
    kept = (
        groups.where("n_shingles > 0")
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_md5")).alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_md5").alias("kept_md5"))
    )
    wordless = groups.where("n_shingles = 0").select(F.col("doc_id").alias("kept_id"), F.col("text_md5").alias("kept_md5"))
    chosen = settle(kept.unionByName(wordless).distinct(), "kept")
    return docs.join(
        chosen,
        docs["doc_id"].eqNullSafe(chosen["kept_id"]) & F.md5(docs["text"]).eqNullSafe(chosen["kept_md5"]),
        "left_semi",
    )
