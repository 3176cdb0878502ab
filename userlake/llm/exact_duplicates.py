"""Exact duplicates by a 128-bit content hash and the bytes themselves.

Rows are grouped by the hash together with the text. Spark places and looks up
a group by its key, and compares the key's bytes before it takes a row into a
group, so texts that only share a hash stay apart. Each task reduces its rows
first: a text that a third of all rows repeat reaches the shuffle once a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.settle import settle

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_case(text: Column) -> Column:
    """``text`` with A-Z lower-cased and nothing else changed; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower())


def exact_duplicate_groups(
    docs: DataFrame, *, keep: str = "smallest", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """Says for each row of ``docs`` which row of its group stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    equal when ``fold_case`` makes them identical, so null equals empty. ``keep``
    is ``smallest`` or ``largest`` ``doc_id``. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the folded text) for each row.

    Exactly one row of a group is kept: of rows that repeat both ``doc_id`` and
    text, one. A null ``doc_id`` stays only if its group has no other."""
    best = {"smallest": F.min, "largest": F.max}[keep]
    keyed = docs.select("doc_id", fold_case(F.col("text")).alias("folded")).withColumn("content_hash", content_hash(F.col("folded")))
    groups = settle(
        keyed.groupBy("content_hash", "folded")
        .agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("content_hash", F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size"),
        "exact-groups",
    )
    rows = keyed.select("doc_id", "content_hash", F.sha2("folded", 256).alias("text_sha256"))
    rows = settle(rows.groupBy("doc_id", "content_hash", "text_sha256").agg(F.count("*").alias("times")), "exact-rows")
    return (
        rows.join(groups, ["content_hash", "text_sha256"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
        .withColumn("kept", (F.col("copy") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, *, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each group of ``exact_duplicate_groups``, all its
    columns and types unchanged. Among rows that repeat ``doc_id`` and text, a
    hash of the other columns decides, so a rerun takes the same one."""
    sign = {"smallest": F.min_by, "largest": F.max_by}[keep]
    comparable = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    known = F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    folded = fold_case(F.col("text"))
    return (
        docs.select(
            F.md5(folded).alias("content_hash"), folded.alias("folded"), row.alias("row"),
            F.struct(known, F.col("doc_id"), F.xxhash64(*comparable)).alias("rank"),
        )
        .groupBy("content_hash", "folded")
        .agg(sign("row", "rank").alias("row"))
        .select("row.*")
    )
