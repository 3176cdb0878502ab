"""Latest version per user id.

A user's current record is its row with the latest ``fetched_at``, then the
largest ``batch_id``. The choice is a ``max`` over a struct ordered by those
two fields, which Spark aggregates partially in every task: only one row per
id per task is shuffled, a late batch with an older fetch time never wins,
and merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.functions import usable_salary

VERSION_ORDER = ("fetched_at", "batch_id")


def latest_per_id(df: DataFrame, order=VERSION_ORDER, key: str = "id") -> DataFrame:
    """One row per non-NULL ``key``: the greatest by ``order``; ties are broken
    by the remaining columns, so the result is deterministic."""
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    latest = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_v"))
    )
    return latest.select(*[F.col(f"_v.{c}").alias(c) if c != key else F.col(key) for c in df.columns])


def null_id_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows that cannot be merged because their id is NULL."""
    return df.where(F.col(key).isNull())


def latest_city_stats(df: DataFrame) -> DataFrame:
    """City statistics over each id's latest version: mean usable salary and
    number of users per non-NULL city."""
    return (
        latest_per_id(df)
        .where(F.col("cidade").isNotNull())
        .groupBy("cidade")
        .agg(
            F.avg(usable_salary("salario")).alias("salario_medio"),
            F.count(F.lit(1)).alias("total_usuarios"),
        )
        .orderBy("cidade")
    )
