"""Synthetic tables drawn from the values of real tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from userlake.operators.enrich import DEFAULT_AS_OF
from userlake.sources.generate import generate_daily_users, generate_registrations
from userlake.sources.tables import daily_users, user_records


def run_generate_registrations(
    spark: SparkSession, root: str, *, n: int = 10, seed: int | str = 42, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """``n`` API-shaped registrations whose names, e-mails and cities come
    from ``user_records``."""
    return generate_registrations(spark, user_records(spark, root), n, seed=seed, as_of=as_of)


def run_generate_daily_users(
    spark: SparkSession, root: str, *, n: int = 100, seed: int | str = 42, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """``n`` daily-export users whose names, e-mails and locations come from
    ``daily_users``."""
    return generate_daily_users(spark, daily_users(spark, root), n, seed=seed, as_of=as_of)
