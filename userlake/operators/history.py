"""The versions each user went through, with the time each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlake.functions import normalize_email, normalize_name, parse_registration_time

VERSIONED = ("nome", "email", "cidade", "salario", "data_cadastro")


def _cleaned(df: DataFrame) -> DataFrame:
    return df.where(F.col("id").isNotNull()).withColumns(
        {
            "nome": normalize_name("nome"),
            "email": normalize_email("email"),
            "data_cadastro": parse_registration_time("data_cadastro"),
        }
    )


def current_users(df: DataFrame) -> DataFrame:
    """The values of each user's current version in :func:`user_history`: ``id`` and the
    cleaned values. Only the newest state of each user leaves a task."""
    newest = _cleaned(df).groupBy("id").agg(F.max(F.struct("fetched_at", "batch_id", *VERSIONED)).alias("_s"))
    return newest.select("id", *[f"_s.{c}" for c in VERSIONED])


def user_history(df: DataFrame) -> DataFrame:
    """One row per version of each user: ``id``, the cleaned values, ``valid_from`` and
    ``valid_to`` (NULL for the current version).

    At each ``fetched_at`` a user has one state, that of the largest batch and then of
    the largest values, so neither repeats nor the order of arrival matter.
    Successive equal states are one version; values that come back after a change
    start a new one. Rows without an id are ignored."""
    states = _cleaned(df).groupBy("id", "fetched_at").agg(F.max(F.struct("batch_id", *VERSIONED)).alias("_s"))
    states = states.select("id", F.col("fetched_at").alias("valid_from"), F.struct(*[f"_s.{c}" for c in VERSIONED]).alias("_v"))
    in_time = Window.partitionBy("id").orderBy("valid_from")
    return (
        states.withColumn("_before", F.lag("_v").over(in_time))
        .where(F.col("_before").isNull() | ~F.col("_v").eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.lead("valid_from").over(in_time))
        .select("id", "_v.*", "valid_from", "valid_to")
    )
