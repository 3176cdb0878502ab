"""Registration trends over time: months, days, bands and tenure."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlake.functions import (
    extract_state,
    parse_registration_time,
    registration_date_parts,
    registration_month,
    salary_band,
    tenure_days,
    usable_salary,
)
from userlake.operators.enrich import DEFAULT_AS_OF


# Reports that drop rows with an unreadable time group first and count the
# derived key itself: the group of unreadable rows then counts 0 and is
# dropped after the aggregate, so the time text is parsed once per row in the
# aggregate's projection rather than again in a filter pushed below it.
_MONTH = "mes_cadastro"


def monthly_band_counts(df: DataFrame) -> DataFrame:
    """Rows per (``yyyy-MM`` month, salary band) pair that occurs."""
    return (
        df.select(
            registration_month("data_cadastro").alias(_MONTH),
            salary_band("salario").alias("faixa_salario"),
        )
        .groupBy(_MONTH, "faixa_salario")
        .agg(F.count(_MONTH).alias("count"))
        .where(F.col("count") > 0)
        .orderBy(_MONTH, "faixa_salario")
    )


def monthly_salary_trend(df: DataFrame) -> DataFrame:
    """Per month: rows and mean usable salary."""
    return (
        df.select(registration_month("data_cadastro").alias(_MONTH), "salario")
        .groupBy(_MONTH)
        .agg(
            F.count(_MONTH).alias("total_usuarios"),
            F.avg(usable_salary("salario")).alias("salario_medio"),
        )
        .where(F.col("total_usuarios") > 0)
        .orderBy(_MONTH)
    )


def daily_registrations(df: DataFrame) -> DataFrame:
    """Rows per UTC calendar day of the parsed registration time, as the
    silver ``ano/mes/dia_cadastro`` columns give it."""
    parts = registration_date_parts(parse_registration_time("data_cadastro"))
    return (
        df.select(parts.alias("p"))
        .select(
            F.col("p.ano").alias("ano_cadastro"),
            F.col("p.mes").alias("mes_cadastro"),
            F.col("p.dia").alias("dia_cadastro"),
        )
        .groupBy("ano_cadastro", "mes_cadastro", "dia_cadastro")
        .agg(F.count("ano_cadastro").alias("count"))
        .where(F.col("count") > 0)
        .orderBy("ano_cadastro", "mes_cadastro", "dia_cadastro")
    )


def tenure_by_band(df: DataFrame, *, as_of: _dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Per salary band: rows with a known tenure and the smallest, largest and
    mean tenure in days (negative for future registrations)."""
    t = tenure_days(parse_registration_time("data_cadastro"), as_of)
    return (
        df.select(salary_band("salario").alias("faixa_salario"), t.alias("dias"))
        .groupBy("faixa_salario")
        .agg(
            F.count("dias").alias("users"),
            F.min("dias").alias("min_dias"),
            F.max("dias").alias("max_dias"),
            F.avg("dias").alias("avg_dias"),
        )
        .where(F.col("users") > 0)
        .orderBy("faixa_salario")
    )


def top_cities_by_month(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cities with most rows in each month, ties broken by city text:
    ``mes_cadastro, rank, cidade, count``.

    Counting first reduces the data to one row per (month, city); the ranking
    window then sorts only those rows, and Spark applies the rank limit
    inside each partition before the final selection.
    """
    counts = (
        df.where(F.col("cidade").isNotNull())
        .select(registration_month("data_cadastro").alias(_MONTH), "cidade")
        .groupBy(_MONTH, "cidade")
        .agg(F.count(_MONTH).alias("count"))
        .where(F.col("count") > 0)
    )
    w = Window.partitionBy(_MONTH).orderBy(F.col("count").desc(), F.col("cidade").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(_MONTH, "rank", "cidade", "count")
    )


def monthly_state_counts(df: DataFrame) -> DataFrame:
    """Rows per (``yyyy-MM`` month, state code read from the city) pair, for
    rows with a readable time and a city; cities without a code count under
    ``''``."""
    return (
        df.where(F.col("cidade").isNotNull())
        .select(registration_month("data_cadastro").alias(_MONTH), extract_state("cidade").alias("estado"))
        .groupBy(_MONTH, "estado")
        .agg(F.count(_MONTH).alias("count"))
        .where(F.col("count") > 0)
        .orderBy(_MONTH, "estado")
    )
