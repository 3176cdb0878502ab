"""The registration dashboard's figures as distributed aggregations.

Every function takes raw registration rows (or silver rows, which carry the
same ``id``, ``cidade`` and ``salario`` columns) and returns a small
DataFrame. Each is a single aggregation with a map-side partial aggregate
before its shuffle, so a city holding a large share of all rows is reduced
inside each input task instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlake.functions import (
    extract_state,
    format_currency,
    registration_month,
    salary_band,
    usable_salary,
)


def user_count(df: DataFrame) -> DataFrame:
    """One row, ``total_usuarios``: every input row counts, NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("total_usuarios"))


def salary_kpis(df: DataFrame) -> DataFrame:
    """Row count and mean, maximum and minimum of usable salaries (NULL and
    NaN skipped), computed in one scan."""
    s = usable_salary("salario")
    return df.agg(
        F.count(F.lit(1)).alias("total_usuarios"),
        F.avg(s).alias("salario_medio"),
        F.max(s).alias("salario_maximo"),
        F.min(s).alias("salario_minimo"),
    )


def salary_kpis_formatted(df: DataFrame) -> DataFrame:
    """:func:`salary_kpis` with the three salary figures as ``R$`` text."""
    k = salary_kpis(df)
    return k.select(
        "total_usuarios",
        *[
            format_currency(c).alias(c)
            for c in ("salario_medio", "salario_maximo", "salario_minimo")
        ],
    )


def _usable_values(df: DataFrame) -> DataFrame:
    return df.select(usable_salary("salario").alias("x")).where(F.col("x").isNotNull())


def nice_bin_width(lo: F.Column, hi: F.Column, nbins: int) -> F.Column:
    """Smallest 1, 2 or 5 times a power of ten that is at least
    ``(hi - lo) / nbins``."""
    target = (hi - lo) / F.lit(float(nbins))
    p = F.pow(F.lit(10.0), F.floor(F.log10(target)))
    return (
        F.when(p >= target, p)
        .when(p * 2 >= target, p * 2)
        .when(p * 5 >= target, p * 5)
        .otherwise(p * 10)
    )


def salary_histogram(df: DataFrame, nbins: int = 20, *, mode: str = "nice") -> DataFrame:
    """Counts usable salaries per bin; only occupied bins are returned.

    ``mode="nice"``: bins of a round width (1, 2 or 5 times a power of ten)
    starting at multiples of the width; there may be ``nbins + 1`` of them.
    Columns ``bin_start, bin_end, count``.

    ``mode="equal"``: exactly ``nbins`` equal bins from the minimum to the
    maximum, the maximum in the last one. Columns
    ``bin_index, bin_start, bin_end, count``.

    When all salaries are equal there is one bin ``[min, min + 1)``. The
    minimum and maximum come from a one-row aggregate that is broadcast to
    the scan, so the binning itself is a plain partial aggregation.
    """
    if nbins < 1:
        raise ValueError("nbins must be at least 1")
    values = _usable_values(df)
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo, hi, x = F.col("lo"), F.col("hi"), F.col("x")
    flat = hi == lo
    if mode == "nice":
        stats = stats.withColumn("w", F.when(flat, F.lit(1.0)).otherwise(nice_bin_width(lo, hi, nbins)))
        start = F.when(flat, lo).otherwise(F.floor(x / F.col("w")) * F.col("w"))
        binned = values.crossJoin(stats).select(start.alias("bin_start"), "w")
        return (
            binned.groupBy("bin_start", "w")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("bin_start", (F.col("bin_start") + F.col("w")).alias("bin_end"), "count")
            .orderBy("bin_start")
        )
    if mode == "equal":
        span = hi - lo
        index = F.when(flat, F.lit(0)).otherwise(
            F.least(F.floor(((x - lo) * F.lit(float(nbins))) / span), F.lit(nbins - 1))
        ).cast("int")
        binned = values.crossJoin(stats).select(index.alias("bin_index"), "lo", "hi")
        grouped = binned.groupBy("bin_index", "lo", "hi").agg(F.count(F.lit(1)).alias("count"))
        i = F.col("bin_index")
        return grouped.select(
            "bin_index",
            F.when(flat, lo).otherwise(lo + (i * span) / F.lit(float(nbins))).alias("bin_start"),
            F.when(flat, lo + 1).otherwise(lo + ((i + 1) * span) / F.lit(float(nbins))).alias("bin_end"),
            "count",
        ).orderBy("bin_index")
    raise ValueError(f"unknown histogram mode: {mode!r}")


def city_counts(df: DataFrame) -> DataFrame:
    """Rows per exact, non-NULL ``cidade`` text."""
    return (
        df.where(F.col("cidade").isNotNull())
        .groupBy("cidade")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_cities(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with most rows, ties broken by city text in code-point
    order: ``rank, cidade, count``. Planned as a per-partition top-k
    (``TakeOrderedAndProject``), so at most ``k`` rows per task move."""
    order = [F.col("count").desc(), F.col("cidade").asc()]
    top = city_counts(df).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "cidade", "count")


def monthly_registrations(df: DataFrame) -> DataFrame:
    """Rows per ``yyyy-MM`` month written in ``data_cadastro``, oldest first;
    unreadable or missing times are dropped and empty months are absent.

    Rows are grouped first and the count is of the month itself, so the
    group of unreadable times counts 0 and is dropped after the aggregate:
    the month is computed once per row, inside the aggregate's projection,
    instead of again in a filter below it.
    """
    return (
        df.select(registration_month("data_cadastro").alias("mes_cadastro"))
        .groupBy("mes_cadastro")
        .agg(F.count("mes_cadastro").alias("count"))
        .where(F.col("count") > 0)
        .orderBy("mes_cadastro")
    )


def city_stats(df: DataFrame) -> DataFrame:
    """Per non-NULL city: mean usable salary and the number of rows with a
    non-NULL ``id``."""
    return (
        df.where(F.col("cidade").isNotNull())
        .groupBy("cidade")
        .agg(
            F.avg(usable_salary("salario")).alias("salario_medio"),
            F.count("id").alias("total_usuarios"),
        )
        .orderBy("cidade")
    )


def salary_band_counts(df: DataFrame) -> DataFrame:
    """Rows per salary band; NULL and NaN salaries are in the top band."""
    return (
        df.groupBy(salary_band("salario").alias("faixa_salario"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("faixa_salario")
    )


def state_stats(df: DataFrame) -> DataFrame:
    """Per state code read from the city text (``''`` when none): rows and
    mean usable salary. NULL cities are dropped."""
    return (
        df.where(F.col("cidade").isNotNull())
        .groupBy(extract_state("cidade").alias("estado"))
        .agg(
            F.count(F.lit(1)).alias("total_usuarios"),
            F.avg(usable_salary("salario")).alias("salario_medio"),
        )
        .orderBy("estado")
    )


def state_band_counts(df: DataFrame) -> DataFrame:
    """Rows per (state code read from the city, salary band) pair that occurs;
    NULL cities are dropped and cities without a code count under ``''``."""
    return (
        df.where(F.col("cidade").isNotNull())
        .groupBy(
            extract_state("cidade").alias("estado"), salary_band("salario").alias("faixa_salario")
        )
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("estado", "faixa_salario")
    )
