"""Dashboard figures for every choice of filters, so that viewers need no new scan."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.functions import extract_state, registration_month, salary_band, usable_salary

ALL, MISSING = "todos", "(nulo)"
FILTERS = ("mes_cadastro", "estado", "faixa_salario")


def dashboard_filter_figures(df: DataFrame) -> DataFrame:
    """Rows, distinct ids and mean, largest and smallest usable salary for each choice of month,
    state and salary band that has rows. A filter is one of its values, ``(nulo)`` where
    it has none, or ``todos`` for all of them.

    Sums are taken for each month, state and band first, and only these few joined to
    choices. Ids are brought together once, each with the distinct values it has. The eight
    choices of these are made up row by row and counted in the task that holds the id, so
    no table of eight times the rows is ever sorted or sent."""
    values = (registration_month("data_cadastro"), extract_state("cidade"), salary_band("salario"))
    rows = df.select("id", usable_salary("salario").alias("pay"), *[F.coalesce(v, F.lit(MISSING)).alias(f) for v, f in zip(values, FILTERS)])
    choices = lambda value: F.array(*[
        F.struct(*[(value(f) if chosen else F.lit(ALL)).alias(f) for f, chosen in zip(FILTERS, choice)])
        for choice in product((True, False), repeat=len(FILTERS))
    ])
    figures = (
        rows.groupBy(*FILTERS)
        .agg(
            F.count(F.lit(1)).alias("rows"), F.sum("pay").alias("total"), F.count("pay").alias("paid"),
            F.max("pay").alias("largest"), F.min("pay").alias("least"),
        )
        .select("rows", "total", "paid", "largest", "least", F.inline(choices(F.col)))
        .groupBy(*FILTERS)
        .agg(*[F.sum(c).alias(c) for c in ("rows", "total", "paid")], F.max("largest").alias("largest"), F.min("least").alias("least"))
    )
    per_id = rows.where("id IS NOT NULL").groupBy("id").agg(F.collect_set(F.struct(*FILTERS)).alias("had"))
    chosen = F.array_distinct(F.flatten(F.transform("had", lambda v: choices(v.getField))))
    ids = per_id.select(F.inline(chosen)).groupBy(*FILTERS).agg(F.count(F.lit(1)).alias("ids"))
    return figures.join(ids, list(FILTERS), "left").select(
        *FILTERS,
        F.col("rows").alias("total_usuarios"),
        F.coalesce("ids", F.lit(0)).alias("ids_distintos"),
        F.try_divide("total", "paid").alias("salario_medio"),
        F.col("largest").alias("salario_maximo"),
        F.col("least").alias("salario_minimo"),
    )
