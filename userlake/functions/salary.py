"""Salary expressions: usable values, bands and currency text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (inclusive) of the salary bands, in reais, and the band names.
BAND_BOUNDS = (3000.0, 6000.0, 10000.0)
BAND_LABELS = ("Baixo", "Médio", "Alto", "Muito Alto")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_salary(salario: Column | str) -> Column:
    """The salary, or NULL when it is NULL or NaN, so that aggregates skip
    it the way a dashboard does."""
    s = _col(salario)
    return F.nanvl(s, F.lit(None).cast("double"))


def salary_band(
    salario: Column | str,
    bounds: Sequence[float] = BAND_BOUNDS,
    labels: Sequence[str] = BAND_LABELS,
    *,
    missing: str | None = None,
) -> Column:
    """Band of a salary with inclusive upper bounds. Values above the last
    bound fall in the last band; so do NULL and NaN salaries, unless
    ``missing`` names a label of their own for them."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have one more entry than bounds")
    s = _col(salario)
    expr = None
    if missing is not None:
        expr = F.when(s.isNull() | F.isnan(s), F.lit(missing))
    for bound, label in zip(bounds, labels):
        cond = s <= F.lit(float(bound))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[-1])


def format_currency(value: Column | str) -> Column:
    """``R$ 1,234.50``: two decimals rounded half-even on the exact binary
    value, comma for thousands, point for decimals. NULL stays NULL."""
    v = _col(value)
    # From 2^53 on values are whole, and their digits are exact only as integers.
    whole = (F.abs(v) >= 2.0**53) & (F.abs(v) < 2.0**63)
    digits = F.when(whole, F.format_number(F.when(whole, v).cast("bigint"), 2)).otherwise(F.format_number(v, 2))
    return F.when(v.isNotNull(), F.concat(F.lit("R$ "), digits))
