"""Cleaning and enrichment of registration records into the silver shape."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from userlake.functions import (
    extract_state,
    normalize_email,
    normalize_name,
    parse_registration_time,
    registration_date_parts,
    registration_month,
    salary_band,
    tenure_days,
)

# The reporting day: tenure is counted up to this date unless another is given.
DEFAULT_AS_OF = _dt.date(2025, 1, 1)


def enrich_registrations(
    df: DataFrame, *, as_of: _dt.date | str | None = DEFAULT_AS_OF, strict: bool = False
) -> DataFrame:
    """Applies the silver rules to raw registration rows.

    Keeps every row and every input column, in order: ``data_cadastro`` becomes
    a timestamp, ``nome`` is capitalised per word and ``email`` lower-cased;
    then ``estado``, ``faixa_salario``, ``ano_cadastro``, ``mes_cadastro``,
    ``dia_cadastro`` and ``idade_empresa_dias`` are appended. ``as_of=None``
    counts tenure up to the current date. ``strict=True`` fails on unreadable
    registration times instead of leaving them NULL.

    The whole transformation is two projections with no shuffle; Catalyst
    collapses them so the time text is parsed once per row.
    """
    parsed = df.withColumns(
        {
            "data_cadastro": parse_registration_time("data_cadastro", strict=strict),
            "nome": normalize_name("nome"),
            "email": normalize_email("email"),
        }
    )
    parts = registration_date_parts("data_cadastro")
    return parsed.withColumns(
        {
            "estado": extract_state("cidade"),
            "faixa_salario": salary_band("salario"),
            "ano_cadastro": parts["ano"],
            "mes_cadastro": parts["mes"],
            "dia_cadastro": parts["dia"],
            "idade_empresa_dias": tenure_days("data_cadastro", as_of),
        }
    )


def registration_details(df: DataFrame) -> DataFrame:
    """Raw rows with the time parsed and the wall-clock ``yyyy-MM`` month of
    the text appended as ``mes_cadastro``, as a detail table lists them."""
    return df.withColumns(
        {
            "mes_cadastro": registration_month("data_cadastro"),
            "data_cadastro": parse_registration_time("data_cadastro"),
        }
    ).select(*df.columns, "mes_cadastro")
