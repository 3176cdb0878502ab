"""Enrichment and dashboard figures on hand-made edge-case rows."""

import datetime as dt
import math

import pytest

from userlake import operators as ops
from userlake.schemas import USER_RECORDS

FETCHED = dt.datetime(2025, 1, 1, 12, 0)

# Invented records covering band edges, leap days, offsets, NULLs and missing ids.
EDGE_ROWS = [
    (1, "JOÃO DA SILVA", "Joao@Example.COM", "São Paulo/SP", 3000.00, "2024-01-31T23:59:59", 1, FETCHED),
    (2, "ana-maria d'ávila", "ANA@EXAMPLE.ORG", "São Paulo/SP", 3000.01, "2024-02-29", 1, FETCHED),
    (3, "érica lima", "erica@example.net", "Recife/PE", 6000.00, "2024-02-01T00:00:00", 1, FETCHED),
    (4, "sr. caio", "Caio@example.com", "Recife/PE", 6000.01, "2023-12-31T12:00:00", 1, FETCHED),
    (5, "LUÍSA", "luisa@example.com", "Natal", 10000.00, "2024-12-31T23:59:59.999999", 1, FETCHED),
    (6, "rui", "rui@example.com", "Maceió/al", 10000.01, "2025-01-03", 1, FETCHED),
    (7, None, None, None, None, None, 1, FETCHED),
    (None, "bia", "bia@example.com", "Santos / SP", -5.00, "2023-02-29", 1, FETCHED),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, USER_RECORDS)


def test_enrichment_matches_expected_rows(edge):
    out = ops.enrich_registrations(edge, as_of="2025-01-01").orderBy("batch_id").collect()
    got = sorted(
        (
            r.id if r.id is not None else 99,
            r.nome, r.email, r.estado, r.faixa_salario,
            r.ano_cadastro, r.mes_cadastro, r.dia_cadastro, r.idade_empresa_dias,
        )
        for r in out
    )
    assert got == [
        (1, "João Da Silva", "joao@example.com", "SP", "Baixo", 2024, 1, 31, 336),
        (2, "Ana-maria D'ávila", "ana@example.org", "SP", "Médio", 2024, 2, 29, 307),
        (3, "Érica Lima", "erica@example.net", "PE", "Médio", 2024, 2, 1, 335),
        (4, "Sr. Caio", "caio@example.com", "PE", "Alto", 2023, 12, 31, 367),
        (5, "Luísa", "luisa@example.com", "", "Alto", 2024, 12, 31, 1),
        (6, "Rui", "rui@example.com", "", "Muito Alto", 2025, 1, 3, -2),
        (7, None, None, None, "Muito Alto", None, None, None, None),
        (99, "Bia", "bia@example.com", "", "Baixo", None, None, None, None),
    ]


def test_enrichment_keeps_rows_and_columns(edge):
    out = ops.enrich_registrations(edge)
    assert out.columns[: len(edge.columns)] == edge.columns
    assert out.columns[len(edge.columns):] == [
        "estado", "faixa_salario", "ano_cadastro", "mes_cadastro", "dia_cadastro", "idade_empresa_dias",
    ]
    assert out.count() == edge.count()


def test_salary_kpis(edge):
    r = ops.salary_kpis(edge).collect()[0]
    assert r.total_usuarios == 8
    assert math.isclose(r.salario_medio, 5427.861428571428)
    assert (r.salario_maximo, r.salario_minimo) == (10000.01, -5.0)
    f = ops.salary_kpis_formatted(edge).collect()[0]
    assert (f.salario_medio, f.salario_maximo, f.salario_minimo) == ("R$ 5,427.86", "R$ 10,000.01", "R$ -5.00")


def test_histograms(edge):
    nice = [(r.bin_start, r.bin_end, r["count"]) for r in ops.salary_histogram(edge, mode="nice").collect()]
    assert nice == [(-1000.0, 0.0, 1), (3000.0, 4000.0, 2), (6000.0, 7000.0, 2), (10000.0, 11000.0, 2)]
    equal = [(r.bin_index, r["count"]) for r in ops.salary_histogram(edge, mode="equal").collect()]
    assert equal == [(0, 1), (6, 2), (12, 2), (19, 2)]


def test_histogram_single_value_nan_and_empty(spark):
    rows = [(1, "a", "a", "X/SP", 5.0, "2024", 1, FETCHED), (2, "b", "b", "X/SP", float("nan"), "2024", 1, FETCHED),
            (3, "c", "c", "X/SP", 5.0, "2024", 1, FETCHED)]
    df = spark.createDataFrame(rows, USER_RECORDS)
    assert [tuple(r) for r in ops.salary_histogram(df, mode="nice").collect()] == [(5.0, 6.0, 2)]
    assert [tuple(r) for r in ops.salary_histogram(df, mode="equal").collect()] == [(0, 5.0, 6.0, 2)]
    empty = spark.createDataFrame([], USER_RECORDS)
    assert ops.salary_histogram(empty, mode="nice").count() == 0
    assert ops.salary_histogram(empty, mode="equal").count() == 0
    k = ops.salary_kpis(empty).collect()[0]
    assert (k.total_usuarios, k.salario_medio, k.salario_maximo) == (0, None, None)


def test_top_cities_months_and_city_stats(edge):
    top = [(r["rank"], r.cidade, r["count"]) for r in ops.top_cities(edge).collect()]
    assert top == [(1, "Recife/PE", 2), (2, "São Paulo/SP", 2), (3, "Maceió/al", 1), (4, "Natal", 1), (5, "Santos / SP", 1)]
    months = [(r.mes_cadastro, r["count"]) for r in ops.monthly_registrations(edge).collect()]
    assert months == [("2023-12", 1), ("2024-01", 1), ("2024-02", 2), ("2024-12", 1), ("2025-01", 1)]
    stats = {r.cidade: (r.salario_medio, r.total_usuarios) for r in ops.city_stats(edge).collect()}
    assert stats["Santos / SP"] == (-5.0, 0)
    assert math.isclose(stats["Recife/PE"][0], 6000.005) and stats["Recife/PE"][1] == 2
    assert math.isclose(stats["São Paulo/SP"][0], 3000.005)
    assert set(stats) == {"Maceió/al", "Natal", "Recife/PE", "Santos / SP", "São Paulo/SP"}


def test_band_state_and_quality_reports(edge):
    bands = {r.faixa_salario: r["count"] for r in ops.salary_band_counts(edge).collect()}
    assert bands == {"Baixo": 2, "Médio": 2, "Alto": 2, "Muito Alto": 2}
    states = {r.estado: r.total_usuarios for r in ops.state_stats(edge).collect()}
    assert states == {"SP": 2, "PE": 2, "": 3}
    assert {r.cidade for r in ops.cities_without_state(edge).collect()} == {"Natal", "Maceió/al", "Santos / SP"}
    assert [r.data_cadastro for r in ops.malformed_registration_times(edge).collect()] == ["2023-02-29"]
    fut = ops.future_registrations(edge, as_of="2025-01-01").collect()
    assert [(r.id, r.idade_empresa_dias) for r in fut] == [(6, -2)]


def test_duplicates_versions_and_shared_emails(spark):
    t1, t2 = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)
    nan = float("nan")
    rows = [
        (1, "A", "a@x.com", "C/SP", nan, None, 1, t1),
        (1, "A", "a@x.com", "C/SP", nan, None, 1, t1),
        (1, "A", "A@X.COM", "C/SP", nan, None, 2, t2),
        (2, "B", "a@x.com", None, 10.0, "2024", 2, t2),
        (None, "N", "a@x.com", None, None, None, 2, t2),
    ]
    df = spark.createDataFrame(rows, USER_RECORDS)
    dup = ops.duplicate_record_report(df).collect()
    assert len(dup) == 1 and dup[0].copies == 2 and math.isnan(dup[0].salario)
    ch = ops.changed_records(df).collect()
    assert [(r.id, r.versions, r.first_fetched_at, r.last_fetched_at) for r in ch] == [(1, 2, t1, t2)]
    sh = ops.shared_emails(df).collect()
    assert [(r.email_key, r.ids, r.rows) for r in sh] == [("a@x.com", 2, 4)]
    summary = {r.batch_id: r for r in ops.batch_load_summary(df).collect()}
    assert (summary[1].rows, summary[1].distinct_ids, summary[1].repeated_rows, summary[1].unparsable_times) == (2, 1, 1, 2)
    assert (summary[2].rows, summary[2].distinct_ids, summary[2].unparsable_times) == (3, 2, 2)


def test_latest_version_per_id(spark):
    t1, t2 = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)
    rows = [
        (1, "old", "e", "A/SP", 1.0, "2024", 5, t1),
        (1, "new", "e", "B/SP", 2.0, "2024", 3, t2),
        (1, "newest", "e", "B/SP", 3.0, "2024", 4, t2),
        (2, "only", "e", "A/SP", 4.0, "2024", 9, t1),
        (None, "x", "e", "A/SP", 5.0, "2024", 9, t1),
    ]
    df = spark.createDataFrame(rows, USER_RECORDS)
    latest = {r.id: r.nome for r in ops.latest_per_id(df).collect()}
    assert latest == {1: "newest", 2: "only"}
    stats = {r.cidade: (r.salario_medio, r.total_usuarios) for r in ops.latest_city_stats(df).collect()}
    assert stats == {"A/SP": (4.0, 1), "B/SP": (3.0, 1)}


def test_trends(edge):
    daily = {(r.ano_cadastro, r.mes_cadastro, r.dia_cadastro): r["count"] for r in ops.daily_registrations(edge).collect()}
    assert daily[(2024, 2, 29)] == 1 and sum(daily.values()) == 6
    tenure = {r.faixa_salario: (r.users, r.min_dias, r.max_dias) for r in ops.tenure_by_band(edge).collect()}
    assert tenure == {"Baixo": (1, 336, 336), "Médio": (2, 307, 335), "Alto": (2, 1, 367), "Muito Alto": (1, -2, -2)}
    top = [(r.mes_cadastro, r["rank"], r.cidade) for r in ops.top_cities_by_month(edge).collect()]
    assert ("2024-02", 1, "Recife/PE") in top and ("2024-02", 2, "São Paulo/SP") in top
    trend = {r.mes_cadastro: r.total_usuarios for r in ops.monthly_salary_trend(edge).collect()}
    assert trend == {"2023-12": 1, "2024-01": 1, "2024-02": 2, "2024-12": 1, "2025-01": 1}
    mb = {(r.mes_cadastro, r.faixa_salario): r["count"] for r in ops.monthly_band_counts(edge).collect()}
    assert mb[("2024-02", "Médio")] == 2


def test_registration_details(edge):
    out = ops.registration_details(edge)
    assert out.columns == edge.columns + ["mes_cadastro"]
    months = sorted((r.mes_cadastro or "") for r in out.collect())
    assert months == ["", "", "2023-12", "2024-01", "2024-02", "2024-02", "2024-12", "2025-01"]


def test_city_text_variants(spark):
    import unicodedata

    nfd = unicodedata.normalize("NFD", "São Paulo/SP")
    rows = [(i, "n", "e", c, 1.0, "2024", 1, FETCHED) for i, c in enumerate(
        ["São Paulo/SP", "São Paulo/SP", nfd, " sao  paulo / SP", "Sao Paulo - SP", "Recife/PE", "Natal", None])]
    df = spark.createDataFrame(rows, USER_RECORDS)
    got = [tuple(r) for r in ops.city_text_variants(df).collect()]
    others = sorted([nfd, " sao  paulo / SP", "Sao Paulo - SP"])
    assert got == [("sao paulo/sp", c, n) for c, n in [("São Paulo/SP", 2), *((c, 1) for c in others)]]
