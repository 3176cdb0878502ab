"""Approximate statistics against brute force on the sf0.01 tables."""

import math

import pytest

from conftest import data_dir
from userlake import operators as ops
from userlake.functions import parse_registration_time, whole_days_between
from userlake.sources.tables import user_records


@pytest.fixture(scope="module")
def records(spark):
    return user_records(spark, str(data_dir() / "sf0.01"))


@pytest.fixture(scope="module")
def salaries(records):
    return sorted(r.salario for r in records.select("salario").collect()
                  if r.salario is not None and not math.isnan(r.salario))


def _rank_ok(values, q, v, tol):
    n = len(values)
    target = math.ceil(q * n)
    lo = next(i for i, x in enumerate(values) if x == v) + 1
    hi = n - next(i for i, x in enumerate(reversed(values)) if x == v)
    return lo - tol <= target <= hi + tol


def test_deciles_within_rank_error(records, salaries):
    rows = ops.approx_salary_deciles(records).collect()
    assert [r.quantile for r in rows] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    for r in rows:
        assert _rank_ok(salaries, r.quantile, r.salario, 0.01 * len(salaries))


def test_city_quantiles_exact_for_small_cities(records):
    by_city = {}
    for r in records.select("cidade", "salario").collect():
        if r.cidade is not None:
            by_city.setdefault(r.cidade, [])
            if r.salario is not None and not math.isnan(r.salario):
                by_city[r.cidade].append(r.salario)
    got = {r.cidade: r for r in ops.approx_city_salary_quantiles(records).collect()}
    assert set(got) == set(by_city)
    for city, vals in by_city.items():
        vals.sort()
        row = got[city]
        assert row.salarios == len(vals)
        if not vals:
            assert row.mediana is None and row.p90 is None
            continue
        tol = 0 if len(vals) < 100 else 0.01 * len(vals)
        assert _rank_ok(vals, 0.5, row.mediana, tol), city
        assert _rank_ok(vals, 0.9, row.p90, tol), city


def test_distinct_emails_within_five_percent(records):
    keys = [r.email.lower() for r in records.select("email").collect() if r.email is not None]
    d = len(set(keys))
    e = ops.approx_distinct_emails(records).collect()[0].distinct_emails
    assert abs(e - d) <= 0.05 * d
    exact = {}
    for r in ops.registration_details(records).select("mes_cadastro", "email").collect():
        if r.mes_cadastro is not None and r.email is not None:
            exact.setdefault(r.mes_cadastro, set()).add(r.email.lower())
    got = {r.mes_cadastro: r.distinct_emails for r in ops.approx_distinct_emails_by_month(records).collect()}
    assert set(got) == set(exact)
    for m, s in exact.items():
        assert abs(got[m] - len(s)) <= 0.05 * len(s), m


def test_heavy_cities(records):
    counts = {}
    for r in records.select("cidade").collect():
        if r.cidade is not None:
            counts[r.cidade] = counts.get(r.cidade, 0) + 1
    n = sum(counts.values())
    got = {r.cidade: r["count"] for r in ops.approx_top_cities(records).collect()}
    for city, c in counts.items():
        if c >= 0.05 * n:
            assert city in got
        if c < 0.04 * n:
            assert city not in got
    for city, c in got.items():
        assert abs(c - counts[city]) <= 0.01 * n


def test_batch_lag_percentiles_match_brute_force(records):
    lags = {}
    rows = records.select(
        "batch_id", whole_days_between(parse_registration_time("data_cadastro"), "fetched_at").alias("lag")
    ).collect()
    for r in rows:
        lags.setdefault(r.batch_id, [])
        if r.lag is not None:
            lags[r.batch_id].append(r.lag)
    got = {r.batch_id: r for r in ops.batch_lag_percentiles(records).collect()}
    assert set(got) == set(lags)
    for b, vals in lags.items():
        vals.sort()
        row = got[b]
        assert row.rows == len(vals)
        if not vals:
            assert row.median_lag_days is None
            continue
        tol = 0 if len(vals) < 100 else 0.01 * len(vals)
        assert _rank_ok(vals, 0.5, row.median_lag_days, tol), b
        assert _rank_ok(vals, 0.9, row.p90_lag_days, tol), b
