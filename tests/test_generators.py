"""Synthetic users: domains, reproducibility and independence from layout."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from userlake.schemas import DAILY_USERS, USER_RECORDS
from userlake.sources.generate import (
    POOL_BUCKETS,
    build_pools,
    draw,
    generate_daily_users,
    generate_export_days,
    generate_registrations,
)

FETCHED = dt.datetime(2024, 6, 1)


@pytest.fixture()
def daily_source(spark):
    # Invented exported users; the empty and malformed values must never be drawn.
    rows = [
        (1, dt.date(2024, 6, 1), "Ana, \"Bia\"", "ana@x.com", 30, "F", "Serra Bonita", "2024-01-01"),
        (1, dt.date(2024, 6, 1), "Caio", "caio@y.org", 40, "M", "Vila Nova", "2024-02-01"),
        (1, dt.date(2024, 6, 1), "", "bad@@x", 40, "M", "", "2024-02-01"),
        (1, dt.date(2024, 6, 1), "Rui", "no-at-sign", 40, "M", "Porto", "2024-02-01"),
    ]
    return spark.createDataFrame(rows, DAILY_USERS)


@pytest.fixture()
def records_source(spark):
    rows = [
        (1, "  Ana  Souza ", "ana@x.com", "São Paulo/SP", 1.0, "2024", 1, FETCHED),
        (2, "Caio", "CAIO@X.COM", "Natal", 1.0, "2024", 1, FETCHED),
        (3, "Rui Lima", "rui @x.com", "Santos / SP", 1.0, "2024", 1, FETCHED),
        (4, "Bia Reis", "bia@y.org", "Recife/PE", 1.0, "2024", 1, FETCHED),
    ]
    return spark.createDataFrame(rows, USER_RECORDS)


def test_daily_users_domains(spark, daily_source):
    out = generate_daily_users(spark, daily_source, 2000, seed=7, as_of="2025-01-01").collect()
    assert len(out) == 2000
    assert {r.name for r in out} <= {"Ana, \"Bia\"", "Caio", "Rui"}
    assert {r.email for r in out} <= {"ana@x.com", "caio@y.org"}
    assert {r.location for r in out} <= {"Serra Bonita", "Vila Nova", "Porto"}
    assert {r.gender for r in out} == {"M", "F"}
    assert {r.age for r in out} == set(range(18, 81))
    dates = {r.registration_date for r in out}
    assert min(dates) >= dt.date(2024, 1, 2) and max(dates) <= dt.date(2025, 1, 1)


def test_daily_users_do_not_depend_on_layout(spark, daily_source):
    a = generate_daily_users(spark, daily_source, 300, seed=3).collect()
    b = generate_daily_users(spark, daily_source.repartition(5), 300, seed=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = generate_daily_users(spark, daily_source, 300, seed=4).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_export_days_match_single_day_runs(spark, daily_source):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    both = generate_export_days(spark, daily_source, days, 50, seed=9)
    one = generate_export_days(spark, daily_source, [days[1]], 50, seed=9)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(both.where(F.col("run_date") == days[1])) == rows(one)
    assert rows(both.where(F.col("run_date") == days[0]).drop("run_date")) != rows(one.drop("run_date"))


def test_registrations_domains(spark, records_source):
    out = generate_registrations(spark, records_source, 5000, seed=1, as_of="2025-01-01").collect()
    assert sorted(r.id for r in out) == list(range(1, 5001))
    assert {r.nome for r in out} == {"Ana  Souza", "Rui Lima", "Bia Reis"}
    assert {r.email for r in out} == {"ana@x.com", "bia@y.org"}
    assert {r.cidade for r in out} == {"São Paulo/SP", "Recife/PE"}
    assert all(1000 <= r.salario <= 15000 and round(r.salario, 2) == r.salario for r in out)
    bands = {("B" if r.salario <= 3000 else "M" if r.salario <= 6000 else "A" if r.salario <= 10000 else "X") for r in out}
    assert bands == {"B", "M", "A", "X"}
    times = [dt.datetime.fromisoformat(r.data_cadastro) for r in out]
    assert min(times) >= dt.datetime(2024, 1, 2) and max(times) < dt.datetime(2025, 1, 1)


def test_generators_validate_inputs(spark, records_source, daily_source):
    with pytest.raises(ValueError):
        generate_registrations(spark, records_source, 0)
    with pytest.raises(ValueError):
        generate_registrations(spark, records_source, 11, max_rows=10)
    with pytest.raises(ValueError, match="no usable"):
        generate_registrations(spark, records_source.where("id = 2"), 5)
    with pytest.raises(ValueError, match="no usable"):
        generate_daily_users(spark, daily_source.where("name = ''"), 5)


def test_draws_cover_every_value_of_a_large_pool(spark):
    """Positions lead to the value they name: as many rows as values, drawn in order."""
    values = spark.range(5000).select(F.concat(F.lit("v"), "id").alias("word"))
    pools = build_pools(values, {"word": (F.col("word"), F.lit(True))})
    assert pools.sizes == {"word": 5000}
    places = pools.places.collect()
    assert len({(r.b, r.start, r.stop) for r in places}) == pools.values.select("b").distinct().count()
    assert len(places) < 3 * POOL_BUCKETS
    drawn = draw(spark.range(60_000), pools, "1", "word")
    assert drawn.count() == 60_000
    assert drawn.select("word").distinct().count() > 4990
