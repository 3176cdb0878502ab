"""Column functions: time grammar, cleaning rules, bands and currency text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from userlake.functions import (
    extract_state,
    format_currency,
    is_malformed_time,
    normalize_email,
    normalize_name,
    parse_registration_time,
    registration_month,
    salary_band,
    tenure_days,
    utc_date,
)

UTC = dt.timezone.utc

TIME_CASES = [
    ("2024", dt.datetime(2024, 1, 1, tzinfo=UTC), "2024-01"),
    ("2024-07", dt.datetime(2024, 7, 1, tzinfo=UTC), "2024-07"),
    ("2024-02-29", dt.datetime(2024, 2, 29, tzinfo=UTC), "2024-02"),
    ("  2024-01-31T10:00  ", dt.datetime(2024, 1, 31, 10, 0, tzinfo=UTC), "2024-01"),
    ("2024-01-31 10:00:05", dt.datetime(2024, 1, 31, 10, 0, 5, tzinfo=UTC), "2024-01"),
    ("2024-01-31T10:00Z", dt.datetime(2024, 1, 31, 10, 0, tzinfo=UTC), "2024-01"),
    ("2024-01-31T10:00-03:00", dt.datetime(2024, 1, 31, 13, 0, tzinfo=UTC), "2024-01"),
    ("2024-12-31T23:30:00-03:00", dt.datetime(2025, 1, 1, 2, 30, tzinfo=UTC), "2024-12"),
    ("2024-01-31T10:00:00.5+05:30", dt.datetime(2024, 1, 31, 4, 30, 0, 500000, tzinfo=UTC), "2024-01"),
    ("2024-12-31T23:59:59.999999", dt.datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=UTC), "2024-12"),
    ("\t2024-03-01\n", dt.datetime(2024, 3, 1, tzinfo=UTC), "2024-03"),
    ("2023-02-29T10:00:00", None, None),
    ("2024-13", None, None),
    ("2024-01-31T24:00:00", None, None),
    ("2024-01-31T10:00:00.1234567", None, None),
    ("2024-1-5", None, None),
    ("31/12/2024", None, None),
    ("not-a-date", None, None),
    ("", None, None),
    ("2024-01-31Z", None, None),
    ("10:00:00", None, None),
    ("2024-01-31T10:00:00UTC", None, None),
    ("2024-01-31T10:00:00+0300", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Sao_Paulo"])
def test_time_grammar_is_independent_of_session_zone(spark, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in TIME_CASES], "t string")
        rows = df.select(
            F.unix_micros(parse_registration_time("t")).alias("us"),
            registration_month("t").alias("m"),
            is_malformed_time("t").alias("bad"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for (text, want_ts, want_month), row in zip(TIME_CASES, rows):
        want_us = None if want_ts is None else int(want_ts.timestamp() * 1_000_000)
        assert row.us == want_us, text
        assert row.m == want_month, text
        assert row.bad == (text is not None and want_ts is None), text


def test_strict_parse_fails_on_unreadable_text(spark):
    df = spark.createDataFrame([("2024-01-01",), ("31/12/2024",)], "t string")
    with pytest.raises(Exception, match="unreadable registration time"):
        df.select(parse_registration_time("t", strict=True)).collect()
    ok = spark.createDataFrame([("2024-01-01",), (None,)], "t string")
    assert len(ok.select(parse_registration_time("t", strict=True)).collect()) == 2


def test_utc_date_and_tenure(spark):
    df = spark.createDataFrame([("2024-12-31T23:30:00-03:00",), ("2025-01-03",), ("2024-12-31T23:59:59",)], "t string")
    rows = df.select(
        utc_date(parse_registration_time("t")).alias("d"),
        tenure_days(parse_registration_time("t"), "2025-01-01").alias("n"),
    ).collect()
    assert [(r.d, r.n) for r in rows] == [
        (dt.date(2025, 1, 1), 0),
        (dt.date(2025, 1, 3), -2),
        (dt.date(2024, 12, 31), 1),
    ]


def test_text_cleaning(spark):
    df = spark.createDataFrame(
        [
            ("ana-maria DA silva", "Joao@Example.COM", "São Paulo/SP"),
            ("  caio  reis", " Bia@X.org ", "Natal"),
            ("sr. josé DOS santos", "A@B", "Maceió/al"),
            (None, None, None),
            ("LUÍSA", "x", "Santos / SP"),
            ("é", "y", "Recife/PE "),
        ],
        "n string, e string, c string",
    )
    rows = df.select(
        normalize_name("n").alias("n"), normalize_email("e").alias("e"), extract_state("c").alias("s")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("Ana-maria Da Silva", "joao@example.com", "SP"),
        ("  Caio  Reis", " bia@x.org ", ""),
        ("Sr. José Dos Santos", "a@b", ""),
        (None, None, None),
        ("Luísa", "x", ""),
        ("É", "y", ""),
    ]


def test_salary_band_edges(spark):
    values = [3000.0, 3000.01, 6000.0, 6000.01, 10000.0, 10000.01, -5.0, 0.0, None, float("nan"), 1e9]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r[0] for r in df.select(salary_band("s")).collect()]
    assert got == [
        "Baixo", "Médio", "Médio", "Alto", "Alto", "Muito Alto", "Baixo", "Baixo",
        "Muito Alto", "Muito Alto", "Muito Alto",
    ]


def test_currency_text(spark):
    values = [7458.5747, -5.0, 1234567.5, 2.675, 0.0, None, 1000.005]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(format_currency("v")).collect()]
    assert got == [
        "R$ 7,458.57", "R$ -5.00", "R$ 1,234,567.50", "R$ 2.67", "R$ 0.00", None,
        "R$ " + f"{1000.005:,.2f}",
    ]


def test_salary_band_with_its_own_missing_label(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (2000.0,), (20000.0,)], "s double")
    got = [r[0] for r in df.select(salary_band("s", missing="Sem salário")).collect()]
    assert got == ["Sem salário", "Sem salário", "Baixo", "Muito Alto"]


def test_unusual_values_are_exact(spark):
    from userlake.functions.salary import format_currency
    from userlake.functions.text import extract_state
    from userlake.functions.times import iso_date, utc_date
    from userlake.operators.sketches import approx_distinct_emails

    row = spark.range(1).select(
        extract_state(F.lit("Santos/SP\n")).alias("state"),
        iso_date(F.lit("2024-01-01\n")).alias("date"),
        utc_date(F.lit("2400-01-01T23:59:59.999999Z").cast("timestamp")).cast("string").alias("day"),
        utc_date(F.lit("1969-12-31T23:59:59.999999Z").cast("timestamp")).cast("string").alias("before"),
        format_currency(F.lit(2.0**60)).alias("money"),
    ).first()
    assert tuple(row) == ("", None, "2400-01-01", "1969-12-31", "R$ 1,152,921,504,606,846,976.00")
    assert approx_distinct_emails(spark.createDataFrame([("",), (None,)], "email string")).first()[0] == 1
