"""Tables published in whole versions: checked silver and the stored dashboard."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from userlake import operators as ops
from userlake.plans import dashboard, jobs
from userlake.plans.jobs import publish_checked_silver
from userlake.schemas import USER_RECORDS
from userlake.sinks.versions import current_version, restore_previous_version
from userlake.sources.tables import user_records

T = dt.datetime(2024, 6, 1)


def record(uid=1, nome="ana", email="A@x.com", cidade="Natal/RN", salario=100.0, when="2024-05-01", batch=1):
    return (uid, nome, email, cidade, salario, when, batch, T)


def stop(*_args, **_kwargs):
    raise RuntimeError("stopped")


def test_checked_silver_keeps_the_old_version_until_the_new_is_complete(spark, scratch, monkeypatch):
    name = {"database": "versions_test", "table": "silver_a"}
    read = lambda: spark.table("versions_test.silver_a")
    # Invented records with every kind of fault.
    bad = [
        (record(uid=None), ["id"]), (record(email=None), ["email"]), (record(email="a@b@c"), ["email"]), (record(email="ab"), ["email"]),
        (record(salario=None), ["salario"]), (record(salario=float("nan")), ["salario"]), (record(salario=-0.01), ["salario"]),
        (record(when="31/12/2024"), ["data_cadastro"]), (record(None, email="", salario=None, when=None), ["id", "email", "salario", "data_cadastro"]),
    ]
    good = [record(), record(), record(2, cidade=None, nome=None, salario=0.0)]
    only_bad = spark.createDataFrame([b for b, _ in bad], USER_RECORDS)
    assert publish_checked_silver(spark, only_bad, scratch, **name) == 0
    assert current_version(spark, **name) is None

    df = spark.createDataFrame(good + [b for b, _ in bad], USER_RECORDS)
    assert publish_checked_silver(spark, df, scratch, **name) == 3
    want = ops.enrich_registrations(spark.createDataFrame(good, USER_RECORDS)).collect()
    assert_same_rows(read().collect(), want)
    first = current_version(spark, **name)
    kept = spark.read.parquet(f"{first}/quarantine")
    assert kept.columns == [*USER_RECORDS.fieldNames(), "faults"]
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([(*b, f) for b, f in bad], kept.schema).collect()))

    # Neither a run without sound rows nor one that stops before the switch changes anything.
    publish_checked_silver(spark, only_bad, scratch, **name)
    monkeypatch.setattr(jobs, "publish_version", stop)
    with pytest.raises(RuntimeError):
        publish_checked_silver(spark, spark.createDataFrame([record(9)], USER_RECORDS), scratch, **name)
    monkeypatch.undo()
    assert current_version(spark, **name) == first
    assert_same_rows(read().collect(), want)

    with pytest.raises(LookupError):
        restore_previous_version(spark, **name)
    old_reader = read()
    publish_checked_silver(spark, spark.createDataFrame([record(9)], USER_RECORDS), scratch, **name)
    assert [r.id for r in read().collect()] == [9]
    assert_same_rows(old_reader.collect(), want)
    assert restore_previous_version(spark, **name) == first
    assert_same_rows(read().collect(), want)


def expected_figures(df):
    """The figures of the single reports over all of ``df``."""
    out = {("kpis", "", m): v for m, v in ops.salary_kpis(df).first().asDict().items()}
    for i, r in enumerate(ops.salary_histogram(df, 20, mode="nice").collect(), 1):
        out |= {("histogram", str(i), m): v for m, v in r.asDict().items()}
    for section, report, key in (
        ("top_cities", ops.top_cities(df), "cidade"), ("months", ops.monthly_registrations(df), "mes_cadastro"), ("cities", ops.city_stats(df), "cidade")
    ):
        for r in report.collect():
            out |= {(section, r[key], m): v for m, v in r.asDict().items() if m != key}
    return [(*k, None if v is None else float(v)) for k, v in out.items()]


def test_dashboard_counts_each_batch_once_in_any_order(spark, scratch, monkeypatch):
    name = {"database": "versions_test", "table": "dashboard_a"}
    records = user_records(spark, str(data_dir() / "sf0.001")).cache()
    batches = sorted(r.batch_id for r in records.select("batch_id").distinct().collect())
    random.Random(2).shuffle(batches)
    read = lambda: spark.table("versions_test.dashboard_a").collect()
    # The first batch has a narrow range of salaries, later ones widen it.
    few = records.where((F.col("batch_id") == batches[0]) & F.col("salario").between(3000, 3100))
    rest = records.where(F.col("batch_id") != batches[0])
    df = few.unionByName(rest)
    for n in (1, 2, len(batches) // 2):
        seen = df.where(F.col("batch_id").isin(batches[:n]))
        dashboard.refresh_dashboard(spark, seen, scratch, **name)
        assert_same_rows(read(), expected_figures(seen))
    monkeypatch.setattr(dashboard, "publish_version", stop)
    with pytest.raises(RuntimeError):
        dashboard.refresh_dashboard(spark, df, scratch, **name)
    monkeypatch.undo()
    assert dashboard.refresh_dashboard(spark, df, scratch, **name) == len(batches) - len(batches) // 2
    want = expected_figures(df)
    assert_same_rows(read(), want)
    version = current_version(spark, **name)
    assert dashboard.refresh_dashboard(spark, df, scratch, **name) == 0
    assert current_version(spark, **name) == version
    assert_same_rows(dashboard.dashboard_details(spark, **name).collect(), ops.registration_details(df).collect())


def test_dashboard_of_odd_records(spark, scratch):
    """No records, one salary only, and no usable salary at all."""
    for i, rows in enumerate([[], [record(), record(cidade=None)], [record(salario=None), record(uid=None, salario=float("nan"), when="x")]]):
        df = spark.createDataFrame(rows, USER_RECORDS)
        dashboard.refresh_dashboard(spark, df, scratch, database="versions_test", table=f"odd_{i}")
        assert_same_rows(spark.table(f"versions_test.odd_{i}").collect(), expected_figures(df))
