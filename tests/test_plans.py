"""Plan shape: pruning, pushdown, no Python in the plans, no needless
shuffles, and partial aggregation before every shuffle."""

import pytest

from conftest import data_dir
from userlake import operators as ops
from userlake.sources import generate
from userlake.sources.tables import user_records


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def records(spark):
    return user_records(spark, str(data_dir() / "sf0.001"))


def test_enrichment_has_no_shuffle_and_no_python(records):
    p = plan(ops.enrich_registrations(records))
    assert "Exchange" not in p
    assert "Python" not in p and "ArrowEval" not in p


def test_scans_read_only_needed_columns(records):
    p = plan(ops.salary_kpis(records))
    assert "ReadSchema: struct<salario:double>" in p
    p = plan(ops.top_cities(records))
    assert "ReadSchema: struct<cidade:string>" in p
    assert "IsNotNull(cidade)" in p
    assert "TakeOrderedAndProject" in p


@pytest.mark.parametrize(
    "build",
    [
        ops.city_stats,
        ops.monthly_registrations,
        ops.shared_emails,
        ops.changed_records,
        ops.latest_per_id,
        ops.duplicate_record_report,
        ops.approx_city_salary_quantiles,
    ],
)
def test_aggregations_pre_aggregate_before_shuffling(records, build):
    p = plan(build(records))
    assert "Python" not in p
    assert "partial_" in p or "Partial" in p


def test_histogram_broadcasts_only_the_one_row_bounds(records):
    p = plan(ops.salary_histogram(records, mode="equal"))
    assert "BroadcastNestedLoopJoin" in p or "BroadcastExchange" in p


def test_pools_of_all_fields_come_from_one_scan(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(generate, "settle", lambda df, name: seen.append(plan(df)) or df)
    generate.registration_pools(user_records(spark, str(data_dir() / "sf0.001")))
    assert [p.count("FileScan") for p in seen] == [1]
    assert "ReadSchema: struct<nome:string,email:string,cidade:string>" in seen[0]
