"""Batch jobs: silver merges, incremental loads and the daily export."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from conftest import assert_same_rows
from userlake import operators as ops
from userlake.plans.jobs import (
    append_new_batches,
    backfill_daily_exports,
    merge_into_silver,
    read_daily_partitions,
    run_daily_export,
    run_etl,
    write_daily_partition,
)
from userlake.schemas import DAILY_USER, DAILY_USERS, SILVER, USER_RECORDS
from userlake.storage import partition_values


def _records(spark):
    # Invented records: eight users delivered in six batches, plus a row
    # without an id and one exact repeat.
    t = dt.datetime(2024, 6, 1)
    rows = []
    for batch in range(1, 7):
        for uid in range(1, 9):
            when = t + dt.timedelta(days=(batch * 7) % 5)
            rows.append((uid, f"user {uid} v{batch}", f"U{uid}@X.COM", "C/SP", float(batch * 100 + uid), "2024-05-01", batch, when))
    rows.append((None, "no id", "n@x.com", None, None, None, 3, t))
    rows.append(rows[0])
    return spark.createDataFrame(rows, USER_RECORDS)


def test_merge_is_order_independent_and_idempotent(spark, scratch):
    records = _records(spark)
    once = os.path.join(scratch, "once")
    merge_into_silver(spark, once, records)
    want = spark.read.schema(SILVER).parquet(once).collect()
    assert len(want) == 8
    direct = ops.enrich_registrations(ops.latest_per_id(records)).collect()
    assert_same_rows(want, direct)

    batches = list(range(1, 7))
    random.Random(5).shuffle(batches)
    step = os.path.join(scratch, "step")
    for b in batches + batches[:2]:
        merge_into_silver(spark, step, records.where(F.col("batch_id") == b))
    assert_same_rows(spark.read.schema(SILVER).parquet(step).collect(), want)


def test_incremental_append_loads_each_batch_once(spark, scratch):
    records = _records(spark)
    loc = os.path.join(scratch, "silver")
    first = append_new_batches(spark, records.where(F.col("batch_id") <= 2), loc)
    assert first == 17
    later = append_new_batches(spark, records, loc)
    assert later == records.count() - 17
    assert append_new_batches(spark, records, loc) == 0
    got = spark.read.schema(SILVER).parquet(loc).collect()
    assert_same_rows(got, ops.enrich_registrations(records).collect())


def _daily_source(spark):
    # Invented exported users, including a name with a comma and quotes.
    rows = [(1, dt.date(2024, 1, 2), n, f"{i}@x.com", 30, "F", "Vila", "2024-01-01")
            for i, n in enumerate(['Ana "Bia", Jr', "Caio", "D'Ávila"])]
    return spark.createDataFrame(rows, DAILY_USERS)


def test_daily_export_rerun_replaces_only_its_day(spark, scratch):
    src = _daily_source(spark)
    root = os.path.join(scratch, "users")
    folder = run_daily_export(spark, src, root, "2025-01-01", 10, seed=1)
    run_daily_export(spark, src, root, "2025-01-02", 5, seed=1)
    first = spark.read.schema(DAILY_USER).options(header=True, escape='"', multiLine=True).csv(folder).collect()
    run_daily_export(spark, src, root, "2025-01-01", 10, seed=1)
    again = spark.read.schema(DAILY_USER).options(header=True, escape='"', multiLine=True).csv(folder).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again)) and len(again) == 10
    assert {r.name for r in again} <= {'Ana "Bia", Jr', "Caio", "D'Ávila"}
    assert partition_values(spark, root, "run_date") == ["2025-01-01", "2025-01-02"]


def test_backfill_resumes_without_losing_or_doubling_days(spark, scratch):
    src = _daily_source(spark)
    root = os.path.join(scratch, "backfill")
    done = backfill_daily_exports(spark, src, root, "2024-01-01", "2024-01-05", 4, seed=2, chunk_days=2)
    assert len(done) == 5
    assert backfill_daily_exports(spark, src, root, "2024-01-01", "2024-01-05", 4, seed=2) == []
    more = backfill_daily_exports(spark, src, root, "2024-01-01", "2024-01-08", 4, seed=2, chunk_days=2)
    assert [d.isoformat() for d in more] == ["2024-01-06", "2024-01-07", "2024-01-08"]
    schema = spark.createDataFrame([], "name string, email string, age int, gender string, location string, "
                                       "registration_date date, run_date date").schema
    back = read_daily_partitions(spark, root, schema)
    counts = {r.run_date: r["count"] for r in back.groupBy("run_date").count().collect()}
    assert len(counts) == 8 and set(counts.values()) == {4}
    fresh = os.path.join(scratch, "fresh")
    backfill_daily_exports(spark, src, fresh, "2024-01-01", "2024-01-08", 4, seed=2, chunk_days=8)
    assert_same_rows(read_daily_partitions(spark, fresh, schema).collect(), back.collect())


def test_a_half_written_day_is_made_again(spark, scratch):
    """A folder that isn't in the list of finished days is replaced; a listed one stays."""
    src = _daily_source(spark)
    root, whole = os.path.join(scratch, "stopped"), os.path.join(scratch, "whole")
    backfill_daily_exports(spark, src, whole, "2024-01-01", "2024-01-03", 6, seed=2)
    backfill_daily_exports(spark, src, root, "2024-01-01", "2024-01-01", 6, seed=2)
    half = spark.read.option("header", True).csv(f"{whole}/run_date=2024-01-02").limit(2)
    half.write.option("header", True).csv(f"{root}/run_date=2024-01-02")
    made = backfill_daily_exports(spark, src, root, "2024-01-01", "2024-01-03", 6, seed=2)
    assert [d.day for d in made] == [2, 3]
    read = lambda r: spark.read.option("header", True).csv(r).collect()
    assert_same_rows(read(root), read(whole))


def test_run_etl_and_single_day_partition(spark, scratch):
    records = _records(spark)
    assert run_etl(records, scratch) == records.count()
    assert spark.read.schema(SILVER).parquet(os.path.join(scratch, "silver")).count() == records.count()
    day_rows = spark.createDataFrame([("a",), ("b",)], "name string")
    path = write_daily_partition(day_rows, os.path.join(scratch, "days"), "2025-01-02")
    assert path.endswith("run_date=2025-01-02")
    assert spark.read.option("header", True).csv(path).count() == 2


def test_a_batch_left_half_loaded_is_replaced_whole(spark, scratch):
    records = _records(spark)
    loc = os.path.join(scratch, "silver")
    ops.enrich_registrations(records.where(F.col("batch_id") == 1).limit(2)).write.parquet(loc)
    append_new_batches(spark, records, loc)
    want = ops.enrich_registrations(records).collect()
    assert_same_rows(spark.read.schema(SILVER).parquet(loc).collect(), want)
    assert append_new_batches(spark, records, loc) == 0


def test_registered_silver_follows_the_latest_load(spark, scratch):
    from userlake.plans.jobs import silver_catalog_registration

    records = _records(spark)
    for name, part in (("a", records), ("b", records.where(F.col("batch_id") == 1))):
        part.write.parquet(f"{scratch}/{name}/user_records.parquet")
        got = silver_catalog_registration(spark, f"{scratch}/{name}", database="userlake_follow")
        assert got.count() == part.count()


def test_a_failed_write_leaves_the_old_table(spark, scratch):
    from userlake.sinks import write_stage

    loc = os.path.join(scratch, "silver")
    write_stage(spark.range(5), loc)
    try:
        write_stage(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id")), loc)
    except Exception as error:
        assert "stop" in str(error)
    assert spark.read.parquet(loc).count() == 5


def test_dashboard_delivers_its_figures(spark, scratch):
    from userlake.plans.report import build_report, report_figures

    rows = [(1, "Natal", 1000.0, "2024-01-05"), (2, "Natal", 3000.0, "2024-02-01"), (3, "Recife/PE", 2000.0, "2024-02-09")]
    df = spark.createDataFrame(
        [(i, "n", "e", c, s, d, 1, dt.datetime(2024, 3, 1)) for i, c, s, d in rows],
        "id long, nome string, email string, cidade string, salario double, data_cadastro string, batch_id long, fetched_at timestamp",
    )
    got = {(r.section, r.key, r.measure): r.value for r in report_figures(build_report(df)).collect()}
    assert got[("salary_kpis", None, "salario_medio")] == 2000
    assert got[("salary_kpis", None, "total_usuarios")] == 3
    assert got[("top_cities", "Natal", "count")] == 2
    assert got[("monthly_registrations", "2024-02", "count")] == 2
    assert got[("city_stats", "Natal", "salario_medio")] == 2000
    assert sum(v for (s, _, m), v in got.items() if (s, m) == ("salary_histogram", "count")) == 3
