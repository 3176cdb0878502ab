"""Streaming jobs: files land in several waves, the query is restarted from
its checkpoint after each wave, and the final result equals the batch
query over everything that landed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from userlake import operators as ops
from userlake.schemas import DAILY_USERS, EXPORT_RUNS, USER_RECORDS
from userlake.streaming import jobs as sj


def _records(spark):
    # Invented records: six users in four batches, with NULL cities, a NaN
    # salary, an offset time, an unreadable time and a row without an id.
    t = dt.datetime(2024, 6, 1)
    rows = []
    for batch in range(1, 5):
        for uid in range(1, 7):
            rows.append((uid, f"u{uid}", f"u{uid}@x.com", ["A/SP", "B/RJ", None][uid % 3],
                         float(uid * batch) if uid != 5 else float("nan"),
                         ["2024-0%d-01" % batch, "2023-01-15T10:00:00-03:00", "bad"][uid % 3], batch,
                         t - dt.timedelta(days=batch)))
    rows.append((None, "n", "n@x.com", "A/SP", 1.0, "2024", 4, t))
    return spark.createDataFrame(rows, USER_RECORDS)


@pytest.fixture()
def landed(spark, scratch):
    """Records of batch 1 and 2 landed; call the returned function to land
    more batches (or a batch again, as a replay)."""
    records = _records(spark)
    root = os.path.join(scratch, "tables")
    os.makedirs(os.path.join(root, "user_records.parquet"))

    def land(*batches, tag=""):
        for b in batches:
            stage = os.path.join(scratch, "_stage", f"b{b}{tag}")
            records.where(F.col("batch_id") == b).coalesce(1).write.parquet(stage)
            for f in os.listdir(stage):
                if f.endswith(".parquet"):
                    os.link(os.path.join(stage, f), os.path.join(root, "user_records.parquet", f"b{b}{tag}-{f}"))

    return records, root, land


def _run_waves(spark, root, land, start, waves):
    for batches in waves:
        land(*batches)
        for q in start():
            q.awaitTermination()


def test_append_to_silver_survives_restarts(spark, scratch, landed):
    records, root, land = landed
    out = os.path.join(scratch, "silver")

    def start():
        src = sj.read_table_stream(spark, root, "user_records")
        return [sj.start_registration_stream_to_silver(src, out, out + "_ck")]

    _run_waves(spark, root, land, start, [(4,), (2, 3), (1,)])
    for q in start():
        q.awaitTermination()
    assert_same_rows(spark.read.parquet(out).collect(), ops.enrich_registrations(records).collect())


@pytest.mark.parametrize("kind", ["city", "month", "kpis"])
def test_aggregates_survive_restarts(spark, scratch, landed, kind):
    records, root, land = landed
    out = os.path.join(scratch, kind)
    starter = {"city": sj.start_city_counts, "month": sj.start_monthly_registrations, "kpis": sj.start_salary_kpis}[kind]

    def start():
        return [starter(sj.read_table_stream(spark, root, "user_records"), out, out + "_ck")]

    _run_waves(spark, root, land, start, [(3,), (1,), (4, 2)])
    got = spark.read.parquet(out).collect()
    want = {
        "city": ops.city_counts(records),
        "month": ops.monthly_registrations(records),
        "kpis": ops.salary_kpis(records),
    }[kind].collect()
    assert_same_rows(got, want)


def test_upsert_keeps_newest_version_whatever_the_order(spark, scratch, landed):
    records, root, land = landed
    base = os.path.join(scratch, "upsert")

    def start():
        return sj.start_silver_upsert(sj.read_table_stream(spark, root, "user_records"), base)

    _run_waves(spark, root, land, start, [(1,), (4,), (2, 3)])
    land(4, tag="replay")
    for q in start():
        q.awaitTermination()
    want = ops.enrich_registrations(ops.latest_per_id(records)).collect()
    assert_same_rows(sj.read_upserted_silver(spark, base).collect(), want)
    compacted = os.path.join(scratch, "compacted")
    assert sj.compact_upserted_silver(spark, base, compacted) == len(want)
    assert_same_rows(spark.read.parquet(compacted).collect(), want)
    # Batch 4 was delivered twice, so its NULL-id row is quarantined per delivery.
    assert spark.read.parquet(f"{base}/quarantine").count() == 2


def test_daily_users_landing_keeps_chosen_tries(spark, scratch):
    day = dt.date(2024, 2, 1)
    t = dt.datetime(2024, 2, 2)
    runs = spark.createDataFrame(
        [
            (1, "dag", day, 1, "failed", t, t, None, "users/2024-02-02/users.csv"),
            (2, "dag", day, 2, "success", t + dt.timedelta(minutes=5), t, 2, "users/2024-02-02/users.csv"),
            (3, "dag", day, 3, "success", t + dt.timedelta(hours=5), t, 1, "users/2024-02-02/users.csv"),
        ],
        EXPORT_RUNS,
    )
    users = spark.createDataFrame(
        [(run, dt.date(2024, 2, 2), f"n{run}{i}", "e@x", 20, "M", "L", "2024-01-01") for run in (1, 2, 3, 9) for i in range(2)],
        DAILY_USERS,
    )
    root = os.path.join(scratch, "tables")
    for run in (1, 3, 2, 9):
        users.where(F.col("run_id") == run).write.mode("append").parquet(os.path.join(root, "daily_users.parquet"))
        q = sj.start_daily_users_landing(sj.read_table_stream(spark, root, "daily_users"), f"{scratch}/land", f"{scratch}/ck")
        q.awaitTermination()
    got = sj.landed_daily_users(spark, f"{scratch}/land", runs).collect()
    assert_same_rows(got, ops.daily_export_latest(users, runs).collect())
    assert {r.run_id for r in got} == {3}
    late = runs.unionByName(runs.where("run_id = 3").withColumns({"run_id": F.lit(9).cast("long"), "dag_id": F.lit("late")}))
    assert {r.run_id for r in sj.landed_daily_users(spark, f"{scratch}/land", late).collect()} == {3, 9}
