"""CSV quoting, daily partitions, stage replacement and catalog tables."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from userlake.plans.jobs import read_daily_partitions, write_daily_partitions
from userlake.sinks import read_csv, register_table, write_csv, write_stage

SCHEMA = "s string, x double, t timestamp"


def test_csv_quoting_matches_spreadsheet_rules(spark, scratch):
    t = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    rows = [('João, "Jr"', 1.5, t), (" a ", float("nan"), None), (None, None, None), ("", 2.0, t), ("two\nlines", 3.0, t)]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    path = write_csv(df, os.path.join(scratch, "out"))
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(path + "/*.csv"))
    assert text.startswith("s,x,t\n")
    assert '"João, ""Jr""",1.5,' in text
    assert "\n a ,NaN,\n" in text
    assert '"two\nlines"' in text
    back = read_csv(spark, path, spark.createDataFrame([], SCHEMA).schema).collect()
    got = {(r.s or "", r.t) for r in back}
    assert ("João, \"Jr\"", t) in got and (" a ", None) in got and ("two\nlines", t) in got
    assert sum(1 for r in back if r.s is None) == 2


def test_daily_partitions_replace_only_rewritten_days(spark, scratch):
    root = os.path.join(scratch, "days")
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)

    def rows(day, n):
        return spark.createDataFrame([(f"u{i}", day) for i in range(n)], "name string, run_date date")

    write_daily_partitions(rows(d1, 3), root)
    write_daily_partitions(rows(d2, 4), root)
    write_daily_partitions(rows(d2, 2), root)
    back = read_daily_partitions(spark, root, spark.createDataFrame([], "name string, run_date date").schema)
    counts = {r.run_date: r["count"] for r in back.groupBy("run_date").count().collect()}
    assert counts == {d1: 3, d2: 2}
    with pytest.raises(ValueError, match="empty"):
        write_daily_partitions(rows(d1, 0), root)
    assert back.where(F.col("run_date") == d1).count() == 3


def test_stage_refuses_to_overwrite_its_own_input(spark, scratch):
    loc = os.path.join(scratch, "silver")
    assert write_stage(spark.range(5), loc) == 5
    same = spark.read.parquet(loc)
    with pytest.raises(ValueError, match="refusing"):
        write_stage(same.withColumn("y", F.col("id") * 2), loc)
    assert spark.read.parquet(loc).count() == 5
    assert write_stage(spark.range(7), loc) == 7
    assert spark.read.parquet(loc).count() == 7


def test_catalog_registration_refresh_and_drop(spark, scratch):
    loc = os.path.join(scratch, "silver")
    write_stage(spark.range(5), loc)
    name = register_table(spark, "userlake_test_db", loc, "users_silver")
    assert register_table(spark, "userlake_test_db", loc, "users_silver") == name
    assert spark.table(name).count() == 5
    write_stage(spark.range(7), loc)
    register_table(spark, "userlake_test_db", loc, "users_silver")
    assert spark.table(name).count() == 7
    spark.sql(f"DROP TABLE {name}")
    assert spark.read.parquet(loc).count() == 7
