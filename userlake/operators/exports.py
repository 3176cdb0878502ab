"""Reconciliation of the daily user export: which try of each task and day
is kept, what is missing, and which exported rows belong to no kept try.

``export_runs`` has one row per try and is small next to ``daily_users``.
Where only counts are needed, ``daily_users`` is first reduced to one row per
``run_id`` (a partial aggregate in every task) and only then joined, so the
join never moves user rows. Join strategies are left to Spark: adaptive
execution broadcasts a side when its measured size is under the broadcast
threshold and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.functions import iso_date, utc_date
from userlake.functions.text import address_key

SUCCESS = "success"
FAILED = "failed"


def chosen_tries(runs: DataFrame) -> DataFrame:
    """Per (``dag_id``, ``run_date``) with a success: the successful try with
    the latest ``started_at``, then the largest ``run_id``."""
    return (
        runs.where(F.col("state") == SUCCESS)
        .groupBy("dag_id", "run_date")
        .agg(F.max(F.struct("started_at", "run_id", "rows_written")).alias("_t"))
        .select(
            "dag_id",
            "run_date",
            F.col("_t.run_id").alias("run_id"),
            F.col("_t.rows_written").alias("rows_written"),
        )
    )


def rows_per_run(users: DataFrame) -> DataFrame:
    """Exported rows per ``run_id``."""
    return users.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))


def daily_export_latest(users: DataFrame, runs: DataFrame) -> DataFrame:
    """Exported rows of each task and day's chosen try, with ``dag_id`` and
    ``run_date``; ``registration_date`` read as a date."""
    chosen = chosen_tries(runs).select("run_id", "dag_id", "run_date")
    return users.join(chosen, "run_id", "inner").select(
        "dag_id",
        "run_date",
        "run_id",
        "export_date",
        "name",
        "email",
        "age",
        "gender",
        "location",
        iso_date("registration_date").alias("registration_date"),
    )


def export_run_gaps(runs: DataFrame) -> DataFrame:
    """Days between a task's first and last ``run_date`` without a successful
    try: ``tries`` that day (0 if none) and the state of its latest try."""
    per_day = runs.groupBy("dag_id", "run_date").agg(
        F.count(F.lit(1)).alias("tries"),
        F.max((F.col("state") == SUCCESS).cast("int")).alias("ok"),
        F.max(F.struct("started_at", "run_id", "state")).alias("_last"),
    )
    calendar = (
        runs.groupBy("dag_id")
        .agg(F.min("run_date").alias("a"), F.max("run_date").alias("b"))
        .select("dag_id", F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 DAY"))).alias("run_date"))
    )
    return (
        calendar.join(per_day, ["dag_id", "run_date"], "left")
        .where(F.coalesce(F.col("ok"), F.lit(0)) == 0)
        .select(
            "dag_id",
            "run_date",
            F.coalesce(F.col("tries"), F.lit(0)).cast("bigint").alias("tries"),
            F.col("_last.state").alias("last_state"),
        )
        .orderBy("dag_id", "run_date")
    )


def export_health(runs: DataFrame, users: DataFrame) -> DataFrame:
    """Per task: days run, days with a success, failed tries, days with two or
    more successes and rows kept in chosen tries."""
    per_day = runs.groupBy("dag_id", "run_date").agg(
        F.count(F.when(F.col("state") == SUCCESS, F.lit(1))).alias("ok"),
        F.count(F.when(F.col("state") == FAILED, F.lit(1))).alias("failed"),
    )
    per_dag = per_day.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("ok") > 0, F.lit(1))).alias("successful_days"),
        F.sum("failed").alias("failed_tries"),
        F.count(F.when(F.col("ok") >= 2, F.lit(1))).alias("rerun_days"),
    )
    kept = (
        chosen_tries(runs)
        .join(rows_per_run(users), "run_id", "inner")
        .groupBy("dag_id")
        .agg(F.sum("rows").alias("rows_kept"))
    )
    return per_dag.join(kept, "dag_id", "left").select(
        "dag_id",
        F.col("days").cast("bigint"),
        F.col("successful_days").cast("bigint"),
        F.col("failed_tries").cast("bigint"),
        F.col("rerun_days").cast("bigint"),
        F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
    ).orderBy("dag_id")


def daily_user_demographics(users: DataFrame, runs: DataFrame) -> DataFrame:
    """Per ``run_date`` over all tasks' kept rows: users, mean age and the
    number of ``M`` and ``F`` rows. Users are summed per run before the join."""
    per_run = users.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("age").alias("age_sum"),
        F.count("age").alias("age_n"),
        F.count(F.when(F.col("gender") == "M", F.lit(1))).alias("male"),
        F.count(F.when(F.col("gender") == "F", F.lit(1))).alias("female"),
    )
    return (
        chosen_tries(runs)
        .join(per_run, "run_id", "inner")
        .groupBy("run_date")
        .agg(
            F.sum("users").alias("users"),
            (F.sum("age_sum") / F.sum("age_n")).alias("avg_age"),
            F.sum("male").cast("bigint").alias("male"),
            F.sum("female").cast("bigint").alias("female"),
        )
        .orderBy("run_date")
    )


def export_orphan_rows(users: DataFrame, runs: DataFrame) -> DataFrame:
    """Per exported ``run_id`` that is not a chosen try: its state (NULL when
    the run is unknown) and its number of rows."""
    chosen = chosen_tries(runs).select("run_id")
    return (
        rows_per_run(users)
        .join(chosen, "run_id", "left_anti")
        .join(runs.select("run_id", "state"), "run_id", "left")
        .select("run_id", "state", "rows")
        .orderBy("run_id")
    )


def export_count_mismatches(runs: DataFrame, users: DataFrame) -> DataFrame:
    """Chosen tries whose reported ``rows_written`` differs from the rows found
    (a NULL report counts as different)."""
    found = rows_per_run(users).withColumnRenamed("rows", "rows_found")
    return (
        chosen_tries(runs)
        .join(found, "run_id", "left")
        .withColumn("rows_found", F.coalesce("rows_found", F.lit(0)).cast("bigint"))
        .where(
            F.col("rows_written").isNull()
            | (F.col("rows_written").cast("bigint") != F.col("rows_found"))
        )
        .select("dag_id", "run_date", "run_id", "rows_written", "rows_found")
        .orderBy("run_id")
    )


def export_key_date_drift(runs: DataFrame) -> DataFrame:
    """Successful tries whose output folder date is not the day after their
    ``run_date``, or that carry no date at all."""
    folder = iso_date(F.regexp_extract("output_path", r"(\d{4}-\d{2}-\d{2})", 1))
    return (
        runs.where((F.col("state") == SUCCESS) & F.col("output_path").isNotNull())
        .select("run_id", "dag_id", "run_date", "started_at", folder.alias("folder_date"))
        .where(
            F.col("folder_date").isNull()
            | (F.col("folder_date") != F.date_add("run_date", 1))
        )
        .orderBy("run_id")
    )


def export_location_stats(users: DataFrame, runs: DataFrame) -> DataFrame:
    """Per location over the kept export rows of all tasks: rows and mean
    age. Rows are reduced per (run, location) before the join with the chosen
    tries."""
    per_run = users.groupBy("run_id", "location").agg(
        F.count(F.lit(1)).alias("users"), F.sum("age").alias("age_sum"), F.count("age").alias("age_n")
    )
    return (
        chosen_tries(runs)
        .select("run_id")
        .join(per_run, "run_id", "inner")
        .groupBy("location")
        .agg(
            F.sum("users").alias("users"),
            (F.sum("age_sum") / F.sum("age_n")).alias("avg_age"),
        )
        .orderBy("location")
    )


def feed_reconciliation(records: DataFrame, users: DataFrame, runs: DataFrame) -> DataFrame:
    """Per e-mail address in the registrations or the kept exports: its distinct
    ``user_ids``, its rows in either feed (``registrations``, ``exports``) and the dates
    it was first and last seen. Blank addresses are ignored.

    Both feeds are counted in one aggregation, first per address and id, so an
    address with many rows is reduced in every task and nothing is joined."""
    registered = records.select(
        address_key("email").alias("address"), "id", F.lit(1).alias("r"), F.lit(0).alias("e"), utc_date("fetched_at").alias("day")
    )
    exported = daily_export_latest(users, runs).select(
        address_key("email").alias("address"), F.lit(None).cast("bigint").alias("id"), F.lit(0).alias("r"), F.lit(1).alias("e"),
        F.col("export_date").alias("day"),
    )
    per_id = (
        registered.unionByName(exported)
        .where(F.col("address").isNotNull())
        .groupBy("address", "id")
        .agg(F.sum("r").alias("r"), F.sum("e").alias("e"), F.min("day").alias("first"), F.max("day").alias("last"))
    )
    return per_id.groupBy("address").agg(
        F.count("id").alias("user_ids"),
        F.sum("r").alias("registrations"),
        F.sum("e").alias("exports"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
