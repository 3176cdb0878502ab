"""Reports over the daily export task: ``export_runs`` and ``daily_users``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from userlake import operators as ops
from userlake.sources.tables import daily_users, export_runs, user_records


def run_daily_export_latest(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_export_latest(daily_users(spark, root), export_runs(spark, root))


def run_export_run_gaps(spark: SparkSession, root: str) -> DataFrame:
    return ops.export_run_gaps(export_runs(spark, root))


def run_export_health(spark: SparkSession, root: str) -> DataFrame:
    return ops.export_health(export_runs(spark, root), daily_users(spark, root))


def run_daily_user_demographics(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_user_demographics(daily_users(spark, root), export_runs(spark, root))


def run_export_orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.export_orphan_rows(daily_users(spark, root), export_runs(spark, root))


def run_export_count_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return ops.export_count_mismatches(export_runs(spark, root), daily_users(spark, root))


def run_export_key_date_drift(spark: SparkSession, root: str) -> DataFrame:
    return ops.export_key_date_drift(export_runs(spark, root))


def run_export_location_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.export_location_stats(daily_users(spark, root), export_runs(spark, root))


def run_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return ops.feed_reconciliation(user_records(spark, root), daily_users(spark, root), export_runs(spark, root))


def run_exported_user_states(spark: SparkSession, root: str) -> DataFrame:
    return ops.exported_user_states(user_records(spark, root), daily_users(spark, root), export_runs(spark, root))
