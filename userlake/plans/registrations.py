"""Reports over the raw registration records of a table folder.

Each function takes a session and the folder holding ``user_records.parquet``
and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from userlake import operators as ops
from userlake.sources.tables import user_records


def _records(spark: SparkSession, root: str) -> DataFrame:
    return user_records(spark, root)


def run_user_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_count(_records(spark, root))


def run_salary_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ops.salary_kpis(_records(spark, root))


def run_salary_kpis_formatted(spark: SparkSession, root: str) -> DataFrame:
    return ops.salary_kpis_formatted(_records(spark, root))


def run_salary_histogram_nice(spark: SparkSession, root: str) -> DataFrame:
    return ops.salary_histogram(_records(spark, root), 20, mode="nice")


def run_salary_histogram_equal(spark: SparkSession, root: str) -> DataFrame:
    return ops.salary_histogram(_records(spark, root), 20, mode="equal")


def run_top_cities(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_cities(_records(spark, root), 10)


def run_monthly_registrations(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_registrations(_records(spark, root))


def run_city_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.city_stats(_records(spark, root))


def run_salary_band_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.salary_band_counts(_records(spark, root))


def run_dashboard_filter_figures(spark: SparkSession, root: str) -> DataFrame:
    return ops.dashboard_filter_figures(_records(spark, root))


def run_state_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.state_stats(_records(spark, root))


def run_enrich_registrations(spark: SparkSession, root: str) -> DataFrame:
    return ops.enrich_registrations(_records(spark, root))


def run_registration_details(spark: SparkSession, root: str) -> DataFrame:
    return ops.registration_details(_records(spark, root))


def run_monthly_band_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_band_counts(_records(spark, root))


def run_daily_registrations(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_registrations(_records(spark, root))


def run_tenure_by_band(spark: SparkSession, root: str) -> DataFrame:
    return ops.tenure_by_band(_records(spark, root))


def run_top_cities_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_cities_by_month(_records(spark, root), 3)


def run_monthly_salary_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_salary_trend(_records(spark, root))


def run_latest_city_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_city_stats(_records(spark, root))


def run_approx_salary_deciles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_salary_deciles(_records(spark, root))


def run_approx_city_salary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_city_salary_quantiles(_records(spark, root))


def run_approx_distinct_emails(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_emails(_records(spark, root))


def run_approx_distinct_emails_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_emails_by_month(_records(spark, root))


def run_approx_top_cities(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_top_cities(_records(spark, root))


def run_duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_record_report(_records(spark, root))


def run_changed_records(spark: SparkSession, root: str) -> DataFrame:
    return ops.changed_records(_records(spark, root))


def run_batch_load_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.batch_load_summary(_records(spark, root))


def run_shared_emails(spark: SparkSession, root: str) -> DataFrame:
    return ops.shared_emails(_records(spark, root))


def run_malformed_registration_times(spark: SparkSession, root: str) -> DataFrame:
    return ops.malformed_registration_times(_records(spark, root))


def run_future_registrations(spark: SparkSession, root: str) -> DataFrame:
    return ops.future_registrations(_records(spark, root))


def run_cities_without_state(spark: SparkSession, root: str) -> DataFrame:
    return ops.cities_without_state(_records(spark, root))


def run_state_band_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.state_band_counts(_records(spark, root))


def run_registration_lag_days(spark: SparkSession, root: str) -> DataFrame:
    return ops.registration_lag_days(_records(spark, root))


def run_monthly_state_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_state_counts(_records(spark, root))


def run_batch_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.batch_lag_percentiles(_records(spark, root))


def run_email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.email_domain_counts(_records(spark, root))


def run_repeat_delivery_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ops.repeat_delivery_rate_by_day(_records(spark, root))


def run_city_text_variants(spark: SparkSession, root: str) -> DataFrame:
    return ops.city_text_variants(_records(spark, root))


def run_city_clean_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.city_clean_stats(_records(spark, root))


def run_user_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_history(_records(spark, root))


def run_linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return ops.linked_accounts(_records(spark, root))


def run_repeat_signups(spark: SparkSession, root: str) -> DataFrame:
    return ops.repeat_signups(_records(spark, root))


def run_masked_registrations(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Without a ``secret`` a new one is drawn, and no later copy fits this one."""
    return ops.mask_registrations(_records(spark, root), secret or secrets.token_hex(32))
