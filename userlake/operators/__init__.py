"""DataFrame -> DataFrame transformations and reports."""

from userlake.operators.accounts import linked_accounts
from userlake.operators.checks import faulty_records, sound_records
from userlake.operators.dashboard import (
    city_counts,
    city_stats,
    monthly_registrations,
    salary_band_counts,
    salary_histogram,
    salary_kpis,
    salary_kpis_formatted,
    state_band_counts,
    state_stats,
    top_cities,
    user_count,
)
from userlake.operators.enrich import enrich_registrations, registration_details
from userlake.operators.exports import (
    chosen_tries,
    daily_export_latest,
    daily_user_demographics,
    export_count_mismatches,
    export_health,
    export_key_date_drift,
    export_location_stats,
    export_orphan_rows,
    export_run_gaps,
    feed_reconciliation,
)
from userlake.operators.filters import dashboard_filter_figures
from userlake.operators.history import user_history
from userlake.operators.latest import latest_city_stats, latest_per_id
from userlake.operators.masking import mask_registrations
from userlake.operators.matching import exported_user_states, repeat_signups
from userlake.operators.quality import (
    batch_lag_percentiles,
    batch_load_summary,
    changed_records,
    cities_without_state,
    city_clean_stats,
    city_text_variants,
    duplicate_record_report,
    email_domain_counts,
    future_registrations,
    malformed_registration_times,
    registration_lag_days,
    repeat_delivery_rate_by_day,
    shared_emails,
)
from userlake.operators.sketches import (
    approx_city_salary_quantiles,
    approx_distinct_emails,
    approx_distinct_emails_by_month,
    approx_salary_deciles,
    approx_top_cities,
)
from userlake.operators.trends import (
    daily_registrations,
    monthly_band_counts,
    monthly_salary_trend,
    monthly_state_counts,
    tenure_by_band,
    top_cities_by_month,
)

__all__ = [name for name in dir() if not name.startswith("_")]
