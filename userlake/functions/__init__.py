"""Column expressions used throughout the library. All are built from Spark
built-ins, so they run in the JVM under whole-stage code generation."""

from userlake.functions.salary import (
    BAND_BOUNDS,
    BAND_LABELS,
    format_currency,
    salary_band,
    usable_salary,
)
from userlake.functions.text import (
    city_key,
    email_key,
    extract_state,
    normalize_email,
    normalize_name,
)
from userlake.functions.times import (
    TIME_TEXT_PATTERN,
    canonical_time_text,
    is_malformed_time,
    iso_date,
    parse_registration_time,
    registration_date_parts,
    registration_month,
    tenure_days,
    utc_date,
    whole_days_between,
)

__all__ = [
    "BAND_BOUNDS",
    "BAND_LABELS",
    "TIME_TEXT_PATTERN",
    "canonical_time_text",
    "city_key",
    "email_key",
    "extract_state",
    "format_currency",
    "is_malformed_time",
    "iso_date",
    "normalize_email",
    "normalize_name",
    "parse_registration_time",
    "registration_date_parts",
    "registration_month",
    "salary_band",
    "tenure_days",
    "usable_salary",
    "utc_date",
    "whole_days_between",
]
