"""Inputs: declared-schema table readers, payload files and generators."""

from userlake.sources.generate import generate_daily_users, generate_registrations
from userlake.sources.payloads import read_registration_files, read_registrations
from userlake.sources.tables import (
    api_responses,
    daily_users,
    export_runs,
    load_table,
    table_path,
    user_records,
)

__all__ = [
    "api_responses",
    "daily_users",
    "export_runs",
    "generate_daily_users",
    "generate_registrations",
    "load_table",
    "read_registration_files",
    "read_registrations",
    "table_path",
    "user_records",
]
