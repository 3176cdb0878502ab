"""Writers: CSV files, stage tables and catalog registration."""

from userlake.sinks.catalog import ensure_database, read_registered, register_table
from userlake.sinks.csv import csv_reader, csv_writer, read_csv, write_csv
from userlake.sinks.stage import append_stage, reads_from, stage_path, write_stage

__all__ = [
    "append_stage",
    "csv_reader",
    "csv_writer",
    "ensure_database",
    "read_csv",
    "read_registered",
    "reads_from",
    "register_table",
    "stage_path",
    "write_csv",
    "write_stage",
]
