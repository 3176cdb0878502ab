"""Declared schemas of every table the library reads or writes.

Reading with a declared schema (never inference) keeps column order and types
stable, lets Parquet prune columns, and avoids a pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER_RECORDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("cidade", T.StringType()),
        T.StructField("salario", T.DoubleType()),
        T.StructField("data_cadastro", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The record shape the user API serves (one JSON object per user).
REGISTRATION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("cidade", T.StringType()),
        T.StructField("salario", T.DoubleType()),
        T.StructField("data_cadastro", T.StringType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("n_requested", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

EXPORT_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("rows_written", T.IntegerType()),
        T.StructField("output_path", T.StringType()),
    ]
)

DAILY_USERS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("export_date", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("registration_date", T.StringType()),
    ]
)

# One generated or exported daily user, as the daily CSV files hold it.
DAILY_USER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("registration_date", T.DateType()),
    ]
)

# Columns appended by enrichment, in order.
ENRICHED_COLUMNS = T.StructType(
    [
        T.StructField("estado", T.StringType()),
        T.StructField("faixa_salario", T.StringType()),
        T.StructField("ano_cadastro", T.IntegerType()),
        T.StructField("mes_cadastro", T.IntegerType()),
        T.StructField("dia_cadastro", T.IntegerType()),
        T.StructField("idade_empresa_dias", T.IntegerType()),
    ]
)


def silver_schema(raw: T.StructType) -> T.StructType:
    """The silver shape of ``raw``: ``data_cadastro`` as a timestamp, then the
    enrichment columns."""
    fields = [
        T.StructField(f.name, T.TimestampType()) if f.name == "data_cadastro" else f
        for f in raw.fields
    ]
    return T.StructType(fields + list(ENRICHED_COLUMNS.fields))


SILVER = silver_schema(USER_RECORDS)

# Silver rows built from API responses keep the response key instead of the batch.
RESPONSE_ROWS = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("item", T.IntegerType())]
    + list(REGISTRATION.fields)
)
RESPONSE_SILVER = silver_schema(RESPONSE_ROWS)

# Rows of the kept daily export, with the export task and day they belong to.
DAILY_EXPORT = T.StructType(
    [
        T.StructField("dag_id", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("export_date", T.DateType()),
    ]
    + list(DAILY_USER.fields)
)

TABLES = {
    "user_records": USER_RECORDS,
    "api_responses": API_RESPONSES,
    "export_runs": EXPORT_RUNS,
    "daily_users": DAILY_USERS,
}
