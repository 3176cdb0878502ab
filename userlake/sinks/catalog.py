"""Exposing stage files to SQL as catalog tables, without copying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, name: str) -> None:
    """Creates the database unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}")


def register_table(
    spark: SparkSession,
    database: str,
    location: str,
    table: str = "users_silver",
    *,
    format: str = "parquet",
) -> str:
    """Registers an external table over the files at ``location``.

    An existing table of that name is kept as it is. The table is refreshed,
    so reads see files replaced since it was registered. Dropping the table
    later leaves the files in place. Returns the qualified name.
    """
    ensure_database(spark, database)
    qualified = f"{_quote(database)}.{_quote(table)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} USING {format} LOCATION {_literal(location)}"
    )
    spark.sql(f"REFRESH TABLE {qualified}")
    return qualified


def change_location(spark: SparkSession, database: str, table: str, location: str) -> None:
    """Points a registered table to other files of the same columns, in one step."""
    qualified = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_literal(location)}")
    spark.sql(f"REFRESH TABLE {qualified}")


def read_registered(spark: SparkSession, qualified: str) -> DataFrame:
    return spark.table(qualified)


def registered_location(spark: SparkSession, database: str, table: str) -> str | None:
    """Where the files of a registered table lie; None without such a table."""
    qualified = f"{_quote(database)}.{_quote(table)}"
    if not spark.catalog.tableExists(qualified):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").collect()
    return rows[0].data_type
