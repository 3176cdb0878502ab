"""Readers for the tables the library works on.

A table is a Parquet dataset (a file or a folder of files) named
``<root>/<name>.parquet``. Tables are always read with their declared schema:
no inference pass, stable column order, and Parquet column pruning and filter
pushdown stay available to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from userlake.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(
    spark: SparkSession, root: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Reads table ``name`` under ``root`` with its declared schema."""
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def user_records(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "user_records")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "api_responses")


def export_runs(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "export_runs")


def daily_users(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "daily_users")
