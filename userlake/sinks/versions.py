"""Tables that change from one whole version to the next.

Each version is a folder of its own, written beside the others. The catalog table lies in
one of them, and changing its location is a single step of the catalog: readers see the
old version in full or the new one in full. Old versions stay, each one names the version it
replaced, and a run that stops halfway leaves a folder that nobody reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from userlake.sinks.catalog import change_location, register_table, registered_location


def new_version(root: str) -> str:
    """The unused folder of a new version under ``root``."""
    return f"{root.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"


def table_folder(version: str) -> str:
    """Where a version keeps the rows of its table; other data may lie beside them."""
    return f"{version}/table"


def current_version(spark: SparkSession, database: str, table: str) -> str | None:
    """The folder of the version that readers see; None before the first one."""
    location = registered_location(spark, database, table)
    return location and location.rstrip("/").removesuffix("/table")


def publish_version(spark: SparkSession, database: str, table: str, version: str) -> None:
    """Shows readers of ``database.table`` the complete ``version``."""
    before = current_version(spark, database, table)
    spark.createDataFrame([(before,)], "version string").coalesce(1).write.parquet(f"{version}/replaced")
    if before:
        change_location(spark, database, table, table_folder(version))
    else:
        register_table(spark, database, table_folder(version), table)


def restore_previous_version(spark: SparkSession, database: str, table: str) -> str:
    """Shows readers the version before the current one again, and returns its folder.
    A second call goes back one more. Fails, and changes nothing, where there is none."""
    version = current_version(spark, database, table)
    before = version and spark.read.parquet(f"{version}/replaced").first()["version"]
    if not before:
        raise LookupError(f"{database}.{table} has no earlier version")
    change_location(spark, database, table, table_folder(before))
    return before
