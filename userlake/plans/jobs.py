"""End-to-end batch jobs: silver loads, catalog registration, CSV exports and
the daily user export.

Every job takes the folder of input tables and, where it writes, an output
location; without one it takes a fresh folder under the session's shared
``spark.checkpoint.dir``. Each job returns what it stored, read back, so a
caller sees exactly what a downstream reader would.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from userlake import operators as ops
from userlake.operators.enrich import DEFAULT_AS_OF
from userlake.operators.latest import latest_per_id, null_id_rows
from userlake.operators.responses import QUARANTINED
from userlake.schemas import DAILY_EXPORT, DAILY_USER, SILVER
from userlake.settle import settle
from userlake.sinks.catalog import register_table, registered_location
from userlake.sinks.csv import csv_reader, csv_writer
from userlake.sinks.stage import append_stage, replace_stage, same_path, stage_path, write_stage
from userlake.sinks.versions import current_version, new_version, publish_version, table_folder
from userlake.sources.generate import daily_user_pools, generate_export_days
from userlake.sources.tables import api_responses, daily_users, export_runs, user_records
from userlake.storage import fresh_path, partition_values, path_exists

log = logging.getLogger(__name__)


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else fresh_path(spark, name)


# ------------------------------------------------------------------ silver


def load_silver(df: DataFrame, location: str, *, as_of=DEFAULT_AS_OF, format: str = "parquet") -> int:
    """Enriches raw rows and replaces the whole silver table at ``location``.
    Returns the number of rows written, measured during the write."""
    rows = write_stage(ops.enrich_registrations(df, as_of=as_of), location, format=format)
    log.info("silver at %s replaced with %d rows", location, rows)
    return rows


def run_etl(
    source: DataFrame, root: str, *, as_of=DEFAULT_AS_OF, stage: str = "silver", format: str = "parquet"
) -> int:
    """Enriches ``source`` (raw registration rows from any reader: the table,
    payload files, parsed responses or a generator) and replaces
    ``<root>/<stage>``. Returns the rows written; errors propagate."""
    return load_silver(source, stage_path(root, stage), as_of=as_of, format=format)


def registration_etl(
    spark: SparkSession, root: str, out: str | None = None, *, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Reads ``user_records`` with its declared schema, enriches it and
    replaces the silver table at ``out``; returns silver read back."""
    location = _out(spark, out, "silver")
    load_silver(user_records(spark, root), location, as_of=as_of)
    return spark.read.schema(SILVER).parquet(location)


def response_etl(
    spark: SparkSession, root: str, out: str | None = None, *, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Parses good API responses into enriched silver rows at
    ``<out>/silver`` and writes the bad ones, with their reason, to
    ``<out>/quarantine``. Returns silver read back. Each body is parsed once: the
    rows of both tables are written to the shared checkpoint folder first."""
    base = _out(spark, out, "responses")
    parsed = settle(ops.users_and_faults(api_responses(spark, root)), "parsed-responses")
    users = parsed.where("reason IS NULL").drop("status", "n_requested", "reason")
    rows = write_stage(ops.enrich_registrations(users, as_of=as_of), f"{base}/silver")
    bad = write_stage(parsed.where("reason IS NOT NULL").select(*QUARANTINED), f"{base}/quarantine")
    log.info("response silver: %d rows; quarantined responses: %d", rows, bad)
    return spark.read.parquet(f"{base}/silver")


def silver_catalog_registration(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    *,
    database: str = "userlake",
    table: str = "users_silver",
) -> DataFrame:
    """Loads silver, registers it as ``<database>.<table>`` over its files
    (creating the database when missing, keeping an existing table) and
    reads it back through the catalog. Where the table exists, silver is
    replaced at its location; an ``out`` elsewhere is an error."""
    registered = registered_location(spark, database, table)
    if registered and out and not same_path(registered, out):
        raise ValueError(f"{database}.{table} is registered at {registered}, not {out}")
    location = registered or _out(spark, out, "silver")
    load_silver(user_records(spark, root), location)
    qualified = register_table(spark, database, location, table)
    return spark.table(qualified)


def publish_checked_silver(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    *,
    database: str = "userlake",
    table: str = "checked_silver",
    as_of=DEFAULT_AS_OF,
) -> int:
    """Publishes the enriched sound rows of ``records`` as the new version of
    ``database.table``, and keeps the others, with their faults, in ``quarantine`` beside it.

    Readers see the earlier version until the new one is complete. A run that fails or
    finds no sound row leaves it as it is. ``restore_previous_version`` brings it back.
    Returns the number of rows published."""
    version = new_version(root)
    bad = write_stage(ops.faulty_records(records), f"{version}/quarantine")
    rows = write_stage(ops.enrich_registrations(ops.sound_records(records), as_of=as_of), table_folder(version))
    if rows:
        publish_version(spark, database, table, version)
    log.info("%s.%s: %d sound rows, %d in quarantine%s", database, table, rows, bad, "" if rows else "; nothing published")
    return rows


def silver_checked_publish(
    spark: SparkSession, root: str, out: str | None = None, *, database: str = "userlake", table: str = "checked_silver"
) -> DataFrame:
    """Checks and publishes all of ``user_records``; returns silver as readers see it."""
    publish_checked_silver(spark, user_records(spark, root), _out(spark, out, "checked-silver"), database=database, table=table)
    if current_version(spark, database, table) is None:
        return spark.createDataFrame([], SILVER)
    return spark.table(f"`{database}`.`{table}`")


def merge_into_silver(
    spark: SparkSession, location: str, batch: DataFrame, *, as_of=DEFAULT_AS_OF
) -> int:
    """Merges raw rows into the silver table at ``location`` by ``id``.

    A stored version is replaced only by a row with a later ``fetched_at``
    (then a larger ``batch_id``), so the result does not depend on the order
    batches arrive in and merging the same rows again changes nothing. Rows
    with a NULL id are not merged (see :func:`silver_upsert_latest`). The
    merged table is written once, beside the old one, and then takes its place.
    """
    incoming = ops.enrich_registrations(batch.where(F.col("id").isNotNull()), as_of=as_of)
    if not path_exists(spark, location):
        return write_stage(latest_per_id(incoming), location)
    stored = spark.read.schema(SILVER).parquet(location)
    return replace_stage(latest_per_id(stored.unionByName(incoming)), location)


def silver_upsert_latest(
    spark: SparkSession, root: str, out: str | None = None, *, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Keeps one row per user id, its latest delivered version, enriched, in
    ``<out>/silver``; rows with a NULL id go to ``<out>/quarantine``."""
    base = _out(spark, out, "upsert")
    records = user_records(spark, root)
    write_stage(null_id_rows(records), f"{base}/quarantine")
    merge_into_silver(spark, f"{base}/silver", records, as_of=as_of)
    return spark.read.schema(SILVER).parquet(f"{base}/silver")


def append_new_batches(
    spark: SparkSession, records: DataFrame, location: str, *, as_of=DEFAULT_AS_OF
) -> int:
    """Appends the enriched rows of every ``batch_id`` not yet loaded.

    The ledger ``<location>.batches`` names the loaded batches. A batch enters it
    after its rows are committed, so it is loaded whole or not at all: rows that
    a stopped run left of an unrecorded batch are replaced together with it. A late
    batch with an old ``fetched_at`` is handled like any other. Returns the rows
    written (0 when nothing is new, and nothing is written then).
    """
    ledger = f"{location.rstrip('/')}.batches"
    new, stored = records, None
    if path_exists(spark, location):
        stored = spark.read.schema(SILVER).parquet(location)
    if path_exists(spark, ledger):
        new = records.join(spark.read.parquet(ledger), "batch_id", "left_anti").select(*records.columns)
    batches = new.select("batch_id").distinct()
    path = fresh_path(spark, "new-batches")
    batches.write.parquet(path)
    batches = spark.read.schema("batch_id bigint").parquet(path)
    if batches.isEmpty():
        return 0
    enriched = ops.enrich_registrations(new, as_of=as_of)
    if stored is not None and not stored.join(batches, "batch_id", "left_semi").isEmpty():
        whole = stored.join(batches, "batch_id", "left_anti").select(*SILVER.fieldNames())
        rows = replace_stage(whole.unionByName(enriched), location)
    else:
        rows = append_stage(enriched, location)
    batches.write.mode("append").parquet(ledger)
    return rows


def silver_incremental_append(
    spark: SparkSession, root: str, out: str | None = None, *, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Scheduled load of new batches into ``out``; returns silver read back."""
    location = _out(spark, out, "silver")
    rows = append_new_batches(spark, user_records(spark, root), location, as_of=as_of)
    log.info("appended %d rows to %s", rows, location)
    return spark.read.schema(SILVER).parquet(location)


# ------------------------------------------------------------- CSV exports


def registrations_csv_export(
    spark: SparkSession, root: str, out: str | None = None, *, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Writes enriched registrations as CSV and reads them back with the
    silver schema."""
    location = _out(spark, out, "registrations-csv")
    csv_writer(ops.enrich_registrations(user_records(spark, root), as_of=as_of)).mode("overwrite").csv(location)
    return csv_reader(spark, SILVER).csv(location)


def write_daily_partitions(
    df: DataFrame, root: str, column: str = "run_date", *, known_nonempty: bool = False
) -> None:
    """Writes rows as CSV folders ``<root>/<column>=<value>``; only the days
    present in ``df`` are replaced (dynamic partition overwrite), other days
    stay as they are. An empty write is refused, since it would replace
    nothing and leave stale days looking current; callers that produce rows
    by construction pass ``known_nonempty`` to skip that check's extra job."""
    if not known_nonempty and df.isEmpty():
        raise ValueError("refusing an empty daily write")
    # Cluster rows by day so each day is written by few tasks (few files),
    # letting adaptive execution split a day that holds a large share of rows.
    (
        csv_writer(df.hint("rebalance", column))
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(column)
        .csv(root)
    )


def read_daily_partitions(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Reads ``<root>/run_date=*`` folders back with the columns of
    ``schema``; ``run_date`` comes from the folder names."""
    body = StructType([f for f in schema.fields if f.name != "run_date"])
    return csv_reader(spark, body).option("basePath", root).csv(root)


def daily_partition_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores the kept daily export rows as one CSV folder per ``run_date``
    and reads all folders back in the kept-rows schema."""
    location = _out(spark, out, "daily-export")
    kept = ops.daily_export_latest(daily_users(spark, root), export_runs(spark, root))
    write_daily_partitions(kept, location)
    back = read_daily_partitions(spark, location, DAILY_EXPORT)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in DAILY_EXPORT.fields])


def write_daily_partition(df: DataFrame, root: str, run_date) -> str:
    """Stores ``df`` as the CSV folder of ``run_date`` under ``root``,
    replacing only that day; returns the folder path."""
    day = _as_date(run_date)
    write_daily_partitions(df.withColumn("run_date", F.lit(day.isoformat()).cast("date")), root)
    return export_day_folder(root, day)


def export_day_folder(root: str, run_date: _dt.date) -> str:
    return f"{root.rstrip('/')}/run_date={run_date.isoformat()}"


def _as_date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def _finished_days(root: str) -> str:
    """The list of the days stored under ``root``, with their row counts."""
    return f"{root.rstrip('/')}.days"


def _store_export_days(spark: SparkSession, rows: DataFrame, root: str, days: list[_dt.date], n: int) -> None:
    """Writes the folders of ``days`` and then notes that they are finished."""
    write_daily_partitions(rows, root, known_nonempty=True)
    finished = spark.createDataFrame([(d, n) for d in days], "run_date date, rows long")
    finished.coalesce(1).write.mode("append").parquet(_finished_days(root))


def run_daily_export(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    run_date,
    n: int = 100,
    *,
    seed: int | str = 42,
) -> str:
    """Makes ``n`` users for ``run_date`` and stores them as that day's CSV
    folder under ``root``, replacing an earlier copy of the day only.
    Returns the folder path."""
    day = _as_date(run_date)
    _store_export_days(spark, generate_export_days(spark, source, [day], n, seed=seed), root, [day], n)
    return export_day_folder(root, day)


def daily_user_export(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    *,
    run_date="2025-01-01",
    n: int = 100,
    seed: int | str = 42,
) -> DataFrame:
    """One day's export drawn from ``daily_users``; returns the day's folder
    read back."""
    location = _out(spark, out, "daily-users")
    folder = run_daily_export(spark, daily_users(spark, root), location, run_date, n, seed=seed)
    return csv_reader(spark, DAILY_USER).csv(folder)


def backfill_daily_exports(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    first,
    last,
    n: int = 100,
    *,
    seed: int | str = 42,
    chunk_days: int = 92,
) -> list[_dt.date]:
    """Runs the daily export for every day from ``first`` to ``last`` that isn't
    finished yet, ``chunk_days`` days per write job.

    A day enters the list ``<root>.days``, with its number of rows, after its folder is
    committed. A restart makes the days that aren't listed or whose folder is gone. So
    a day that a stopped run left half-written is replaced as a whole. Because rows
    depend only on the seed and the day, a day made twice is identical. Returns the days
    written by this call.
    """
    a, b = _as_date(first), _as_date(last)
    if b < a:
        raise ValueError("last must not be before first")
    done = set()
    if path_exists(spark, _finished_days(root)):
        in_range = spark.read.parquet(_finished_days(root)).where(F.col("run_date").between(F.lit(a), F.lit(b)))
        listed = {r["run_date"].isoformat() for r in in_range.select("run_date").distinct().collect()}
        done = listed & set(partition_values(spark, root, "run_date"))
    todo = [a + _dt.timedelta(days=i) for i in range((b - a).days + 1)]
    todo = [d for d in todo if d.isoformat() not in done]
    if not todo:
        return []
    pools = daily_user_pools(source)
    for i in range(0, len(todo), chunk_days):
        chunk = todo[i : i + chunk_days]
        _store_export_days(spark, generate_export_days(spark, source, chunk, n, seed=seed, pools=pools), root, chunk, n)
    return todo


def daily_export_backfill(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    *,
    first="2024-01-01",
    last="2024-12-31",
    n: int = 100,
    seed: int | str = 42,
) -> DataFrame:
    """Backfills the export over a date range and returns, per day of the
    range, the number of rows stored in its folder."""
    location = _out(spark, out, "daily-backfill")
    backfill_daily_exports(spark, daily_users(spark, root), location, first, last, n, seed=seed)
    schema = StructType(list(DAILY_USER.fields) + [StructField("run_date", DateType())])
    back = read_daily_partitions(spark, location, schema)
    a, b = _as_date(first).isoformat(), _as_date(last).isoformat()
    return (
        back.where(F.col("run_date").between(F.lit(a).cast("date"), F.lit(b).cast("date")))
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("run_date")
    )
