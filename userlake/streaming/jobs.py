"""Continuous versions of the silver loads and dashboard figures.

Every job reads its table as a file stream with the declared schema and
keeps its progress in a checkpoint folder, so a stop and restart resumes
where it left off.

* Row-by-row jobs (enrichment, response parsing, landing) write with the
  Parquet file sink, whose commit log makes each micro-batch visible exactly
  once: a batch replayed after a crash is not written twice.
* Aggregating jobs keep their groups in Spark's state store (one entry per
  city or month, or a single entry for the salary figures) and rewrite their
  small result table from the state at every micro-batch. The state is the
  source of truth: a rewrite interrupted by a crash is redone from the same
  state version on restart. No watermark is set, because late rows must
  still count; the state grows with the number of groups, not with the rows.
* The upsert by id is merged on read: each micro-batch stores only its own
  latest versions, as an idempotent per-batch partition, and reading takes
  the latest version per id across them.

The ``run_*``-style functions taking ``(spark, root)`` process everything
available (``availableNow``) and return the result table read back; the
``start_*`` functions take any trigger for a long-running deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from userlake import operators as ops
from userlake.functions import iso_date, registration_month
from userlake.operators.enrich import DEFAULT_AS_OF
from userlake.operators.exports import chosen_tries
from userlake.operators.latest import latest_per_id
from userlake.operators.responses import QUARANTINED
from userlake.schemas import DAILY_EXPORT, SILVER, TABLES
from userlake.sinks.stage import write_stage
from userlake.sources.tables import export_runs, table_path
from userlake.storage import fresh_path, is_directory

AVAILABLE_NOW = {"availableNow": True}


def read_table_stream(
    spark: SparkSession, root: str, name: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams table ``name`` under ``root``: new Parquet files of the table's
    folder, or the single file when the table is one file."""
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _append(df: DataFrame, path: str, checkpoint: str, trigger: dict, name: str, *parts: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .partitionBy(*parts)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
        .start()
    )


def _rewrite_each_batch(location: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(location)

    return write


def _complete(
    df: DataFrame, location: str, checkpoint: str, trigger: dict, name: str, transform=None
) -> StreamingQuery:
    return (
        df.writeStream.outputMode("complete")
        .foreachBatch(_rewrite_each_batch(location, transform))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
        .start()
    )


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()


def _paths(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else fresh_path(spark, name)


# ---------------------------------------------------------------- appends


def start_registration_stream_to_silver(
    source: DataFrame, silver: str, checkpoint: str, *, as_of=DEFAULT_AS_OF, trigger=AVAILABLE_NOW
) -> StreamingQuery:
    """Enriches arriving records and appends them to silver."""
    return _append(ops.enrich_registrations(source, as_of=as_of), silver, checkpoint, trigger, "silver_append")


def registration_stream_to_silver(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _paths(spark, out, "stream-silver")
    q = start_registration_stream_to_silver(
        read_table_stream(spark, root, "user_records"), f"{base}/silver", f"{base}/_checkpoint"
    )
    _finish(q)
    return spark.read.parquet(f"{base}/silver")


def start_response_stream_ingest(
    source: DataFrame, base: str, *, as_of=DEFAULT_AS_OF, trigger=AVAILABLE_NOW
) -> StreamingQuery:
    """Appends the parsed, enriched users of good responses and the bad responses, with
    their reason, to ``<base>/responses``. One query feeds both, so each body is parsed once
    and both parts of a micro-batch appear together. They lie in separate folders, which
    :func:`ingested_users` and :func:`ingested_quarantine` read."""
    rows = ops.enrich_registrations(ops.users_and_faults(source), as_of=as_of)
    part = F.when(F.col("reason").isNull(), "silver").otherwise("quarantine")
    return _append(rows.withColumn("part", part), f"{base}/responses", f"{base}/_checkpoint", trigger, "response_ingest", "part")


def ingested_users(spark: SparkSession, base: str) -> DataFrame:
    """The silver rows that the response stream has delivered so far."""
    return spark.read.parquet(f"{base}/responses").where("part = 'silver'").drop("status", "n_requested", "reason", "part")


def ingested_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The bad responses that the response stream has met so far."""
    return spark.read.parquet(f"{base}/responses").where("part = 'quarantine'").select(*QUARANTINED)


def response_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _paths(spark, out, "stream-responses")
    _finish(start_response_stream_ingest(read_table_stream(spark, root, "api_responses"), base))
    return ingested_users(spark, base)


def start_daily_users_landing(
    source: DataFrame, landing: str, checkpoint: str, *, trigger=AVAILABLE_NOW
) -> StreamingQuery:
    """Lands every arriving export row, whatever is known of its run by then.
    :func:`landed_daily_users` applies the choice of tries."""
    landed = source.withColumn("registration_date", iso_date("registration_date"))
    return _append(landed, landing, checkpoint, trigger, "daily_users_landing")


def landed_daily_users(spark: SparkSession, landing: str, runs: DataFrame) -> DataFrame:
    """The landed rows of each task and day's chosen try, as ``runs`` has it now:
    a run may be recorded, or superseded, after its rows have landed."""
    chosen = chosen_tries(runs).select("run_id", "dag_id", "run_date")
    return spark.read.parquet(landing).join(chosen, "run_id").select(*DAILY_EXPORT.fieldNames())


def daily_users_stream_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _paths(spark, out, "stream-landing")
    runs = export_runs(spark, root)
    q = start_daily_users_landing(
        read_table_stream(spark, root, "daily_users"), f"{base}/landing", f"{base}/_checkpoint"
    )
    _finish(q)
    return landed_daily_users(spark, f"{base}/landing", runs)


# ----------------------------------------------------------- aggregations


def start_city_counts(source: DataFrame, location: str, checkpoint: str, *, trigger=AVAILABLE_NOW) -> StreamingQuery:
    counts = source.where(F.col("cidade").isNotNull()).groupBy("cidade").agg(F.count(F.lit(1)).alias("count"))
    return _complete(counts, location, checkpoint, trigger, "city_counts")


def streaming_city_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _paths(spark, out, "stream-city-counts")
    _finish(start_city_counts(read_table_stream(spark, root, "user_records"), f"{base}/counts", f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/counts")


def start_monthly_registrations(
    source: DataFrame, location: str, checkpoint: str, *, trigger=AVAILABLE_NOW
) -> StreamingQuery:
    months = (
        source.select(registration_month("data_cadastro").alias("mes_cadastro"))
        .groupBy("mes_cadastro")
        .agg(F.count("mes_cadastro").alias("count"))
    )
    return _complete(
        months, location, checkpoint, trigger, "monthly_registrations",
        lambda batch: batch.where(F.col("count") > 0),
    )


def streaming_monthly_registrations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _paths(spark, out, "stream-months")
    _finish(
        start_monthly_registrations(read_table_stream(spark, root, "user_records"), f"{base}/months", f"{base}/_checkpoint")
    )
    return spark.read.parquet(f"{base}/months")


def start_salary_kpis(source: DataFrame, location: str, checkpoint: str, *, trigger=AVAILABLE_NOW) -> StreamingQuery:
    return _complete(ops.salary_kpis(source), location, checkpoint, trigger, "salary_kpis")


def streaming_salary_kpis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _paths(spark, out, "stream-kpis")
    _finish(start_salary_kpis(read_table_stream(spark, root, "user_records"), f"{base}/kpis", f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/kpis")


def start_silver_upsert(
    source: DataFrame, base: str, *, as_of=DEFAULT_AS_OF, trigger=AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Merges arriving records into ``<base>/silver`` by id (merge on read)
    and appends rows with a NULL id to ``<base>/quarantine``.

    Each micro-batch keeps, per id, its greatest version by (``fetched_at``,
    ``batch_id``), enriches it and stores it as the batch's own partition
    ``batch=<micro-batch id>``, replaced as a whole, so a replayed micro-batch
    rewrites the same rows and a write costs only the rows that arrived.
    :func:`read_upserted_silver` takes the greatest version per id across the
    partitions, so arrival order does not matter. No state store is needed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = ops.enrich_registrations(latest_per_id(batch), as_of=as_of)
        (
            rows.withColumn("batch", F.lit(batch_id))
            .write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .partitionBy("batch")
            .parquet(f"{base}/silver")
        )

    merged = (
        source.where(F.col("id").isNotNull())
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{base}/_checkpoint_silver")
        .queryName("silver_upsert")
        .trigger(**trigger)
        .start()
    )
    nulls = source.where(F.col("id").isNull())
    return [
        merged,
        _append(nulls, f"{base}/quarantine", f"{base}/_checkpoint_quarantine", trigger, "silver_upsert_nulls"),
    ]


def read_upserted_silver(spark: SparkSession, base: str) -> DataFrame:
    """Silver as written by :func:`start_silver_upsert`: one row per id, its
    latest version across all micro-batches (a partial aggregation, so a
    frequently updated id is reduced inside each task)."""
    stored = spark.read.schema(SILVER).parquet(f"{base}/silver")
    return latest_per_id(stored).select(*SILVER.fieldNames())


def compact_upserted_silver(spark: SparkSession, base: str, target: str) -> int:
    """Writes the merged view of ``<base>/silver`` to ``target`` as a plain
    silver table (one row per id), bounding the read cost of a long-running
    upsert; point readers at ``target`` and start new micro-batches against a
    fresh base. Returns the rows written; nothing is deleted."""
    return write_stage(read_upserted_silver(spark, base), target)


def streaming_silver_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = _paths(spark, out, "stream-upsert")
    _finish(*start_silver_upsert(read_table_stream(spark, root, "user_records"), base))
    return read_upserted_silver(spark, base)
