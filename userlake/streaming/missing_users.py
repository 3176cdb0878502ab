"""Users whom the API delivered but whose address never reached the registrations.

Both feeds are stored as they arrive, each by its own query: delivered users with their
address, and the distinct addresses of each micro-batch of registrations. Which users are
missing is decided when the result is read. So either side may arrive first, however much
later the other follows, and nothing is held in a state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from userlake.functions.text import address_key
from userlake.operators.responses import delivered_addresses
from userlake.storage import fresh_path, path_exists
from userlake.streaming.jobs import AVAILABLE_NOW, read_table_stream

_DELIVERED = "response_id long, item int, requested_at timestamp, email string, address string"


def start_missing_users(responses: DataFrame, records: DataFrame, base: str, *, trigger=AVAILABLE_NOW) -> list[StreamingQuery]:
    """Stores what :func:`missing_users` reads under ``base``. Each micro-batch is stored once: one
    that is repeated after a stop replaces its own addresses. Users without an address
    are left out."""

    def store_addresses(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{base}/registered/batch={batch_id}")

    delivered = delivered_addresses(responses).withColumn("address", address_key("email")).where("address IS NOT NULL")
    registered = records.select(address_key("email").alias("address")).where("address IS NOT NULL")
    return [
        delivered.writeStream.format("parquet")
        .option("path", f"{base}/delivered")
        .option("checkpointLocation", f"{base}/_checkpoint_delivered")
        .queryName("delivered_users")
        .trigger(**trigger)
        .start(),
        registered.writeStream.foreachBatch(store_addresses)
        .option("checkpointLocation", f"{base}/_checkpoint_registered")
        .queryName("registered_addresses")
        .trigger(**trigger)
        .start(),
    ]


def missing_users(spark: SparkSession, base: str) -> DataFrame:
    """Delivered users whose address hasn't been registered so far, one row per delivery:
    ``response_id``, ``item``, ``requested_at`` and ``email``. Letter case and surrounding white
    space of addresses make no difference."""

    def stored(name: str, schema: str) -> DataFrame:
        path = f"{base}/{name}"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    registered = stored("registered", "address string").select("address")
    return stored("delivered", _DELIVERED).join(registered, "address", "left_anti").drop("address")


def api_users_missing_in_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Takes in all that ``api_responses`` and ``user_records`` hold by now, and returns the users
    missing in the latter."""
    base = out.rstrip("/") if out else fresh_path(spark, "missing-users")
    for query in start_missing_users(read_table_stream(spark, root, "api_responses"), read_table_stream(spark, root, "user_records"), base):
        query.awaitTermination()
    return missing_users(spark, base)
