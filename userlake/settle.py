"""Cutting lineage with tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from userlake.storage import fresh_path

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under ``spark.checkpoint.dir`` and reads it
    back. Later steps don't recompute it, and lost executors take nothing of
    it with them. The rows come back with no known partitioning, so that
    adaptive execution may split a hot key of a later join. Spark removes the shuffle
    files of the write when it has ended, as nothing reads them again."""
    spark = df.sparkSession
    path, before = fresh_path(spark, name), spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES)
        else:
            spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
