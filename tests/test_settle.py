"""Tables written between the steps of a job."""

from pathlib import Path

from pyspark.sql import functions as F

from userlake.settle import settle


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {p for folder in folders for p in Path(folder).rglob("shuffle_*.data")}


def test_leaves_no_shuffle_files_and_the_settings_as_they_were(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting = shuffle_files(spark), spark.conf.get(key, None)
    got = settle(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert sorted(r["count"] for r in got.collect()) == [142] * 1 + [143] * 6
    assert not shuffle_files(spark) - before and spark.conf.get(key, None) == setting
