"""Dashboard figures that are stored, and brought up to date as batches land.

Each version of the table of figures has the sums behind them beside it: one row per
city, month and narrow salary bin. A run adds up the batches that aren't counted yet, merges
these sums with the stored ones and derives all figures anew from the result, which is small
however many records there are. Figures, sums, the list of counted batches and the rows of
the detail table become visible together, when the catalog turns to the new version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userlake.functions import registration_month, usable_salary
from userlake.operators.dashboard import nice_bin_width
from userlake.operators.enrich import registration_details
from userlake.settle import settle
from userlake.sinks.versions import current_version, new_version, publish_version, table_folder
from userlake.sources.tables import user_records
from userlake.storage import fresh_path

HISTOGRAM_BINS, TOP_CITIES = 20, 10
_SUMS = {
    "cities": "cidade string, rows long, ids long, total double, paid long, least double, largest double",
    "months": "mes_cadastro string, rows long",
    "salaries": "salario double, rows long",
}


def _city_sums(df: DataFrame) -> DataFrame:
    """What the figures need of each city, rows without a city included."""
    pay = usable_salary("salario")
    return df.groupBy("cidade").agg(
        F.count(F.lit(1)).alias("rows"), F.count("id").alias("ids"), F.sum(pay).alias("total"),
        F.count(pay).alias("paid"), F.min(pay).alias("least"), F.max(pay).alias("largest"),
    )


def _merge_cities(sums: DataFrame) -> DataFrame:
    added = [F.sum(c).alias(c) for c in ("rows", "ids", "total", "paid")]
    return sums.groupBy("cidade").agg(*added, F.min("least").alias("least"), F.max("largest").alias("largest"))


def _salary_range(cities: DataFrame) -> DataFrame:
    """One row: the least and largest salary and the width of the histogram's bins."""
    ends = cities.agg(F.min("least").alias("least"), F.max("largest").alias("largest"))
    width = F.when(F.col("largest") > F.col("least"), nice_bin_width(F.col("least"), F.col("largest"), HISTOGRAM_BINS))
    return ends.withColumn("width", width)


def _merge_salaries(salaries: DataFrame, cities: DataFrame) -> DataFrame:
    """Salaries counted in bins as wide as the power of ten within the histogram's width,
    each under its least salary. The range of salaries only ever grows, and with it the
    width, so a later histogram never parts what such a bin holds. There are at most some
    hundred of them."""
    narrow = F.pow(F.lit(10.0), F.floor(F.log10("width")))
    return (
        salaries.crossJoin(F.broadcast(_salary_range(cities)))
        .groupBy(F.floor(F.col("salario") / narrow).alias("bin"))
        .agg(F.min("salario").alias("salario"), F.sum("rows").alias("rows"))
        .drop("bin")
    )


def _measures(df: DataFrame, section: str, item: F.Column, measures: list[str]) -> DataFrame:
    """The columns ``measures`` of ``df`` as one row each."""
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(values))


def figures_from_sums(cities: DataFrame, months: DataFrame, salaries: DataFrame) -> DataFrame:
    """All figures as rows of ``section``, ``item``, ``measure`` and ``value``."""
    mean = F.try_divide("total", "paid")
    kpis = cities.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_usuarios"), F.try_divide(F.sum("total"), F.sum("paid")).alias("salario_medio"),
        F.max("largest").alias("salario_maximo"), F.min("least").alias("salario_minimo"),
    )
    start = F.when(F.col("width").isNull(), F.col("least")).otherwise(F.floor(F.col("salario") / F.col("width")) * F.col("width"))
    bins = (
        salaries.crossJoin(F.broadcast(_salary_range(cities)))
        .groupBy(start.alias("bin_start"), F.coalesce("width", F.lit(1.0)).alias("width"))
        .agg(F.sum("rows").alias("count"))
        .withColumn("bin_end", F.col("bin_start") + F.col("width"))
        .withColumn("place", F.row_number().over(Window.orderBy("bin_start")))
    )
    named = cities.where("cidade IS NOT NULL").withColumn("salario_medio", mean)
    largest = [F.desc("rows"), F.col("cidade")]
    top = named.orderBy(*largest).limit(TOP_CITIES).withColumn("rank", F.row_number().over(Window.orderBy(*largest)))
    city = F.col("cidade")
    return (
        _measures(kpis, "kpis", F.lit(""), ["total_usuarios", "salario_medio", "salario_maximo", "salario_minimo"])
        .unionByName(_measures(bins, "histogram", F.col("place"), ["bin_start", "bin_end", "count"]))
        .unionByName(_measures(top.withColumnRenamed("rows", "count"), "top_cities", city, ["rank", "count"]))
        .unionByName(_measures(months.withColumnRenamed("rows", "count"), "months", F.col("mes_cadastro"), ["count"]))
        .unionByName(_measures(named.withColumnRenamed("ids", "total_usuarios"), "cities", city, ["salario_medio", "total_usuarios"]))
    )


def refresh_dashboard(spark: SparkSession, records: DataFrame, root: str, *, database: str = "userlake", table: str = "dashboard") -> int:
    """Adds every ``batch_id`` of ``records`` that isn't counted yet to the figures in
    ``database.table``. Returns the number of batches added; without any, nothing changes.

    A batch counts once and as a whole, so it must have landed completely. Batches may come in
    any order. A run that stops halfway has no effect, and the next one adds its batches."""
    before = current_version(spark, database, table)
    fresh = records.select("batch_id").distinct()
    if before:
        counted = spark.read.parquet(f"{before}/batches")
        fresh = fresh.join(counted, fresh["batch_id"].eqNullSafe(counted["batch_id"]), "left_anti")
    fresh = settle(fresh, "new-batches")
    added = fresh.count()
    if before and not added:
        return 0
    new = records.join(fresh, records["batch_id"].eqNullSafe(fresh["batch_id"]), "left_semi")
    version = new_version(root)

    def keep(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{version}/{name}")
        return spark.read.schema(df.schema).parquet(f"{version}/{name}")

    def with_stored(name: str, df: DataFrame) -> DataFrame:
        return df.unionByName(spark.read.schema(_SUMS[name]).parquet(f"{before}/{name}")) if before else df

    cities = keep("cities", _merge_cities(with_stored("cities", _city_sums(new))))
    months = new.select(registration_month("data_cadastro").alias("mes_cadastro")).groupBy("mes_cadastro").agg(F.count("mes_cadastro").alias("rows"))
    months = keep("months", with_stored("months", months.where("rows > 0")).groupBy("mes_cadastro").agg(F.sum("rows").alias("rows")))
    paid = new.select(usable_salary("salario").alias("salario")).where("salario IS NOT NULL").groupBy("salario").agg(F.count(F.lit(1)).alias("rows"))
    salaries = keep("salaries", _merge_salaries(with_stored("salaries", paid), cities))
    registration_details(new).write.parquet(f"{version}/details")
    batches = fresh.withColumn("details", F.lit(f"{version}/details"))
    keep("batches", batches.unionByName(counted) if before else batches)
    figures_from_sums(cities, months, salaries).coalesce(1).write.parquet(table_folder(version))
    publish_version(spark, database, table, version)
    return added


def dashboard_details(spark: SparkSession, *, database: str = "userlake", table: str = "dashboard") -> DataFrame:
    """The detail table: all records behind the current figures."""
    version = current_version(spark, database, table)
    if version is None:
        raise LookupError(f"{database}.{table} has no figures yet")
    runs = [r["details"] for r in spark.read.parquet(f"{version}/batches").select("details").distinct().collect()]
    return spark.read.parquet(*(runs or [f"{version}/details"]))


def dashboard_refresh(spark: SparkSession, root: str, out: str | None = None, *, database: str = "userlake") -> DataFrame:
    """Brings the figures kept under ``out`` up to date with ``user_records`` and returns them
    as viewers read them. Their table is named after the folder, so figures kept elsewhere
    are never mixed with them."""
    location = out.rstrip("/") if out else fresh_path(spark, "dashboard")
    table = re.sub(r"\W", "_", location.rsplit("/", 1)[-1]).lower()
    refresh_dashboard(spark, user_records(spark, root), location, database=database, table=table)
    return spark.table(f"`{database}`.`{table}`")
