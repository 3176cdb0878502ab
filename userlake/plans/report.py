"""The registration dashboard built from one snapshot of the records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake import operators as ops
from userlake.sources.tables import user_records

FIGURES = (
    "salary_kpis",
    "salary_histogram",
    "top_cities",
    "monthly_registrations",
    "city_stats",
)


def build_report(df: DataFrame, *, nbins: int = 20, k: int = 10) -> dict[str, DataFrame]:
    """All dashboard sections over the same rows. Each reads only its own
    columns of ``df``. Empty input gives an empty report (``{}``)."""
    if df.isEmpty():
        return {}
    return {
        "salary_kpis": ops.salary_kpis(df),
        "salary_histogram": ops.salary_histogram(df, nbins, mode="nice"),
        "top_cities": ops.top_cities(df, k),
        "monthly_registrations": ops.monthly_registrations(df),
        "city_stats": ops.city_stats(df),
        "details": ops.registration_details(df),
    }


# Column that names an item of a section; the others are its figures.
_KEYS = {"salary_histogram": "bin_start", "top_cities": "cidade", "monthly_registrations": "mes_cadastro", "city_stats": "cidade"}


def report_figures(report: dict[str, DataFrame]) -> DataFrame:
    """The report's figures as rows of ``section``, ``key`` (the city, month or
    start of a bin; NULL for the overall figures), ``measure`` and ``value``. The
    detail table is left to its own section."""
    parts = []
    for name in FIGURES:
        if name in report:
            section, key = report[name], _KEYS.get(name)
            measures = [c for c in section.columns if c != key]
            figures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
            named = F.col(key).cast("string") if key else F.lit(None).cast("string")
            parts.append(section.select(F.lit(name).alias("section"), named.alias("key"), figures.alias("f")).select("section", "key", "f.*"))
    return reduce(DataFrame.unionByName, parts)


def dashboard_report(spark: SparkSession, root: str) -> DataFrame:
    """All figures of the dashboard over ``user_records``."""
    report = build_report(user_records(spark, root))
    if not report:
        return spark.createDataFrame([], "section string, key string, measure string, value double")
    return report_figures(report)
