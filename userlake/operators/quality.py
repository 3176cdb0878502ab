"""Data-quality reports over raw registration records.

Distinct counts are written as two grouping levels (first by key and the
counted value, then by key) rather than ``count(DISTINCT ...)``: both levels
then get a map-side partial aggregate, so a key that holds a third of all rows
is pre-reduced in every task before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlake.functions import (
    city_key,
    email_key,
    extract_state,
    is_malformed_time,
    parse_registration_time,
    tenure_days,
    utc_date,
    whole_days_between,
)
from userlake.functions.text import city_identity
from userlake.operators.enrich import DEFAULT_AS_OF

RECORD_COLUMNS = (
    "id", "nome", "email", "cidade", "salario", "data_cadastro", "batch_id", "fetched_at",
)
VERSION_COLUMNS = ("nome", "email", "cidade", "salario", "data_cadastro")


def duplicate_record_report(df: DataFrame, columns=RECORD_COLUMNS) -> DataFrame:
    """Rows delivered more than once in identical form, with their number of
    ``copies``. Grouping treats NULL as equal to NULL and NaN to NaN."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def changed_records(df: DataFrame) -> DataFrame:
    """Ids delivered in two or more versions (distinct combinations of the
    record fields), with the first and last ``fetched_at`` of the id."""
    versions = (
        df.where(F.col("id").isNotNull())
        .groupBy("id", *VERSION_COLUMNS)
        .agg(F.min("fetched_at").alias("f"), F.max("fetched_at").alias("l"))
    )
    return (
        versions.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("f").alias("first_fetched_at"),
            F.max("l").alias("last_fetched_at"),
        )
        .where(F.col("versions") >= 2)
    )


def malformed_registration_times(df: DataFrame) -> DataFrame:
    """Rows whose registration time is present but unreadable: the rows a
    strict load rejects."""
    return df.where(is_malformed_time("data_cadastro")).select("id", "batch_id", "data_cadastro")


def future_registrations(df: DataFrame, *, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Rows registered on a UTC date after ``as_of`` (negative tenure)."""
    parsed = df.select(
        "id", "batch_id", parse_registration_time("data_cadastro").alias("data_cadastro")
    )
    return parsed.withColumn(
        "idade_empresa_dias", tenure_days("data_cadastro", as_of)
    ).where(F.col("idade_empresa_dias") < 0)


def cities_without_state(df: DataFrame) -> DataFrame:
    """Exact city texts from which no state code can be read, with counts."""
    return (
        df.where(F.col("cidade").isNotNull() & (extract_state("cidade") == ""))
        .groupBy("cidade")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "cidade")
    )


def shared_emails(df: DataFrame) -> DataFrame:
    """Case-folded addresses used by two or more distinct ids: ``email_key``,
    ``ids`` (distinct ids) and ``rows``."""
    pairs = (
        df.where(F.col("id").isNotNull() & F.col("email").isNotNull())
        .groupBy(email_key("email").alias("email_key"), "id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("ids"), F.sum("n").alias("rows"))
        .where(F.col("ids") >= 2)
    )


def batch_load_summary(df: DataFrame) -> DataFrame:
    """Per ``batch_id``: first fetch time, rows, distinct ids, repeated rows,
    unreadable times and the largest whole-day lag from registration to fetch.

    Rows are first collapsed to distinct rows with their multiplicity; every
    per-batch figure is derived from those, and the distinct ids from a
    second grouping of the same collapsed rows.
    """
    distinct_rows = df.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    parsed = parse_registration_time("data_cadastro")
    per_batch = distinct_rows.groupBy("batch_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(parsed.isNull(), F.col("n")).otherwise(F.lit(0))).alias("unparsable_times"),
        F.max(whole_days_between(parsed, "fetched_at")).alias("max_lag_days"),
    )
    ids = (
        distinct_rows.where(F.col("id").isNotNull())
        .groupBy("batch_id", "id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("distinct_ids"))
    )
    return per_batch.join(ids, "batch_id", "left").select(
        "batch_id",
        "fetched_at",
        "rows",
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.col("unparsable_times").cast("bigint").alias("unparsable_times"),
        "max_lag_days",
    ).orderBy("batch_id")


def registration_lag_days(df: DataFrame) -> DataFrame:
    """Rows per whole number of days from the parsed registration time to the
    row's ``fetched_at`` (negative when registered after the fetch); rows
    whose time does not parse are left out. Shows how late records reach the
    feed."""
    lag = whole_days_between(parse_registration_time("data_cadastro"), "fetched_at")
    return (
        df.select(lag.alias("lag_days"))
        .groupBy("lag_days")
        .agg(F.count("lag_days").alias("count"))
        .where(F.col("count") > 0)
        .orderBy("lag_days")
    )


def batch_lag_percentiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ``batch_id``: rows with a readable time, and the median and 90th
    percentile of whole days from registration to fetch (rank error at most
    ``n / accuracy``, exact for small batches). Batches whose records arrive
    late stand out."""
    lag = whole_days_between(parse_registration_time("data_cadastro"), "fetched_at")
    return (
        df.select("batch_id", lag.alias("lag_days"))
        .groupBy("batch_id")
        .agg(
            F.count("lag_days").alias("rows"),
            F.percentile_approx("lag_days", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "batch_id",
            "rows",
            F.col("q")[0].alias("median_lag_days"),
            F.col("q")[1].alias("p90_lag_days"),
        )
        .orderBy("batch_id")
    )


def email_domain_counts(df: DataFrame) -> DataFrame:
    """Per e-mail domain (the text after the single ``@``, lower-cased, not
    trimmed): rows and distinct non-NULL ids. Addresses without exactly one
    ``@`` are left out. A domain with many sign-ups stands out."""
    domain = F.lower(F.substring_index("email", "@", -1))
    one_at = F.length("email") - F.length(F.regexp_replace("email", "@", "")) == 1
    per_id = (
        df.where(one_at)
        .groupBy(domain.alias("domain"), "id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_id.groupBy("domain")
        .agg(F.sum("n").alias("rows"), F.count("id").alias("users"))
        .orderBy(F.col("rows").desc(), "domain")
    )


def repeat_delivery_rate_by_day(df: DataFrame) -> DataFrame:
    """Per UTC day of ``fetched_at``: rows, repeated rows (rows minus distinct
    rows, all eight columns) and their share, to watch the feed's duplicate
    rate."""
    distinct_rows = df.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_day = distinct_rows.groupBy(utc_date("fetched_at").alias("fetch_date")).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_day.select(
        "fetch_date",
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        ((F.col("rows") - F.col("distinct_rows")) / F.col("rows")).alias("repeat_rate"),
    ).orderBy("fetch_date")


def city_text_variants(df: DataFrame) -> DataFrame:
    """City texts that share their loose identity
    (:func:`userlake.functions.text.city_key`) with another text: ``city_key``,
    ``cidade`` and its ``rows``, one row per text."""
    texts = (
        df.where(F.col("cidade").isNotNull())
        .groupBy("cidade")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("city_key", city_key("cidade"))
    )
    return (
        texts.withColumn("_texts", F.count(F.lit(1)).over(Window.partitionBy("city_key")))
        .where(F.col("_texts") >= 2)
        .select("city_key", "cidade", "rows")
        .orderBy("city_key", F.col("rows").desc(), "cidade")
    )


def city_clean_stats(df: DataFrame) -> DataFrame:
    """City statistics in which all spellings of a city
    (:func:`userlake.functions.text.city_identity`) count as one: its most common
    spelling (the first in code-point order of several), the number of
    ``spellings``, the mean usable salary and the rows with an id. Rows are
    first reduced to one per spelling."""
    salary = F.when(~F.isnan("salario"), F.col("salario"))
    spellings = (
        df.where(F.col("cidade").isNotNull())
        .groupBy("cidade")
        .agg(F.count(F.lit(1)).alias("n"), F.count("id").alias("ids"), F.sum(salary).alias("total"), F.count(salary).alias("paid"))
    )
    return (
        spellings.groupBy(city_identity("cidade").alias("_city"))
        .agg(
            F.min(F.struct(-F.col("n"), "cidade")).alias("_first"),
            F.count(F.lit(1)).alias("spellings"),
            F.try_divide(F.sum("total"), F.sum("paid")).alias("salario_medio"),
            F.sum("ids").alias("total_usuarios"),
        )
        .select("_first.cidade", "spellings", "salario_medio", "total_usuarios")
    )
