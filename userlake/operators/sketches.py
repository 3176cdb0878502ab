"""Approximate statistics with bounded memory per group.

Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``) and
distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``),
which are exact for small groups and keep one compact binary buffer per
group. Both are mergeable aggregates: each input task builds a small summary,
only the summaries are shuffled, and a group holding a third of all rows costs
no more than any other. HLL sketches can also be stored and merged later
(``hll_union_agg``) to count distinct values incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.functions import email_key, registration_month, usable_salary
from userlake.operators.dashboard import city_counts

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))
# percentile_approx guarantees a rank error of at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# log2 of the HLL sketch's register count: 2^15 registers, a relative
# standard error of about 0.6 %, 16 KB per sketch.
HLL_LG_K = 15


def approx_salary_deciles(df: DataFrame, quantiles=DECILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per quantile: a usable salary whose rank is within
    ``n / accuracy`` of ``ceil(q * n)``; NULL when there is no usable salary."""
    qs = [float(q) for q in quantiles]
    summary = df.agg(
        F.percentile_approx(usable_salary("salario"), qs, accuracy).alias("v")
    )
    return summary.select(
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "quantile"), "v"
    ).select("quantile", F.element_at("v", F.col("i") + 1).alias("salario"))


def approx_city_salary_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-NULL city: the number of usable salaries and approximate median
    and 90th percentile (exact for small cities)."""
    s = usable_salary("salario")
    return (
        df.where(F.col("cidade").isNotNull())
        .groupBy("cidade")
        .agg(
            F.count(s).alias("salarios"),
            F.percentile_approx(s, [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "cidade",
            "salarios",
            F.col("q")[0].alias("mediana"),
            F.col("q")[1].alias("p90"),
        )
        .orderBy("cidade")
    )


def distinct_estimate(col: F.Column | str, lg_k: int = HLL_LG_K) -> F.Column:
    """Aggregate: estimated number of distinct non-NULL texts in ``col``.
    Sketches ignore empty text, so each key gets a character before it."""
    key = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), key), lg_k))


def approx_distinct_emails(df: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct case-folded e-mail addresses."""
    return df.agg(distinct_estimate(email_key("email"), lg_k).alias("distinct_emails"))


def approx_distinct_emails_by_month(df: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct case-folded addresses per registration month.

    Rows are grouped by month first; a month is kept when it has a row with
    both a month and an address (the group of unreadable times has none), so
    the month is computed once per row in the aggregate's projection."""
    k = F.col("k")
    return (
        df.select(
            registration_month("data_cadastro").alias("mes_cadastro"), email_key("email").alias("k")
        )
        .groupBy("mes_cadastro")
        .agg(
            distinct_estimate(k, lg_k).alias("distinct_emails"),
            F.count(F.when(k.isNotNull(), F.col("mes_cadastro"))).alias("_rows"),
        )
        .where(F.col("_rows") > 0)
        .select("mes_cadastro", "distinct_emails")
        .orderBy("mes_cadastro")
    )


def approx_top_cities(df: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Cities holding at least ``min_share`` of the rows with a city.

    The counts are exact: the grouped count is a hash aggregate whose state
    is one counter per distinct city in each task, which is as bounded as a
    heavy-hitter sketch and has no error. The total is a one-row aggregate
    over the same counts, broadcast back for the share test.
    """
    counts = city_counts(df)
    total = counts.agg(F.sum("count").alias("n"))
    return (
        counts.crossJoin(total)
        .where(F.col("count") >= F.lit(float(min_share)) * F.col("n"))
        .select("cidade", "count")
        .orderBy(F.col("count").desc(), "cidade")
    )
