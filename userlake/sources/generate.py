"""Reproducible synthetic users at any scale.

Rows come from ``spark.range`` and every field is a function of the row id
and the seed through ``xxhash64``, so the output does not depend on the
number of partitions, executors or retries. Text values (names, e-mails,
cities) are drawn from *pools*: the distinct valid values of a source table,
given a dense index without collecting them.

The pools of all fields come from one scan. Their values are hashed into a fixed number
of buckets, of which only the sizes (at most :data:`POOL_BUCKETS` numbers per field) reach
the driver. A generated row draws a position, ``hash mod pool size``. The sizes tell which
bucket holds it, and only buckets that were drawn are ranked by value, so making a few
rows sorts few values. An equi-join then finds each value.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userlake.operators.enrich import DEFAULT_AS_OF
from userlake.settle import settle

POOL_BUCKETS = 1024
SECONDS_PER_YEAR = 365 * 86_400


@dataclass(frozen=True)
class Pools:
    """Distinct values per field: ``values`` holds ``(f, b, v)``, field, bucket and value, and
    ``places`` where the positions of each bucket begin and end. ``sizes`` has the number of
    values of each field."""

    values: DataFrame
    places: DataFrame
    sizes: dict[str, int]


def field_hash(seed: str | Column, field: str, row_id: Column) -> Column:
    """A 64-bit hash of (seed, field, row id); ``seed`` is text or a column."""
    s = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.xxhash64(s, F.lit(field), row_id)


def uniform_int(seed: str | Column, field: str, row_id: Column, n: int) -> Column:
    """An integer in ``0 .. n-1`` determined by (seed, field, row id)."""
    return F.pmod(field_hash(seed, field, row_id), F.lit(n))


def build_pools(source: DataFrame, fields: dict[str, tuple[Column, Column]]) -> Pools:
    """Pools of the distinct non-NULL values that ``source`` has for each field, given as a
    value and a condition that it must meet. One scan reads all fields. Fails when a field
    has no value. The values are written to the shared checkpoint folder, so that drawing
    from them again doesn't repeat the scan.

    Positions are looked up by slots of equal width, as many as there are buckets: a slot
    overlaps few buckets, and each bucket few slots, so the table of both stays small."""
    tagged = F.array(*[F.struct(F.lit(f).alias("f"), F.when(ok, value.cast("string")).alias("v")) for f, (value, ok) in fields.items()])
    distinct = source.select(F.inline(tagged)).where(F.col("v").isNotNull()).distinct()
    values = settle(distinct.withColumn("b", F.pmod(F.xxhash64("f", "v"), F.lit(POOL_BUCKETS)).cast("int")), "pools")
    buckets: dict[str, dict[int, int]] = {field: {} for field in fields}
    for r in values.groupBy("f", "b").agg(F.count(F.lit(1)).alias("n")).collect():
        buckets[r["f"]][r["b"]] = r["n"]
    sizes = {field: sum(own.values()) for field, own in buckets.items()}
    empty = [field for field, n in sizes.items() if n == 0]
    if empty:
        raise ValueError(f"no usable {', '.join(empty)} values to draw from")
    places = []
    for field, own in buckets.items():
        start = 0
        for b, n in sorted(own.items()):
            slots = range(start * POOL_BUCKETS // sizes[field], (start + n - 1) * POOL_BUCKETS // sizes[field] + 1)
            places += [(field, slot, b, start, start + n) for slot in slots]
            start += n
    table = source.sparkSession.createDataFrame(places, "f string, slot long, b int, start long, stop long")
    return Pools(values, table, sizes)


def draw(rows: DataFrame, pools: Pools, seed: str | Column, field: str, row_id: str = "id") -> DataFrame:
    """Adds column ``field`` to ``rows``: a value of the field's pool chosen by
    the hash of (seed, field, row id)."""
    size = pools.sizes[field]
    at = uniform_int(seed, field, F.col(row_id), size)
    places = F.broadcast(pools.places.where(F.col("f") == field).drop("f"))

    def placed(df: DataFrame) -> DataFrame:
        slotted = df.withColumn("_at", at).withColumn("slot", F.floor(F.col("_at") * POOL_BUCKETS / size).cast("long"))
        return slotted.join(places, "slot").where((F.col("_at") >= F.col("start")) & (F.col("_at") < F.col("stop")))

    drawn = placed(rows).select("b").distinct()
    ranked = (
        pools.values.where(F.col("f") == field)
        .join(F.broadcast(drawn), "b", "left_semi")
        .select("b", F.col("v").alias(field), (F.row_number().over(Window.partitionBy("b").orderBy("v")) - 1).alias("_rank"))
    )
    picked = placed(rows).withColumn("_rank", F.col("_at") - F.col("start"))
    return picked.join(ranked, ["b", "_rank"]).select(*rows.columns, field)


def _date(d: _dt.date | str) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)


# ---------------------------------------------------------------- daily users


def daily_user_pools(daily_users: DataFrame) -> Pools:
    """Name, e-mail and location pools from exported daily users."""
    name, email, location = F.col("name"), F.col("email"), F.col("location")
    return build_pools(
        daily_users,
        {
            "name": (name, F.length(F.trim(name)) > 0),
            "email": (email, email.rlike(r"^[^@]+@[^@]+$")),
            "location": (location, F.length(F.trim(location)) > 0),
        },
    )


def generate_daily_users(
    spark: SparkSession,
    daily_users: DataFrame,
    n: int = 100,
    *,
    seed: int | str = 42,
    as_of: _dt.date | str = DEFAULT_AS_OF,
    pools: Pools | None = None,
) -> DataFrame:
    """``n`` users in the daily export schema: name, e-mail and location drawn
    independently from ``daily_users``; age 18 to 80; gender ``M`` or ``F``;
    registration date from ``as_of`` minus 365 days up to ``as_of``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    pools = pools or daily_user_pools(daily_users)
    rows = spark.range(n).select("id", F.lit(_date(as_of).isoformat()).cast("date").alias("_as_of"))
    out = _daily_user_fields(rows, pools, F.lit(str(seed)))
    return out.select(*DAILY_USER_COLUMNS)


def day_seed(seed: int | str, day: Column) -> Column:
    """The seed of one export day: the base seed mixed with the date, so days
    differ and a retry of a day repeats it exactly."""
    return F.concat(F.lit(f"{seed}:"), day.cast("string"))


def generate_export_days(
    spark: SparkSession,
    daily_users: DataFrame,
    days: list[_dt.date],
    n: int = 100,
    *,
    seed: int | str = 42,
    pools: Pools | None = None,
) -> DataFrame:
    """``n`` export rows for each of ``days`` in one distributed job, with a
    ``run_date`` column. The rows of a day equal those of a one-day run."""
    if n < 1:
        raise ValueError("n must be at least 1")
    if not days:
        raise ValueError("no days to generate")
    pools = pools or daily_user_pools(daily_users)
    day_list = F.array(*[F.lit(d.isoformat()).cast("date") for d in days])
    rows = spark.range(len(days) * n).select(
        (F.col("id") % F.lit(n)).alias("id"),
        F.element_at(day_list, (F.col("id") / F.lit(n)).cast("int") + 1).alias("_as_of"),
    )
    out = _daily_user_fields(rows, pools, day_seed(seed, F.col("_as_of")))
    return out.select(*DAILY_USER_COLUMNS, F.col("_as_of").alias("run_date"))


DAILY_USER_COLUMNS = ("name", "email", "age", "gender", "location", "registration_date")


def _daily_user_fields(rows: DataFrame, pools: Pools, seed: Column) -> DataFrame:
    rid = F.col("id")
    base = rows.select(
        "id",
        "_as_of",
        (F.lit(18) + uniform_int(seed, "age", rid, 63)).cast("int").alias("age"),
        F.when(uniform_int(seed, "gender", rid, 2) == 0, F.lit("M")).otherwise(F.lit("F")).alias("gender"),
        F.date_sub("_as_of", uniform_int(seed, "registration_date", rid, 366).cast("int")).alias(
            "registration_date"
        ),
        seed.alias("_seed"),
    )
    for field in ("name", "email", "location"):
        base = draw(base, pools, F.col("_seed"), field)
    return base


# -------------------------------------------------------------- registrations


def registration_pools(user_records: DataFrame) -> Pools:
    """Name, e-mail and city pools from raw registration records: trimmed
    names of two or more words, lower-case addresses with one ``@`` and no
    white space, and ``City/UF`` cities."""
    nome, email, cidade = F.trim("nome"), F.col("email"), F.col("cidade")
    return build_pools(
        user_records,
        {
            "nome": (nome, nome.contains(" ")),
            "email": (email, email.rlike(r"^[^@\s]+@[^@\s]+$") & (email == F.lower(email))),
            "cidade": (cidade, cidade.rlike(r"^\S(.*\S)?/[A-Z]{2}$")),
        },
    )


def generate_registrations(
    spark: SparkSession,
    user_records: DataFrame,
    n: int = 10,
    *,
    seed: int | str = 42,
    as_of: _dt.date | str = DEFAULT_AS_OF,
    max_rows: int | None = None,
    pools: Pools | None = None,
) -> DataFrame:
    """``n`` registration records as the user API serves them, ids 1 to ``n``.

    Salaries run from 1000 to 15000 with two decimals, covering all four
    salary bands; registration times are ``yyyy-MM-ddTHH:mm:ss`` text within
    the 365 days before ``as_of``. Fails when ``n < 1`` or above ``max_rows``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if max_rows is not None and n > max_rows:
        raise ValueError(f"n must be at most {max_rows}")
    pools = pools or registration_pools(user_records)
    s = str(seed)
    rid = F.col("id")
    start = F.lit(_date(as_of).isoformat()).cast("timestamp_ntz")
    back = (F.lit(1) + uniform_int(s, "data_cadastro", rid, SECONDS_PER_YEAR)).cast("int")
    base = spark.range(1, n + 1).select(
        "id",
        ((F.lit(100_000) + uniform_int(s, "salario", rid, 1_400_001)) / F.lit(100.0)).alias("salario"),
        F.date_format(F.timestamp_add("SECOND", -back, start), "yyyy-MM-dd'T'HH:mm:ss").alias(
            "data_cadastro"
        ),
    )
    for field in ("nome", "email", "cidade"):
        base = draw(base, pools, s, field)
    return base.select("id", "nome", "email", "cidade", "salario", "data_cadastro")
