"""Which registration records are fit for silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.functions import parse_registration_time


def record_faults() -> Column:
    """The names of all columns that make a raw record unfit, in order: a missing id, an
    address without exactly one ``@``, a missing, NaN or negative salary, and a missing
    or unreadable registration time. Empty for a good record."""
    ats = F.length("email") - F.length(F.replace("email", F.lit("@"), F.lit("")))
    good = {
        "id": F.col("id").isNotNull(),
        "email": ats == 1,
        "salario": ~F.isnan("salario") & (F.col("salario") >= 0),
        "data_cadastro": parse_registration_time("data_cadastro").isNotNull(),
    }
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in good.items()]))


def faulty_records(df: DataFrame) -> DataFrame:
    """The unfit rows of ``df``, unchanged, with the columns at fault in ``faults``."""
    return df.withColumn("faults", record_faults()).where(F.size("faults") > 0)


def sound_records(df: DataFrame) -> DataFrame:
    """The rows of ``df`` without faults, unchanged; with ``faulty_records`` all rows of ``df``."""
    return df.where(F.size(record_faults()) == 0)
