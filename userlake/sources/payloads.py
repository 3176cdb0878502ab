"""Saved JSON payload files: each file holds one JSON array of user objects.

Each file is read whole (``wholetext``), so a file is one row and may span
many lines, and then parsed with the same typed JSON rules as saved API
responses: a file that is not one valid JSON array (truncated, plain text, a
single object) contributes no rows, and a field of the wrong JSON type is
NULL for that field only. Spark's JSON reader would instead turn a single
object into a row and cast mismatched types, which is why it is not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake.operators.responses import classify_responses, explode_users
from pyspark.sql.types import StructType

from userlake.schemas import REGISTRATION


def read_registrations(spark: SparkSession, path: str, schema: StructType = REGISTRATION) -> DataFrame:
    """One row per user object over all payload files under ``path``, with
    the columns of ``schema`` (by default the registration schema). Fields
    are read by exact key name and must have the JSON type matching their
    Spark type (integer, number or text); others are NULL."""
    files = spark.read.text(path, wholetext=True)
    framed = files.select(
        F.input_file_name().alias("_file"), F.lit(200).alias("status"), F.col("value").alias("body")
    )
    fields = [(f.name, _json_type_for(f.dataType), f.dataType.simpleString()) for f in schema.fields]
    rows = explode_users(classify_responses(framed), "_file", fields=fields)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_registration_files(spark: SparkSession, path: str) -> DataFrame:
    """:func:`read_registrations` with the registration schema."""
    return read_registrations(spark, path, REGISTRATION)


def _json_type_for(data_type) -> str:
    name = data_type.simpleString()
    if name in ("bigint", "int", "smallint", "tinyint"):
        return r"^(BIGINT|INT|SMALLINT|TINYINT)$"
    if name in ("double", "float") or name.startswith("decimal"):
        return r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
    if name == "boolean":
        return r"^BOOLEAN$"
    return r"^STRING$"
