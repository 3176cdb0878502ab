"""CSV output that spreadsheet tools and the daily export format read alike.

Fields holding the separator, a double quote or a line break are enclosed in
double quotes with inner quotes doubled; other text, leading and trailing
spaces included, is written unchanged; NULL and empty text are both an empty
field. Timestamps keep microseconds and their UTC offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """A writer with the quoting and format options above."""
    return df.write.options(**CSV_WRITE_OPTIONS)


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """A reader matching :func:`csv_writer` with a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS)


def write_csv(df: DataFrame, path: str, *, mode: str = "errorifexists") -> str:
    """Writes ``df`` as UTF-8 CSV files with a header, in column order."""
    csv_writer(df).mode(mode).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return csv_reader(spark, schema).csv(path)
