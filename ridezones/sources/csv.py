"""Headerless ride CSV exports: ``dt,lat,lon,base`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridezones.schema import RIDE_SCHEMA

# Numbers as exports write them. Java's parser would also take NaN, Inf, 40.7d or 0x1p3.
DECIMAL_NUMBER = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"

# The one accepted time form in the exports.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

CSV_OPTIONS = {
    "header": "false",
    "inferSchema": "false",
    "mode": "PERMISSIVE",
    "timestampNTZFormat": CSV_TIME_FORMAT,
    "timestampFormat": CSV_TIME_FORMAT,
    "enableDateTimeParsingFallback": "false",
    "recursiveFileLookup": "true",
    "encoding": "UTF-8",
}


_NUMBERS = [f.name for f in RIDE_SCHEMA if f.dataType == T.DoubleType()]
_AS_TEXT = T.StructType([T.StructField(f.name, T.StringType() if f.name in _NUMBERS else f.dataType) for f in RIDE_SCHEMA])


def _with_numbers(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.when(F.col(c).rlike(DECIMAL_NUMBER), F.trim(F.col(c), F.lit(" \t")).try_cast("double"))
                             for c in _NUMBERS})


def read_ride_csv(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Read ride exports with the fixed schema; no header, no type guessing.

    A field that does not parse becomes null and the row stays; missing
    fields are null and extra fields are ignored. Blank lines give no row.
    """
    return _with_numbers(spark.read.options(**{**CSV_OPTIONS, **(options or {})}).schema(_AS_TEXT).csv(path))


def read_ride_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The rows of :func:`read_ride_csv` with the ``file`` and the ``line`` they come from."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    parsed = F.from_csv("line", _AS_TEXT.simpleString()[len("struct<"):-1].replace(":", " "), CSV_OPTIONS)
    return _with_numbers(lines.filter(F.col("line").rlike(r"[^\x00-\x20]")).withColumn("_r", parsed).select("file", "line", "_r.*"))
