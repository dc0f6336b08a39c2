"""Writing ride tables: Parquet tables and JSON-lines exports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Microseconds survive a JSON round trip only with an explicit pattern.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Part files, partition folders, Spark's temporary folders and their checksums.
SPARK_OUTPUT = re.compile(r"\.?(part-\d|_temporary$|_SUCCESS|\.spark-staging|[^/=]+=[^/]*$)")
JSON_OPTIONS = {"timestampNTZFormat": JSON_TIME_FORMAT, "timestampFormat": JSON_TIME_FORMAT + "XXX"}


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to replace a folder that does not hold an earlier output.

    Jobs replace their previous run, and Spark's overwrite mode deletes the
    target first. A target that exists is replaced only when it is empty, holds
    a ``_SUCCESS`` marker, or holds nothing but names that Spark gives its output
    (as a killed run leaves them), so a wrong path cannot delete other files.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return
    if fs.isFile(target):
        raise ValueError(f"refusing to replace {path!r}: it is a file, not an output folder")
    names = [entry.getPath().getName() for entry in fs.listStatus(target)]
    if "_SUCCESS" not in names and not all(SPARK_OUTPUT.match(name) for name in names):
        raise ValueError(f"refusing to replace {path!r}: it holds files that no earlier run wrote")


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table, replacing an earlier run."""
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)


def write_json_lines(df: DataFrame, path: str, order_by: str | list[str] | None = "dt",
                     drop: list[str] = ()) -> None:
    """Write JSON lines, replacing the folder's contents.

    With ``order_by`` the rows are range-partitioned and sorted (nulls first),
    so lines ascend within each file and from one part file to the next. Extra
    sort columns after the first (a ride id, say) and each row's input position
    split runs of equal times over several tasks; ``drop`` removes such columns
    after the sort. Null fields are left out of a line.
    """
    if order_by:
        keys = [order_by] if isinstance(order_by, str) else list(order_by)
        # The input position breaks ties last, so identical rows too can be
        # spread over several tasks by the range partitioner.
        df = (df.withColumn("_in", F.monotonically_increasing_id())
              .orderBy(*[F.col(k).asc_nulls_first() for k in keys], F.col("_in")).drop("_in"))
    if drop:
        df = df.drop(*drop)
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON lines written by :func:`write_json_lines` with a fixed schema."""
    return spark.read.options(**JSON_OPTIONS).schema(schema).json(path)


def output_files(spark: SparkSession, path: str) -> set[str]:
    """The data files directly in a folder; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return set()
    found = [entry.getPath() for entry in fs.listStatus(folder)]
    return {p.toString() for p in found if not p.getName().startswith(("_", "."))}
