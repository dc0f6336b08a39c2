"""Message topics: Kafka, or a folder of message files when no broker is at hand.

A message has a string ``key`` and a JSON ``value``. On Kafka the topic name
comes from the options; for files the "topic" is a folder of Parquet (or
JSON) files with ``key, value`` columns and, optionally, the position columns
``topic, partition, offset, timestamp``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridezones.schema import TOPIC_SCHEMA

KAFKA = "kafka"
FILE_FORMATS = ("parquet", "json")


def _check_format(fmt: str) -> None:
    if fmt != KAFKA and fmt not in FILE_FORMATS:
        raise ValueError(f"unsupported message format {fmt!r}")


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"),
                     "topic", "partition", "offset", "timestamp")


def read_messages(spark: SparkSession, source: str, fmt: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """Read a whole topic or message folder as a batch.

    On Kafka, offsets are read from the earliest, and a topic partition that
    holds most of the messages is split over several tasks (``minPartitions``).
    """
    _check_format(fmt)
    options = dict(options or {})
    if fmt == KAFKA:
        options.setdefault("startingOffsets", "earliest")
        options.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        return _kafka_columns(spark.read.format(KAFKA).option("subscribe", source).options(**options).load())
    return spark.read.format(fmt).options(**options).load(source)


# Default bound on one micro-batch: offsets on Kafka, files for a message
# folder. A Kafka micro-batch of a few million messages keeps every trigger
# busy on a large cluster; a folder trigger reads up to this many files.
KAFKA_OFFSETS_PER_TRIGGER = 5_000_000
FILES_PER_TRIGGER = 1000


def message_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                   options: dict | None = None, max_per_trigger: int | None = None,
                   schema=TOPIC_SCHEMA) -> DataFrame:
    """Subscribe to a topic (or watch a message folder) from its earliest message.

    ``max_per_trigger`` bounds each micro-batch: offsets on Kafka, files for a
    folder (at least one). Without it, the format's default applies.
    """
    _check_format(fmt)
    options = dict(options or {})
    if fmt == KAFKA:
        options.setdefault("startingOffsets", "earliest")
        # A constant message key puts most rides in one topic partition; split
        # large partitions' offset ranges over several tasks.
        options.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        options.setdefault("maxOffsetsPerTrigger", str(max_per_trigger or KAFKA_OFFSETS_PER_TRIGGER))
        reader = spark.readStream.format(KAFKA).option("subscribe", source).options(**options)
        return _kafka_columns(reader.load())
    options.setdefault("maxFilesPerTrigger", str(max(1, int(max_per_trigger or FILES_PER_TRIGGER))))
    return spark.readStream.format(fmt).schema(schema).options(**options).load(source)


def write_messages(messages: DataFrame, target: str, fmt: str = "parquet",
                   options: dict | None = None, mode: str = "append") -> None:
    """Write ``key, value`` messages to a topic or a message folder."""
    _check_format(fmt)
    out = messages.select("key", "value")
    if fmt == KAFKA:
        out.write.format(KAFKA).option("topic", target).options(**(options or {})).save()
    else:
        out.write.mode(mode).format(fmt).options(**(options or {})).save(target)


def _steps(path) -> list[str]:
    """The folders of a full path from its file system down, and the path itself."""
    return [str(path.toUri().getScheme()), str(path.toUri().getAuthority()), *path.toUri().getPath().strip("/").split("/")]


def check_distinct_targets(spark: SparkSession, source: str, target: str, fmt: str = "parquet", target_fmt: str = "parquet") -> None:
    """Refuse to publish into the topic being read, which would loop forever.

    On Kafka ``source`` may list several topics. Folders are compared as the file
    system sees them, whatever way they are written. A source pattern covers every
    path it matches, the folders below, and those that it could match later.
    """
    same = False
    if KAFKA in (fmt, target_fmt):
        same = fmt == target_fmt and target.strip() in [topic.strip() for topic in source.split(",")]
    else:
        hadoop = spark._jvm.org.apache.hadoop.fs

        def full(path: str) -> list[str]:
            path = hadoop.Path(path)
            return _steps(path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path))

        written = full(target)
        for each in hadoop.GlobExpander.expand(source):
            read = full(each)
            same |= (all(w == r or hadoop.GlobFilter(r).accept(hadoop.Path("/" + w)) for w, r in zip(written, read))
                     and (len(written) >= len(read) or any(re.search(r"[*?\[]", r) for r in read[len(written):])))
    if same:
        raise ValueError(f"output topic {target!r} is the input topic")
