"""Parquet tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ride records: trip_id, dt, lat, lon, base."""
    return read_table(spark, folder, "pickups")


def zone_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Stored zone models: model_id, cid, clat, clon, saved_at."""
    return read_table(spark, folder, "zone_centres")


def ride_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages as read from the ride topic."""
    return read_table(spark, folder, "ride_messages")


def ride_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of ride CSV exports: path, line_no, line."""
    return read_table(spark, folder, "ride_lines")


def table_glob(folder: str, name: str) -> str:
    """A glob that matches one table, whether it is a single file or a folder.

    File stream sources watch a folder or a glob; this lets a stream read a
    table stored as one file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def spread_small(df: DataFrame) -> DataFrame:
    """Spread input read as fewer partitions than the cluster's cores.

    A small table stored as one file is read by one task; before CPU-heavy
    work (JSON decoding, k-means rounds) it is dealt round-robin to every
    core. Input with at least as many partitions, as any large table has, is
    returned as it is, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
