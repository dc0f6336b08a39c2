"""Stored ride tables: one table from several sources, and demand kept up to date by delivery."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridezones.functions import codec
from ridezones.functions.timefmt import month_start, utc_wall_clock
from ridezones.operators.zones import ZoneModel
from ridezones.plans.zone_queries import load_stored_model
from ridezones.schema import DEFAULT_MODEL_ID, RIDE_COLUMNS
from ridezones.session import scratch_path
from ridezones.sources.sinks import output_files, write_table
from ridezones.sources.tables import ride_messages, spread_small

SOURCES = ("typed", "csv", "message")


def merge_rides(spark: SparkSession, typed: DataFrame, csv: DataFrame, messages: DataFrame, table: str, quarantine: str) -> DataFrame:
    """One table with each ride of three sources once, and how many rows of each source hold it.

    Rides are equal when time, position and base are; null equals null, NaN equals
    NaN and the two zeros are one. ``messages`` are decoded lines with their
    ``error``. Lines with an error and rows without a time and a position are no
    rides; they go to ``quarantine`` with their source. Both outputs replace an
    earlier run's.

    Rows are counted within each task before the shuffle, so a ride that one sender
    repeats without end costs no more than others.
    """
    none = F.lit(None).cast("string").alias("error")
    parts = [(typed, none), (csv, none), (messages, F.col("error"))]
    rows = None
    for name, (rides, error) in zip(SOURCES, parts):
        # Adding zero turns -0.0 into 0.0.
        one = rides.select(F.lit(name).alias("source"), "dt", *[(F.col(c) + F.lit(0.0)).alias(c) for c in ("lat", "lon")], "base", error)
        rows = one if rows is None else rows.unionByName(one)
    real = F.col("error").isNull() & F.coalesce(F.col("dt").isNotNull() | F.col("lat").isNotNull() | F.col("lon").isNotNull(), F.lit(False))
    counts = [F.count_if(F.col("source") == name).alias(f"{name}_rows") for name in SOURCES]
    write_table(rows.where(real).groupBy(*RIDE_COLUMNS).agg(*counts), table)
    write_table(rows.where(~real), quarantine)
    return spark.read.parquet(table)


def refresh_daily_demand(spark: SparkSession, messages: DataFrame, model: ZoneModel, delivery: date, folder: str) -> None:
    """Add one delivery of ride messages to the demand table in ``folder``; read it with :func:`daily_demand`.

    Each delivery's distinct rides are stored by ride day. Only the days that the
    delivery touches are counted again, from the rides of all deliveries that hold
    them, and only their partitions are rewritten. A ride that several deliveries
    bring counts once. A delivery that runs again replaces its own rides and leads to
    the same table.
    """
    rides = codec.decode_messages(spread_small(messages), keep=(), on_error="drop").where(F.col("dt").isNotNull())
    # Adding zero turns -0.0 into 0.0; all NaN positions are dropped with their missing zone.
    zoned = model.score(rides).select("dt", *[(F.col(c) + F.lit(0.0)).alias(c) for c in ("lat", "lon")], "base", "cid").distinct()
    own = f"{folder}/rides/delivery={delivery}"
    zoned.withColumn("day", F.to_date("dt")).repartition("day", _spread(spark)).write.mode("overwrite").partitionBy("day").parquet(own)
    if not output_files(spark, own):
        return
    days = [r["day"] for r in spark.read.parquet(own).select("day").distinct().collect()]
    held = spark.read.schema("dt timestamp_ntz, lat double, lon double, base string, cid int, delivery date, day date").parquet(f"{folder}/rides")
    once = held.where(F.col("day").isin(days)).groupBy("day", "cid", *RIDE_COLUMNS).agg(F.max("delivery").alias("delivery"))
    demand = once.groupBy("day", "cid").agg(F.count("*").alias("rides"), F.max("delivery").alias("delivery"))
    last = F.max("delivery").over(Window.partitionBy("day"))
    (demand.select("day", "cid", "rides", last.alias("refreshed")).repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/demand"))


def _spread(spark: SparkSession) -> Column:
    """A few parts for each day, so that no task writes a busy one alone."""
    return F.pmod(F.xxhash64("dt", "lat", "lon"), F.lit(max(1, spark.sparkContext.defaultParallelism // 8)))


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """``day, cid, rides, refreshed`` of the table that :func:`refresh_daily_demand` keeps."""
    return spark.read.schema("cid int, rides long, refreshed date, day date").parquet(f"{folder}/demand").select("day", "cid", "rides", "refreshed")


def _arrived_in(month: date) -> Column:
    """Broker time in a calendar month (UTC), as bounds by which a scan can skip the rest of the table."""
    start = datetime(month.year, month.month, 1, tzinfo=timezone.utc)
    end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=timezone.utc)
    return (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))


def update_daily_demand(spark: SparkSession, data_dir: str, folder: str | None = None, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Bring a stored demand table up to date with one delivery of messages a month, in order."""
    folder = folder or scratch_path(spark, "daily-demand")
    model = load_stored_model(spark, data_dir, model_id)
    month = month_start(utc_wall_clock("timestamp"))
    messages = ride_messages(spark, data_dir)
    for delivery in sorted(r[0] for r in messages.select(month).distinct().collect()):
        refresh_daily_demand(spark, messages.where(_arrived_in(delivery)), model, delivery, folder)
    return daily_demand(spark, folder)
