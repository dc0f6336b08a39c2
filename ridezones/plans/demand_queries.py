"""Demand reports that clean or deduplicate the rides first.

Sent records repeat (a re-sent ride repeats its whole row, trip id included),
and base codes arrive padded, in lower case or with trailing junk. These
reports count what the raw counts would inflate or split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridezones.functions.bases import base_code
from ridezones.functions.geometry import has_position
from ridezones.functions.timefmt import floor_minutes, hour_of_day
from ridezones.operators import reports
from ridezones.plans.zone_queries import load_stored_model
from ridezones.schema import DEFAULT_MODEL_ID
from ridezones.sources.tables import pickups


def _zoned(spark: SparkSession, data_dir: str, model_id: str, cols: list[str]) -> DataFrame:
    model = load_stored_model(spark, data_dir, model_id)
    return model.assign(pickups(spark, data_dir).filter(has_position()).select(*cols, "lat", "lon"))


def base_code_zone_demand(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Rides per cleaned base code and zone, with the zone's share of the code's rides.

    The code is cleaned before grouping, so ``' B01234 '``, ``'b01234'`` and
    ``'B01234 junk'`` count as one base; rides without a code form the null
    group. Grouping is partially aggregated per task, so the busiest base
    sends one row per zone and task.
    """
    rides = _zoned(spark, data_dir, model_id, ["base"]).select(base_code("base").alias("base_code"), "cid")
    grouped = reports.per_zone(rides, ["base_code", "cid"], F.count(F.lit(1)).alias("rides"))
    return grouped.withColumn("share", F.col("rides") / F.sum("rides").over(Window.partitionBy("base_code")))


def distinct_ride_zone_hour_demand(spark: SparkSession, data_dir: str,
                                   model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Rides per zone and hour of day, raw and with re-sent copies counted once.

    ``trips`` is the exact number of distinct trip ids; copies of a ride share
    its zone and hour, so each ride is counted in one group. Spark counts the
    distinct ids in two aggregation steps, deduplicating within each task
    before the shuffle.
    """
    rides = _zoned(spark, data_dir, model_id, ["trip_id", "dt"]).select("cid", hour_of_day("dt").alias("hr"), "trip_id")
    return reports.per_zone(rides, ["cid", "hr"], F.count(F.lit(1)).alias("rides"),
                            F.count_distinct("trip_id").alias("trips"))


def zone_daily_change(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Each zone's rides per day next to its previous day with rides, and the change.

    The window runs over the daily counts (zones times days rows), not over
    the rides.
    """
    rides = _zoned(spark, data_dir, model_id, ["dt"]).filter(F.col("dt").isNotNull())
    daily = reports.zone_daily_demand(rides)
    by_day = Window.partitionBy("cid").orderBy("day")
    return (daily.withColumn("prev_day", F.lag("day").over(by_day))
            .withColumn("prev_rides", F.lag("rides").over(by_day))
            .withColumn("change", F.col("rides") - F.col("prev_rides")))


HOURS = list(range(24))


def zone_hour_matrix(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Each zone's demand by hour of day as one row: ``h00`` to ``h23``, rides without a time, total.

    One grouped aggregation of conditional counts, one per hour: a single
    pass over the rides, aggregated per task before the shuffle.
    """
    rides = _zoned(spark, data_dir, model_id, ["dt"]).select("cid", hour_of_day("dt").alias("hr"))
    hr = F.col("hr")
    counts = [F.count(F.when(hr == F.lit(h), 1)).alias(f"h{h:02d}") for h in HOURS]
    return reports.per_zone(rides, ["cid"], *counts, F.count(F.when(hr.isNull(), 1)).alias("no_time"),
                            F.count(F.lit(1)).alias("total"))


def forecast_zone_demand(spark: SparkSession, data_dir: str, start: str = "2024-10-01",
                         model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Expected rides per zone for each hour of the seven days from ``start``.

    ``expected`` is the mean of the same hour one to four weeks before;
    ``last_rides`` and ``last_expected`` show last week's count and what the same
    rule gave for it. Hours without rides count as zero and re-sent rides once.
    The scan reads the five weeks before ``start`` only, and each of their hours is
    moved to the hour it helps to forecast, so one grouping yields all weeks.
    """
    weeks = range(1, 6)
    first = F.lit(start).cast("timestamp_ntz")
    model = load_stored_model(spark, data_dir, model_id)
    past = pickups(spark, data_dir).filter((F.col("dt") >= first - F.expr("INTERVAL 35 DAYS")) & (F.col("dt") < first) & has_position())
    back = F.ceil(F.date_diff(F.to_date(first), F.to_date("dt")) / 7).cast("int")
    counts = (model.assign(past.select("trip_id", "dt", "lat", "lon"))
              .select("trip_id", "cid", back.alias("back"), (floor_minutes("dt", 60) + F.make_dt_interval(back * 7)).alias("hour"))
              .distinct().groupBy("cid", "hour").agg(*[F.count_if(F.col("back") == w).alias(f"w{w}") for w in weeks]))
    hours = F.sequence(first, first + F.expr("INTERVAL '6 23' DAY TO HOUR"), F.expr("INTERVAL 1 HOUR"))
    every = model.to_df(spark).select("cid", F.explode(hours).alias("hour")).join(counts, ["cid", "hour"], "left").fillna(0)
    return every.select("cid", "hour", F.expr("(w1 + w2 + w3 + w4) / 4D").alias("expected"), F.col("w1").alias("last_rides"),
                        F.expr("(w2 + w3 + w4 + w5) / 4D").alias("last_expected"))
