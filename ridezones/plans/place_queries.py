"""Where and when demand gathers: shared rides, pickup areas, busy spells, changes of level.

Re-sent copies of a ride share its ``trip_id`` and count once in all of these.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridezones.functions.geometry import has_position
from ridezones.functions.timefmt import floor_minutes, month_start
from ridezones.operators import areas, balance, nearby, reports
from ridezones.plans.zone_queries import load_stored_model
from ridezones.schema import DEFAULT_MODEL_ID
from ridezones.session import scratch_path
from ridezones.sources.sinks import write_table
from ridezones.sources.tables import pickups


def shared_ride_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ride, the best three others nearby within five minutes that could have shared the car."""
    finite = (F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf"))
    real = has_position() & finite & F.col("dt").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    rides = pickups(spark, data_dir).where(real).select("trip_id", "dt", "lat", "lon")
    return nearby.closest_partners(rides.dropDuplicates(["trip_id"]))


def dense_pickup_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares of 1/512 degree with at least one in 5,000 rides, linked to areas; stray rides are left out."""
    return areas.dense_areas(pickups(spark, data_dir).where(areas.on_map()).select("trip_id", "lat", "lon"))


def anonymous_demand_release(spark: SparkSession, data_dir: str, target: str | None = None, least: int = 10) -> DataFrame:
    """Monthly pickups on a map for open data: squares get finer where rides are many, and none shows under ``least``."""
    rides = pickups(spark, data_dir).where(areas.on_map() & F.col("dt").isNotNull())
    out = target or scratch_path(spark, "demand-release")
    write_table(areas.adaptive_squares(rides.select(month_start("dt").alias("month"), "trip_id", "lat", "lon"), ["month"], least), out)
    return spark.read.parquet(out)


def _zoned_rides(spark: SparkSession, data_dir: str, model_id: str) -> DataFrame:
    rides = pickups(spark, data_dir).where(has_position() & F.col("dt").isNotNull()).select("trip_id", "dt", "lat", "lon")
    return load_stored_model(spark, data_dir, model_id).assign(rides)


def balanced_zones(spark: SparkSession, data_dir: str, share: float = 0.15, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Every ride's zone where no zone may have more than ``share`` of all rides, at nearly the least extra distance."""
    finite = (F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf"))
    rides = pickups(spark, data_dir).where(has_position() & finite).select("trip_id", "lat", "lon").dropDuplicates(["trip_id"])
    return balance.balanced(rides, load_stored_model(spark, data_dir, model_id), share)


def zone_busy_periods(spark: SparkSession, data_dir: str, times: float = 1.5, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Spells of hours in which a zone has more than ``times`` its mean count of an hour with rides.

    The windows run over the hourly counts of a zone, not over its rides.
    """
    hourly = reports.per_zone(_zoned_rides(spark, data_dir, model_id), ["cid", floor_minutes("dt", 60).alias("hour")],
                              F.count_distinct("trip_id").alias("n"))
    zone = Window.partitionBy("cid")
    busy = hourly.withColumn("_mean", F.avg("n").over(zone)).where(F.col("n") > times * F.col("_mean"))
    # Hours that follow each other stay equally far ahead of their rank.
    spell = F.col("hour") - F.make_dt_interval(hours=F.row_number().over(zone.orderBy("hour")))
    return (busy.withColumn("_spell", spell).groupBy("cid", "_spell")
            .agg(F.min("hour").alias("starts"), (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("ends"),
                 F.sum("n").alias("rides"), F.max("n").alias("peak")).drop("_spell"))


def level_periods(counts: np.ndarray, penalty: float) -> list[tuple[int, int, float]]:
    """Cut a series into ``(first, last, mean)`` periods at the least possible cost.

    The cost is the squared distance of every entry to its period's mean, and
    ``penalty`` for each period after the first. Every last cut is tried for every
    end, so the result is exact; that takes the square of the series' length.
    """
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (counts, counts * counts))
    best, cut = np.full(len(counts) + 1, -penalty), np.zeros(len(counts) + 1, int)
    for end in range(1, len(best)):
        start = np.arange(end)
        part = sums[end] - sums[:end]
        costs = best[:end] + penalty + squares[end] - squares[:end] - part * part / (end - start)
        cut[end] = costs.argmin()
        best[end] = costs[cut[end]]
    periods, end = [], len(counts)
    while end:
        start = int(cut[end])
        periods.append((start, end - 1, float(counts[start:end].mean())))
        end = start
    return periods[::-1]


def zone_demand_breaks(spark: SparkSession, data_dir: str, first: str = "2024-04-01", last: str = "2024-09-30", weight: float = 6.0,
                       model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Periods between the days on which a zone's level of daily demand changes.

    A change costs ``weight`` times the zone's mean daily count, see
    :func:`level_periods`. Spark counts the rides; one row per zone holds its series.
    """
    start, n = date.fromisoformat(first), (date.fromisoformat(last) - date.fromisoformat(first)).days + 1
    rides = _zoned_rides(spark, data_dir, model_id).where(F.to_date("dt").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    daily = reports.per_zone(rides, ["cid", F.date_diff(F.to_date("dt"), F.lit(first).cast("date")).alias("day")],
                             F.count_distinct("trip_id").alias("n"))
    series = daily.groupBy("cid").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("n")).select(
        "cid", F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda day: F.coalesce(F.col("n")[day], F.lit(0))).alias("series"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for cid, counts in zip(*(column.to_pylist() for column in batch.columns)):
                x = np.array(counts, float)
                rows += [(cid, start + timedelta(a), start + timedelta(b), mean) for a, b, mean in level_periods(x, weight * x.mean())]
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int32(), pa.date32(), pa.date32(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["cid", "first_day", "last_day", "level"])

    return series.mapInArrow(run, "cid int, first_day date, last_day date, level double")


MONTHS_OF_2024 = [(f"2024-{m:02}-01", f"2024-{m:02}-{30 + (m in (5, 7, 8))}") for m in range(4, 10)]
DEFAULT_PERIODS = (*MONTHS_OF_2024, ("2024-04-01", "2024-09-30"), ("2024-06-10", "2024-06-16"))


def store_spot_summaries(spark: SparkSession, data_dir: str, target: str, precision: int = 14, model_id: str = DEFAULT_MODEL_ID) -> None:
    """Write a sketch of the different pickup spots of each zone and day, some kilobytes at most each."""
    rides = _zoned_rides(spark, data_dir, model_id)
    # Adding zero makes -0.0 and 0.0 one spot.
    spot = F.xxhash64(F.col("lat") + 0.0, F.col("lon") + 0.0)
    write_table(reports.per_zone(rides, [F.to_date("dt").alias("day"), "cid"], F.hll_sketch_agg(spot, precision).alias("spots")), target)


def spots_in_periods(summaries: DataFrame, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """Different spots per period and zone from stored daily summaries, within about two percent."""
    days = F.array(*[F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day")) for a, b in dict.fromkeys(periods)])
    first, last = min(a for a, _ in periods), max(b for _, b in periods)
    within = F.explode(F.filter(days, lambda p: F.col("day").between(p["first_day"], p["last_day"])))
    return (summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
            .select(within.alias("p"), "cid", "spots").groupBy("p.first_day", "p.last_day", "cid")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("spots")).alias("spots")))


def pickup_spots_any_period(spark: SparkSession, data_dir: str, periods: Sequence[tuple[str, str]] = DEFAULT_PERIODS,
                            target: str | None = None) -> DataFrame:
    """How many different pickup spots each zone had in each period, by default the months of summer 2024 and more.

    The rides are read once, to store a summary per zone and day; every period is
    answered from these.
    """
    out = target or scratch_path(spark, "spot-summaries")
    store_spot_summaries(spark, data_dir, out)
    return spots_in_periods(spark.read.parquet(out), periods)
