"""Streaming jobs that watch the feed or learn from it.

Lost rides come from an outer join of two streams, whose state Spark keeps. The
alerts and the zone centres that follow the feed need only counts and sums of each
trigger, some numbers per zone. These jobs add them up in the micro-batch, so no
zone's rides meet in one task, and keep what later triggers need in a small table
per batch id. Spark replays an unfinished micro-batch with the same id; it then
starts from the same earlier table and writes the same result, so nothing counts
twice. Both read the feed in order of broker time, in triggers of any size.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridezones.functions import codec
from ridezones.functions.timefmt import utc_wall_clock
from ridezones.operators import reports
from ridezones.operators.zones import ZoneModel
from ridezones.sources.tables import spread_small
from ridezones.streaming.jobs import BATCH_COLUMN, StreamSource, start_query, write_batch

PLACE = ["topic", "partition", "offset"]


def run_lost_rides(spark: SparkSession, feed: DataFrame, published: DataFrame, out: str, checkpoint: str, within: str = "1 hour",
                   disorder: str = "1 minute", available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Report the rides of messages that were not published ``within`` this time of reaching the broker.

    ``feed`` is a message stream, each message once. ``published`` is a stream of
    ``topic, partition, offset, published``: which message was published, and when.
    Both may be out of order by ``disorder``. The state holds messages whose time is
    still open, and publications that may come before their message. A message is
    reported when both streams have passed its time, so on a quiet feed let
    heartbeats go on: messages without a ride, published like any other.
    """
    waiting = feed.select(*PLACE, "timestamp", "value").withWatermark("timestamp", disorder)
    done = published.select(*[F.col(c).alias(f"_{c}") for c in PLACE], "published").withWatermark("published", disorder)
    same = [F.col(c) == F.col(f"_{c}") for c in PLACE]
    in_time = (F.col("published") >= F.col("timestamp")) & (F.col("published") <= F.col("timestamp") + F.expr(f"INTERVAL {within}"))
    lost = waiting.join(done, [*same, in_time], "left_outer").where("_offset IS NULL")
    rides = codec.decode_messages(lost, keep=PLACE, on_error="drop").drop("error")
    writer = rides.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: write_batch(batch, out, batch_id))
    return start_query(spark, writer, checkpoint, available_now, processing_time)


def _kept(spark: SparkSession, state: str, batch_id: int, schema: str) -> DataFrame:
    """What the trigger before ``batch_id`` kept; the ids of triggers follow each other."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{state}/{BATCH_COLUMN}={batch_id - 1}")


ALERT_STATE = "day date, cid int, rides long, seen timestamp_ntz"


def run_zone_alerts(spark: SparkSession, source: StreamSource, model: ZoneModel, out: str, state: str, checkpoint: str,
                    first_day: str, usual_days: int = 28, width: float = 3.0, max_delay: str = "24 hours",
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Write an alert when a zone's daily demand leaves its usual range.

    A day is judged once broker time is a day past its end, from ``first_day`` on.
    ``usual`` is the mean of the zone's ``usual_days`` days before. A day is high or
    low if it lies more than ``width`` times the square root of ``usual`` above or
    below; it gives an alert unless the day before was judged the same. Every zone
    of ``model`` is judged, with rides or without. Rides older than ``max_delay``
    when their message reached the broker don't count.

    ``state`` keeps a count per zone and day, for the days that later ones compare with.
    """
    first = date.fromisoformat(first_day)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        before = _kept(spark, state, batch_id, ALERT_STATE)
        seen = before.agg(F.max("seen")).first()[0] or datetime.min
        latest = Observation()
        messages = spread_small(batch.select("timestamp", "value")).observe(latest, F.max(utc_wall_clock("timestamp")).alias("seen"))
        rides = codec.decode_messages(messages, keep=("timestamp",), on_error="drop").where(
            F.col("dt") >= utc_wall_clock("timestamp") - F.expr(f"INTERVAL {max_delay}"))
        fresh = reports.per_zone(model.assign(rides), [F.to_date("dt").alias("day"), "cid"], F.count("*").alias("rides"))
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fresh.count()
            now = max(seen, latest.get["seen"] or seen)
            counts = before.where("cid IS NOT NULL").select("day", "cid", "rides").unionByName(fresh).groupBy("day", "cid").agg(F.sum("rides").alias("rides"))
            judged, due = (max(t.date() - timedelta(2), first - timedelta(1)) if t > datetime.min + timedelta(2) else first - timedelta(1) for t in (seen, now))
            write_batch(_alerts(counts, model, judged, due, first, usual_days, width), out, batch_id)
            # The next day to judge looks back so far, and so does the day before it.
            later = counts.where(F.col("day") >= F.lit(due - timedelta(usual_days))).withColumn("seen", F.lit(None).cast("timestamp_ntz"))
            write_batch(later.unionByName(spark.createDataFrame([(None, None, 0, now)], ALERT_STATE)).coalesce(1), state, batch_id)
        finally:
            fresh.unpersist()

    return start_query(spark, source.read(spark).writeStream.foreachBatch(each_batch), checkpoint, available_now, processing_time)


def _alerts(counts: DataFrame, model: ZoneModel, judged: date, due: date, first: date, usual_days: int, width: float) -> DataFrame:
    """Alerts of the days after ``judged`` up to ``due``; days without rides count as zero."""
    spark = counts.sparkSession
    days = F.sequence(F.lit(judged - timedelta(usual_days)), F.lit(max(due, judged)))
    every = model.to_df(spark).select("cid", F.explode(days).alias("day")).join(counts, ["cid", "day"], "left").fillna(0, ["rides"])
    zone = Window.partitionBy("cid").orderBy("day")
    gap = F.col("rides") - F.col("usual")
    kind = F.when((F.col("day") >= F.lit(first)) & (F.abs(gap) > width * F.sqrt("usual")), F.when(gap > 0, "high").otherwise("low"))
    kinds = (every.withColumn("usual", F.avg("rides").over(zone.rowsBetween(-usual_days, -1))).withColumn("kind", kind)
             .withColumn("_before", F.lag("kind").over(zone)))
    return (kinds.where((F.col("day") > F.lit(judged)) & (F.col("day") <= F.lit(due)) & F.col("kind").isNotNull() & ~F.col("kind").eqNullSafe(F.col("_before")))
            .select("cid", "day", "kind", "rides", "usual"))


WEEK_STATE = "week date, cid int, clat double, clon double, slat decimal(38,12), slon decimal(38,12), rides long"
UPDATES = "week date, cid int, clat double, clon double, rides long"


def run_refit(spark: SparkSession, source: StreamSource, model: ZoneModel, out: str, state: str, checkpoint: str, keep: float = 0.8,
              max_distance: float = 0.5, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Move the zone centres once a week of broker time; read them with :func:`zone_updates` or :func:`live_model`.

    The rides of a week are assigned to the centres that the week began with, and
    each centre with rides moves to ``keep`` times its position plus the rest times
    their mean position. Rides further than ``max_distance`` degrees from every
    centre are left out. The open week's update is stored too and replaced as more
    of its rides come. ``state`` holds the sums of the open week, a row per zone;
    they are exact, so the split into triggers changes no centre.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        week = F.trunc(F.to_date(utc_wall_clock("timestamp")), "week").alias("week")
        rides = codec.decode_messages(spread_small(batch.select(week, "value")), keep=("week",), on_error="drop").select("week", "lat", "lon")
        rides = rides.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            kept = _kept(spark, state, batch_id, WEEK_STATE).collect()
            start = kept[0]["week"] if kept else None
            zones = {r["cid"]: list(r[2:]) for r in kept} or {c: [a, b, Decimal(0), Decimal(0), 0] for c, a, b in model.centres}
            updates = []
            weeks = sorted(r["week"] for r in rides.select("week").distinct().collect())
            for i, monday in enumerate(weeks):
                if start is None or monday > start:
                    if start is not None:
                        zones = {c: [*_moved(z, keep), Decimal(0), Decimal(0), 0] for c, z in zones.items()}
                    start = monday
                now = ZoneModel.from_centres((c, *z[:2]) for c, z in zones.items())
                near = now.assign(rides.where(F.col("week") == F.lit(monday)), d2="d2").where(F.col("d2") <= max_distance ** 2)
                for r in near.groupBy("cid").agg(F.sum(F.col("lat").cast("decimal(38,12)")), F.sum(F.col("lon").cast("decimal(38,12)")), F.count("*")).collect():
                    zones[r[0]][2:] = [x + y for x, y in zip(zones[r[0]][2:], r[1:])]
                if i + 1 == len(weeks) or weeks[i + 1] > start:
                    updates += [(start, c, *_moved(z, keep), z[4]) for c, z in zones.items()]
            write_batch(spark.createDataFrame(updates, UPDATES).coalesce(1), out, batch_id)
            open_week = [(start, c, *z) for c, z in zones.items()] if start else []
            write_batch(spark.createDataFrame(open_week, WEEK_STATE).coalesce(1), state, batch_id)
        finally:
            rides.unpersist()

    return start_query(spark, source.read(spark).writeStream.foreachBatch(each_batch), checkpoint, available_now, processing_time)


def _moved(zone: list, keep: float) -> tuple[float, float]:
    lat, lon, slat, slon, n = zone
    return (keep * lat + (1 - keep) * float(slat) / n, keep * lon + (1 - keep) * float(slon) / n) if n else (lat, lon)


def zone_updates(spark: SparkSession, folder: str) -> DataFrame:
    """``week, cid, clat, clon, rides`` from the output of :func:`run_refit`: the centres after each week."""
    rows = spark.read.schema(f"{UPDATES}, {BATCH_COLUMN} long").parquet(folder)
    return (rows.groupBy("week", "cid").agg(F.max_by(F.struct("clat", "clon", "rides"), BATCH_COLUMN).alias("u"))
            .select("week", "cid", "u.clat", "u.clon", "u.rides"))


def live_model(spark: SparkSession, folder: str) -> ZoneModel:
    """The centres after the last update that :func:`run_refit` stored."""
    updates = zone_updates(spark, folder)
    return ZoneModel.from_table(updates.join(updates.agg(F.max("week").alias("week")), "week"))
