"""Streaming jobs run over the ride tables of a data folder.

Each function subscribes to the folder's ride message table as a file
stream, runs the job until every message has been read (an ``availableNow``
trigger, a bounded number of files per micro-batch), and returns the job's
final output read back from its sink. Sinks and checkpoints go to a new folder
under the session's shared checkpoint folder unless ``work_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridezones.plans.zone_queries import load_stored_model
from ridezones.schema import ALERT_SCHEMA, DEFAULT_MODEL_ID, RIDE_SCHEMA
from ridezones.session import scratch_path
from ridezones.sources.sinks import output_files
from ridezones.sources.tables import pickups, table_glob
from ridezones.streaming import jobs, watch
from ridezones.streaming.jobs import StreamSource


def message_table_source(data_dir: str, max_per_trigger: int | None = None) -> StreamSource:
    """The folder's ride message table, watched as a file stream."""
    return StreamSource(table_glob(data_dir, "ride_messages"), "parquet", None, max_per_trigger)


def _work(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return (work_dir or scratch_path(spark, name)).rstrip("/")


def stream_decode(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decoded ride lines over the whole stream; undecodable ones go to quarantine."""
    work = _work(spark, work_dir, "stream-decode")
    jobs.run_decode(spark, message_table_source(data_dir), f"{work}/rides", f"{work}/quarantine",
                    f"{work}/checkpoint")
    return jobs.read_batches(spark, f"{work}/rides", jobs.DECODED_SCHEMA)


def stream_score(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Scored rides over the whole stream, as also published to the output topic."""
    work = _work(spark, work_dir, "stream-score")
    model = load_stored_model(spark, data_dir, model_id)
    jobs.run_score(spark, message_table_source(data_dir), model, f"{work}/scored",
                   f"{work}/quarantine", f"{work}/published", f"{work}/checkpoint")
    return jobs.read_batches(spark, f"{work}/scored", jobs.ENRICHED_SCHEMA)


def _zone_counts(spark: SparkSession, data_dir: str, work_dir: str | None, by_hour: bool) -> DataFrame:
    work = _work(spark, work_dir, "stream-zone-hour-counts" if by_hour else "stream-zone-counts")
    model = load_stored_model(spark, data_dir, DEFAULT_MODEL_ID)
    jobs.run_zone_counts(spark, message_table_source(data_dir), model, f"{work}/counts",
                         f"{work}/checkpoint", by_hour=by_hour)
    return jobs.zone_counts(spark, f"{work}/counts", by_hour)


def stream_zone_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running count of decoded rides per zone, final totals."""
    return _zone_counts(spark, data_dir, work_dir, by_hour=False)


def stream_zone_hour_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running count of decoded rides per zone and hour of day, final totals."""
    return _zone_counts(spark, data_dir, work_dir, by_hour=True)


def stream_publish_in_time_order(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                 model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Scored rides as published, in ride-time order within each trigger.

    ``batch`` names the trigger and ``seq`` the ride's place in its order.
    """
    work = _work(spark, work_dir, "stream-in-order")
    model = load_stored_model(spark, data_dir, model_id)
    jobs.run_score(spark, message_table_source(data_dir), model, f"{work}/scored", f"{work}/quarantine",
                   f"{work}/published", f"{work}/checkpoint", in_time_order=True)
    return (spark.read.schema(jobs.ORDERED_SCHEMA).parquet(f"{work}/scored")
            .select(F.col(jobs.BATCH_COLUMN).alias("batch"), "seq", *jobs.ENRICHED))


def stream_zone_window_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                              model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Rides per zone in 15-minute windows of ride time, without rides over a day late."""
    work = _work(spark, work_dir, "stream-window-counts")
    model = load_stored_model(spark, data_dir, model_id)
    jobs.run_window_counts(spark, message_table_source(data_dir), model, f"{work}/counts", f"{work}/checkpoint")
    return jobs.window_counts(spark, f"{work}/counts")


def stream_ride_table(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every distinct ride of the message feed once; undecodable messages go to quarantine."""
    work = _work(spark, work_dir, "stream-ride-table")
    jobs.run_ride_table(spark, message_table_source(data_dir), f"{work}/rides", f"{work}/quarantine", f"{work}/checkpoint")
    return jobs.read_batches(spark, f"{work}/rides", RIDE_SCHEMA)


# One trigger reads every file: a stored table's files need not follow broker time.
ALL_FILES = 2**31 - 1


def stream_zone_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None, first_day: str = "2024-04-29",
                       model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Zones whose demand left its usual range, the first day of each time."""
    work = _work(spark, work_dir, "stream-zone-alerts")
    model = load_stored_model(spark, data_dir, model_id)
    watch.run_zone_alerts(spark, message_table_source(data_dir, ALL_FILES), model, f"{work}/alerts", f"{work}/state",
                          f"{work}/checkpoint", first_day)
    return jobs.read_batches(spark, f"{work}/alerts", ALERT_SCHEMA)


def stream_refit_zones(spark: SparkSession, data_dir: str, work_dir: str | None = None, model_id: str = "zones-2024-03") -> DataFrame:
    """The zone centres after each week of the feed, which they slowly follow."""
    work = _work(spark, work_dir, "stream-refit-zones")
    model = load_stored_model(spark, data_dir, model_id)
    watch.run_refit(spark, message_table_source(data_dir, ALL_FILES), model, f"{work}/updates", f"{work}/state", f"{work}/checkpoint")
    return watch.zone_updates(spark, f"{work}/updates")


def publish_then_score(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       model_id: str = DEFAULT_MODEL_ID, min_files: int = 3) -> DataFrame:
    """Publish pickups as message files, score them as a stream, then restart.

    The stream reads one file per trigger. The second start on the same
    checkpoint finds every file already done and adds nothing. So does a later
    run into the same ``work_dir``: messages published there are not written again.
    """
    work = _work(spark, work_dir, "publish-then-score")
    model = load_stored_model(spark, data_dir, model_id)
    rides = pickups(spark, data_dir).select("dt", "lat", "lon", "base")
    # The stream starts only once all messages are published, so its checkpoint shows that they are.
    if not output_files(spark, f"{work}/checkpoint"):
        jobs.publish_as_files(rides, f"{work}/messages", min_files=min_files)
    source = StreamSource(f"{work}/messages", "parquet", None, 1)
    for _ in range(2):
        jobs.run_score(spark, source, model, f"{work}/scored", f"{work}/quarantine",
                       f"{work}/published", f"{work}/checkpoint")
    return jobs.read_batches(spark, f"{work}/scored", jobs.ENRICHED_SCHEMA)
