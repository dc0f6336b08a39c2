"""Structured Streaming jobs over a ride message topic.

The same column transforms as the batch jobs decode and score each
micro-batch; the zone model is loaded once, before the stream starts, and
inlined into the plan as literals, so scoring needs no join and no shuffle.

Outputs and replays
-------------------
A job with several outputs (rides, quarantine, published messages) reads and
decodes each micro-batch once in ``foreachBatch`` (a micro-batch read by
fewer tasks than there are cores is first spread over them) and writes every output
into a folder named for the batch id, replacing it. Spark replays an
unfinished batch with the same id and the same offsets after a failure, so a
replay rewrites the same folders and no row is written twice. The counting
jobs keep their per-key totals in the checkpointed state store and write those
that a trigger changed.

The running totals need no watermark: their state has one entry per zone (and
hour), whatever the length of the stream. Counts per window of ride time are
kept by broker time as well, whose watermark lets go of finished hours.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridezones.functions import codec
from ridezones.functions.timefmt import floor_minutes, hour_of_day, utc_wall_clock
from ridezones.operators import reports
from ridezones.operators.ordering import number_in_order
from ridezones.operators.zones import ZoneModel
from ridezones.schema import DEFAULT_MESSAGE_FIELD, DEFAULT_MESSAGE_KEY
from ridezones.session import shuffle_partitions, small_result_partitions
from ridezones.sources import messages as msg_io
from ridezones.sources.tables import spread_small

BATCH_COLUMN = "batch_id"
DECODED_RIDE = ["partition", "offset", "pos", "dt", "lat", "lon", "base"]
QUARANTINE = ["topic", "partition", "offset", "pos", "value", "error"]
ENRICHED = ["cid", "dt", "lat", "lon", "base", "clat", "clon"]

DECODED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("pos", T.IntegerType()), T.StructField("dt", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("base", T.StringType()),
])
ENRICHED_SCHEMA = T.StructType([
    T.StructField("cid", T.IntegerType()), T.StructField("dt", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("base", T.StringType()), T.StructField("clat", T.DoubleType()),
    T.StructField("clon", T.DoubleType()),
])

ORDERED_SCHEMA = T.StructType([*ENRICHED_SCHEMA, T.StructField("seq", T.LongType()), T.StructField(BATCH_COLUMN, T.LongType())])


@dataclass(frozen=True)
class StreamSource:
    """A topic (``fmt="kafka"``) or a folder of message files to subscribe to."""

    path: str
    fmt: str = "parquet"
    options: dict | None = None
    max_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return msg_io.message_stream(spark, self.path, self.fmt, self.options, self.max_per_trigger)


# The running counts keep one state row per zone (and hour), whatever the
# length of the stream, so a few state partitions hold them all.
MAX_STATE_PARTITIONS = 32


def start_query(spark: SparkSession, writer, checkpoint: str, available_now: bool, processing_time: str | None,
                state_partitions: int | None = None) -> StreamingQuery:
    """Start a job on its checkpoint, and wait for it if it reads what is there now."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = _start_with_partitions(spark, writer, state_partitions)
    if available_now:
        query.awaitTermination()
    return query


def _start_with_partitions(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start a query whose state has ``state_partitions`` partitions.

    A stateful query fixes its partition count from the session when it first
    starts (later starts read it from the checkpoint); the session setting is
    restored as soon as the query has started.
    """
    if not state_partitions:
        return writer.start()
    with shuffle_partitions(spark, state_partitions):
        return writer.start()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch to its own folder; a replay replaces it."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Everything a job wrote to ``folder``, batch folders merged."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(folder).drop(BATCH_COLUMN)


def decoded(messages: DataFrame) -> DataFrame:
    """Decoded ride lines with the message's position, and its raw value on lines with an error."""
    lines = codec.decode_messages(messages, keep=("topic", "partition", "offset", "value"))
    return lines.withColumn("value", F.when(F.col("error").isNotNull(), F.col("value")))


def score(rides: DataFrame, model: ZoneModel) -> DataFrame:
    """Decoded rides with their zone and its centre; rides without a zone dropped."""
    return model.score(rides.select("dt", "lat", "lon", "base")).select(*ENRICHED)


def run_decode(spark: SparkSession, source: StreamSource, rides_out: str, quarantine_out: str,
               checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Decode messages as they arrive; good lines to ``rides_out``, the rest to quarantine."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = decoded(spread_small(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(lines.filter(F.col("error").isNull()).select(*DECODED_RIDE), rides_out, batch_id)
            write_batch(lines.filter(F.col("error").isNotNull()).select(*QUARANTINE),
                         quarantine_out, batch_id)
        finally:
            lines.unpersist()

    writer = source.read(spark).writeStream.foreachBatch(each_batch)
    return start_query(spark, writer, checkpoint, available_now, processing_time)


def run_score(spark: SparkSession, source: StreamSource, model: ZoneModel, scored_out: str,
              quarantine_out: str, publish_target: str, checkpoint: str,
              publish_fmt: str = "parquet", publish_options: dict | None = None,
              key: str = DEFAULT_MESSAGE_KEY, field: str = DEFAULT_MESSAGE_FIELD,
              with_zone: bool = True, in_time_order: bool = False, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
    """Score rides as they arrive and publish them as seven-part messages.

    ``with_zone=False`` publishes the plain four-part ride line instead, for
    readers that expect exactly ``dt,lat,lon,base``.

    Each micro-batch is decoded once; lines with an error go to quarantine,
    scored rides to ``scored_out`` and, as messages, to ``publish_target``,
    which must differ from the topic being read. On Kafka the published
    messages are at-least-once; file targets are rewritten on replay.

    ``in_time_order`` publishes each micro-batch in ascending ride time, rides
    without a time first, and adds each ride's place in that order to
    ``scored_out`` as ``seq``. Message files then follow each other in that order.
    A Kafka topic gets the micro-batch from a single task, since parallel
    senders would mix it; ``max_per_trigger`` bounds what that task sends.
    """
    msg_io.check_distinct_targets(spark, source.path, publish_target, source.fmt, publish_fmt)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = decoded(spread_small(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(lines.filter(F.col("error").isNotNull()).select(*QUARANTINE),
                         quarantine_out, batch_id)
            scored = score(lines.filter(F.col("error").isNull()), model)
            if in_time_order:
                scored = number_in_order(scored, [F.col("dt").asc_nulls_first()]).withColumn("seq", F.col("seq") - 1)
            write_batch(scored, scored_out, batch_id)
            if in_time_order and publish_fmt == msg_io.KAFKA:
                scored = scored.repartition(1).sortWithinPartitions("seq")
            out = codec.encode_messages(scored, key, field, extra=("cid", "clat", "clon") if with_zone else ())
            if publish_fmt == msg_io.KAFKA:
                msg_io.write_messages(out, publish_target, publish_fmt, publish_options)
            else:
                write_batch(out, publish_target, batch_id)
        finally:
            lines.unpersist()

    writer = source.read(spark).writeStream.foreachBatch(each_batch)
    return start_query(spark, writer, checkpoint, available_now, processing_time)


def run_zone_counts(spark: SparkSession, source: StreamSource, model: ZoneModel, out: str,
                    checkpoint: str, by_hour: bool = False, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Running ride counts per zone (and hour of day), kept in checkpointed state; read them with :func:`zone_counts`.

    Each trigger adds its rides to the state and writes the totals it changed to a
    folder named for its batch id: at most one row per zone and hour.
    """
    # Lines with a decode error carry no position, so they get no zone and
    # fall in the null group, which the count leaves out.
    rides = model.assign(decoded(source.read(spark)).select("dt", "lat", "lon"))
    keys = ["cid", hour_of_day("dt").alias("hr")] if by_hour else ["cid"]
    counts = reports.per_zone(rides, keys, F.count(F.lit(1)).alias("rides"))

    writer = counts.writeStream.outputMode("update").foreachBatch(lambda changed, batch_id: write_batch(changed, out, batch_id))
    partitions = small_result_partitions(spark, MAX_STATE_PARTITIONS)
    return start_query(spark, writer, checkpoint, available_now, processing_time, state_partitions=partitions)


def zone_counts(spark: SparkSession, folder: str, by_hour: bool = False) -> DataFrame:
    """``cid, rides`` (with ``hr`` in between, if by hour) from the output of :func:`run_zone_counts`."""
    keys = ["cid", "hr"] if by_hour else ["cid"]
    rows = spark.read.schema(", ".join(f"{k} int" for k in keys) + f", rides long, {BATCH_COLUMN} long").parquet(folder)
    return rows.groupBy(*keys).agg(F.max("rides").alias("rides"))


def run_window_counts(spark: SparkSession, source: StreamSource, model: ZoneModel, out: str, checkpoint: str,
                      minutes: int = 15, max_delay: str = "24 hours", disorder: str = "1 hour",
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Ride counts per zone in windows of ride time; read them with :func:`window_counts`.

    A ride older than ``max_delay`` when its message reached the broker is dropped.
    Counts are kept per hour of broker time as well, so the state holds only the
    hours that messages still come in for, and a ride dated in the future closes
    nothing. ``disorder`` is how far messages may arrive out of broker-time order.
    Each trigger writes the totals it changed to a folder named for its batch id.
    """
    messages = source.read(spark).withWatermark("timestamp", disorder)
    rides = codec.decode_messages(messages, keep=("timestamp",), on_error="drop").filter(
        F.col("dt") >= utc_wall_clock("timestamp") - F.expr(f"INTERVAL {max_delay}"))
    counts = (model.score(rides).groupBy(F.window("timestamp", "1 hour").alias("arrived"),
                                         floor_minutes("dt", minutes).alias("window_start"), "cid")
              .agg(F.count(F.lit(1)).alias("rides")).select(F.col("arrived.start").alias("arrived"), "window_start", "cid", "rides"))

    writer = counts.writeStream.outputMode("update").foreachBatch(lambda changed, batch_id: write_batch(changed, out, batch_id))
    partitions = small_result_partitions(spark, MAX_STATE_PARTITIONS)
    return start_query(spark, writer, checkpoint, available_now, processing_time, state_partitions=partitions)


def window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``window_start, cid, rides`` from the output of :func:`run_window_counts`."""
    schema = f"arrived timestamp, window_start timestamp_ntz, cid int, rides long, {BATCH_COLUMN} long"
    latest = (spark.read.schema(schema).parquet(folder).groupBy("arrived", "window_start", "cid")
              .agg(F.max_by("rides", BATCH_COLUMN).alias("rides")))
    return latest.groupBy("window_start", "cid").agg(F.sum("rides").alias("rides"))


def _one_zero_one_nan(x: str) -> Column:
    """Doubles that compare equal as one bit pattern; state keys are compared by their bytes."""
    return F.when(F.col(x) == 0, F.lit(0.0)).when(F.isnan(x), F.lit(float("nan"))).otherwise(F.col(x))


def run_ride_table(spark: SparkSession, source: StreamSource, table: str, quarantine_out: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append each distinct ride to ``table`` once, however late its copies come.

    Rides are equal when time, position and base are. The state remembers every
    distinct ride, spread over the session's shuffle partitions by ride, so a
    trigger costs what its own messages cost. For a long stream set the RocksDB
    state store, which keeps the state on disk. Undecodable lines go to
    quarantine, where a message row read twice appears once.
    """
    lines = decoded(source.read(spark)).withColumns({c: _one_zero_one_nan(c) for c in ("lat", "lon")})
    place = ["topic", "partition", "offset", "pos"]
    once = lines.withColumns({f"_{c}": F.when(F.col("error").isNotNull(), F.col(c)) for c in place}).dropDuplicates(
        ["dt", "lat", "lon", "base", "error", *[f"_{c}" for c in place]])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Two outputs from one pass over the state.
        new = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(new.filter(F.col("error").isNull()).select("dt", "lat", "lon", "base"), table, batch_id)
            write_batch(new.filter(F.col("error").isNotNull()).select(*QUARANTINE), quarantine_out, batch_id)
        finally:
            new.unpersist()

    writer = once.writeStream.foreachBatch(each_batch)
    return start_query(spark, writer, checkpoint, available_now, processing_time)


def publish_as_files(rides: DataFrame, folder: str, key: str = DEFAULT_MESSAGE_KEY,
                     field: str = DEFAULT_MESSAGE_FIELD, min_files: int = 3) -> None:
    """Encode rides as messages into a folder of at least ``min_files`` files.

    Input with fewer partitions is spread round-robin; larger input keeps its
    partitioning, one file per task.
    """
    messages = codec.encode_messages(rides, key, field)
    if messages.rdd.getNumPartitions() < min_files:
        messages = messages.repartition(min_files)
    messages.write.mode("overwrite").parquet(folder)
