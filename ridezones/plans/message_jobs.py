"""Batch jobs that move rides through messages, tables, JSON exports and models.

Each job takes a session and the folder holding the ride tables. Jobs that
write take an optional target; without one they write to a new folder under
the session's shared checkpoint folder. A writing job returns what it wrote,
read back from the target, so the result shows what a consumer will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridezones.functions import codec
from ridezones.functions.timefmt import utc_wall_clock
from ridezones.operators.split import hash_part
from ridezones.operators.zones import ZoneModel, with_nearest_per_group
from ridezones.plans.zone_queries import RIDE_FIELDS, load_stored_model
from ridezones.schema import DEFAULT_MESSAGE_FIELD, DEFAULT_MESSAGE_KEY, DEFAULT_MODEL_ID, MESSAGE_SCHEMA, RIDE_SCHEMA
from ridezones.session import scratch_path
from ridezones.sources import messages as msg_io
from ridezones.sources import models, sinks
from ridezones.sources.tables import pickups, ride_messages, spread_small, zone_centres

DECODED_FIELDS = ["partition", "offset", "pos", "dt", "lat", "lon", "base", "error"]
LABELLED_SCHEMA = T.StructType(RIDE_SCHEMA.fields + [T.StructField("cid", T.IntegerType(), True)])


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride line of every message, typed, with its decode error if any."""
    messages = spread_small(ride_messages(spark, data_dir))
    return codec.decode_messages(messages).select(*DECODED_FIELDS)


def message_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable lines and distinct messages per error kind.

    Only rows with an error reach the aggregation; the distinct count runs as
    a grouped pre-aggregation on ``(error, topic, partition, offset)``.
    """
    messages = spread_small(ride_messages(spark, data_dir).select("topic", "partition", "offset", "value"))
    decoded = codec.decode_messages(messages, keep=("topic", "partition", "offset"))
    return (decoded.filter(F.col("error").isNotNull())
            .groupBy("error")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("topic", "partition", "offset").alias("messages")))


def message_delay_by_zone(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Per zone, how many messages arrived more than an hour after their ride.

    A message counts once in each zone it has rides in, however often its row is
    repeated. Rides without a time or a position are left out.
    """
    place = ["topic", "partition", "offset"]
    messages = spread_small(ride_messages(spark, data_dir).select(*place, "timestamp", "value"))
    rides = codec.decode_messages(messages, keep=(*place, "timestamp"), on_error="drop").filter(F.col("dt").isNotNull())
    zones = load_stored_model(spark, data_dir, model_id).assign(rides, cid="cid")
    late = utc_wall_clock("timestamp") > F.col("dt") + F.expr("INTERVAL 1 HOUR")
    return (zones.withColumn("late", late).groupBy("cid", *place).agg(F.max("late").alias("late"))
            .groupBy("cid").agg(F.count("*").alias("messages"), F.count_if("late").alias("late"))
            .filter(F.col("cid").isNotNull())
            .withColumn("late_share", F.col("late") / F.col("messages")))


def rebuild_score_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every decoded ride with its zone under the model in force when its message arrived.

    That is the model saved last by then, the greatest id among those saved at one
    instant. Older messages have no model; rides without a position have no zone.
    Models are few, so both lookups are literals in one pass over the messages.
    """
    centres = zone_centres(spark, data_dir)
    saved = centres.groupBy("model_id").agg(F.max(F.unix_micros("saved_at")).alias("at")).collect()
    saves = F.lit(None).cast("array<struct<at: bigint, model_id: string>>") if not saved else F.array(*[
        F.struct(F.lit(m["at"]).alias("at"), F.lit(m["model_id"]).alias("model_id")) for m in saved])
    in_force = F.array_max(F.filter(saves, lambda m: m["at"] <= F.unix_micros("timestamp")))["model_id"]
    messages = spread_small(ride_messages(spark, data_dir).select("partition", "offset", "value", in_force.alias("model_id")))
    rides = codec.decode_messages(messages, keep=("partition", "offset", "model_id"), on_error="drop")
    models = {m: z.centres for m, z in ZoneModel.all_from_table(centres).items()}
    out = _target(spark, target, "score-history")
    sinks.write_table(with_nearest_per_group(rides, "model_id", models).select(
        "partition", "offset", "pos", "dt", "lat", "lon", "base", "model_id", "cid"), out)
    return spark.read.parquet(out)


def publish(messages: DataFrame, target: str, fmt: str = "parquet",
            options: dict | None = None, source: str | None = None) -> DataFrame:
    """Write ``key, value`` messages to ``target`` and return this run's as read back.

    ``source``, when given, is the topic the rides came from; publishing back
    into it is refused, since every ride would then be read again forever.
    """
    spark = messages.sparkSession
    if source is not None:
        msg_io.check_distinct_targets(spark, source, target, fmt, fmt)
    before = set() if fmt == msg_io.KAFKA else sinks.output_files(spark, target)
    msg_io.write_messages(messages, target, fmt, options, mode="append")
    if fmt == msg_io.KAFKA:
        return msg_io.read_messages(messages.sparkSession, target, fmt, options).select("key", "value")
    new = sorted(sinks.output_files(spark, target) - before)
    return spark.read.schema(MESSAGE_SCHEMA).format(fmt).load(new or [target])


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or scratch_path(spark, name)


def publish_rides(spark: SparkSession, data_dir: str, target: str | None = None,
                  key: str = DEFAULT_MESSAGE_KEY, field: str = DEFAULT_MESSAGE_FIELD) -> DataFrame:
    """Every pickups row as one keyed JSON message, written to ``target``."""
    rides = pickups(spark, data_dir).select("dt", "lat", "lon", "base")
    out = _target(spark, target, "publish-rides")
    return publish(codec.encode_messages(rides, key, field), out)


def scored_rides(rides: DataFrame, model: ZoneModel) -> DataFrame:
    """Rides with a zone and its centre; rides without a position are left out.

    The model is a handful of literal centres, so scoring and the centre
    lookup are projections with no join and no shuffle.
    """
    return model.score(rides)


def score_rides(spark: SparkSession, data_dir: str, target: str | None = None,
                model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Load the stored model once, label every ride, attach its centre, write a table."""
    model = load_stored_model(spark, data_dir, model_id)
    scored = scored_rides(pickups(spark, data_dir).select(*RIDE_FIELDS), model)
    out = _target(spark, target, "scored-rides")
    sinks.write_table(scored, out)
    return spark.read.parquet(out)


def publish_scored_rides(spark: SparkSession, data_dir: str, target: str | None = None,
                         key: str = DEFAULT_MESSAGE_KEY, field: str = DEFAULT_MESSAGE_FIELD,
                         model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Scored rides as seven-part messages: the ride, then ``cid, clat, clon``."""
    model = load_stored_model(spark, data_dir, model_id)
    scored = scored_rides(pickups(spark, data_dir).select(*RIDE_FIELDS), model)
    messages = codec.encode_messages(scored, key, field, extra=("cid", "clat", "clon"))
    return publish(messages, _target(spark, target, "publish-scored"))


def export_labelled_json(spark: SparkSession, data_dir: str, target: str | None = None,
                         model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Held-out rides with their zone as JSON lines in pickup-time order.

    The sort is a range shuffle: each task writes one file of consecutive
    times, so lines ascend within and across files without one big task.
    """
    model = load_stored_model(spark, data_dir, model_id)
    held_out = model.assign(pickups(spark, data_dir).filter(hash_part("trip_id") == "test")
                            .select("dt", "lat", "lon", "base", "trip_id"))
    held_out = held_out.select("dt", "lat", "lon", "base", "cid", "trip_id")
    out = _target(spark, target, "labelled-json")
    sinks.write_json_lines(held_out, out, order_by=["dt", "trip_id"], drop=["trip_id"])
    return sinks.read_json_lines(spark, out, LABELLED_SCHEMA)


def save_and_load_model(spark: SparkSession, data_dir: str, target: str | None = None,
                        model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Store one model's centres, load them back, and check them on every ride.

    The loaded model must give every pickup the same zone as the original;
    the check is one scan of the rides, and any difference fails the job.
    """
    model = load_stored_model(spark, data_dir, model_id)
    out = _target(spark, target, "zone-model")
    models.save_model(spark, model, out)
    loaded = models.load_model(spark, out)
    rides = pickups(spark, data_dir).select("lat", "lon")
    both = loaded.assign(model.assign(rides, cid="a"), cid="b")
    differ = both.filter(~F.col("a").eqNullSafe(F.col("b"))).limit(1).count()
    if differ:
        raise ValueError(f"the model stored at {out!r} does not predict as the original")
    return loaded.to_df(spark)
