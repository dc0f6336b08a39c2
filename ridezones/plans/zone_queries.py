"""Zone reports over the ride tables of a data folder.

Each function takes a session and the folder holding ``pickups.parquet`` and
``zone_centres.parquet`` and returns a DataFrame. The stored model is loaded
once (a handful of centres) and every ride is assigned by a projection, so the
only shuffles are the grouped counts, each partially aggregated per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridezones.functions.geometry import has_position
from ridezones.operators import ordering, reports
from ridezones.operators.features import feature_array
from ridezones.operators.split import hash_part, label_hash_split, label_random_split
from ridezones.operators.zones import ZoneModel, with_nearest_per_model, with_nearest_two
from ridezones.schema import DEFAULT_MODEL_ID
from ridezones.sources.tables import pickups, zone_centres

RIDE_FIELDS = ["trip_id", "dt", "lat", "lon", "base"]


def load_stored_model(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL_ID) -> ZoneModel:
    """The centres of one stored model, read once."""
    return ZoneModel.from_table(zone_centres(spark, data_dir), model_id)


def predicted(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL_ID,
              out: str = "prediction") -> DataFrame:
    """Every pickups row with its nearest zone (null without a position)."""
    model = load_stored_model(spark, data_dir, model_id)
    return model.assign(pickups(spark, data_dir).select(*RIDE_FIELDS), cid=out)


def _with_distance(spark: SparkSession, data_dir: str, model_id: str) -> DataFrame:
    """Positioned rides with ``cid`` and ``d2``, the squared distance to it."""
    model = load_stored_model(spark, data_dir, model_id)
    rides = pickups(spark, data_dir).filter(has_position()).select("trip_id", "dt", "base", "lat", "lon")
    return model.assign(rides, cid="cid", d2="d2").drop("lat", "lon")


def ride_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_array(pickups(spark, data_dir)).select("trip_id", "features")


def assign_zone(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    return predicted(spark, data_dir, model_id)


def zone_demand_summary(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    model = load_stored_model(spark, data_dir, model_id)
    positioned = pickups(spark, data_dir).filter(has_position()).select("lat", "lon")
    counts = reports.zone_counts(model.assign(positioned))
    return counts.select("cid", model.centre_lat().alias("clat"), model.centre_lon().alias("clon"), "rides")


def zone_demand_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per zone under every stored model, from one scan of the rides."""
    models = ZoneModel.all_from_table(zone_centres(spark, data_dir))
    rides = pickups(spark, data_dir).filter(has_position()).select("lat", "lon")
    per_model = with_nearest_per_model(rides, {m: z.centres for m, z in sorted(models.items())},
                                       key="model_id", cid="cid")
    return per_model.groupBy("model_id", "cid").agg(F.count(F.lit(1)).alias("rides"))


FAR_FROM_CENTRE = 0.05


def zone_model_quality(spark: SparkSession, data_dir: str, far: float = FAR_FROM_CENTRE) -> DataFrame:
    """How well each stored model fits the same rides, to pick a model.

    Per model: positioned rides, cost (sum of squared distances to the nearest
    centre), mean distance, and the share of rides farther than ``far`` degrees
    from their centre. One scan of the rides serves every model.
    """
    models = ZoneModel.all_from_table(zone_centres(spark, data_dir))
    rides = pickups(spark, data_dir).filter(has_position()).select("lat", "lon")
    per_model = with_nearest_per_model(rides, {m: z.centres for m, z in sorted(models.items())},
                                       key="model_id", cid="cid", d2="d2")
    d = F.sqrt("d2")
    return (per_model.groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("rides"), F.sum("d2").alias("cost"), F.avg(d).alias("mean_dist"),
                 F.avg((d > F.lit(far)).cast("double")).alias("far_share")))


def rides_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_by_cluster(predicted(spark, data_dir))


def scored_rides_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_by_cluster_sql(spark, predicted(spark, data_dir))


def rides_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_by_hour(spark, predicted(spark, data_dir))


def _held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return predicted(spark, data_dir).filter(hash_part("trip_id") == "test")


def held_out_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_by_cluster(_held_out(spark, data_dir))


def held_out_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_by_hour(spark, _held_out(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return predicted(spark, data_dir, out="cid")


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_hour_demand(_labelled(spark, data_dir))


def zone_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_daily_demand(_labelled(spark, data_dir))


def zone_weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_weekday_hour_demand(_labelled(spark, data_dir))


def base_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.base_zone_demand(_labelled(spark, data_dir))


def peak_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_hour_per_zone(_labelled(spark, data_dir))


def busiest_zone_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_zone_per_hour(_labelled(spark, data_dir))


def zone_cost(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    return reports.zone_cost(_with_distance(spark, data_dir, model_id))


def zone_distance_quantiles(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    return reports.zone_distance_quantiles(_with_distance(spark, data_dir, model_id))


def approx_distinct_trips_per_zone(spark: SparkSession, data_dir: str,
                                   model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    return reports.approx_distinct_trips(_with_distance(spark, data_dir, model_id))


def rides_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled ride with its 1-based position in pickup-time order."""
    return ordering.number_in_order(_labelled(spark, data_dir), ordering.time_order())


def scored_with_centres(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Rides with a zone and that zone's centre (rides without a zone left out)."""
    model = load_stored_model(spark, data_dir, model_id)
    return model.score(pickups(spark, data_dir).select(*RIDE_FIELDS))


def earliest_rides(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return ordering.earliest(scored_with_centres(spark, data_dir), n, ordering.time_order())


def earliest_rides_per_zone(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    model = load_stored_model(spark, data_dir)
    positioned = pickups(spark, data_dir).filter(has_position() & F.col("dt").isNotNull())
    rides = model.assign(positioned.select(*RIDE_FIELDS))
    top = ordering.earliest_per_group(rides, "cid", n, ordering.time_order())
    return top.select("cid", F.col("rank").cast("int").alias("rank"), *RIDE_FIELDS)


def zone_assignment_margin(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Nearest and second-nearest zone of every positioned ride, and the gap."""
    model = load_stored_model(spark, data_dir, model_id)
    rides = pickups(spark, data_dir).filter(has_position()).select("trip_id", "lat", "lon")
    two = with_nearest_two(rides, model.centres)
    return (two.select("trip_id", "cid", F.sqrt("d2").alias("dist"), "cid2", F.sqrt("d2_2").alias("dist2"))
            .withColumn("margin", F.col("dist2") - F.col("dist")))


def model_assignment_shift(spark: SparkSession, data_dir: str, model_a: str = "zones-2024-03",
                           model_b: str = "zones-2024-06") -> DataFrame:
    a = load_stored_model(spark, data_dir, model_a)
    b = load_stored_model(spark, data_dir, model_b)
    rides = pickups(spark, data_dir).filter(has_position()).select("lat", "lon")
    return reports.assignment_shift(a.assign(b.assign(rides, cid="cid_b"), cid="cid_a"))


def zone_centre_drift(spark: SparkSession, data_dir: str, model_a: str = "zones-2024-03",
                      model_b: str = "zones-2024-06") -> DataFrame:
    """For each centre of the newer model, the nearest older centre and the distance."""
    older = load_stored_model(spark, data_dir, model_a)
    newer = zone_centres(spark, data_dir).filter(F.col("model_id") == model_b).select("cid", "clat", "clon")
    return (older.assign(newer, cid="old_cid", d2="d2", lat="clat", lon="clon")
            .select("cid", "old_cid", F.sqrt("d2").alias("shift")))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_hash_split(pickups(spark, data_dir).select("trip_id"))


def random_split_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_random_split(pickups(spark, data_dir).select("trip_id"))
