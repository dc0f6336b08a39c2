"""Zone fitting jobs over the pickups of a data folder.

The fits run on the training part of the seeded hash split, so the same rides
train a model wherever the job runs. Lloyd rounds are one pass over the points
each (see :mod:`ridezones.operators.kmeans`); only centres, never rides, meet
on the driver. Costs and counts are grouped sums, partially aggregated per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridezones.functions.geometry import has_position
from ridezones.functions.timefmt import month_start
from ridezones.operators import kmeans
from ridezones.operators.split import PARTS, hash_part
from ridezones.operators.zones import ZoneModel
from ridezones.plans.zone_queries import load_stored_model
from ridezones.schema import DEFAULT_MODEL_ID
from ridezones.session import scratch_path
from ridezones.sources.models import save_model
from ridezones.sources.tables import pickups

SWEEP_KS = tuple(range(2, 13))


def positioned_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups with both coordinates present and not NaN: the fittable points."""
    return pickups(spark, data_dir).filter(has_position())


def training_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fittable points of the training part of the hash split."""
    return positioned_pickups(spark, data_dir).filter(hash_part("trip_id") == "train")


def held_out_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fittable points of the held-out part of the hash split."""
    return positioned_pickups(spark, data_dir).filter(hash_part("trip_id") == "test")


def _count_points(points: DataFrame, model: ZoneModel, out: str) -> DataFrame:
    return (model.assign(points.select("lat", "lon")).select("cid")
            .groupBy("cid").agg(F.count(F.lit(1)).alias(out)))


def fit_zones(spark: SparkSession, data_dir: str, k: int = kmeans.MLLIB_K,
              max_iter: int = kmeans.MLLIB_MAX_ITER, seed: int = kmeans.MLLIB_SEED) -> DataFrame:
    """MLlib k-means (k-means|| starts) on the training rides.

    Returns ``cid, clat, clon, points``: the fitted centres in MLlib's cluster
    order and the training points nearest to each (lowest cid on a tie).
    The centres depend on the partitioning even with a fixed seed.
    """
    train = training_points(spark, data_dir).select("lat", "lon")
    model = kmeans.mllib_zone_model(kmeans.fit_mllib(train, k, max_iter, seed))
    counts = _count_points(train, model, "points")
    return (model.to_df(spark).join(counts, "cid", "left")
            .select("cid", "clat", "clon", F.coalesce("points", F.lit(0)).alias("points")))


def fit_zones_repeatable(spark: SparkSession, data_dir: str, k: int = 10, rounds: int = 10) -> DataFrame:
    """``rounds`` Lloyd rounds on the training rides from the first ``k`` trips."""
    points = training_points(spark, data_dir).select("trip_id", "lat", "lon")
    return kmeans.fit_repeatable(points, k, rounds)


def _repeatable_model(spark: SparkSession, data_dir: str, k: int, rounds: int) -> ZoneModel:
    fitted = fit_zones_repeatable(spark, data_dir, k, rounds)
    return kmeans.models_of(fitted)[None]


def fit_and_count_zones(spark: SparkSession, data_dir: str, k: int = 10, rounds: int = 10) -> DataFrame:
    """Fit on the training rides, then count held-out rides per zone with its centre."""
    model = _repeatable_model(spark, data_dir, k, rounds)
    counts = _count_points(held_out_points(spark, data_dir), model, "rides")
    return counts.select("cid", model.centre_lat().alias("clat"), model.centre_lon().alias("clon"), "rides")


def _cost_by_part(spark: SparkSession, data_dir: str, model: ZoneModel) -> DataFrame:
    rides = positioned_pickups(spark, data_dir).select("trip_id", "lat", "lon")
    return (model.assign(rides, d2="d2")
            .select(hash_part("trip_id").alias("part"), "d2")
            .groupBy("part")
            .agg(F.count(F.lit(1)).alias("points"), F.sum("d2").alias("cost"))
            .withColumn("mean_cost", F.col("cost") / F.col("points")))


def held_out_cost(spark: SparkSession, data_dir: str, k: int = 10, rounds: int = 10) -> DataFrame:
    """Cost of the repeatable fit on its training rides and on the held-out rides."""
    return _cost_by_part(spark, data_dir, _repeatable_model(spark, data_dir, k, rounds))


def fit_zones_mllib_cost(spark: SparkSession, data_dir: str, k: int = kmeans.MLLIB_K,
                         max_iter: int = kmeans.MLLIB_MAX_ITER, seed: int = kmeans.MLLIB_SEED) -> DataFrame:
    """Cost of MLlib's k-means|| fit on the training rides and on the held-out rides.

    The same report as :func:`held_out_cost`, for the fit a zone model is
    normally made with; its centres, and so its cost, depend on partitioning.
    """
    train = training_points(spark, data_dir).select("lat", "lon")
    model = kmeans.mllib_zone_model(kmeans.fit_mllib(train, k, max_iter, seed))
    return _cost_by_part(spark, data_dir, model)


def retrain_and_promote(spark: SparkSession, data_dir: str, target: str | None = None, model_id: str = DEFAULT_MODEL_ID,
                        rounds: int = 10, max_distance: float = 0.5) -> DataFrame:
    """Refit the live model on the training rides and store the better one as the live model.

    Better is a lower cost on the held-out rides; the live model stays on a tie.
    Rides further than ``max_distance`` degrees from every live centre (senders'
    defaults, swapped coordinates) are left out. Returns both models' costs, a row
    each; the promoted model's centres are in ``target``.
    """
    live = load_stored_model(spark, data_dir, model_id)
    rides = (live.assign(positioned_pickups(spark, data_dir).select("trip_id", "lat", "lon"), d2="live")
             .filter(F.col("live") <= max_distance ** 2).select("lat", "lon", "live", hash_part("trip_id").alias("part")))
    refit = kmeans.refine(rides.filter("part = 'train'"), live, rounds)
    sums = refit.assign(rides, d2="refit").groupBy("part").agg(F.sum("live").alias("live"), F.sum("refit").alias("refit"))
    costs = {r["part"]: r for r in sums.collect()}
    cost = {(m, part): costs[part][m] if part in costs else 0.0 for m in ("live", "refit") for part in PARTS}
    better = "refit" if cost["refit", "test"] < cost["live", "test"] else "live"
    save_model(spark, refit if better == "refit" else live, target or scratch_path(spark, "live-model"))
    return spark.createDataFrame([(m, cost[m, "train"], cost[m, "test"], m == better) for m in ("live", "refit")],
                                 "model string, train_cost double, test_cost double, promoted boolean")


def zone_count_sweep(spark: SparkSession, data_dir: str, ks: Sequence[int] = SWEEP_KS,
                     rounds: int = 10) -> DataFrame:
    """Fit cost for each number of zones, all fits sharing one pass per round.

    After the fits, one more pass over the same points sums every model's
    cost; the result has one row per ``k``.
    """
    train = training_points(spark, data_dir).select("trip_id", "lat", "lon")
    fitted = kmeans.fit_sweep(train, ks, rounds)
    return (fitted.groupBy("k")
            .agg(F.count(F.lit(1)).cast("int").alias("centres"), F.first("cost").alias("cost")))


def fit_zones_per_month(spark: SparkSession, data_dir: str, k: int = 10, rounds: int = 10) -> DataFrame:
    """One repeatable fit per calendar month, all months sharing one pass per round."""
    points = (positioned_pickups(spark, data_dir).filter(F.col("dt").isNotNull())
              .select(month_start("dt").alias("month"), "trip_id", "lat", "lon"))
    return kmeans.fit_repeatable_grouped(points, "month", k, rounds).select(
        "month", "cid", "clat", "clon", "points")
