"""Zone fitting by k-means.

Two fits are offered:

* :func:`fit_mllib` - Spark MLlib's k-means with parallel random starts
  (k-means||), the fit a zone model is normally made with. Its result depends
  on partitioning even with a fixed seed.
* :func:`fit_repeatable` - a fixed number of Lloyd rounds from a fixed start,
  giving the same centres on any cluster. Each round is one pass over the
  points: a projection assigns every point to its nearest centre and a grouped
  sum (partially aggregated in each task) yields the new means. Coordinates are
  summed as exact decimals, so the order of addition cannot change a centre.

Several fits can share one pass per round: one fit per group of points (per
month, say) with :func:`fit_repeatable_grouped`, or several values of ``k``
over the same points with :func:`fit_sweep`. Only the centres (groups times k
rows) reach the driver between rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridezones.functions.geometry import has_position
from ridezones.sources.tables import spread_small
from ridezones.operators.ordering import earliest_per_group
from ridezones.operators.zones import ZoneModel, with_nearest_per_group

# Exact sums: 12 decimals keep every 6-decimal coordinate exact, and the 26
# integer digits leave room for any coordinate sum a real table can reach.
_SUM_TYPE = "decimal(38,12)"

# About so many groups are fitted together; more are fitted in turns.
FITS_AT_ONCE = 1024

# Parameters of the standard zone fit: 10 zones, 10 iterations, k-means|| with 2 steps.
MLLIB_K = 10
MLLIB_MAX_ITER = 10
MLLIB_SEED = -1689246527
MLLIB_TOL = 1e-4
MLLIB_INIT_STEPS = 2


def fit_mllib(rides: DataFrame, k: int = MLLIB_K, max_iter: int = MLLIB_MAX_ITER,
              seed: int = MLLIB_SEED, tol: float = MLLIB_TOL, init_steps: int = MLLIB_INIT_STEPS):
    """Fit MLlib ``KMeans`` on ``lat, lon``; rides without a position are skipped.

    Returns the ``KMeansModel``. The seed is always passed: PySpark's default
    seed is derived from a string hash that changes between processes.
    """
    from pyspark.ml.clustering import KMeans

    from ridezones.operators.features import assemble_features

    points = assemble_features(rides)
    kmeans = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol, initMode="k-means||",
                    initSteps=init_steps, featuresCol="features", predictionCol="prediction")
    return kmeans.fit(points)


def mllib_zone_model(model) -> ZoneModel:
    """The centres of a fitted MLlib model, in cluster-index order."""
    return ZoneModel.from_points([(float(c[0]), float(c[1])) for c in model.clusterCenters()])


def _first_points(points: DataFrame, k: int, group: str) -> dict:
    """Per group, (cid, lat, lon) of the points with the k smallest distinct trip ids."""
    out: dict = {}
    first = earliest_per_group(points, group, k, [F.col("trip_id").asc()], "_r")
    for row in first.select(F.col(group).alias("_g"), "_r", "lat", "lon").collect():
        out.setdefault(row["_g"], []).append((int(row["_r"]) - 1, float(row["lat"]), float(row["lon"])))
    return {g: sorted(v) for g, v in out.items()}


def _round_sums(assigned: DataFrame, keys: list[str]) -> DataFrame:
    return (assigned.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("points"),
                 F.sum(F.col("lat").cast(_SUM_TYPE)).alias("slat"),
                 F.sum(F.col("lon").cast(_SUM_TYPE)).alias("slon"))
            .select(*keys, "points",
                    (F.col("slat").cast("double") / F.col("points")).alias("mlat"),
                    (F.col("slon").cast("double") / F.col("points")).alias("mlon")))


def _means(assigned: DataFrame) -> list[tuple]:
    """``(fit key, cid, points, mean lat, mean lon)`` of rows ``_g, cid, lat, lon``."""
    return [tuple(r) for r in _round_sums(assigned, ["_g", "cid"]).collect()]


def _whole_parts(x: np.ndarray) -> list[np.ndarray]:
    """``x`` to 12 decimals as whole degrees, millionths and millionths of those.

    Sums of whole numbers are exact, so the order of addition cannot change a centre.
    """
    whole = np.floor(x)
    millionths = (x - whole) * 1e6
    return [whole, np.floor(millionths), np.rint((millionths - np.floor(millionths)) * 1e6)]


def _sweep_means(points: DataFrame, models: dict) -> tuple[list[tuple], dict]:
    """The means of :func:`_means` for several models over the same points, and each model's cost.

    A point has a nearest centre in every model. Each task adds them up as arrays,
    so only a row per model and centre leaves a batch, never one per point and model.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lat, lon = (batch.column(i).to_numpy() for i in range(2))
            parts = _whole_parts(lat) + _whole_parts(lon)
            for key, centres in models.items():
                far = np.stack([(lat - a) * (lat - a) + (lon - b) * (lon - b) for _, a, b in centres])
                nearest = far.argmin(axis=0)
                n = np.bincount(nearest, minlength=len(centres))
                sums = [np.bincount(nearest, x, len(centres)).astype(np.int64) for x in parts]
                cost = np.bincount(nearest, far.min(axis=0), len(centres))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), key, np.int32)), pa.array([c[0] for c in centres], pa.int32()),
                     pa.array(n), *map(pa.array, sums), pa.array(cost)], names)

    names = ["_g", "cid", "n", "a0", "a1", "a2", "o0", "o1", "o2", "cost"]
    kinds = ["int", "int"] + ["long"] * 7 + ["double"]
    sums = (points.select("lat", "lon").mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds))))
            .groupBy("_g", "cid").agg(*[F.sum(c).alias(c) for c in names[2:]]))
    means, costs = [], {}
    for r in sums.orderBy("_g", "cid").collect():
        costs[r["_g"]] = costs.get(r["_g"], 0.0) + r["cost"]
        if r["n"]:
            lat, lon = (((r[c + "0"] * 10**6 + r[c + "1"]) * 10**6 + r[c + "2"]) / 10**12 for c in "ao")
            means.append((r["_g"], r["cid"], r["n"], lat / r["n"], lon / r["n"]))
    return means, costs


def _lloyd(points: DataFrame, start: dict, rounds: int, means) -> tuple[dict, dict]:
    """Run Lloyd rounds for every fit key in ``start`` at once.

    ``means(points, centres)`` returns what :func:`_means` does, for the points
    assigned to ``centres``. Returns the final centres and the point counts of the
    last round, both keyed by fit key.
    """
    centres = {g: list(c) for g, c in start.items()}
    counts: dict = {g: {} for g in centres}
    for _ in range(rounds):
        moved = {g: {} for g in centres}
        counts = {g: {} for g in centres}
        for g, cid, n, lat, lon in means(points, centres):
            moved[g][cid] = (lat, lon)
            counts[g][cid] = n
        centres = {g: [(cid, *moved[g].get(cid, (lat, lon))) for cid, lat, lon in cs]
                   for g, cs in centres.items()}
    return centres, counts


def _prepared(points: DataFrame, cols: list[str]) -> DataFrame:
    """The fittable points, persisted for the rounds.

    Input read as fewer partitions than the cluster has cores (one small
    file, say) is spread round-robin once, so every round uses every core;
    larger input keeps its partitioning and is not shuffled. Infinite
    coordinates have no mean and are left out, as missing ones are.
    """
    finite = (F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf"))
    return spread_small(points.filter(has_position() & finite).select(*cols)).persist(StorageLevel.MEMORY_AND_DISK)


def _result(spark, centres: dict, counts: dict, group_type: str | None) -> DataFrame:
    rows = [(g, cid, lat, lon, counts.get(g, {}).get(cid, 0))
            for g, cs in centres.items() for cid, lat, lon in cs]
    schema = f"_g {group_type or 'int'}, cid int, clat double, clon double, points long"
    return spark.createDataFrame(rows, schema)


def fit_repeatable(points: DataFrame, k: int = 10, rounds: int = 10) -> DataFrame:
    """Fit ``k`` centres by ``rounds`` Lloyd rounds from the first ``k`` trips.

    ``points`` has ``trip_id, lat, lon``; points without a position are left
    out and repeated rows count each time. Centre ``i`` starts at the point
    with the (i+1)-th smallest distinct trip id; a centre that gets no points
    stays where it is. Returns ``cid, clat, clon, points`` with ``points`` the
    count assigned in the last round. Fewer distinct trips than ``k`` give
    fewer centres.
    """
    out = fit_repeatable_grouped(points.withColumn("_one", F.lit(0)), "_one", k, rounds)
    return out.drop("_one")


def fit_repeatable_grouped(points: DataFrame, group: str, k: int = 10, rounds: int = 10) -> DataFrame:
    """:func:`fit_repeatable` for each value of ``group`` separately, in one pass per round.

    Each point only meets its own group's centres, so a round costs one scan
    whatever the number of groups. Past ``FITS_AT_ONCE`` groups, hashed shares of
    them are fitted one after the other. Rows without a group are left out.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = points.sparkSession
    group_type = dict(points.dtypes)[group]
    pts = _prepared(points.filter(F.col(group).isNotNull()), [group, "trip_id", "lat", "lon"])

    def assign(p, centres):
        labelled = with_nearest_per_group(p, group, centres, cid="cid")
        return _means(labelled.select(F.col(group).alias("_g"), "cid", "lat", "lon"))

    centres, counts = {}, {}
    try:
        turns = max(1, math.ceil(pts.select(group).distinct().count() / FITS_AT_ONCE))
        for turn in range(turns):
            share = pts if turns == 1 else pts.filter(F.pmod(F.xxhash64(group), F.lit(turns)) == turn)
            fitted, sizes = _lloyd(share, _first_points(share, k, group), rounds, assign)
            centres |= fitted
            counts |= sizes
    finally:
        pts.unpersist()
    return _result(spark, centres, counts, group_type).withColumnRenamed("_g", group)


def refine(points: DataFrame, model: ZoneModel, rounds: int = 10) -> ZoneModel:
    """``model`` after ``rounds`` Lloyd rounds over ``points`` (``lat, lon``); ids stay.

    Points without a position are left out; a centre that gets no points stays.
    """
    pts = _prepared(points, ["lat", "lon"])
    try:
        centres, _ = _lloyd(pts, {0: model.centres}, rounds, lambda p, now: _means(
            ZoneModel.from_centres(now[0]).assign(p).select(F.lit(0).alias("_g"), "cid", "lat", "lon")))
    finally:
        pts.unpersist()
    return ZoneModel.from_centres(centres[0])


def fit_sweep(points: DataFrame, ks: Sequence[int], rounds: int = 10) -> DataFrame:
    """Fit one model per ``k`` in ``ks`` over the same points, in one pass per round.

    Each round finds every model's nearest centre for a batch of points at once
    and sums them by ``(k, cid)`` within the task. A last pass over the
    same persisted points sums each model's cost: the squared distance from
    every point to its nearest final centre. Returns
    ``k, cid, clat, clon, points, cost``, the cost repeated on each centre
    of its model.
    """
    ks = sorted(set(int(k) for k in ks))
    if not ks or ks[0] < 1:
        raise ValueError("each k must be at least 1")
    spark = points.sparkSession
    pts = _prepared(points, ["trip_id", "lat", "lon"])
    try:
        first = _first_points(pts.withColumn("_one", F.lit(0)), ks[-1], "_one").get(0, [])
        start = {k: first[:k] for k in ks if first}
        centres, counts = _lloyd(pts, start, rounds, lambda p, now: _sweep_means(p, now)[0])
        _, costs = _sweep_means(pts, centres)
    finally:
        pts.unpersist()
    fitted = _result(spark, centres, counts, "int").withColumnRenamed("_g", "k")
    cost_rows = spark.createDataFrame([(int(k), costs.get(k, 0.0)) for k in centres], "k int, cost double")
    return fitted.join(cost_rows, "k")


def models_of(fitted: DataFrame, group: str | None = None) -> dict:
    """Fitted centre rows as zone models, keyed by group value."""
    out: dict = {}
    for r in fitted.collect():
        g = r[group] if group else None
        out.setdefault(g, []).append((r["cid"], r["clat"], r["clon"]))
    return {g: ZoneModel.from_centres(cs) for g, cs in out.items()}
