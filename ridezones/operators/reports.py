"""Demand reports over labelled rides.

Every report is a grouped count or sum. Spark aggregates each partition
before the shuffle (partial aggregation), so a zone or base that holds a large
share of the rides sends one row per task, not its rides, across the network.
Second-level reports (peaks, shares) then work on the small grouped result.

Rides without a zone are dropped after grouping, by a test on an aggregate
(the group's count of non-null zones). A filter on the zone column itself
would be pushed below the projection that computes it and make every ride's
nearest centre be computed twice. The group of rides without a zone is one
row per task, so dropping it late costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridezones.functions.timefmt import hour_of_day, weekday_iso

# The batch job's SQL count reports, as parameterized SQL over a scored DataFrame.
COUNT_BY_CLUSTER_SQL = "SELECT prediction, count(prediction) AS count FROM {scored} GROUP BY prediction"
COUNT_BY_HOUR_SQL = "SELECT hour(dt) AS hr, count(prediction) AS ct FROM {scored} GROUP BY hour(dt)"


def count_by_cluster(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Rows per predicted zone, a null prediction included as its own group."""
    return scored.groupBy(prediction).count()


def count_by_cluster_sql(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Non-null predictions per predicted zone, through SQL (null group counts 0)."""
    return spark.sql(COUNT_BY_CLUSTER_SQL, scored=scored)


def count_by_hour(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Rides with a prediction per hour of day, over all days and zones."""
    return spark.sql(COUNT_BY_HOUR_SQL, scored=scored)


def per_zone(labelled: DataFrame, keys: list, *aggs, zones: tuple[str, ...] = ("cid",)) -> DataFrame:
    """Group by ``keys`` and aggregate, leaving out groups whose zone is null.

    A group's zone is null exactly when it counts no non-null zone, a test
    on the aggregate that the optimizer cannot push below the assignment.
    """
    marks = [F.count(z).alias(f"_zoned_{i}") for i, z in enumerate(zones)]
    grouped = labelled.groupBy(*keys).agg(*aggs, *marks)
    kept = grouped
    for i in range(len(zones)):
        kept = kept.filter(F.col(f"_zoned_{i}") > 0)
    return kept.drop(*[f"_zoned_{i}" for i in range(len(zones))])


def zone_counts(labelled: DataFrame, cid: str = "cid", out: str = "rides") -> DataFrame:
    """Rides per zone, rides without a zone left out."""
    return per_zone(labelled, [cid], F.count(F.lit(1)).alias(out), zones=(cid,))


def zone_hour_demand(labelled: DataFrame) -> DataFrame:
    """Rides per zone and hour of day; rides without a time form hour null."""
    return per_zone(labelled, ["cid", hour_of_day("dt").alias("hr")], F.count(F.lit(1)).alias("rides"))


def zone_daily_demand(labelled: DataFrame) -> DataFrame:
    """Rides per zone and calendar day."""
    return per_zone(labelled.filter(F.col("dt").isNotNull()), ["cid", F.to_date("dt").alias("day")],
                    F.count(F.lit(1)).alias("rides"))


def zone_weekday_hour_demand(labelled: DataFrame) -> DataFrame:
    """Rides per zone, ISO weekday (1 = Monday) and hour."""
    keys = ["cid", weekday_iso("dt").alias("weekday"), hour_of_day("dt").alias("hr")]
    return per_zone(labelled.filter(F.col("dt").isNotNull()), keys, F.count(F.lit(1)).alias("rides"))


def base_zone_demand(labelled: DataFrame) -> DataFrame:
    """Rides per dispatch base and zone, with the zone's share of the base.

    The share is computed on the grouped rows (at most one per base and zone),
    so a base holding most rides costs nothing extra.
    """
    grouped = per_zone(labelled, ["base", "cid"], F.count(F.lit(1)).alias("rides"))
    per_base = Window.partitionBy("base")
    return grouped.withColumn("share", F.col("rides") / F.sum("rides").over(per_base))


def peak_hour_per_zone(labelled: DataFrame) -> DataFrame:
    """Busiest hour of each zone (lowest hour on a tie), its rides and the zone total."""
    per_hour = per_zone(labelled.filter(F.col("dt").isNotNull()), ["cid", hour_of_day("dt").alias("hr")],
                        F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.col("hr")).alias("neg_hr")))
    return (per_hour.groupBy("cid")
            .agg(best.alias("b"), F.sum("n").alias("rides"))
            .select("cid", (-F.col("b.neg_hr")).cast("int").alias("peak_hr"),
                    F.col("b.n").alias("peak_rides"), "rides"))


def busiest_zone_per_hour(labelled: DataFrame) -> DataFrame:
    """Zone with most rides in each hour (lowest cid on a tie), its rides and the hour total."""
    counts = per_zone(labelled.filter(F.col("dt").isNotNull()), [hour_of_day("dt").alias("hr"), "cid"],
                      F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.col("cid")).alias("neg_cid")))
    return (counts.groupBy("hr")
            .agg(best.alias("b"), F.sum("n").alias("total"))
            .select("hr", (-F.col("b.neg_cid")).cast("int").alias("cid"),
                    F.col("b.n").alias("rides"), "total"))


def zone_cost(labelled: DataFrame) -> DataFrame:
    """Per zone: rides, sum of squared distances, mean and largest distance.

    Needs ``d2``, the squared distance to the ride's centre.
    """
    d = F.sqrt("d2")
    return per_zone(labelled, ["cid"], F.count(F.lit(1)).alias("rides"), F.sum("d2").alias("sse"),
                    F.avg(d).alias("mean_dist"), F.max(d).alias("max_dist"))


def zone_distance_quantiles(labelled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the distance to the centre.

    ``percentile_approx`` keeps a mergeable sketch per zone, so the rank error
    is at most ``rides / accuracy`` and no zone's rides meet in one place.
    """
    d = F.sqrt("d2")
    q = F.percentile_approx(d, [0.5, 0.9], accuracy)
    return (per_zone(labelled, ["cid"], F.count(F.lit(1)).alias("rides"), q.alias("q"))
            .select("cid", "rides", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_distinct_trips(labelled: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Rides and approximate distinct trips per zone (HyperLogLog++)."""
    agg = per_zone(labelled, ["cid"], F.count(F.lit(1)).alias("rides"),
                   F.approx_count_distinct("trip_id", rsd).alias("trips"))
    return agg.select("cid", "rides", F.least("trips", "rides").alias("trips"))


def assignment_shift(rides: DataFrame, cid_a: str = "cid_a", cid_b: str = "cid_b") -> DataFrame:
    """Rides per pair of zones under two models."""
    return per_zone(rides, [cid_a, cid_b], F.count(F.lit(1)).alias("rides"), zones=(cid_a, cid_b))
