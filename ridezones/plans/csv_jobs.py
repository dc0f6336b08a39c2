"""Jobs over headerless ride CSV exports: ingest, publish, score, and the batch job.

The exports are read with a fixed four-column schema, no header and no type
guessing, so a file's rows never depend on what the reader sees first. Each
job takes the path of the exports (a file, a folder, or a glob) and writes its
result to a target folder, replacing an earlier run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridezones.functions import codec
from ridezones.functions.geometry import has_position
from ridezones.operators import kmeans, reports
from ridezones.operators.split import SPLIT_SEED, TRAIN_WEIGHTS, random_split
from ridezones.operators.zones import ZoneModel
from ridezones.plans.message_jobs import LABELLED_SCHEMA, publish
from ridezones.schema import DEFAULT_MESSAGE_FIELD, DEFAULT_MESSAGE_KEY, RIDE_COLUMNS
from ridezones.sources import models, sinks
from ridezones.sources.csv import read_ride_csv, read_ride_csv_lines


def ingest_ride_csv(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Store ride exports as a typed Parquet table and return the stored rows."""
    sinks.write_table(read_ride_csv(spark, csv_path), target)
    return spark.read.parquet(target)


def check_ride_exports(spark: SparkSession, csv_path: str) -> DataFrame:
    """Per export file: its rows, those without a time or a position, repeated lines, and the time covered.

    ``repeats`` counts the rows whose exact line text stands earlier in the same file.
    """
    return (read_ride_csv_lines(spark, csv_path).groupBy("file")
            .agg(F.count("*").alias("csv_rows"), F.count_if(F.col("dt").isNull()).alias("no_time"),
                 F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("no_position"),
                 (F.count("*") - F.count_distinct("line")).alias("repeats"),
                 F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")))


def publish_csv_rides(spark: SparkSession, csv_path: str, target: str, fmt: str = "parquet",
                      options: dict | None = None, key: str = DEFAULT_MESSAGE_KEY,
                      field: str = DEFAULT_MESSAGE_FIELD) -> DataFrame:
    """Every CSV row as one keyed JSON message on ``target``."""
    rides = read_ride_csv(spark, csv_path)
    return publish(codec.encode_messages(rides, key, field), target, fmt, options)


def score_csv_rides(spark: SparkSession, csv_path: str, model: ZoneModel, target: str) -> DataFrame:
    """Label every CSV row with its zone and write JSON lines in ascending time.

    Rows without a usable position keep a null zone. Equal times are spread
    over tasks by the other columns, so a busy second never lands in one task.
    """
    labelled = model.assign(read_ride_csv(spark, csv_path))
    sinks.write_json_lines(labelled, target, order_by=["dt", "lat", "lon", "base"])
    return sinks.read_json_lines(spark, target, LABELLED_SCHEMA)


@dataclass
class TrainReport:
    """Where the batch job put its outputs, and the fitted zones."""

    model: ZoneModel
    model_path: str
    labelled_path: str
    by_cluster_path: str
    by_cluster_sql_path: str
    by_hour_path: str


def train_and_report(spark: SparkSession, csv_path: str, out_dir: str, publish_target: str | None = None,
                     k: int = kmeans.MLLIB_K, max_iter: int = kmeans.MLLIB_MAX_ITER,
                     seed: int = kmeans.MLLIB_SEED, split_seed: int = SPLIT_SEED) -> TrainReport:
    """The batch job: publish, split, fit, label the held-out part, report, save.

    1. Every CSV row is published as a message (when ``publish_target`` is set).
    2. All rides are persisted and split at random 70/30.
    3. MLlib k-means is fitted on the training rides that have a position.
    4. The held-out rides are labelled and counted per zone (DataFrame and SQL
       forms) and per hour of day. Rides without a position have a null zone.
    5. The model is saved, and the labelled rides are exported as JSON lines in
       ascending time. Every output replaces an earlier run.
    """
    out_dir = out_dir.rstrip("/")
    rides = read_ride_csv(spark, csv_path)
    if publish_target:
        publish(codec.encode_messages(rides), publish_target)
    (train, test), points = random_split(rides, TRAIN_WEIGHTS, split_seed)
    try:
        fitted = kmeans.fit_mllib(train.filter(has_position()), k, max_iter, seed)
        model = kmeans.mllib_zone_model(fitted)
        scored = model.assign(test.select(*RIDE_COLUMNS), cid="prediction")
        paths = {name: f"{out_dir}/{name}" for name in ("model", "labelled", "by_cluster",
                                                        "by_cluster_sql", "by_hour")}
        sinks.write_table(reports.count_by_cluster(scored), paths["by_cluster"])
        sinks.write_table(reports.count_by_cluster_sql(spark, scored), paths["by_cluster_sql"])
        sinks.write_table(reports.count_by_hour(spark, scored), paths["by_hour"])
        models.save_model(spark, model, paths["model"])
        labelled = scored.withColumnRenamed("prediction", "cid")
        sinks.write_json_lines(labelled, paths["labelled"], order_by=["dt", "lat", "lon", "base"])
    finally:
        points.unpersist()
    return TrainReport(model, paths["model"], paths["labelled"], paths["by_cluster"],
                       paths["by_cluster_sql"], paths["by_hour"])


def report_table(spark: SparkSession, path: str) -> DataFrame:
    """Read back one report written by :func:`train_and_report`."""
    return spark.read.parquet(path)


def zone_sizes(spark: SparkSession, report: TrainReport) -> DataFrame:
    """Held-out rides per fitted zone with its centre, from the job's report."""
    counts = report_table(spark, report.by_cluster_path).withColumnRenamed("prediction", "cid")
    return (report.model.to_df(spark).join(counts, "cid", "left")
            .select("cid", "clat", "clon", F.coalesce("count", F.lit(0)).alias("rides")))
