"""Written outputs: JSON export order and round trip, model storage, splits."""

import glob
import json
import math
import os

import duckdb
import pytest

from ridezones.operators.split import label_random_split
from ridezones.operators.zones import ZoneModel
from ridezones.plans import message_jobs as mj
from ridezones.plans import zone_queries as zq
from ridezones.sources import models, sinks
from tests.conftest import data_dir


def test_export_lines_ascend_within_and_across_files(spark, scratch):
    d = data_dir("sf0.01")
    # Keep AQE from merging the small export into one file, so order across files shows.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mj.export_labelled_json(spark, d, target=f"{scratch}/export")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(glob.glob(os.path.join(scratch, "export", "part-*.json")))
    assert len(files) > 1
    times = []
    for path in files:
        with open(path) as fh:
            times += [json.loads(line).get("dt") for line in fh]
    keys = [(t is not None, t or "") for t in times]
    assert keys == sorted(keys)


def test_export_round_trip_keeps_every_bit(spark, scratch):
    # Made-up rides with microseconds, NaN, non-ASCII text and nulls.
    rows = [(1, __import__("datetime").datetime(2024, 5, 1, 8, 0, 0, 123456), 40.123456789012345, float("nan"), " b0 Ünï ", 3),
            (2, None, None, -73.9, None, None)]
    df = spark.createDataFrame(rows, "trip_id long, dt timestamp_ntz, lat double, lon double, base string, cid int")
    sinks.write_json_lines(df.drop("trip_id"), f"{scratch}/out")
    back = sorted(sinks.read_json_lines(spark, f"{scratch}/out", mj.LABELLED_SCHEMA).collect(),
                  key=lambda r: r["dt"] is not None)
    assert back[0]["dt"] is None and back[0]["lat"] is None and back[0]["lon"] == -73.9
    assert back[1]["dt"].microsecond == 123456
    assert back[1]["lat"] == 40.123456789012345 and math.isnan(back[1]["lon"])
    assert back[1]["base"] == " b0 Ünï " and back[1]["cid"] == 3


def test_export_overwrites_previous_run(spark, scratch):
    d = data_dir("sf0.001")
    first = mj.export_labelled_json(spark, d, target=f"{scratch}/export").count()
    second = mj.export_labelled_json(spark, d, target=f"{scratch}/export").count()
    assert first == second


def test_saved_model_predicts_like_the_original(spark, scratch):
    d = data_dir("sf0.01")
    original = zq.load_stored_model(spark, d, "zones-legacy")
    models.save_model(spark, original, f"{scratch}/model")
    models.save_model(spark, original, f"{scratch}/model")
    loaded = models.load_model(spark, f"{scratch}/model")
    assert loaded == original
    rides = zq.pickups(spark, d)
    diff = loaded.assign(original.assign(rides, cid="a"), cid="b").filter("a <=> b").count()
    assert diff == rides.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_random_split_is_complete_and_near_seventy_percent(spark, folder):
    d = data_dir(folder)
    parts = zq.random_split_rides(spark, d).collect()
    n = duckdb.sql(f"SELECT count(*) FROM '{d}/pickups.parquet'").fetchall()[0][0]
    assert len(parts) == n
    assert {r["part"] for r in parts} <= {"train", "test"}
    share = sum(r["part"] == "train" for r in parts) / n
    assert abs(share - 0.7) <= (0.015 if n >= 10000 else 0.06)


def test_random_split_labels_every_row_once(spark):
    df = spark.range(5000).withColumnRenamed("id", "trip_id")
    labelled = label_random_split(df)
    assert labelled.count() == 5000
    assert labelled.select("trip_id").distinct().count() == 5000


def test_zone_model_refuses_repeated_ids(spark):
    # A made-up centre table that repeats a zone id.
    table = spark.createDataFrame([("m", 0, 1.0, 2.0), ("m", 0, 3.0, 4.0)], "model_id string, cid int, clat double, clon double")
    with pytest.raises(ValueError):
        ZoneModel.from_table(table, "m")


def test_join_centres_is_an_inner_broadcast_join(spark):
    from ridezones.operators.zones import join_centres

    # Made-up labelled rides and centres.
    labelled = spark.createDataFrame([(1, 0), (2, 1), (3, None), (4, 7)], "trip_id long, cid int")
    centres = spark.createDataFrame([(0, 1.0, 2.0), (1, 3.0, 4.0)], "cid int, clat double, clon double")
    out = join_centres(labelled, centres)
    assert out.columns == ["cid", "trip_id", "clat", "clon"]
    assert sorted(tuple(r) for r in out.collect()) == [(0, 1, 1.0, 2.0), (1, 2, 3.0, 4.0)]
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString() or \
        "Broadcast" in out._jdf.queryExecution().toString()


def test_outputs_never_replace_unrelated_folders(spark, scratch):
    import pathlib

    target = pathlib.Path(scratch) / "notes"
    target.mkdir()
    (target / "keep.txt").write_text("made up for the test\n")
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        sinks.write_table(df, str(target))
    assert (target / "keep.txt").exists()
    sinks.write_table(df, f"{scratch}/table")
    sinks.write_table(df, f"{scratch}/table")
    assert spark.read.parquet(f"{scratch}/table").count() == 1


def test_numbering_splits_a_run_of_identical_rows(spark):
    from ridezones.operators.ordering import number_in_order, time_order

    # Made-up rides: one row copied many times, the hot key of a skewed table.
    hot = [(7, None, 1.0)] * 3000 + [(i, None, 2.0) for i in range(100, 130)]
    df = spark.createDataFrame(hot, "trip_id long, dt timestamp_ntz, lat double").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_in_order(df, time_order())
        per_task = numbered.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    seqs = sorted(r["seq"] for r in numbered.collect())
    assert seqs == list(range(1, 3031))
    assert max(per_task) < 3000


def test_outputs_never_replace_a_file(spark, scratch):
    import pathlib

    target = pathlib.Path(scratch) / "rides.parquet"
    target.write_text("made up for the test\n")
    with pytest.raises(ValueError):
        sinks.write_table(spark.createDataFrame([(1,)], "x int"), str(target))
    assert target.read_text() == "made up for the test\n"


@pytest.mark.parametrize("name", ["zone_hour_demand", "base_zone_demand", "zone_demand_summary", "zone_cost"])
def test_reports_assign_each_ride_once(spark, name):
    """No filter in the optimized plan evaluates the nearest-centre expression."""
    df = getattr(zq, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters, plan
    assert not any("array_min" in f or "array_position" in f for f in filters), filters
