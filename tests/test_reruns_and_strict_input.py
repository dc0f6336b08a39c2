"""Jobs run again into their own outputs, and input that only looks valid."""

import os

import pytest
from pyspark.sql import functions as F

from ridezones.functions import codec, timefmt
from ridezones.plans.csv_jobs import train_and_report
from ridezones.plans.message_jobs import publish_rides
from ridezones.sources import sinks
from ridezones.sources.csv import read_ride_csv
from ridezones.sources.messages import check_distinct_targets
from tests.conftest import data_dir

LINE = "2024-03-01 08:00:00.0,40.7,-74.0,B1"


@pytest.mark.parametrize("value", [
    f'{{"r":"{LINE}"}} xx}}', f'{{"r":"{LINE}"}}}}', f'{{"r":"{LINE}"}}{{"r":"x"}}', f"{{'r':'{LINE}'}}",
    f'["{LINE}"],["x"]', f'["{LINE}"', "nope", "", " ", None, '"text"', "5"])
def test_text_that_is_not_one_json_value_is_an_error(spark, value):
    items = spark.createDataFrame([(value,)], "v string").select(codec.message_items("v").alias("i")).first()["i"]
    assert [x["error"] for x in items] == [codec.NOT_JSON]


@pytest.mark.parametrize("value,n", [(f' {{"r":"{LINE}"}} ', 1), (f'["{LINE}", "{LINE}"]\n', 2), ("{}", 0), ("[ ]", 0), ('{"a":1,"b":[2]}', 2)])
def test_one_json_value_is_accepted(spark, value, n):
    items = spark.createDataFrame([(value,)], "v string").select(codec.message_items("v").alias("i")).first()["i"]
    assert len(items) == n and all(x["error"] != codec.NOT_JSON for x in items)


def test_ride_times_print_the_wall_clock_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = ["2024-03-10 02:30:00", "2024-03-10 02:30:00.25", "2024-11-03 01:00:00.000001", None]
        rows = spark.createDataFrame([(t,) for t in times], "t string").select(
            timefmt.ride_time_text(F.col("t").cast("timestamp_ntz")).alias("t")).collect()
        assert [r["t"] for r in rows] == ["2024-03-10 02:30:00.0", *times[1:]]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_csv_coordinates_must_be_decimal_numbers(spark, scratch):
    good = {"40.7": 40.7, "-7.4E1": -74.0, "+.5": 0.5, "7.": 7.0, "0": 0.0}
    bad = ["NaN", "Inf", "Infinity", "40.7d", "0x1p3", "1e", "", "north", "4 0", "."]
    with open(os.path.join(scratch, "rides.csv"), "w") as f:
        f.writelines(f"2024-03-01 08:00:00,{x},{x},{x}\n" for x in [*good, *bad])
    got = {r["base"]: (r["lat"], r["lon"]) for r in read_ride_csv(spark, scratch).collect()}
    assert {k: v for k, v in got.items() if k in good} == {k: (v, v) for k, v in good.items()}
    assert all(v == (None, None) for k, v in got.items() if k not in good) and len(got) == len(good) + len(bad)


def test_a_killed_run_can_be_replaced(spark, scratch):
    target = os.path.join(scratch, "out")
    sinks.write_table(spark.range(3), target)
    os.remove(os.path.join(target, "_SUCCESS"))
    os.makedirs(os.path.join(target, "_temporary", "0"))
    sinks.write_table(spark.range(5), target)
    assert spark.read.parquet(target).count() == 5
    os.remove(os.path.join(target, "_SUCCESS"))
    with open(os.path.join(target, "notes.txt"), "w") as f:
        f.write("someone's file")
    with pytest.raises(ValueError):
        sinks.write_table(spark.range(1), target)


def test_publishing_twice_returns_each_run_once(spark, scratch):
    target = os.path.join(scratch, "messages")
    first = publish_rides(spark, data_dir("sf0.001"), target)
    n = first.count()
    assert n == publish_rides(spark, data_dir("sf0.001"), target).count() == spark.read.parquet(target).count() / 2


@pytest.mark.parametrize("source,target", [
    ("/d/m.parque[t]", "/d/m.parquet"), ("file:///d/t", "/d/t"), ("/d//t", "/d/t/"), ("/d/*", "/d/t"), ("/d/t", "/d/t/below"), ("topic", "topic")])
def test_same_target_is_refused(spark, source, target):
    with pytest.raises(ValueError):
        check_distinct_targets(spark, source, target)


def test_other_targets_are_accepted(spark):
    for source, target in [("/d/t", "/d/t2"), ("/d/*", "/e/t"), ("in", "out"), ("/d/t/x", "/d/t")]:
        check_distinct_targets(spark, source, target)


def test_batch_job_labels_rides_without_a_position(spark, scratch):
    exports, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(exports)
    with open(os.path.join(exports, "a.csv"), "w") as f:
        for i in range(400):
            where = "," if i % 2 else f"{40 + i % 7 / 10},{-74 - i % 5 / 10}"
            f.write(f"2024-03-01 08:{i % 60:02}:00,{where},B{i}\n")
    report = train_and_report(spark, exports, out, k=3)
    labelled = spark.read.json(report.labelled_path)
    counts = {r["prediction"]: r["count"] for r in spark.read.parquet(report.by_cluster_path).collect()}
    assert counts[None] > 20 and sum(counts.values()) == labelled.count()
    assert labelled.where("cid is null").count() == counts[None] == labelled.where("lat is null").count()
