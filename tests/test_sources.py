"""Readers and model storage on small hand-written inputs."""

import datetime as dt
import os

from ridezones.operators import kmeans
from ridezones.sources import models
from ridezones.sources.csv import read_ride_csv


def test_csv_lines(spark, scratch):
    # Made-up export lines, one per reading rule.
    lines = [
        "2024-03-01 08:00:00,40.7,-74.0,B1",
        "3/1/2024 8:00:00,40.7,-74.0,B1",
        "dt,lat,lon,base",
        "2024-03-01 08:00:00,,,B1",
        "2024-03-01 08:00:00,40.7,-74.0,",
        "2024-03-01 08:00:00,40.7,-74.0,B1,x",
        "",
        '"2024-03-01 08:00:00",40.7,-74.0,"B1"',
        "2024-03-01 08:00:00,north,-74.0,B1",
        "2024-03-01 08:00:00,40.7",
    ]
    path = f"{scratch}/exports/rides.csv"
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = [tuple(r) for r in read_ride_csv(spark, f"{scratch}/exports").collect()]
    t = dt.datetime(2024, 3, 1, 8, 0, 0)
    assert rows == [
        (t, 40.7, -74.0, "B1"),
        (None, 40.7, -74.0, "B1"),
        (None, None, None, "base"),
        (t, None, None, "B1"),
        (t, 40.7, -74.0, None),
        (t, 40.7, -74.0, "B1"),
        (t, 40.7, -74.0, "B1"),
        (t, None, -74.0, "B1"),
        (t, 40.7, None, None),
    ]


def test_mllib_model_survives_save_and_load(spark, scratch):
    # Made-up points in two clear clusters.
    pts = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 10.0), (10.0, 12.0)], "lat double, lon double")
    fitted = kmeans.fit_mllib(pts, k=2)
    models.save_mllib_model(fitted, f"{scratch}/mllib")
    models.save_mllib_model(fitted, f"{scratch}/mllib")
    loaded = models.load_mllib_model(f"{scratch}/mllib")
    assert loaded == kmeans.mllib_zone_model(fitted)
    assert sorted((c[1], c[2]) for c in loaded.centres) == [(0.0, 1.0), (10.0, 11.0)]


def test_message_folder_round_trip_in_json(spark, scratch):
    from ridezones.sources import messages

    # Made-up messages.
    msgs = spark.createDataFrame([("ride", '{"record":"x,1,2,B"}'), (None, "[]")], "key string, value string")
    messages.write_messages(msgs, f"{scratch}/topic", fmt="json")
    back = messages.read_messages(spark, f"{scratch}/topic", fmt="json").select("key", "value").collect()
    def key(row):
        return (row[0] or "", row[1])

    assert sorted((tuple(r) for r in back), key=key) == sorted((tuple(r) for r in msgs.collect()), key=key)


def test_sort_by_time_puts_missing_times_first(spark):
    from ridezones.operators.ordering import sort_by_time

    # Made-up ride times.
    df = spark.createDataFrame([(dt.datetime(2024, 5, 2),), (None,), (dt.datetime(2024, 5, 1),)], "dt timestamp_ntz")
    assert [r["dt"] for r in sort_by_time(df).collect()] == [None, dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)]
