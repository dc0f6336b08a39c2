"""Ride tables from several sources or deliveries, against plain Python."""

import collections
import datetime as dt
import math
import os

import duckdb
import pytest

from ridezones.plans import ride_tables
from ridezones.schema import RIDE_SCHEMA
from tests import brute
from tests.conftest import data_dir
from tests.reference_codec import decode_value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_demand_after_all_deliveries(spark, folder, scratch):
    d = data_dir(folder)
    centres = brute.centres_of(d, "zones-2024-06")
    rides, refreshed = {}, {}
    for at, value in duckdb.sql(f"SELECT (timestamp AT TIME ZONE 'UTC')::TIMESTAMP, value FROM '{d}/ride_messages.parquet'").fetchall():
        for _, t, lat, lon, base, error in decode_value(value):
            if error is None and t is not None and not math.isnan(lat) and not math.isnan(lon):
                cid = min(((lat - a) * (lat - a) + (lon - b) * (lon - b), c) for c, a, b in centres)[1]
                rides[t, lat, lon, base] = cid
                refreshed[t.date()] = max(refreshed.get(t.date(), dt.date.min), at.date().replace(day=1))
    counts = collections.Counter((key[0].date(), cid) for key, cid in rides.items())
    want = {(day, cid, n, refreshed[day]) for (day, cid), n in counts.items()}
    got = [tuple(r) for r in ride_tables.update_daily_demand(spark, d, scratch).collect()]
    assert len(got) == len(want) and set(got) == want
    if folder == "odd":  # a delivery run again changes no row, and rewrites its own days only
        model = ride_tables.load_stored_model(spark, d)
        files = {p: os.path.getmtime(f"{scratch}/demand/{p}") for p in os.listdir(f"{scratch}/demand") if "=" in p}
        may = ride_tables.ride_messages(spark, d).where("timestamp >= '2024-05-01' AND timestamp < '2024-06-01'")
        ride_tables.refresh_daily_demand(spark, may, model, dt.date(2024, 5, 1), scratch)
        assert {tuple(r) for r in ride_tables.daily_demand(spark, scratch).collect()} == want
        changed = {p for p, t in files.items() if os.path.getmtime(f"{scratch}/demand/{p}") != t}
        own = {p for p in os.listdir(f"{scratch}/rides/delivery=2024-05-01") if "=" in p}
        assert changed == own < files.keys()


def test_merged_rides(spark, scratch):
    # Made-up rides: equal ones in all sources, both zeros, NaN, nulls, and rows that are no rides.
    t, nan = dt.datetime(2024, 5, 1, 8), float("nan")
    typed = [(t, 1.0, 2.0, "B"), (t, 1.0, 2.0, "B"), (t, -0.0, nan, None), (None, None, None, "junk")]
    csv = [(t, 1.0, 2.0, "B"), (t, 1.0, 2.0, "b"), (None, None, None, None)]
    messages = [(t, 0.0, nan, None, None), (None, None, None, None, "not_json"), (None, 5.0, None, "B", None)]
    frames = [spark.createDataFrame(rows, RIDE_SCHEMA) for rows in (typed, csv)]
    lines = spark.createDataFrame(messages, "dt timestamp_ntz, lat double, lon double, base string, error string")
    for _ in range(2):
        got = ride_tables.merge_rides(spark, *frames, lines, f"{scratch}/rides", f"{scratch}/bad").collect()
        rows = {str(tuple(r)[:4]): tuple(r)[4:] for r in got}
        assert len(got) == 4 and rows == {str((t, 1.0, 2.0, "B")): (2, 1, 0), str((t, 1.0, 2.0, "b")): (0, 1, 0),
                                          str((t, 0.0, nan, None)): (1, 0, 1), str((None, 5.0, None, "B")): (0, 0, 1)}
        bad = spark.read.parquet(f"{scratch}/bad").collect()
        assert sorted((r["source"], r["error"] or "") for r in bad) == [("csv", ""), ("message", "not_json"), ("typed", "")]


def test_a_delivery_is_one_month_of_broker_time_and_skips_the_rest(spark, scratch):
    times = ["2024-11-30T23:59:59.999999Z", "2024-12-01T00:00:00Z", "2024-12-31T23:59:59.999999Z", "2025-01-01T00:00:00Z"]
    spark.createDataFrame([(t,) for t in times], "t string").selectExpr("CAST(t AS timestamp) AS timestamp").write.parquet(f"{scratch}/messages")
    found = spark.read.parquet(f"{scratch}/messages").where(ride_tables._arrived_in(dt.date(2024, 12, 1)))
    assert {r[0] for r in found.selectExpr("unix_micros(timestamp) % 1000000").collect()} == {0, 999999} and found.count() == 2
    assert "GreaterThanOrEqual(timestamp" in found._jdf.queryExecution().executedPlan().toString()
