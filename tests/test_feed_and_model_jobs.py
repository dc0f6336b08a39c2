"""Jobs on the message feed and on stored models, against plain Python over the same rows."""

import collections
from datetime import datetime, timedelta

import duckdb

from ridezones.plans import csv_jobs, demand_queries, fit_jobs, message_jobs
from ridezones.plans import stream_queries as sq
from ridezones.plans.zone_queries import load_stored_model
from ridezones.sources.csv import read_ride_csv, read_ride_csv_lines
from ridezones.sources.models import load_model
from ridezones.streaming import jobs
from tests import brute
from tests.conftest import data_dir
from tests.reference_codec import decode_value

LIVE = "zones-2024-06"


def _same(x):
    """NaN as text, so that rows compare and hash by value."""
    return "NaN" if isinstance(x, float) and x != x else x


def _lines(folder):
    """(partition, offset, broker time, pos, dt, lat, lon, base, error) of every ride line."""
    rows = duckdb.sql(f"SELECT partition, \"offset\", (timestamp AT TIME ZONE 'UTC')::TIMESTAMP, value FROM '{folder}/ride_messages.parquet'").fetchall()
    return [(p, o, t, *r) for p, o, t, v in rows for r in decode_value(v)]


def _nearest(lat, lon, centres):
    if lat is None or lon is None or lat != lat or lon != lon:
        return None
    return min(((lat - a) * (lat - a) + (lon - b) * (lon - b), c) for c, a, b in centres)[1]


def _window_counts(folder):
    centres, want = brute.centres_of(folder, LIVE), collections.Counter()
    for _, _, at, _, dt, lat, lon, _, error in _lines(folder):
        cid = _nearest(lat, lon, centres)
        if error is None and dt is not None and cid is not None and dt >= at - timedelta(hours=24):
            want[dt.replace(minute=dt.minute // 15 * 15, second=0, microsecond=0), cid] += 1
    return dict(want)


def test_window_counts_leave_out_late_rides_and_survive_a_restart(spark, scratch):
    d = data_dir("odd")
    for _ in range(2):
        rows = sq.stream_zone_window_counts(spark, d, work_dir=scratch).collect()
        assert {(r["window_start"], r["cid"]): r["rides"] for r in rows} == _window_counts(d)


def test_window_counts_do_not_depend_on_the_triggers(spark, scratch):
    d = data_dir("sf0.001")
    messages = spark.read.parquet(f"{d}/ride_messages.parquet")
    edges = [r[0] for r in duckdb.sql(f"SELECT epoch_us(timestamp) FROM '{d}/ride_messages.parquet' ORDER BY 1").fetchall()][::400] + [None]
    for low, high in zip(edges, edges[1:]):
        part = messages.filter(f"unix_micros(timestamp) >= {low}" + (f" AND unix_micros(timestamp) < {high}" if high else ""))
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    model = load_stored_model(spark, d, LIVE)
    query = jobs.run_window_counts(spark, jobs.StreamSource(f"{scratch}/feed", max_per_trigger=1), model, f"{scratch}/counts", f"{scratch}/ck")
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == len(edges) - 1 > 2
    got = {(r["window_start"], r["cid"]): r["rides"] for r in jobs.window_counts(spark, f"{scratch}/counts").collect()}
    assert got == _window_counts(d)


def test_publishing_in_time_order(spark, scratch):
    d = data_dir("odd")
    want = collections.Counter(tuple(map(_same, r)) for r in sq.stream_score(spark, d).collect())
    for _ in range(2):
        rows = sq.stream_publish_in_time_order(spark, d, work_dir=scratch).collect()
        assert collections.Counter(tuple(map(_same, r[2:])) for r in rows) == want
    batches = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["batch"], r["seq"])):
        batches[r["batch"]].append(r)
    for batch, rides in batches.items():
        assert [r["seq"] for r in rides] == list(range(len(rides)))
        times = [r["dt"] or datetime.min for r in rides]
        assert times == sorted(times)
        files = sorted(spark.read.parquet(f"{scratch}/published/batch_id={batch}").inputFiles())
        sent = [r["value"].split('"')[3].split(",")[0] for f in files for r in spark.read.parquet(f).collect()]
        assert [bool(s) for s in sent] == [r["dt"] is not None for r in rides] and sent == sorted(sent)


def test_ride_table_holds_each_ride_once(spark, scratch):
    d = data_dir("odd")
    lines = _lines(d)
    want = {tuple(_same(x + 0.0) if isinstance(x, float) else x for x in r[4:8]) for r in lines if r[8] is None}
    for _ in range(2):
        got = [tuple(map(_same, r)) for r in sq.stream_ride_table(spark, d, work_dir=scratch).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    errors = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert {(r["partition"], r["offset"], r["pos"], r["error"]) for r in errors} == {(r[0], r[1], r[3], r[8]) for r in lines if r[8]}


def test_ride_table_keeps_no_copy_from_a_later_trigger(spark, scratch):
    # Made-up messages: copies that differ in the zero's sign or come in another file.
    lines = ["2024-05-01 08:00:00.0,0.0,NaN,B1", "2024-05-01 08:00:00.0,-0.0,NaN,B1", "2024-05-01 08:00:00.0,0.0,NaN,b1", ",1.0,2.0,", ",1.0,2.0,"]
    for i, line in enumerate(lines):
        spark.createDataFrame([("ride", f'{{"r":"{line}"}}', "t", 0, i, datetime(2024, 5, 1 + i))],
                              jobs.msg_io.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    jobs.run_ride_table(spark, jobs.StreamSource(f"{scratch}/feed", max_per_trigger=1), f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/t").collect()
    assert sorted((r["base"] or "", r["lat"]) for r in got) == [("", 1.0), ("B1", 0.0), ("b1", 0.0)]


def test_score_history_uses_the_model_in_force(spark, scratch):
    d = data_dir("odd")
    models = collections.defaultdict(list)
    for m, c, a, b, at in duckdb.sql(f"SELECT model_id, cid, clat, clon, (saved_at AT TIME ZONE 'UTC')::TIMESTAMP FROM '{d}/zone_centres.parquet'").fetchall():
        models[m].append((c, a, b, at))
    saved = sorted((max(c[3] for c in cs), m) for m, cs in models.items())
    want = collections.Counter()
    for p, o, at, pos, dt, lat, lon, base, error in _lines(d):
        if error is None:
            model = max(((t, m) for t, m in saved if t <= at), default=(None, None))[1]
            cid = _nearest(lat, lon, [c[:3] for c in models[model]]) if model else None
            want[p, o, pos, dt, _same(lat), _same(lon), base, model, cid] += 1
    for _ in range(2):
        got = message_jobs.rebuild_score_history(spark, d, f"{scratch}/history").collect()
        assert collections.Counter(tuple(map(_same, r)) for r in got) == want


def test_retraining_stores_the_better_model(spark, scratch):
    d = data_dir("sf0.01")
    live = brute.centres_of(d, LIVE)
    df = brute.positioned(brute.table(d, "pickups"))
    df = df[brute.nearest(df.lat.to_numpy(), df.lon.to_numpy(), live)[1] <= 0.25]
    parts = {p: g for p, g in df.groupby(df.trip_id.map(brute.split_part))}
    lat, lon = parts["train"].lat.to_numpy(), parts["train"].lon.to_numpy()
    refit = live
    for _ in range(10):
        cid = brute.nearest(lat, lon, refit)[0]
        refit = [(c, lat[cid == c].mean(), lon[cid == c].mean()) if (cid == c).any() else (c, a, b) for c, a, b in refit]
    cost = {(n, p): float(brute.nearest(g.lat.to_numpy(), g.lon.to_numpy(), m)[1].sum())
            for n, m in (("live", live), ("refit", refit)) for p, g in parts.items()}
    got = {r["model"]: r for r in fit_jobs.retrain_and_promote(spark, d, f"{scratch}/live").collect()}
    for name in ("live", "refit"):
        assert abs(got[name]["train_cost"] - cost[name, "train"]) < 1e-6 and abs(got[name]["test_cost"] - cost[name, "test"]) < 1e-6
    assert got["refit"]["promoted"] == (cost["refit", "test"] < cost["live", "test"]) != got["live"]["promoted"]
    stored = load_model(spark, f"{scratch}/live").centres
    assert all(abs(s[1] - r[1]) < 1e-9 and abs(s[2] - r[2]) < 1e-9
               for s, r in zip(stored, refit if got["refit"]["promoted"] else live, strict=True))


def test_forecast_matches_counting_by_hand(spark):
    d = data_dir("sf0.01")
    centres = brute.centres_of(d, LIVE)
    df = brute.positioned(brute.table(d, "pickups")).drop_duplicates("trip_id")
    df = df[df.dt.notna()]
    hours = df.dt.dt.floor("h")
    n = collections.Counter(zip(brute.nearest(df.lat.to_numpy(), df.lon.to_numpy(), centres)[0].tolist(), (h.to_pydatetime() for h in hours)))
    rows = demand_queries.forecast_zone_demand(spark, d).collect()
    assert len({(r["cid"], r["hour"]) for r in rows}) == len(rows) == 168 * len(centres)
    assert min(r["hour"] for r in rows) == datetime(2024, 10, 1) and max(r["hour"] for r in rows) == datetime(2024, 10, 7, 23)
    for r in rows:
        past = [n[r["cid"], r["hour"] - timedelta(weeks=w)] for w in range(1, 6)]
        assert (r["expected"], r["last_rides"], r["last_expected"]) == (sum(past[:4]) / 4, past[0], sum(past[1:]) / 4)
    assert sum(r["last_rides"] for r in rows) > 0


def test_export_check(spark, scratch):
    # Made-up export lines: a header, a repeat, quotes, a bad number, a blank line and long junk.
    (spark.createDataFrame([("dt,lat,lon,base",), ("2024-05-01 08:00:00,40.7,-74.0,B1",), ("2024-05-01 08:00:00,40.7,-74.0,B1",),
                            ('2024-05-02 09:00:00,"40.7",-74.0,"B,1"',), ("2024-05-03 10:00:00,north,-74.0",), ("  ",), ("x" * 5000,),
                            ("5/4/2024 8:00:00,NaN,1,B1,extra",)], "line string").coalesce(1).write.text(f"{scratch}/csv"))
    row, = csv_jobs.check_ride_exports(spark, f"{scratch}/csv").collect()
    assert tuple(row)[1:] == (7, 3, 4, 1, datetime(2024, 5, 1, 8), datetime(2024, 5, 3, 10))
    by_line = read_ride_csv_lines(spark, f"{scratch}/csv").drop("file", "line").collect()
    assert sorted(map(str, by_line)) == sorted(map(str, read_ride_csv(spark, f"{scratch}/csv").collect()))
