"""Alerts, following centres and lost rides against plain Python, whatever the triggers."""

import collections
import datetime as dt
import math

import duckdb
import pytest

from ridezones.plans import stream_queries as sq
from ridezones.plans.zone_queries import load_stored_model
from ridezones.sources.messages import message_stream
from ridezones.streaming import jobs, watch
from tests import brute
from tests.conftest import data_dir
from tests.reference_codec import decode_value


def _messages(folder):
    """(topic, partition, offset, broker time, ride lines without errors) of every message row."""
    rows = duckdb.sql(f"SELECT topic, partition, \"offset\", (timestamp AT TIME ZONE 'UTC')::TIMESTAMP, value FROM '{folder}/ride_messages.parquet'").fetchall()
    return [(*r[:4], [x for x in decode_value(r[4]) if x[-1] is None]) for r in rows]


def _nearest(lat, lon, centres):
    if lat is None or lon is None or lat != lat or lon != lon:
        return math.inf, None
    return min(((lat - a) * (lat - a) + (lon - b) * (lon - b), c) for c, a, b in centres)


def _alerts(folder):
    centres, counts = brute.centres_of(folder, "zones-2024-06"), collections.Counter()
    messages = _messages(folder)
    for *_, at, rides in messages:
        for _, t, lat, lon, _, _ in rides:
            if t is not None and t >= at - dt.timedelta(hours=24):
                counts[_nearest(lat, lon, centres)[1], t.date()] += 1
    last, want = max(m[3] for m in messages), set()
    for cid, _, _ in centres:
        day, before = dt.date(2024, 4, 29), None
        while dt.datetime.combine(day, dt.time()) + dt.timedelta(days=2) <= last:
            usual = sum(counts[cid, day - dt.timedelta(i)] for i in range(1, 29)) / 28
            gap = counts[cid, day] - usual
            kind = None if abs(gap) <= 3 * math.sqrt(usual) else "high" if gap > 0 else "low"
            if kind and kind != before:
                want.add((cid, day, kind, counts[cid, day], usual))
            day, before = day + dt.timedelta(1), kind
    return want


def _updates(folder):
    centres, weeks, want = brute.centres_of(folder, "zones-2024-03"), collections.defaultdict(list), {}
    for *_, at, rides in _messages(folder):
        weeks[at.date() - dt.timedelta(at.weekday())] += rides if rides else []
    for week in sorted(w for w, rides in weeks.items() if rides):
        near = collections.defaultdict(list)
        for _, _, lat, lon, _, _ in weeks[week]:
            d2, cid = _nearest(lat, lon, centres)
            if d2 <= 0.25:
                near[cid].append((lat, lon))
        centres = [(c, *(0.8 * x + 0.2 * math.fsum(p[i] for p in near[c]) / len(near[c]) for i, x in enumerate((a, b)))) if near[c] else (c, a, b)
                   for c, a, b in centres]
        want |= {(week, c): (a, b, len(near[c])) for c, a, b in centres}
    return want


def _same_updates(rows, want):
    got = {(r["week"], r["cid"]): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(g == pytest.approx(want[k], abs=1e-9) for k, g in got.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_and_restart(spark, folder, scratch):
    want = _alerts(data_dir(folder))
    assert want
    for _ in range(2):
        got = [tuple(r) for r in sq.stream_zone_alerts(spark, data_dir(folder), scratch).collect()]
        assert len(got) == len(want) and {g[:4] for g in got} == {w[:4] for w in want}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_centres_follow_the_feed(spark, folder, scratch):
    want = _updates(data_dir(folder))
    for _ in range(2):
        _same_updates(sq.stream_refit_zones(spark, data_dir(folder), scratch).collect(), want)
    last = max(week for week, _ in want)
    assert [c for c, _, _ in watch.live_model(spark, f"{scratch}/updates").centres] == sorted(c for week, c in want if week == last)


def test_triggers_change_neither_alerts_nor_centres(spark, scratch):
    """A feed cut at arbitrary instants, whose later parts come after a restart."""
    d = data_dir("sf0.001")
    messages = spark.read.parquet(f"{d}/ride_messages.parquet")
    edges = [r[0] for r in duckdb.sql(f"SELECT epoch_us(timestamp) FROM '{d}/ride_messages.parquet' ORDER BY 1").fetchall()][::300] + [None]
    source = jobs.StreamSource(f"{scratch}/feed", max_per_trigger=1)
    alerts, centres = load_stored_model(spark, d), load_stored_model(spark, d, "zones-2024-03")
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        part = messages.filter(f"unix_micros(timestamp) >= {low}" + (f" AND unix_micros(timestamp) < {high}" if high else ""))
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        if i in (1, len(edges) - 2):
            watch.run_zone_alerts(spark, source, alerts, f"{scratch}/a", f"{scratch}/as", f"{scratch}/ac", "2024-04-29")
            watch.run_refit(spark, source, centres, f"{scratch}/r", f"{scratch}/rs", f"{scratch}/rc")
    got = [tuple(r) for r in spark.read.parquet(f"{scratch}/a").drop("batch_id").collect()]
    want = _alerts(d)
    assert len(got) == len(want) and {g[:4] for g in got} == {w[:4] for w in want}
    _same_updates(watch.zone_updates(spark, f"{scratch}/r").collect(), _updates(d))
    kept = spark.read.parquet(f"{scratch}/as/batch_id={len(edges) - 2}")
    assert kept.where("day < '2024-08-25'").count() == 0


def test_lost_rides_over_several_triggers(spark, scratch):
    # Made-up messages: published in time, at the last instant, late, never, and two heartbeats.
    start = dt.datetime(2024, 5, 1, 8)
    delays = {0: 5, 1: 60, 2: 61, 3: None, 4: 180, 5: 0}
    value = '{{"r":"2024-05-01 08:00:00.0,40.7,-74.0,B{0}","s":"2024-05-01 08:00:00.0,north,1,B"}}'

    def add(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def run():
        feed = message_stream(spark, f"{scratch}/feed", max_per_trigger=1)
        done = message_stream(spark, f"{scratch}/done", max_per_trigger=1, schema="topic string, partition int, offset long, published timestamp")
        watch.run_lost_rides(spark, feed, done, f"{scratch}/lost", f"{scratch}/ck")
        return sorted((r["offset"], r["pos"], r["base"]) for r in spark.read.parquet(f"{scratch}/lost").collect())

    published = sorted((start + dt.timedelta(minutes=10 * i + m), i) for i, m in delays.items() if m is not None)
    for i in delays:
        add("feed", [("ride", value.format(i), "t", 0, i, start + dt.timedelta(minutes=10 * i))], jobs.msg_io.TOPIC_SCHEMA)
    for at, i in published[:4]:
        add("done", [("t", 0, i, at)], "topic string, partition int, offset long, published timestamp")
    assert run() == []
    for at, i in published[4:]:
        add("done", [("t", 0, i, at)], "topic string, partition int, offset long, published timestamp")
    beat = start + dt.timedelta(days=1)
    add("feed", [("ride", None, "beat", 0, 0, beat)], jobs.msg_io.TOPIC_SCHEMA)
    add("done", [("beat", 0, 0, beat)], "topic string, partition int, offset long, published timestamp")
    assert run() == run() == [(2, 0, "B2"), (3, 0, "B3"), (4, 0, "B4")]
