"""Streaming jobs: the stream's final result equals the batch result, and restarts add nothing."""

import collections
import json

import duckdb
import numpy as np

from ridezones.functions.codec import ERROR_KINDS
from ridezones.plans import message_jobs as mj
from ridezones.plans import stream_queries as sq
from ridezones.plans import zone_queries as zq
from ridezones.plans import reference_sql
from ridezones.streaming import jobs
from ridezones.streaming.jobs import StreamSource
from tests import brute
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_dir
from tests.reference_codec import decode_value, number_text


def _n(row):
    return tuple("NaN" if isinstance(x, float) and x != x else x for x in row)


def _decoded_rides(folder):
    rows = duckdb.sql(f"SELECT partition, \"offset\", value FROM '{folder}/ride_messages.parquet'").fetchall()
    return [(p, o, *r) for p, o, v in rows for r in decode_value(v)]


def _scored(folder):
    """(cid, dt, lat, lon, base, clat, clon) of every decoded ride with a zone."""
    centres = brute.centres_of(folder, "zones-2024-06")
    rides = [r for r in _decoded_rides(folder) if r[-1] is None]
    ok = [r for r in rides if r[4] is not None and r[5] is not None and r[4] == r[4] and r[5] == r[5]]
    cid, _ = brute.nearest(np.array([r[4] for r in ok]), np.array([r[5] for r in ok]), centres)
    pos = {c: (a, b) for c, a, b in centres}
    return [(int(c), r[3], r[4], r[5], r[6], *pos[int(c)]) for c, r in zip(cid, ok)]


def test_stream_decode_equals_batch_and_restart_adds_nothing(spark, scratch):
    d = data_dir("sf0.01")
    got = sq.stream_decode(spark, d, work_dir=scratch)
    rides = [r for r in _decoded_rides(d) if r[-1] is None]
    assert collections.Counter(_n(r) for r in got.collect()) == collections.Counter(_n(r[:-1]) for r in rides)
    quarantine = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert len(quarantine) == sum(1 for r in _decoded_rides(d) if r[-1] is not None)
    assert all(r["error"] in ERROR_KINDS for r in quarantine)
    again = sq.stream_decode(spark, d, work_dir=scratch)
    assert again.count() == len(rides)


def test_stream_score_equals_batch(spark, scratch):
    d = data_dir("odd")
    got = sq.stream_score(spark, d, work_dir=scratch)
    assert got.columns == ["cid", "dt", "lat", "lon", "base", "clat", "clon"]
    assert collections.Counter(_n(r) for r in got.collect()) == collections.Counter(_n(r) for r in _scored(d))
    published = spark.read.parquet(f"{scratch}/published").select("value").collect()
    sent = collections.Counter(tuple(json.loads(r["value"])["record"].split(",")[4:]) for r in published)
    assert sent == collections.Counter((str(r[0]), number_text(r[5]), number_text(r[6])) for r in _scored(d))
    errors = collections.Counter(r[-1] for r in _decoded_rides(d) if r[-1] is not None)
    assert collections.Counter(r["error"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == errors
    again = sq.stream_score(spark, d, work_dir=scratch)
    assert again.count() == len(published) == spark.read.parquet(f"{scratch}/published").count()


def test_stream_zone_counts_equal_batch_and_restart_counts_nothing_twice(spark, scratch):
    d = data_dir("sf0.01")
    want = collections.Counter(r[0] for r in _scored(d))
    got = {r["cid"]: r["rides"] for r in sq.stream_zone_counts(spark, d, work_dir=scratch).collect()}
    assert got == dict(want)
    again = {r["cid"]: r["rides"] for r in sq.stream_zone_counts(spark, d, work_dir=scratch).collect()}
    assert again == dict(want)


def test_stream_zone_hour_counts_equal_batch(spark, scratch):
    d = data_dir("sf0.01")
    want = collections.Counter((r[0], r[1].hour if r[1] is not None else None) for r in _scored(d))
    got = {(r["cid"], r["hr"]): r["rides"] for r in sq.stream_zone_hour_counts(spark, d, work_dir=scratch).collect()}
    assert got == dict(want)


def test_publish_then_score_matches_sql_over_several_batches(spark, scratch):
    d = data_dir("sf0.01")
    got = sq.publish_then_score(spark, d, work_dir=scratch)
    cols, want = duck_rows(d, reference_sql("publish_then_score"))
    assert got.columns == cols
    assert_same_rows([tuple(r) for r in got.collect()], want)
    assert len(spark.read.parquet(f"{scratch}/messages").inputFiles()) >= 3
    batches = [p for p in spark.read.parquet(f"{scratch}/scored").inputFiles()]
    assert len({b.split("batch_id=")[1].split("/")[0] for b in batches}) >= 3
    assert sq.publish_then_score(spark, d, work_dir=scratch).count() == len(want)


def test_file_stream_reads_one_file_per_trigger(spark, scratch):
    d = data_dir("sf0.001")
    rides = zq.pickups(spark, d).select("dt", "lat", "lon", "base")
    jobs.publish_as_files(rides, f"{scratch}/messages", min_files=4)
    model = zq.load_stored_model(spark, d)
    query = jobs.run_score(spark, StreamSource(f"{scratch}/messages", max_per_trigger=1), model,
                           f"{scratch}/scored", f"{scratch}/quarantine", f"{scratch}/out", f"{scratch}/ck")
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) >= 4


def test_stream_refuses_to_publish_into_its_input(spark, scratch):
    d = data_dir("sf0.001")
    model = zq.load_stored_model(spark, d)
    try:
        jobs.run_score(spark, StreamSource(f"{scratch}/topic"), model, f"{scratch}/s", f"{scratch}/q",
                       f"{scratch}/topic", f"{scratch}/ck")
    except ValueError:
        return
    raise AssertionError("publishing into the input topic was accepted")


def test_batch_decode_matches_stream_decode_columns(spark):
    assert [c for c in mj.DECODED_FIELDS if c != "error"] == jobs.DECODED_RIDE
