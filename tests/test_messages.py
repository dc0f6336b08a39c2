"""The message codec and message jobs against a plain-Python codec."""

import collections
import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from ridezones.functions import codec
from ridezones.plans import message_jobs as mj
from ridezones.sources.messages import check_distinct_targets
from ridezones.streaming import jobs
from tests.conftest import data_dir
from tests.reference_codec import decode_line, decode_value, encode_ride

T = "2024-03-01 08:00:00.0"
T_VALUE = dt.datetime(2024, 3, 1, 8, 0, 0)


def _n(row):
    """The row with NaN replaced by a marker, so that equal rows compare equal."""
    return tuple("NaN" if isinstance(x, float) and x != x else x for x in row)


def _messages(spark, values):
    rows = [("ride", v, "rides", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long")


def _decoded(spark, values):
    out = codec.decode_messages(_messages(spark, values)).collect()
    return sorted(_n((r["offset"], r["pos"], r["dt"], r["lat"], r["lon"], r["base"], r["error"])) for r in out)


def test_decode_cases(spark):
    # Invented message values covering each decoding rule.
    values = [
        f'{{"record":"{T},40.7,-74.0,B1"}}',
        f'{{"a":"{T},1,2,B1","b":"{T},3,4,B2"}}',
        f'["{T},1,2,B1","{T},3,4,B2"]',
        f'{{"record":"{T},40.7,-74.0,B1,x"}}',
        f'{{"record":"{T}, 40.7 ,-7.4E1,B1"}}',
        '{"record":"soon,40.7,-74.0,B1"}',
        f'{{"record":"{T},40.7,-74.0,"}}',
        f'{{"record":"{T},north,-74.0,B1"}}',
        f'{{"record":"{T},40.7,-74.0"}}',
        '{"record":5}',
        "nope",
        None,
        "{}",
        "[]",
        f'{{"record":"{T},40.7,-74.0,B1"',
        f'{{"record":"{T},NaN,-74.0,B1"}}',
    ]
    got = _decoded(spark, values)
    want = sorted(_n((i, *row)) for i, v in enumerate(values) for row in decode_value(v))
    assert got == want
    by_offset = collections.defaultdict(list)
    for row in got:
        by_offset[row[0]].append(row)
    assert by_offset[0] == [(0, 0, T_VALUE, 40.7, -74.0, "B1", None)]
    assert [r[5] for r in by_offset[1]] == ["B1", "B2"]
    assert [r[5] for r in by_offset[2]] == ["B1", "B2"]
    assert by_offset[4][0][3:5] == (40.7, -74.0)
    assert by_offset[5][0][2] is None and by_offset[5][0][6] is None
    assert by_offset[6][0][5] is None and by_offset[6][0][6] is None
    assert by_offset[7][0][6] == "bad_number"
    assert by_offset[8][0][6] == by_offset[9][0][6] == "too_few_parts"
    assert by_offset[10][0][6] == by_offset[11][0][6] == by_offset[14][0][6] == "not_json"
    assert 12 not in by_offset and 13 not in by_offset


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_messages_whole_table(spark, folder):
    d = data_dir(folder)
    got = collections.Counter(_n(r) for r in mj.decode_messages(spark, d).collect())
    rows = duckdb.sql(f"SELECT partition, \"offset\", value FROM '{d}/ride_messages.parquet'").fetchall()
    want = collections.Counter(_n((p, o, *row)) for p, o, v in rows for row in decode_value(v))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_error_counts(spark, folder):
    d = data_dir(folder)
    got = {r["error"]: (r["lines"], r["messages"]) for r in mj.message_error_counts(spark, d).collect()}
    rows = duckdb.sql(f"SELECT topic, partition, \"offset\", value FROM '{d}/ride_messages.parquet'").fetchall()
    lines, messages = collections.Counter(), collections.defaultdict(set)
    for t, p, o, v in rows:
        for row in decode_value(v):
            if row[-1]:
                lines[row[-1]] += 1
                messages[row[-1]].add((t, p, o))
    assert got == {e: (lines[e], len(messages[e])) for e in lines}


def test_encode_cases(spark):
    # Made-up rides covering each encoding rule.
    rides = spark.createDataFrame(
        [(T_VALUE, 40.7, -74.0, "B1"), (T_VALUE, None, None, "B1"), (None, 40.7, -74.0, None),
         (dt.datetime(2024, 3, 1, 8, 0, 0, 250000), 1e7, float("nan"), " b1 ünï")],
        "dt timestamp_ntz, lat double, lon double, base string")
    got = [r["value"] for r in codec.encode_messages(rides).collect()]
    assert got == [
        f'{{"record":"{T},40.7,-74.0,B1"}}',
        f'{{"record":"{T},0.0,0.0,B1"}}',
        '{"record":",40.7,-74.0,"}',
        '{"record":"2024-03-01 08:00:00.25,1.0E7,NaN, b1 ünï"}',
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_rides_matches_plain_encoding(spark, folder, scratch):
    d = data_dir(folder)
    got = mj.publish_rides(spark, d, target=f"{scratch}/messages")
    assert got.columns == ["key", "value"]
    rows = got.collect()
    assert {r["key"] for r in rows} == {"ride"}
    rides = duckdb.sql(f"SELECT dt, lat, lon, base FROM '{d}/pickups.parquet'").fetchall()
    want = collections.Counter(json.loads(encode_ride(*r))["record"] for r in rides)
    assert collections.Counter(json.loads(r["value"])["record"] for r in rows) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_round_trip(spark, folder, scratch):
    """Decoding a published ride gives it back, apart from the sender's defaults."""
    d = data_dir(folder)
    values = [r["value"] for r in mj.publish_rides(spark, d, target=f"{scratch}/messages").collect()]
    rides = duckdb.sql(f"SELECT dt, lat, lon, base FROM '{d}/pickups.parquet'").fetchall()
    want = collections.Counter()
    for t, lat, lon, base in rides:
        want[_n((t, 0.0 if lat is None else lat, 0.0 if lon is None else lon, base or None))] += 1
    got = collections.Counter()
    for v in values:
        (row,) = decode_value(v)
        got[_n(row[1:5])] += 1
    assert got == want


def test_publish_scored_rides_has_seven_parts(spark, scratch):
    d = data_dir("sf0.01")
    rows = mj.publish_scored_rides(spark, d, target=f"{scratch}/scored").collect()
    scored = mj.score_rides(spark, d, target=f"{scratch}/table").collect()
    assert len(rows) == len(scored)
    want = collections.Counter(
        _n((r["dt"], r["lat"], r["lon"], r["base"], r["cid"], r["clat"], r["clon"])) for r in scored)
    got = collections.Counter()
    for r in rows:
        line = json.loads(r["value"])["record"]
        parts = line.split(",")
        assert len(parts) == 7
        ride = decode_line(line)
        got[_n((*ride[:4], int(parts[4]), float(parts[5]), float(parts[6])))] += 1
    assert got == want


def test_publish_refuses_its_own_input(spark, scratch):
    msgs = _messages(spark, ['{"record":"x,1,2,B"}']).select("key", "value")
    with pytest.raises(ValueError):
        mj.publish(msgs, f"{scratch}/topic", source=f"{scratch}/topic/")


def test_base_codes(spark):
    from ridezones.functions.bases import base_code

    # Made-up base fields as senders garble them.
    rows = [(" b01234 ",), ("B01234 7X-JUNK",), ("B01234",), ("n/a",), ("",), (None,), ("Bäse-4232",)]
    got = [r[0] for r in spark.createDataFrame(rows, "base string").select(base_code("base")).collect()]
    assert got == ["B01234", "B01234", "B01234", None, None, None, None]


def test_on_error_drop_and_fail(spark):
    # Invented messages: one good, one with a bad number.
    msgs = _messages(spark, [f'{{"record":"{T},40.7,-74.0,B1"}}', f'{{"record":"{T},north,-74.0,B1"}}'])
    dropped = codec.decode_messages(msgs, on_error="drop").collect()
    assert [(r["offset"], r["error"]) for r in dropped] == [(0, None)]
    with pytest.raises(Exception, match="bad_number"):
        codec.decode_messages(msgs, on_error="fail").collect()
    assert codec.decode_messages(msgs.limit(1), on_error="fail").count() == 1


def test_fill_defaults(spark):
    # A made-up ride without coordinates.
    rides = spark.createDataFrame([(None, None, "B1")], "lat double, lon double, base string")
    assert codec.fill_defaults(rides).collect()[0][:2] == (0.0, 0.0)


def test_missing_coordinates_as_empty_text(spark):
    # A made-up ride without coordinates.
    rides = spark.createDataFrame([(T_VALUE, None, None, "B1")], "dt timestamp_ntz, lat double, lon double, base string")
    value = codec.encode_messages(rides, missing_coordinate="").collect()[0]["value"]
    assert value == f'{{"record":"{T},,,B1"}}'
    assert _decoded(spark, [value])[0][-1] == "bad_number"


def test_repeated_names_nested_values_and_stray_brackets(spark, scratch):
    # Made-up messages: valid ones with repeated names and nested values, and text with something after its value.
    ride = f"{T},1,2,B1"
    values = [
        f'{{"r":"{ride}","r":"{ride}"}}', f'{{"a":{{"b":1,"b":2}},"c":"{ride}"}}', f'[["{ride}"],"{ride}"]',
        f'{{"r":"{ride}"}}]', f'["{ride}"]]', f'{{"r":"{ride}"}},', f'{{"r":"{ride}"}},0],', f'["{ride}"] []',
        '{"r":"[x,1,2,B1"}', '{"r":"S,1,2,\\"\\\\"}', f' [ "{ride}" , null, true, 5.5 ] ', '"x"', "7", "[,]", "", " ",
    ]
    want = sorted(_n((i, *row)) for i, v in enumerate(values) for row in decode_value(v))
    assert _decoded(spark, values) == want
    assert [r[6] for r in want if r[0] in (3, 4, 5, 6, 7)] == ["not_json"] * 5
    _messages(spark, values).selectExpr("*", "timestamp'2024-04-01' AS timestamp").coalesce(1).write.parquet(f"{scratch}/feed")
    jobs.run_decode(spark, jobs.StreamSource(f"{scratch}/feed"), f"{scratch}/rides", f"{scratch}/bad", f"{scratch}/ck")
    good, bad = (spark.read.parquet(f"{scratch}/{x}").collect() for x in ("rides", "bad"))
    got = [(r["offset"], r["pos"], r["dt"], r["lat"], r["lon"], r["base"], None) for r in good]
    assert sorted(map(_n, got)) == [r for r in want if r[6] is None]
    assert sorted((r["offset"], r["pos"], r["error"]) for r in bad) == [(r[0], r[1], r[6]) for r in want if r[6]]


def test_no_form_of_the_input_topic_is_an_output(spark, scratch):
    refused = [(f"{scratch}/t", f"{scratch}/t/"), (f"{scratch}/{{t,u}}", f"{scratch}/t"), (f"{scratch}/t", f"{scratch}/x/../t"),
               (f"file://{scratch}/t", f"{scratch}/t"), (f"{scratch}/t*", f"{scratch}/t1/part"), (f"{scratch}/t/*.parquet", f"{scratch}/t")]
    for source, target in refused:
        with pytest.raises(ValueError):
            check_distinct_targets(spark, source, target)
    for source, target in [(f"{scratch}/t", f"{scratch}/t2"), (f"{scratch}/w/t", f"{scratch}/w"), (f"{scratch}/{{t,u}}", f"{scratch}/v")]:
        check_distinct_targets(spark, source, target)
    for target in ("rides", "other"):
        with pytest.raises(ValueError):
            check_distinct_targets(spark, "rides, other", target, "kafka", "kafka")
    check_distinct_targets(spark, "rides,other", "scored", "kafka", "kafka")
    check_distinct_targets(spark, "rides", "rides", "kafka", "parquet")


def test_plain_messages_decode_as_the_parser_reads_them(spark, monkeypatch):
    ride = "2024-04-01 08:00:00.0,40.7,-74.0,B1"
    # Made-up values: plain ones, then some that only look plain.
    plain = [f'{{"record":"{line}"}}' for line in (ride, "", ",,,", "a b", ride + "[{}]")]
    other = [f'{{"record":"{line}"}}' for line in (ride + "\\n", ride + "\t", ride + "é", ride + '\\"')]
    other += [plain[0] + end for end in (" ", "\n", " ", "}", ",")] + [f' {plain[0]}', f'{{"":"{ride}"}}', f'{{"a":"{ride}","a":"x"}}', '{"a":5}', None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(plain + other)], "offset long, value string")
    assert [r[0] for r in df.where(F.col("value").rlike(codec.PLAIN_OBJECT_REGEX)).select("offset").orderBy("offset").collect()] == list(range(len(plain)))
    got = codec.decode_messages(df, keep=("offset",)).orderBy("offset", "pos").collect()
    monkeypatch.setattr(codec, "PLAIN_OBJECT_REGEX", "(?!)")
    assert got == codec.decode_messages(df, keep=("offset",)).orderBy("offset", "pos").collect()
