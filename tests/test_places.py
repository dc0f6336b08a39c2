"""Areas, changes of level and stored summaries against plain Python over the same rides."""

import collections
import datetime as dt
import itertools
import math

import numpy as np
import pytest

from ridezones.operators import areas, nearby
from ridezones.plans import place_queries as pq
from tests import brute
from tests.conftest import data_dir


def _rides(folder):
    """Distinct rides with a position on the map."""
    df = brute.table(data_dir(folder), "pickups").drop_duplicates("trip_id")
    return df[df.lat.between(-90, 90) & df.lon.between(-180, 180) & ~((df.lat == 0) & (df.lon == 0))]


def _zoned(folder):
    d = data_dir(folder)
    df = brute.positioned(brute.table(d, "pickups").drop_duplicates("trip_id")).dropna(subset=["dt"])
    return df.assign(cid=brute.nearest(df.lat.to_numpy(), df.lon.to_numpy(), brute.centres_of(d, "zones-2024-06"))[0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dense_areas(spark, folder):
    df = _rides(folder)
    counts = collections.Counter(zip(np.floor(df.lat * 512).astype(int), np.floor(df.lon * 512).astype(int)))
    dense = {s: n for s, n in counts.items() if n * 5000 >= len(df)}
    label = {s: s for s in dense}
    for _ in dense:  # the smallest square of each area spreads step by step
        new = {(y, x): min(label[t] for t in itertools.product((y - 1, y, y + 1), (x - 1, x, x + 1)) if t in label) for y, x in label}
        if new == label:
            break
        label = new
    sizes = collections.Counter()
    for s, n in dense.items():
        sizes[label[s]] += n
    order = {a: i for i, a in enumerate(sorted(sizes, key=lambda a: (-sizes[a], a)))}
    want = {(order[label[s]], s[0] / 512, s[1] / 512, n, sizes[label[s]]) for s, n in dense.items()}
    got = [tuple(r) for r in pq.dense_pickup_areas(spark, data_dir(folder)).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_splits_squares_while_no_part_shows_few_rides(spark, folder, scratch):
    df = _rides(folder).dropna(subset=["dt"])
    want = set()

    def show(month, points, south, west, side):
        inside = [(a, b) for a, b in points if south <= a < south + side and west <= b < west + side]
        half = side / 2
        parts = [(south + i * half, west + j * half) for i in (0, 1) for j in (0, 1)]
        sizes = [sum(s <= a < s + half and w <= b < w + half for a, b in inside) for s, w in parts]
        if side > 1 / 1024 and all(n == 0 or n >= 10 for n in sizes):
            for (s, w), n in zip(parts, sizes):
                if n:
                    show(month, inside, s, w, half)
        else:
            want.add((month, south, west, side, len(inside)))

    for month, rides in df.groupby(df.dt.dt.to_period("M")):
        squares = collections.defaultdict(list)
        for a, b in zip(rides.lat, rides.lon):
            squares[math.floor(a), math.floor(b)].append((a, b))
        for (s, w), points in squares.items():
            if len(points) >= 10:
                show(month.start_time.date(), points, float(s), float(w), 1.0)
    for _ in range(2):  # a later run replaces the release
        got = [tuple(r) for r in pq.anonymous_demand_release(spark, data_dir(folder), f"{scratch}/release").collect()]
        assert len(got) == len(want) and set(got) == want


def _cost(x, cuts, penalty):
    return sum(((p - p.mean()) ** 2).sum() for p in np.split(x, cuts)) + penalty * len(cuts)


def test_level_periods_cost_the_least_of_all_cuts():
    rng = np.random.default_rng(1)
    for x in [rng.poisson(5, 9).astype(float), np.array([1.0, 1, 1, 9, 9, 9, 4, 4]), np.array([3.0]), np.zeros(4)]:
        penalty = 2 * x.mean()
        least = min(_cost(x, list(c), penalty) for n in range(len(x)) for c in itertools.combinations(range(1, len(x)), n))
        periods = pq.level_periods(x, penalty)
        assert [p[0] for p in periods] == [0, *[p[1] + 1 for p in periods[:-1]]] and periods[-1][1] == len(x) - 1
        assert math.isclose(_cost(x, [p[0] for p in periods[1:]], penalty), least, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_demand_breaks_cover_every_day_with_its_level(spark, folder):
    df = _zoned(folder)
    series = collections.defaultdict(lambda: np.zeros(183))
    for cid, day in zip(df.cid, (df.dt - np.datetime64("2024-04-01")).dt.days):
        if 0 <= day < 183:
            series[cid][day] += 1
    got = collections.defaultdict(list)
    for r in pq.zone_demand_breaks(spark, data_dir(folder)).orderBy("cid", "first_day").collect():
        got[r["cid"]].append(((r["first_day"] - dt.date(2024, 4, 1)).days, (r["last_day"] - dt.date(2024, 4, 1)).days, r["level"]))
    assert got.keys() == series.keys()
    for cid, x in series.items():
        assert got[cid] == [(a, b, pytest.approx(m)) for a, b, m in pq.level_periods(x, 6 * x.mean())]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spots_of_any_period_from_stored_summaries(spark, folder, scratch):
    df = _zoned(folder)
    got = {(str(r["first_day"]), str(r["last_day"]), r["cid"]): r["spots"]
           for r in pq.pickup_spots_any_period(spark, data_dir(folder), target=f"{scratch}/s").collect()}
    day = df.dt.dt.strftime("%Y-%m-%d")
    want = {(a, b, cid): len(set(zip(g.lat + 0.0, g.lon + 0.0)))
            for a, b in pq.DEFAULT_PERIODS for cid, g in df[(day >= a) & (day <= b)].groupby("cid")}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(1, 0.06 * n) for k, n in want.items())


def test_partners_in_a_crowd(spark):
    # Made-up rides: many at one place and instant, a dense spot, strays and one far off the map.
    rng = np.random.default_rng(3)
    start = dt.datetime(2024, 3, 31, 1, 58)
    rides = [(i, start, 40.7, -74.0) for i in range(60)]
    rides += [(100 + i, start + dt.timedelta(seconds=int(rng.integers(900))), 40.7 + round(rng.random() / 3000, 6), -74 + round(rng.random() / 3000, 6)) for i in range(150)]
    rides += [(300 + i, start + dt.timedelta(seconds=int(rng.integers(900))), 40.69 + round(rng.random() / 50, 6), -74.01 + round(rng.random() / 50, 6)) for i in range(150)]
    rides += [(500, start, 1e200, -74.0), (501, start, 1e200, -74.0)]
    want = set()
    for i, t, a, b in rides:
        near = sorted((round(math.hypot(a - c, b - d), 6), abs((t - u).total_seconds()), j) for j, u, c, d in rides
                      if i != j and abs((t - u).total_seconds()) <= 300 and abs(a - c) < 1 and math.hypot(a - c, b - d) < 0.0050005)
        want |= {(i, p + 1, j, d, s) for p, (d, s, j) in enumerate(near[:3])}
    df = spark.createDataFrame(rides, "trip_id long, dt timestamp_ntz, lat double, lon double")
    for crowd in (500_000, 100):
        got = [tuple(r) for r in nearby.closest_partners(df, crowd=crowd).collect()]
        assert len(got) == len(want) and {r[:3] for r in got} == {r[:3] for r in want}
    assert nearby.closest_partners(df.limit(0)).count() == 0 and areas.dense_areas(df.limit(0)).count() == 0


def test_pairs_are_ranked_where_they_are_found(spark):
    df = spark.range(50).selectExpr("id AS trip_id", "TIMESTAMP_NTZ '2024-04-01 08:00:00' AS dt", "40.7D AS lat", "-74D AS lon")
    plan = nearby.closest_partners(df)._jdf.queryExecution().sparkPlan().toString()
    # Rides are sent to their blocks once, pairs never.
    assert "Window" not in plan and plan.count("Exchange") + plan.count("Join") <= 1


def test_halves_round_up_as_in_spark(spark):
    distances = [0.0000005, 0.0000015, 0.0000025, 0.0049995, 0.00123449999, 0.0012345, 0.0012355]
    want = [r[0] for r in spark.createDataFrame([(d,) for d in distances], "d double").selectExpr("round(d, 6)").collect()]
    assert (nearby._rounded(np.array(distances)) / 10**6).tolist() == want
