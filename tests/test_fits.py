"""Zone fitting against plain numpy Lloyd rounds, and the fit's edge cases."""

import math

import numpy as np
import pytest

from ridezones.operators import kmeans
from ridezones.operators.zones import ZoneModel, assign_zone
from ridezones.plans import fit_jobs as fj
from tests import brute
from tests.conftest import data_dir


def _close(a, b, tol=1e-9):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def _assert_centres(got, want):
    assert len(got) == len(want)
    for g, w in zip(sorted(got), sorted(want)):
        assert g[0] == w[0] and _close(g[1], w[1]) and _close(g[2], w[2]) and g[3] == w[3], (g, w)


def _training(folder):
    df = brute.positioned(brute.table(folder, "pickups"))
    return df[df.trip_id.map(brute.split_part) == "train"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fit_zones_repeatable(spark, folder):
    d = data_dir(folder)
    got = [tuple(r) for r in fj.fit_zones_repeatable(spark, d).collect()]
    _assert_centres(got, brute.lloyd(_training(d), 10, 10))


def test_fit_and_count_zones(spark):
    d = data_dir("sf0.01")
    centres = [c[:3] for c in brute.lloyd(_training(d), 10, 10)]
    df = brute.positioned(brute.table(d, "pickups"))
    test = df[df.trip_id.map(brute.split_part) == "test"]
    cid, _ = brute.nearest(test.lat.to_numpy(), test.lon.to_numpy(), centres)
    ids, counts = np.unique(cid, return_counts=True)
    want = {int(i): int(n) for i, n in zip(ids, counts)}
    got = {r["cid"]: r for r in fj.fit_and_count_zones(spark, d).collect()}
    assert {c: r["rides"] for c, r in got.items()} == want
    for c, clat, clon in centres:
        if c in got:
            assert _close(got[c]["clat"], clat) and _close(got[c]["clon"], clon)


def test_held_out_cost(spark):
    d = data_dir("sf0.01")
    centres = [c[:3] for c in brute.lloyd(_training(d), 10, 10)]
    df = brute.positioned(brute.table(d, "pickups"))
    got = {r["part"]: r for r in fj.held_out_cost(spark, d).collect()}
    for part in ("train", "test"):
        rows = df[df.trip_id.map(brute.split_part) == part]
        _, d2 = brute.nearest(rows.lat.to_numpy(), rows.lon.to_numpy(), centres)
        assert got[part]["points"] == len(rows)
        assert _close(got[part]["cost"], float(d2.sum()), 1e-9)
        assert _close(got[part]["mean_cost"], float(d2.sum()) / len(rows), 1e-9)


def test_zone_count_sweep(spark):
    d = data_dir("sf0.01")
    train = _training(d)
    got = {r["k"]: r for r in fj.zone_count_sweep(spark, d).collect()}
    assert sorted(got) == list(range(2, 13))
    for k in range(2, 13):
        centres = [c[:3] for c in brute.lloyd(train, k, 10)]
        _, d2 = brute.nearest(train.lat.to_numpy(), train.lon.to_numpy(), centres)
        assert got[k]["centres"] == len(centres)
        assert _close(got[k]["cost"], float(d2.sum()), 1e-9)


def test_fit_zones_per_month(spark):
    d = data_dir("sf0.01")
    df = brute.positioned(brute.table(d, "pickups"))
    df = df[df.dt.notna()]
    month = df.dt.dt.to_period("M").dt.start_time.dt.date
    got = {}
    for r in fj.fit_zones_per_month(spark, d).collect():
        got.setdefault(r["month"], []).append((r["cid"], r["clat"], r["clon"], r["points"]))
    assert sorted(got) == sorted(set(month))
    for m, rows in got.items():
        _assert_centres(rows, brute.lloyd(df[month == m], 10, 10))


def test_fit_zones_mllib_properties(spark):
    d = data_dir("sf0.01")
    rows = fj.fit_zones(spark, d).collect()
    assert 1 <= len(rows) <= 10
    assert [r["cid"] for r in rows] == list(range(len(rows)))
    assert sum(r["points"] for r in rows) == len(_training(d))
    centres = [(r["cid"], r["clat"], r["clon"]) for r in rows]
    train = _training(d)
    cid, _ = brute.nearest(train.lat.to_numpy(), train.lon.to_numpy(), centres)
    assert {r["cid"]: r["points"] for r in rows} == {
        c: int((cid == c).sum()) for c in range(len(rows))}


def _points(spark, pts):
    """Made-up points, numbered as trips in the order given."""
    return spark.createDataFrame([(i + 1, float(a), float(b)) for i, (a, b) in enumerate(pts)],
                                 "trip_id long, lat double, lon double")


def test_two_clear_clusters(spark):
    out = kmeans.fit_repeatable(_points(spark, [(0, 0), (0, 2), (10, 10), (10, 12)]), k=2).collect()
    assert sorted((r["clat"], r["clon"]) for r in out) == [(0.0, 1.0), (10.0, 11.0)]


def test_fewer_points_than_k(spark):
    out = kmeans.fit_repeatable(_points(spark, [(0, 0), (1, 1), (2, 2)]), k=10).collect()
    assert len(out) == 3


def test_tie_goes_to_lowest_cid_and_bad_points_get_none(spark):
    # Made-up centres and rides on a tie and on missing positions.
    model = ZoneModel.from_centres([(0, 0.0, 0.0), (1, 0.0, 2.0)])
    rides = spark.createDataFrame([(1, 0.0, 1.0), (2, None, 1.0), (3, float("nan"), 1.0)],
                                  "trip_id long, lat double, lon double")
    got = {r["trip_id"]: r["prediction"] for r in assign_zone(rides, model).collect()}
    assert got == {1: 0, 2: None, 3: None}


def test_bad_points_are_left_out_of_the_fit(spark):
    # Made-up points, two of them without a usable position.
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 5.0), (3, float("nan"), 1.0), (4, 0.0, 2.0)],
                                "trip_id long, lat double, lon double")
    out = kmeans.fit_repeatable(pts, k=1).collect()
    assert [(r["clat"], r["clon"], r["points"]) for r in out] == [(0.0, 1.0, 2)]


def test_nearest_two_with_equal_centres(spark):
    from ridezones.operators.zones import with_nearest_two

    # Made-up centres, two of them equal, and rides between them.
    centres = [(0, 0.0, 0.0), (1, 0.0, 2.0), (2, 0.0, 2.0)]
    rides = spark.createDataFrame([(1, 0.0, 1.9), (2, 0.0, 1.0), (3, 0.0, -1.0), (4, None, 1.0)],
                                  "trip_id long, lat double, lon double")
    got = {r["trip_id"]: (r["cid"], r["cid2"]) for r in with_nearest_two(rides, centres).collect()}
    assert got == {1: (1, 2), 2: (0, 1), 3: (0, 1), 4: (None, None)}
    margins = {r["trip_id"]: r["d2_2"] - r["d2"] for r in with_nearest_two(rides, centres).collect()
               if r["d2"] is not None}
    assert margins[1] == 0.0 and margins[2] == 0.0 and margins[3] > 0


@pytest.mark.parametrize("k", [65, 2049])
def test_large_model_paths_match_numpy(spark, k):
    from ridezones.operators.zones import with_nearest_two

    d = data_dir("sf0.01")
    rng = np.random.default_rng(7)
    # Made-up models with more centres than the unrolled expression takes.
    centres = [(i, float(40.55 + 0.4 * a), float(-74.2 + 0.5 * b)) for i, (a, b) in enumerate(rng.random((k, 2)))]
    model = ZoneModel.from_centres(centres)
    rides = fj.positioned_pickups(spark, d).select("trip_id", "lat", "lon")
    pdf = brute.positioned(brute.table(d, "pickups"))
    want_cid, want_d2 = brute.nearest(pdf.lat.to_numpy(), pdf.lon.to_numpy(), centres)
    want = sorted(zip(pdf.trip_id, want_cid.tolist()))
    assert sorted((r["trip_id"], r["cid"]) for r in model.assign(rides).select("trip_id", "cid").collect()) == want
    scored = model.score(rides).select("cid", "clat", "clon").collect()
    assert all((r["cid"], r["clat"], r["clon"]) == centres[r["cid"]] for r in scored)
    looked_up = model.assign(rides.limit(50)).select(
        "cid", model.centre_lat().alias("clat")).collect()
    assert all(r["clat"] == centres[r["cid"]][1] for r in looked_up)
    two = with_nearest_two(rides, centres).select("cid", "d2", "cid2", "d2_2").collect()
    assert all(r["cid2"] != r["cid"] and r["d2_2"] >= r["d2"] for r in two)


def test_fit_zones_mllib_cost_is_the_cost_of_its_centres(spark):
    d = data_dir("sf0.01")
    got = {r["part"]: r for r in fj.fit_zones_mllib_cost(spark, d).collect()}
    df = brute.positioned(brute.table(d, "pickups"))
    parts = df.trip_id.map(brute.split_part)
    assert sorted(got) == ["test", "train"]
    for part in ("train", "test"):
        assert got[part]["points"] == int((parts == part).sum())
        assert got[part]["cost"] >= 0 and _close(got[part]["mean_cost"], got[part]["cost"] / got[part]["points"])
    fitted = fj.fit_zones(spark, d).collect()
    assert sum(r["points"] for r in fitted) == got["train"]["points"]


def test_a_fit_with_over_a_thousand_centres(spark):
    d = data_dir("sf0.01")
    train = fj.training_points(spark, d).select("trip_id", "lat", "lon")
    got = [tuple(r) for r in kmeans.fit_repeatable(train, 1001, 2).collect()]
    _assert_centres(got, brute.lloyd(_training(d), 1001, 2))


def test_more_groups_than_are_fitted_at_once(spark):
    # Made-up points: two near each other in each of 1,025 groups, and one without a group.
    points = spark.range(2050).selectExpr("id AS trip_id", "id DIV 2 AS g", "double(id) AS lat", "0D AS lon").union(
        spark.sql("SELECT 5000L, CAST(NULL AS BIGINT), 1D, 1D"))
    got = {r["g"]: (r["cid"], r["clat"], r["points"]) for r in kmeans.fit_repeatable_grouped(points, "g", 1, 1).collect()}
    assert got == {g: (0, 2 * g + 0.5, 2) for g in range(1025)}


def test_infinite_positions_are_left_out_of_the_fit(spark):
    out = kmeans.fit_repeatable(_points(spark, [(0, 0), (float("inf"), 1), (2, 0)]), k=1).collect()
    assert [(r["clat"], r["clon"], r["points"]) for r in out] == [(1.0, 0.0, 2)]


@pytest.mark.parametrize("n", [3, 1001])
def test_first_rides_of_a_group_that_holds_most_rows(spark, n):
    from ridezones.operators.ordering import earliest_per_group, time_order

    # Made-up rides: nine tenths in one group, every ride twice.
    rides = spark.range(0, 6000, 1, 16).selectExpr("id DIV 2 AS trip_id", "IF(id DIV 2 % 10 = 0, 1, 0) AS g",
                                                   "IF(id < 4, NULL, TIMESTAMP_NTZ'2024-05-01' + make_dt_interval(0, 0, 0, (id DIV 2) % 100)) AS dt")
    first = earliest_per_group(rides, "g", n, time_order())
    got = sorted((r["g"], r["rank"], r["trip_id"]) for r in first.collect())
    ids = {g: sorted((i for i in range(3000) if (i % 10 == 0) == (g == 1)), key=lambda i: (i >= 2, i % 100 if i >= 2 else 0, i)) for g in (0, 1)}
    assert got == [(g, r + 1, i) for g in (0, 1) for r, i in enumerate(ids[g][:n])]
    # The last window reads rows that a first one has already cut to n a part.
    assert first._jdf.queryExecution().optimizedPlan().toString().count("- Window [") == 2
