"""Balanced zones: limits are kept, and the cost is close to a proven lower bound."""

import collections
import math

import numpy as np
import pytest

from ridezones.operators.balance import balanced, flows
from ridezones.operators.zones import ZoneModel
from ridezones.plans import place_queries as pq
from tests import brute
from tests.conftest import data_dir


def _least_cost(detours, most, rounds=60):
    """A bound under every assignment's cost: with a price on each zone rides may ignore the limits.

    Any prices give one; those that fill each zone up to its limit give a close one.
    """
    prices = np.zeros(detours.shape[1])
    for _ in range(rounds):
        for j in range(len(prices)):
            others = np.delete(detours + prices, j, axis=1).min(axis=1)
            prices[j] = max(0.0, np.sort(others - detours[:, j])[::-1][most])
    return (detours + prices).min(axis=1).sum() - most * prices.sum()


@pytest.mark.parametrize("folder,share", [("sf0.01", 0.15), ("odd", 0.15), ("sf0.01", 0.101), ("sf0.01", 1)])
def test_balanced_zones(spark, folder, share):
    d = data_dir(folder)
    df = brute.positioned(brute.table(d, "pickups").drop_duplicates("trip_id"))
    df = df[np.isfinite(df.lat) & np.isfinite(df.lon)]
    centres = brute.centres_of(d, "zones-2024-06")
    got = {r["trip_id"]: r["cid"] for r in pq.balanced_zones(spark, d, share).collect()}
    assert got.keys() == set(df.trip_id)
    most = math.ceil(round(share * len(df), 6))
    assert max(collections.Counter(got.values()).values()) <= most
    d2 = np.stack([(df.lat - a) ** 2 + (df.lon - b) ** 2 for _, a, b in centres], axis=1)
    detours = d2 - d2.min(axis=1)[:, None]
    cost = detours[np.arange(len(df)), df.trip_id.map(got)].sum()
    if share == 1:
        assert cost == 0
    else:
        assert 0 < cost <= 1.05 * _least_cost(detours, most)


def test_one_crowded_spot_is_shared_out(spark):
    # Made-up rides: most of them at one place.
    rides = [(i, 1.0, 1.0) for i in range(700)] + [(700 + i, 5.0, 1.0 + i / 100) for i in range(300)]
    model = ZoneModel.from_points([(1, 1), (2, 1), (5, 1)])
    df = spark.createDataFrame(rides, "trip_id long, lat double, lon double")
    got = collections.Counter((r["trip_id"] < 700, r["cid"]) for r in balanced(df, model, 0.4).collect())
    assert got == {(True, 0): 400, (True, 1): 300, (False, 2): 300}
    with pytest.raises(ValueError):
        balanced(df, model, 0.3)
    assert balanced(df.limit(0), model, 0.4).count() == 0


def test_flows_move_rides_along_a_chain():
    # Three zones in a row: the middle one is full, so its rides make room for the first one's.
    costs = np.array([[0.0, 1, 9], [1, 0.0, 1]])
    assert flows(np.array([4, 3]), costs, np.array([0, 1]), 3).tolist() == [[3, 1, 0], [0, 2, 1]]
