"""Approximate zone statistics within their stated error bounds, against exact numpy values."""

import math

import numpy as np
import pytest

from ridezones.plans import zone_queries as zq
from tests import brute
from tests.conftest import data_dir


def _assigned(folder):
    df = brute.positioned(brute.table(folder, "pickups"))
    centres = brute.centres_of(folder, "zones-2024-06")
    cid, d2 = brute.nearest(df.lat.to_numpy(), df.lon.to_numpy(), centres)
    return df.assign(cid=cid, d=np.sqrt(d2))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distance_quantiles_within_one_percent_of_rank(spark, folder):
    df = _assigned(data_dir(folder))
    got = {r["cid"]: r for r in zq.zone_distance_quantiles(spark, data_dir(folder)).collect()}
    assert sorted(got) == sorted(df.cid.unique())
    for cid, rows in df.groupby("cid"):
        d = np.sort(rows.d.to_numpy())
        n = len(d)
        assert got[cid]["rides"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            lo = np.searchsorted(d, got[cid][col], side="left") + 1
            hi = np.searchsorted(d, got[cid][col], side="right")
            assert got[cid][col] in set(d.tolist())
            slack = 0.01 * n
            assert lo - slack <= target <= hi + slack, (cid, col, lo, hi, target)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_trips_within_six_percent(spark, folder):
    df = _assigned(data_dir(folder))
    got = {r["cid"]: r for r in zq.approx_distinct_trips_per_zone(spark, data_dir(folder)).collect()}
    for cid, rows in df.groupby("cid"):
        exact = rows.trip_id.nunique()
        assert got[cid]["rides"] == len(rows)
        assert got[cid]["trips"] <= got[cid]["rides"]
        assert abs(got[cid]["trips"] - exact) <= 0.06 * exact
