"""Zones of limited size: rides leave full zones where that costs the least.

Rides are counted per small square of the map and nearest zone. How many rides of
each square go to which zone is a minimum-cost flow between zones, solved on these
counts, whose number is bounded. Then every ride of a square that keeps its zone
stays, and the others are dealt out within their square.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridezones.operators.zones import ZoneModel

MOST_COSTS = 2_000_000  # numbers that the driver holds at most: squares times zones
STEPS = 200  # rides leave full zones in about so many steps
DEALT_PARTS = 1024  # a square that is shared out is numbered in so many parts


def zone_prices(counts: np.ndarray, costs: np.ndarray, most: int, rounds: int = 200) -> np.ndarray:
    """A price for each zone at which no more than ``most`` rides prefer it to all others.

    Each round sets every zone's price to the least that keeps its limit while the
    others' prices stay; they only rise, and settle.
    """
    prices = np.zeros(costs.shape[1])
    for _ in range(rounds):
        earlier = prices.copy()
        for j in range(len(prices) if len(counts) and len(prices) > 1 else 0):
            gain = np.delete(costs + prices, j, axis=1).min(axis=1) - costs[:, j]
            order = np.argsort(-gain, kind="stable")
            over = np.searchsorted(np.cumsum(counts[order]), most, "right")
            prices[j] = max(0.0, gain[order[over]]) if over < len(order) else 0.0
        if np.abs(prices - earlier).max() <= 1e-12:
            break
    return prices


def flows(counts: np.ndarray, costs: np.ndarray, zone: np.ndarray, most: int) -> np.ndarray:
    """How many of each group's rides go to each zone, so that none gets over ``most``.

    ``counts`` rides of each group cost ``costs[group, zone]`` each, and least in
    their nearest ``zone``. With the right prices on the zones most groups can go to
    their cheapest. What is left over moves along the cheapest chain of zones from a
    full one to one with room, a small share at a time.
    """
    n, k = costs.shape
    costs = costs + zone_prices(counts, costs, most)
    own = costs[np.arange(n), zone]
    zone = np.where(own <= costs.min(axis=1) + 1e-12 * (1 + np.abs(own)), zone, costs.argmin(axis=1))
    placed = np.zeros((n, k), np.int64)
    placed[np.arange(n), zone] = counts
    load = placed.sum(axis=0)
    step = max(1, int(np.maximum(load - most, 0).sum()) // STEPS)
    while (load > most).any():
        price = np.full((k, k), np.inf)  # of the cheapest ride to move from one zone to another
        for a in np.flatnonzero(load):
            rows = placed[:, a] > 0
            # A move that pays off counts as free, so that no chain can run in a circle.
            price[a] = np.maximum(0, (costs[rows] - costs[rows, a][:, None]).min(axis=0))
        np.fill_diagonal(price, np.inf)
        reach, before = np.where(load > most, 0.0, np.inf), np.full(k, -1)
        for _ in range(k - 1):
            through = reach[:, None] + price
            near = through.argmin(axis=0)
            better = through[near, np.arange(k)] < reach
            if not better.any():
                break
            before[better], reach = near[better], np.where(better, through[near, np.arange(k)], reach)
        chain = [int(np.where(load < most, reach, np.inf).argmin())]
        while before[chain[-1]] >= 0:
            chain.append(int(before[chain[-1]]))
        amount = min(step, int(load[chain[-1]] - most), int(most - load[chain[0]]))
        for to, a in zip(chain, chain[1:]):
            rows = np.flatnonzero(placed[:, a])
            rows = rows[np.argsort(costs[rows, to] - costs[rows, a], kind="stable")]
            moved = np.diff(np.minimum(np.cumsum(placed[rows, a]), amount), prepend=0)
            placed[rows, a] -= moved
            placed[rows, to] += moved
        load[chain[-1]] -= amount
        load[chain[0]] += amount
    return placed


def balanced(rides: DataFrame, model: ZoneModel, share: float, per_degree: int = 1024) -> DataFrame:
    """``trip_id, cid``: every ride's zone, none with more than ``share`` of the rides, rounded up.

    ``rides`` has one row per ``trip_id`` with a finite ``lat, lon``. The detours,
    squared distances beyond those to the nearest centre, add up to nearly the least
    sum possible; while no zone is over its limit every ride gets its nearest.
    """
    k = len(model.centres)
    grid = [F.floor(F.least(F.greatest(F.col(c), F.lit(-1000.0)), F.lit(1000.0)) * per_degree).alias(name) for c, name in (("lat", "y"), ("lon", "x"))]
    rides = model.assign(rides.select("trip_id", "lat", "lon")).select("trip_id", "lat", "lon", "cid", *grid).checkpoint()
    # Coarser squares until they are few: each step keeps about a quarter of them.
    coarser, key = 0, ["y", "x", "cid"]
    squares = rides.groupBy(*key).agg(F.count("*").alias("n"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    while squares.count() * k > MOST_COSTS:
        coarser += 1
        squares = squares.groupBy(F.shiftright("y", 1).alias("y"), F.shiftright("x", 1).alias("x"), "cid").agg(
            F.sum("n").alias("n"), *[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in ("lat", "lon")]).checkpoint()
    held = squares.orderBy(*key).toPandas()
    most = math.ceil(Decimal(str(share)) * int(held["n"].sum()))
    if most * k < held["n"].sum():
        raise ValueError(f"{k} zones with {share} of the rides each don't hold them all")
    ids, at = np.array([c[0] for c in model.centres]), np.array([c[1:] for c in model.centres])
    # Squared distances less the part that all zones share.
    costs = (at * at).sum(axis=1) - 2 * held[["lat", "lon"]].to_numpy() @ at.T
    placed = flows(held["n"].to_numpy(), costs, np.searchsorted(ids, held["cid"]), most)
    upto = np.cumsum(placed, axis=1)
    moved = [(int(r.y), int(r.x), int(r.cid), [(int(upto[i, j]), int(ids[j])) for j in np.flatnonzero(placed[i])])
             for i, r in enumerate(held.itertuples()) if placed[i].max() < r.n or ids[placed[i].argmax()] != r.cid]
    spark = rides.sparkSession
    dealt = spark.createDataFrame(moved, "y long, x long, cid int, zones array<struct<upto: long, cid: int>>")
    rides = rides.select("trip_id", "cid", *[F.shiftright(c, coarser).alias(c) for c in ("y", "x")]).join(F.broadcast(dealt), key, "left")
    whole = rides.where("zones IS NULL OR size(zones) = 1").select("trip_id", F.coalesce(F.get("zones", F.lit(0))["cid"], "cid").alias("cid"))
    # The rides of a shared square are numbered part by part, so no task holds a crowded one whole.
    parts = rides.where("size(zones) > 1").withColumn("part", F.pmod(F.xxhash64("trip_id"), F.lit(DEALT_PARTS)))
    sizes = parts.groupBy(*key, "part").agg(F.count("*").alias("n"))
    earlier = sizes.withColumn("n", F.sum("n").over(Window.partitionBy(*key).orderBy("part")) - F.col("n"))
    place = F.col("n") + F.row_number().over(Window.partitionBy(*key, "part").orderBy("trip_id"))
    shared = parts.join(earlier, [*key, "part"]).withColumn("place", place).select(
        "trip_id", F.get(F.filter("zones", lambda z: z["upto"] >= F.col("place")), F.lit(0))["cid"].alias("cid"))
    return whole.unionByName(shared)
