"""Rides that start close to each other in place and time.

Rides are dealt to blocks, each an hour or so of a large square, together with the
rides just outside that could be partners. A block holds all that its own rides
need, so pairs are found and ranked where they lie and never sent. Within a block a
ride first looks around its own spot and goes farther only if it has too few partners.

A block with too many rides for one task is joined over a grid of place and time
instead. A ride looks into the few cells that its search box touches; where rides are
dense, it first learns from counts of small squares how near its best partners must
be, and looks into smaller cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridezones.functions.timefmt import wall_clock_micros
from ridezones.session import scratch_path
from ridezones.sources.sinks import write_table

DIGITS = 6  # distances are compared and returned with so many decimals
_SLACK = 1.1 * 10**-DIGITS  # two distances that round alike differ by less
_SQUARES, _SPANS = 128, 12  # a block's sides, in search distances and search times
_TOGETHER = 200_000  # rides of small blocks that a task searches at once
_PAIRS = 2_000_000  # compared at once
_CELLS = 1 << 14  # more than a block has in a row
_BLOCK = ["bt", "bx", "by"]
_OUT = "trip_id long, place int, other_trip_id long, distance double, seconds double"


def closest_partners(rides: DataFrame, n: int = 3, degrees: float = 0.005, seconds: int = 300, levels: int = 3,
                     crowd: int = 500_000) -> DataFrame:
    """For each ride its best ``n`` others within ``degrees`` and ``seconds``.

    ``rides`` has one row per ``trip_id`` with ``dt, lat, lon``, all present and
    finite. The best is the nearest, then the one least apart in time, then the one
    with the smallest id. Returns ``trip_id, place, other_trip_id, distance,
    seconds``; rides without a partner have no row.

    Blocks with more than ``crowd`` rides are split over tasks. More ``levels`` let
    rides in dense places look around in smaller steps.
    """
    spark, span = rides.sparkSession, seconds * 1_000_000
    saved = scratch_path(spark, "ride-places")
    write_table(rides.select("trip_id", "lat", "lon", wall_clock_micros("dt").alias("at")), saved)
    rides = spark.read.parquet(saved)
    sides = {"bt": ("at", span, span * _SPANS), "bx": ("lat", degrees + _SLACK, degrees * _SQUARES), "by": ("lon", degrees + _SLACK, degrees * _SQUARES)}
    home = {b: F.floor(F.col(x) / side) for b, (x, _, side) in sides.items()}
    crowded = rides.groupBy(*[c.alias(b) for b, c in home.items()]).count().where(F.col("count") > crowd).drop("count").collect()

    dealt = rides
    for b, (x, reach, side) in sides.items():
        dealt = dealt.withColumn(b, F.explode(F.array_distinct(F.array(*[F.floor((F.col(x) + d) / side) for d in (-reach, 0, reach)]))))
    if crowded:
        blocks = F.broadcast(spark.createDataFrame(crowded, "bt long, bx long, by long"))
        near = dealt.join(blocks, _BLOCK, "left_semi").select("trip_id", "lat", "lon", "at").distinct().checkpoint()
        seekers = near.withColumns(home).join(blocks, _BLOCK, "left_semi").drop(*_BLOCK)
        dealt = dealt.join(blocks, _BLOCK, "left_anti")
    own = (F.col("bt") == home["bt"]) & (F.col("bx") == home["bx"]) & (F.col("by") == home["by"])
    radii = [degrees / 2**i for i in range(levels + 1, 0, -1)] + [degrees + _SLACK]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            yield from _search(rows, n, degrees, span, radii)

    found = dealt.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK).select(*_BLOCK, "trip_id", "lat", "lon", "at", own.alias("own")).mapInArrow(run, _OUT)
    return found.unionByName(_partners_in_crowds(seekers, near, n, degrees, span, levels)) if crowded else found


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of sorted rows, many at a time, with a number for each block in place of its three; no block is cut."""
    held: list[list[np.ndarray]] = []
    size = 0

    def joined() -> tuple[list[np.ndarray], np.ndarray]:
        columns = [np.concatenate(c) for c in zip(*held)]
        new = np.zeros(len(columns[0]), bool)
        for c in columns[:3]:
            new[1:] |= c[1:] != c[:-1]
        return columns, new

    for batch in batches:
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        size += batch.num_rows
        if size >= _TOGETHER:
            columns, new = joined()
            last = int(np.flatnonzero(new)[-1]) if new.any() else 0
            if last:
                yield [np.cumsum(new[:last]), *[c[:last] for c in columns]]
            held, size = [[c[last:] for c in columns]], 0 if last else -len(new)
    if held:
        columns, new = joined()
        yield [np.cumsum(new), *columns]


def _rounded(distance: np.ndarray) -> np.ndarray:
    """Distances in units of the last decimal, halves up by their decimal text as Spark's ``round`` has it."""
    units = distance * 10**DIGITS
    out = np.floor(units + 0.5)
    for i in np.flatnonzero(np.abs(units - np.floor(units) - 0.5) < 1e-6).tolist():
        out[i] = int(Decimal(repr(float(distance[i]))).scaleb(DIGITS).quantize(Decimal(1), ROUND_HALF_UP))
    return out


def _search(rows: list[np.ndarray], n: int, degrees: float, span: int, radii: list[float]) -> Iterator[pa.RecordBatch]:
    """The best partners of the blocks' own rides; each radius serves the rides that the smaller ones left with too few."""
    block, bt, bx, by, trip, lat, lon, at, own = rows
    x, y, t = lat - bx * (degrees * _SQUARES), lon - by * (degrees * _SQUARES), at - (bt * _SPANS - 1) * span
    # Of the rides at one place and instant, only the first n + 1 are anybody's partner.
    order = np.lexsort((trip, at, lon, lat, block))
    same = np.ones(len(order), bool)
    for c in (block, lat, lon, at):
        same[1:] &= c[order[1:]] == c[order[:-1]]
    place = np.arange(len(order))
    same[:1] = False
    offered = order[place - np.maximum.accumulate(np.where(same, 0, place)) <= n]
    left = np.flatnonzero(own)

    for radius in radii:
        def cell(z: np.ndarray) -> np.ndarray:
            return np.clip(np.floor(z / (2.01 * radius)) + 2, 0, _CELLS - 1).astype(np.int64)

        def code(b: np.ndarray, cx: np.ndarray, cy: np.ndarray) -> np.ndarray:
            return (b * _CELLS + cx) * _CELLS + cy

        cells, number = np.unique(code(block[offered], cell(x[offered]), cell(y[offered])), return_inverse=True)
        width = (_SPANS + 4) * span
        keys = number * width + t[offered]
        by_key = np.argsort(keys)
        keys, others = keys[by_key], offered[by_key]
        xs, ys = [[cell(z[left] + d) for d in (-radius, radius)] for z in (x, y)]
        starts, sizes = np.zeros((len(left), 4), np.int64), np.zeros((len(left), 4), np.int64)
        for i in range(4):
            want = code(block[left], xs[i // 2], ys[i % 2])
            at_cell = np.minimum(np.searchsorted(cells, want), len(cells) - 1)
            there = cells[at_cell] == want
            if i // 2:
                there &= xs[0] != xs[1]
            if i % 2:
                there &= ys[0] != ys[1]
            some = np.flatnonzero(there)
            middle = at_cell[some] * width + t[left[some]]
            starts[some, i] = np.searchsorted(keys, middle - span)
            sizes[some, i] = np.searchsorted(keys, middle + span, "right") - starts[some, i]
        ends = np.cumsum(sizes.sum(axis=1))
        done, first = np.zeros(len(left), bool), 0
        while first < len(left):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _PAIRS, "right")))
            size, start = sizes[first:last].ravel(), starts[first:last].ravel()
            other = others[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)]
            seeker = np.repeat(np.arange(first, last), sizes[first:last].sum(axis=1))
            me = left[seeker]
            dx, dy = lat[me] - lat[other], lon[me] - lon[other]
            distance = np.sqrt(dx * dx + dy * dy)
            near = np.flatnonzero((distance <= (radius if radius > degrees else radius - _SLACK)) & (trip[me] != trip[other]))
            seeker, me, other, units = seeker[near], me[near], other[near], _rounded(distance[near])
            if radius > degrees:
                enough = units / 10**DIGITS <= degrees
            else:
                done[first:last] = np.bincount(seeker - first, minlength=last - first) >= n
                enough = done[seeker]
            seeker, me, other, units = seeker[enough], me[enough], other[enough], units[enough]
            apart = np.abs(at[me] - at[other])
            best = np.lexsort((trip[other], apart, units, seeker))
            seeker = seeker[best]
            place = np.arange(len(best)) - np.searchsorted(seeker, seeker)
            best, place = best[place < n], place[place < n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                trip[me[best]], (place + 1).astype(np.int32), trip[other[best]], units[best] / 10**DIGITS, apart[best] / 1_000_000)],
                ["trip_id", "place", "other_trip_id", "distance", "seconds"])
            first = last
        left = left[~done]


def _partners_in_crowds(seekers: DataFrame, rides: DataFrame, n: int, degrees: float, span: int, levels: int) -> DataFrame:
    """What :func:`closest_partners` returns for ``seekers``, whose partners are all in ``rides``, by joins alone.

    A ride in a square with more than ``n`` rides of the same minutes has its best
    partners within the square's diagonal, so it searches no farther. Rides at one
    place and instant beyond the first ``n + 1`` are nobody's partner and are not offered.
    """
    fine = degrees / 4**levels
    square = {"_x": F.floor(F.col("lat") / fine), "_y": F.floor(F.col("lon") / fine), "_t": F.floor(F.col("at") / span)}
    counts = rides.groupBy(*[c.alias(name) for name, c in square.items()]).agg(F.count("*").alias("_n"))
    level = F.when(F.col("_n") > n, levels)
    for up in range(1, levels):
        around = Window.partitionBy("_t", *[F.shiftright(c, 2 * up) for c in ("_x", "_y")])
        level = level.when(F.sum("_n").over(around) > n, levels - up)
    crowded = counts.withColumn("level", level).where("level IS NOT NULL").drop("_n").checkpoint()
    used = [0, *sorted(r["level"] for r in crowded.select("level").distinct().collect())]

    # Search radius of each level; a cell is twice as wide, so a search box touches two cells each way at most.
    radius = [degrees + _SLACK] + [min(degrees, math.sqrt(2) * degrees / 4**i) + _SLACK for i in range(1, levels + 1)]
    radii = F.array(*map(F.lit, radius))

    def cell(x, r):
        return F.floor(x / (2 * r))

    seekers = seekers.withColumns(square).join(crowded, list(square), "left").withColumn("level", F.coalesce("level", F.lit(0)))
    r = F.get(radii, F.col("level"))
    for name, at, reach, wide in (("cx", "lat", r, r), ("cy", "lon", r, r), ("ct", "at", F.lit(span), F.lit(span))):
        low, high = cell(F.col(at) - reach, wide), cell(F.col(at) + reach, wide)
        seekers = seekers.withColumn(name, F.explode(F.array_distinct(F.array(low, high))))
    first = Window.partitionBy("lat", "lon", "at").orderBy("trip_id")
    offered = (rides.withColumn("_i", F.row_number().over(first)).where(F.col("_i") <= n + 1)
               .withColumn("level", F.explode(F.array(*map(F.lit, used)))))
    offered = offered.select("level", cell(F.col("lat"), r).alias("cx"), cell(F.col("lon"), r).alias("cy"), cell(F.col("at"), F.lit(span)).alias("ct"),
                             F.col("trip_id").alias("other_trip_id"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.col("at").alias("_at"))
    dx, dy = F.col("lat") - F.col("_lat"), F.col("lon") - F.col("_lon")
    pairs = (seekers.select("level", "cx", "cy", "ct", "trip_id", "lat", "lon", "at").join(offered, ["level", "cx", "cy", "ct"])
             .where((F.col("trip_id") != F.col("other_trip_id")) & (F.abs(F.col("at") - F.col("_at")) <= span))
             .select("trip_id", "other_trip_id", F.round(F.sqrt(dx * dx + dy * dy), DIGITS).alias("distance"),
                     (F.abs(F.col("at") - F.col("_at")) / 1_000_000).alias("seconds"))
             .where(F.col("distance") <= degrees))
    best = Window.partitionBy("trip_id").orderBy("distance", "seconds", "other_trip_id")
    return (pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n)
            .select("trip_id", "place", "other_trip_id", "distance", "seconds"))
