"""Pickup areas: squares of the map, dense ones joined into areas of any shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def on_map(lat: str = "lat", lon: str = "lon") -> Column:
    """Whether a position is a real one: on the globe, and not the senders' default (0, 0)."""
    lat, lon = F.col(lat), F.col(lon)
    return lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))


def square_of(x: str, per_degree: int) -> Column:
    """The number of the square that a coordinate lies in; a square's lower bound belongs to it."""
    return F.floor(F.col(x) * per_degree)


def _link(squares: set[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Squares that touch, at corners too, directly or through others."""
    areas = []
    while squares:
        area = [squares.pop()]
        for south, west in area:  # grows while it is read
            for near in [(south + i, west + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]:
                if near in squares:
                    squares.remove(near)
                    area.append(near)
        areas.append(area)
    return areas


def dense_areas(rides: DataFrame, per_degree: int = 512, one_in: int = 5000) -> DataFrame:
    """Dense squares and the areas that they form: ``area, south, west, rides, area_rides``.

    ``rides`` has ``trip_id, lat, lon`` on the map; rows that share a ``trip_id`` are
    one ride. A square is dense if it holds at least one in ``one_in`` of all rides,
    so there are ``one_in`` dense squares at most, whatever the number of rides, and
    linking them is work for the driver. Areas are numbered by falling size, then
    from the south and west.
    """
    spark = rides.sparkSession
    counts = (rides.groupBy(square_of("lat", per_degree).alias("y"), square_of("lon", per_degree).alias("x"))
              .agg(F.count_distinct("trip_id").alias("rides")).checkpoint())
    total = counts.agg(F.sum("rides")).first()[0] or 0
    dense = {(r["y"], r["x"]): r["rides"] for r in counts.where(F.col("rides") * one_in >= total).collect()}
    areas = [(sum(dense[s] for s in area), area) for area in _link(set(dense))]
    areas.sort(key=lambda a: (-a[0], min(a[1])))
    rows = [(i, y / per_degree, x / per_degree, dense[y, x], size) for i, (size, area) in enumerate(areas) for y, x in sorted(area)]
    return spark.createDataFrame(rows, "area int, south double, west double, rides long, area_rides long")


def adaptive_squares(rides: DataFrame, keys: list[str], least: int = 10, finest: int = 1024) -> DataFrame:
    """Rides per square and group, in squares that get finer where rides are many.

    ``rides`` has ``keys, trip_id, lat, lon`` on the map; rows that share a
    ``trip_id`` are one ride. Squares of one degree are split into four while each
    part is empty or holds at least ``least`` rides, down to ``1 / finest`` degree
    (a power of two). Squares with fewer rides are left out, so no square shows
    fewer. Returns ``keys, south, west, side, rides``.

    Rides are counted once, in the finest squares; each coarser level sums the four
    parts of the one below, so only counts are shuffled again.
    """
    depth = finest.bit_length() - 1
    if finest != 1 << depth:
        raise ValueError("finest must be a power of two")
    level = (rides.groupBy(*keys, square_of("lat", finest).alias("y"), square_of("lon", finest).alias("x"))
             .agg(F.count_distinct("trip_id").alias("rides"))
             # The squares that a square shows when nothing above it stays whole.
             .withColumn("shown", F.array(F.struct("y", "x", F.lit(depth).alias("depth"), "rides"))))
    for up in range(depth - 1, -1, -1):
        merged = level.groupBy(*keys, F.shiftright("y", 1).alias("y"), F.shiftright("x", 1).alias("x")).agg(
            F.sum("rides").alias("rides"), F.min("rides").alias("_least"), F.flatten(F.collect_list("shown")).alias("_parts"))
        whole = F.array(F.struct("y", "x", F.lit(up).alias("depth"), "rides"))
        level = merged.select(*keys, "y", "x", "rides", F.when(F.col("_least") >= least, F.col("_parts")).otherwise(whole).alias("shown"))
    side = F.pow(F.lit(2.0), -F.col("s.depth"))
    return (level.where(F.col("rides") >= least).select(*keys, F.explode("shown").alias("s"))
            .select(*keys, (F.col("s.y") * side).alias("south"), (F.col("s.x") * side).alias("west"), side.alias("side"), F.col("s.rides").alias("rides")))
