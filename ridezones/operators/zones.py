"""Zone models and nearest-centre assignment.

A zone model is a short list of centres ``(cid, clat, clon)``; ``cid`` is the
0-based position of the centre. A ride belongs to the centre with the least
squared distance in raw degrees, the lowest ``cid`` on a tie; a ride without a
usable position (null or NaN coordinate) belongs to none.

The centres are loaded to the driver once and written into the plan as
literals, some 20 bytes each, whatever their number. Assignment is then a plain projection: no
join, no shuffle, and it runs inside whole-stage code generation. It works the
same on batch and streaming DataFrames.
"""

from __future__ import annotations

import datetime as _dt
import math

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridezones.functions.geometry import has_position
from ridezones.schema import CENTRE_SCHEMA

# Models up to this many centres get an unrolled distance expression (compiled,
# no per-element calls); larger ones use a lambda over a literal centre list,
# which keeps the generated code small.
UNROLL_LIMIT = 64

# A centre table of up to this many rows is broadcast to a join.
BROADCAST_CENTRES = 2048


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_double(x: float) -> str:
    """A double as SQL text that reads back to the same value."""
    x = float(x)
    if math.isfinite(x):
        return f"{x!r}D"
    return f"CAST('{x}' AS DOUBLE)"


def sql_literal(value) -> str:
    """A group or model key as SQL text: integer, text, date or double."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return _sql_double(value)
    if isinstance(value, _dt.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, _dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def _model_sql(centres: Sequence[tuple[int, float, float]]) -> str:
    if not centres:
        return ("named_struct('clat', CAST(array() AS array<double>), 'clon', CAST(array() AS array<double>), "
                "'ids', CAST(array() AS array<int>))")
    if len(centres) > UNROLL_LIMIT:
        # One text for each list instead of one parsed literal per number; the optimizer reads it once.
        clat, clon, ids = (f"CAST(split('{','.join(str(c[i]) for c in centres)}', ',') AS array<{t}>)"
                           for i, t in ((1, "double"), (2, "double"), (0, "int")))
        return f"named_struct('clat', {clat}, 'clon', {clon}, 'ids', {ids})"
    clat = ", ".join(_sql_double(c[1]) for c in centres)
    clon = ", ".join(_sql_double(c[2]) for c in centres)
    ids = ", ".join(str(int(c[0])) for c in centres)
    return f"named_struct('clat', array({clat}), 'clon', array({clon}), 'ids', array({ids}))"


def centre_arrays(centres: Sequence[tuple[int, float, float]]) -> Column:
    """A model as one value: ``struct<clat: array, clon: array, ids: array>``.

    A literal of this type is kept out of the generated code, so plans that
    differ only in the centres (successive k-means rounds) share compiled code.
    It is written as SQL text and parsed once, however many centres it holds.
    """
    return F.expr(_model_sql(centres))


def _distance_array(lat: str, lon: str, model: str, width: int) -> Column:
    """Squared distances from a point to each centre of ``model`` (null past its end).

    Written as SQL text: one parse builds the whole expression.
    """
    la, lo, m = _quoted(lat), _quoted(lon), _quoted(model)
    if width == 0:
        dists = "CAST(array() AS array<double>)"
    elif width <= UNROLL_LIMIT:
        terms = [f"({la} - get({m}.clat, {i})) * ({la} - get({m}.clat, {i})) + "
                 f"({lo} - get({m}.clon, {i})) * ({lo} - get({m}.clon, {i}))" for i in range(width)]
        dists = f"array({', '.join(terms)})"
    else:
        dists = (f"zip_with({m}.clat, {m}.clon, (zone_clat, zone_clon) -> "
                 f"({la} - zone_clat) * ({la} - zone_clat) + ({lo} - zone_clon) * ({lo} - zone_clon))")
    positioned = f"{la} IS NOT NULL AND {lo} IS NOT NULL AND NOT isnan({la}) AND NOT isnan({lo})"
    return F.expr(f"CASE WHEN {positioned} THEN {dists} END")


def _pick(dists: Column) -> Column:
    """``struct<d2, pos>``: the first least distance and its 1-based position.

    The first position wins a tie, so with centres in cid order the lowest
    cid does. ``pos`` is null when there is no distance.
    """
    least = F.array_min(dists)
    pos = F.array_position(dists, least).cast("int")
    return F.struct(least.alias("d2"), F.when(pos > 0, pos).alias("pos"))


def _at(values: Column, pos: Column) -> Column:
    """The entry at 1-based ``pos``, null when ``pos`` is null.

    ``get`` takes a 0-based index and gives null past the end; the explicit
    test keeps a null position from ever reading an entry.
    """
    return F.when(pos.isNotNull(), F.get(values, pos - 1))


def with_nearest_to(df: DataFrame, model: Column, width: int, cid: str = "cid", d2: str | None = None,
                    lat: str = "lat", lon: str = "lon", centre: tuple[str, str] | None = None) -> DataFrame:
    """Add the nearest centre of a per-row ``model`` value (see :func:`centre_arrays`).

    Three projections: the row's model, its distance array, then the least
    entry. The optimizer keeps them apart because each is used more than
    once, so every distance is computed once and no struct is built per
    centre. ``width`` is the largest number of centres a row's model has.
    ``d2`` names a column for the squared distance and ``centre`` two
    columns for the centre's position.
    """
    zc, zd, zn = "_zone_model", "_zone_dists", "_zone_near"
    step = df.withColumn(zc, model)
    step = step.withColumn(zd, _distance_array(lat, lon, zc, width))
    step = step.withColumn(zn, _pick(F.col(zd)))
    pos = F.col(zn)["pos"]
    cols = {cid: _at(F.col(zc)["ids"], pos)}
    if d2:
        cols[d2] = F.col(zn)["d2"]
    if centre:
        cols[centre[0]] = _at(F.col(zc)["clat"], pos)
        cols[centre[1]] = _at(F.col(zc)["clon"], pos)
    return step.withColumns(cols).drop(zc, zd, zn)


def with_nearest(df: DataFrame, centres: Sequence[tuple[int, float, float]], cid: str = "cid",
                 d2: str | None = None, lat: str = "lat", lon: str = "lon",
                 centre: tuple[str, str] | None = None) -> DataFrame:
    """Add the nearest centre's id (and squared distance, and position) of one model."""
    return with_nearest_to(df, centre_arrays(centres), len(centres), cid, d2, lat, lon, centre)


def with_nearest_per_group(df: DataFrame, group: str, centres_by_group: dict, cid: str = "cid",
                           d2: str | None = None, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """:func:`with_nearest` where each row meets only its group's centres.

    ``centres_by_group`` maps a group value (a month, a model) to its centre
    list; the groups' models form one literal map, looked up once per row. A
    row whose group has no centres gets null.
    """
    if not centres_by_group:
        nulls = {cid: F.lit(None).cast("int")}
        if d2:
            nulls[d2] = F.lit(None).cast("double")
        return df.withColumns(nulls)
    pairs = ", ".join(f"{sql_literal(g)}, {_model_sql(cs)}" for g, cs in centres_by_group.items())
    g = _quoted(group)
    model = F.expr(f"CASE WHEN {g} IS NOT NULL THEN element_at(map({pairs}), {g}) END")
    width = max(len(c) for c in centres_by_group.values())
    return with_nearest_to(df, model, width, cid, d2, lat, lon)


def with_nearest_per_model(df: DataFrame, models: dict, key: str = "model", cid: str = "cid",
                           d2: str | None = None, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """One row per input row and model: ``key``, the model's nearest ``cid`` (and ``d2``).

    The rows are exploded over a literal list of the models, so one compact
    distance expression serves every model.
    """
    listed = F.expr("array(" + ", ".join(f"named_struct('key', {sql_literal(m)}, 'model', {_model_sql(cs)})"
                                         for m, cs in models.items()) + ")")
    width = max((len(cs) for cs in models.values()), default=0)
    keep = list(df.columns)
    exploded = df.select(*keep, F.explode(listed).alias("_zone_pick"))
    exploded = exploded.select(*keep, F.col("_zone_pick.key").alias(key),
                               F.col("_zone_pick.model").alias("_zone_of"))
    out = with_nearest_to(exploded, F.col("_zone_of"), width, cid, d2, lat, lon)
    return out.drop("_zone_of")


def with_nearest_two(df: DataFrame, centres: Sequence[tuple[int, float, float]],
                     cid: str = "cid", d2: str = "d2", cid2: str = "cid2", d2_2: str = "d2_2",
                     lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add the nearest and the second-nearest centre with their squared distances.

    The second is the nearest of the other centres, the lowest cid on a tie;
    when two centres are equally near, the second has the same distance as
    the first. Both come from one distance array per row: sorting the
    distances gives the two least values, and the second's position is looked
    up after the first's when they are equal. Models with one centre give a
    null second.
    """
    zc, zd = "_zone_model", "_zone_dists"
    model = centre_arrays(centres)
    step = df.withColumn(zc, model)
    step = step.withColumn(zd, _distance_array(lat, lon, zc, len(centres)))
    dists = F.col(zd)
    ordered = F.array_sort(dists)
    first, second = F.get(ordered, 0), F.get(ordered, 1)
    pos1 = F.array_position(dists, first).cast("int")
    after = (F.array_position(F.slice(dists, pos1 + 1, len(centres)), second) + pos1).cast("int")
    pos2 = F.when(second == first, after).otherwise(F.array_position(dists, second).cast("int"))
    ids = F.col(zc)["ids"]
    step = step.withColumns({"_zone_first": first, "_zone_pos1": pos1, "_zone_second": second,
                             "_zone_pos2": pos2})
    return (step.withColumns({
        cid: F.when(F.col("_zone_pos1") > 0, _at(ids, F.col("_zone_pos1"))),
        d2: F.col("_zone_first"),
        cid2: F.when(F.col("_zone_pos2") > 0, _at(ids, F.col("_zone_pos2"))),
        d2_2: F.col("_zone_second"),
    }).drop(zc, zd, "_zone_first", "_zone_pos1", "_zone_second", "_zone_pos2"))


@dataclass(frozen=True)
class ZoneModel:
    """Zone centres in cid order."""

    centres: tuple[tuple[int, float, float], ...]

    @property
    def k(self) -> int:
        return len(self.centres)

    @staticmethod
    def from_centres(centres: Iterable[Sequence]) -> "ZoneModel":
        rows = sorted((int(c[0]), float(c[1]), float(c[2])) for c in centres)
        return ZoneModel(tuple(rows))

    @staticmethod
    def from_points(points: Iterable[Sequence[float]]) -> "ZoneModel":
        """Centres given as (lat, lon) in cid order, as MLlib reports them."""
        return ZoneModel(tuple((i, float(p[0]), float(p[1])) for i, p in enumerate(points)))

    @staticmethod
    def from_table(centres: DataFrame, model_id: str | None = None) -> "ZoneModel":
        """Load the centres of one model from a centre table.

        The table has ``cid, clat, clon`` and, when ``model_id`` is given, a
        ``model_id`` column to select on.
        """
        df = centres if model_id is None else centres.filter(F.col("model_id") == model_id)
        rows = df.select("cid", "clat", "clon").collect()
        if model_id is not None and not rows:
            raise ValueError(f"no centres for model {model_id!r}")
        cids = [r["cid"] for r in rows]
        if len(set(cids)) != len(cids):
            raise ValueError(f"model {model_id!r} repeats a cid")
        return ZoneModel.from_centres((r["cid"], r["clat"], r["clon"]) for r in rows)

    @staticmethod
    def all_from_table(centres: DataFrame) -> dict:
        """Every model of a centre table with a ``model_id`` column, read in one pass."""
        by_model: dict = {}
        for r in centres.select("model_id", "cid", "clat", "clon").collect():
            by_model.setdefault(r["model_id"], []).append((r["cid"], r["clat"], r["clon"]))
        return {m: ZoneModel.from_centres(cs) for m, cs in by_model.items()}

    def assign(self, df: DataFrame, cid: str = "cid", d2: str | None = None,
               centre: tuple[str, str] | None = None, lat: str = "lat", lon: str = "lon") -> DataFrame:
        """Add the nearest zone (and its squared distance and centre) to every row.

        Rows without a usable position get nulls. See :func:`with_nearest`.
        """
        return with_nearest(df, self.centres, cid, d2, lat, lon, centre)

    def score(self, rides: DataFrame, cid: str = "cid") -> DataFrame:
        """Rides with a position, their zone and its centre as ``clat, clon``.

        Rides without a position are dropped before the assignment, by a
        filter that reaches the scan, so every kept ride has a zone.
        """
        return self.assign(rides.filter(has_position()), cid, centre=("clat", "clon"))

    def centre_lat(self, cid="cid") -> Column:
        """The latitude of a centre, looked up by cid from the literal model."""
        return self._lookup(cid, 1)

    def centre_lon(self, cid="cid") -> Column:
        return self._lookup(cid, 2)

    def _lookup(self, cid, idx: int) -> Column:
        """One coordinate of a centre by cid, from a literal map (null if unknown)."""
        if not self.centres:
            return F.lit(None).cast("double")
        pairs = [x for c in self.centres for x in (F.lit(int(c[0])), F.lit(float(c[idx])))]
        cid = _col(cid)
        return F.when(cid.isNotNull(), F.element_at(F.create_map(*pairs), cid))

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.centres), CENTRE_SCHEMA)


def assign_zone(df: DataFrame, model: ZoneModel, out: str = "prediction",
                lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add the nearest cid of ``model`` as column ``out`` (null without position)."""
    return model.assign(df, cid=out, lat=lat, lon=lon)


def join_centres(labelled: DataFrame, centres: DataFrame, max_rows: int = BROADCAST_CENTRES) -> DataFrame:
    """Inner equi-join on ``cid`` with a centre table, broadcast after a size check.

    ``cid`` comes first, as in the labelled-ride layout. The centre table is
    counted first; one larger than ``max_rows`` is joined by shuffle instead.
    """
    n = centres.limit(max_rows + 1).count()
    right = F.broadcast(centres) if n <= max_rows else centres
    cols = ["cid"] + [c for c in labelled.columns if c != "cid"] + ["clat", "clon"]
    return labelled.join(right.select("cid", "clat", "clon"), "cid", "inner").select(*cols)
