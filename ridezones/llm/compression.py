"""Product codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found with a geometric near-neighbour access tree. A node's
split points know between which distances the entries of each subtree lie, so a
query's distances to the split points rule out whole subtrees. Distances for that
are rounded in favour of keeping a subtree; what decides is whole numbers, so the
codes are exact and the same on any cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridezones.llm.rows import slices

SPLITS = 16  # split points of a node; a node with no more entries has no subtrees
MARGIN = 1e-9  # far above the rounding of a distance
EXACT = 2.0**22  # whole numbers up to this have exact squared distances as doubles
MOST = 2**63 - 1


def _whole(x: np.ndarray) -> np.ndarray:
    """Whole numbers as doubles, or as Python's own where their squares would be rounded."""
    return x if not x.size or np.abs(x).max() <= EXACT else np.array([[int(v) for v in row] for row in x], object)


def _squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances from every point to every entry."""
    if object in (points.dtype, entries.dtype):
        far = points[:, None].astype(object) - entries.astype(object)
        return (far * far).sum(axis=2)
    return (points * points).sum(axis=1)[:, None] + (entries * entries).sum(axis=1) - 2 * points @ entries.T


def _root(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(float))


class AccessTree:
    """A geometric near-neighbour access tree over ``entries``, numbered by ``ids`` in ascending order."""

    def __init__(self, entries: np.ndarray, ids: np.ndarray):
        split = np.zeros(len(ids), bool)
        if len(ids) <= SPLITS:
            split[:] = True
        else:  # each split point is the entry farthest from those before
            far, at = _squared(entries, entries[:1])[:, 0], 0
            while not split[at] and split.sum() < SPLITS:
                split[at] = True
                far = np.minimum(far, _squared(entries, entries[at:at + 1])[:, 0])
                at = int(far.argmax())
        self.entries, self.ids = entries[split], ids[split]
        self.children: list[tuple[AccessTree, np.ndarray, np.ndarray]] = []
        rest = np.flatnonzero(~split)
        away = _root(_squared(entries[rest], self.entries))
        owner = away.argmin(axis=1) if len(rest) else rest
        for j in np.unique(owner):
            mine = owner == j
            self.children.append((AccessTree(entries[rest[mine]], ids[rest[mine]]), away[mine].min(axis=0), away[mine].max(axis=0)))

    def search(self, points: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        """Improve each point's least squared distance and the entry it belongs to, the lowest id on a tie."""
        squares = _squared(points, self.entries)
        near = squares.argmin(axis=1)
        least, ids = squares[np.arange(len(points)), near], self.ids[near]
        better = (least < best) | ((least == best) & (ids < found))
        best[better], found[better] = least[better], ids[better]
        away = _root(squares) if self.children else None
        for child, low, high in self.children:
            reach = _root(best)[:, None]
            slack = MARGIN * (1 + reach + away)
            rows = np.flatnonzero(((away + reach + slack >= low) & (away - reach - slack <= high)).all(axis=1))
            if len(rows):
                part_best, part_found = best[rows], found[rows]
                child.search(points[rows], part_best, part_found)
                best[rows], found[rows] = part_best, part_found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point and its squared distance."""
        exact = object in (points.dtype, self.entries.dtype)
        best = np.full(len(points), 1 << 300 if exact else np.inf, object if exact else float)
        found = np.full(len(points), np.iinfo(np.int64).max)
        self.search(points, best, found)
        return found, best


@dataclass(frozen=True)
class Codebooks:
    """The entries of each part, as whole numbers, after scaling by ``scale``."""

    entries: tuple[tuple[tuple[int, ...], ...], ...]
    scale: int

    @property
    def width(self) -> int:
        """The length of the vectors."""
        return sum(len(part[0]) for part in self.entries)

    def trees(self) -> list[AccessTree]:
        return [AccessTree(_whole(np.array(part, float)), np.arange(len(part))) for part in self.entries]

    def digest(self) -> str:
        """SHA-256 of all numbers by part, entry and position, with commas between."""
        return hashlib.sha256(",".join(str(x) for part in self.entries for entry in part for x in entry).encode()).hexdigest()


def usable(vector: str) -> F.Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def _parts(column: pa.Array, books: Codebooks) -> list[np.ndarray]:
    whole = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * books.scale)
    return [_whole(part) for part in np.split(whole.reshape(-1, books.width), len(books.entries), axis=1)]


def _sized(vectors: DataFrame, vector_col: str, width: int) -> DataFrame:
    return vectors.where(usable(vector_col) & (F.size(vector_col) == width))


def train(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, size: int = 256,
          rounds: int = 4, scale: int = 1024) -> Codebooks:
    """Codebooks of ``size`` entries for each of ``parts`` equal parts, after ``rounds`` of k-means.

    They start as the vectors with the smallest ids. Each round moves an entry to the
    mean of its parts, rounded down; one without parts stays. Every task adds up its
    own vectors, so a row per part and entry leaves it. Vectors that are null, hold a
    null or non-finite component, or have another length than the first are left out.
    Without vectors the codebooks are empty.
    """
    first = vectors.where(usable(vector_col) & (F.size(vector_col) > 0)).orderBy(id_col).limit(size).select(vector_col).collect()
    width = len(first[0][0]) if first else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components don't have {parts} equal parts")
    start = np.floor(np.array([r[0] for r in first if len(r[0]) == width], float) * scale)
    books = Codebooks(tuple(tuple(tuple(map(int, e)) for e in part) for part in np.split(start, parts, axis=1)) if first else (), scale)
    for _ in range(rounds if first else 0):
        sums = {(r["part"], r["entry"]): (r["n"], [int(x) for x in r[3:]]) for r in _sums(_sized(vectors, vector_col, width), vector_col, books).collect()}
        books = Codebooks(tuple(tuple(tuple(x // sums[i, j][0] for x in sums[i, j][1]) if (i, j) in sums else entry for j, entry in enumerate(part))
                                for i, part in enumerate(books.entries)), scale)
    return books


def _sums(vectors: DataFrame, vector_col: str, books: Codebooks) -> DataFrame:
    """The number of parts nearest to each entry, and the sum of each of their components."""
    columns = [f"x{i}" for i in range(books.width // len(books.entries))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = books.trees()
        for batch in batches:
            for i, (tree, points) in enumerate(zip(trees, _parts(batch.column(0), books))):
                entry, _ = tree.nearest(points)
                order = np.argsort(entry, kind="stable")
                found, at, n = np.unique(entry[order], return_index=True, return_counts=True)
                sums = np.add.reduceat(points[order], at, axis=0) if len(at) else points[:0]
                text = [pa.array([str(int(x)) for x in column], pa.string()) for column in sums.T]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), i)), pa.array(found), pa.array(n), *text], ["part", "entry", "n", *columns])

    rows = vectors.select(vector_col).mapInArrow(run, "part long, entry long, n long, " + ", ".join(f"{c} string" for c in columns))
    return rows.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in columns])


def compress(vectors: DataFrame, books: Codebooks, carry: list[str], vector_col: str = "embedding") -> DataFrame:
    """The columns ``carry``, the entry of each part as ``codes``, and the squared distance to them as ``error``.

    Vectors that :func:`train` leaves out have no row; repeated rows are coded alike.
    """
    schema = T.StructType([*[vectors.schema[c] for c in carry], T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = books.trees()
        for batch in (part for whole in batches for part in slices(whole, 8192)):
            found = [tree.nearest(points) for tree, points in zip(trees, _parts(batch.column(batch.num_columns - 1), books))]
            codes = pa.array(np.stack([f for f, _ in found], axis=1).astype(np.int32).tolist(), pa.list_(pa.int32()))
            error = pa.array([min(int(e), MOST) for e in sum(e for _, e in found)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(batch.num_columns - 1)] + [codes, error], schema.fieldNames())

    return _sized(vectors, vector_col, books.width if books.entries else -1).select(*carry, F.col(vector_col).alias("_vector")).mapInArrow(run, schema)
