"""Straightforward numpy versions of the zone computations, for the tests."""

from __future__ import annotations

import hashlib

import duckdb
import numpy as np
import pandas as pd


def table(folder: str, name: str, cols: str = "*") -> pd.DataFrame:
    return duckdb.sql(f"SELECT {cols} FROM '{folder}/{name}.parquet'").df()


def centres_of(folder: str, model_id: str) -> list[tuple[int, float, float]]:
    df = table(folder, "zone_centres")
    df = df[df.model_id == model_id].sort_values("cid")
    return [(int(r.cid), float(r.clat), float(r.clon)) for r in df.itertuples()]


def split_part(trip_id: int) -> str:
    digest = hashlib.md5(f"5043:{trip_id}".encode()).hexdigest()[:8]
    return "train" if digest < "b3333333" else "test"


def positioned(df: pd.DataFrame) -> pd.DataFrame:
    return df[df.lat.notna() & df.lon.notna() & ~np.isnan(df.lat) & ~np.isnan(df.lon)]


def nearest(lat: np.ndarray, lon: np.ndarray, centres) -> tuple[np.ndarray, np.ndarray]:
    """(cid, squared distance) of the nearest centre; the first of equals wins."""
    clat = np.array([c[1] for c in centres])
    clon = np.array([c[2] for c in centres])
    d2 = (lat[:, None] - clat) * (lat[:, None] - clat) + (lon[:, None] - clon) * (lon[:, None] - clon)
    idx = np.argmin(d2, axis=1)
    ids = np.array([c[0] for c in centres])
    return ids[idx], d2[np.arange(len(lat)), idx]


def lloyd(points: pd.DataFrame, k: int, rounds: int) -> list[tuple[int, float, float, int]]:
    """Lloyd rounds from the points of the k smallest distinct trip ids."""
    firsts = points.sort_values("trip_id").drop_duplicates("trip_id").head(k)
    centres = [(i, float(r.lat), float(r.lon)) for i, r in enumerate(firsts.itertuples())]
    lat, lon = points.lat.to_numpy(), points.lon.to_numpy()
    counts = {}
    for _ in range(rounds):
        cid, _ = nearest(lat, lon, centres)
        moved = []
        counts = {}
        for c, clat, clon in centres:
            mask = cid == c
            counts[c] = int(mask.sum())
            moved.append((c, float(lat[mask].mean()), float(lon[mask].mean())) if mask.any() else (c, clat, clon))
        centres = moved
    return [(c, a, b, counts.get(c, 0)) for c, a, b in centres]
