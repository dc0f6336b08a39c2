import collections
import hashlib

import duckdb
import numpy as np
import pytest

from ridezones.llm import compression, jobs
from tests.conftest import data_dir


def plain_codes(rows):
    """Codes, errors and final entries with whole numbers and every distance, for ``(vec_id, vector, label)``."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in rows], float) * 1024).astype(np.int64)
    codes, errors, numbers = [], np.zeros(len(rows), np.int64), []
    for part in np.split(whole, 4, axis=1):
        book = part[:256].copy()
        for turn in range(5):
            far = ((part[:, None] - book) ** 2).sum(axis=2)
            code = far.argmin(axis=1)
            if turn < 4:
                for j in np.unique(code):
                    book[j] = np.floor_divide(part[code == j].sum(axis=0), (code == j).sum())
        codes.append(code)
        errors += far.min(axis=1)
        numbers += book.ravel().tolist()
    per_label = collections.Counter()
    for r, e in zip(rows, errors.tolist()):
        per_label[r[2]] += e
    digest = hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    return {(r[0], "".join(f"{c[i]:02x}" for c in codes), int(errors[i]), per_label[r[2]], digest) for i, r in enumerate(rows)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_codes_of_whole_tables(spark, folder):
    rows = duckdb.sql(f"SELECT vec_id, embedding, label FROM '{data_dir(folder)}/embeddings.parquet'").fetchall()
    got = [tuple(r) for r in jobs.vector_codes(spark, data_dir(folder)).collect()]
    want = plain_codes(rows)
    assert len(got) == len(want) and set(got) == want


def test_the_tree_finds_what_a_full_search_finds():
    rng = np.random.default_rng(2)
    for size, spread in ((1, 5), (16, 2), (17, 1), (300, 1), (300, 1000), (300, 2**21)):
        # Narrow spreads give many ties and equal entries.
        entries, points = (rng.integers(-spread, spread + 1, (n, 4)).astype(float) for n in (size, 500))
        far = ((points[:, None] - entries) ** 2).sum(axis=2)
        found, best = compression.AccessTree(entries, np.arange(size)).nearest(points)
        assert (found == far.argmin(axis=1)).all() and (best == far.min(axis=1)).all()


def test_odd_vectors(spark):
    # Made-up vectors: missing, broken, too short, repeated, and one with huge components.
    rows = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [1.0]), (2, [1.0, 0.0]), (7, [1e30, -1e30])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, codes string")
    books = compression.train(vectors, parts=2, size=2, rounds=1)
    got = {r["vec_id"]: (r["codes"], r["error"]) for r in compression.compress(vectors, books, ["vec_id"]).collect()}
    assert set(got) == {1, 2, 7} and compression.compress(vectors, books, ["vec_id"]).count() == 4
    assert got[2] == ([1, 1], got[2][1]) and all(0 <= e < 2**63 for _, e in got.values())
    empty = vectors.limit(0)
    assert compression.compress(empty, compression.train(empty), ["vec_id"]).count() == 0
