"""Registered corpus jobs over whole tables, against brute force."""

import duckdb
import pytest

from ridezones.llm import jobs
from tests.conftest import data_dir
from tests.llm import brute


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repeated_strings_of_whole_tables(spark, folder):
    rows = duckdb.sql(f"SELECT doc_id, text FROM '{data_dir(folder)}/documents.parquet'").fetchall()
    removed = brute.removed_bytes([t for _, t in rows], 400)
    want = sorted((i, *brute.repeats_row(t, cut)) for (i, t), cut in zip(rows, removed))
    assert sorted(tuple(r)[:5] for r in jobs.repeated_strings(spark, data_dir(folder)).collect()) == want
    assert sum(w[2] > 0 for w in want) > 20
