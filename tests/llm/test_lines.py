import collections
import hashlib

import duckdb
import pytest

from ridezones.llm import jobs, lines
from tests.conftest import data_dir

SPACE = " \t\n\v\f\r"


def plain_drop(rows):
    """``(id, lines, dropped, text)`` with every line counted, for ``(id, text)``."""
    def key(line):
        line = "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
        return line if len(line) >= 20 else None
    held = collections.defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")} - {None}:
            held[k].append(i)
    out = []
    for i, text in rows:
        all_lines = (text or "").split("\n")
        left = [x for x in all_lines if len(held.get(key(x), ())) < 3 or max(held[key(x)]) == i]
        out.append((i, len(all_lines), len(all_lines) - len(left), "\n".join(left)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, folder):
    rows = duckdb.sql(f"SELECT doc_id, text FROM '{data_dir(folder)}/documents.parquet'").fetchall()
    want = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in plain_drop(rows)]
    got = [tuple(r) for r in jobs.repeated_lines(spark, data_dir(folder)).collect()]
    assert sorted(got) == sorted(want) and sum(w[2] for w in want) > 10


def test_odd_documents(spark, monkeypatch):
    monkeypatch.setattr(lines, "MOST_BITS", lines.PIECE)
    # Made-up lines: short ones, equal but for case and edges, of long characters, and repeated rows and ids.
    common, wide = "This line is found in many places", "é" * 20
    texts = [None, "", common, f"  {common.upper()}\t\r\n\nkept", f"{common}\n{common}", wide, wide, f"x\n{wide}\n", "é" * 19, "é" * 19, "é" * 19,
             *[f"a line of its own, number {i}" for i in range(200)]]
    rows = [*enumerate(texts), (4, texts[4])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string").repartition(5)
    got = [tuple(r) for r in lines.drop_repeated_lines(docs, carry=("row",)).collect()]
    assert sorted(got) == sorted((i, "x", *rest) for i, *rest in plain_drop(rows))
    assert sum(r[3] for r in got) == 4
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, common), (1, common), (2, common)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_dropped"] for r in lines.drop_repeated_lines(nameless).collect()} == {None: 1, 1: 1, 2: 0}
