import random

import pytest

from ridezones.llm import repeats
from tests.llm import brute


def made_texts():
    """Invented texts: copies, shared passages, self-repeats, edits, short and odd ones."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, long = say(30), say(200)
    edited = long.replace(" ", "  ", 1)[:500] + "X" + long[501:]
    return [None, "", "short", say(100), long, long, edited, say(20) + passage + say(20), passage + say(5), say(7) + passage,
            "ab" * 150, "z" * 130, passage + " " + say(3) + " " + passage, say(60)]


@pytest.mark.parametrize("batches,wide", [(1, 2000), (4, 2000), (4, 1)])
def test_cuts_what_brute_force_cuts(spark, monkeypatch, batches, wide):
    monkeypatch.setattr(repeats, "TASK_CLASS", wide)
    texts = made_texts()
    # A repeated row: same id, same text.
    rows = [*enumerate(texts), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string").repartition(3)
    got = sorted(tuple(r) for r in repeats.remove_repeats(docs, length=100, gram=32, batches=batches).collect())
    removed = brute.removed_bytes([t for _, t in rows], 100)
    assert got == sorted((i, *brute.repeats_row(t, cut)) for (i, t), cut in zip(rows, removed))
    assert sum(r[2] > 0 for r in got) >= 8


def test_levels_hold_powers_of_two_batches(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made_texts())], "doc_id long, text string")
    index = repeats.SuffixIndex(length=100, gram=32)
    for i in range(5):
        index.add(docs.where(f"doc_id % 5 = {i}"))
    assert [x is not None for x in index.levels] == [True, False, True]


def test_empty_table_and_kept_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(empty).count() == 0
    docs = spark.createDataFrame([(1, "é" * 300), (2, "é" * 300 + "end"), (3, None)], "doc_id long, text string")
    kept = {r["doc_id"]: r["kept_text"] for r in repeats.remove_repeats(docs, keep_text=True).collect()}
    assert kept == {1: "", 2: "end", 3: ""}
