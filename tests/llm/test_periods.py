import itertools
import random

import numpy as np

from ridezones.llm import periods


def every_run(words, least=12):
    """All stretches with a smallest period that no neighbouring word extends, tried one by one."""
    out = set()
    for p in range(1, len(words) // 2 + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - start >= max(least, 2 * p) and not any(
                    all(words[i] == words[i + q] for i in range(start, end - q)) for q in range(1, p)):
                out.add((start, end - start, p))
            start = end - p + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_of_all_short_sequences():
    for n in range(1, 11):
        for word in itertools.product((0, 1), repeat=n):
            assert [tuple(r) for r in periods.repetitions(np.array(word), 2).tolist()] == every_run(word, 2)


def test_runs_of_made_up_texts():
    rng = random.Random(5)
    for size in (1, 2, 3, 50):
        for _ in range(60):
            # Invented words with repetitions inside repetitions, at any place.
            words = [b"w%d" % rng.randrange(size) for _ in range(rng.randrange(60))]
            for _ in range(3):
                a = rng.randrange(len(words) + 1)
                words[a:a] = (words[a:a + rng.randrange(1, 12)] * 5)[:rng.randrange(40)]
            assert [tuple(r) for r in periods.runs_of_words(words).tolist()] == every_run(words)


def test_collapsing_texts(spark):
    # Made-up texts: null, empty, white space, one word often, two runs that meet, and a clashing column.
    texts = [None, "", " \n\t", "a " * 30, " ".join(["x y z"] * 5 + ["end"] + ["é è"] * 9), "one two three"]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate([*texts, texts[3]])], "doc_id long, text string, runs string")
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["kept_text"]) for r in periods.collapse_runs(docs, ["doc_id"]).collect()}
    assert got == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([(0, 30, 1)], "a"), 4: ([(0, 15, 3), (16, 18, 2)], "x y z end é è"),
                   5: ([], "one two three"), 6: ([(0, 30, 1)], "a")}
    assert periods.collapse_runs(docs.limit(0), ["doc_id"]).count() == 0
