import random

from ridezones.llm import contamination
from tests.llm import brute


def test_finds_edited_items_and_nothing_else(spark, monkeypatch):
    monkeypatch.setattr(contamination, "CHUNK", 700)
    monkeypatch.setattr(contamination, "ITEM_BYTES", 900)
    rng = random.Random(6)
    syllables = ["the", "tion", "er", "an", "re", "he", "é", "in", "on"]
    say = lambda n: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))
    items = [(i, say(rng.randint(12, 50))) for i in range(12)] + [(50, None), (51, "tiny"), (52, ""), (3, None), (53, "Xq"), (54, "zzzzzzz")]
    docs = [(0, None), (1, ""), (2, "tiny"), (3, say(800)), (4, "tin"), (5, say(400) + "xQ"), (6, "zzzzzz"), (7, "é zzzzzzzz")]
    for i in range(60):
        text = items[i % 12][1]
        for _ in range(i // 6):
            at = rng.randrange(len(text))
            text = rng.choice([text[:at] + text[at + 1:], text[:at] + "x" + text[at:], text[:at] + "x" + text[at + 1:]])
        docs.append((10 + i, say(rng.randint(0, 200)) + " " + (text.upper() if i % 5 == 0 and text.isascii() else text) + " " + say(rng.randint(0, 20))))
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.leaks(table, bench, edit_rate=0.08).collect()
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in found}
    want = {}
    for i, text in docs:
        for j, item in items:
            if text and item:
                pattern = item.encode().lower()
                edits = brute.edits_inside(pattern, text.encode().lower())
                if edits <= min(int(len(pattern) * 0.08), max(0, len(pattern) - 8) // 8):
                    want[i, j] = edits
    assert got == want and len(want) > 25
    clean = contamination.without_leaks(table, bench)
    assert {r["doc_id"] for r in clean.collect()} == {i for i, _ in docs} - {i for i, _ in want}


def test_empty_inputs(spark):
    docs = spark.createDataFrame([(1, "some text of a document")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert contamination.leaks(docs, bench).count() == 0
    assert contamination.leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_items_of_few_long_characters(spark):
    docs = spark.createDataFrame([(1, "東京都庁"), (2, "前 東京都庁 後"), (3, "東京")], "doc_id long, text string")
    bench = spark.createDataFrame([(9, "東京都庁")], "item_id long, text string")
    assert sorted(r["doc_id"] for r in contamination.leaks(docs, bench).collect()) == [1, 2]
    assert [r["doc_id"] for r in contamination.without_leaks(docs, bench).collect()] == [3]


def test_long_runs_of_one_character(spark):
    # Made-up texts: a long run before, between and after what an item holds.
    items = contamination.Items([(1, "a" * 200), (2, "a" * 60 + "the end of an item"), (3, "not here at all"), (4, "x" + "a" * 40 + "y")], 0.08)
    run = 3_000_000
    text = b"start " + b"a" * run + b"the end of an item" + b"b" * run + b"x" + b"a" * 40 + b"y"
    assert items.search(text) == [(1, 6, 206, 0), (2, 6 + run - 60, 6 + run + 18, 0), (4, len(text) - 42, len(text), 0)]


def test_matches_are_counted_in_pieces(monkeypatch):
    items = contamination.Items([(1, "ab" * 50), (2, "abcabcabd" * 9)], 0.08)
    text = b"-" + b"ab" * 300 + b"abcabcabd" * 8 + b"abcabcabx" + b"ab" * 40
    whole = items.search(text)
    monkeypatch.setattr(contamination, "HITS", 50)
    assert items.search(text) == whole and len(whole) == 2


def test_short_items_are_found_exactly():
    items = contamination.Items([(1, "ab"), (2, "b\0"), (3, "é"), (4, "1234567"), (5, "ab")], 0.08)
    assert items.search("xxab é".encode()) == [(1, 2, 4, 0), (3, 5, 7, 0), (5, 2, 4, 0)]
    assert items.search(b"1234567b\0") == [(2, 7, 9, 0), (4, 0, 7, 0)]
    assert items.search(b"b") == items.search(b"") == []
