import random

import pytest

from ridezones.llm import mixing


def test_targets_cap_and_reshare():
    got = mixing.targets({"a": 100, "b": 1000, None: 10, "c": 500})
    assert got[None] == 30 * 1.0 and sum(got.values()) == pytest.approx(1610)
    assert got["a"] <= 300 and got["b"] / got["c"] == pytest.approx(2 / 3)
    assert mixing.targets({}) == {}
    assert mixing.targets({"a": 0, "b": 5}) == {"a": 0, "b": 5}


def test_flight_keeps_totals():
    rng = random.Random(4)
    size = [rng.randint(0, 900) for _ in range(500)]
    p = [rng.random() for _ in size]
    flown = mixing.fly(size, p, random.Random(1), land=False)
    assert sum(0 < x < 1 for x in flown) <= 2
    assert sum(flown) == pytest.approx(sum(p), abs=1e-6)
    assert sum(x * s for x, s in zip(flown, size)) == pytest.approx(sum(x * s for x, s in zip(p, size)), rel=1e-6)


@pytest.mark.parametrize("group_rows", [10, 50, 20_000])
def test_mix_meets_targets_and_agrees_with_itself(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(["a", "b", "c", "d", None, "a", "a"]), 1) for i in range(900)]
    rows += [(901, None, "a", 1), (902, "", "b", 1), (5, rows[5][1], rows[5][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, p int")
    got = mixing.mix(docs.repartition(7)).collect()
    assert sorted(got) == sorted(mixing.mix(docs.repartition(2)).collect())
    assert len(got) == len(rows)
    taken = {}
    for r in got:
        assert r["taken"] % max(1, r["size"]) == 0 and 0 <= r["taken"] <= 3 * r["size"]
        source = r["target"], r["source_size"]
        taken[source] = taken.get(source, 0) + r["taken"]
    assert len(taken) == 5 and all(abs(n - target) <= 60 for (target, _), n in taken.items())
    assert mixing.mix(docs.limit(0)).count() == 0
