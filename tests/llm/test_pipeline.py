"""The pipeline's stages on small invented tables with odd rows and clashing columns."""

import random

import pytest

import corpus_pipeline
from ridezones.llm.rows import store

# Extra columns named like those the operators make.
CLASHES = ["score", "offending", "n_bytes", "n_removed", "kept_text", "fp", "component", "component_id", "key",
           "kept_id", "k1", "spans", "item_id", "start_byte", "id", "size", "target", "taken", "p", "tie", "_text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """A folder of tables; every text is made up for the test, insults included."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8))) for _ in range(900)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    item, passage, long = say(30), say(70), say(30_000)
    texts = {i: say(60) + ". " + say(40) for i in range(100)}
    toxic = {i: f"{say(30)}. you vile gronkhead {say(3)}. {say(20)}" for i in range(100, 140)}
    near = say(300).split()
    texts |= toxic | {200: None, 201: "", 202: say(50) + " " + item + " " + say(40), 203: long,
                      204: " ".join(near), 205: " ".join(near), 206: " ".join(near[:150] + ["edit"] + near[151:]),
                      207: say(80) + " " + passage + " " + say(60), 208: say(90) + " " + passage + " " + say(50)}
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    no_id = [(None, say(90), None, None, None), (None, say(80), None, None, None)]
    rows += no_id + [rows[3], rows[3], (None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(*r, *CLASHES) for r in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in toxic), 1) for i in texts if i < 140] + [(None, 1, None), (5, None, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, [r[1] for r in no_id], passage, toxic


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, made):
    folder, no_id, passage, toxic = made
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder), "stage")
        assert docs.columns == names
        rows = docs.collect()
        assert all([r[c] for c in CLASHES] == CLASHES for r in rows)
        kept[name] = [(r["doc_id"], r["text"]) for r in rows]
    clean = set(range(100)) | {203}
    ids = {name: sorted(i for i, _ in rows if i is not None) for name, rows in kept.items()}
    assert not set(ids["toxicity"]) & set(toxic) and clean < set(ids["toxicity"]) and ids["toxicity"].count(3) == 3
    # Near copies, repeated rows and empty texts leave one document each.
    assert ids["near-duplicates"] == sorted(clean | {200, 202, 204, 207, 208})
    cut = dict(kept["repeated strings"])
    assert passage not in cut[207] and passage not in cut[208] and cut[207] and cut[208]
    assert ids["benchmark decontamination"] == sorted(clean | {200, 204, 207, 208})
    # Documents without an id are judged by their own text.
    assert {t for i, t in kept["benchmark decontamination"] if i is None} == set(no_id)
    mixed = corpus_pipeline.mix_sources(spark, docs, folder).collect()
    assert len(mixed) == len(kept["benchmark decontamination"])
    sources = {}
    for r in mixed:
        sources.setdefault((r["source_size"], r["target"]), []).append(r)
    # A source misses its target by less than its longest document.
    assert len(sources) == 3 and all(
        abs(sum(r["taken"] for r in rows) - target) <= max(r["size"] for r in rows) for (_, target), rows in sources.items())


def test_stages_of_an_empty_table(spark, made):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, made[0]).count() == 0
