"""The trained operators: held-out accuracy on invented text, and odd rows."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from ridezones.llm import language, quality, scoring, toxicity
from tests.llm import brute

SYLLABLES = {"aa": ["the", "ing", "er", "and"], "bb": ["sch", "ung", "er", "ein"], "cc": ["eau", "ier", "que", "an"]}


def say(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_language_is_found_on_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, say(rng, lang, rng.randint(3, 60)), lang) for i, lang in enumerate(random.Random(2).choices(list(SYLLABLES), k=240))]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 34 !", None), (903, say(rng, "aa", 9), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 120 or doc_id >= 900"))
    got = {r["doc_id"]: r for r in language.identify(docs, model, ["doc_id"]).collect()}
    right = sum(got[i]["lang_pred"] == lang for i, _, lang in rows[120:])
    assert right >= 0.97 * 120
    assert [got[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert got[900]["score"] == 0 and got[900]["rejected"]
    assert language.fit([], []).predict(["x", None])[0] == ["und", "und"]
    strange = model.predict(["ξξξ ωωω ψψψ λλλ " * 5])
    assert strange[2] == [True]


def test_numbers_and_signs_are_no_letters():
    assert [language.letters(t) for t in ("½ ²", "①②", "Ⅷ 12", "_ ·", "x² é")] == ["", "", "", "", " x é "]


def test_labels_of_other_documents_change_nothing(spark):
    docs = spark.createDataFrame([(i, "a badword" if i % 4 == 0 else "a word") for i in range(80)], "doc_id long, text string")
    own = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    others = spark.range(1000, 9000).selectExpr("id AS doc_id", "0 AS toxic")
    model = toxicity.train(docs, own.union(others), max_documents=60)
    assert model.score("a badword")[0] > 0.5 > model.score("a word")[0]
    assert model == toxicity.train(docs, own, max_documents=60)


def test_character_probabilities_sum_to_one():
    model = language.CharModel.fit([" abcab cabba ", " abab bac "], 3)
    alphabet = " abcz"  # z stands for all characters not seen
    chars = np.array([[ord("a"), ord("b"), ord(c)] for c in alphabet]).ravel()
    p = np.exp(-model.costs(chars, np.arange(2, len(chars), 3)))
    assert p[:4].sum() + (language.CHARACTERS - 4) * p[4] == pytest.approx(1)


def test_toxic_sentences_are_found_from_document_labels(spark):
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(500):
        lines = [say(rng, "aa", 6) for _ in range(rng.randint(1, 12))]
        toxic = i % 5 == 0
        if toxic:
            lines[rng.randrange(len(lines))] += " badword" + rng.choice(["", "er"])
        docs.append((i, ". ".join(lines)))
        labels.append((i, int(toxic)))
    table = spark.createDataFrame([*docs, (900, None), (901, "")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels[:300], (901, None)], "doc_id long, toxic int")
    model = toxicity.train(table, marks)
    got = {r["doc_id"]: r for r in toxicity.toxicity(table, model, ["doc_id"]).collect()}
    assert np.mean([(got[i]["score"] >= 0.5) == bool(t) for i, t in labels[300:]]) >= 0.97
    hits = [(i, s) for i, _ in docs for s in got[i]["offending"]]
    assert hits and np.mean(["badword" in docs[i][1][s["start"]:s["end"]] for i, s in hits]) >= 0.97
    assert got[900]["score"] == got[901]["score"] == 0
    assert toxicity.fit([], []).score("x")[0] < 0.5 and toxicity.fit(["a"], [1]).score("a b")[0] > 0.5


def test_text_counts_match_plain_counting():
    rng = random.Random(9)
    for _ in range(200):
        text = "".join(rng.choice(["a", "b", " ", "\n", "#", "é", "\t", "B", "a b", "!", " "]) for _ in range(rng.randint(0, 60)))
        got = dict(zip(quality.COUNTS, quality.count_text(text)))
        words, lines = text.encode().split(), [x for x in text.split("\n") if x.encode().split()]
        assert got["n_words"] == len(words)
        assert got["word_chars"] == sum(len(w.decode()) for w in words)
        assert got["n_dup_lines"] == sum(line in lines[:i] for i, line in enumerate(lines))
        assert got["n_symbols"] == text.count("#")
        assert got["n_repeat_words"] == brute.repeated_words(text.replace(" ", "_"))
    assert quality.count_text(None) == quality.count_text("") == (0,) * len(quality.COUNTS)


def test_rules_learn_thresholds_and_become_expressions(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        poor = i % 6 == 0
        text = say(rng, "aa", 80)
        if poor:
            text = text.upper() if i % 12 else text.replace(" ", "### ")
        rows.append((i, text))
        labels.append((i, 0 if poor else 1))
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    counts = quality.text_counts(docs, ["doc_id"])
    rules = quality.train(counts.where("doc_id < 200"), spark.createDataFrame(labels, "doc_id long, quality int"))
    assert 1 <= len(rules) <= 4
    got = {r["doc_id"]: r["rule"] for r in counts.select("doc_id", quality.rule_column(rules).alias("rule")).collect()}
    assert np.mean([(got[i] is not None) == (q == 0) for i, q in labels[200:]]) >= 0.97
    none = quality.train(counts.limit(0), spark.createDataFrame([], "doc_id long, quality int"))
    assert none == [] and counts.select(quality.rule_column(none).alias("r")).where("r is not null").count() == 0


def test_language_model_scores(spark):
    rng = random.Random(5)
    # Words follow each other in a fixed order, which only the contexts reveal.
    follow = {w: [f"w{(i * 7 + k) % 40}" for k in (1, 2)] for i, w in enumerate(f"w{j}" for j in range(40))}
    rows = []
    for i in range(600):
        words = [f"w{rng.randrange(40)}"]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1]]))
        rows.append((i, " ".join(words) + (f" Rare{i}" if i % 3 else " seldom")))
    rows += [(900, None), (901, "")]
    train, docs = rows[:400], spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    scorer = scoring.train(docs.where("doc_id < 400"), n_classes=45, head=60, passes=3)
    got = {r["doc_id"]: r for r in scoring.score(docs, scorer, ["doc_id"]).collect()}
    counts = Counter(w for _, t in train for w in [*t.lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    assert scorer.vocabulary.tokens == n and len(got) == len(rows)
    for i, text in rows:
        tokens = [*(text or "").lower().split(), None]
        assert got[i]["n_tokens"] == len(tokens)
        assert got[i]["n_known"] == sum(counts[t] > 0 for t in tokens)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
    held = range(400, 600)
    assert np.mean([got[i]["score"] - got[i]["base_score"] for i in held]) > 5
    # Normalised: the classes' probabilities sum to one after any context.
    model, k = scorer.model, scorer.vocabulary.start
    grams = np.array([[3, 5, t] for t in range(k)])
    assert np.exp(model.log_probability(grams)).sum() == pytest.approx(1)


def test_modelled_words_grow_with_the_corpus(spark):
    rng = random.Random(6)
    # Two languages of 1,500 words each: the words around one tell its language.
    rows = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(1500)}" for _ in range(100))) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    scorer = scoring.train(docs.where("doc_id < 1000"))
    assert scorer.vocabulary.n_classes > 2000 > scoring.train(docs.where("doc_id < 50")).vocabulary.n_classes
    got = scoring.score(docs.where("doc_id >= 1000"), scorer, ["doc_id"]).toPandas()
    # Each word appears some 30 times, enough to learn part of what its language tells.
    assert ((got["score"] - got["base_score"]) / got["n_tokens"]).mean() > 0.05


@pytest.mark.parametrize("n", [1_000, 400_000])
def test_every_token_trains_the_vectors(n):
    met = np.zeros((2, n), int)

    class Recorder(scoring.LogBilinear):
        def _step(self, a, b, t, *rest):
            met[int(t[0] >= self.n_groups), b * 700 + a] += 1
    share = np.ones(700)
    model = Recorder.initial(share, 4, 1)
    grams = np.stack([np.arange(n) % 700, np.arange(n) // 700, np.arange(n) * 7 % 699], axis=1)
    model.train(grams, model.noise(share), np.full_like(model.rows, 1e-7), np.random.default_rng(1))
    # Each takes part in both choices, and as often as any other.
    assert met.min() == met.max() >= 1


def test_both_choices_of_a_batch_share_its_queries():
    asked = []

    class Recorder(scoring.LogBilinear):
        def _query(self, before, last):
            asked.append(len(before))
            return super()._query(before, last)
    share, n = np.ones(700), scoring.LEAST_STEPS * scoring.BATCH
    model = Recorder.initial(share, 4, 1)
    grams = np.random.default_rng(1).integers(0, 699, (n, 3)).astype(np.int32)
    model.train(grams, model.noise(share), np.full_like(model.rows, 1e-7), np.random.default_rng(1))
    assert sum(asked) == n


def test_scores_beyond_single_precision_stay_probabilities():
    model = scoring.LogBilinear.initial(np.ones(50), 4, 1)
    for bias in (500, -500):
        model.rows[:model.first_context, -1] = bias
        assert np.exp(model.log_probability(np.array([[3, 5, t] for t in range(50)]))).sum() == pytest.approx(1, rel=1e-3)


def test_training_holds_few_bytes_a_token():
    k, n = 700, 2_000
    v = scoring.Vocabulary(np.arange(k), np.ones(k, int), k, np.ones((k // 8 + 1, 2), int), k, k)
    model = scoring.LogBilinear.initial(np.ones(v.start), 4, 1)
    texts = [np.arange(i, i + 500, dtype=np.int32) % k for i in range(n)]
    tracemalloc.start()
    try:
        grams = scoring._grams(texts, v)
        model.train(grams, model.noise(np.ones(v.start)), np.full_like(model.rows, 1e-7), np.random.default_rng(1))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(grams) == n * 501 and peak < 50 * len(grams)


def test_language_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    scorer = scoring.train(docs.limit(0))
    assert scoring.score(docs, scorer, ["doc_id"]).first()["n_known"] == 0
    assert scoring.score(docs.limit(0), scorer, ["doc_id"]).count() == 0
