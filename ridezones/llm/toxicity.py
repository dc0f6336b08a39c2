"""Toxicity by multiple-instance learning: documents are bags of sentences.

Labels exist for whole documents only. Each sentence gets a logistic score from
its words, and a document is toxic if any sentence is: its score is the noisy-or
``1 - prod(1 - p)``. Training follows the document labels through that formula,
so the blame settles on the sentences that carry it, which scoring then names.
"""

from __future__ import annotations

import math
import re
from array import array
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridezones.llm.rows import keep_texts, per_text

SENTENCE = re.compile(r"[^.!?\n]+")
TOKEN = re.compile(r"[^\W_]+")


# Inflected and compound forms share their first letters.
STEMS = (5, 7)
# Log-odds from which on a feature starts with a weight.
START_ODDS = 3.0


def features(sentence: str) -> set[str]:
    """The distinct words of a sentence and their stems, which end in a hyphen."""
    words = set(TOKEN.findall(sentence.lower()))
    return words.union(*[{w[:n] + "-" for w in words if len(w) > n} for n in STEMS])


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's log-odds are ``bias`` plus the weights of its distinct features."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int]]]:
        """The document's score and the ``(start, end)`` of each offending sentence."""
        weights = self.weights
        clean, quiet, found = 0.0, math.log1p(-_sigmoid(self.bias)), []
        for sentence in SENTENCE.finditer(text or ""):
            known = features(sentence.group()) & weights.keys()
            if not known:
                clean += quiet
                continue
            p = min(_sigmoid(self.bias + sum(weights[w] for w in sorted(known))), 1 - 1e-12)
            clean += math.log1p(-p)
            if p >= 0.5:
                found.append(sentence.span())
        return -math.expm1(clean), found


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def fit(texts: list[str | None], toxic: list[int], min_documents: int = 4,
        epochs: int = 150, l1: float = 1e-4) -> ToxicityModel:
    """Fit sentence weights to document labels by proximal full-batch gradient steps."""
    ids: dict[str, int] = {}
    rows, cols, bag = array("i"), array("i"), array("i")
    for d, text in enumerate(texts):
        for sentence in SENTENCE.findall(text or ""):
            words = features(sentence)
            if words:
                cols.extend(ids.setdefault(w, len(ids)) for w in sorted(words))
                rows.extend([len(bag)] * len(words))
                bag.append(d)
    y = np.asarray(toxic, dtype=float)
    rate = float(np.clip(y.mean() if len(y) else 0.0, 1e-4, 1 - 1e-4))
    if not bag or y.min() == y.max():
        return ToxicityModel(-12.0 if rate < 0.5 else 12.0, {})
    row, col, bag = (np.frombuffer(x, dtype=np.int32).astype(np.int64) for x in (rows, cols, bag))
    # Words of too few documents cannot be told from chance.
    seen = np.unique(col * len(y) + bag[row]) // len(y)
    used = np.flatnonzero(np.bincount(seen, minlength=len(ids)) >= min_documents)
    place = np.full(len(ids), -1)
    place[used] = np.arange(len(used))
    keep = place[col] >= 0
    row, col = row[keep], place[col[keep]]
    # Start from each feature's log-odds between the classes. From zero, the first
    # features to explain a document would keep the others from being learned.
    pairs = np.unique(col * len(y) + bag[row])
    toxic_with = np.bincount(pairs // len(y), y[pairs % len(y)], len(used))
    clean_with = np.bincount(pairs // len(y), 1 - y[pairs % len(y)], len(used))
    odds = np.log((toxic_with + 0.5) / (y.sum() + 1)) - np.log((clean_with + 0.5) / (len(y) - y.sum() + 1))
    w, bias = np.where(odds > START_ODDS, odds, 0.0), math.log(0.02 * rate)
    g2w, g2b = np.full(len(used), 1e-3), 1e-3
    for _ in range(epochs):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, w[col], len(bag)), -30, 30)))
        whole = -np.expm1(np.bincount(bag, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y)))
        whole = np.clip(whole, 1e-9, 1.0)
        # d log-likelihood / d log-odds of a sentence
        pull = np.where(y[bag] > 0, p * (1 - whole[bag]) / whole[bag], -p) / len(y)
        gw, gb = np.bincount(col, pull[row], len(used)), pull.sum()
        g2w += gw * gw
        g2b += gb * gb
        rate_w = 0.5 / np.sqrt(g2w)
        w += rate_w * gw
        w = np.sign(w) * np.maximum(np.abs(w) - rate_w * l1, 0)
        bias += 0.2 / math.sqrt(g2b) * gb
    words = list(ids)
    return ToxicityModel(float(bias), {words[used[i]]: float(w[i]) for i in np.flatnonzero(np.abs(w) > 0.05)})


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_chars: int = 20_000,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents.

    The sample is the ``max_documents`` rows with the smallest hash of their id,
    among texts of at most ``max_chars`` characters. Rows without a label are
    left out; with no rows, or one class only, the model gives a constant.
    """
    label = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        F.max(label_col).cast("int").alias("_toxic"))
    order = F.xxhash64("_id")
    texts = (docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
             .where(F.length("_text") <= max_chars))
    # Labels of other documents take no place in the sample; texts are fetched for chosen ids only.
    chosen = texts.select("_id").join(label, "_id").distinct().orderBy(order, "_id").limit(max_documents)
    known = texts.join(F.broadcast(chosen), "_id").orderBy(order, "_id", "_text").limit(max_documents).collect()
    return fit([r["_text"] for r in known], [r["_toxic"] for r in known])


def toxicity(docs: DataFrame, model: ToxicityModel, carry: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``carry``, ``score`` (0 to 1) and ``offending``, per document.

    ``offending`` lists the character spans of sentences that are toxic on their
    own. Null and empty texts have no sentence and score 0.
    """
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    fields = [T.StructField("score", T.DoubleType()), T.StructField("offending", T.ArrayType(span))]

    def make():
        def compute(texts):
            made = [model.score(t) for t in texts.to_pylist()]
            return [[s for s, _ in made], [[{"start": a, "end": b} for a, b in f] for _, f in made]]
        return compute

    return per_text(docs, carry, text_col, fields, make)


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``limit``; null and empty texts stay."""
    return keep_texts(docs, text_col, lambda: lambda text: model.score(text)[0] < limit)
