"""Language identification by character models with Kneser-Ney smoothing.

One interpolated model per language gives the probability of each character after
the ones before it. N-gram tables are sorted arrays of 64-bit hashes. The language
whose model needs the fewest nats per character wins; a text that even the winner
finds less likely than nearly all texts of its own language is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridezones.llm.rows import hash_share, per_text

UNKNOWN = "und"
NOT_LETTERS = regex.compile(r"[\W\p{N}_]+")  # fractions, superscripts and circled numbers are no letters either
MIX = np.uint64(0x9E3779B97F4A7C15)
DISCOUNT = 0.75
CHARACTERS = 5000  # assumed alphabet; gives unseen characters their share
# Characters handled at once; bounds the arrays of a task.
CHUNK = 1 << 21


def letters(text: str | None) -> str:
    """Lower-case words of letters between single spaces; empty if there is no letter."""
    kept = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {kept} " if kept else ""


def gram_hashes(chars: np.ndarray, order: int) -> np.ndarray:
    """The hash of the ``order`` characters that end at each position from ``order - 1`` on."""
    out = np.zeros(max(0, len(chars) - order + 1), dtype=np.uint64)
    for i in range(order):
        out = (out + chars[i:len(out) + i].astype(np.uint64) + np.uint64(1)) * MIX
        out ^= out >> np.uint64(29)
    return out


@dataclass
class CharModel:
    """Sorted hashes with, per order, an n-gram's own share and a context's back-off weight."""

    order: int
    grams: list[np.ndarray] = field(default_factory=list)
    share: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, texts: list[str], order: int) -> CharModel:
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")
        model = cls(order)
        for n in range(1, order + 1):
            if n == order:
                hashes, first, count = np.unique(gram_hashes(chars, n), return_index=True, return_counts=True)
            else:
                # Lower orders count the different characters seen before an n-gram.
                _, at = np.unique(gram_hashes(chars, n + 1), return_index=True)
                hashes, first, count = np.unique(gram_hashes(chars, n)[at + 1], return_index=True, return_counts=True)
                first = at[first] + 1
            context = gram_hashes(chars, n - 1)[first] if n > 1 else np.zeros(len(first), dtype=np.uint64)
            names, member = np.unique(context, return_inverse=True)
            total = np.bincount(member, count)
            model.grams.append(hashes)
            model.share.append(np.maximum(count - DISCOUNT, 0) / total[member])
            model.contexts.append(names)
            model.backoff.append(DISCOUNT * np.bincount(member) / total)
        return model

    def costs(self, chars: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Nats for the characters of ``chars`` at the positions ``ends``."""
        p = np.full(len(ends), 1 / CHARACTERS)
        for n in range(1, self.order + 1):
            at = ends - n + 1
            context = gram_hashes_at(chars, at, n - 1)
            p = _look(self.contexts[n - 1], self.backoff[n - 1], context, 1.0) * p
            p += _look(self.grams[n - 1], self.share[n - 1], gram_hashes_at(chars, at, n), 0.0)
        return -np.log(p)


def gram_hashes_at(chars: np.ndarray, at: np.ndarray, order: int) -> np.ndarray:
    out = np.zeros(len(at), dtype=np.uint64)
    for i in range(order):
        out = (out + chars[at + i].astype(np.uint64) + np.uint64(1)) * MIX
        out ^= out >> np.uint64(29)
    return out


def _look(names: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(names):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
    return np.where(names[at] == wanted, values[at], missing)


@dataclass
class LanguageModel:
    """Character models by language, the rejection limits and the softmax temperature."""

    order: int
    models: dict[str, CharModel]
    limits: dict[str, float] = field(default_factory=dict)
    temperature: float = 0.1

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Nats per character of each text (row) under each language (column)."""
        out = np.full((len(texts), len(self.models)), np.inf)
        group, size = [], 0
        for i, text in enumerate(texts):
            if text:
                group.append(i)
                size += len(text)
            if group and (size >= CHUNK or i == len(texts) - 1):
                out[group] = self._sums([texts[j] for j in group]) / [[len(texts[j]) - 1] for j in group]
                group, size = [], 0
        return out

    def _sums(self, texts: list[str]) -> np.ndarray:
        # Padding in front of every text keeps its first n-grams its own.
        pad = self.order - 2
        total = np.zeros((len(texts), len(self.models)))
        joined = "".join(" " * pad + t for t in texts)
        owner = np.repeat(np.arange(len(texts)), [len(t) + pad for t in texts])
        begins = np.cumsum([0] + [len(t) + pad for t in texts[:-1]])
        for lo in range(0, len(joined), CHUNK):
            from_ = max(0, lo - self.order + 1)
            chars = np.frombuffer(joined[from_:lo + CHUNK].encode("utf-32-le"), dtype="<u4")
            ends = np.arange(max(lo, self.order - 1), min(lo + CHUNK, len(joined)))
            ends = ends[ends - begins[owner[ends]] > pad]
            hashes = gram_hashes_at(chars, ends - from_ - self.order + 1, self.order)
            _, first, member = np.unique(hashes, return_index=True, return_inverse=True)
            for k, model in enumerate(self.models.values()):
                cost = model.costs(chars, ends[first] - from_)
                total[:, k] += np.bincount(owner[ends], cost[member], len(texts))
        return total

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, list[bool]]:
        """The language, its probability, and whether the text fits no learned language."""
        plain = [letters(t) for t in texts]
        names = list(self.models)
        if not names:
            return [UNKNOWN] * len(plain), np.zeros(len(plain)), [True] * len(plain)
        cost = self.entropies(plain)
        best = cost.argmin(axis=1)
        score = np.zeros(len(plain))
        some = np.isfinite(cost[:, 0])
        low = cost[some].min(axis=1, keepdims=True)
        score[some] = 1 / np.exp((low - cost[some]) / self.temperature).sum(axis=1)
        lang = [names[b] if s else UNKNOWN for b, s in zip(best, some)]
        reject = [not s or cost[i, b] > self.limits.get(names[b], np.inf) for i, (b, s) in enumerate(zip(best, some))]
        return lang, score, reject


def fit(texts: list[str | None], langs: list[str], order: int = 3, tail: float = 0.005) -> LanguageModel:
    """Fit on four fifths of each language's texts; set limits and temperature on the rest."""
    plain = [letters(t) for t in texts]
    by_lang: dict[str, list[str]] = {}
    for text, lang in zip(plain, langs):
        if text:
            by_lang.setdefault(lang, []).append(text)
    held = {k: v[::5] if len(v) >= 10 else [] for k, v in by_lang.items()}
    used = {k: [t for i, t in enumerate(v) if i % 5] if len(v) >= 10 else v for k, v in by_lang.items()}
    model = LanguageModel(order, {k: CharModel.fit(used[k], order) for k in sorted(used)})
    names = list(model.models)
    costs = {k: model.entropies(held[k]) for k in names if held[k]}
    if costs:
        model.limits = {k: float(np.quantile(c[:, names.index(k)], 1 - tail) * 1.15) for k, c in costs.items()}

        def loss(t: float) -> float:
            return sum(float(np.log(np.exp((c[:, [names.index(k)]] - c) / t).sum(axis=1)).sum()) for k, c in costs.items())
        model.temperature = min((0.02, 0.05, 0.1, 0.2, 0.5), key=loss)
    return model


def train(docs: DataFrame, per_language: int = 400, max_chars: int = 50_000, order: int = 3,
          text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language, of at most ``max_chars`` characters.

    The sample takes the smallest hashes of the id, so it is the same on each run.
    Rows without a text or a language are left out.
    """
    known = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & (F.length(text_col) <= max_chars))
             .select(F.col(lang_col).cast("string").alias("_lang"), F.xxhash64(id_col).alias("_h1"),
                     F.xxhash64(text_col).alias("_h2"), F.col(text_col).alias("_text")))
    # A language's number of texts says below which hash the wanted ones lie, so no task has to rank them.
    sizes = known.groupBy("_lang").agg(F.count("*").alias("n")).collect()
    limits = docs.sparkSession.createDataFrame([(r["_lang"], hash_share(per_language, r["n"])) for r in sizes], "_lang string, _limit long")
    found: dict[str, list] = {}
    for r in known.join(F.broadcast(limits), "_lang").where(F.col("_h1") <= F.col("_limit")).drop("_limit").collect():
        found.setdefault(r["_lang"], []).append(r)
    firsts = [r for rows in found.values() for r in sorted(rows, key=lambda r: (r["_h1"], r["_h2"]))[:per_language]]
    firsts.sort(key=lambda r: (r["_lang"], r["_h1"], r["_text"]))
    return fit([r["_text"] for r in firsts], [r["_lang"] for r in firsts], order)


def identify(docs: DataFrame, model: LanguageModel, carry: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``carry``, ``lang_pred``, ``score`` and ``rejected``, per document.

    Null texts and texts without a letter are ``und`` with score 0 and rejected.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
              T.StructField("rejected", T.BooleanType())]
    return per_text(docs, carry, text_col, fields,
                    lambda: lambda texts: list(model.predict(texts.to_pylist())))
