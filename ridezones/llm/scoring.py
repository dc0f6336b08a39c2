"""Language-model scores: a two-level log-bilinear model over all words of a corpus.

The model predicts the class of each token from the two before it. Frequent words
are classes of their own, and their number grows with the corpus; the others share
classes by their endings, within which a word's probability follows its count.
Classes lie in groups: the model predicts the group, then the class within it, so
that either choice is among few and scores are true log-probabilities. The vectors
are trained with noise-contrastive estimation: every task trains on its part of the
corpus and Spark averages the results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridezones.llm.rows import hash_share, slices, store

END = b""  # no word is empty
NOISE = 64
BATCH = 1024
WORD_BYTES = 6  # of a text, on average
REMEMBERED = 250_000  # words a task has looked up
SCORED = 1 << 18  # tokens scored at once
BLOCK = 512  # of these, how many are held against all classes of a group at once
LEAST_STEPS = 300  # small parts of a corpus are gone through several times
ENDING = 0xFFFF
STARTS, LAST = np.full(2, -(1 << 30), np.int32), np.full(1, -(1 << 29), np.int32)  # marks between texts, no ranks


def _last(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers ends."""
    return np.append(np.flatnonzero(ordered[1:] != ordered[:-1]), len(ordered) - 1)


def _summed(at: np.ndarray, grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places, given in ascending order, and the sum of the rows of each."""
    last = _last(at)
    sums = np.cumsum(grads, axis=0, out=grads).take(last, axis=0)
    sums[1:] -= sums[:-1].copy()
    return at[last], sums


def _log_sums(q: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The logarithm of the summed exponentials of each row of ``q @ among.T``."""
    out, ones = np.empty(len(q), np.float32), np.ones(len(among), np.float32)
    with np.errstate(over="ignore", divide="ignore"):
        for i in range(0, len(q), BLOCK):
            s = among @ q[i:i + BLOCK].T
            np.log(ones @ np.exp(s, out=s), out=out[i:i + BLOCK])
    far = np.flatnonzero(~np.isfinite(out))  # too large or small for single precision
    for i in range(0, len(far), BLOCK):
        s = among @ q[far[i:i + BLOCK]].T
        top = s.max(axis=0)
        out[far[i:i + BLOCK]] = top + np.log(np.exp(s - top).sum(axis=0))
    return out


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _name(word: bytes) -> int:
    """A word's 64-bit hash, signed; the last 16 bits depend on its last three bytes only."""
    h = xxhash.xxh64_intdigest(word, 42) & ~ENDING | xxhash.xxh64_intdigest(word[-3:], 42) & ENDING
    return h - (1 << 64) if h >> 63 else h


@dataclass
class Vocabulary:
    """Counts of the most frequent words by hash; the first ``n_classes`` are classes of their own."""

    names: np.ndarray
    counts: np.ndarray
    n_classes: int  # frequent words; then come the shared classes, ends and starts
    shared: np.ndarray  # (shared classes, 2): tokens and types of each
    tokens: int
    types: int

    def finder(self) -> _Finder:
        return _Finder(dict(zip(self.names.tolist(), range(len(self.names)))), len(self.shared))

    def classes(self, ranks: np.ndarray) -> np.ndarray:
        """The classes of words from what the finder says of them."""
        own = np.arange(len(self.names), dtype=np.int32)
        own[self.n_classes:] = self.n_classes + (self.names[self.n_classes:] & ENDING) % len(self.shared)
        return np.where(ranks < 0, self.n_classes - 1 - ranks, np.append(own, np.int32(0))[np.maximum(ranks, 0)])

    @property
    def end(self) -> int:
        return self.n_classes + len(self.shared)

    @property
    def start(self) -> int:
        return self.end + 1


class _Finder(dict):
    """Rank of a word among the frequent ones, or -1 less its shared class; remembers the words it has found."""

    def __init__(self, ranks: dict[int, int], n_shared: int):
        self.ranks, self.n_shared = ranks, n_shared

    def __missing__(self, word: bytes) -> int:
        name = _name(word)
        rank = self.ranks.get(name, -1 - (name & ENDING) % self.n_shared)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = rank
        return rank


def word_counts(docs: DataFrame, text_col: str = "text", flush: int = 300_000) -> DataFrame:
    """``(name, n)``: how often each word, and the end of a text, occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(map(_name, counts), pa.int64()), pa.array(counts.values(), pa.int64())], ["name", "n"])
            counts.clear()
            return made
        for batch in batches:
            for text in batch.column(0):
                counts.update(_words(text.as_py()))
                counts[END] += 1
                if len(counts) > flush:
                    yield out()
        yield out()

    return docs.select(F.col(text_col).cast("string")).mapInArrow(run, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))


@dataclass
class LogBilinear:
    """All vectors as rows of one table, biases in the last column.

    First come the targets, groups before classes, then the contexts (classes and
    start), and last a diagonal weight for each of the two context places.
    """

    rows: np.ndarray
    starts: np.ndarray  # the first class of each group, and the number of classes

    @classmethod
    def initial(cls, share: np.ndarray, width: int, seed: int) -> LogBilinear:
        """Groups of neighbouring classes, the smaller the more frequent their classes are."""
        k = len(share)
        reach = np.cumsum(np.sqrt(share))
        group = np.minimum(reach / reach[-1] * np.ceil(k ** 0.5), np.ceil(k ** 0.5) - 1).astype(int)
        starts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), k)
        rows = np.random.default_rng(seed).normal(0, 0.1, (len(starts) - 1 + 2 * k + 3, width + 1)).astype(np.float32)
        model = cls(rows, starts)
        rows[:model.first_context, -1] = np.log(model.noise(share))
        rows[-2:] = 1
        return model

    @property
    def n_groups(self) -> int:
        return len(self.starts) - 1

    @property
    def first_context(self) -> int:
        return self.n_groups + int(self.starts[-1])

    def noise(self, share: np.ndarray) -> np.ndarray:
        """The share of each group among all, then that of each class among all."""
        return np.concatenate((np.add.reduceat(share, self.starts[:-1]), share)) / share.sum()

    def _group(self, classes: np.ndarray) -> np.ndarray:
        return np.repeat(np.arange(self.n_groups, dtype=np.int32), np.diff(self.starts))[classes]

    def _query(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        q = self.rows.take(before + self.first_context, axis=0)
        q *= self.rows[-2]
        follow = self.rows.take(last + self.first_context, axis=0)
        follow *= self.rows[-1]
        q += follow
        q[:, -1] = 1
        return q

    def train(self, grams: np.ndarray, noise: np.ndarray, memory: np.ndarray, rng: np.random.Generator) -> None:
        """Noise-contrastive estimation on all ``(before, last, target)`` rows, in shuffled batches.

        Each row takes part once in choosing the group and once in choosing the class.
        Both choices of a batch share its queries and one update of its contexts. Classes
        are told from noise among all classes, which also orders those of one group.
        """
        g, group = self.n_groups, self._group(np.arange(self.starts[-1]))
        reach, log_noise = np.cumsum(noise), np.log(NOISE * noise).astype(np.float32)
        for _ in range(max(1, -(-LEAST_STEPS * BATCH // len(grams)))):
            mixed = rng.permutation(len(grams)).astype(np.int32)
            for i in range(0, len(mixed), BATCH):
                part = grams.take(mixed[i:i + BATCH], axis=0)
                a, b, t = part.take(np.argsort(part[:, 2]), axis=0).T.astype(np.int64)
                q = self._query(a, b)
                to_q = np.zeros_like(q)
                for low, high, targets in ((0, g, group[t]), (g, len(noise), t + g)):
                    false = np.searchsorted(reach, low // g + np.sort(rng.random(NOISE)), "right")
                    self._step(a, b, targets, np.clip(false, low, high - 1), log_noise, memory, q, to_q)
                self._learn_contexts(a, b, to_q, memory)

    def _step(self, a: np.ndarray, b: np.ndarray, t: np.ndarray, false: np.ndarray, log_noise: np.ndarray, memory: np.ndarray,
              q: np.ndarray, to_q: np.ndarray) -> None:
        """Tell the targets ``t`` from noise, both in ascending order; adds to ``to_q`` what the queries should learn."""
        last = _last(false)
        times, false = np.diff(last, prepend=-1), false[last]
        half = np.float32(0.5 / len(t))
        true, wrong = self.rows.take(t, axis=0), self.rows.take(false, axis=0)
        # The logistic function of x is (1 + tanh(x / 2)) / 2.
        up = (half - half * np.tanh((np.einsum("ij,ij->i", q, true) - log_noise[t]) / 2))[:, None]
        less = wrong / 2  # the query's last entry is one, so biases can take the noise with them
        less[:, -1] -= log_noise[false] / 2
        down = q @ less.T
        np.tanh(down, out=down)
        down += 1
        weight = (-half * times).astype(np.float32)[:, None]
        true *= up
        to_q += true
        to_q += down @ (wrong * weight)
        self._learn(*_summed(t, up * q), memory)
        self._learn(false, down.T @ q * weight, memory)

    def _learn_contexts(self, a: np.ndarray, b: np.ndarray, to_q: np.ndarray, memory: np.ndarray) -> None:
        to_q[:, -1] = 0
        a, b = a + self.first_context, b + self.first_context
        places = np.stack([np.einsum("ij,ij->j", to_q, self.rows.take(x, axis=0)) for x in (a, b)])
        at, grads = np.concatenate((a, b)), np.concatenate((to_q * self.rows[-2], to_q * self.rows[-1]))
        order = np.argsort(at)
        self._learn(*_summed(at[order], grads.take(order, axis=0)), memory)
        self._learn(np.array([len(self.rows) - 2, len(self.rows) - 1]), places, memory)

    def _learn(self, at: np.ndarray, grads: np.ndarray, memory: np.ndarray, rate: float = 0.05) -> None:
        """Move the distinct rows ``at`` along their gradients, the less the more they have moved."""
        squares = memory.take(at, axis=0)
        squares += grads * grads
        memory[at] = squares
        grads *= rate
        grads /= np.sqrt(squares, out=squares)
        grads += self.rows.take(at, axis=0)
        self.rows[at] = grads

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of each target after its context."""
        out = np.empty(len(grams))
        for i in range(0, len(grams), SCORED):
            out[i:i + SCORED] = self._log_probability(grams[i:i + SCORED])
        return out

    def _log_probability(self, grams: np.ndarray) -> np.ndarray:
        order = np.argsort(grams[:, 2])  # puts the classes of a group next to each other
        a, b, t = grams.take(order, axis=0).T
        q, group, g = self._query(a, b), self._group(t), self.n_groups
        logs = np.einsum("ij,ij->i", q, self.rows.take(group, axis=0)) - _log_sums(q, self.rows[:g])
        logs += np.einsum("ij,ij->i", q, self.rows.take(t + g, axis=0))
        ends = np.searchsorted(group, np.arange(g + 1))
        for j in np.flatnonzero(np.diff(ends)):
            part = slice(ends[j], ends[j + 1])
            logs[part] -= _log_sums(q[part], self.rows[g + self.starts[j]:g + self.starts[j + 1]])
        out = np.empty(len(grams))
        out[order] = logs
        return out


def _grams(texts: list[np.ndarray], vocabulary: Vocabulary) -> np.ndarray:
    """``(before, last, target)`` classes for the words of each text and its end."""
    v = vocabulary
    line = np.concatenate([x for ranks in texts for x in (STARTS, ranks, LAST)])
    classes = v.classes(line)
    classes[line == STARTS[0]], classes[line == LAST[0]] = v.start, v.end
    real = classes[2:] != v.start
    grams = np.empty((np.count_nonzero(real), 3), np.int32)
    for i in range(3):
        grams[:, i] = classes[i:i + len(real)][real]
    return grams


@dataclass
class LanguageScorer:
    vocabulary: Vocabulary
    model: LogBilinear
    counts: DataFrame  # (name, n) of every training word


def train(docs: DataFrame, text_col: str = "text", n_classes: int | None = None, head: int = 200_000,
          width: int = 24, passes: int = 1, seed: int = 7) -> LanguageScorer:
    """Count all words of ``docs`` and fit the vectors on all of their text.

    ``n_classes`` words have vectors of their own, by default eight times the square
    root of the number of tokens. Only their vectors and the counts of the ``head``
    most frequent words reach the driver. Without documents the scores are those of
    the untrained model.
    """
    counts = store(word_counts(docs, text_col), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    if n_classes is None:
        n_classes = int(8 * total["n"] ** 0.5)
    words = counts.where(F.col("name") != _name(END))
    names, n = _most_frequent(words, max(head, n_classes))
    n_classes = min(n_classes, len(names))
    # What the shared classes hold: all words of their endings but the frequent ones.
    shared = np.zeros((min(n_classes // 8 + 1, ENDING), 2), np.int64)
    key = F.col("name").bitwiseAND(F.lit(ENDING)) % len(shared)
    for row in words.groupBy(key.alias("key")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        shared[row["key"]] = row["n"], row["v"]
    np.subtract.at(shared, (names[:n_classes] & ENDING) % len(shared), np.stack([n[:n_classes], np.ones(n_classes, np.int64)], axis=1))
    vocabulary = Vocabulary(names, n, n_classes, shared, total["n"], total["v"])
    ends = counts.where(F.col("name") == _name(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    share = np.concatenate((n[:n_classes], shared[:, 0], [ends])) + 1.0
    model = LogBilinear.initial(share, width, seed)
    # Every part sends its vectors to be averaged. Parts are so long that this stays well under the texts' size.
    parts = max(1, total["n"] * WORD_BYTES // (2 * model.rows.nbytes))
    texts = docs.select(F.col(text_col).cast("string")).coalesce(parts)
    for i in range(passes):
        model = _average(texts, vocabulary, model, model.noise(share), seed + i)
    return LanguageScorer(vocabulary, model, counts)


def _most_frequent(words: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Names and counts of the ``limit`` most frequent words, of equally frequent ones those with the lowest names.

    How many words share each count says which counts take part, so little more than
    these words leaves the tasks. Names are hashes: a share of their range holds about
    that share of the words with the last count.
    """
    above, last, highest = 0, 0, 0
    for row in words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        if above + row["words"] > limit:
            last, highest = row["n"], hash_share(limit - above, row["words"])
            break
        above += row["words"]
    lowest = F.col("name") <= highest
    found = words.where((F.col("n") > last) | ((F.col("n") == last) & lowest)).toArrow()
    names, n = found["name"].to_numpy(), found["n"].to_numpy()
    first = np.lexsort((names, -n))[:limit]
    return names[first], n[first]


def _average(texts: DataFrame, vocabulary: Vocabulary, model: LogBilinear, noise: np.ndarray, seed: int) -> LogBilinear:
    """Train on every partition from ``model`` on; each vector's mean, weighted by how often it occurred."""
    columns = [f"x{i}" for i in range(model.rows.shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, mine, rng = vocabulary.finder(), LogBilinear(model.rows.copy(), model.starts), np.random.default_rng(seed)
        memory, met = np.full_like(mine.rows, 1e-7), np.zeros(len(mine.rows))
        held: list[np.ndarray] = []
        size = 0

        def learn() -> None:
            grams = _grams(held, vocabulary)
            held.clear()
            mine.train(grams, noise, memory, rng)
            for at in (mine._group(grams[:, 2]), grams[:, 2] + mine.n_groups, grams[:, 0] + mine.first_context, grams[:, 1] + mine.first_context):
                met[:] += np.bincount(at, minlength=len(met))
            met[-2:] += len(grams)
        for batch in batches:
            for text in batch.column(0):
                words = _words(text.as_py())
                held.append(np.fromiter(map(find.__getitem__, words), np.int32, len(words)))
                size += len(words) + 1
                if size > 4_000_000:
                    learn()
                    size = 0
        if held:
            learn()
        at = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(met[at]), *map(pa.array, mine.rows[at].T.copy())], ["i", "w", *columns])

    rows = (texts.mapInArrow(run, "i long, w double, " + ", ".join(f"{c} float" for c in columns)).groupBy("i")
            .agg(*[(F.sum(F.col(c) * F.col("w")) / F.sum("w")).cast("float").alias(c) for c in columns]).toArrow())
    out, at = model.rows.copy(), rows["i"].to_numpy()
    for i, c in enumerate(columns):
        out[at, i] = rows[c].to_numpy()
    return LogBilinear(out, model.starts)


def score(docs: DataFrame, scorer: LanguageScorer, carry: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``carry`` and the scores of each document.

    ``n_tokens`` counts words and one end; ``n_known`` those seen in training;
    ``base_score`` is the add-one unigram log10 probability and ``score`` the
    model's. Null and empty texts consist of their end. Repeated rows score alike;
    an empty table gives no rows.
    """
    v, model = scorer.vocabulary, scorer.model
    fields = [T.StructField("row", T.LongType())] + [docs.schema[c] for c in carry]
    schema = T.StructType(fields + [T.StructField("n_tokens", T.LongType()), T.StructField("known", T.LongType()),
                                    T.StructField("log_counts", T.DoubleType()), T.StructField("rare_logs", T.DoubleType()),
                                    T.StructField("classes", T.DoubleType()),
                                    T.StructField("unseen", T.ArrayType(T.LongType()))])
    log_counts = np.append(np.log10(v.counts + 1.0), 0.0)
    # Within a shared class a word has its count and one of the class's tokens, types and one unseen word.
    units = np.log10(v.shared.sum(axis=1) + 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = v.finder()
        for batch in (part for whole in batches for part in slices(whole)):
            out, held = [], []
            for text in batch.column(batch.num_columns - 1):
                words = _words(text.as_py())
                ranks = np.fromiter(map(find.__getitem__, words), np.int32, len(words))
                held.append(ranks)
                logs, rare = log_counts[np.maximum(ranks, -1)], (ranks < 0) | (ranks >= v.n_classes)
                tail = [_name(words[i]) for i in np.flatnonzero(ranks < 0).tolist()]
                out.append([len(words) + 1, len(words) - len(tail), float(logs.sum()), float(logs[rare].sum()), 0.0, tail])
            if held:
                grams = _grams(held, v)
                logs = model.log_probability(grams) / np.log(10)
                rare = (grams[:, 2] >= v.n_classes) & (grams[:, 2] < v.end)
                logs[rare] -= units[grams[rare, 2] - v.n_classes]
                sums = np.add.reduceat(logs, np.cumsum([0] + [row[0] for row in out[:-1]]))
                for row, x in zip(out, sums.tolist()):
                    row[4] = x
            columns = list(zip(*out)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(batch.num_columns - 1)]
                                             + [pa.array(c, type=k) for c, k in zip(columns, kinds)], schema.fieldNames())

    parts = store(docs.select(F.monotonically_increasing_id().alias("row"), *carry, F.col(text_col).cast("string").alias("_text"))
                  .mapInArrow(run, schema), "scored-parts")
    # Counts of the words beyond the head come by a join; all of them are in shared classes.
    tail = (parts.select("row", F.explode("unseen").alias("name")).join(scorer.counts, "name")
            .groupBy("row").agg(F.count("*").alias("met"), F.sum(F.log10(F.col("n") + 1)).alias("tail_logs")))
    end = scorer.counts.where(F.col("name") == _name(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    base_unit = float(np.log10(v.tokens + v.types + 1))
    logs = F.coalesce("tail_logs", F.lit(0.0))
    return parts.join(tail, "row", "left").select(
        *carry, "n_tokens", (F.col("known") + F.coalesce("met", F.lit(0)) + F.lit(int(end > 0))).alias("n_known"),
        (F.col("log_counts") + logs + float(np.log10(end + 1)) - F.col("n_tokens") * base_unit).alias("base_score"),
        (F.col("classes") + F.col("rare_logs") + logs).alias("score"))
