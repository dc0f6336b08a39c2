"""Quality rules learned from labelled statistics, as an ordered decision list.

Sequential covering: grow a conjunction of thresholds that isolates poor
documents, prune it on rows it has not seen, remove what it covers, and go on
while rules hold up. The list becomes one Spark ``CASE`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridezones.llm.rows import hash_share, per_text

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines", "n_marks"]
# The rules read ratios, which mean the same for short and long texts.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "mark_share": ("n_marks", "n_words"),
}


def repeated_words(words: list) -> int:
    """Words inside a three-word window that occurs twice or more."""
    if len(words) < 4:
        return 0
    ids = {w: i for i, w in enumerate(dict.fromkeys(words))}
    at = np.fromiter(map(ids.__getitem__, words), dtype=np.int64, count=len(words))
    pair = np.unique(at[:-1] * len(ids) + at[1:], return_inverse=True)[1]
    _, member, count = np.unique(pair[:-1] * len(ids) + at[2:], return_inverse=True, return_counts=True)
    again = count[member] > 1
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[i:len(again) + i] |= again
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; all zero for null."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            sum(map(str.isupper, text)) if not text.islower() else 0, len(lines),
            text.count("!") + text.count("?"))


def text_counts(docs: DataFrame, carry: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``carry`` and the ``COUNTS`` of each document."""
    return per_text(docs, carry, text_col, [T.StructField(c, T.LongType()) for c in COUNTS],
                    lambda: lambda texts: list(zip(*map(count_text, texts.to_pylist()))) or [[] for _ in COUNTS])


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    limit: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.feature] > self.limit if self.above else x[self.feature] <= self.limit

    def column(self) -> Column:
        top, bottom = FEATURES[self.feature]
        value = F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom)).otherwise(0.0)
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


def _covers(rule: Rule, x: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, dtype=bool)
    for condition in rule:
        hit &= condition.holds(x)
    return hit


def _grow(x: dict[str, np.ndarray], poor: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the highest information gain until only poor rows remain."""
    rule: Rule = ()
    hit = np.ones(len(poor), dtype=bool)
    while len(rule) < max_conditions and (hit & ~poor).any():
        p, n = (hit & poor).sum(), (hit & ~poor).sum()
        best = (0.0, None)
        for name in FEATURES:
            values = np.unique(x[name][hit])
            if len(values) > 65:
                values = np.unique(np.quantile(values, np.linspace(0, 1, 65)))
            for limit in (values[:-1] + values[1:]) / 2:
                over = x[name] > limit
                for above, side in ((True, hit & over), (False, hit & ~over)):
                    p1, n1 = (side & poor).sum(), (side & ~poor).sum()
                    if p1:
                        gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                        if gain > best[0] + 1e-9:
                            best = (gain, Condition(name, above, float(limit)))
        if best[1] is None:
            break
        rule += (best[1],)
        hit &= best[1].holds(x)
    return rule


def fit(counts: dict[str, np.ndarray], poor: np.ndarray, min_precision: float = 0.9,
        min_rows: int = 3, max_rules: int = 12, max_conditions: int = 4) -> list[Rule]:
    """An ordered list of rules, each of which marks documents as poor.

    Two thirds of the remaining rows grow a rule and one third prunes it. A rule
    stays if at least ``min_precision`` of the rows it covers are poor.
    """
    x = {k: np.divide(counts[a], counts[b], out=np.zeros(len(poor)), where=counts[b] > 0) for k, (a, b) in FEATURES.items()}
    left, turn, rules = np.ones(len(poor), dtype=bool), np.arange(len(poor)), []
    for round_ in range(max_rules):
        prune = (turn + round_) % 3 == 0
        grow = left & ~prune
        if (grow & poor).sum() < min_rows:
            break
        rule = _grow({k: v[grow] for k, v in x.items()}, poor[grow], max_conditions)

        def worth(r: Rule) -> float:
            hit = _covers(r, x, len(poor)) & left & prune
            return float((hit & poor).sum() - (hit & ~poor).sum()) / max(1, hit.sum())
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _covers(rule, x, len(poor)) & left
        if not rule or (hit & poor).sum() < max(min_rows, min_precision * hit.sum()):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def train(counts: DataFrame, labels: DataFrame, max_documents: int = 20_000, id_col: str = "doc_id",
          label_col: str = "quality") -> list[Rule]:
    """Learn rules from at most ``max_documents`` labelled rows, by smallest hash of the id.

    Label 0 is poor. Rows without a label are left out; without poor rows there is no rule.
    """
    label = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        F.min(label_col).cast("int").alias("_label"))
    known = counts.select(F.col(id_col).alias("_id"), *COUNTS).join(label, "_id")
    # Little more than the chosen rows leaves the tasks.
    near = known.where(F.xxhash64("_id") <= hash_share(max_documents, known.count()))
    rows = near.orderBy(F.xxhash64("_id"), "_id", *COUNTS).limit(max_documents).toPandas()
    return fit({c: rows[c].to_numpy(float) for c in COUNTS}, rows["_label"].to_numpy() == 0)


def rule_column(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that a row of counts meets, else null."""
    out = F.lit(None).cast("int")
    for i in range(len(rules), 0, -1):
        met = rules[i - 1][0].column()
        for condition in rules[i - 1][1:]:
            met = met & condition.column()
        out = F.when(met, i).otherwise(out)
    return out
