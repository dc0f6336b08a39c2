"""Mixing sources to target weights by balanced sampling with the cube method.

Each document of a source should be taken ``target / size of the source`` times.
The whole part is taken as it is; the fraction is an inclusion probability. The
cube method moves three probabilities at a time along the direction that leaves
both the expected words and the expected number of documents unchanged, until one
of them is 0 or 1. At most two documents per group stay undecided; these are
gathered into fewer groups and balanced again, until a source has one group and
its last two documents land where the words come nearest to the target.
"""

from __future__ import annotations

import random
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridezones.llm.rows import WORD, store

# Documents balanced by one task at a time.
GROUP_ROWS = 2_000


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0,
            max_repeats: float = 3.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, weigh ``weights``, repeating. No target
    exceeds ``max_repeats`` times its source; the excess goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        above = [s for s in open_ if unit * weight[s] > max_repeats * sizes[s]]
        if not above:
            out.update({s: unit * weight[s] for s in open_})
            break
        for s in above:
            out[s] = max_repeats * sizes[s]
            left -= out[s]
        open_ = [s for s in open_ if s not in out]
    return out


def fly(size: list[int], p: list[float], rng: random.Random, land: bool) -> list[float]:
    """Move the probabilities ``p`` to 0 or 1, keeping ``sum(p)`` and ``sum(p * size)``.

    At most two stay between; with ``land`` they are rounded to the nearest total.
    """
    p = list(p)
    active: list[int] = []
    for i in range(len(p)):
        if 1e-9 < p[i] < 1 - 1e-9:
            active.append(i)
        else:
            p[i] = float(round(p[i]))
        while len(active) == 3:
            a, b, c = active
            u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if not any(u):
                u = (1, -1, 0)
            up = min((1 - p[k]) / x if x > 0 else p[k] / -x for k, x in zip(active, u) if x)
            down = min(p[k] / x if x > 0 else (1 - p[k]) / -x for k, x in zip(active, u) if x)
            step = up if rng.random() * (up + down) < down else -down
            for k, x in zip(active, u):
                p[k] = min(1.0, max(0.0, p[k] + step * x))
                if p[k] < 1e-9 or p[k] > 1 - 1e-9:
                    p[k] = float(round(p[k]))
            active = [k for k in active if 0 < p[k] < 1]
    if land and active:
        want = sum(p[k] * size[k] for k in active)
        options = [[(m >> j) & 1 for j in range(len(active))] for m in range(1 << len(active))]
        best = min(options, key=lambda o: (abs(sum(x * size[k] for x, k in zip(o, active)) - want), o))
        for k, x in zip(active, best):
            p[k] = float(x)
    return p


def _balance(rows: DataFrame, by: list[str], land: bool) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tie", "ascending"), ("size", "ascending")])
        rng = random.Random(table["tie"][0].as_py())
        p = fly(table["size"].to_pylist(), table["p"].to_pylist(), rng, land)
        return table.set_column(table.column_names.index("p"), "p", pa.array(p, pa.float64()))
    return rows.groupBy(*by).applyInArrow(run, rows.schema)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, max_repeats: float = 3.0) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``id_col``, ``size`` (words of the text), ``source_size``, ``target`` and
    ``taken``, a multiple of ``size``. The choice depends on ids and sizes only, so
    reruns agree. Null and wordless texts have size 0 and take 0; null sources form
    one source; repeated rows count as documents of their own; an empty table gives
    no rows. Only one total per source reaches the driver.
    """
    spark = docs.sparkSession
    rows = store(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                             F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    totals = {r["source"]: (r["size"], r["n"]) for r in
              rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    goal = targets({s: size for s, (size, _) in totals.items()}, weights, share, max_repeats)
    plan = spark.createDataFrame(
        [(s, size, float(goal[s]), goal[s] / size if size else 0.0, -(-n // GROUP_ROWS)) for s, (size, n) in totals.items()],
        "s string, source_size long, target double, times double, n_groups long")
    tie = F.xxhash64("id", "size")
    spread = (rows.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
              .withColumn("whole", F.floor(F.col("times") + 1e-9))
              .withColumn("p", F.greatest(F.lit(0.0), F.col("times") - F.col("whole")))
              .withColumn("tie", tie).drop("times"))
    groups = max((-(-n // GROUP_ROWS) for _, n in totals.values()), default=1)
    decided = []
    while groups > 1:
        flown = store(_balance(spread.withColumn("part", F.pmod("tie", "n_groups")), ["source", "part"], land=False)
                      .drop("part"), "balanced")
        decided.append(flown.where("p = 0 or p = 1"))
        # Two undecided documents a group remain at most.
        spread = flown.where("p > 0 and p < 1").withColumn("n_groups", F.ceil(2 * F.col("n_groups") / GROUP_ROWS))
        groups = -(-2 * groups // GROUP_ROWS)
    landed = _balance(spread, ["source"], land=True)
    return reduce(DataFrame.unionByName, decided, landed).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * (F.col("whole") + F.col("p"))).cast("long").alias("taken"))
