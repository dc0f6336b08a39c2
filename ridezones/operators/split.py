"""Training and held-out parts of a ride table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 5043
TRAIN_WEIGHTS = (0.7, 0.3)
PARTS = ("train", "test")


def _threshold_hex(fraction: float) -> str:
    """First eight hex digits below which a share ``fraction`` of digests fall."""
    return format(min(int(round(fraction * 2 ** 32)), 2 ** 32 - 1), "08x")


def hash_part(key, seed: int = SPLIT_SEED, train_fraction: float = TRAIN_WEIGHTS[0]) -> Column:
    """'train' or 'test' from a seeded MD5 of the key.

    The part depends on the key alone: rows sharing a key share a part, and
    the result is the same on any partitioning and in any engine that has MD5.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8)
    return F.when(digest < F.lit(_threshold_hex(train_fraction)), F.lit("train")).otherwise(F.lit("test"))


def label_hash_split(df: DataFrame, key: str = "trip_id", seed: int = SPLIT_SEED,
                     train_fraction: float = TRAIN_WEIGHTS[0], out: str = "part") -> DataFrame:
    return df.withColumn(out, hash_part(key, seed, train_fraction))


def label_random_split(df: DataFrame, weights: Sequence[float] = TRAIN_WEIGHTS,
                       seed: int = SPLIT_SEED, names: Sequence[str] = PARTS,
                       out: str = "part") -> DataFrame:
    """Label each row with a part drawn at random with the given weights.

    One seeded uniform draw per row, as ``randomSplit`` makes, but in a single
    pass: each row gets exactly one label, so the parts are disjoint and
    complete. The draw depends on the partitioning, as ``randomSplit``'s does.
    """
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    u = F.rand(seed)
    expr = None
    for b, name in zip(bounds, names):
        expr = F.when(u < F.lit(b), F.lit(name)) if expr is None else expr.when(u < F.lit(b), F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(out, expr)


def random_split(df: DataFrame, weights: Sequence[float] = TRAIN_WEIGHTS,
                 seed: int = SPLIT_SEED) -> tuple[list[DataFrame], DataFrame]:
    """``randomSplit`` over a persisted input, as the batch job splits rides.

    The input is persisted (memory, spilling to disk) so that both parts are
    drawn from one materialization. Returns the parts and the persisted frame;
    call ``unpersist()`` on it when the parts are no longer needed.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    return cached.randomSplit(list(weights), seed), cached
