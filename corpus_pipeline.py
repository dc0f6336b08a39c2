"""From a raw document table to a training mix, in five stages.

Each stage takes the documents its predecessor kept, as a table of its own, and
returns documents with the same columns. The last stage returns the mix: how many
words to take from each remaining document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridezones.llm import contamination, mixing, repeats, simhash, toxicity
from ridezones.llm.rows import read_table, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.keep_one(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without strings of 250 bytes, some fifty short words, that occur elsewhere too.

    Documents with nothing left go.
    """
    # Other columns travel under names that the operator's own cannot clash with.
    carried = {c: f"_carried_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    left = repeats.remove_repeats(docs.withColumnsRenamed(carried), length=250, gram=64, carry=tuple(carried.values()), keep_text=True)
    made = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"),
            "n_chars": F.length("kept_text").cast(docs.schema["n_chars"].dataType)}
    return left.where("n_removed < n_bytes or n_bytes = 0").select(
        *[made.get(c, F.col(carried.get(c, c))).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Words to take from each document for the target weights of the sources."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each from the stored result before it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
