"""Corpus jobs over a folder of tables, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridezones.llm import chat, compression, contamination, language, lines, mixing, periods, quality, repeats, scoring, simhash, toxicity
from ridezones.llm.rows import fold, read_table, store


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document once its 400-byte repeats are cut."""
    return repeats.remove_repeats(read_table(spark, sf_dir, "documents"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash of four-word shingles and its group within four bits."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics, fixed limits, and the verdict of rules learned from labels."""
    counts = store(quality.text_counts(read_table(spark, sf_dir, "documents"), ["doc_id"]), "text-counts")
    rules = quality.train(counts, read_table(spark, sf_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counts.withColumn("base_failed", failed).withColumn("rule", quality.rule_column(rules))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words to take from each document so that sources meet their target weights."""
    return mixing.mix(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, exactly or with a few edits."""
    return contamination.leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probabilities of all documents under a model of six sevenths of them."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", fold("doc_id", 7) == 2)
    scorer = scoring.train(docs.where(~F.col("held_out")))
    return scoring.score(docs, scorer, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(scorer.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    return language.identify(docs, language.train(docs.where(~F.col("held_out"))), ["doc_id", "held_out"])


def train_toxicity(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model, from labels outside the held-out fold."""
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 5) != 0)
    return toxicity.train(read_table(spark, sf_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity scores of all documents and the sentences that cause them."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    scored = toxicity.toxicity(docs, train_toxicity(spark, sf_dir), ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what reading the result back gives."""
    made = chat.format_chats(turns).withColumn("read", chat.read_chats(F.col("formatted")))
    loss = chat.loss_text(F.col("segments"))
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product codes of all usable vectors, their errors, and the error of each label."""
    vectors = read_table(spark, sf_dir, "embeddings")
    books = compression.train(vectors)
    coded = store(compression.compress(vectors, books, ["vec_id", "label"]), "vector-codes")
    per_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document once lines found in three documents stay in one of them only."""
    kept = lines.drop_repeated_lines(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs in each text, the longest of them, and digests of all runs and of the text without repetitions."""
    found = periods.collapse_runs(docs, ["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    text = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"), F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2(F.col("kept_text"), 256).alias("collapsed_sha256"))
