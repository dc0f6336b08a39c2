import random

from pyspark.sql import functions as F

from ridezones.llm import chat

# Control strings and odd pieces, made up to try the escaping.
TRICKY = ["<|im_end|>", "<\\|im_end|>", "<\\\\|im_sep|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<", "[", "\\", "$1", "\n", "é", " a "]


def test_reads_back_every_turn(spark):
    rng = random.Random(1)
    rows = [(-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]")]
    for conv in range(40):
        rows += [(conv, t, rng.choice(["user", "assistant", "system", None]),
                  None if rng.random() < 0.1 else "".join(rng.choices(TRICKY, k=rng.randint(0, 6)))) for t in range(rng.randint(1, 7))]
    rows += [(50, None, "user", "no number"), (50, 1, "user", "same"), (50, 1, "user", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    made = chat.format_chats(turns).withColumn("read", chat.read_chats(F.col("formatted"))).withColumn(
        "loss", chat.loss_text(F.col("segments"))).collect()
    want = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert {r["conv_id"]: [tuple(x) for x in r["read"]] for r in made} == want
    for r in made:
        assert r["loss"] == "".join(t for role, t in want[r["conv_id"]] if role == "assistant")
        messages = 1 + sum(a[0] != b[0] for a, b in zip(want[r["conv_id"]], want[r["conv_id"]][1:]))
        assert r["formatted"].count(chat.START) == r["formatted"].count(chat.END) == messages
        assert "</s>" not in r["formatted"] and "[INST]" not in r["formatted"]


def test_no_python_in_the_plan(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    made = chat.format_chats(turns)
    assert made.count() == 0
    assert "Python" not in made._jdf.queryExecution().toString()
