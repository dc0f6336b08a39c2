from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from ridezones.functions import codec
from ridezones.plans.message_jobs import message_delay_by_zone
from tests.conftest import data_dir


def test_delay_counts_match_plain_counting(spark):
    folder = data_dir("sf0.001")
    keep = ("topic", "partition", "offset", "at")
    messages = spark.read.parquet(f"{folder}/ride_messages.parquet").withColumn("at", F.col("timestamp").cast("timestamp_ntz"))
    centres = spark.read.parquet(f"{folder}/zone_centres.parquet").where("model_id = 'zones-2024-06'").collect()
    late = defaultdict(dict)
    for r in codec.decode_messages(messages, keep=keep).collect():
        if r["error"] or None in (r["dt"], r["lat"], r["lon"]) or r["lat"] != r["lat"] or r["lon"] != r["lon"]:
            continue
        cid = min(((r["lat"] - c["clat"]) ** 2 + (r["lon"] - c["clon"]) ** 2, c["cid"]) for c in centres)[1]
        key = r["topic"], r["partition"], r["offset"]
        late[cid][key] = late[cid].get(key, False) or r["at"] - r["dt"] > timedelta(hours=1)
    got = {r["cid"]: (r["messages"], r["late"], r["late_share"]) for r in message_delay_by_zone(spark, folder).collect()}
    assert got == {c: (len(m), sum(m.values()), sum(m.values()) / len(m)) for c, m in late.items()}
    assert sum(n for _, n, _ in got.values()) > 0
