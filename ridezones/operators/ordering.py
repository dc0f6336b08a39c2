"""Rides in pickup-time order: global numbering, top-n, top-n per zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of monotonically_increasing_id that hold the row's index within its partition.
_ROW_BITS = 33


def time_order(dt: str = "dt", key: str = "trip_id") -> list[Column]:
    """Ascending pickup time, null time first, then the ride id."""
    return [F.col(dt).asc_nulls_first(), F.col(key).asc_nulls_first()]


def sort_by_time(df: DataFrame, dt: str = "dt") -> DataFrame:
    """Global ascending sort on the time, nulls first (range-partitioned)."""
    return df.orderBy(F.col(dt).asc_nulls_first())


def number_in_order(df: DataFrame, order: list[Column], seq: str = "seq") -> DataFrame:
    """Add the 1-based position of each row in a global order, without one big task.

    The rows are range-partitioned and sorted, then saved to the checkpoint
    folder so that the numbering and the per-partition counts see the same
    rows. Each row's position is the count of rows in the partitions before it
    plus its index in its own partition. Only one count per partition meets on
    the driver. The result keeps the sorted partitioning, so it is delivered in
    ``seq`` order.
    """
    spark = df.sparkSession
    # The input position is the last sort key: unique, so the range partitioner
    # can split even a run of identical copies over several tasks.
    ordered = (df.withColumn("_in", F.monotonically_increasing_id())
               .orderBy(*order, F.col("_in")).drop("_in")
               .withColumn("_rid", F.monotonically_increasing_id()))
    saved = ordered.checkpoint(eager=True)
    pid = F.shiftright("_rid", _ROW_BITS)
    counts = saved.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n")).collect()
    starts, acc = [], 0
    for r in sorted(counts, key=lambda r: r["_pid"]):
        starts.append((int(r["_pid"]), acc))
        acc += int(r["_n"])
    offsets = spark.createDataFrame(starts or [(0, 0)], "_pid long, _start long")
    local = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    cols = [c for c in df.columns]
    return (saved.withColumn("_pid", pid)
            .join(F.broadcast(offsets), "_pid")
            .select((F.col("_start") + local + 1).alias(seq), *cols))


def earliest(df: DataFrame, n: int, order: list[Column], seq: str = "seq") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` runs as a per-task top-n followed by a merge of at
    most ``n`` rows per task.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias(seq), *df.columns)


def earliest_per_group(df: DataFrame, group: str, n: int, order: list[Column],
                       rank: str = "rank") -> DataFrame:
    """The first ``n`` distinct rows of each group in ``order``, whatever ``n`` is.

    Ranked twice: among the rows of some of the input's partitions, then among the
    first ``n`` of each of those. So a group with a third of all rows is spread
    over tasks, and the task that ranks it last reads ``n`` rows for each of the
    session's shuffle partitions at most. Copies of a row share a rank and are
    dropped each time.
    """
    def first(rows: DataFrame, keys: list[str]) -> DataFrame:
        ranked = rows.withColumn(rank, F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order)))
        return ranked.filter(F.col(rank) <= n).dropDuplicates([*keys, rank])

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    some = first(df.withColumn("_part", F.spark_partition_id() % parts), [group, "_part"])
    return first(some.drop("_part", rank), [group])
