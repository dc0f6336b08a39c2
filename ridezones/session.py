"""Session settings and shared scratch space."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE coalesces small shuffle partitions and
# splits skewed ones at run time; the session time zone only matters for the
# TIMESTAMP columns of messages and models, ride times are wall-clock values.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ridezones",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster leave ``master`` unset so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch space (stream checkpoints, exported tables, lineage
    cuts) put it here, because it is the folder every executor can reach.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or object storage)")
    return root.rstrip("/")


# Scratch folders named in this process; nothing else is ever removed.
_scratch: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder."""
    path = f"{checkpoint_root(spark)}/ridezones-{name}-{uuid.uuid4().hex[:12]}"
    _scratch.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str | None = None) -> int:
    """Delete one scratch folder of this process, or all of them; returns how many.

    Call it when the results read from them are written elsewhere. Paths that did
    not come from ``scratch_path`` are refused.
    """
    if path is not None and path not in _scratch:
        raise ValueError(f"{path} is not a scratch folder of this process")
    removed = 0
    for each in [path] if path else sorted(_scratch):
        folder = spark._jvm.org.apache.hadoop.fs.Path(each)
        removed += folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _scratch.discard(each)
    return removed


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    """Plan the jobs started inside with ``n`` shuffle partitions.

    For stateful streams whose state is small whatever the input (per-zone
    counts): the state gets one store per shuffle partition, committed on
    every trigger, so a few partitions suffice. A stateful query fixes the
    number when it first starts; the session's setting is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(1, int(n))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def small_result_partitions(spark: SparkSession, cap: int = 32) -> int:
    """Reducers for a small aggregate: the cluster's cores, at most ``cap``."""
    return max(1, min(spark.sparkContext.defaultParallelism, cap))
