"""Storing zone models.

A zone model is stored as a Parquet table of its centres (``cid, clat,
clon``). MLlib models fitted by :func:`ridezones.operators.kmeans.fit_mllib`
can also be stored in MLlib's own format and loaded back as zone models.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ridezones.operators.zones import ZoneModel
from ridezones.sources.sinks import check_replaceable


def save_model(spark: SparkSession, model: ZoneModel, path: str) -> None:
    """Write the centres to ``path``, replacing any model stored there."""
    check_replaceable(spark, path)
    model.to_df(spark).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> ZoneModel:
    """Read a model stored by :func:`save_model` (one small read, size-checked)."""
    return ZoneModel.from_table(spark.read.parquet(path))


def save_mllib_model(model, path: str) -> None:
    """Write an MLlib ``KMeansModel``, replacing any model stored there."""
    model.write().overwrite().save(path)


def load_mllib_model(path: str) -> ZoneModel:
    """Load an MLlib ``KMeansModel`` and return its centres as a zone model."""
    from pyspark.ml.clustering import KMeansModel

    from ridezones.operators.kmeans import mllib_zone_model

    return mllib_zone_model(KMeansModel.load(path))
