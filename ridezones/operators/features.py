"""Feature vectors of rides: [lat, lon] in raw degrees, unscaled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridezones.functions.geometry import has_position

FEATURE_COLUMNS = ("lat", "lon")


def feature_array(rides: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS, out: str = "features") -> DataFrame:
    """Rides with a usable position and ``features = array(lat, lon)``.

    A built-in array expression, for reports and exports; rows that cannot be
    fitted or scored (null or NaN coordinate) are left out.
    """
    return rides.filter(has_position(*cols)).withColumn(out, F.array(*[F.col(c) for c in cols]))


def assemble_features(rides: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS,
                      out: str = "features") -> DataFrame:
    """Rides with an ML vector column for MLlib; rows with null or NaN are skipped."""
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip")
    return assembler.transform(rides)
