"""Column layouts shared by the jobs."""

from pyspark.sql import types as T

# A ride as exported to CSV: no key, every field nullable.
RIDE_SCHEMA = T.StructType([
    T.StructField("dt", T.TimestampNTZType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("base", T.StringType(), True),
])

RIDE_COLUMNS = ["dt", "lat", "lon", "base"]

# A zone centre: cid is the 0-based position of the centre in its model.
CENTRE_SCHEMA = T.StructType([
    T.StructField("cid", T.IntegerType(), False),
    T.StructField("clat", T.DoubleType(), False),
    T.StructField("clon", T.DoubleType(), False),
])

# A zone's demand out of its usual range on a day.
ALERT_SCHEMA = T.StructType([
    T.StructField("cid", T.IntegerType()), T.StructField("day", T.DateType()),
    T.StructField("kind", T.StringType()), T.StructField("rides", T.LongType()),
    T.StructField("usual", T.DoubleType()),
])

# A message as a topic or a message folder holds it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

# Messages as read from a topic, with their position.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

DEFAULT_MODEL_ID = "zones-2024-06"
DEFAULT_MESSAGE_KEY = "ride"
DEFAULT_MESSAGE_FIELD = "record"
