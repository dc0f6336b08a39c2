"""The ride message codec as column expressions.

A message value is a JSON object (or array) whose field values are ride lines
``dt,lat,lon,base``. Field names carry no meaning; a reader walks the values
in order. A scored ride appends three parts: ``cid,clat,clon``.

Everything here is a built-in Spark expression, so encoding and decoding run
inside whole-stage code generation on the executors, with no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridezones.functions.timefmt import parse_ride_time, ride_time_text
from ridezones.schema import DEFAULT_MESSAGE_FIELD, DEFAULT_MESSAGE_KEY

# Error kinds of the decoder.
NOT_JSON = "not_json"
TOO_FEW_PARTS = "too_few_parts"
BAD_NUMBER = "bad_number"
ERROR_KINDS = (NOT_JSON, TOO_FEW_PARTS, BAD_NUMBER)

# A coordinate part: decimal or exponent notation, or NaN.
NUMBER_REGEX = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$"

# A JSON string with its escapes; no number, constant, object or array begins with the mark.
JSON_STRING_REGEX = r'"((?:[^"\\]|\\.)*+)"'
TEXT_MARK = "S"

# An object with one plain ASCII text, as most senders write it; the text lies between the third and fourth quote.
PLAIN_OBJECT_REGEX = r'^\{"\w{1,99}":"[ !#-\[\]-~]*+"\}\z'

# Strict JSON: what the lenient defaults would let pass is not JSON.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(x) -> Column:
    """Shortest text that reads back to the same double (40.7, -74.0, NaN)."""
    return _col(x).cast("string")


def fill_defaults(rides: DataFrame) -> DataFrame:
    """The message defaults: a missing coordinate is sent as 0.0."""
    return rides.withColumns({
        "lat": F.coalesce(F.col("lat"), F.lit(0.0)),
        "lon": F.coalesce(F.col("lon"), F.lit(0.0)),
    })


# A missing coordinate is sent as this text, as senders have always done; a
# reader then scores the ride at (0, 0). Pass "" to send empty text instead,
# which a reader reports as a bad number.
MISSING_COORDINATE = "0.0"


def ride_line(dt="dt", lat="lat", lon="lon", base="base", extra=(),
              missing_coordinate: str = MISSING_COORDINATE) -> Column:
    """``dt,lat,lon,base`` followed by any extra parts.

    A null time or base is empty text; a null coordinate is
    ``missing_coordinate``. Extra parts (zone id and centre) print integers
    plainly and doubles as :func:`number_text`.
    """
    parts = [
        F.coalesce(ride_time_text(dt), F.lit("")),
        F.coalesce(number_text(lat), F.lit(missing_coordinate)),
        F.coalesce(number_text(lon), F.lit(missing_coordinate)),
        F.coalesce(_col(base), F.lit("")),
    ]
    parts += [F.coalesce(_col(e).cast("string"), F.lit("")) for e in extra]
    return F.concat_ws(",", *parts)


def message_value(line, field: str = DEFAULT_MESSAGE_FIELD) -> Column:
    """A JSON object with one field holding the line."""
    return F.to_json(F.struct(_col(line).alias(field)))


def encode_messages(rides: DataFrame, key=DEFAULT_MESSAGE_KEY,
                    field: str = DEFAULT_MESSAGE_FIELD, extra=(),
                    missing_coordinate: str = MISSING_COORDINATE) -> DataFrame:
    """One ``key, value`` message per ride.

    ``key`` is a constant string or a Column (a per-row key spreads the rows
    over the topic's partitions; a constant key sends all to one).
    """
    key_col = key if isinstance(key, Column) else F.lit(key)
    line = ride_line(extra=extra, missing_coordinate=missing_coordinate)
    return rides.select(key_col.cast("string").alias("key"), message_value(line, field).alias("value"))


def message_items(value) -> Column:
    """The ride items of a message value, in order.

    An array of ``struct<line: string, error: string>``: one item per field value
    of an object or element of an array, repeated names included. Text gives its
    ``line``; anything else gives the error ``too_few_parts``. A value that is
    null or not a JSON object or array gives one item with the error ``not_json``.
    Empty objects and arrays give an empty array.
    """
    value = _col(value)

    def elements(after: str) -> Column:
        return F.size(F.from_json(F.concat(F.lit("["), value, F.lit(after)), "array<string>", _STRICT_JSON))

    # The parser stops after the first value, whatever follows. Only a value that is
    # one JSON text makes lists of two and of three elements here.
    whole = (elements(",0]") == 2) & (elements(",0,0]") == 3)
    # Parsed as text, "5" and 5 look alike; so every JSON string gets a mark first.
    marked = F.regexp_replace(value, JSON_STRING_REGEX, '"' + TEXT_MARK + '$1"')
    items = (F.when(value.rlike(r"^\s*\{") & whole, F.map_values(F.from_json(marked, "map<string,string>", _STRICT_JSON)))
             .when(value.rlike(r"^\s*\[") & whole, F.from_json(marked, "array<string>", _STRICT_JSON)))
    no_text, no_error = (F.lit(None).cast("string") for _ in range(2))
    bad = F.array(F.struct(no_text.alias("line"), F.lit(NOT_JSON).alias("error")))
    good = F.transform(items, lambda e: F.when(
        e.startswith(TEXT_MARK), F.struct(F.substr(e, F.lit(2)).alias("line"), no_error.alias("error"))
    ).otherwise(F.struct(no_text.alias("line"), F.lit(TOO_FEW_PARTS).alias("error"))))
    # Parsing costs far more than cutting the text out of a plain object.
    plain = F.array(F.struct(F.split_part(value, F.lit('"'), F.lit(4)).alias("line"), no_error.alias("error")))
    return F.when(value.rlike(PLAIN_OBJECT_REGEX), plain).when(items.isNull(), bad).otherwise(good)


def parse_ride_line(line, item_error=None, extra: bool = False) -> Column:
    """Decode one ride line into ``struct<dt, lat, lon, base, error>``.

    The line splits on commas with empty parts kept; parts after the fourth
    are ignored unless ``extra`` asks for ``cid, clat, clon`` from parts five
    to seven. The time is null unless it is ride time text; the base is null
    when empty. Under four parts is ``too_few_parts``; a coordinate that is
    not a number is ``bad_number``. Rows with an error carry null fields.
    """
    line = _col(line)
    parts = F.split(line, ",", -1)
    n = F.size(parts)
    dt_text = F.trim(F.get(parts, 0))
    lat_text = F.trim(F.get(parts, 1))
    lon_text = F.trim(F.get(parts, 2))
    base_text = F.get(parts, 3)
    error = (F.when(line.isNull() | (n < 4), F.lit(TOO_FEW_PARTS))
             .when(~lat_text.rlike(NUMBER_REGEX) | ~lon_text.rlike(NUMBER_REGEX),
                   F.lit(BAD_NUMBER)))
    if item_error is not None:
        error = F.coalesce(_col(item_error), error)
    ok = error.isNull()
    fields = [
        F.when(ok, parse_ride_time(dt_text)).alias("dt"),
        F.when(ok, lat_text.cast("double")).alias("lat"),
        F.when(ok, lon_text.cast("double")).alias("lon"),
        F.when(ok, F.nullif(base_text, F.lit(""))).alias("base"),
    ]
    if extra:
        fields += [
            F.when(ok, F.trim(F.get(parts, 4)).try_cast("int")).alias("cid"),
            F.when(ok, F.trim(F.get(parts, 5)).try_cast("double")).alias("clat"),
            F.when(ok, F.trim(F.get(parts, 6)).try_cast("double")).alias("clon"),
        ]
    return F.struct(*fields, error.alias("error"))


ON_ERROR = ("flag", "drop", "fail")


def decode_messages(messages: DataFrame, keep=("partition", "offset"),
                    extra: bool = False, on_error: str = "flag") -> DataFrame:
    """One row per ride line of each message, with ``pos`` and ``error``.

    ``keep`` names message columns carried to every output row. Works the same
    on a batch or a streaming DataFrame: it is a projection and an explode.
    ``on_error`` says what happens to a line that cannot be decoded: ``flag``
    keeps it with its ``error`` kind and null ride fields, ``drop`` leaves it
    out, and ``fail`` stops the job with the error and the message's position.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    decoded = _decode(messages, keep, extra)
    if on_error == "drop":
        return decoded.filter(F.col("error").isNull())
    if on_error == "fail":
        where = F.concat_ws(" ", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keep])
        failed = F.raise_error(F.concat(F.lit("undecodable ride message ("), F.col("error"), F.lit(") "), where))
        return decoded.withColumn("error", F.when(F.col("error").isNotNull(), failed.cast("string")))
    return decoded


def _decode(messages: DataFrame, keep, extra: bool) -> DataFrame:
    items = messages.select(*keep, F.posexplode(message_items("value")).alias("pos", "item"))
    ride = parse_ride_line(F.col("item.line"), F.col("item.error"), extra=extra)
    cols = ["dt", "lat", "lon", "base"] + (["cid", "clat", "clon"] if extra else []) + ["error"]
    return items.select(*keep, F.col("pos").cast("int").alias("pos"),
                        ride.alias("r")).select(*keep, "pos", *[F.col("r")[c].alias(c) for c in cols])
