"""A plain-Python ride message codec, written straight from the message format.

The tests decode and encode every row of a table with it, one value at a time,
and compare the results with the Spark column expressions.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
import re
from decimal import Decimal

RIDE_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
NUMBER = re.compile(r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$")


class _Object(list):
    """The (name, value) pairs of a JSON object, in order."""


def ride_time(text: str):
    text = text.strip(" ")
    if not RIDE_TIME.match(text):
        return None
    date, clock = text.split(" ")
    frac = ""
    if "." in clock:
        clock, frac = clock.split(".")
    try:
        y, mo, d = (int(x) for x in date.split("-"))
        h, mi, s = (int(x) for x in clock.split(":"))
        return _dt.datetime(y, mo, d, h, mi, s, int((frac + "000000")[:6]))
    except ValueError:
        return None


def decode_line(line):
    """(dt, lat, lon, base, error) of one ride line."""
    if not isinstance(line, str):
        return (None, None, None, None, "too_few_parts")
    parts = line.split(",")
    if len(parts) < 4:
        return (None, None, None, None, "too_few_parts")
    lat, lon = parts[1].strip(" "), parts[2].strip(" ")
    if not NUMBER.match(lat) or not NUMBER.match(lon):
        return (None, None, None, None, "bad_number")
    return (ride_time(parts[0]), float(lat), float(lon), parts[3] or None, None)


def decode_value(value):
    """[(pos, dt, lat, lon, base, error)] of one message value."""
    if value is None:
        return [(0, None, None, None, None, "not_json")]
    try:
        doc = json.loads(value, object_pairs_hook=_Object)
    except ValueError:
        return [(0, None, None, None, None, "not_json")]
    if isinstance(doc, _Object):
        items = [v for _, v in doc]
    elif isinstance(doc, list):
        items = doc
    else:
        return [(0, None, None, None, None, "not_json")]
    return [(i, *decode_line(item)) for i, item in enumerate(items)]


def number_text(x: float) -> str:
    """Shortest text that reads back to the same double, as the JVM prints it.

    Plain decimal with at least one fraction digit for 1e-3 <= |x| < 1e7 (and
    zero); outside that range scientific form such as 1.0E7 or 1.5E-4.
    """
    x = float(x)
    if math.isnan(x):
        return "NaN"
    if x == 0.0 or 1e-3 <= abs(x) < 1e7:
        shortest = repr(x)
        return shortest if "." in shortest else shortest + ".0"
    shortest = Decimal(repr(abs(x))).normalize().as_tuple()
    digits = "".join(str(d) for d in shortest.digits)
    exp = len(digits) - 1 + shortest.exponent
    sign = "-" if x < 0 else ""
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def ride_time_text(dt) -> str:
    if dt is None:
        return ""
    frac = f"{dt.microsecond:06d}".rstrip("0") or "0"
    return dt.strftime("%Y-%m-%d %H:%M:%S") + "." + frac


def encode_ride(dt, lat, lon, base, field: str = "record") -> str:
    line = ",".join([
        ride_time_text(dt),
        number_text(0.0 if lat is None else lat),
        number_text(0.0 if lon is None else lon),
        "" if base is None else base,
    ])
    return json.dumps({field: line}, ensure_ascii=False, separators=(",", ":"))
