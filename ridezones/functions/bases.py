"""Dispatch base codes as sent, and their cleaned form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base code is the letter B followed by digits; anything after it is noise.
BASE_CODE_REGEX = r"^(B[0-9]+)"


def base_code(base) -> Column:
    """The code at the start of a base field: trimmed, upper case, trailing text cut.

    ``' b01234 '`` and ``'B01234 xyz'`` both give ``'B01234'``; a field that does
    not start with a code (after trimming) gives null.
    """
    base = F.col(base) if isinstance(base, str) else base
    code = F.regexp_extract(F.upper(F.trim(base)), BASE_CODE_REGEX, 1)
    return F.nullif(code, F.lit(""))
