"""Identifier coercions shared by every export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, dot fraction and exponent, padded by
# ASCII white space; no thousands separators and no decimal comma.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

_WITH_EXPONENT = r"^\s*([+-]?)(\d*)\.?(\d*)[eE]([+-]?\d+)\s*$"


def to_id(c: Column | str) -> Column:
    """Lenient employee or contract number.

    ``001234`` is 1234, ``1234.0`` is 1234, ``12.9`` is 12 (truncated toward
    zero) and ``1e3`` is 1000.  Text that is not a number, a value outside
    the bigint range, or null reads as 0, so bad ids on every side match
    each other.
    """
    c = F.col(c) if isinstance(c, str) else c
    plain = F.regexp_extract(c, r"^\s*([+-]?\d*)", 1)
    whole = F.when(c.rlike("[eE]"), _shifted(c)).otherwise(plain)
    return F.coalesce(F.when(c.rlike(_DECIMAL_TEXT), whole.try_cast("bigint")), F.lit(0).cast("bigint"))


def _shifted(c: Column) -> Column:
    """The whole part of a number with an exponent, found by moving the point within its digits."""
    sign, before, after, exponent = (F.regexp_extract(c, _WITH_EXPONENT, i) for i in range(1, 5))
    digits = F.concat(before, after)
    point = F.char_length(before) + exponent.try_cast("int").cast("bigint")
    # Twenty zeros after any digit but 0 exceed a bigint, so more make no difference.
    length = F.greatest(F.least(point, F.char_length(digits) + F.lit(20)), F.lit(0)).cast("int")
    return F.concat(sign, F.rpad(digits, length, F.lit("0")))


def to_code(c: Column | str) -> Column:
    """Strict integer code: digits with optional sign and surrounding spaces.

    Leading zeros are allowed; anything else, blank or null gives null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("bigint")
