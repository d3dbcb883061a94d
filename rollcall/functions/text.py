"""Sector text, unit labels, sheet names and posted quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHOOL = "school"
ADMIN = "admin"

# Codes of the two unjustified-absence postings; code 34 counts minutes.
CODE_DAY = "8 - FALTA INJUSTIFICADA"
CODE_MINUTES = "34 - FALTA INJUSTIFICADA PROPORCIONAL"
POSTED_CODES = (CODE_DAY, CODE_MINUTES)

# A dot-decimal amount, such as 30 or 30.0; a decimal comma is not a number.
_DOT_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Unicode white space, the no-break spaces included.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sector_kind(setor: Column | str) -> Column:
    """``school`` when the text starts with an ASCII digit, else ``admin``.

    The test runs on the text as exported, so a leading space makes a
    school administrative.  A null sector gives null.
    """
    setor = _col(setor)
    return F.when(setor.isNull(), F.lit(None).cast("string")) \
        .when(setor.rlike("^[0-9]"), F.lit(SCHOOL)).otherwise(F.lit(ADMIN))


def sector_code(setor: Column | str) -> Column:
    """Integer code before the first hyphen (or of the whole text), else null."""
    return F.substring_index(_col(setor), "-", 1).try_cast("bigint")


def sector_description(setor: Column | str) -> Column:
    """Text after the first hyphen, untrimmed; null when there is no hyphen."""
    setor = _col(setor)
    at = F.instr(setor, "-")
    return F.when(at > 0, setor.substr(at + 1, F.lit(1 << 30)))


def unit_label(code: Column | str, description: Column | str) -> Column:
    """``<code> - <description>``; null when either part is null."""
    return F.concat(_col(code).cast("string"), F.lit(" - "), _col(description))


def strip_unicode(c: Column | str) -> Column:
    """Remove Unicode white space, no-break spaces included, at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def sheet_name(dre: Column | str, kind: Column | str) -> Column:
    """Sheet of a region and kind: schools say ESCOLA for DRE; 31 characters at most."""
    dre, kind = _col(dre), _col(kind)
    name = F.when(kind == SCHOOL, F.replace(dre, F.lit("DRE"), F.lit("ESCOLA"))).otherwise(dre)
    return F.substring(name, 1, 31)


def read_decimal(c: Column | str) -> Column:
    """Dot-decimal text as a double; ``1,5``, ``NA`` and null give null."""
    c = _col(c)
    return F.when(c.rlike(_DOT_DECIMAL), c.try_cast("double"))


def clock_minutes(c: Column | str) -> Column:
    """Minutes of an ``H:MM`` or ``HH:MM`` text, so ``07:30`` is 450; any other text gives null."""
    c = _col(c)
    part = lambda at: F.substring_index(c, ":", at).try_cast("int")
    return F.when(c.rlike(r"\A[0-9]{1,2}:[0-5][0-9]\z"), part(1) * 60 + part(-1))


def posted_quantity(code: Column | str, amount: Column | str) -> Column:
    """Posted amount in days (code 8) or hours (code 34, posted in minutes)."""
    code, value = _col(code), read_decimal(amount)
    return F.when(code == CODE_MINUTES, value / 60).otherwise(value)
