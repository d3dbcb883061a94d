"""The day-first date rule used for every date text in the exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# d/M/yyyy with an optional ' H:mm' or ' H:mm:ss'.
_DAY_FIRST = r"^\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:[0-5]\d(:[0-5]\d)?)?\z"
# yyyy-MM-dd with an optional ' HH:mm:ss'.
_ISO = r"^\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d)?\z"


def parse_day_first(c: Column | str) -> Column:
    """Read one date text on its own, day first, as ``timestamp_ntz``.

    The whole text must match ``d/M/yyyy`` (optionally `` H:mm`` or
    `` H:mm:ss``) or ``yyyy-MM-dd`` (optionally `` HH:mm:ss``); the year
    has four digits and a time of day is kept.  Impossible dates and
    times, and any other text, give null.  No format is guessed from other
    rows.
    """
    c = F.col(c) if isinstance(c, str) else c
    dmy = c.rlike(_DAY_FIRST)
    iso = c.rlike(_ISO)
    parts = F.split(c, "[/ :-]")

    def part(i: int) -> Column:
        return F.get(parts, i).cast("int")

    year = F.when(dmy, part(2)).otherwise(part(0))
    day = F.when(dmy, part(0)).otherwise(part(2))
    hour = F.coalesce(part(3), F.lit(0))
    stamp = F.try_make_timestamp_ntz(year, part(1), day, hour, F.coalesce(part(4), F.lit(0)),
                                     F.coalesce(part(5), F.lit(0)).cast("decimal(16,6)"))
    return F.when((dmy | iso) & (hour <= 23), stamp)
