"""Calendar days that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def utc_day(time: Column | str) -> Column:
    """The UTC calendar day of a timestamp, in a session of any time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(_DAY_MICROS)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
