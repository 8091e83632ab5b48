"""UTC calendar expressions that do not depend on the session time zone.

Timestamps are instants; ``to_date`` would read them in the session time
zone.  Reports here are defined on UTC days and months, so the day is taken
from the epoch microseconds directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
