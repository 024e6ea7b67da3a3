"""Calendar fields of timestamps in UTC, whatever the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; these
work on the instant itself (microseconds since the epoch), so a report's days
and hours are UTC days and hours on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))
