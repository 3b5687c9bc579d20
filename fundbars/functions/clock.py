"""Clock parameters.

Jobs take ``as_of`` (a date) and ``now`` (a wall-clock UTC timestamp without
zone) as parameters so that reruns are reproducible; ``None`` means today /
the current time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str | None
TimestampLike = dt.datetime | str | None


def date_lit(value: DateLike) -> Column:
    """A date literal, or ``current_date()`` for ``None``."""
    if value is None:
        return F.current_date()
    return F.lit(str(value)).cast("date")


def now_lit(value: TimestampLike) -> Column:
    """A ``timestamp_ntz`` literal, or the session's local time for ``None``."""
    if value is None:
        return F.localtimestamp()
    return F.lit(str(value)).cast("timestamp_ntz")
