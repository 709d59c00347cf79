"""Reading order times.

Order timestamps travel as text. A text is read when it is an ISO-8601
date-time: date, 'T' or a space, hh:mm:ss, an optional fraction of up to six
digits and an optional 'Z' or UTC offset (converted to UTC). Anything else --
empty text, words, a bare date, seven fraction digits -- reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?\z"


def event_time(text: Column) -> Column:
    """ISO-8601 text -> TIMESTAMP (UTC instant), null when it does not read."""
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(text))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant; the session is pinned to UTC."""
    return F.to_date(ts)


def calendar_parts(text: Column) -> dict[str, Column]:
    """date, hour and minute of an order timestamp text (null when unreadable)."""
    ts = event_time(text)
    return {
        "date": utc_date(ts),
        "hour": F.hour(ts).cast("int"),
        "minute": F.minute(ts).cast("int"),
    }
