"""Event-time parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times are sent as UTC wall-clock text in this exact shape.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
# The same shape as a regular expression: two-digit fields, nothing around.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

MONTH_PATTERN = "yyyy-MM"


def parse_timestamp(col: Column | str, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Parse event-time text strictly; anything else becomes NULL.

    Unpadded fields, an ISO ``T``, fractions, suffixes, epoch seconds,
    surrounding spaces and impossible dates (``02-30``) all give NULL
    instead of failing the batch under ANSI mode. The shape check applies
    to the default pattern; other patterns rely on the parser alone.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_timestamp(c, F.lit(pattern))
    if pattern != EVENT_TIME_PATTERN:
        return parsed
    return F.when(c.rlike(EVENT_TIME_REGEX), parsed)


def month_key(col: Column | str, pattern: str = MONTH_PATTERN) -> Column:
    """Calendar month of a timestamp as text (session time zone, UTC)."""
    return F.date_format(col, pattern)
