"""Date and time functions for ``timestamp_ntz`` values that represent UTC.

``date_trunc`` and ``date_format`` convert such values through the session time zone, which
shifts those that fall in a daylight-saving gap. These functions do not depend on that time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    floor,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    translate,
    unix_micros,
    when,
)

from quayside.functions.columns import ColumnOrName, to_column
from quayside.functions.numbers import is_full_match

EPOCH = datetime(1970, 1, 1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Inclusive range of epoch milliseconds for the years 1 to 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
_ISO_WITH_OFFSET_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)"
)


def utc_literal(dt: datetime) -> Column:
    """Create a UTC ``timestamp_ntz`` literal; a naive ``datetime`` is assumed to be UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_since(time: ColumnOrName, origin: datetime = EPOCH) -> Column:
    """Return the exact number of seconds from ``origin`` to ``time`` as a decimal."""
    return (to_column(time) - utc_literal(origin)).cast("decimal(18,6)")


def period_index(time: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the period containing ``time``, counting from the epoch."""
    return (_floor_seconds(time, period, EPOCH) / (period // SECOND)).cast("bigint")


def floor_time(
    time: ColumnOrName, period: timedelta, origin: datetime = EPOCH
) -> Column:
    """Round ``time`` down to the start of its period, with periods aligned to ``origin``."""
    return timestamp_add(
        "SECOND", _floor_seconds(time, period, origin), utc_literal(origin)
    )


def _floor_seconds(time: ColumnOrName, period: timedelta, origin: datetime) -> Column:
    if period < SECOND or period % SECOND:
        raise ValueError(
            f"a period must be a positive number of whole seconds, not {period}"
        )
    seconds = floor(seconds_since(time, origin)).cast("bigint")
    return seconds - pmod(seconds, lit(period // SECOND))


def to_epoch_millis(time: ColumnOrName) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return floor(seconds_since(time) * 1000).cast("bigint")


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp; return null outside the years 1 to 9999."""
    millis = to_column(millis)
    return when(
        millis.between(*_MILLIS_RANGE),
        timestamp_add("MILLISECOND", millis, utc_literal(EPOCH)),
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), utc_literal(EPOCH))


def from_iso_text(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string with a zone offset to UTC; return null for any other input."""
    text = to_column(text)
    return when(
        is_full_match(text, _ISO_WITH_OFFSET_PATTERN),
        to_utc_ntz(text.try_cast("timestamp")),
    )


def format_date(time: ColumnOrName, offset_days: int = 0) -> Column:
    """Format the date of ``time`` plus ``offset_days`` as ``yyyy-MM-dd``."""
    return date_add(to_column(time).cast("date"), offset_days).cast("string")


def log_stamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(to_column(time).cast("string"), ".", 1)


def file_stamp(time: ColumnOrName) -> Column:
    """Format an ISO timestamp with hyphens instead of colons, for safe use in file names."""
    return translate(log_stamp(time), " :", "T-")
