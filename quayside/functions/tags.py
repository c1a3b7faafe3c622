"""Validation rules for resource tags, given as ``array<struct<tag_key, tag_value>>``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    exists,
    get,
    lit,
    lower,
    sort_array,
    transform,
)

from quayside.functions.columns import ColumnOrName
from quayside.functions.text import trim_unicode
from quayside.functions.times import DAY, format_date, utc_literal

# Tags required on every resource, and the time zone used to interpret expiry dates.
EXPIRY_TAG = "expiry-date"
REQUIRED_TAGS = ("name", "owner", EXPIRY_TAG)
OFFICE_UTC_OFFSET = timedelta(hours=9)


def _key(tag: Column) -> Column:
    return lower(trim_unicode(tag["tag_key"]))


def tag_keys(tags: ColumnOrName) -> Column:
    """Return the distinct trimmed, lowercased keys, sorted; null tags return an empty array."""
    keys = array_distinct(array_compact(transform(tags, _key)))
    return coalesce(sort_array(keys), array())


def missing_tags(tags: ColumnOrName, required: Sequence[str] = REQUIRED_TAGS) -> Column:
    """Return the required keys missing from ``tags``, sorted."""
    return array_except(lit(sorted(required)), tag_keys(tags))


def tag_value(tags: ColumnOrName, key: str) -> Column:
    """Return the trimmed value of the first tag matching ``key``, which must be lowercase."""
    first_match = get(F.filter(tags, lambda tag: _key(tag) == key), 0)
    return trim_unicode(first_match["tag_value"])


def is_expired(tags: ColumnOrName, now: datetime) -> Column:
    """Check whether any tag whose key contains ``expiry-date`` is dated yesterday or earlier.

    Dates use the office time zone. Values are compared as strings, so an empty value counts as
    expired while ``never`` does not.
    """
    yesterday = format_date(utc_literal(now + OFFICE_UTC_OFFSET - DAY))
    expired = exists(
        tags,
        lambda tag: _key(tag).contains(EXPIRY_TAG)
        & (trim_unicode(tag["tag_value"]) <= yesterday),
    )
    return coalesce(expired, lit(False))
