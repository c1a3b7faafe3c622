"""Row filters and role-based views whose predicates are pushed down to the scan."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from quayside.functions.columns import named
from quayside.functions.times import utc_literal


def term_filter(df: DataFrame, field: str, value: object) -> DataFrame:
    """Return the rows whose unanalyzed ``field`` equals ``value`` exactly."""
    return df.filter(named(field) == lit(value))


def time_range(
    df: DataFrame, time_col: str, now: datetime, lookback: timedelta
) -> DataFrame:
    """Return the rows whose ``time_col`` is in the half-open range ``[now - lookback, now)``."""
    timestamp = named(time_col)
    return df.filter(
        (timestamp >= utc_literal(now - lookback)) & (timestamp < utc_literal(now))
    )


def lookup_by_id(df: DataFrame, key: str, ids: DataFrame | Collection) -> DataFrame:
    """Return the rows whose ``key`` is in ``ids``.

    ``ids`` is either a small collection of values or a single-column DataFrame of any size.
    """
    if isinstance(ids, DataFrame):
        return df.join(ids.toDF(key).distinct(), key, "left_semi").select(
            *map(named, df.columns)
        )
    return df.filter(named(key).isin(list(ids)))


@dataclass(frozen=True)
class Role:
    """Grants access to documents matching a predicate (Column or SQL) and to a set of fields."""

    name: str
    documents: Column | str
    fields: Sequence[str]


def apply_role_permissions(
    df: DataFrame, roles: Sequence[Role], always_visible: Sequence[str] = ()
) -> DataFrame:
    """Return the rows and columns visible to a user with the given roles.

    Permissions are additive: a row is returned if any role grants access to it, with the
    ``always_visible`` columns and every field granted by any role.
    """
    predicates = [
        expr(r.documents) if isinstance(r.documents, str) else r.documents
        for r in roles
    ]
    fields = dict.fromkeys(
        [*always_visible, *(field for role in roles for field in role.fields)]
    )
    return df.filter(reduce(or_, predicates, lit(False))).select(*map(named, fields))
