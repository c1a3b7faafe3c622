"""Helpers for referencing columns and building expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    lit,
    transform,
    try_element_at,
)
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name or dotted path to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def to_struct_type(schema: StructType | str) -> StructType:
    """Parse a DDL string such as ``"id int, name string"``. A StructType is returned unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, regardless of how many downstream filters reference it.

    The optimizer inlines a projected expression into every filter that uses it, but never pushes
    a filter below the generator it depends on. Use this at the top level of a ``select``.
    """
    return explode(array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once even if ``func`` reuses it."""
    return transform(array(expr), func)[0]


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``key`` in a small literal mapping, returning null if it is missing."""
    if not mapping:
        return lit(None)
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), to_column(key))
