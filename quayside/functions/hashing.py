"""Table checksums that are independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_json, xxhash64
from pyspark.sql.types import StructType

from quayside.functions.columns import ColumnOrName, named, to_column
from quayside.storage.formats import JSON_OPTIONS, NESTED_TYPES


def row_hash(schema: StructType, seed: int = 0) -> Column:
    """Compute a 64-bit hash of a row's column names and values.

    ``xxhash64`` skips nulls, so ``(x, null)`` and ``(null, x)`` would collide. To prevent this,
    each value is prefixed with a null flag. Nested values are hashed as JSON.
    """
    fields = sorted(schema, key=lambda field: field.name)
    hash_inputs = [lit(f"{seed} {[field.name for field in fields]}")]
    for field in fields:
        value = named(field.name)
        is_nested = isinstance(field.dataType, NESTED_TYPES)
        hash_inputs += [
            value.isNull(),
            to_json(value, JSON_OPTIONS) if is_nested else value,
        ]
    return xxhash64(*hash_inputs)


def checksum(hashes: ColumnOrName) -> Column:
    """Return the exact sum of a group's row hashes. Unlike XOR, duplicates do not cancel out."""
    return F.sum(to_column(hashes).cast("decimal(28,0)"))
