"""Strict, typed access to JSON text.

On its own, ``from_json`` accepts trailing garbage, partially parses truncated objects and coerces
any value to a string on request. Loads and change feeds need to detect these cases, so this module
validates that the text is complete and parses it into a ``variant``, which preserves value types.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    octet_length,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from quayside.functions.columns import ColumnOrName, bind, to_column
from quayside.session import REPEATED_JSON_KEYS_SETTING

PathSegment = str | int

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
MAX_VALUE_BYTES = 128 << 20
# The parser rejects numbers over 1,000 digits and keys over 50,000 characters.
_OVERSIZED_TOKEN_PATTERN = r'[:,\[]\s*+-?\d{1001}|[{,]\s*+"[^"]{50001,}+"\s*+:'


def parse_json(text: ColumnOrName) -> Column:
    """Parse text into a variant; return null unless it is exactly one complete JSON value.

    For duplicate object keys, the last value is kept. Spark only allows this with a session
    setting; see ``session.enable_json``. A variant holds up to 128 MiB; ``parse_array`` and
    ``parse_object`` apply that limit to each member rather than to the whole document.
    """
    return _parse_with_sentinel(text, "variant", "%s")


def parse_array(text: ColumnOrName) -> Column:
    """Parse one complete JSON array into an array of variants; return null for any other text."""
    return _parse_with_sentinel(text, "array<variant>", "[%s]")


def parse_object(text: ColumnOrName) -> Column:
    """Parse one complete JSON object into ``key, value`` entries; return null for other text."""
    parsed = _parse_with_sentinel(text, "map<string, variant>", '{"":%s}')
    return bind(map_entries(parsed), _deduplicate_keys)


def json_reject_reason(text: ColumnOrName) -> Column:
    """Return the reject reason for text that could not be parsed as a JSON object.

    A document is reported as too large if it, or any key or number in it, exceeds a parser limit.
    """
    is_oversized = (octet_length(text) > MAX_VALUE_BYTES) | to_column(text).rlike(
        _OVERSIZED_TOKEN_PATTERN
    )
    return when(is_oversized, "document is too large").otherwise(
        "document is not a JSON object"
    )


def _deduplicate_keys(members: Column) -> Column:
    def keep_last_per_key(sorted_keys: Column) -> Column:
        last_entries = F.filter(
            sorted_keys,
            lambda entry, i: ~entry.key.eqNullSafe(get(sorted_keys, i + 1).key),
        )
        return transform(last_entries, lambda entry: get(members, entry.place))

    indexed_keys = transform(
        members, lambda entry, i: struct(entry.key.alias("key"), i.alias("place"))
    )
    has_duplicates = size(array_distinct(members.key)) < size(members)
    return when(
        has_duplicates, bind(sort_array(indexed_keys), keep_last_per_key)
    ).otherwise(members)


def _parse_with_sentinel(
    text: ColumnOrName, data_type: str, sentinel_format: str
) -> Column:
    """Parse ``[text, sentinel]``, with a sentinel of the same type built from the text's hash.

    The parser silently stops after the first value, so finding the sentinel as the second element
    verifies that the text was exactly one value.
    """
    if SparkSession.active().conf.get(REPEATED_JSON_KEYS_SETTING).lower() != "true":
        raise RuntimeError(
            "call quayside.session.enable_json(spark) before parsing JSON"
        )
    prefix, suffix = sentinel_format.split("%s")

    def parse(json_text: Column) -> Column:
        sentinel = xxhash64(json_text).cast("string")
        wrapped = concat(
            lit("["), json_text, lit(f",{prefix}"), sentinel, lit(f"{suffix}]")
        )
        return bind(
            from_json(wrapped, f"array<{data_type}>", STRICT_OPTIONS),
            lambda pair: when(
                get(pair, 1).cast("string").contains(sentinel), get(pair, 0)
            ),
        )

    return bind(to_column(text), parse)


def get_member(value: ColumnOrName, *path: PathSegment) -> Column:
    """Return the variant at a path of object keys and array indices, or null if missing."""
    return _try_variant_get(value, "variant", *path) if path else to_column(value)


def is_object(value: ColumnOrName, *path: PathSegment) -> Column:
    """Check whether the value at ``path`` is an object. Never returns null."""
    return _try_variant_get(value, "struct<_: variant>", *path).isNotNull()


def is_absent(value: ColumnOrName, *path: PathSegment) -> Column:
    """Check whether the value at ``path`` is missing or a JSON null. Never returns null."""
    member = get_member(value, *path)
    return member.isNull() | is_variant_null(member)


def is_number(value: ColumnOrName, *path: PathSegment) -> Column:
    """Check whether the value at ``path`` is a JSON number."""
    return schema_of_variant(get_member(value, *path)).rlike(
        "^(?:BIGINT|DECIMAL|DOUBLE)"
    )


def get_typed_value(
    value: ColumnOrName, data_type: DataType | str, *path: PathSegment
) -> Column:
    """Return the value at ``path`` as ``data_type``, or null if missing or of another type.

    Supports strings, integers, doubles and booleans, and arrays and structs of those types.
    """
    if isinstance(data_type, str):
        data_type = DataType.fromDDL(data_type)
    if isinstance(data_type, StructType):
        fields = [
            get_typed_value(value, field.dataType, *path, field.name).alias(field.name)
            for field in data_type
        ]
        return when(is_object(value, *path), struct(*fields))
    if isinstance(data_type, ArrayType):
        elements = _try_variant_get(value, "array<variant>", *path)
        return transform(
            elements, lambda element: get_typed_value(element, data_type.elementType)
        )
    return when(
        _matches_type(value, data_type, path),
        _try_variant_get(value, data_type.simpleString(), *path),
    )


def _matches_type(
    value: ColumnOrName, data_type: DataType, path: tuple[PathSegment, ...]
) -> Column:
    if isinstance(data_type, FractionalType):
        return is_number(value, *path)
    variant_types = {
        StringType: "STRING",
        IntegralType: "BIGINT",
        BooleanType: "BOOLEAN",
    }
    for spark_type, variant_type in variant_types.items():
        if isinstance(data_type, spark_type):
            return schema_of_variant(get_member(value, *path)) == variant_type
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")


def _try_variant_get(
    value: ColumnOrName, target_type: str, *path: PathSegment
) -> Column:
    return try_variant_get(
        value, "$" + "".join(map(_format_path_segment, path)), target_type
    )


def _format_path_segment(step: PathSegment) -> str:
    if isinstance(step, int):
        return f"[{step}]"
    return f"['{step}']" if '"' in step else f'["{step}"]'
