"""Flatten arbitrary JSON documents into leaf values for profiling and comparing loaded data."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline_outer
from pyspark.sql.pandas.types import from_arrow_type

_LEAF_TYPE = pa.struct(
    {
        "field_path": pa.string(),
        "value_type": pa.string(),
        "text_value": pa.string(),
        "number_value": pa.float64(),
    }
)
_TYPE_NAMES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def explode_json_leaves(documents: DataFrame, column: str = "source_json") -> DataFrame:
    """Explode the JSON ``column`` into one row per leaf, preserving the other columns.

    A leaf is a scalar, null, empty array or empty object. ``field_path`` is its JSON Pointer
    (RFC 6901) and ``value_type`` its JSON type. Strings and booleans go in ``text_value``, and
    numbers in ``number_value``. Documents are traversed in a UDF because Spark's built-in
    functions would need one job per nesting level.
    """

    @arrow_udf(from_arrow_type(pa.list_(_LEAF_TYPE)))
    def extract_leaves(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_leaves(text)) for text in texts.to_pylist()],
            pa.list_(_LEAF_TYPE),
        )

    leaves_df = documents.select("*", inline_outer(extract_leaves(column))).drop(column)
    return leaves_df.where(col("value_type").isNotNull())


def _iter_leaves(text: str | None) -> Iterator[tuple]:
    stack = [("", json.loads(text, parse_int=float))] if text else []
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict) and value:
            for name, child in value.items():
                stack.append(
                    (f"{path}/{name.replace('~', '~0').replace('/', '~1')}", child)
                )
        elif isinstance(value, list) and value:
            stack += [(f"{path}/{index}", child) for index, child in enumerate(value)]
        else:
            value_type = _TYPE_NAMES[type(value)]
            text_value = {"string": value, "boolean": "true" if value else "false"}.get(
                value_type
            )
            yield path, value_type, text_value, (
                value if value_type == "number" else None
            )
