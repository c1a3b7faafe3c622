"""Mappings that declare a collection's fields and parse JSON documents into typed columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_filter,
    reverse,
    sort_array,
    to_json,
    transform,
    transform_values,
    when,
)

from quayside.functions.columns import ColumnOrName, bind, evaluate_once
from quayside.functions.json_values import (
    STRICT_OPTIONS,
    is_absent,
    is_number,
    is_object,
    get_member,
    parse_json,
    get_typed_value,
    json_reject_reason,
)
from quayside.functions.numbers import DIGITS_PATTERN, exact_integer, is_full_match
from quayside.functions.times import log_stamp

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


@dataclass(frozen=True)
class Field:
    """A declared field: its JSON name, target column and type.

    ``text`` accepts JSON strings and reads anything else as null. ``integer`` accepts numbers
    (truncated) or digit strings that fit in 32 bits. ``time`` accepts ``yyyy-MM-dd HH:mm:ss``
    in UTC. An ``integer`` or ``time`` value that cannot be parsed makes the document invalid.
    """

    name: str
    column: str
    kind: Literal["text", "integer", "time"] = "text"

    def value(self, document: Column) -> Column:
        text = get_typed_value(document, "string", self.name)
        if self.kind == "text":
            return text
        if self.kind == "time":
            return when(
                is_full_match(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
            )
        number = when(
            is_number(document, self.name),
            get_member(document, self.name).try_cast("int"),
        )
        return coalesce(number, exact_integer(text, DIGITS_PATTERN).try_cast("int"))

    def conformed(self) -> Column:
        """Cast this field's column in a regular table to the collection's storage type."""
        if self.kind == "time":
            return log_stamp(self.column).cast("timestamp_ntz")
        return col(self.column).cast("string" if self.kind == "text" else "int")


@dataclass(frozen=True)
class Mapping:
    """A collection's name and declared fields."""

    index_name: str
    fields: Sequence[Field]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast the declared columns to their storage types, truncating timestamps to seconds."""
        return df.withColumns(
            {field.column: field.conformed() for field in self.fields}
        )


# Mappings for the shop's collections.
PRODUCTS_MAPPING = Mapping(
    "master_product",
    (
        Field("Name", "product_name"),
        Field("Price", "price", "integer"),
        Field("Img_url", "img_url"),
        Field("PrdNo", "prd_no"),
    ),
)
ACCOUNTS_MAPPING = Mapping(
    "user_account", (Field("Name", "account_name"), Field("Password", "password"))
)
SEARCH_LOG_MAPPING = Mapping(
    "rank_list",
    (
        Field("UserName", "user_name"),
        Field("Name", "product_name"),
        Field("Search_word", "search_word"),
        Field("PrdNo", "prd_no"),
        Field("@timestamp", "logged_at", "time"),
    ),
)


def apply_mapping(df: DataFrame, mapping: Mapping) -> DataFrame:
    """Parse the JSON documents in ``source_json`` into typed columns using ``mapping``.

    Adds the declared columns; ``extra_fields``, a map of undeclared non-null fields to their
    values as compact JSON; and ``problem``, the validation error (null for a valid document).
    Reuses an already parsed ``document`` column if present.
    """
    if "document" not in df.columns:
        df = df.withColumn("document", evaluate_once(parse_json("source_json")))
    document = col("document")
    reject_reason = when(~is_object(document), json_reject_reason("source_json"))
    for field in mapping.fields:
        if field.kind != "text":
            is_invalid = col(field.column).isNull() & ~is_absent(document, field.name)
            reject_reason = reject_reason.when(
                is_invalid, f"{field.name} is not a valid {field.kind}"
            )
    extra_fields = when(
        is_object(document),
        _extract_extra_fields(col("source_json"), document, mapping),
    )
    return (
        df.withColumns(
            {field.column: field.value(document) for field in mapping.fields}
        )
        .withColumns({"extra_fields": extra_fields, "problem": reject_reason})
        .drop("document")
    )


def format_extra_fields(extra_fields: ColumnOrName) -> Column:
    """Format undeclared fields as a sorted array of ``field=value``, with strings unquoted."""

    def format_entry(entry: Column) -> Column:
        value = coalesce(
            get_typed_value(parse_json(entry["value"]), "string"), entry["value"]
        )
        return concat(entry["key"], lit("="), value)

    return sort_array(transform(map_entries(extra_fields), format_entry))


def _extract_extra_fields(
    source_json: Column, document: Column, mapping: Mapping
) -> Column:
    """Return a map of undeclared non-null fields to their JSON values.

    Non-string values come from the source JSON, since a variant would reorder and reformat them.
    """
    declared_names = [field.name for field in mapping.fields]
    extra_fields = map_filter(
        document.try_cast("map<string, variant>"),
        lambda name, value: ~name.isin(declared_names) & ~is_absent(value),
    )

    def serialize_fields(raw_entries: Column) -> Column:
        def serialize_value(name: Column, value: Column) -> Column:
            last_entry = get(
                reverse(F.filter(raw_entries, lambda entry: entry["key"] == name)), 0
            )
            is_string = get_typed_value(value, "string").isNotNull()
            return when(is_string, to_json(value)).otherwise(last_entry["value"])

        return transform_values(extra_fields, serialize_value)

    return bind(
        map_entries(from_json(source_json, "map<string, string>", STRICT_OPTIONS)),
        serialize_fields,
    )
