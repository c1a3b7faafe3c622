"""Column functions for ``/``-separated file paths and folder names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    substring_index,
    when,
)

from quayside.functions.columns import ColumnOrName, to_column

_MAX_STEM_LENGTH = 100


def file_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is none."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def folder_at_depth(path: ColumnOrName, depth: int) -> Column:
    """Return the folder name at a zero-based depth, or an empty string for a shallower path."""
    return regexp_extract(path, rf"\A(?:[^/]*/){{{depth}}}([^/]*)/", 1)


def relative_to(path: ColumnOrName, prefix: str) -> Column:
    """Strip ``prefix`` from a path that is assumed to start with it."""
    return substr(to_column(path), lit(len(prefix) + 1))


def folder_stem(name: ColumnOrName) -> Column:
    """Return the readable stem of ``safe_folder(name)``. Names sharing a prefix share its stem."""
    return substring(regexp_replace(name, "[^a-z0-9._-]", "_"), 1, _MAX_STEM_LENGTH)


def safe_folder(name: ColumnOrName) -> Column:
    """Sanitize a data value into a folder name that is valid and unique on every file system.

    Plain lowercase names are unchanged. Names that are empty, too long, or contain uppercase or
    special characters get a hash suffix.
    """
    name = to_column(name)
    stem = folder_stem(name)
    return when((stem == name) & (name != ""), name).otherwise(
        concat(stem, lit("~"), md5(name))
    )
