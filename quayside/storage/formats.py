"""File format options shared by readers and writers so that data round-trips unchanged."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import ArrayType, MapType, StructType

# Types that must be serialized as JSON strings in flat formats.
NESTED_TYPES = (ArrayType, MapType, StructType)

# Spark writes timestamps with millisecond precision by default.
_MICROSECOND_TIMES = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}

JSON_OPTIONS = _MICROSECOND_TIMES


@dataclass(frozen=True)
class CsvDialect:
    """CSV delimiter and quoting options. The defaults follow RFC 4180.

    ``escape`` escapes a quote inside a quoted field. ``trim`` strips leading and trailing
    whitespace from unquoted fields. Disable ``quoted_line_breaks`` if there are no multiline
    fields, so that Spark can split a large file across tasks.
    """

    separator: str = ","
    quote: str = '"'
    escape: str = '"'
    trim: bool = False
    quoted_line_breaks: bool = True

    def __post_init__(self) -> None:
        if any(len(char) != 1 for char in (self.separator, self.quote, self.escape)):
            raise ValueError("separator, quote and escape must each be one character")

    def read_options(self, check_headers: bool = False) -> dict[str, str]:
        return {
            **self._options(self.trim),
            "multiLine": str(self.quoted_line_breaks).lower(),
            "mode": "PERMISSIVE",
            "enforceSchema": str(not check_headers).lower(),
        }

    def write_options(self) -> dict[str, str]:
        return self._options(trim=False)

    def _options(self, trim: bool) -> dict[str, str]:
        return {
            "header": "true",
            "sep": self.separator,
            "quote": self.quote,
            "escape": self.escape,
            "ignoreLeadingWhiteSpace": str(trim).lower(),
            "ignoreTrailingWhiteSpace": str(trim).lower(),
            **_MICROSECOND_TIMES,
        }


RFC_4180 = CsvDialect()
BACKSLASH_PADDED = CsvDialect(escape="\\", trim=True)
