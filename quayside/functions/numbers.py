"""String/number conversions that return null instead of raising, regardless of ANSI mode."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, regexp_extract, regexp_replace, when

from quayside.functions.columns import ColumnOrName, to_column
from quayside.functions.text import trim_ascii

DIGITS_PATTERN = "[0-9]+"
INTEGER_PATTERN = "-?[0-9]+"
SIGNED_INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches; unlike ``$``, do not ignore a trailing newline."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def truncated_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse and truncate a plain decimal number: ``' 3.7'`` returns 3, ``'1e2'`` returns null."""
    integer_part = regexp_extract(
        trim_ascii(text), r"\A([+-]?[0-9]+)(?:\.[0-9]*)?\z", 1
    )
    return integer_part.try_cast(data_type)


def exact_integer(text: ColumnOrName, pattern: str = INTEGER_PATTERN) -> Column:
    """Parse a 64-bit integer if the entire string matches ``pattern``; otherwise return null."""
    text = to_column(text)
    return when(is_full_match(text, pattern), text.try_cast("bigint"))


def without_leading_zeros(text: ColumnOrName) -> Column:
    """Strip leading zeros from digit-only strings of any length; leave other strings unchanged."""
    text = to_column(text)
    stripped = regexp_replace(text, r"\A0+(?=.)", "")
    return when(
        text.startswith("0") & is_full_match(text, DIGITS_PATTERN), stripped
    ).otherwise(text)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def format_fixed_point(value: ColumnOrName, decimals: int) -> Column:
    """Format a double with a fixed number of decimal places; return null for null and NaN.

    Spark's built-in formatters round the shortest decimal representation of a double, so they
    print 2.675, which is really 2.67499..., as 2.68. This function uses the exact binary value
    and rounds half to even, as C and pandas do.
    """
    template = f"{{:.{decimals}f}}"

    @pandas_udf("string")
    def format_numbers(numbers: pd.Series) -> pd.Series:
        return numbers.map(template.format, na_action="ignore").astype("string")

    return format_numbers(to_column(value).cast("double"))
