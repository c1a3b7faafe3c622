"""String functions. All run in the JVM and return null for null input."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    translate,
    unbase64,
    when,
)

from quayside.functions.columns import ColumnOrName, to_column

ASCII_WHITESPACE = " \t\n\v\f\r"
# The characters with the Unicode White_Space property.
UNICODE_WHITESPACE = ASCII_WHITESPACE + (
    "\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PADDED_BASE64_PATTERN = (
    r"\A(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
)


def strip_spaces(text: ColumnOrName) -> Column:
    """Remove all spaces (U+0020), including internal ones."""
    return replace(text, lit(" "), lit(""))


def trim_ascii(text: ColumnOrName) -> Column:
    """Trim leading and trailing ASCII whitespace; the built-in ``trim`` only removes spaces."""
    return btrim(text, lit(ASCII_WHITESPACE))


def trim_unicode(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(UNICODE_WHITESPACE))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def clean_text(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace and remove all carriage returns."""
    return replace(trim_unicode(text), lit("\r"), lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(to_column(text), lit(""))


def piece(text: ColumnOrName, separator: str, index: int) -> Column:
    """Split on ``separator`` and return the part at a zero-based index, or null if out of range."""
    return get(split(text, re.escape(separator), index + 2), index)


def ascii_words(text: ColumnOrName) -> Column:
    """Lowercase the text and tokenize it into runs of ASCII letters, digits and underscores."""
    return regexp_extract_all(lower(text), lit(r"\w+"), 0)


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(to_column(data).cast("string"))


def strip_line_ending(text: ColumnOrName) -> Column:
    """Remove a trailing LF or CRLF."""
    return regexp_replace(text, r"\r?\n\z", "")


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF. A trailing line ending does not add an empty line."""
    line_pattern = r"(?!\z)((?:[^\r\n]++|\r(?!\n))*+)(?:\r?\n|\z)"
    return regexp_extract_all(text, lit(line_pattern), 1)


def decode_base64(text: ColumnOrName) -> Column:
    """Decode standard padded base64 to a UTF-8 string; return null for any other input."""
    text = to_column(text)
    return when(text.rlike(_PADDED_BASE64_PATTERN), decode_utf8(unbase64(text)))


def split_request(request: ColumnOrName) -> Column:
    """Parse a ``words/user`` search request into a struct; ``user`` is null without a slash."""
    return struct(
        piece(request, "/", 0).alias("words"), piece(request, "/", 1).alias("user")
    )


def name_from_email(email: ColumnOrName) -> Column:
    """Convert ``given.family@host`` to ``family given``; a local part with no dot is used as is."""
    local_part = substring_index(email, "@", 1)
    given_name = piece(local_part, ".", 0)
    family_name = piece(local_part, ".", 1)
    return coalesce(concat(family_name, lit(" "), given_name), given_name)
