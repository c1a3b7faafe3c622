"""File tables: one row per file, with ``file_path``, ``modified_at`` and ``file_bytes``.

Formats that need whole-file context (headers, line pairs, encoding) are read from a file table,
so each file is parsed by a single task and files are processed in parallel. The table can be
stored as Parquet, which suits large numbers of small files, or loaded from a directory tree by
``quayside.transfer.trees.read_files``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode

from quayside.functions.columns import ColumnOrName
from quayside.functions.text import split_lines, decode_utf8

_BYTE_ORDER_MARK = "\ufeff"


def under(files_df: DataFrame, *prefixes: str, suffix: str = "") -> DataFrame:
    """Filter to files whose path starts with any of ``prefixes`` and ends with ``suffix``."""
    path = col("file_path")
    has_prefix = path.startswith(prefixes[0])
    for prefix in prefixes[1:]:
        has_prefix |= path.startswith(prefix)
    return files_df.filter(has_prefix & path.endswith(suffix) if suffix else has_prefix)


def file_text() -> Column:
    """Decode the ``file_bytes`` column as UTF-8."""
    return decode_utf8("file_bytes")


def read_lines(files_df: DataFrame) -> DataFrame:
    """Explode UTF-8 files into rows of ``file_path``, ``line_no`` (1-based) and ``line_text``."""
    lines_df = files_df.select("file_path", posexplode(split_lines(file_text())))
    return lines_df.select(
        "file_path",
        (col("pos") + 1).cast("bigint").alias("line_no"),
        col("col").alias("line_text"),
    )


def decode_files(
    files_df: DataFrame, encoding: ColumnOrName = "text_encoding"
) -> DataFrame:
    """Decode each file with its own encoding (UTF-8 if null), returning ``file_path`` and ``text``.

    ``text`` is null if the encoding is unknown or any byte is invalid, and a leading BOM is
    stripped. Spark's ``decode`` can do neither per file, and lacks encodings such as EUC-KR.
    """

    @arrow_udf("string")
    def decode_udf(contents: pa.Array, encodings: pa.Array) -> pa.Array:
        return pa.array(map(_decode_strictly, contents, encodings), pa.string())

    return files_df.select(
        "file_path", decode_udf("file_bytes", encoding).alias("text")
    )


def _decode_strictly(content: pa.Scalar, encoding: pa.Scalar) -> str | None:
    try:
        text = content.as_py().decode(
            encoding.as_py() if encoding.is_valid else "utf-8"
        )
    except (LookupError, ValueError):
        return None
    return text.removeprefix(_BYTE_ORDER_MARK)
