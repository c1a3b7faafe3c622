"""Helpers for building small test inputs and comparing results."""

import importlib
import math
import re
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.session import REPEATED_JSON_KEYS_SETTING, scoped_settings

FILE_TABLE_SCHEMA = "file_path string, modified_at timestamp_ntz, text_encoding string, file_bytes binary"


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(arrow_table(rows, schema), StructType.fromDDL(schema))


def file_table(spark, contents: dict, encodings: dict | None = None) -> DataFrame:
    """Create a file table from a mapping of paths to text or bytes."""
    rows = [
        (path, at("2024-01-01"), (encodings or {}).get(path), as_bytes(content))
        for path, content in contents.items()
    ]
    return table(spark, rows, FILE_TABLE_SCHEMA)


def as_bytes(content) -> bytes:
    return content.encode() if isinstance(content, str) else content


def make_tree(root: Path, contents: dict) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(as_bytes(content))
    return str(root)


def tree_contents(root) -> dict[str, bytes]:
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def load(data_dir: str, name: str) -> list[dict]:
    """Read a standard table from Parquet as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    pa_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in pa_table.columns)))


def evaluate(spark, column_fn, values, data_type: str = "string") -> list:
    """Apply a column function to each value and return the results."""
    df = table(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_tuples(df.select(column_fn(df["value"])))]


def assert_rows(actual: DataFrame | pa.Table | list, expected) -> None:
    """Assert that rows match in any order, counting duplicates and using a float tolerance."""
    actual = [
        _frozen(row)
        for row in (actual if isinstance(actual, list) else collect_tuples(actual))
    ]
    expected = [_frozen(row) for row in expected]
    extra = sorted((Counter(actual) - Counter(expected)).elements(), key=_floats_last)
    missing = sorted((Counter(expected) - Counter(actual)).elements(), key=_floats_last)
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def statement_of(query) -> str | None:
    """Look up a query's reference SQL by uppercase name in its ``_sql`` module, or return None."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result on the standard tables."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            source = f"{file}/*.parquet" if file.is_dir() else file
            conn.execute(f"CREATE VIEW {file.stem} AS FROM '{source}'")
        expected = pa.table(conn.sql(sql))
    actual = result.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_rows(actual, collect_tuples(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_bottleneck(plan: str) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or unpartitioned window."""
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert not re.search(r"Window .*\n(?:.*Sort .*\n)?.*Exchange SinglePartition", plan)


def assert_query_correct_and_scalable(query, spark, data_dir: str) -> None:
    """Assert that a query matches its SQL in an unconfigured session and has no plan bottlenecks."""
    write_plans = []
    original_init = DataFrameWriter.__init__

    def capture_write_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        write_plans.append(physical_plan(df))
        original_init(writer, df)

    with scoped_settings(spark, {REPEATED_JSON_KEYS_SETTING: "false"}):
        with mock.patch.object(DataFrameWriter, "__init__", capture_write_plan):
            result = query(spark, data_dir)
        for plan in (*write_plans, physical_plan(result)):
            assert_no_bottleneck(plan)
        assert_matches_sql(result, statement_of(query), data_dir)


def _column_types(pa_table: pa.Table) -> list[tuple]:
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in pa_table.schema
    ]


def _frozen(value):
    if isinstance(value, dict):
        return tuple(map(_frozen, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_frozen, value))
    return "not a number" if isinstance(value, float) and math.isnan(value) else value


def _floats_last(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], floats


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
