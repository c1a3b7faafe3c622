"""Run a caller's own Python functions over a table, exchanging rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from quayside.operators.projections import map_columns

_OUTPUT_BATCH_ROWS = 20_000


def apply_udf(
    rows: DataFrame,
    columns: Collection[str],
    function: Callable[[Any], Any],
    result_type: str,
) -> DataFrame:
    """Replace each of ``columns`` by ``function`` of its values. Nulls never reach the function."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def apply_to_batch(values: pa.Array) -> pa.Array:
        results = [
            None if value is None else function(value) for value in values.to_pylist()
        ]
        return pa.array(results, arrow_type)

    return map_columns(rows, apply_to_batch, columns)


def flat_map(
    rows: DataFrame,
    function: Callable[[dict[str, Any]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Give each row to ``function`` as a dict, and return the tuples it yields under ``schema``.

    Results leave in batches of a fixed size, so one row may yield any number of them.
    """
    struct = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            made
            for batch in batches
            for row in batch.to_pylist()
            for made in function(row)
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return rows.mapInArrow(expand, struct)
