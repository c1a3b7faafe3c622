"""JSON Lines writer with a maximum file size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from quayside.storage.formats import JSON_OPTIONS


def write_json_lines(
    df: DataFrame, output_dir: str, max_bytes: int, mode: str = "errorifexists"
) -> None:
    """Write one JSON line per row. Only a file with a single line can exceed ``max_bytes``.

    Spark can limit records per file but not bytes. Each task therefore assigns chunk IDs to its
    lines as it streams them, and writes one file per chunk under ``chunk=N/``. This requires
    no shuffle or second pass.
    """

    def assign_chunk_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_id, chunk_bytes = 0, 0
        for batch in batches:
            end_offsets = np.cumsum(
                pc.binary_length(batch["line"]).to_numpy() + 1, dtype=np.int64
            )
            chunk_ids = np.empty(len(end_offsets), np.int32)
            start = 0
            while start < len(end_offsets):
                start_offset = end_offsets[start - 1] if start else 0
                stop = int(
                    np.searchsorted(
                        end_offsets, start_offset + max_bytes - chunk_bytes, "right"
                    )
                )
                stop = max(stop, start if chunk_bytes else start + 1)
                chunk_ids[start:stop] = chunk_id
                if stop < len(end_offsets):
                    chunk_id, chunk_bytes = chunk_id + 1, 0
                else:
                    chunk_bytes += end_offsets[-1] - start_offset
                start = stop
            yield batch.append_column("chunk", pa.array(chunk_ids))

    lines = df.select(to_json(struct("*"), JSON_OPTIONS).alias("line"))
    chunked = lines.mapInArrow(assign_chunk_ids, "line string, chunk int")
    chunked.write.save(output_dir, "text", mode, partitionBy="chunk")
