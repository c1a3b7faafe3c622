"""Generate a copy of the standard tables with edge-case values injected into many cells.

The injected values and the file corruption are synthetic. Key columns are unchanged, required
columns get no nulls, and duplicate rows remain duplicates.
"""

import math
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NaN",
    "null",
    "007",
    "-0",
    "a/b",
    "a.b.c",
    "%_*",
    "=",
    "'",
    '"',
    "\\",
    '\\"',
    "#",
    ",",
]
EDGE_CASE_STRINGS += [
    "\t",
    "\r",
    "\n",
    "x\r\ny",
    "\x01",
    "\x0b7\x0c",
    "\N{NO-BREAK SPACE}7",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]
EDGE_CASE_STRINGS += ["rank_list-", "log.", "ku bel ku", "9" * 25, "x" * 150]
EDGE_CASE_VALUES = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.float64(): [math.nan, math.inf, -math.inf, 0.125, 2.675, -0.001],
    pa.int32(): [0, -1, 2**31 - 1, -(2**31)],
    pa.timestamp("us"): [
        at("1969-12-31 23:59:58.5"),
        at("2023-03-12 02:30"),
        at("2023-11-05 01:30:00.999999"),
    ],
}
# Table name -> (key columns to leave unchanged, non-nullable columns).
PROTECTED_COLUMNS = {
    "topic_messages": ("topic partition_no msg_offset", "ts"),
    "log_lines": ("log_file line_no", "log_tag message ts arrived_at"),
    "shopper_rows": ("row_no", "feed"),
    "products": ("doc_id", ""),
    "movies": ("doc_id", ""),
    "search_requests": ("request_id", "requested_at"),
    "search_log": ("request_id", "index_name logged_at"),
    "cloud_resources": ("resource_id", "resource_kind region_name"),
    "metric_points": ("", "metric_namespace metric_name ts"),
    "team_members": ("email team", "is_exempt"),
    "events": ("event_id", ""),
}


def write_edge_case_tables(
    source_dir: Path, target_dir: Path, rate: float = 0.12, seed: int = 0
) -> None:
    for file in source_dir.glob("*.parquet"):
        if file.stem == "stored_files":
            pq.write_table(
                _corrupt_files(pq.read_table(file), seed), target_dir / file.name
            )
            continue
        if file.stem not in PROTECTED_COLUMNS:
            shutil.copyfile(file, target_dir / file.name)
            continue
        source_table = pq.read_table(file)
        key_columns, required_columns = map(str.split, PROTECTED_COLUMNS[file.stem])
        rows = source_table.to_pylist()
        for row in rows:
            rng = random.Random(f"{seed} {row}")
            for field in source_table.schema:
                if field.name not in key_columns:
                    nullable = field.name not in required_columns
                    row[field.name] = _inject_edge_cases(
                        row[field.name], field.type, nullable, rng, rate
                    )
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema), target_dir / file.name
        )


def _corrupt_files(files: pa.Table, seed: int) -> pa.Table:
    """Truncate, repeat, empty or alter the newlines in the content of about half the UTF-8 files."""
    rng, rows = random.Random(seed), files.to_pylist()
    for row in rows:
        text = row["file_bytes"].decode("utf-8", "replace")
        if (
            text.encode() != row["file_bytes"]
            or row["text_encoding"]
            or rng.random() < 0.5
        ):
            continue
        variants = [
            text * 2,
            text.replace("\r", "").replace("\n", "\r\n\n"),
            f"\n{text}\n\n",
            "",
        ]
        # Don't truncate dialect files: an unterminated quote is undefined in the backslash dialect.
        if "/dialect/" not in row["file_path"]:
            variants.append(text[: rng.randint(0, len(text))].rstrip("\r"))
        row["file_bytes"] = rng.choice(variants).encode()
    return pa.Table.from_pylist(rows, files.schema)


def _inject_edge_cases(
    value, data_type: pa.DataType, nullable: bool, rng: random.Random, rate: float
):
    if rng.random() < rate:
        if nullable and rng.random() < 0.25:
            return None
        if data_type in EDGE_CASE_VALUES:
            return rng.choice(EDGE_CASE_VALUES[data_type])
    if isinstance(value, list):
        return [
            _inject_edge_cases(item, data_type.value_type, True, rng, rate / 2)
            for item in value
        ]
    if isinstance(value, dict):
        return {
            field.name: _inject_edge_cases(
                value[field.name], field.type, True, rng, rate
            )
            for field in data_type
        }
    return value
