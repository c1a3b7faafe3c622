"""Test the output files of the CSV and JSON Lines writers."""

import csv
import json
import math
import random

import pytest
from pyspark.sql.functions import col, lit, nullif, raise_error

from quayside.operators.ranking import sort_rows
from quayside.session import scoped_settings
from quayside.sinks import delimited, splice
from quayside.sinks.json_lines import write_json_lines
from quayside.sources.delimited import read_csv
from quayside.storage.formats import CsvDialect
from quayside.storage.location import Location
from tests.support import assert_rows, make_tree, table

EDGE_CASE_CELLS = [
    "a\rb",
    "a\r\nb",
    "\n",
    " x ",
    '"',
    '""',
    "\\",
    'a\\"b',
    "a,\\",
    "#x",
    "a\x00b",
    "\ufeffx",
    "\t",
    "한",
    None,
]


def read_csv_rows(file_path) -> list[list[str]]:
    with open(file_path, newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


@pytest.mark.parametrize("dialect", [CsvDialect(), CsvDialect(";", escape="\\")])
@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_values_and_column_names(
    spark, tmp_path, dialect, single_file
):
    rows = [(cell, cell) for cell in EDGE_CASE_CELLS]
    input_df = table(spark, rows, '`a,;"b` string, `Sum (k$)` string')
    delimited.write_csv(
        input_df, f"{tmp_path}/out", single_file=single_file, dialect=dialect
    )
    reloaded_df = read_csv(spark, f"{tmp_path}/out", dialect=dialect)
    assert reloaded_df.columns == input_df.columns
    assert_rows(reloaded_df, rows)


@pytest.mark.parametrize("single_file", [False, True])
def test_write_modes(spark, tmp_path, single_file):
    output_dir = tmp_path / "out"

    def write_and_count(num_rows, mode):
        delimited.write_csv(spark.range(num_rows), str(output_dir), mode, single_file)
        return read_csv(spark, str(output_dir)).count()

    assert [
        write_and_count(20, "append"),
        write_and_count(5, "append"),
        write_and_count(30, "overwrite"),
    ] == [20, 25, 30]
    assert (len(list(output_dir.glob("*.csv"))) == 1) == single_file
    with pytest.raises(Exception, match="already exists"):
        write_and_count(1, "errorifexists")


def test_publish_csv_preserves_sort_order_and_writes_one_header(spark, tmp_path):
    scores_df = spark.range(5000).select(
        nullif(col("id") * 7919 % 101, lit(0)).alias("score"), "id"
    )
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "50",
    }
    with scoped_settings(spark, small_files_conf):
        delimited.publish_csv(sort_rows(scores_df, "score"), f"{tmp_path}/scores.csv")
    header, *records = read_csv_rows(tmp_path / "scores.csv")
    scores = [int(score or -1) for score, _ in records]
    assert (
        header == ["score", "id"] and len(scores) == 5000 and scores == sorted(scores)
    )
    assert [path.name for path in tmp_path.iterdir()] == ["scores.csv"]


def test_publish_csv_replaces_file_only_on_success(spark, tmp_path):
    output_path = f"{tmp_path}/ids.csv"
    for num_rows in (0, 3):
        delimited.publish_csv(spark.range(num_rows), output_path)
        assert_rows(
            read_csv(spark, output_path, "id int"), [(n,) for n in range(num_rows)]
        )
    with pytest.raises(Exception, match="lost"):
        delimited.publish_csv(
            spark.range(1).select(raise_error("lost").cast("int").alias("id")),
            output_path,
        )
    assert read_csv_rows(output_path) == [["id"], ["0"], ["1"], ["2"]]
    assert [path.name for path in tmp_path.iterdir()] == ["ids.csv"]


def test_publish_csv_supports_single_writer_storage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Location, "is_mounted", lambda _: False)
    delimited.publish_csv(spark.range(20), f"{tmp_path}/ids.csv")
    assert read_csv_rows(tmp_path / "ids.csv") == [
        ["id"],
        *([str(n)] for n in range(20)),
    ]


def test_concat_sequentially_merges_parts_in_given_order(spark, tmp_path):
    root = make_tree(tmp_path, {"b": "first,", "a": "second"})
    splice.concat_sequentially(
        spark, [f"file:{root}/b", f"file:{root}/a"], f"file:{root}/whole.gz"
    )
    assert (tmp_path / "whole.gz").read_text() == "first,second"


def test_formatted_csv(spark, tmp_path):
    df = table(
        spark, [("", 1, 0.0625), (None, None, math.nan)], "s string, n int, x double"
    ).coalesce(1)
    delimited.write_formatted_csv(df, f"{tmp_path}/out", null_text="-", decimals=3)
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert read_csv_rows(part_file) == [
        ["s", "n", "x"],
        ["", "1", "0.062"],
        ["-", "-", "-"],
    ]


def test_json_lines_files_roll_over_at_max_bytes(spark, tmp_path):
    rng = random.Random(1)
    rows = [(n, "한" * rng.choice([0, 1, 5, 20, 20, 200])) for n in range(400)]
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        write_json_lines(
            table(spark, rows, "n int, s string").coalesce(1),
            f"{tmp_path}/out",
            max_bytes=500,
        )
    part_files = sorted(
        (tmp_path / "out").glob("*/part-*"),
        key=lambda file: int(file.parent.name.split("=")[1]),
    )
    contents = [file.read_bytes() for file in part_files]
    assert all(len(content) <= 500 or content.count(b"\n") == 1 for content in contents)
    assert all(
        len(content) + next_content.index(b"\n") + 1 > 500
        for content, next_content in zip(contents, contents[1:])
    )
    assert [
        tuple(json.loads(line).values()) for line in b"".join(contents).splitlines()
    ] == rows


@pytest.mark.parametrize("single_file", [True, False])
def test_overwrite_csv_round_trips_special_characters(spark, tmp_path, single_file):
    rng = random.Random(1)
    fragments = ["한", '"', '""', "\n", '"\n', ",", "1,x\n", " "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.choice([0, 2, 4, 60]))) or None)
        for n in range(60)
    ]
    for input_rows in (rows[:5], rows):
        df = table(spark, input_rows, "n int, text string").repartition(3)
        assert_rows(
            delimited.overwrite_csv(df, f"{tmp_path}/out", single_file), input_rows
        )
    assert (tmp_path / "out").is_file() == single_file
