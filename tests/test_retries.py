"""Test that writers neither lose nor duplicate rows when every task fails once partway through."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from quayside.operators.ranking import sort_rows
from quayside.sinks.delimited import publish_csv
from quayside.sinks.json_lines import write_json_lines
from quayside.storage.tables import KeyedTable
from quayside.transfer.trees import write_tree
from tests.support import assert_rows, tree_contents

NUM_ROWS = 60_000
ALL_IDS = [(row_id,) for row_id in range(NUM_ROWS)]


@pytest.fixture
def flaky_ids(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")

    return spark.range(NUM_ROWS, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_publish_csv_is_retry_safe(flaky_ids, tmp_path):
    publish_csv(sort_rows(flaky_ids, "id"), f"{tmp_path}/ids.csv")
    assert (tmp_path / "ids.csv").read_text().split() == [
        "id",
        *map(str, range(NUM_ROWS)),
    ]


def test_write_json_lines_is_retry_safe(spark, flaky_ids, tmp_path):
    write_json_lines(flaky_ids, f"{tmp_path}/dump", max_bytes=50_000)
    assert_rows(spark.read.json(f"{tmp_path}/dump").select("id"), ALL_IDS)


def test_keyed_table_append_is_retry_safe(spark, flaky_ids, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, ["id"], partition_by=["is_low"])
    keyed_table.append(flaky_ids.withColumn("is_low", col("id") < 100))
    assert_rows(keyed_table.read().select("id"), ALL_IDS)


def test_write_tree_is_retry_safe_for_whole_files_and_byte_ranges(spark, tmp_path):
    def write_partition(rows, writer):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        for row_id in (row["id"] for row in rows):
            with writer.file_range("shared", row_id) as range_output, writer.new_file(
                str(row_id)
            ) as file_output:
                for output in (range_output, file_output):
                    output.write(b"?" if is_first_attempt else b"%d" % row_id)
                if is_first_attempt:
                    raise ConnectionError("lost on purpose")

    write_tree(spark.range(2, numPartitions=2), f"{tmp_path}/tree", write_partition)
    assert tree_contents(tmp_path) == {
        "tree/0": b"0",
        "tree/1": b"1",
        "tree/shared": b"01",
    }
