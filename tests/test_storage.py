"""Test atomic writes, idempotent replays and snapshot isolation for stored tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from quayside.errors import ConcurrentWriteError
from quayside.session import (
    SHARED_FOLDER_SETTING,
    IterationMaterializer,
    materialize,
    scoped_settings,
    get_shared_dir,
)
from quayside.storage.commits import CommitLog
from quayside.storage.location import Location
from quayside.storage.tables import (
    COMPACTION_FAN_IN,
    KeyedTable,
    AggregateTable,
    StoredTable,
)
from quayside.storage.task_files import resolve_filesystem, safe_join_path
from tests.support import assert_rows, at, table


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path)
    stored_table.append(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        stored_table.replace(
            spark.range(100).select(
                when(col("id") < 99, 7).otherwise(raise_error("lost"))
            )
        )
    assert_rows(stored_table.read(), [(0,), (1,)])


def test_append_with_same_token_is_idempotent_across_restarts(spark, tmp_path):
    for _ in range(2):
        StoredTable(spark, tmp_path).append(spark.range(2), token="batch-0")
    assert_rows(StoredTable(spark, tmp_path).read(), [(0,), (1,)])


def test_readers_have_snapshot_isolation(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path)
    stored_table.append(spark.range(2))
    snapshot_df = stored_table.read()
    stored_table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert_rows(snapshot_df, [(0,), (1,)])
    assert_rows(stored_table.read(), [(10,), (11,)])
    with stored_table.commits.publishing() as uncommitted_dir:
        Location(spark, f"{uncommitted_dir}/data").create()
        marker, data_dir = map(Path, stored_table.commits.superseded())
    assert marker.name == data_dir.name and all(
        data_dir.name in file for file in snapshot_df.inputFiles()
    )


def test_read_requires_table_to_be_created_or_written(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path, partition_by=["day"])
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.create("n int, day string")
    stored_table.append(stored_table.read())
    assert stored_table.read().dtypes == [("n", "int"), ("day", "string")]
    assert_rows(stored_table.read(), [])


def test_keyed_table_preserves_upserts_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, ["k"])
    expected = {}
    for version in range(2 * COMPACTION_FAN_IN + 2):
        batch = {
            (version * step) % 11: version if step > 1 else None for step in (1, 3, 4)
        }
        expected.update(batch)
        keyed_table.append(table(spark, batch.items(), "k int, v int"))
    assert_rows(keyed_table.read(), expected.items())
    assert len(keyed_table.commits.live()) == 4


def test_aggregate_table_preserves_sums_across_compactions(spark, tmp_path):
    aggregate_table = AggregateTable(
        spark, tmp_path, lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
    )
    for version in range(COMPACTION_FAN_IN + 1):
        aggregate_table.append(
            table(
                spark,
                [("all", 1), ("all", 1), (f"k{version % 2}", 1)],
                "k string, n bigint",
            )
        )
    assert_rows(aggregate_table.read(), [("all", 18), ("k0", 5), ("k1", 4)])


def test_json_tables_preserve_microseconds_and_empty_strings(spark, tmp_path):
    rows = [
        ("", at("1969-12-31 23:59:59.000001")),
        (None, None),
        ('"\\\n한', at("2024-03-10 02:30")),
    ]
    stored_table = StoredTable(spark, tmp_path, file_format="json")
    stored_table.append(table(spark, rows, "s string, t timestamp_ntz"))
    assert_rows(stored_table.read(), rows)


def test_writer_cleans_up_only_its_own_commits(spark, tmp_path):
    def publish(commit_log):
        with commit_log.publishing(replace_from=1) as data_dir:
            Location(spark, f"{data_dir}/data").create("x")
        return Path(data_dir)

    previous_run_dir = publish(CommitLog(spark, tmp_path))
    commit_log = CommitLog(spark, tmp_path, grace_seconds=0)
    data_dirs = [publish(commit_log) for _ in range(3)]
    assert previous_run_dir.exists()
    assert [data_dir.exists() for data_dir in data_dirs] == [False, True, True]


def test_second_concurrent_commit_fails(spark, tmp_path):
    slow_writer = CommitLog(spark, tmp_path)
    fast_writer = CommitLog(spark, tmp_path)
    with pytest.raises(ConcurrentWriteError), slow_writer.publishing(
        "slow"
    ), fast_writer.publishing("fast"):
        pass
    assert (
        slow_writer.has("slow"),
        slow_writer.has("fast"),
        len(slow_writer.live()),
    ) == (False, True, 1)


def test_claimed_version_stays_reserved_even_if_never_committed(spark, tmp_path):
    commit_log = CommitLog(spark, tmp_path)
    with pytest.raises(ConcurrentWriteError), commit_log.publishing():
        assert Location(spark, f"{tmp_path}/claims/1").claim()
    with commit_log.publishing():
        pass
    assert commit_log.latest_version() == 2


def test_partitioned_write_creates_one_file_per_small_partition(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path, partition_by=["folder"])
    stored_table.append(
        spark.range(20_000, numPartitions=16).withColumn("folder", col("id") % 30)
    )
    assert len(stored_table.read().inputFiles()) == 30


def test_materializer_retains_only_latest_iteration(spark):
    materializer = IterationMaterializer("test")
    first_df = materializer.store(spark.range(3))
    second_df = materializer.store(first_df.filter("id > 0"))
    assert_rows(second_df, [(1,), (2,)])
    assert not any(Location(spark, file).exists() for file in first_df.inputFiles())


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = str(Location(spark, get_shared_dir(spark)))
    files = [
        str(Location(spark, file)) for file in materialize(spark.range(3)).inputFiles()
    ]
    assert files and all(file.startswith(shared_dir) for file in files)


def test_shared_dir_is_required_outside_local_mode():
    def make_fake_session(master, conf):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            make_fake_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:/work/"})
        )
        == "hdfs:/work"
    )
    assert get_shared_dir(make_fake_session("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_dir(make_fake_session("yarn", {}))


def test_scoped_settings_are_restored_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with scoped_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert spark.conf.get(configured_key) == "3"
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_task_paths_resolve_file_uris_and_reject_traversal():
    assert (
        resolve_filesystem("file:/data/a b%20/")[1]
        == resolve_filesystem("file:///data/a b%20")[1]
        == "/data/a b%20"
    )
    for unsafe_path in ("../x", "a/../../x", "/x", ""):
        with pytest.raises(ValueError):
            safe_join_path("/root", unsafe_path)
