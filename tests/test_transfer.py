"""Tests for listing and copying directory trees on a real filesystem."""

import os
import random

import pytest

from quayside.errors import VerificationError
from quayside.storage.location import Location
from quayside.transfer import copying, manifests, trees
from tests.support import (
    assert_rows,
    at,
    file_table,
    make_tree,
    tree_contents,
    collect_tuples,
)

TREE = {
    "top.txt": b"top",
    "_DONE": b"",
    "a/.hidden.crc": b"\x00\xff",
    "a/data.gz": b"not really gzip",
    "a/메모 1%20+[x]*.txt": b"memo",
    "b/c/d/job.pyc": b"compiled",
    "b/c/d/job.PYC": b"upper",
    "b/job.pyc.bak": b"backup",
    "b/time=12:30/log": b"colon",
}


@pytest.mark.parametrize("entries_per_task", [1, trees.ENTRIES_PER_TASK])
def test_listing_finds_every_file(spark, tmp_path, entries_per_task):
    root = make_tree(tmp_path / "my tree", TREE)
    (tmp_path / "my tree/empty").mkdir()
    for path in TREE:
        os.utime(f"{root}/{path}", (0, 1710037800))
    files_df = trees.list_files(spark, root + "/", entries_per_task)
    assert_rows(
        files_df,
        [
            (path, len(content), at("2024-03-10 02:30"))
            for path, content in TREE.items()
        ],
    )


def test_empty_root_has_no_files_and_missing_root_raises(spark, tmp_path):
    assert_rows(manifests.count_files(trees.list_files(spark, tmp_path)), [("*", 0)])
    assert_rows(trees.read_files(spark, tmp_path), [])
    with pytest.raises(FileNotFoundError):
        copying.copy_files(spark, f"{tmp_path}/misspelt", f"{tmp_path}/target")


def test_file_table_round_trip(spark, tmp_path):
    trees.write_files(file_table(spark, TREE), f"{tmp_path}/tree")
    assert tree_contents(tmp_path) == {
        f"tree/{path}": content for path, content in TREE.items()
    }
    assert_rows(
        trees.read_files(spark, f"{tmp_path}/tree").drop("modified_at"), TREE.items()
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain relative path"):
        trees.write_files(file_table(spark, {"../outside": "x"}), f"{tmp_path}/tree")
    assert tree_contents(tmp_path) == {}


def test_failed_write_leaves_no_partial_file(spark, tmp_path):
    root = make_tree(tmp_path / "tree", {"f": "old"})

    def fail_during_write(_, writer):
        with writer.new_file("f") as output:
            output.write(b"half")
            raise OSError("lost")

    with pytest.raises(Exception, match="lost"):
        trees.write_tree(spark.range(1, numPartitions=1), root, fail_during_write)
    assert tree_contents(tmp_path) == {"tree/f": b"old"}


def test_exclude_pattern_is_case_sensitive(spark, tmp_path):
    copying.copy_files(
        spark,
        make_tree(tmp_path / "source", TREE),
        f"{tmp_path}/target",
        exclude="*.pyc",
    )
    assert tree_contents(tmp_path / "target") == {
        path: TREE[path] for path in TREE.keys() - {"b/c/d/job.pyc"}
    }


@pytest.mark.parametrize(
    "is_mounted", [True, False], ids=["in ranges", "one writer per file"]
)
def test_large_files_are_copied_intact(spark, tmp_path, monkeypatch, is_mounted):
    monkeypatch.setattr(Location, "is_mounted", lambda _: is_mounted)
    monkeypatch.setattr(copying, "RANGE_BYTES", 100)
    rng = random.Random(2)
    contents = {
        f"a b/_{size}": rng.randbytes(size) for size in (0, 99, 100, 101, 200, 5_003)
    }
    make_tree(tmp_path / "stores/target", {"a b/_101": b"longer before" * 50})
    copying.copy_files(
        spark, make_tree(tmp_path / "source", contents), f"{tmp_path}/stores/target"
    )
    expected = {f"target/{path}": content for path, content in contents.items()}
    assert tree_contents(tmp_path / "stores") == expected


def test_incremental_copy_compares_sizes_and_is_idempotent(spark, tmp_path):
    source = make_tree(tmp_path / "source", {"new": "1", "grown": "22", "edited": "ab"})
    target = make_tree(tmp_path / "target", {"grown": "2", "edited": "xy", "old": "0"})
    outcomes = dict(collect_tuples(copying.copy_files(spark, source, target)))
    assert outcomes == {
        "new": "copied",
        "grown": "replaced",
        "edited": "skipped",
        "old": "extra",
    }
    assert tree_contents(target) == {
        "new": b"1",
        "grown": b"22",
        "edited": b"xy",
        "old": b"0",
    }
    assert {
        outcome
        for _, outcome in collect_tuples(copying.copy_files(spark, source, target))
    } == {
        "skipped",
        "extra",
    }

    mismatches_df = copying.verify_copy(spark, source, target).filter(
        "verdict != 'same'"
    )
    assert_rows(
        mismatches_df, [("edited", "content_differs", 2, 2), ("old", "extra", None, 1)]
    )
    copying.copy_files(spark, source, target, update=False)
    assert tree_contents(target)["edited"] == b"ab"


def test_migration_resumes_after_interruption(spark, tmp_path):
    stages = {
        "source": make_tree(tmp_path / "source", TREE),
        "staging": make_tree(tmp_path / "staging", {"top.txt": TREE["top.txt"]}),
        "target": f"{tmp_path}/target",
    }
    expected_stats = [("", 2, 3), ("a", 3, 21), ("b", 4, 24)]
    assert_rows(
        copying.migrate_files(spark, stages),
        [(name, *row) for name in stages for row in expected_stats],
    )
    assert tree_contents(stages["target"]) == TREE


def test_migration_fails_when_stage_is_missing_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(copying, "write_tree", lambda *_: None)
    with pytest.raises(VerificationError, match="in staging: missing"):
        copying.migrate_files(
            spark,
            {
                "source": make_tree(tmp_path / "source", TREE),
                "staging": f"{tmp_path}/staging",
            },
        )
