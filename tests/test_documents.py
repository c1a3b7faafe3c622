"""Tests for loading, exporting, copying and snapshotting collections.

All accounts, chats and malformed files are synthetic test data.
"""

import json
import math
import re

import pytest

from quayside.documents import export
from quayside.documents.collections import (
    CollectionFamily,
    copy_collection,
    count_documents,
    open_collection,
)
from quayside.documents.mapping import (
    ACCOUNTS_MAPPING,
    PRODUCTS_MAPPING,
    Field,
    Mapping,
    apply_mapping,
)
from quayside.documents.snapshots import SnapshotRepository
from quayside.errors import VerificationError
from quayside.storage.location import Location
from tests.support import assert_rows, at, physical_plan, table, collect_tuples

ENTRY_SCHEMA = (
    "doc_id string, index_name string, a string, b string, logged_at timestamp_ntz"
)
NOON = at("2024-01-01 12:00")


def bulk_payload(index_name, *pairs) -> str:
    actions = [
        json.dumps({"index": {"_index": index_name, "_id": doc_id}})
        for doc_id, _ in pairs
    ]
    return "".join(
        f"{action}\n{document}\n" for action, (_, document) in zip(actions, pairs)
    )


def test_price_accepts_numbers_and_digit_strings_in_int32_range(spark):
    valid = {
        "12.9": 12,
        "-3.7": -3,
        "1e2": 100,
        '"007"': 7,
        "2147483647.9": 2**31 - 1,
        "null": None,
    }
    invalid = [
        '"-1"',
        '"1.5"',
        '""',
        '" 1"',
        "true",
        "[1]",
        "2147483648",
        '"2147483648"',
        "1e400",
    ]
    df = table(
        spark,
        [(p, f'{{"Price":{p}}}') for p in [*valid, *invalid]],
        "given string, source_json string",
    )
    mapped_df = apply_mapping(df, PRODUCTS_MAPPING).select("given", "price", "problem")
    expected = [(raw, price, None) for raw, price in valid.items()]
    assert_rows(
        mapped_df,
        expected + [(raw, None, "Price is not a valid integer") for raw in invalid],
    )


def test_parses_and_validates_time_fields(spark):
    mapping = Mapping("log", [Field("@timestamp", "logged_at", "time")])
    df = table(
        spark,
        [
            (json.dumps({"@timestamp": t}),)
            for t in ("2024-03-10 02:30:00", "2024-03-10")
        ],
        "source_json string",
    )
    expected = [
        (at("2024-03-10 02:30"), None),
        (None, "@timestamp is not a valid time"),
    ]
    assert_rows(apply_mapping(df, mapping).select("logged_at", "problem"), expected)


def test_preserves_unmapped_fields(spark):
    source_json = (
        '{"Name":"n","Password":"made-up","x":1,"x":"two","gone":1,"gone":null,'
        '"y": {"b": [1, "é"], "a": 1.0}}'
    )
    ((extra_fields,),) = collect_tuples(
        apply_mapping(
            table(spark, [(source_json,)], "source_json string"), ACCOUNTS_MAPPING
        ).select("extra_fields")
    )
    assert dict(extra_fields) == {"x": '"two"', "y": '{"b":[1,"é"],"a":1.0}'}


def test_oversized_valid_json_reports_size_error(spark):
    texts = [
        '{"n":%s}' % ("9" * 1001),
        '{"%s":1}' % ("k" * 50_001),
        '{"n":1',
        '{"n":1}',
    ]
    mapped_df = apply_mapping(
        table(spark, [(text,) for text in texts], "source_json string"),
        ACCOUNTS_MAPPING,
    )
    reasons = ["document is too large"] * 2 + ["document is not a JSON object", None]
    assert [
        reason for (reason,) in collect_tuples(mapped_df.select("problem"))
    ] == reasons


def test_csv_export_and_json_dump_round_trip(spark, tmp_path):
    rows = [
        (
            "",
            "i",
            ' a,"b"\\\r\n',
            ["", None, "x", "x", '"'],
            at("1901-02-03 04:05:06.000007"),
            math.nan,
        ),
        ("doc_id", "", "index_name", [], at("2024-03-10 02:30"), -math.inf),
        ("c", "i", None, None, None, 0.1 + 0.2),
    ]
    films = table(
        spark,
        rows,
        "doc_id string, index_name string, plot string, "
        "cast array<string>, day timestamp_ntz, x double",
    )
    export.export_collection(films, f"{tmp_path}/csv")
    empty_as_null = [(doc_id, name or None, *rest) for doc_id, name, *rest in rows]
    assert_rows(
        export.read_export(spark, f"{tmp_path}/csv", films.schema), empty_as_null
    )
    export.dump_collections(films, f"{tmp_path}/json", max_bytes=100)
    assert_rows(export.read_dump(spark, f"{tmp_path}/json", films.schema), rows)


def test_copy_collection_is_idempotent_and_verified(spark, tmp_path, monkeypatch):
    source = table(spark, [("a", None), ("b", 2)], "doc_id string, n int")
    target = open_collection(spark, tmp_path)
    target.append(table(spark, [("a", 1), ("c", 3)], "doc_id string, n int"))
    assert_rows(
        copy_collection(source, target),
        [("a", None, "replaced"), ("b", 2, "added"), ("c", 3, "kept")],
    )
    assert_rows(
        copy_collection(source, target).drop("outcome"),
        [("a", None), ("b", 2), ("c", 3)],
    )

    monkeypatch.setattr(target, "append", lambda _: None)
    with pytest.raises(VerificationError):
        copy_collection(source.fillna(0), target)


def test_count_documents_includes_empty_collections(spark):
    family = table(spark, [("a",), ("b",)], "index_name string")
    counts = count_documents({"a": spark.range(2), "empty": spark.range(0)}, [family])
    assert_rows(counts, [("a", 3), ("b", 1), ("empty", 0)])


def test_persisted_alias_resolves_by_name_in_new_session(spark, tmp_path):
    writer = CollectionFamily(spark, tmp_path, id_column="key")
    documents = table(
        spark, [("1", "day_1"), ("2", "day_10")], "key string, index_name string"
    )
    for _ in range(2):
        writer.add_member("test_members", "day_1")
        writer.put(documents)
    writer.add_member("test_members", "day_2")

    session = spark.newSession()
    reader = CollectionFamily(session, tmp_path)
    assert_rows(reader.alias_sizes("test_members"), [("day_1", 1), ("day_2", 0)])
    reader.register_aliases()
    assert_rows(session.table("test_members"), [("1", "day_1")])


def test_snapshot_writes_one_file_per_changed_collection(spark, tmp_path):
    ids = spark.range(20_000, numPartitions=16)
    documents = ids.selectExpr("id", "string(id % 30) AS index_name")
    for name in ("first", "unchanged"):
        SnapshotRepository(spark, tmp_path).take(name, documents)
    assert len(list(tmp_path.glob("data/*/documents/*/*.parquet"))) == 30


def test_alias_includes_new_collections_and_prunes_partitions(spark, tmp_path):
    family = CollectionFamily(spark, tmp_path)
    family.add_alias("test_days", "day_")
    family.put(
        table(
            spark,
            [("1", "day_1"), ("2", "dayX1"), ("3", "Day_1"), ("4", "")],
            "doc_id string, index_name string",
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*StartsWith\(collection",
        physical_plan(spark.table("test_days")),
    )
    family.put(
        table(
            spark,
            [("new", "day_/한", "5")],
            "added string, index_name string, doc_id string",
        )
    )
    assert_rows(
        spark.table("test_days"), [("1", "day_1", None), ("5", "day_/한", "new")]
    )
    assert family.read().count() == 5


def test_snapshots_are_incremental_and_restorable(spark, tmp_path):
    initial_rows = [
        ("1", "same", "x", "y", NOON),
        ("2", "same", None, "", NOON),
        ("3", "Shifted", "x", None, NOON),
        ("4", "", None, None, NOON),
        ("5", "removed", "x", "y", NOON),
    ]
    updated_rows = [
        *initial_rows[1::-1],
        ("3", "Shifted", None, "x", NOON),
        ("4", "", "", None, NOON),
        ("6", "unasked", "x", "y", NOON),
    ]
    SnapshotRepository(spark, f"{tmp_path}/repository").take(
        "one", table(spark, initial_rows, ENTRY_SCHEMA)
    )
    repository = SnapshotRepository(spark, f"{tmp_path}/repository")
    repository.take(
        "two",
        table(spark, updated_rows, ENTRY_SCHEMA),
        ["same", "Shifted", "", "removed"],
    )

    listing_df = repository.listing().filter(
        "snapshot_name = 'two' AND state = 'SUCCESS' AND started_at <= ended_at"
    )
    assert_rows(
        listing_df.select("index_name", "doc_count", "is_written"),
        [("same", 2, False), ("Shifted", 1, True), ("", 1, True)],
    )
    assert len(list(tmp_path.rglob("collection=same"))) == 1

    def restore_and_read(name, collections=None):
        target = CollectionFamily(spark, f"{tmp_path}/{name}-{len(collections or ())}")
        repository.restore(name, target, collections)
        return target.read()

    assert_rows(restore_and_read("one"), initial_rows)
    assert_rows(restore_and_read("two"), updated_rows[:4])
    assert_rows(restore_and_read("two", ["same", "removed"]), initial_rows[:2])
    assert_rows(restore_and_read("two", ["removed"]), [])
    with pytest.raises(FileExistsError):
        repository.take("one", table(spark, initial_rows, ENTRY_SCHEMA))


def test_interrupted_snapshot_is_not_listed(spark, tmp_path, monkeypatch):
    repository = SnapshotRepository(spark, tmp_path)
    entries = table(spark, [("1", "c", "x", "y", NOON)], ENTRY_SCHEMA)

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "create", raise_connection_error)
        repository.take("one", entries)
    assert_rows(repository.listing(), [])
    repository.take("one", entries)
    assert_rows(
        repository.listing().select("snapshot_name", "is_written"), [("one", True)]
    )


def test_restore_verifies_document_counts(spark, tmp_path):
    repository = SnapshotRepository(spark, f"{tmp_path}/repository")
    repository.take("one", table(spark, [("1", "c", "x", "y", NOON)], ENTRY_SCHEMA))
    target = CollectionFamily(spark, f"{tmp_path}/target")
    target.put(table(spark, [("stray", "c", "x", "y", NOON)], ENTRY_SCHEMA))
    with pytest.raises(VerificationError, match="1 documents recorded, 2 restored"):
        repository.restore("one", target)


def test_policy_snapshots_each_collection_once(spark, tmp_path):
    entries_by_id = {
        "1": ("day-1", "01 12:00"),
        "2": ("day-1", "02 12:00"),
        "3": ("day-2", "01 12:01"),
        "4": ("other", "01 00:00"),
    }
    entries = table(
        spark,
        [
            (doc_id, name, "x", "y", at(f"2024-01-{t}"))
            for doc_id, (name, t) in entries_by_id.items()
        ],
        ENTRY_SCHEMA,
    )
    run_times = [
        at("2024-01-01"),
        at("2024-01-02 12:00"),
        at("2024-01-02 12:00"),
        at("2024-01-09"),
    ]
    for now in run_times:
        SnapshotRepository(spark, tmp_path).take_due(entries, "logged_at", "day-", now)
    assert_rows(
        SnapshotRepository(spark, tmp_path).taken_by_policy(),
        [
            ("day-1", NOON, run_times[1], 1),
            ("day-2", at("2024-01-01 12:01"), run_times[3], 1),
        ],
    )
    assert len(SnapshotRepository(spark, tmp_path).snapshots()) == 2
