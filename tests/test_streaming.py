"""Tests for streaming jobs with late data, duplicates, restarts and replayed batches."""

import gzip
import json
import os
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import struct

from quayside.functions.times import SECOND
from quayside.session import scoped_settings
from quayside.storage.location import Location
from quayside.storage.tables import KeyedTable, StoredTable
from quayside.streaming import archives, changes, logs, topics
from quayside.streaming.closing_windows import WindowedLogWordCounter
from quayside.streaming.following import LogFollower
from quayside.streaming.history import OFFSETS_PER_RUN, ChangeHistory
from quayside.streaming.live_ranking import LiveRanking
from quayside.streaming.polling import PolledTopic
from quayside.streaming.redeliveries import DedupStore
from quayside.streaming.runtime import StreamRun
from quayside.streaming.trackers import RedAlertTracker, SubmissionTracker
from quayside.streaming.word_counts import (
    WordCounts,
    table_to_word_counts,
    windowed_word_count,
    write_count_lines,
)
from tests.support import (
    arrow_table,
    assert_rows,
    at,
    evaluate,
    make_tree,
    physical_plan,
    table,
    tree_contents,
)

MESSAGE_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, "
    "msg_key string, msg_value string, ts timestamp_ntz"
)
LINE_SCHEMA = (
    "log_file string, line_no bigint, log_tag string, message string, "
    "ts timestamp_ntz, arrived_at timestamp_ntz"
)
METRIC_POINT_SCHEMA = (
    "metric_namespace string, metric_name string, "
    "dimensions array<struct<dim_name: string, dim_value: string>>, "
    "ts timestamp_ntz, metric_value double"
)
ENTRY_SCHEMA = "user_name string, product_name string, logged_at timestamp_ntz"
ROW_SCHEMA = "id bigint, title string"


class CrashingRun(StreamRun):
    """Forces a replay by failing after a batch is processed but before the checkpoint commit."""

    def start(self, stream, batch_handler, mode="append"):
        def process_then_crash(batch_df, batch_token):
            batch_handler(batch_df, batch_token)
            raise ConnectionError("crashed on purpose")

        return super().start(stream, process_then_crash, mode)


@pytest.fixture
def deliver(spark, tmp_path):
    """Feed batches to a job, restarting it for each batch and crashing it once on the last."""

    def run_batches(job, schema, *batches):
        source = tmp_path / "source"
        checkpoint = f"{tmp_path}/checkpoint"
        source.mkdir()
        for batch_no, batch in enumerate(batches, 1):
            pq.write_table(arrow_table(batch, schema), source / f"{batch_no}.parquet")
            if batch_no == len(batches):
                with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                    job(
                        topics.stream_table(spark, str(source)), CrashingRun(checkpoint)
                    )
            job(topics.stream_table(spark, str(source)), StreamRun(checkpoint))

    return run_batches


def message(
    offset, value, time="2024-01-10 12:00", topic="db.test.todo", partition=0, key=None
):
    return topic, partition, offset, key, value, at(time)


def change(offset, row_id, title, table_name="todo", database="test", **kwargs):
    row_images = (
        {"after": {"id": row_id, "title": title}}
        if title != "deleted"
        else {"before": {"id": row_id}, "after": None}
    )
    return message(
        offset,
        json.dumps({**row_images, "source": {"db": database, "table": table_name}}),
        **kwargs,
    )


def line(line_no, event_time, arrival_time, tag="log.web"):
    return (
        "host/app.log",
        line_no,
        tag,
        f"line {line_no}",
        at(f"2024-01-10 {event_time}"),
        at(f"2024-01-10 {arrival_time}"),
    )


def read_text_lines(directory):
    return sorted(
        line
        for file in directory.rglob("part-*.txt")
        for line in file.read_text().splitlines()
    )


def test_word_counts_include_late_messages_and_skip_duplicates(
    spark, tmp_path, deliver
):
    counts = WordCounts(spark, f"{tmp_path}/out")
    duplicate = message(1, "A a é_b", "2024-01-10 12:00:59.999")
    deliver(
        lambda stream, run: counts.follow(stream, run, topics.MESSAGE),
        MESSAGE_SCHEMA,
        [
            duplicate,
            duplicate,
            message(2, "a", "2024-01-10 12:01"),
            message(9, "newest", "2024-02-01"),
        ],
        [message(3, None)],
        [duplicate, message(4, "a"), message(0, "oldest", "2001-01-01")],
    )
    expected = [
        (at("2024-01-10 12:00"), "a", 3),
        (at("2024-01-10 12:00"), "_b", 1),
        (at("2024-01-10 12:01"), "a", 1),
        (at("2024-02-01"), "newest", 1),
        (at("2001-01-01"), "oldest", 1),
    ]
    assert_rows(counts.read(), expected)
    one_hour_df = counts.read(["2024-01-10T12-00-00"])
    # Partition pruning applies to both batches with words; the other batch wrote no directory.
    assert physical_plan(one_hour_df).count("PartitionFilters: [isnotnull(period") == 2
    assert_rows(one_hour_df, expected[:3])
    assert read_text_lines(tmp_path / "out/lines") == sorted(
        f"{word} count: {n}" for _, word, n in expected
    )


def test_watermarked_window_is_written_once_after_closing(spark, tmp_path, deliver):
    def job(stream, run):
        counts_df = windowed_word_count(stream, lateness="5 minutes")
        write_count_lines(counts_df, f"{tmp_path}/lines", run)

    times = ["12:00:10", "12:04:00", "12:00:20", "12:06:00"]
    deliver(
        job,
        MESSAGE_SCHEMA,
        *[[message(1, "soap", f"2024-01-10 {time}")] for time in times],
    )
    assert read_text_lines(tmp_path / "lines") == ["soap count: 2"]


def test_cdc_routes_changes_and_quarantines_malformed_messages(
    spark, tmp_path, deliver
):
    change_log = changes.ChangeLogStore(spark, f"{tmp_path}/out")
    # Synthetic example of a truncated CDC envelope.
    truncated = message(3, '{"source":{"db":"test"}')
    deliver(
        lambda stream, run: change_log.capture(stream, ROW_SCHEMA, ["test"], run),
        MESSAGE_SCHEMA,
        [change(1, 1, "a"), change(2, 1, "b", database="stage"), truncated],
        [
            change(1, 1, "a"),
            change(1, 2, "deleted", topic="a.b"),
            message(4, None),
            truncated,
        ],
    )
    assert_rows(
        change_log.changes().select("routed_topic", "before.id", "after.title"),
        [("todo", None, "a"), ("a.b", 2, None)],
    )
    assert_rows(
        change_log.unreadable().select("msg_offset", "msg_value", "problem"),
        [(3, truncated[4], "document is not a JSON object")],
    )


def test_only_three_part_topics_are_routed(spark):
    names = ["a.b.c", "a.b", "a.b.c.d", "a..c", "a.b.", "a.b.c\n"]
    assert evaluate(spark, topics.route_topic, names) == ["c", *names[1:5], "c\n"]


def test_upsert_ignores_stale_changes(spark, tmp_path, deliver):
    target = changes.UpsertTable(spark, f"{tmp_path}/out")
    deliver(
        lambda stream, run: target.follow(stream, ROW_SCHEMA, run),
        MESSAGE_SCHEMA,
        [change(5, 1, "new"), change(1, 2, "set"), change(7, 3, "first partition")],
        [
            change(4, 1, "old"),
            change(6, 1, "deleted"),
            change(2, 2, None),
            change(7, 3, "second", partition=1),
            change(8, "4", "text id"),
        ],
    )
    assert_rows(
        target.read().select("id", "title", "msg_offset"),
        [(1, "new", 5), (2, None, 2), (3, "second", 7)],
    )


def test_late_change_does_not_restore_deleted_row(spark, tmp_path, deliver):
    replica = changes.DatabaseReplica(spark, f"{tmp_path}/out")
    deliver(
        lambda stream, run: replica.follow(stream, ROW_SCHEMA, "test", run),
        MESSAGE_SCHEMA,
        [
            change(5, 1, "deleted"),
            change(6, 2, "deleted"),
            change(7, 1, "other table", "Memo 1"),
        ],
        [
            change(4, 1, "stale"),
            change(8, 2, "again"),
            change(9, 3, "elsewhere", database="stage"),
        ],
    )
    assert_rows(replica.read(), [("todo", 2, "again"), ("Memo 1", 1, "other table")])
    assert_rows(replica.read("Memo 1"), [("Memo 1", 1, "other table")])


def test_topic_archiving_and_compaction(spark, tmp_path, deliver):
    archive_path = f"{tmp_path}/archive"
    compacted_path = f"{tmp_path}/compacted"
    sent = [
        message(1, "", "2024-03-10 01:59:59.999999", key=""),
        message(2, None, "2024-03-10 02:00"),
        message(3, "{", "2024-03-01"),
    ]
    deliver(
        lambda stream, run: archives.archive_topic(stream, archive_path, run),
        MESSAGE_SCHEMA,
        sent[:2],
        sent,
    )
    archived_df = archives.read_archive(
        spark, archive_path, archives.ARCHIVED_MESSAGE_SCHEMA
    )
    assert_rows(
        archived_df.select(
            "topic", "partition_no", "msg_offset", "msg_key", "msg_value", "ts"
        ),
        sent,
    )
    files = list(
        (tmp_path / "archive").glob("topic=db.test.todo/archive_day=*/**/*.json.gz")
    )
    assert len(files) == 3
    assert all(
        f"archive_day={json.loads(gzip.decompress(f.read_bytes()))['ts'][:10]}"
        in f.parts
        for f in files
    )

    archives.compact_archive(spark, archive_path, compacted_path)
    other_partition = tmp_path / "compacted/topic=db.test.todo/archive_day=2024-03-10"
    before = tree_contents(other_partition)
    report_df = archives.compact_archive(
        spark, archive_path, compacted_path, days=[date(2024, 3, 1)]
    )
    assert_rows(
        report_df, [("db.test.todo", date(2024, 3, 1), 1, 1, 1, sent[2][5], sent[2][5])]
    )
    assert (
        before
        and tree_contents(other_partition) == before
        and spark.read.parquet(compacted_path).count() == 3
    )


def test_late_lines_are_archived_in_their_event_time_slice(spark, tmp_path, deliver):
    archive_path = f"{tmp_path}/archive"
    on_time = line(1, "00:00:59", "00:01:10")
    late = line(2, "00:00:00", "00:01:10.000001", tag="log")
    deliver(
        lambda stream, run: logs.archive_log_slices(stream, archive_path, run),
        LINE_SCHEMA,
        [on_time, line(3, "00:00:00", "00:00:00", tag="login.web")],
        [on_time, late],
    )
    archived_df = archives.read_archive(spark, archive_path, logs.ARCHIVED_LINE_SCHEMA)
    assert_rows(
        archived_df.select("line_no", "slice_start", "is_late"),
        [(1, at("2024-01-10"), False), (2, at("2024-01-10"), True)],
    )


def test_tag_patterns(spark):
    tags = ["log", "log.a", "log.a.b", "login", "Log.a", "a.log"]

    def filter_tags(pattern):
        results = evaluate(spark, lambda tag: logs.tag_matches(tag, pattern), tags)
        return [tag for tag, is_match in zip(tags, results) if is_match]

    assert [filter_tags("log.**"), filter_tags("log.*"), filter_tags("**.log")] == [
        tags[:3],
        ["log.a"],
        ["log", "a.log"],
    ]


def test_ingestion_is_exactly_once_after_failure_between_sinks(
    spark, tmp_path, monkeypatch
):
    sinks = [
        StoredTable(spark, f"{tmp_path}/a"),
        StoredTable(spark, f"{tmp_path}/b", file_format="json"),
    ]
    pq.write_table(
        arrow_table([line(1, "00:00", "00:01")] * 2, LINE_SCHEMA),
        tmp_path / "lines.parquet",
    )

    def ingest():
        logs.ingest_lines(
            topics.stream_table(spark, f"{tmp_path}/lines.parquet"),
            sinks,
            StreamRun(f"{tmp_path}/checkpoint"),
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks[1], "append", lambda *_: 1 / 0)
        ingest()
    assert [sink.read().count() for sink in sinks] == [1, 0]
    ingest()
    for sink in sinks:
        assert_rows(
            sink.read(), [("host/app.log", 1, "line 1", at("2024-01-10 00:01"))]
        )


def test_stream_continues_after_replayed_batch(spark, tmp_path, deliver):
    sink = StoredTable(spark, f"{tmp_path}/out")
    lines = [line(line_no, "00:00", "00:01") for line_no in range(3)]
    deliver(
        lambda stream, run: logs.ingest_lines(stream, [sink], run),
        LINE_SCHEMA,
        lines[:1],
        lines[:2],
    )
    pq.write_table(arrow_table(lines, LINE_SCHEMA), tmp_path / "source/later.parquet")
    logs.ingest_lines(
        topics.stream_table(spark, f"{tmp_path}/source"),
        [sink],
        StreamRun(f"{tmp_path}/checkpoint"),
    )
    assert_rows(sink.read().select("line_no"), [(0,), (1,), (2,)])


def test_tail_logs_resumes_from_checkpoint_with_interval_trigger(spark, tmp_path):
    root = make_tree(tmp_path / "my logs", {"a+b/앱 1%.log": "x\n\n x \nx"})
    sink = StoredTable(spark, f"{tmp_path}/out")
    checkpoint = f"{tmp_path}/checkpoint"
    logs.tail_logs(root, "log.demo", sink, StreamRun(checkpoint))
    make_tree(tmp_path / "my logs", {"2.log": "y\n"})
    os.utime(f"{root}/2.log", (0, 1_000_000_000))
    query = logs.tail_logs(
        root, "log.demo", sink, StreamRun(checkpoint, every="1 second")
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [("a+b/앱 1%.log", text) for text in ("x", "", " x ", "x")] + [
        ("2.log", "y")
    ]
    assert_rows(sink.read(), [(*row, "log.demo") for row in expected])


def test_polling_resumes_from_high_water_mark(spark, tmp_path, monkeypatch):
    rows = [
        ("a", at("2024-01-01 00:00:00.000001")),
        ("b", None),
        ("c", at("2024-01-01 00:00:00.000002")),
    ]
    rows += [rows[2], ("too late", rows[2][1])]
    counts = WordCounts(spark, f"{tmp_path}/counts")

    def run_pipeline(row_count):
        topic = PolledTopic(spark, f"{tmp_path}/topics", "todo", "db.")
        source_df = table(spark, rows[:row_count], "v string, changed timestamp_ntz")
        table_to_word_counts(
            source_df, "changed", topic, counts, f"{tmp_path}/checkpoint", struct("v")
        )
        return topic

    run_pipeline(0)
    run_pipeline(2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "move_to", lambda *_: 1 / 0)
        run_pipeline(4)
    run_pipeline(4)
    published_df = run_pipeline(5).read().drop("ts")
    assert_rows(
        published_df,
        [
            ("db.todo", 2, '{"v":"a"}'),
            ("db.todo", 3, '{"v":"c"}'),
            ("db.todo", 3, '{"v":"c"}'),
        ],
    )
    assert_rows(counts.read().drop("window_start"), [("v", 3), ("a", 1), ("c", 2)])


def test_polling_handles_zoned_timestamps_during_dst_overlap(spark, tmp_path):
    topic = PolledTopic(spark, str(tmp_path), "todo")
    source_df = spark.sql("SELECT TIMESTAMP '2023-11-05 06:30:00Z' AS changed")
    for _ in range(2):
        topic.poll(source_df, "changed")
    assert_rows(topic.read().select("poll_no", "ts"), [(1, at("2023-11-05 06:30"))])


def test_live_ranking_expires_old_entries(spark, tmp_path, deliver):
    ranking = LiveRanking(spark, f"{tmp_path}/out")

    def make_entry(user, product, time):
        return user, product, at(f"2024-01-10 {time}")

    deliver(
        ranking.follow,
        ENTRY_SCHEMA,
        [make_entry("gone", "soap", "13:00:09"), make_entry("kim", "soap", "13:00:10")],
        [make_entry("kim", "towel", "16:00:00"), make_entry(None, "soap", "20:00:00")],
        [make_entry("kim", "towel", "14:00:00"), make_entry("kim", "soap", "13:00:00")],
    )
    as_of = at("2024-01-10 16:00:10")
    assert_rows(
        ranking.read(), [("kim", 1, "towel", 2, as_of), ("kim", 2, "soap", 1, as_of)]
    )


def test_submissions_are_counted_by_event_time_week(spark, tmp_path, deliver):
    tracker = SubmissionTracker(spark, f"{tmp_path}/out")
    members_df = table(spark, [("a",), ("a",), ("b",)], "email string")
    boundary_message = message(1, "", "2024-01-05 01:00", key="a")
    deliver(
        lambda stream, run: tracker.follow(stream, members_df, run),
        MESSAGE_SCHEMA,
        [boundary_message, message(2, "", "2024-02-01")],
        [
            boundary_message,
            message(3, "", "2024-01-11", key="a"),
            message(4, "", "2024-01-05 00:59:59", key="B"),
        ],
    )
    this_week = at("2024-01-05 01:00")
    last_week = at("2023-12-29 01:00")
    assert_rows(
        tracker.read(),
        [
            (this_week, "a", "O", 2, True),
            (this_week, "b", "X", 0, True),
            (last_week, "a", "X", 0, True),
            (last_week, "b", "X", 0, True),
            (last_week, "B", "O", 1, False),
        ],
    )


def red(time, value=1.0, domain="d"):
    dimensions = [("DomainName", domain), ("ClientId", "c")]
    return "AWS/ES", "ClusterStatus.red", dimensions, at(f"2024-01-10 {time}"), value


def test_late_sample_merges_two_alerts(spark, tmp_path, deliver):
    tracker = RedAlertTracker(spark, f"{tmp_path}/out")
    deliver(
        tracker.follow,
        METRIC_POINT_SCHEMA,
        [red("13:00"), red("13:14:59"), red("13:20"), red("13:20")],
        [red("13:09"), red("13:15", 0.0)],
    )
    assert_rows(
        tracker.read(),
        [
            ("c", "d", at("2024-01-10 13:00"), at("2024-01-10 13:15"), 3),
            ("c", "d", at("2024-01-10 13:20"), at("2024-01-10 13:25"), 2),
        ],
    )


def test_converts_kafka_records_to_messages(spark):
    kafka_df = spark.sql(
        "SELECT 't' AS topic, 1 AS partition, 2L AS offset, CAST(NULL AS BINARY) AS key, "
        "X'61FF' AS value, TIMESTAMP '2024-03-10 02:30:00Z' AS timestamp"
    )
    assert_rows(
        topics.kafka_records_to_messages(kafka_df),
        [("t", 1, 2, None, "a\ufffd", at("2024-03-10 02:30"))],
    )


def test_dedup_state_never_expires_and_lookups_prune_by_day(spark, tmp_path):
    def deduplicate(batch_token, *messages):
        dedup_store = DedupStore(spark, str(tmp_path), topics.MESSAGE)
        return dedup_store.first_time(
            table(spark, messages, MESSAGE_SCHEMA), batch_token
        )

    old = message(1, "a", "2001-01-01")
    newer = message(2, "b")
    late = message(3, "c", "2001-01-01")
    assert_rows(deduplicate("one", old, old), [old])
    assert_rows(deduplicate("two", newer), [newer])
    for _ in range(2):
        deduped_df = deduplicate("three", old, late)
        assert_rows(deduped_df, [late])
    assert re.search(
        r"PartitionFilters: \[[^]]*day#\d+ = 2001-01-01", physical_plan(deduped_df)
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_dedup_shuffles_payloads_once(spark, tmp_path, broadcast_limit):
    dedup_store = DedupStore(spark, str(tmp_path), topics.MESSAGE)
    old, new = message(1, "a"), message(2, "b")
    dedup_store.first_time(table(spark, [old], MESSAGE_SCHEMA), "one")
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        deduped_df = dedup_store.first_time(
            table(spark, [old, new, new], MESSAGE_SCHEMA), "two"
        )
        key_shuffles = int(broadcast_limit == "-1")
        assert (
            physical_plan(deduped_df).count("Exchange hashpartitioning")
            == 1 + key_shuffles
        )
        assert_rows(deduped_df, [new])


@pytest.mark.parametrize(
    "job", ["alerts", "ranking", "words", "submissions", "history"]
)
def test_small_batch_does_not_rewrite_full_history(spark, tmp_path, job):
    out = tmp_path / "out"
    source = tmp_path / "source"
    ids = range(301)
    members_df = spark.range(300).selectExpr("string(id) AS email")
    run_job, schema, rows = {
        "alerts": (
            RedAlertTracker(spark, out).follow,
            METRIC_POINT_SCHEMA,
            [red("13:00", 1, str(n)) for n in ids],
        ),
        "ranking": (
            LiveRanking(spark, out).follow,
            ENTRY_SCHEMA,
            [(str(n), "soap", at("2024-01-10") + n * 10 * SECOND) for n in ids],
        ),
        "words": (
            WordCounts(spark, out).follow,
            MESSAGE_SCHEMA,
            [message(n, f"w{n}", f"2024-01-10 {n % 24:02}:00") for n in ids],
        ),
        "submissions": (
            lambda stream, run: SubmissionTracker(spark, out).follow(
                stream, members_df, run
            ),
            MESSAGE_SCHEMA,
            [message(n, "", key=str(n)) for n in ids],
        ),
        "history": (
            lambda stream, run: ChangeHistory(spark, out).follow(
                stream, ROW_SCHEMA, run
            ),
            MESSAGE_SCHEMA,
            [change(n, 1, "title") for n in ids],
        ),
    }[job]
    source.mkdir()
    for name, batch in {"long": rows[:-1], "small": rows[-1:]}.items():
        existing_files = set(out.rglob("part-*"))
        pq.write_table(arrow_table(batch, schema), source / f"{name}.parquet")
        run_job(
            topics.stream_table(spark, str(source)), StreamRun(f"{tmp_path}/checkpoint")
        )
    written_row_counts = [
        (
            file.read_text().count("\n")
            if file.suffix == ".txt"
            else pq.read_metadata(file).num_rows
        )
        for file in set(out.rglob("part-*")) - existing_files
    ]
    assert 0 < sum(written_row_counts) < 20


def test_tail_logs_raises_on_hidden_log_file(spark, tmp_path):
    root = make_tree(tmp_path / "logs", {"_x.log": "line\n", "_SUCCESS": ""})
    with pytest.raises(ValueError, match="_x.log"):
        logs.tail_logs(
            root, "log", StoredTable(spark, tmp_path / "out"), StreamRun(tmp_path / "c")
        )


@pytest.mark.parametrize("range_bytes", [1, 4, 1000])
def test_log_follower_resumes_growing_files_after_crash(
    spark, tmp_path, monkeypatch, range_bytes
):
    def write_and_ingest(contents):
        root = make_tree(tmp_path / "logs", contents)
        follower = LogFollower(spark, root, f"{tmp_path}/store", range_bytes)
        follower.catch_up("log.demo")
        return follower.read().drop("log_tag")

    full_log = "a\n\n비누 and more\r\nlast\n".encode()
    write_and_ingest({"_x.log": full_log[:4], "rotated.log": "before rotation\n"})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "append", lambda *_: 1 / 0)
        write_and_ingest({"_x.log": full_log[:-1]})
    write_and_ingest({"_x.log": full_log})
    assert_rows(
        write_and_ingest({"rotated.log": "new\n"}),
        [
            ("_x.log", 0, 1, "a"),
            ("_x.log", 2, 1, ""),
            ("_x.log", 3, 2, "비누 and more\r"),
            ("_x.log", 20, 3, "last"),
            ("rotated.log", 0, 1, "before rotation"),
            ("rotated.log", 0, 3, "new"),
        ],
    )


def test_late_lines_do_not_update_closed_window(spark, tmp_path, deliver):
    def make_soap_line(line_no, event_time, arrival_time):
        return (
            *line(line_no, event_time, arrival_time)[:3],
            "Soap",
            *line(line_no, event_time, arrival_time)[4:],
        )

    counter = WindowedLogWordCounter(spark, f"{tmp_path}/out")
    first_line = make_soap_line(1, "00:00:05", "00:01:10")
    deliver(
        counter.follow,
        LINE_SCHEMA,
        [first_line],
        [
            first_line,
            make_soap_line(2, "00:00:06", "00:01:10"),
            make_soap_line(3, "00:01:00", "00:01:10.000001"),
        ],
        [
            make_soap_line(4, "00:00:07", "00:01:11"),
            make_soap_line(5, "00:00:08", "00:00:09"),
        ],
    )
    assert read_text_lines(tmp_path / "out/lines") == ["soap count: 2"]
    assert_rows(counter.late_lines().select("line_no"), [(4,), (5,)])
    for _ in range(2):
        counter.finish()
    assert read_text_lines(tmp_path / "out/lines") == ["soap count: 1", "soap count: 2"]
    expected = [
        (at("2024-01-10 00:00"), "soap", 2, 2),
        (at("2024-01-10 00:01"), "soap", 1, 0),
    ]
    assert_rows(counter.accounts(), expected)


def test_change_history_orders_late_changes_by_offset(spark, tmp_path, deliver):
    history = ChangeHistory(spark, f"{tmp_path}/out")
    high_offset = 3 * OFFSETS_PER_RUN
    deliver(
        lambda stream, run: history.follow(stream, ROW_SCHEMA, run),
        MESSAGE_SCHEMA,
        [change(1, 1, "first"), change(high_offset, 1, "back"), change(2, 2, "other")],
        [
            change(5, 1, "late"),
            change(7, 1, "deleted"),
            change(1, 1, "first"),
            message(8, None),
        ],
    )
    assert_rows(
        history.read().select("title", "next_offset", "is_current"),
        [
            ("first", 5, False),
            ("late", 7, False),
            ("back", None, True),
            ("other", None, True),
        ],
    )
    assert_rows(history.as_of(5).select("title"), [("late",), ("other",)])
    assert_rows(history.as_of(7).select("title"), [("other",)])
