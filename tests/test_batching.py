"""Test that streaming results are unchanged when input arrives out of order across micro-batches."""

import random
import shutil

import pyarrow.parquet as pq
import pytest

from quayside.plans import monitoring, search, streams, teams
from quayside.sources.tables import table_path
from quayside.storage.tables import COMPACTION_FAN_IN
from quayside.streaming import topics
from quayside.streaming.runtime import StreamRun
from tests.support import assert_matches_sql, statement_of

# Enough batches to trigger table compaction during the run.
NUM_BATCHES = COMPACTION_FAN_IN + 1
QUERIES = [
    streams.windowed_word_count,
    streams.capture_changes,
    streams.upsert_stream,
    streams.replica_with_deletes,
    streams.change_history,
    streams.archive_topic,
    streams.archive_log_slices,
    streams.ingest_lines,
    search.trending_stream,
    teams.track_submissions,
    monitoring.metric_alerts,
]


@pytest.fixture(scope="module")
def scattered_tables(smallest_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("scattered")
    shutil.copyfile(
        table_path(smallest_tables, "team_members"), data_dir / "team_members.parquet"
    )
    for name in ("topic_messages", "log_lines", "search_log", "metric_points"):
        rows = pq.read_table(table_path(smallest_tables, name))
        shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
        (data_dir / f"{name}.parquet").mkdir()
        for batch_id in range(NUM_BATCHES):
            file = data_dir / f"{name}.parquet/{batch_id}.parquet"
            pq.write_table(rows.take(shuffled_indices[batch_id::NUM_BATCHES]), file)
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql_with_one_file_per_batch(
    spark, smallest_tables, scattered_tables, monkeypatch, query
):
    started_queries = []
    original_start = StreamRun.start
    monkeypatch.setattr(
        StreamRun,
        "start",
        lambda *a, **kw: started_queries.append(original_start(*a, **kw)),
    )
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_SLOT", 1)
    assert_matches_sql(
        query(spark, scattered_tables), statement_of(query), smallest_tables
    )
    assert started_queries[0].lastProgress["batchId"] == NUM_BATCHES - 1
