"""Status tables updated from a stream: weekly submissions and red-status alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, session_window
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import SECOND, floor_time
from quayside.reports import rosters
from quayside.reports.metrics import PERIOD, SEARCH_DOMAINS, STATUS_METRICS
from quayside.session import cached
from quayside.storage.tables import KeyedTable, AggregateTable
from quayside.streaming.runtime import StreamRun
from quayside.streaming.topics import MESSAGE, MESSAGE_ID


class SubmissionTracker:
    """Track weekly report submissions. The message key is the submitter's email address."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AggregateTable(spark, path, rosters.tally_submissions)

    def follow(
        self, messages: DataFrame, members: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Count each submission once in the week of its ``ts``, no matter how late it arrives.

        The first batch for a week also writes a placeholder for each member who lacks one.
        """
        submissions = messages.dropna(subset="msg_key").select(
            *MESSAGE_ID,
            "ts",
            rosters.week_start("ts").alias("week_start"),
            col("msg_key").alias("email"),
        )
        seen_weeks: set[str] = set()

        def write_batch(batch: DataFrame, token: str) -> None:
            if self._table.commits.has(token):
                return
            with cached(batch):
                events, new_weeks = (
                    rosters.build_submission_events(batch),
                    rosters.collect_week_starts(batch) - seen_weeks,
                )
                if new_weeks:
                    events = events.union(self._missing_blanks(members, new_weeks))
                self._table.append(events, token)
            seen_weeks.update(new_weeks)

        self._table.create(
            "week_start timestamp_ntz, email string, submission_count bigint, is_member boolean"
        )
        return run.start_distinct(submissions, write_batch, MESSAGE)

    def read(self) -> DataFrame:
        """Return weekly statuses as ``week_start, email, status, submission_count, is_member``."""
        return rosters.with_status(self._table.read())

    def _missing_blanks(self, members: DataFrame, weeks: set[str]) -> DataFrame:
        placeholders = rosters.build_placeholder_events(members, weeks)
        if not self._table.exists():
            return placeholders
        in_weeks = col("week_start").isin(
            [lit(week).cast("timestamp_ntz") for week in weeks]
        )
        existing_events = self._table.unreduced().filter(in_weeks & col("is_member"))
        return placeholders.join(existing_events, ["week_start", "email"], "left_anti")


class RedAlertTracker:
    """Track one alert per run of consecutive periods in which a search domain reported red.

    Each batch adds its samples to stored per-period counts, and alerts are recomputed only for
    the affected domains. The stream is stateless and accepts arbitrarily late samples.
    """

    def __init__(self, spark: SparkSession, path: str, period: timedelta = PERIOD):
        self._period = period
        self._counts = AggregateTable(spark, f"{path}/periods", _sum_sample_counts)
        self._alerts = KeyedTable(spark, f"{path}/alerts", SEARCH_DOMAINS.keys)

    def follow(self, points: DataFrame, run: StreamRun) -> StreamingQuery:
        red = SEARCH_DOMAINS.samples(points, [STATUS_METRICS["red"]]).filter(
            "metric_value >= 1"
        )
        samples = red.select(
            *SEARCH_DOMAINS.keys,
            floor_time("ts", self._period).alias("period_start"),
            lit(1).alias("red_samples"),
        )
        self._alerts.create(self._runs(samples).schema)
        return run.start(samples, self._add_batch)

    def read(self) -> DataFrame:
        """Return each alert's domain keys, ``alert_start``, ``alert_end`` and ``red_samples``."""
        return self._alerts.read()

    def _add_batch(self, batch: DataFrame, token: str) -> None:
        self._counts.append(batch, token)
        domains = batch.select(SEARCH_DOMAINS.keys).distinct()
        affected_counts = self._counts.unreduced().join(
            domains, SEARCH_DOMAINS.keys, "left_semi"
        )
        self._alerts.append(self._runs(affected_counts), token)

    def _runs(self, counts: DataFrame) -> DataFrame:
        """Merge consecutive periods into alerts using a session window with a one-period gap."""
        session = session_window("period_start", f"{self._period // SECOND} seconds")
        return (
            counts.groupBy(*SEARCH_DOMAINS.keys, session)
            .agg(F.sum("red_samples").alias("red_samples"))
            .select(
                *SEARCH_DOMAINS.keys,
                col("session_window.start").alias("alert_start"),
                col("session_window.end").alias("alert_end"),
                "red_samples",
            )
        )


def _sum_sample_counts(counts: DataFrame) -> DataFrame:
    total = F.sum("red_samples").alias("red_samples")
    return counts.groupBy(*SEARCH_DOMAINS.keys, "period_start").agg(total)
