"""Queries for weekly report tracking and related chat messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions import text
from quayside.operators.filters import term_filter
from quayside.operators.ranking import sample_one_per_group
from quayside.reports import rosters, weather
from quayside.session import enable_json, new_work_dir
from quayside.sources import catalog
from quayside.sources.tables import FileSet, read_table, table_path
from quayside.streaming.runtime import StreamRun
from quayside.streaming.topics import MESSAGE_ID, read_topic
from quayside.streaming.trackers import SubmissionTracker

REPORT_TOPIC = "weekly_report"
# Wednesday at 17:00 in UTC+9.
DIGEST_TIME = datetime(2024, 1, 10, 8)
PICK_SEED = 42


def pending_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each team's Wednesday digest of members who have not submitted a report."""
    return rosters.build_pending_digest(
        _read_members(spark, data_dir), _read_submissions(spark, data_dir), DIGEST_TIME
    )


def pending_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pending member in the digest, for individual reminders."""
    return rosters.find_pending_members(
        _read_members(spark, data_dir), _read_submissions(spark, data_dir), DIGEST_TIME
    )


def submission_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's weekly submission status in one batch, e.g. for a backfill."""
    submissions = _read_submissions(spark, data_dir).distinct()
    return rosters.compute_submission_status(
        _read_members(spark, data_dir), submissions
    )


def track_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's weekly status from the submission stream."""
    work_dir = new_work_dir(spark, "submissions")
    tracker = SubmissionTracker(spark, f"{work_dir}/status")
    reports = read_topic(spark, table_path(data_dir, "topic_messages"), REPORT_TOPIC)
    tracker.follow(
        reports, _read_members(spark, data_dir), StreamRun(f"{work_dir}/checkpoint")
    )
    return tracker.read()


def new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members who are not yet on their team's saved roster."""
    enable_json(spark)
    files = read_table(spark, data_dir, "stored_files")
    report_path = new_work_dir(spark, "unreadable-rosters")
    return rosters.find_new_members(
        _read_members(spark, data_dir), files, "live/rosters", report_path
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register team members in the catalog as ``roster_members`` and scan the table by name."""
    member_files = FileSet(table_path(data_dir, "team_members"), "parquet")
    catalog.register_table(spark, "roster_members", member_files)
    return catalog.scan_table(spark, "roster_members")


def union_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-exempt members of all teams with their display names."""
    return rosters.union_rosters(_read_members(spark, data_dir))


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a display name for every submitter's email, including non-members."""
    submitters = _read_submissions(spark, data_dir).select("email").distinct()
    return rosters.add_display_names(submitters, _read_members(spark, data_dir))


def name_from_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each member's full name from their email address, family name first."""
    return _read_members(spark, data_dir).select(
        "team", "email", text.name_from_email("email").alias("full_name")
    )


def reminder_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one non-exempt member per team to address in the reminder, using a fixed seed."""
    return sample_one_per_group(
        rosters.filter_non_exempt_members(_read_members(spark, data_dir)),
        "email",
        PICK_SEED,
        by=["team"],
    )


def weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the advice and chat payload for each weather response."""
    enable_json(spark)
    responses = _read_topic_batch(spark, data_dir, "weather").select(
        "partition_no", "msg_offset", "msg_value"
    )
    return weather.build_weather_messages(responses.distinct())


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_members")


def _read_topic_batch(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return term_filter(read_table(spark, data_dir, "topic_messages"), "topic", topic)


def _read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = _read_topic_batch(spark, data_dir, REPORT_TOPIC).dropna(subset="msg_key")
    return reports.select(*MESSAGE_ID, col("msg_key").alias("email"), "ts")
