"""Weekly report rosters. Member rows have the columns ``email, team, contact_name, is_exempt``."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    format_string,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from quayside.functions.columns import ColumnOrName
from quayside.functions.text import empty_to_null, name_from_email
from quayside.functions.times import floor_time, utc_literal
from quayside.sinks.reports import save_report
from quayside.sources.files import under
from quayside.sources.json_files import non_object_files, read_keyed_json

WEEK = timedelta(days=7)
# Reporting weeks start on Fridays at 10:00 UTC+9. The origin is one such boundary, in UTC.
WEEK_ORIGIN = datetime(1970, 1, 2, 1)
SUBMITTED, PENDING = "O", "X"
# Assumes three-syllable Korean names; the rest of a contact name is a job title or team.
NAME_LENGTH = 3


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the start of the reporting week containing ``timestamp``."""
    return floor_time(timestamp, WEEK, WEEK_ORIGIN)


def display_name(
    contact_name: ColumnOrName = "contact_name", email: ColumnOrName = "email"
) -> Column:
    """Return the contact name prefix, falling back to a name derived from the email address."""
    return coalesce(
        empty_to_null(substring(contact_name, 1, NAME_LENGTH)), name_from_email(email)
    )


def add_display_names(users: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``display_name`` by left-joining ``contacts`` (``email, contact_name``) on ``email``."""
    contact_names = contacts.groupBy("email").agg(
        F.min(empty_to_null("contact_name")).alias("_contact")
    )
    return users.join(contact_names, "email", "left").select(
        *users.columns, display_name("_contact").alias("display_name")
    )


def filter_non_exempt_members(members: DataFrame) -> DataFrame:
    """Return members who are required to submit a report."""
    return members.filter(~col("is_exempt"))


def union_rosters(members: DataFrame) -> DataFrame:
    """Return the non-exempt members of all teams; a member of two teams appears twice."""
    return filter_non_exempt_members(members).select(
        "team", "email", display_name().alias("display_name")
    )


def find_new_members(
    members: DataFrame, files: DataFrame, roster_dir: str, report_path: str
) -> DataFrame:
    """Find members whose email is not a key in their team's roster, ``roster_dir/TEAM.json``.

    A missing or unreadable roster is treated as empty. Unreadable files are listed in a report
    written to ``report_path``.
    """
    roster_files = under(files, f"{roster_dir}/", suffix=".json")
    save_report(non_object_files(roster_files), report_path)
    existing_members = read_keyed_json(roster_files, "string").select(
        "file_path", col("key").alias("email")
    )
    return (
        members.withColumn(
            "file_path", concat(lit(f"{roster_dir}/"), "team", lit(".json"))
        )
        .join(existing_members, ["file_path", "email"], "left_anti")
        .select("team", "email")
    )


def collect_week_starts(submissions: DataFrame) -> set[str]:
    """Collect the distinct ``week_start`` values to the driver as strings.

    The result size is bounded by the number of calendar weeks, regardless of row count.
    """
    weeks = submissions.select(col("week_start").cast("string")).distinct()
    return {week for (week,) in weeks.collect()}


def build_placeholder_events(members: DataFrame, weeks: Collection[str]) -> DataFrame:
    """Build a zero-count placeholder event for each member and week."""
    return members.select(
        explode(lit(list(weeks)).cast("array<timestamp_ntz>")).alias("week_start"),
        "email",
        lit(0).alias("submission_count"),
        lit(True).alias("is_member"),
    )


def build_submission_events(submissions: DataFrame) -> DataFrame:
    """Build an event with a count of 1 for each submission (``week_start, email``)."""
    return submissions.select(
        "week_start",
        "email",
        lit(1).alias("submission_count"),
        lit(False).alias("is_member"),
    )


def tally_submissions(events: DataFrame) -> DataFrame:
    """Aggregate events or previously aggregated counts by week and email."""
    return events.groupBy("week_start", "email").agg(
        F.sum("submission_count").alias("submission_count"),
        F.max("is_member").alias("is_member"),
    )


def with_status(counts: DataFrame) -> DataFrame:
    """Add ``status``: ``O`` if there is at least one submission, otherwise ``X``."""
    status = when(col("submission_count") > 0, SUBMITTED).otherwise(PENDING)
    return counts.select(
        "week_start", "email", status.alias("status"), "submission_count", "is_member"
    )


def compute_submission_status(members: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compute each member's and submitter's status for weeks with a submission (``email, ts``)."""
    weekly = submissions.select(week_start("ts").alias("week_start"), "email")
    events = build_submission_events(weekly).union(
        build_placeholder_events(members, collect_week_starts(weekly))
    )
    return with_status(tally_submissions(events))


def find_pending_members(
    members: DataFrame, submissions: DataFrame, now: datetime
) -> DataFrame:
    """Find non-exempt members with no submission in the current reporting week before ``now``.

    The result has the columns ``team, email, display_name``.
    """
    cutoff = utc_literal(now)
    week_submissions = submissions.filter(
        (col("ts") >= week_start(cutoff)) & (col("ts") < cutoff)
    )
    submitters = week_submissions.select("email").distinct()
    pending = union_rosters(members).join(submitters, "email", "left_anti")
    return pending.select("team", "email", "display_name")


def build_pending_digest(
    members: DataFrame, submissions: DataFrame, now: datetime
) -> DataFrame:
    """Build a digest per team with sorted pending member names and a reminder or all-clear message.

    Duplicate names are shuffled as a single name and count, then expanded in the team's final row.
    For a team too large for one message, use ``find_pending_members`` directly.
    """
    name_counts = (
        find_pending_members(members, submissions, now)
        .groupBy("team", "display_name")
        .count()
    )
    team_name_counts = name_counts.groupBy("team").agg(
        sort_array(collect_list(struct("display_name", "count"))).alias("tallies")
    )
    expanded_names = flatten(
        transform(
            "tallies",
            lambda entry: array_repeat(
                entry["display_name"], entry["count"].cast("int")
            ),
        )
    )
    has_pending = size("pending_names") > 0
    reminder = format_string(
        "Team %s is still waiting for the weekly report of: %s",
        "team",
        array_join("pending_names", ", "),
    )
    all_clear = format_string("Team %s has handed in all its weekly reports.", "team")
    return (
        members.select("team")
        .distinct()
        .join(team_name_counts, "team", "left")
        .withColumn("pending_names", coalesce(expanded_names, array()))
        .select(
            "team",
            size("pending_names").cast("bigint").alias("pending_count"),
            "pending_names",
            when(has_pending, "reminder").otherwise("all_clear").alias("digest_kind"),
            when(has_pending, reminder).otherwise(all_clear).alias("digest_text"),
        )
    )
