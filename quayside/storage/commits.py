"""Atomic commit protocol for data directories.

Data is written to a new directory under ``data/`` and becomes visible once an empty marker file
with the same name exists under ``commits/``. File creation is atomic on every store, so readers
never see a partial write and an interrupted write is never committed. When two writers run
concurrently, the one that finishes second fails.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from quayside.errors import ConcurrentWriteError
from quayside.storage.location import Location

# How long a superseded directory is retained for in-flight readers.
READER_GRACE_SECONDS = 6 * 3600


class Commit(NamedTuple):
    """A committed directory covering versions ``first`` through ``last``."""

    first: int
    last: int
    token_digest: str
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.first:08d}-{self.last:08d}-{self.token_digest}-{self.attempt}"

    @classmethod
    def parse(cls, name: str) -> Commit:
        first, last, token_digest, attempt_id = name.split("-")
        return cls(int(first), int(last), token_digest, attempt_id)


class CommitLog:
    """Tracks the committed directories under one path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grace_seconds: float = READER_GRACE_SECONDS,
    ):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._markers = Location(spark, f"{self._path}/commits")
        self._claims = Location(spark, f"{self._path}/claims")
        self._grace_seconds = grace_seconds
        self._own_superseded_at: dict[Commit, float | None] = {}

    def folder(self, commit: Commit) -> str:
        return f"{self._path}/data/{commit.name}"

    def live(self) -> list[Commit]:
        """Return the commits that have not been superseded, oldest first."""
        live_commits: list[Commit] = []
        for commit in sorted(
            _list_commits(self._markers), key=lambda c: (-c.last, c.first)
        ):
            if not live_commits or commit.last < live_commits[-1].first:
                live_commits.append(commit)
        return live_commits[::-1]

    def superseded(self) -> list[str]:
        """List superseded or orphaned markers and directories that a retention job may delete.

        Directories of writes that may still be in progress are excluded.
        """
        live_commits = self.live()
        latest_version = live_commits[-1].last if live_commits else 0
        return [
            f"{parent}/{commit.name}"
            for parent in (self._markers, Location(self._spark, f"{self._path}/data"))
            for commit in _list_commits(parent)
            if commit.last <= latest_version and commit not in live_commits
        ]

    def latest_version(self) -> int:
        return max((commit.last for commit in _list_commits(self._markers)), default=0)

    def next_version(self) -> int:
        """Return the next available version, skipping any left locked by an interrupted writer."""
        locked_versions = [int(name) for name in self._claims.names() if name.isdigit()]
        return max([self.latest_version(), *locked_versions]) + 1

    def has(self, token: str) -> bool:
        """Return whether this idempotency token is already committed, e.g. for a replayed batch."""
        return any(
            commit.token_digest == _digest(token)
            for commit in _list_commits(self._markers)
        )

    @contextmanager
    def publishing(
        self,
        token: str | None = None,
        replace_from: int | None = None,
        based_on: int | None = None,
    ) -> Iterator[str]:
        """Yield a new directory path and commit it as the next version if the block succeeds.

        If ``replace_from`` is set, the commit supersedes all versions from that one onward.
        Raises ``ConcurrentWriteError`` if another write was committed since the block began, or
        since ``based_on``, the version the data was derived from.
        """
        based_on = self.latest_version() if based_on is None else based_on
        version = self.next_version()
        attempt_id = uuid.uuid4().hex[:12]
        commit = Commit(
            replace_from or version, version, _digest(token or attempt_id), attempt_id
        )
        yield self.folder(commit)
        if not self._publish(commit, based_on):
            Location(self._spark, self.folder(commit)).discard()
            raise ConcurrentWriteError(f"another writer has changed {self._path}")
        self._release_own_folders(commit)

    def _publish(self, commit: Commit, based_on: int) -> bool:
        lock_file = self._claims / str(commit.last)
        if not lock_file.claim():
            return False
        try:
            is_next_version = (
                self.latest_version() == based_on
                and self.next_version() == commit.last + 1
            )
            if is_next_version:
                (self._markers / commit.name).create()
            return is_next_version
        finally:
            lock_file.discard()

    def _release_own_folders(self, latest_commit: Commit) -> None:
        """Delete this writer's superseded commits after the grace period to limit storage use."""
        now = time.monotonic()
        for commit, superseded_at in list(self._own_superseded_at.items()):
            if superseded_at is None:
                if commit.first >= latest_commit.first:
                    self._own_superseded_at[commit] = now
            elif now - superseded_at >= self._grace_seconds:
                (self._markers / commit.name).discard()
                Location(self._spark, self.folder(commit)).discard()
                del self._own_superseded_at[commit]
        self._own_superseded_at[latest_commit] = None


def _list_commits(directory: Location) -> list[Commit]:
    return [
        Commit.parse(name) for name in directory.names() if not name.startswith(".")
    ]


def _digest(token: str) -> str:
    return hashlib.sha256(token.encode()).hexdigest()[:20]
