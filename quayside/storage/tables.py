"""File-backed tables that can be updated safely during concurrent reads."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.functions.columns import to_struct_type
from quayside.operators.joins import union_by_name, upsert
from quayside.operators.partitioning import rebalance_for_write
from quayside.sinks.datasets import write_partitioned
from quayside.storage.commits import Commit, CommitLog
from quayside.storage.formats import JSON_OPTIONS
from quayside.storage.location import Location

# Every 8th write is compacted with the previous 7, every 64th with the previous 63, and so on.
COMPACTION_FAN_IN = 8


class StoredTable:
    """A table stored as a sequence of atomic commits.

    An append writes only the new rows. Tiered compaction merges commits as they accumulate, so a
    read scans few commits and each row is rewritten a logarithmic number of times. A write is
    skipped if its ``token`` was already committed, which makes replays idempotent.

    Rows are rebalanced by ``partition_by`` before writing to limit files per partition, and
    sorted by ``sort_by`` within each file to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self.commits = CommitLog(spark, path)
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._format = file_format
        self._options = JSON_OPTIONS if file_format == "json" else {}

    def exists(self) -> bool:
        return bool(self.commits.live())

    def create(self, schema: StructType | str) -> None:
        """Save the schema if none exists, so the table reads as empty until the first write."""
        schema_file = Location(self.spark, f"{self.path}/_schema.json")
        if not schema_file.exists():
            schema_file.create(to_struct_type(schema).json())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        commit_dfs = [self._read_commit(commit) for commit in self.commits.live()]
        if commit_dfs:
            return commit_dfs[0] if len(commit_dfs) == 1 else self._merge(commit_dfs)
        if not Location(self.spark, f"{self.path}/_schema.json").exists():
            raise FileNotFoundError(f"no table at {self.path}")
        return self.spark.createDataFrame([], self._schema_in(self.path))

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append rows to the table, creating it if it does not exist."""
        live_commits = self.commits.live()
        latest_version = live_commits[-1].last if live_commits else 0
        version, span = latest_version + 1, 1
        while version % (span * COMPACTION_FAN_IN) == 0:
            span *= COMPACTION_FAN_IN
        to_compact = [
            commit for commit in live_commits if commit.first > version - span
        ]
        if to_compact:
            df = self._merge([*map(self._read_commit, to_compact), df])
        self._write(
            df,
            token,
            to_compact[0].first if to_compact else None,
            based_on=latest_version,
        )

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, token, replace_from=1)

    def last_write(self) -> DataFrame:
        """Read the latest commit, including rows compacted into it; empty before any commit."""
        live_commits = self.commits.live()
        return self._read_commit(live_commits[-1]) if live_commits else self.read()

    def last_written_partitions(self) -> list[str]:
        """The values of the first partition column in the latest write, from its folder names."""
        commit_dir = Location(self.spark, self.commits.folder(self.commits.live()[-1]))
        prefix = f"{self._partition_by[0]}="
        return [
            unquote(name[len(prefix) :])
            for name in commit_dir.names()
            if name.startswith(prefix)
        ]

    def _merge(self, commit_dfs: list[DataFrame]) -> DataFrame:
        """Merge per-commit DataFrames, which must be ordered oldest first."""
        return union_by_name(commit_dfs)

    def _write(
        self,
        df: DataFrame,
        token: str | None,
        replace_from: int | None,
        based_on: int | None = None,
    ) -> None:
        if token is not None and self.commits.has(token):
            return
        if self._partition_by:
            df = rebalance_for_write(df, self._partition_by)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        with self.commits.publishing(token, replace_from, based_on) as commit_dir:
            write_partitioned(
                df, commit_dir, self._partition_by, self._format, **self._options
            )
            Location(self.spark, f"{commit_dir}/_schema.json").create(df.schema.json())

    def _read_commit(self, commit: Commit) -> DataFrame:
        path = self.commits.folder(commit)
        return self.spark.read.load(
            path, self._format, self._schema_in(path), **self._options
        )

    def _schema_in(self, directory: str) -> StructType:
        schema_json = Location(self.spark, f"{directory}/_schema.json").read_text()
        return StructType.fromJson(json.loads(schema_json))


class KeyedTable(StoredTable):
    """A table with upsert semantics: appended rows replace all earlier rows with the same key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], **kwargs):
        super().__init__(spark, path, **kwargs)
        self.keys = list(keys)

    def _merge(self, commit_dfs: list[DataFrame]) -> DataFrame:
        return reduce(
            lambda acc, updates_df: upsert(acc, updates_df, self.keys), commit_dfs
        )


class AggregateTable(StoredTable):
    """A table that maintains an aggregate, such as sums or latest rows, over all appended data.

    ``reducer`` must preserve the schema and give the same result however its input is batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        reducer: Callable[[DataFrame], DataFrame],
        **kwargs,
    ):
        super().__init__(spark, path, **kwargs)
        self._reducer = reducer

    def append(self, df: DataFrame, token: str | None = None) -> None:
        super().append(self._reducer(df), token)

    def unreduced(self) -> DataFrame:
        """Return the partial aggregates of all commits, so callers can filter before reducing."""
        return union_by_name(map(self._read_commit, self.commits.live()))

    def _merge(self, commit_dfs: list[DataFrame]) -> DataFrame:
        return self._reducer(union_by_name(commit_dfs))
