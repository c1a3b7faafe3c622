"""Create and restore incremental collection snapshots, on demand or by an age-based policy."""

from __future__ import annotations

import json
from collections.abc import Collection
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit
from pyspark.sql.types import StructType

from quayside.documents.collections import (
    PARTITION_COLUMN,
    INDEX_NAME,
    CollectionFamily,
)
from quayside.errors import VerificationError
from quayside.functions.columns import named
from quayside.functions.hashing import checksum, row_hash
from quayside.functions.paths import safe_folder
from quayside.functions.times import DAY, utc_literal
from quayside.operators.joins import union_by_name
from quayside.operators.partitioning import rebalance_for_write
from quayside.session import materialize
from quayside.sinks.datasets import write_parquet
from quayside.storage.commits import CommitLog
from quayside.storage.location import Location

# The last two columns are populated only for policy snapshots.
_MANIFEST_SCHEMA = (
    "snapshot_name string, index_name string, collection string, doc_count bigint, "
    "fingerprint string, stored_by string, created_at timestamp_ntz, snapshot_at timestamp_ntz"
)
_STATUS_SCHEMA = pa.schema(
    dict.fromkeys(["name", "state", "started_at", "ended_at"], pa.string())
    | {"duration_ms": pa.int64()}
)


class Snapshot(NamedTuple):
    """Metadata for a completed snapshot. Timestamps are ISO strings in UTC; the schema is JSON."""

    folder: str
    name: str
    state: str
    started_at: str
    ended_at: str
    duration_ms: int
    document_schema: dict


class SnapshotRepository:
    """A directory of snapshots of document collections, each identified by ``index_name``.

    A snapshot's manifest lists each collection's document count, its content fingerprint and
    the snapshot that stores its data. If the fingerprint is unchanged since the previous
    snapshot, the manifest references the existing data. Snapshots are committed only when
    complete and are immutable afterwards.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._commits = CommitLog(spark, path)

    def take(
        self,
        name: str,
        documents: DataFrame,
        collections: Collection[str] | None = None,
    ) -> None:
        """Snapshot the given collections (all by default), skipping empty ones."""
        if self._commits.has(name):
            raise FileExistsError(f"snapshot {name!r} exists")
        if collections is not None:
            documents = documents.filter(col(INDEX_NAME).isin(list(collections)))
        self._store(name, documents, _summarize_collections(documents))

    def take_due(
        self,
        documents: DataFrame,
        time_column: str,
        prefix: str,
        now: datetime,
        min_age: timedelta = DAY,
    ) -> None:
        """Snapshot collections that match ``prefix`` and have reached ``min_age``, as of ``now``.

        Age is measured from a collection's earliest document. The repository tracks policy
        snapshots, so each collection is captured only once. If none are due, nothing is committed.
        """
        visible_df = documents.filter(
            col(INDEX_NAME).startswith(prefix) & (named(time_column) < utc_literal(now))
        )
        pending_df = visible_df.join(self.taken_by_policy(), INDEX_NAME, "left_anti")
        due_df = materialize(
            _summarize_collections(
                pending_df, F.min(named(time_column)).alias("created_at")
            )
            .filter(col("created_at") <= utc_literal(now - min_age))
            .withColumn("snapshot_at", utc_literal(now)),
            "due-collections",
        )
        if not due_df.isEmpty():
            self._store(f"policy-{self._commits.next_version()}", visible_df, due_df)

    def taken_by_policy(self) -> DataFrame:
        """Return ``index_name, created_at, snapshot_at, doc_count`` for ``take_due`` snapshots."""
        policy_entries_df = self._manifests(*self.snapshots()).dropna(
            subset="snapshot_at"
        )
        return policy_entries_df.select(
            INDEX_NAME, "created_at", "snapshot_at", "doc_count"
        )

    def snapshots(self) -> list[Snapshot]:
        """Return the completed snapshots, oldest first."""
        return [
            Snapshot(folder, **json.loads(self._record_file(folder).read_text()))
            for folder in map(self._commits.folder, self._commits.live())
        ]

    def listing(self) -> DataFrame:
        """Return one row per completed snapshot and collection, with snapshot state and timing.

        A snapshot with no collections produces a single row with a null ``index_name``.
        """
        snapshots = self.snapshots()
        status = pa.Table.from_pylist(
            [snapshot._asdict() for snapshot in snapshots], _STATUS_SCHEMA
        )
        return (
            self._spark.createDataFrame(status)
            .withColumnRenamed("name", "snapshot_name")
            .join(self._manifests(*snapshots), "snapshot_name", "left")
            .select(
                "snapshot_name",
                "state",
                col("started_at").cast("timestamp_ntz"),
                col("ended_at").cast("timestamp_ntz"),
                "duration_ms",
                INDEX_NAME,
                "doc_count",
                (col("stored_by") == col("snapshot_name")).alias("is_written"),
            )
        )

    def restore(
        self,
        name: str,
        target: CollectionFamily,
        collections: Collection[str] | None = None,
    ) -> None:
        """Restore collections from a snapshot into ``target`` and verify their document counts.

        Collections missing from the snapshot are skipped. The target should not contain other
        documents in the restored collections.
        """
        snapshots = {snapshot.name: snapshot for snapshot in self.snapshots()}
        if name not in snapshots:
            raise FileNotFoundError(f"no snapshot {name!r} among {list(snapshots)}")
        manifest_df = self._manifests(snapshots[name])
        partition_filter = lit(True)
        if collections is not None:
            manifest_df = manifest_df.filter(col(INDEX_NAME).isin(list(collections)))
            partition_filter = col(PARTITION_COLUMN).isin(
                [safe_folder(lit(c)) for c in collections]
            )

        source_names = {
            row.stored_by
            for row in manifest_df.select("stored_by").distinct().collect()
        }
        target.put(
            union_by_name(
                self._documents(snapshots[source_name])
                .filter(partition_filter)
                .join(
                    manifest_df.filter(col("stored_by") == source_name),
                    PARTITION_COLUMN,
                    "left_semi",
                )
                .drop(PARTITION_COLUMN)
                for source_name in sorted(source_names or {name})
            )
        )
        restored_counts_df = (
            target.read().groupBy(INDEX_NAME).agg(count("*").alias("found"))
        )
        mismatch = (
            manifest_df.join(restored_counts_df, INDEX_NAME, "left")
            .filter(~col("doc_count").eqNullSafe(col("found")))
            .first()
        )
        if mismatch:
            raise VerificationError(
                f"{mismatch.index_name}: {mismatch.doc_count} documents recorded, {mismatch.found} restored"
            )

    def _store(self, name: str, documents: DataFrame, summary_df: DataFrame) -> None:
        started_at = _utc_now()
        join_keys = [INDEX_NAME, "doc_count", "fingerprint"]
        previous_manifest_df = self._manifests(*self.snapshots()[-1:]).select(
            *join_keys, "stored_by"
        )
        summary_df = (
            summary_df.join(previous_manifest_df, join_keys, "left")
            .fillna({"stored_by": name})
            .withColumns(
                {"snapshot_name": lit(name), PARTITION_COLUMN: safe_folder(INDEX_NAME)}
            )
        )
        with self._commits.publishing(token=name) as folder:
            manifest_df = write_parquet(summary_df, f"{folder}/manifest")
            changed_df = manifest_df.filter(col("stored_by") == name).select(
                INDEX_NAME, PARTITION_COLUMN
            )
            columns = [*map(named, documents.columns), PARTITION_COLUMN]
            # The range filter is pushed down to the scan, which is skipped if nothing has changed.
            name_range = changed_df.agg(F.min(INDEX_NAME), F.max(INDEX_NAME)).first()
            candidates_df = documents.filter(col(INDEX_NAME).between(*name_range))
            output_df = candidates_df.join(changed_df, INDEX_NAME).select(columns)
            rebalanced_df = rebalance_for_write(output_df, [PARTITION_COLUMN])
            rebalanced_df.write.parquet(
                f"{folder}/documents", partitionBy=PARTITION_COLUMN
            )
            ended_at = _utc_now()
            metadata = {
                "name": name,
                "state": "SUCCESS",
                "started_at": started_at.isoformat(),
                "ended_at": ended_at.isoformat(),
                "duration_ms": (ended_at - started_at) // timedelta(milliseconds=1),
                "document_schema": output_df.schema.jsonValue(),
            }
            self._record_file(folder).create(json.dumps(metadata))

    def _record_file(self, folder: str) -> Location:
        return Location(self._spark, f"{folder}/snapshot.json")

    def _manifests(self, *snapshots: Snapshot) -> DataFrame:
        folders = [f"{snapshot.folder}/manifest" for snapshot in snapshots]
        return self._spark.read.schema(_MANIFEST_SCHEMA).parquet(*folders)

    def _documents(self, snapshot: Snapshot) -> DataFrame:
        schema = StructType.fromJson(snapshot.document_schema)
        return self._spark.read.schema(schema).parquet(f"{snapshot.folder}/documents")


def _summarize_collections(documents: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each collection's document count and a fingerprint of two independent checksums."""
    checksums = [checksum(row_hash(documents.schema, seed)) for seed in (0, 1)]
    return documents.groupBy(INDEX_NAME).agg(
        count("*").alias("doc_count"),
        concat_ws(":", *checksums).alias("fingerprint"),
        *extra_aggs,
    )


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
