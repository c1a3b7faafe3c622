"""Deduplicate a stream across micro-batches, with no time limit on redeliveries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from quayside.functions.times import HOUR, format_date, period_index
from quayside.storage.tables import StoredTable


@dataclass(frozen=True)
class DedupKey:
    """Key ``columns`` that identify a record. Duplicates must also have the same ``time`` value."""

    columns: tuple[str, ...]
    time: str = "ts"


class DedupStore:
    """Persistent store of the keys a stream has delivered, partitioned by event date.

    Keys never expire and no state is held in memory. Duplicates share an event time, so a batch
    is compared only against stored keys from the hours it contains.
    """

    def __init__(self, spark: SparkSession, path: str, dedup_key: DedupKey):
        self._table = StoredTable(spark, path, partition_by=["day"], sort_by=["hour"])
        self._identity = dedup_key

    def first_time(self, batch: DataFrame, token: str) -> DataFrame:
        """Record the batch's keys and return its distinct records not seen in any other batch.

        Replaying a batch returns the same records.
        """
        key_columns = list(self._identity.columns)
        time_column = self._identity.time
        is_first_batch = not self._table.exists()
        batch_keys = batch.select(
            *key_columns,
            lit(token).alias("batch"),
            period_index(time_column, HOUR).alias("hour"),
            format_date(time_column).alias("day"),
        ).fillna({"hour": 0, "day": "unknown"})
        self._table.append(batch_keys, token)
        if is_first_batch:
            return batch.distinct()
        days, hours = batch_keys.agg(collect_set("day"), collect_set("hour")).first()
        in_batch_hours = col("day").isin(days) & col("hour").isin(hours)
        seen_keys = self._table.read().filter(in_batch_hours & (col("batch") != token))
        # Joining before distinct() shuffles the records only once, regardless of join strategy.
        return (
            batch.join(seen_keys, key_columns, "left_anti")
            .select(batch.columns)
            .distinct()
        )
