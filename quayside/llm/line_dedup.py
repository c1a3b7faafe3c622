"""Incremental, reversible line-level deduplication across documents.

A line's *key* is a 128-bit hash of the line after trimming ASCII whitespace and lowercasing A to Z.
A ``LineIndex`` stores three tables, and each commit writes only the affected rows:

- ``references``: a changelog of (key, document) pairs, as insertions (+1) and retractions (-1).
- ``counts``: the exact document count and the maximum document id for each key.
- ``filters``: one cuckoo filter per shard, containing the *repeated* keys, i.e. those in at least
  ``min_docs`` documents. A key is inserted on reaching that threshold and deleted below it.

The filters discard nearly all non-repeated lines map-side; the remaining candidates are checked
against the exact counts. No text is stored or modified, so deleting documents from the index
restores the lines that were dropped because of them.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.functions.columns import to_struct_type
from quayside.llm.arrays import run_bounds
from quayside.llm.corpus import Columns, arrow_schema, map_texts, select_texts
from quayside.llm.cuckoo import CuckooFilter, FilterFullError
from quayside.operators.joins import skew_safe_join
from quayside.session import materialize, new_work_dir
from quayside.storage.commits import CommitLog
from quayside.storage.location import Location

MAX_BROADCAST_BYTES = 64 << 20

_KEY_COLUMNS = ["key_high", "key_low"]
_LINES_SCHEMA = "doc_id long, text_hash long, line_no int, key_high long, key_low long"
_FILTERS_SCHEMA = "shard long, slots binary"
_SCHEMAS = {
    "references": "key_high long, key_low long, doc_id long, change long",
    "counts": "key_high long, key_low long, n_docs long, keeper long, n_before long",
    "filters": _FILTERS_SCHEMA,
}
_REFERENCES_PER_SHARD = 1_000_000
_MIN_SHARDS = 16


@dataclass(frozen=True)
class LineRule:
    """A line of at least ``min_length`` code points is repeated once ``min_docs`` documents contain it."""

    min_length: int = 20
    min_docs: int = 3


class LineIndex:
    """An incrementally updated index of document lines, stored under ``path``.

    The rule and the number of ``shards`` are fixed by the first insert. By default the shard count
    is sized for that batch, so set it higher if the corpus will grow a hundredfold. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: LineRule | None = None,
        shards: int | None = None,
    ):
        self._spark = spark
        self._commits = CommitLog(spark, path)
        self.rule = rule or LineRule()
        self._shards = shards
        for commit_dir in self._folders()[-1:]:
            settings = json.loads(
                Location(spark, f"{commit_dir}/_index.json").read_text()
            )
            self.rule = LineRule(**settings["rule"])
            self._shards = settings["shards"]
            if rule not in (None, self.rule) or shards not in (None, self._shards):
                raise ValueError(f"the index at {path} was built with {settings}")

    def insert(self, docs: DataFrame) -> None:
        """Upsert documents by ``doc_id``. The operation is idempotent."""
        added = (
            self._lines(docs)
            .select(*_KEY_COLUMNS, "doc_id")
            .distinct()
            .withColumn("change", lit(1))
        )
        self._apply(added.union(self._withdrawals(docs)) if self._folders() else added)

    def delete(self, doc_ids: DataFrame) -> None:
        """Delete documents from the index by ``doc_id``. Unknown ids are ignored."""
        if self._folders():
            self._apply(self._withdrawals(doc_ids))

    def compact(self) -> None:
        """Compact the commit history into a single snapshot to speed up later calls."""
        commit_dirs = self._folders()
        references = self._read("references", commit_dirs).groupBy(
            *_KEY_COLUMNS, "doc_id"
        )
        snapshot = {
            "references": references.agg(F.sum("change").alias("change")).filter(
                "change > 0"
            ),
            "counts": self._latest("counts", _KEY_COLUMNS, commit_dirs).filter(
                "n_docs > 0"
            ),
            "filters": self._latest("filters", ["shard"], commit_dirs),
        }
        with self._commits.publishing(replace_from=1) as commit_dir:
            for table_name, df in snapshot.items():
                self._write(table_name, df, commit_dir)
            self._write_settings(commit_dir)

    def dedup(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Drop lines with a repeated key, except in the highest-id indexed document with that key.

        Returns one row per input row: ``document`` (a struct of all input columns, with the
        remaining lines as ``text``), ``n_lines`` (before deduplication) and ``n_dropped``. A null
        or empty text counts as one empty line, and a text with no dropped lines is returned
        unchanged. Rows that share an id count as one document, but each row's text is cleaned
        separately.
        """
        commit_dirs = self._folders()
        candidates = self._passing_filters(docs, commit_dirs, max_broadcast_bytes)
        lines_to_drop = materialize(
            skew_safe_join(candidates, self._repeated(commit_dirs), _KEY_COLUMNS)
            .filter(col("doc_id") != col("keeper"))
            .groupBy("doc_id", "text_hash")
            .agg(collect_set("line_no").alias("dropped")),
            "dropped-lines",
        )
        keyed_docs = select_texts(
            docs.select("doc_id", "text", struct("*").alias("document")), "document"
        )
        keyed_docs = keyed_docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), "document"
        )
        text = col("document.text")
        lines = col("lines")
        dropped = col("dropped")
        kept_line_numbers = array_except(sequence(lit(0), size(lines) - 1), dropped)
        kept_text = array_join(
            transform(kept_line_numbers, lambda line_no: get(lines, line_no)), "\n"
        )
        cleaned_text = when(dropped.isNull(), text).otherwise(kept_text)
        return (
            skew_safe_join(keyed_docs, lines_to_drop, ["doc_id", "text_hash"], "left")
            .withColumn("lines", split(coalesce(text, lit("")), "\n"))
            .select(
                col("document").withField("text", cleaned_text).alias("document"),
                size(lines).cast("long").alias("n_lines"),
                coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
            )
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        return _extract_lines(docs, partial(_hash_lines, self.rule.min_length))

    def _withdrawals(self, doc_ids: DataFrame) -> DataFrame:
        return (
            self._read("references", self._folders())
            .join(doc_ids.select("doc_id"), "doc_id", "left_semi")
            .groupBy(*_KEY_COLUMNS, "doc_id")
            .agg((-F.sum("change")).alias("change"))
            .filter("change != 0")
        )

    def _apply(self, changes: DataFrame) -> None:
        """Commit reference changes together with the counts and filters derived from them."""
        previous_dirs = self._folders()
        with self._commits.publishing() as commit_dir:
            changes = self._write("references", changes, commit_dir)
            if not self._shards:
                self._shards = max(
                    _MIN_SHARDS, changes.count() // _REFERENCES_PER_SHARD
                )
            counts = self._write(
                "counts", self._recounted(changes, previous_dirs), commit_dir
            )
            self._write(
                "filters",
                self._refiltered(counts, previous_dirs, commit_dir),
                commit_dir,
            )
            self._write_settings(commit_dir)

    def _recounted(self, changes: DataFrame, previous_dirs: list[str]) -> DataFrame:
        """Recompute the counts for the keys affected by ``changes``."""
        references = changes.withColumn("before", lit(0))
        if previous_dirs:
            history = skew_safe_join(
                self._read("references", previous_dirs),
                changes.select(_KEY_COLUMNS).distinct(),
                _KEY_COLUMNS,
            )
            references = (
                references.unionByName(history.withColumn("before", col("change")))
                .groupBy(*_KEY_COLUMNS, "doc_id")
                .agg(F.sum("change").alias("change"), F.sum("before").alias("before"))
            )
        return references.groupBy(_KEY_COLUMNS).agg(
            F.sum("change").alias("n_docs"),
            F.max(when(col("change") > 0, col("doc_id"))).alias("keeper"),
            F.sum("before").alias("n_before"),
        )

    def _refiltered(
        self, counts: DataFrame, previous_dirs: list[str], commit_dir: str
    ) -> DataFrame:
        """Return updated filters for shards where a key crossed ``min_docs`` in either direction."""
        if not previous_dirs:
            return _build_filters(self._sharded(self._repeated([commit_dir])))
        is_repeated = col("n_docs") >= self.rule.min_docs
        changed_keys = counts.filter(
            is_repeated != (col("n_before") >= self.rule.min_docs)
        )
        changed_keys = self._sharded(changed_keys).select(
            "shard", "key_low", is_repeated.alias("is_repeated")
        )
        filters = self._latest("filters", ["shard"], previous_dirs).join(
            changed_keys, "shard", "left_semi"
        )
        updated = materialize(_update_filters(changed_keys, filters), "line-filters")
        needs_rebuild = col("slots").isNull()
        repeated_keys = self._sharded(self._repeated([*previous_dirs, commit_dir]))
        rebuilt = _build_filters(
            repeated_keys.join(updated.filter(needs_rebuild), "shard", "left_semi")
        )
        return updated.filter(~needs_rebuild).union(rebuilt)

    def _passing_filters(
        self, docs: DataFrame, commit_dirs: list[str], max_bytes: int
    ) -> DataFrame:
        """Return candidate repeated lines, shuffling keys by shard if the filters are too big to broadcast."""
        filters = self._latest("filters", ["shard"], commit_dirs).select(
            "shard", "slots"
        )
        if (filters.agg(F.sum(octet_length("slots"))).first()[0] or 0) <= max_bytes:
            broadcast_filters = self._spark.sparkContext.broadcast(
                dict(filters.collect())
            )
            probe = partial(
                _extract_candidate_lines,
                self.rule.min_length,
                self._shards,
                broadcast_filters,
            )
            return _extract_lines(docs, probe)
        lines = materialize(self._sharded(self._lines(docs)), "line-keys")
        candidate_keys = _probe_by_shard(
            lines.select("shard", *_KEY_COLUMNS).distinct(), filters
        )
        return skew_safe_join(lines, candidate_keys.select(_KEY_COLUMNS), _KEY_COLUMNS)

    def _repeated(self, commit_dirs: list[str]) -> DataFrame:
        counts = self._latest("counts", _KEY_COLUMNS, commit_dirs)
        return counts.filter(col("n_docs") >= self.rule.min_docs).select(
            *_KEY_COLUMNS, "keeper"
        )

    def _sharded(self, df: DataFrame) -> DataFrame:
        return df.withColumn("shard", pmod("key_high", lit(self._shards)))

    def _folders(self) -> list[str]:
        return list(map(self._commits.folder, self._commits.live()))

    def _read(self, table_name: str, commit_dirs: list[str]) -> DataFrame:
        if not commit_dirs:
            raise FileNotFoundError("nothing has been inserted into this line index")
        reader = self._spark.read.schema(f"{_SCHEMAS[table_name]}, version int")
        return reader.parquet(
            *(f"{commit_dir}/{table_name}" for commit_dir in commit_dirs)
        )

    def _latest(
        self, table_name: str, keys: list[str], commit_dirs: list[str]
    ) -> DataFrame:
        df = self._read(table_name, commit_dirs)
        if len(commit_dirs) == 1:
            return df
        latest_row = max_by(struct(*df.columns), "version").alias("row")
        return df.groupBy(keys).agg(latest_row).select("row.*")

    def _write(self, table_name: str, df: DataFrame, commit_dir: str) -> DataFrame:
        df = df.to(to_struct_type(_SCHEMAS[table_name]))
        version = lit(self._commits.next_version())
        df.withColumn("version", version).write.parquet(f"{commit_dir}/{table_name}")
        return self._read(table_name, [commit_dir])

    def _write_settings(self, commit_dir: str) -> None:
        settings = json.dumps({"rule": asdict(self.rule), "shards": self._shards})
        Location(self._spark, f"{commit_dir}/_index.json").create(settings)


def dedup_lines(docs: DataFrame, rule: LineRule | None = None) -> DataFrame:
    """Index ``docs`` in the shared work directory and deduplicate their lines; see ``LineIndex.dedup``."""
    index = LineIndex(
        docs.sparkSession, new_work_dir(docs.sparkSession, "line-index"), rule
    )
    index.insert(docs)
    return index.dedup(docs)


def _extract_lines(docs: DataFrame, extract_fn: Callable[..., Columns]) -> DataFrame:
    return map_texts(
        select_texts(docs).withColumn("text_hash", xxhash64("text")),
        extract_fn,
        _LINES_SCHEMA,
    )


def _hash_lines(min_length: int, batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
    row_indices, line_numbers, digests = [], [], []
    for row_index, text in enumerate(texts):
        for line_no, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if len(key.decode(errors="replace")) >= min_length:
                row_indices.append(row_index)
                line_numbers.append(line_no)
                digests.append(xxhash.xxh3_128_digest(key))
    hash_halves = np.frombuffer(b"".join(digests), "<i8")
    return {
        "doc_id": batch["doc_id"].to_numpy()[row_indices],
        "text_hash": batch["text_hash"].to_numpy()[row_indices],
        "line_no": np.array(line_numbers, np.int32),
        "key_high": hash_halves[::2],
        "key_low": hash_halves[1::2],
    }


def _build_filters(repeated_keys: DataFrame) -> DataFrame:
    schema = arrow_schema(_FILTERS_SCHEMA)

    def build(keys: pa.Table) -> pa.Table:
        slots = CuckooFilter.holding(keys["key_low"].to_numpy()).to_bytes()
        return pa.table([keys["shard"][:1], [slots]], schema=schema)

    return (
        repeated_keys.select("shard", "key_low")
        .groupBy("shard")
        .applyInArrow(build, _FILTERS_SCHEMA)
    )


def _update_filters(changed_keys: DataFrame, filters: DataFrame) -> DataFrame:
    """Insert and delete keys per shard; ``slots`` is null if the filter is missing or overflows."""
    schema = arrow_schema(_FILTERS_SCHEMA)

    def update(keys: pa.Table, stored_filter: pa.Table) -> pa.Table:
        hashes = keys["key_low"].to_numpy()
        is_repeated = keys["is_repeated"].to_numpy()
        slots = None
        if len(stored_filter):
            cuckoo_filter = CuckooFilter(stored_filter["slots"][0].as_py())
            cuckoo_filter.delete(hashes[~is_repeated])
            with suppress(FilterFullError):
                cuckoo_filter.insert(hashes[is_repeated])
                slots = cuckoo_filter.to_bytes()
        return pa.table([keys["shard"][:1], [slots]], schema=schema)

    return (
        changed_keys.groupBy("shard")
        .cogroup(filters.groupBy("shard"))
        .applyInArrow(update, _FILTERS_SCHEMA)
    )


def _extract_candidate_lines(
    min_length: int,
    n_shards: int,
    filters: Broadcast,
    batch: pa.RecordBatch,
    texts: list[bytes],
) -> Columns:
    """Hash lines and probe the filters in one step to avoid using two Python workers per task."""
    lines = _hash_lines(min_length, batch, texts)
    shards = lines["key_high"] % n_shards
    shard_order = np.argsort(shards)
    is_candidate = np.zeros(len(shards), bool)
    for start, stop in pairwise(run_bounds(shards[shard_order])):
        indices = shard_order[start:stop]
        if slots := filters.value.get(shards[indices[0]]):
            is_candidate[indices] = CuckooFilter(slots).contains(
                lines["key_low"][indices]
            )
    return {name: values[is_candidate] for name, values in lines.items()}


def _probe_by_shard(keys: DataFrame, filters: DataFrame) -> DataFrame:
    def probe(shard_keys: pa.Table, stored_filter: pa.Table) -> pa.Table:
        if not len(stored_filter):
            return shard_keys[:0]
        cuckoo_filter = CuckooFilter(stored_filter["slots"][0].as_py())
        return shard_keys.filter(
            cuckoo_filter.contains(shard_keys["key_low"].to_numpy())
        )

    return (
        keys.groupBy("shard")
        .cogroup(filters.groupBy("shard"))
        .applyInArrow(probe, keys.schema)
    )
