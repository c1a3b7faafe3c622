"""Storage for document collections and collection families, such as one collection per day."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from quayside.errors import VerificationError
from quayside.functions.columns import named
from quayside.functions.paths import folder_stem, safe_folder
from quayside.operators.joins import reconcile, union_by_name
from quayside.sources.tables import literal_table
from quayside.storage.commits import CommitLog
from quayside.storage.location import Location
from quayside.storage.tables import KeyedTable

DOC_ID = "doc_id"
INDEX_NAME = "index_name"
PARTITION_COLUMN = "collection"


def open_collection(spark: SparkSession, path: str) -> KeyedTable:
    """Open a collection whose documents are upserted by ``doc_id``."""
    return KeyedTable(spark, path, [DOC_ID])


class CollectionFamily:
    """A group of collections with a shared id space and one partition per ``index_name``.

    A collection is created on its first write or when added to an alias. Schemas may differ between
    collections; reads match fields by name and return null for missing ones. The aliases and
    ``id_column`` are persisted in the family's catalog, so a later session can reopen it with
    just ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, id_column: str | None = None):
        self._spark = spark
        self._catalog = CommitLog(spark, f"{path}/catalog")
        id_column = id_column or self._read_catalog().get("id_column", DOC_ID)
        self._table = KeyedTable(
            spark, path, [id_column], partition_by=[PARTITION_COLUMN]
        )

    def put(self, documents: DataFrame) -> None:
        """Upsert documents by id. Ids must be unique within the batch."""
        self._table.append(
            documents.withColumn(PARTITION_COLUMN, safe_folder(INDEX_NAME))
        )
        self.register_aliases()

    def read(self, prefix: str = "") -> DataFrame:
        """Read the collections whose names start with ``prefix``, pruning other partitions."""
        return (
            self._table.read().filter(_has_index_prefix(prefix)).drop(PARTITION_COLUMN)
        )

    def add_alias(self, name: str, prefix: str) -> None:
        """Add all current and future collections whose names start with ``prefix`` to an alias."""
        self._extend_alias(name, "prefixes", prefix)

    def add_member(self, alias: str, collection: str) -> None:
        """Add a collection to an alias without reading or copying any documents."""
        self._extend_alias(alias, "members", collection)

    def read_alias(self, name: str) -> DataFrame:
        """Read the collections in an alias, pruning other partitions."""
        alias = self._aliases()[name]
        partitions = [safe_folder(lit(member)) for member in alias["members"]]
        is_member = col(PARTITION_COLUMN).isin(partitions)
        for prefix in alias["prefixes"]:
            is_member |= _has_index_prefix(prefix)
        return self._table.read().filter(is_member).drop(PARTITION_COLUMN)

    def alias_sizes(self, name: str) -> DataFrame:
        """Return ``doc_count`` per ``index_name`` for an alias, including empty collections."""
        zero_counts = [(member, 0) for member in self._aliases()[name]["members"]]
        members_df = literal_table(
            self._spark, zero_counts, f"{INDEX_NAME} string, doc_count bigint"
        )
        counts_df = members_df.union(self.read_alias(name).select(INDEX_NAME, lit(1)))
        return counts_df.groupBy(INDEX_NAME).agg(F.sum("doc_count").alias("doc_count"))

    def register_aliases(self) -> None:
        """Register each alias as a temp view. Changes made through this instance refresh it."""
        if self._table.exists():
            for name in self._aliases():
                self.read_alias(name).createOrReplaceTempView(f"`{name}`")

    def _extend_alias(self, name: str, kind: str, value: str) -> None:
        base_version = self._catalog.latest_version()
        aliases = self._aliases()
        entries = aliases.setdefault(name, {"members": [], "prefixes": []})[kind]
        if value not in entries:
            entries.append(value)
            (id_column,) = self._table.keys
            self._table.create(
                f"`{id_column}` string, {INDEX_NAME} string, {PARTITION_COLUMN} string"
            )
            with self._catalog.publishing(
                replace_from=1, based_on=base_version
            ) as folder:
                catalog_json = json.dumps({"id_column": id_column, "aliases": aliases})
                Location(self._spark, f"{folder}/catalog.json").create(catalog_json)
        self.register_aliases()

    def _aliases(self) -> dict[str, dict[str, list[str]]]:
        return self._read_catalog().get("aliases", {})

    def _read_catalog(self) -> dict:
        versions = self._catalog.live()
        if not versions:
            return {}
        catalog_file = Location(
            self._spark, f"{self._catalog.folder(versions[-1])}/catalog.json"
        )
        return json.loads(catalog_file.read_text())


def _has_index_prefix(prefix: str) -> Column:
    partition_filter = col(PARTITION_COLUMN).startswith(folder_stem(lit(prefix)))
    return partition_filter & col(INDEX_NAME).startswith(prefix)


def count_documents(
    collections: Mapping[str, DataFrame], families: Sequence[DataFrame] = ()
) -> DataFrame:
    """Return ``doc_count`` per ``index_name`` for named collections (0 if empty) and families."""
    doc_count = count("*").alias("doc_count")
    counts = [
        df.agg(lit(name).alias(INDEX_NAME), doc_count)
        for name, df in collections.items()
    ]
    counts += [df.groupBy(INDEX_NAME).agg(doc_count) for df in families]
    return (
        union_by_name(counts)
        .groupBy(INDEX_NAME)
        .agg(F.sum("doc_count").alias("doc_count"))
    )


def copy_collection(source: DataFrame, target: KeyedTable) -> DataFrame:
    """Upsert documents into ``target`` by id and verify that each was stored unchanged.

    Returns the target's documents with an ``outcome`` of ``added``, ``replaced`` or ``kept``.
    The copy is a single commit and is idempotent, so it is safe to rerun after an interruption.
    """
    target.create(source.schema)
    existing_ids_df = target.read().select(*target.keys, lit(True).alias("_was_there"))
    target.append(source)
    stored_df = target.read()

    diff_df = reconcile(source, stored_df.select(*map(named, source.columns)))
    mismatch = diff_df.filter(col("source_count") > 0).select(*target.keys).first()
    if mismatch:
        raise VerificationError(f"{mismatch} did not arrive unchanged in {target.path}")

    outcome = (
        when(col("_is_copied") & col("_was_there"), "replaced")
        .when(col("_is_copied"), "added")
        .otherwise("kept")
    )
    copied_ids_df = source.select(*target.keys, lit(True).alias("_is_copied"))
    return (
        stored_df.join(copied_ids_df, target.keys, "left")
        .join(existing_ids_df, target.keys, "left")
        .select(*map(named, stored_df.columns), outcome.alias("outcome"))
    )
